"""The employee feed's quality report, written together with the figures that explain it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.employee_loads import new_warehouse
from tidemark.plans.employee_reports import employee_feed, read_table, table_settings
from tidemark.plans.loads import report_frames, write_side_outputs
from tidemark.plans.tables import Warehouse
from tidemark.sources.landing import file_manifest


def write_quality_reports(wh: Warehouse, spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write the quality report, profile, de-duplication figures, candidate keys and the feed's file manifest; name to folder."""
    s = table_settings(spark, data_dir, "employees")
    files = file_manifest(read_table(spark, data_dir, "landed_files")).join(
        read_table(spark, data_dir, "employee_rows").select("file_id").distinct(), "file_id", "left_semi")
    frames = report_frames(s, employee_feed(spark, data_dir), files)
    return write_side_outputs(wh, s, {name: (df, "parquet") for name, df in frames.items()})


def employee_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's rows, read back from where they were written."""
    return spark.read.parquet(write_quality_reports(new_warehouse(spark), spark, data_dir)["quality_report"])
