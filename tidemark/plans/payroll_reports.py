"""Reports over the payroll CSV records of every landed payroll file.

Each dataset is one payroll file, read from its records (file_id, line_no,
raw). All per-file results are computed together with ``file_id`` as a group
column: one scan, one size-checked broadcast of the header table and
partially combined aggregations, whatever the number or size of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import inference
from tidemark.plans.employee_reports import read_table, table_settings
from tidemark.sources import payroll as P
from tidemark.sources.landing import routed_manifest


def payroll_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payroll_csv")


def candidate_keys(records: DataFrame, files: int | None = None) -> DataFrame:
    """Per payroll file: single columns (profiling reader's text) that identify its de-duplicated records."""
    vals = P.record_values(records, "scan", files).select("file_id", "names", "vals").dropDuplicates()
    per_file = vals.groupBy("file_id").agg(F.count(F.lit(1)).alias("row_count"))
    long = vals.select("file_id", F.inline(F.transform("names", lambda n, i: F.struct(
        n.alias("column_name"), F.get(F.col("vals"), i).alias("value")))))
    distinct = (long.where(F.col("value").isNotNull()).select("file_id", "column_name", "value").distinct()
                .groupBy("file_id", "column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (distinct.join(per_file, "file_id")
            .where((F.col("row_count") > 0) & (F.col("distinct_count") == F.col("row_count")))
            .select("file_id", "column_name", F.col("distinct_count").cast("bigint"),
                    F.col("row_count").cast("bigint")))


def infer_table_spec(records: DataFrame) -> DataFrame:
    """Per payroll file and header field: position, source name, normalized name, type and key flag."""
    files = P.file_count(records)
    tests = inference.column_type_tests(P.long_fields(records, "load", files), ["file_id"])
    # Header-only files have no values; every field is then text.
    header = P.normalized_header(records)
    typed = header.join(tests.select("file_id", "position", inference.column_type().alias("data_type")),
                        ["file_id", "position"], "left")
    keys = candidate_keys(records, files).select("file_id", "column_name", F.lit(True).alias("is_key"))
    return typed.join(keys, ["file_id", "column_name"], "left").select(
        "file_id", "position", F.col("header").alias("source_name"), "column_name",
        F.coalesce(F.col("data_type"), F.lit("string")).alias("data_type"),
        F.coalesce(F.col("is_key"), F.lit(False)).alias("is_key"))


def first_payroll_file(spark: SparkSession, data_dir: str) -> int | None:
    """The file id of the first payroll CSV file in landing order (modified_at, then file_id)."""
    m = routed_manifest(read_table(spark, data_dir, "landed_files"))
    present = payroll_records(spark, data_dir).where(F.col("line_no") == 1).select("file_id")
    first = (m.where((F.col("table_name") == "payroll") & (F.col("file_format") == "csv"))
             .join(present, "file_id", "left_semi").orderBy("modified_at", "file_id").select("file_id").first())
    return None if first is None else int(first[0])


def payroll_spec(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """The payroll table's columns: the first payroll file's inferred spec, decimals widened to 38 digits.

    The spec has one row per column, so bringing it to the driver is cheap.
    """
    fid = first_payroll_file(spark, data_dir)
    if fid is None:
        return list(P.PAYROLL_SPEC)
    recs = payroll_records(spark, data_dir).where(F.col("file_id") == fid)
    rows = (infer_table_spec(recs).select("position", "column_name",
                                          inference.widen_decimal(F.col("data_type")).alias("data_type"))
            .orderBy("position").collect())
    return [(r["column_name"], r["data_type"]) for r in rows]


def payroll_scan_csv(spark, data_dir):
    return P.scan_csv(payroll_records(spark, data_dir))


def payroll_repair_utf8(spark, data_dir):
    return P.repair_records(payroll_records(spark, data_dir))


def payroll_normalize_columns(spark, data_dir):
    return P.normalized_header(payroll_records(spark, data_dir))


def payroll_apply_schema(spark, data_dir):
    return P.apply_schema(payroll_records(spark, data_dir), P.PAYROLL_SPEC)


def payroll_type_conformance_report(spark, data_dir):
    return P.type_conformance_report(payroll_records(spark, data_dir), P.PAYROLL_SPEC)


def payroll_schema_drift_check(spark, data_dir):
    return P.schema_drift_check(payroll_records(spark, data_dir), P.spec_columns(P.PAYROLL_SPEC))


def for_every_column(records: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` (file_id, position, column_name, ...) with a row for each header field, also in files without records."""
    return P.normalized_header(records).select("file_id", "position", "column_name").join(found, ["file_id", "position", "column_name"], "left")


def infer_temporal_types(records: DataFrame) -> DataFrame:
    """Per payroll file and column: its non-NULL values, and 'date' or 'timestamp_ntz' where all of them fit."""
    found = inference.infer_temporal_types(P.long_fields(records, "load"))
    return for_every_column(records, found).na.fill(0, ["non_null"])


def infer_numeric_types(records: DataFrame) -> DataFrame:
    """Per payroll file and column: digits on both sides of the point, and the numeric type that fits all values."""
    return for_every_column(records, inference.infer_numeric_types(P.long_fields(records, "load")))


def payroll_infer_temporal_types(spark, data_dir):
    return infer_temporal_types(payroll_records(spark, data_dir))


def payroll_infer_numeric_types(spark, data_dir):
    return infer_numeric_types(payroll_records(spark, data_dir))


def payroll_infer_table_spec(spark, data_dir):
    return infer_table_spec(payroll_records(spark, data_dir))


def payroll_candidate_keys(spark, data_dir):
    return candidate_keys(payroll_records(spark, data_dir))


def payroll_primary_key(spark, data_dir):
    """Per payroll file: the configured business key (or all candidate keys together) and its violations.

    Records are de-duplicated first; a record violates the key when a key
    field is NULL or another record shares its key value.
    """
    s = table_settings(spark, data_dir, "payroll")
    records = payroll_records(spark, data_dir)
    vals = P.record_values(records, "scan").select("file_id", "names", "vals").dropDuplicates()
    if s.business_keys:
        key_columns = F.array(*[F.lit(k) for k in s.business_keys])
    else:
        lists = candidate_keys(records).groupBy("file_id").agg(F.collect_list("column_name").alias("__k"))
        vals = vals.join(lists, "file_id", "left")
        key_columns = F.filter("names", lambda n: F.array_contains(
            F.coalesce(F.col("__k"), F.array().cast("array<string>")), n))
    with_key = vals.select("file_id", key_columns.alias("key_columns"), "names", "vals")
    key_value = F.transform("key_columns", lambda k: F.get(F.col("vals"), F.array_position("names", k) - 1))
    per_key = with_key.select("file_id", "key_columns", key_value.alias("__key")) \
        .groupBy("file_id", "key_columns", "__key").agg(F.count(F.lit(1)).alias("__n"))
    any_null = F.exists("__key", lambda x: x.isNull())
    bad = (F.when(F.size("key_columns") == 0, F.lit(0))
           .when(any_null | (F.col("__n") > 1), F.col("__n")).otherwise(F.lit(0)))
    out = per_key.groupBy("file_id").agg(F.first("key_columns").alias("key_columns"),
                                         F.sum(bad).cast("bigint").alias("violating_rows"))
    default_key = F.array(*[F.lit(k) for k in s.business_keys]) if s.business_keys else F.array().cast("array<string>")
    out = P.headers(records).select("file_id").join(out, "file_id", "left")
    return out.select("file_id", F.coalesce(F.col("key_columns"), default_key).alias("key_columns"),
                      F.coalesce(F.col("violating_rows"), F.lit(0)).cast("bigint").alias("violating_rows"),
                      (F.coalesce(F.col("violating_rows"), F.lit(0)) == 0).alias("is_valid"))


def payroll_key_violations(spark, data_dir):
    """Per payroll file: pay_id values held by more than one de-duplicated record, and the NULL group."""
    records = payroll_records(spark, data_dir)
    vals = P.record_values(records, "scan").select("file_id", "names", "vals").dropDuplicates()
    pay = F.get(F.col("vals"), F.array_position("names", F.lit("pay_id")) - 1)
    per = vals.select("file_id", pay.alias("pay_id")).groupBy("file_id", "pay_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"))
    return per.where(F.col("pay_id").isNull() | (F.col("records") > 1))

