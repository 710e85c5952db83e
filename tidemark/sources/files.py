"""Reading landed files (CSV, JSON Lines, Parquet) and writing cleaned CSV copies.

Readers bind columns by name: JSON objects by key, Parquet by stored name and
CSV by normalized header name. Each row keeps the path it came from
(``_metadata.file_path``) so a manifest can attach file ids and load times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.paths import list_dirs, literal_path, path_exists

EMPLOYEE_SCHEMA = "employee_id bigint, name string, department string, salary bigint, eff_date date"
EMPLOYEE_COLUMNS = ["employee_id", "name", "department", "salary", "eff_date"]


def physical_path(zone_root: str, path: str) -> str:
    return f"{zone_root.rstrip('/')}/{path}"


def relative_path(file_path: Column, zone_root: str) -> Column:
    """The landed path (below ``zone_root``) of a file URI such as ``file:///zone/raw/x.json``."""
    root = zone_root.rstrip("/").replace("file://", "").replace("file:", "")
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))  # a plus sign stands for itself in paths
    start = F.instr(decoded, root) + F.lit(len(root) + 1)
    return decoded.substr(start, F.length(decoded))


def read_json_lines(spark: SparkSession, paths: list[str], schema: str = EMPLOYEE_SCHEMA) -> DataFrame:
    """Newline-delimited JSON read with a fixed schema (fields bound by key); adds ``file_path``."""
    return spark.read.schema(schema).json([literal_path(p) for p in paths]).withColumn("file_path", F.col("_metadata.file_path"))


def read_parquet_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parquet files read with the schema stored in them; adds ``file_path``."""
    return spark.read.parquet(*[literal_path(p) for p in paths]).withColumn("file_path", F.col("_metadata.file_path"))


def with_file_ids(rows: DataFrame, manifest: DataFrame, zone_root: str, paths: list[str]) -> DataFrame:
    """Attach each row's file id by matching the relative path of its file, one of ``paths``, with the manifest.

    Paths are decoded once for each file, not for each row: the files are listed without their content, and rows find their
    file by its path as it was read.
    """
    listed = rows.sparkSession.read.format("binaryFile").load([literal_path(p) for p in paths]).select(F.col("_metadata.file_path").alias("file_path"))
    files = listed.distinct().withColumn("path", relative_path(F.col("file_path"), zone_root)).join(manifest.select("file_id", "path"), "path")
    return rows.join(F.broadcast(files.select("file_path", "file_id")), "file_path").drop("file_path")


def employee_file(spark: SparkSession, path: str, file_format: str, schema: str = EMPLOYEE_SCHEMA) -> DataFrame:
    """One employee file as the table's columns, whichever supported format it has."""
    if file_format == "json":
        return spark.read.schema(schema).json(literal_path(path))
    if file_format == "parquet":
        df = spark.read.parquet(literal_path(path))
        typed = spark.createDataFrame([], schema).schema
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in typed.fields])
    raise ValueError(f"unsupported format {file_format!r} for {path}")


def write_cleaned(df: DataFrame, folder: str) -> str:
    """Write ``df`` as CSV with a header: NULL as an empty field, quotes doubled, blanks kept."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").csv(folder))
    return folder


def replace_cleaned(df: DataFrame, zone: str) -> str:
    """Write ``df`` as the current cleaned copy of ``zone``, which replaces any earlier one; returns its folder.

    Copies are numbered folders. The one with the highest number that was written to its end is current.
    """
    spark = df.sparkSession
    taken = [int(d[5:]) for d in list_dirs(spark, zone) if d.startswith("copy=")]
    return write_cleaned(df, f"{zone.rstrip('/')}/copy={max(taken, default=0) + 1:06d}")


def current_cleaned(spark: SparkSession, zone: str) -> str | None:
    """The folder of the current cleaned copy, or None before the first one."""
    whole = [d for d in list_dirs(spark, zone) if d.startswith("copy=") and path_exists(spark, f"{zone}/{d}/_SUCCESS")]
    return f"{zone.rstrip('/')}/{max(whole)}" if whole else None


def read_cleaned(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a cleaned CSV copy back with its schema."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("dateFormat", "yyyy-MM-dd").csv(folder))
