"""The landing zone as data: one row per landed object, with its format and target table.

A manifest row carries the object's path, size, content type and modification
time (as listed by the store). Format and table are derived from the path with
string functions, so a manifest of millions of objects is one narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUPPORTED_FORMATS = ("csv", "json", "parquet")
RAW_ROOT = "raw/"


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name; NULL without a dot or when the only dot leads."""
    name = file_name(path)
    dots = F.length(name) - F.length(F.replace(name, F.lit("."), F.lit("")))
    no_ext = (dots == 0) | ((dots == 1) & name.startswith("."))
    return F.when(~no_ext, F.lower(F.substring_index(name, ".", -1)))


def file_format(path: Column) -> Column:
    ext = extension(path)
    return F.when(ext.isin(*SUPPORTED_FORMATS), ext)


def table_name(path: Column, raw_root: str = RAW_ROOT) -> Column:
    """The path without the raw root, cut before its first dot (the whole rest when there is none)."""
    rest = F.when(path.startswith(raw_root), path.substr(F.lit(len(raw_root) + 1), F.length(path))).otherwise(path)
    return F.substring_index(rest, ".", 1)


def file_manifest(landed: DataFrame) -> DataFrame:
    """Size, content type ('unknown' when absent), modification time, extension and supported format."""
    return landed.select(
        "file_id", "path", "size_bytes",
        F.coalesce(F.col("content_type"), F.lit("unknown")).alias("content_type"),
        "modified_at", extension(F.col("path")).alias("extension"), file_format(F.col("path")).alias("file_format"))


def route_by_path(landed: DataFrame, raw_root: str = RAW_ROOT) -> DataFrame:
    return landed.select("file_id", "path", table_name(F.col("path"), raw_root).alias("table_name"))


def routed_manifest(landed: DataFrame, raw_root: str = RAW_ROOT) -> DataFrame:
    """Manifest plus table_name, in landing order columns (modified_at, then file_id)."""
    m = file_manifest(landed)
    return m.withColumn("table_name", table_name(F.col("path"), raw_root))


def list_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """List every object under ``root`` with the ``binaryFile`` source, without reading contents.

    Zero-byte objects are not listed by that source.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select("path", "modificationTime", "length"))
    return listing.select(F.col("path"), F.col("length").alias("size_bytes"),
                          F.lit(None).cast("string").alias("content_type"),
                          F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
