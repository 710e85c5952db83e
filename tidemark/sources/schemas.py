"""Column names and types of many landed files at once, each file read by itself.

Parquet footers and CSV headers are read in tasks over the list of files. For JSON Lines every record counts: one
grouped aggregate over the lines of all files merges the types of each key.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import normalize_names
from tidemark.sources.files import relative_path
from tidemark.sources.folders import open_file_system
from tidemark.sources.paths import literal_path

COLUMNS = "file_id bigint, column_name string, data_type string"
JSON_FILES = "*.[jJ][sS][oO][nN]"
# Names that the merged types of JSON values have, and those of the types that Spark's JSON reader gives them.
JSON_TYPES = {"VOID": "string", "VARIANT": "string", "STRING": "string", "BIGINT": "bigint", "BOOLEAN": "boolean", "DOUBLE": "double", "FLOAT": "double",
              r"DECIMAL\(([0-9]+),0\)": "decimal($1,0)", r"DECIMAL\([0-9]+,[0-9]+\)": "double", "ARRAY": "array", "OBJECT": "struct"}


def _stored_columns(root: str):
    def columns(files, path: str, file_format: str) -> list[tuple[str, str]]:
        from pyspark.sql.pandas.types import from_arrow_type

        with files.open_input_file(path) as file:
            if file_format == "parquet":
                # times with 96 bits, which arrive in nanoseconds, are points in time
                return [(f.name, from_arrow_type(f.type, prefer_timestamp_ntz=f.type != pa.timestamp("ns")).simpleString()) for f in pq.read_schema(file)]
            text = io.TextIOWrapper(file, encoding="utf-8", errors="replace", newline="")
            return [(name, "string") for name in normalize_names(next(csv.reader(text), []))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = open_file_system(root)
        for row in (r for batch in batches for r in batch.to_pylist()):
            found = columns(files, f"{top}/{row['path']}", row["file_format"])
            yield pa.RecordBatch.from_arrays([pa.array([row["file_id"]] * len(found), pa.int64()), *(pa.array([c[i] for c in found], pa.string()) for i in (0, 1))],
                                             ["file_id", "column_name", "data_type"])
    return run


def reader_type(merged: Column) -> Column:
    """The type that a JSON reader gives values of a ``merged`` type."""
    for name, data_type in JSON_TYPES.items():
        merged = F.regexp_replace(merged, rf"(?<![`\w]){name}(?![`\w:])", data_type)
    return F.replace(F.replace(F.replace(merged, F.lit(": "), F.lit(":")), F.lit(", "), F.lit(",")), F.lit("`"), F.lit(""))


def file_schemas(files: DataFrame, root: str) -> DataFrame:
    """One row per file and column of ``files`` (file_id, path below ``root``, file_format): (file_id, column_name, data_type).

    Parquet: stored types. CSV: normalized header names, all string. JSON: each key's type over all records; keys without
    any value are string, and lines that hold no object don't count. Files of other formats and empty ones have no rows.
    """
    spark = files.sparkSession
    stored = files.where(F.col("file_format").isin("csv", "parquet")).select("file_id", "path", "file_format")
    plain = stored.repartition("file_id").mapInArrow(_stored_columns(root), COLUMNS)
    lines = spark.read.option("pathGlobFilter", JSON_FILES).option("recursiveFileLookup", True).text(literal_path(root)).select(
        F.col("_metadata.file_path").alias("file_path"), F.try_parse_json("value").alias("record"))
    values = lines.lateralJoin(spark.tvf.variant_explode(F.col("record").outer())).where("key is not null")
    keys = values.groupBy("file_path", "key").agg(F.schema_of_variant_agg("value").alias("merged"))
    named = keys.select(relative_path(F.col("file_path"), root).alias("path"), F.col("key").alias("column_name"), reader_type(F.col("merged")).alias("data_type"))
    return plain.unionByName(named.join(files.where("file_format = 'json'").select("file_id", "path"), "path").select("file_id", "column_name", "data_type"))
