"""Landed files that repeat an earlier file's content, so that loading them again can be avoided."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.employee_reports import FEED_COLUMNS, read_table

DIGEST_PARTS = 4
PART_DIGITS = 15


def file_contents(rows: DataFrame, payload: Column, counted: Column) -> DataFrame:
    """(file_id, records, content) per file; ``content`` is equal for files with the same payloads, equally often.

    Each payload's SHA-256 is cut into numbers, and these are summed over the file. Sums need no order and combine
    before the shuffle, so a file of any size costs one row per task.
    """
    digest = F.sha2(payload, 256)
    parts = [F.conv(F.substring(digest, 1 + i * PART_DIGITS, PART_DIGITS), 16, 10).cast("decimal(20,0)")
             for i in range(DIGEST_PARTS)]
    hashed = rows.select("file_id", counted.alias("counted"), *[p.alias(f"part{i}") for i, p in enumerate(parts)])
    return (hashed.groupBy("file_id")
            .agg(F.count_if("counted").alias("records"), F.count(F.lit(1)).alias("rows"),
                 *[F.sum(f"part{i}").alias(f"part{i}") for i in range(DIGEST_PARTS)])
            .select("file_id", "records", F.struct("rows", *[f"part{i}" for i in range(DIGEST_PARTS)]).alias("content")))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file with records: their number, and the first landed file with the same content (NULL for that one)."""
    employees = read_table(spark, data_dir, "employee_rows")
    record = F.to_json(F.struct(*FEED_COLUMNS), {"ignoreNullFields": "false"})
    payroll = read_table(spark, data_dir, "payroll_csv")
    line = F.concat(F.concat(F.col("line_no").cast("string"), F.lit(":")).cast("binary"), F.col("raw"))
    contents = (file_contents(employees, record.cast("binary"), F.lit(True)).withColumn("kind", F.lit("employees"))
                .unionByName(file_contents(payroll, line, F.col("line_no") != 1).withColumn("kind", F.lit("payroll"))))
    files = read_table(spark, data_dir, "landed_files").select("file_id", "path", "modified_at")
    same = Window.partitionBy("kind", "content").orderBy("modified_at", "file_id")
    first = F.first("file_id").over(same)
    return contents.join(files, "file_id").select(
        "file_id", "path", "records", F.when(first != F.col("file_id"), first).alias("copy_of"))


# Expected-result SQL (DuckDB): whole contents are compared as sorted lists.
REDELIVERED_FILES_SQL = """
WITH c AS (
  SELECT file_id, 'employees' AS kind, count(*) AS records,
         list_sort(list(CAST((employee_id, name, department, salary, eff_date, name IS NULL, department IS NULL) AS VARCHAR))) AS content
  FROM employee_rows GROUP BY file_id
  UNION ALL
  SELECT file_id, 'payroll', count(*) FILTER (line_no <> 1), list_sort(list(line_no || ':' || hex(raw)))
  FROM payroll_csv GROUP BY file_id)
SELECT file_id, path, records, nullif(first_value(file_id) OVER (PARTITION BY kind, content ORDER BY modified_at, file_id), file_id) AS copy_of
FROM c JOIN landed_files USING (file_id)"""
