"""Each employee's history by effective date: late records take the place in time that they name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.employee_replay import employee_batches

ATTRIBUTES = ["name", "department", "salary"]


def effective_history(records: DataFrame, key: str, effective: str, landed: list[str], tracked: list[str]) -> DataFrame:
    """One row per stretch of time with the same ``tracked`` values: effective_from and effective_to (NULL for the last).

    For each key and date the record landed last counts, then the greatest tracked values, NULL lowest. Records without
    a key or date have no place in time and are left out.
    """
    winners = (records.where(F.col(key).isNotNull() & F.col(effective).isNotNull()).groupBy(key, effective)
               .agg(F.max(F.struct(*landed, *tracked)).alias("winner"))
               .select(key, effective, *[F.col("winner")[c].alias(c) for c in tracked]))
    in_time = Window.partitionBy(key).orderBy(effective)
    previous = F.col("previous")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(previous[c]) for c in tracked])
    versions = winners.withColumn("previous", F.lag(F.struct(*tracked)).over(in_time)).where(previous.isNull() | ~same)
    return versions.select(key, *tracked, F.col(effective).alias("effective_from"),
                           F.lead(effective).over(in_time).alias("effective_to"))


def employee_effective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employees' versions by effective date, over the records of all files."""
    return effective_history(employee_batches(spark, data_dir), "employee_id", "eff_date", ["load_ts", "file_id"], ATTRIBUTES)


# Expected-result SQL (DuckDB).
EFFECTIVE_HISTORY_SQL = r"""
WITH r AS (
  SELECT r.file_id, f.modified_at, employee_id, eff_date, salary,
         nullif(regexp_replace(name, '[ \t\n\r\f\v]+$', ''), '') AS name,
         nullif(regexp_replace(department, '[ \t\n\r\f\v]+$', ''), '') AS department
  FROM employee_rows r JOIN landed_files f USING (file_id) WHERE employee_id IS NOT NULL AND eff_date IS NOT NULL),
w AS (
  SELECT * FROM r QUALIFY row_number() OVER (
    PARTITION BY employee_id, eff_date ORDER BY modified_at DESC NULLS LAST, file_id DESC, name DESC NULLS LAST,
                 department DESC NULLS LAST, salary DESC NULLS LAST) = 1),
v AS (
  SELECT * FROM w WINDOW k AS (PARTITION BY employee_id ORDER BY eff_date)
  QUALIFY row_number() OVER k = 1 OR lag(name) OVER k IS DISTINCT FROM name
          OR lag(department) OVER k IS DISTINCT FROM department OR lag(salary) OVER k IS DISTINCT FROM salary)
SELECT employee_id, name, department, salary, eff_date AS effective_from,
       lead(eff_date) OVER (PARTITION BY employee_id ORDER BY eff_date) AS effective_to
FROM v"""
