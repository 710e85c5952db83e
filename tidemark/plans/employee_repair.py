"""The stored employees history mended where it breaks the rules of versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.history import add_history_columns
from tidemark.operators.integrity import repair_history
from tidemark.plans.employee_history import OPENED_HISTORY_SQL
from tidemark.plans.employee_loads import new_warehouse
from tidemark.plans.employee_reports import FEED_COLUMNS, read_table, table_settings
from tidemark.plans.loads import adopt_target
from tidemark.plans.tables import Warehouse
from tidemark.settings import LoadSettings


def repair_target(wh: Warehouse, s: LoadSettings, order_by: list[str]) -> DataFrame:
    """Replace a target table by its repaired history in one commit and return it."""
    history = add_history_columns(wh.read(s.target_db, s.table_name), s.valid_from_col, s.valid_to_col, s.is_current_col, s.end_of_time)
    repaired = repair_history(history, s.business_keys, order_by, s.valid_from_col, s.valid_to_col, s.is_current_col, s.end_of_time)
    wh.publish(s.target_db, s.table_name, repaired, flag=s.is_current_col)
    return wh.read(s.target_db, s.table_name)


def employee_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employees target, taken over as stored and then repaired."""
    wh, s = new_warehouse(spark), table_settings(spark, data_dir, "employees")
    adopt_target(wh, s, read_table(spark, data_dir, "employee_history"))
    return repair_target(wh, s, ["eff_date", "name", "department", "salary"]).select(*FEED_COLUMNS, *s.history_cols)


# Expected-result SQL (DuckDB); the year 1 stands for "before any time".
HISTORY_REPAIR_SQL = f"""
WITH h AS (
  SELECT DISTINCT employee_id, name, department, salary, eff_date, valid_from,
         coalesce(valid_from, TIMESTAMP '0001-01-01 00:00:00') AS start,
         coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS stop
  FROM ({OPENED_HISTORY_SQL})),
n AS (
  SELECT *, lead(start) OVER (PARTITION BY employee_id ORDER BY start, stop, eff_date NULLS FIRST, name NULLS FIRST,
                              department NULLS FIRST, salary NULLS FIRST) AS following FROM h)
SELECT employee_id, name, department, salary, eff_date, valid_from,
       CASE WHEN following IS NULL THEN TIMESTAMP '9999-12-31 23:59:59' ELSE least(stop, following) END AS valid_to,
       following IS NULL AS is_current
FROM n WHERE following IS NULL OR least(stop, following) > start"""
