"""The employees and payroll tables loaded through staging into their targets.

Each job builds its own warehouse folder below the session's checkpoint root,
so a run never reads or replaces another run's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.inference import widen_decimal
from tidemark.plans.employee_reports import FEED_COLUMNS, read_table, table_settings
from tidemark.plans.loads import adopt_target, ddl_statements, full_load, incremental_load, provision
from tidemark.plans.payroll_reports import candidate_keys, first_payroll_file, infer_table_spec, payroll_records
from tidemark.plans.tables import Warehouse
from tidemark.session import scratch_dir

LOAD_TS = "2025-01-01 00:00:00"


def new_warehouse(spark) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, "warehouse"))


def employee_full_load(spark, data_dir) -> DataFrame:
    """First load of the employees table from the whole employee feed as one batch."""
    wh = new_warehouse(spark)
    s = table_settings(spark, data_dir, "employees")
    batch = read_table(spark, data_dir, "employee_rows").select(*FEED_COLUMNS)
    full_load(wh, s, batch, LOAD_TS, tie_break=s.tracked_columns(FEED_COLUMNS))
    return wh.read(s.target_db, s.table_name)


def employee_incremental_load(spark, data_dir) -> DataFrame:
    """The employee feed merged into the stored employees history (adopted as the target)."""
    wh = new_warehouse(spark)
    s = table_settings(spark, data_dir, "employees")
    adopt_target(wh, s, read_table(spark, data_dir, "employee_history"))
    batch = read_table(spark, data_dir, "employee_rows").select(*FEED_COLUMNS)
    incremental_load(wh, s, batch, LOAD_TS, tie_break=s.tracked_columns(FEED_COLUMNS))
    return wh.read(s.target_db, s.table_name)


def first_payroll_spec(spark, data_dir):
    """Spec (decimals widened to 38 digits) and candidate keys of the first payroll file."""
    fid = first_payroll_file(spark, data_dir)
    if fid is None:
        raise ValueError("no payroll file has landed")
    records = payroll_records(spark, data_dir).where(F.col("file_id") == fid)
    rows = (infer_table_spec(records).select("position", "column_name",
                                             widen_decimal(F.col("data_type")).alias("data_type"))
            .orderBy("position").collect())
    spec = [(r["column_name"], r["data_type"]) for r in rows]
    keys = [r["column_name"] for r in candidate_keys(records).collect()]
    return spec, [c for c, _ in spec if c in keys]


def payroll_provision_tables(spark, data_dir) -> DataFrame:
    """Create the payroll staging and target tables from the first payroll file's inferred spec."""
    wh = new_warehouse(spark)
    s = table_settings(spark, data_dir, "payroll")
    spec, keys = first_payroll_spec(spark, data_dir)
    return provision(wh, s, spec, keys)


def payroll_generate_ddl(spark, data_dir) -> DataFrame:
    """The DDL text that creates payroll's namespaces and tables, one statement per row."""
    s = table_settings(spark, data_dir, "payroll")
    spec, keys = first_payroll_spec(spark, data_dir)
    statements = ddl_statements(s, spec, keys)
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(statements)], "statement_no int, statement string")


# Expected-result SQL (DuckDB): a first load opens one version per key with the key's newest cleaned record.
FULL_LOAD_SQL = """
SELECT employee_id, name, department, salary, eff_date, TIMESTAMP '2025-01-01 00:00:00' AS valid_from,
       TIMESTAMP '9999-12-31 23:59:59' AS valid_to, true AS is_current
FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY eff_date DESC NULLS LAST,
         name DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST) AS rn
  FROM (SELECT employee_id,
               nullif(regexp_replace(name, '[ \\t\\n\\r\\f\\v]+$', ''), '') AS name,
               nullif(regexp_replace(department, '[ \\t\\n\\r\\f\\v]+$', ''), '') AS department,
               salary, eff_date
        FROM employee_rows WHERE employee_id IS NOT NULL))
WHERE rn = 1"""
