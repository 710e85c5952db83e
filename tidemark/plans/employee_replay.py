"""Replays of the employee files in landing order (modified_at, then file_id), each at its own load time.

All of them run the set-based replay in :mod:`tidemark.operators.replay`: one
job for any number of files, with the same result as loading the files one
after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.integrity import history_as_of
from tidemark.operators.replay import Replay, replay_history
from tidemark.plans.employee_history import opened_history
from tidemark.plans.employee_reports import FEED_COLUMNS, clean_feed_strings, read_table, table_settings
from tidemark.settings import LoadSettings

CHANGES_FROM = "2024-04-01 00:00:00"
CHANGES_TO = "2024-10-01 00:00:00"


def employee_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee record, cleaned, with its file id and load time (the file's modified_at)."""
    rows = read_table(spark, data_dir, "employee_rows")
    files = read_table(spark, data_dir, "landed_files").select("file_id", F.col("modified_at").alias("load_ts"))
    return clean_feed_strings(rows).join(files, "file_id") \
        .select("file_id", "load_ts", *FEED_COLUMNS)


def replay_employee_files(spark: SparkSession, data_dir: str, initial: DataFrame | None,
                          s: LoadSettings | None = None) -> Replay:
    s = s or table_settings(spark, data_dir, "employees")
    return replay_history(initial, employee_batches(spark, data_dir), s.business_keys, s.order_by,
                          s.tracked_columns(FEED_COLUMNS), valid_from=s.valid_from_col, valid_to=s.valid_to_col,
                          is_current=s.is_current_col, end_of_time=s.end_of_time, effective="eff_date")


def employee_rebuild_history(spark, data_dir):
    """The employees history rebuilt from nothing by replaying every employee file."""
    return replay_employee_files(spark, data_dir, None).history


def employee_replayed_target(spark, data_dir):
    """The stored employees history (legacy rows opened) with every employee file merged in order."""
    s = table_settings(spark, data_dir, "employees")
    return replay_employee_files(spark, data_dir, opened_history(spark, data_dir, s), s).history


def employee_batch_change_summary(spark, data_dir):
    """Per employee file: records, NULL keys, repeats, and new / changed / unchanged keys and closed versions."""
    s = table_settings(spark, data_dir, "employees")
    r = replay_employee_files(spark, data_dir, opened_history(spark, data_dir, s), s)
    per_key = r.winners.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if("new_key").alias("new_keys"),
        F.count_if("unchanged").alias("unchanged_keys"),
        F.sum("versions_closed").alias("versions_closed"))
    rows = read_table(spark, data_dir, "employee_rows")
    per_record = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
    raw = per_record.groupBy("file_id").agg(
        F.sum("__n").alias("records"), F.sum(F.when(F.col("employee_id").isNull(), F.col("__n")).otherwise(0))
        .alias("null_keys"), (F.sum("__n") - F.count(F.lit(1))).alias("repeated_records"))
    files = read_table(spark, data_dir, "landed_files").select("file_id", F.col("modified_at").alias("load_ts"))
    out = raw.join(files, "file_id").join(per_key, "file_id", "left")
    keys = F.coalesce(F.col("keys"), F.lit(0))
    new = F.coalesce(F.col("new_keys"), F.lit(0))
    same = F.coalesce(F.col("unchanged_keys"), F.lit(0))
    return out.select("file_id", "load_ts", *[F.col(c).cast("bigint").alias(c) for c in
                                              ("records", "null_keys", "repeated_records")],
                      keys.cast("bigint").alias("keys"), new.cast("bigint").alias("new_keys"),
                      (keys - new - same).cast("bigint").alias("changed_keys"), same.cast("bigint").alias("unchanged_keys"),
                      F.coalesce(F.col("versions_closed"), F.lit(0)).cast("bigint").alias("versions_closed"))


def employee_late_rows(spark, data_dir):
    """Winning records that closed a version with a later effective date: arrival order wins."""
    s = table_settings(spark, data_dir, "employees")
    r = replay_employee_files(spark, data_dir, opened_history(spark, data_dir, s), s)
    late = r.winners.where((F.col("versions_closed") > 0) & F.col("eff_date").isNotNull()
                           & F.col("replaced_eff_date").isNotNull()
                           & (F.col("replaced_eff_date") > F.col("eff_date")))
    return late.select("file_id", "employee_id", "eff_date", "replaced_eff_date")


def employee_history_changes_between(spark, data_dir, t1: str = CHANGES_FROM, t2: str = CHANGES_TO):
    """Per employee valid at ``t2``: the version at ``t1`` against the one at ``t2``, with the changed attributes."""
    s = table_settings(spark, data_dir, "employees")
    hist = employee_rebuild_history(spark, data_dir)
    tracked = s.tracked_columns(FEED_COLUMNS)
    before = history_as_of(hist, t1, s.valid_from_col, s.valid_to_col).select(
        "employee_id", *[F.col(c).alias(f"{c}_before") for c in tracked])
    after = history_as_of(hist, t2, s.valid_from_col, s.valid_to_col).select(
        "employee_id", *[F.col(c).alias(f"{c}_after") for c in tracked])
    j = after.join(before.withColumn("__had", F.lit(True)), "employee_id", "left")
    diffs = F.filter(F.array(*[F.when(~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")), F.lit(c))
                               for c in sorted(tracked)]), lambda x: x.isNotNull())
    change = (F.when(F.col("__had").isNull(), F.lit("added"))
              .when(F.size(diffs) > 0, F.lit("changed")).otherwise(F.lit("unchanged")))
    return j.select("employee_id", *[f"{c}_before" for c in tracked], *[f"{c}_after" for c in tracked],
                    change.alias("change"),
                    F.when(F.col("__had").isNull(), F.array().cast("array<string>")).otherwise(diffs)
                    .alias("changed_columns"))


# Expected-result SQL (DuckDB): per file and key the newest cleaned record; a version opens at a key's
# first file and wherever name, department or salary differ from the key's previous file.
REBUILD_HISTORY_SQL = r"""
WITH b AS (
  SELECT r.file_id, f.modified_at AS load_ts, r.employee_id,
         nullif(regexp_replace(r.name, '[ \t\n\r\f\v]+$', ''), '') AS name,
         nullif(regexp_replace(r.department, '[ \t\n\r\f\v]+$', ''), '') AS department,
         r.salary, r.eff_date
  FROM employee_rows r JOIN landed_files f USING (file_id) WHERE r.employee_id IS NOT NULL),
w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id, employee_id ORDER BY eff_date DESC NULLS LAST,
                        name DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST) AS rn FROM b)
  WHERE rn = 1),
s AS (
  SELECT *, lag(name) OVER k AS pn, lag(department) OVER k AS pd, lag(salary) OVER k AS ps,
         row_number() OVER k AS pos
  FROM w WINDOW k AS (PARTITION BY employee_id ORDER BY load_ts, file_id)),
v AS (
  SELECT * FROM s WHERE pos = 1 OR pn IS DISTINCT FROM name OR pd IS DISTINCT FROM department
                        OR ps IS DISTINCT FROM salary)
SELECT employee_id, name, department, salary, eff_date, load_ts AS valid_from,
       coalesce(lead(load_ts) OVER k, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
       lead(load_ts) OVER k IS NULL AS is_current
FROM v WINDOW k AS (PARTITION BY employee_id ORDER BY load_ts, file_id)"""

HISTORY_CHANGES_BETWEEN_SQL = f"""
WITH h AS ({REBUILD_HISTORY_SQL}),
a AS (SELECT * FROM h WHERE valid_from <= TIMESTAMP '2024-10-01 00:00:00' AND TIMESTAMP '2024-10-01 00:00:00' < valid_to),
b AS (SELECT * FROM h WHERE valid_from <= TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00' < valid_to)
SELECT a.employee_id, b.name AS name_before, b.department AS department_before, b.salary AS salary_before,
       a.name AS name_after, a.department AS department_after, a.salary AS salary_after,
       CASE WHEN b.employee_id IS NULL THEN 'added'
            WHEN b.name IS DISTINCT FROM a.name OR b.department IS DISTINCT FROM a.department
                 OR b.salary IS DISTINCT FROM a.salary THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN b.employee_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
            CASE WHEN b.department IS DISTINCT FROM a.department THEN 'department' END,
            CASE WHEN b.name IS DISTINCT FROM a.name THEN 'name' END,
            CASE WHEN b.salary IS DISTINCT FROM a.salary THEN 'salary' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM a LEFT JOIN b USING (employee_id)"""
