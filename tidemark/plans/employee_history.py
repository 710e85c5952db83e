"""The employees history merged with the employee feed taken as one batch.

The stored history is opened first (legacy rows become current), the feed is
cleaned (trailing blanks removed, empty text NULL), rows without a key are set
aside, and each key's newest record is merged at one load time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import history as H
from tidemark.operators.integrity import history_as_of, history_integrity_check
from tidemark.plans.employee_reports import (FEED_COLUMNS, clean_feed_strings, read_table,
                                             table_settings)
from tidemark.session import materialize
from tidemark.settings import LoadSettings

log = logging.getLogger(__name__)

LOAD_TS = "2025-01-01 00:00:00"
AS_OF = "2022-06-30 00:00:00"


def opened_history(spark: SparkSession, data_dir: str, s: LoadSettings) -> DataFrame:
    hist = read_table(spark, data_dir, "employee_history")
    return H.add_history_columns(hist, s.valid_from_col, s.valid_to_col, s.is_current_col, s.end_of_time) \
        .select(*FEED_COLUMNS, *s.history_cols)


def cleaned_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_feed_strings(read_table(spark, data_dir, "employee_rows").select(*FEED_COLUMNS))


def latest_batch(spark: SparkSession, data_dir: str, s: LoadSettings) -> DataFrame:
    return H.latest_per_key(cleaned_batch(spark, data_dir), s.business_keys, s.order_by,
                            s.tracked_columns(FEED_COLUMNS))


def _context(spark, data_dir):
    s = table_settings(spark, data_dir, "employees")
    return s, s.tracked_columns(FEED_COLUMNS)


def employee_add_history_columns(spark, data_dir):
    s, _ = _context(spark, data_dir)
    return opened_history(spark, data_dir, s)


def employee_current_rows(spark, data_dir):
    s, _ = _context(spark, data_dir)
    return H.current_rows(opened_history(spark, data_dir, s), s.is_current_col)


def employee_latest_per_key(spark, data_dir):
    s, _ = _context(spark, data_dir)
    return latest_batch(spark, data_dir, s)


def employee_changed_rows(spark, data_dir):
    s, tracked = _context(spark, data_dir)
    cur = H.current_rows(opened_history(spark, data_dir, s), s.is_current_col)
    return H.changed_rows(cur, latest_batch(spark, data_dir, s), s.business_keys, tracked)


def employee_new_or_changed_rows(spark, data_dir):
    s, tracked = _context(spark, data_dir)
    cur = H.current_rows(opened_history(spark, data_dir, s), s.is_current_col)
    return H.new_or_changed_rows(latest_batch(spark, data_dir, s), cur, s.business_keys, tracked)


def employee_expire_versions(spark, data_dir):
    s, tracked = _context(spark, data_dir)
    cur = H.current_rows(opened_history(spark, data_dir, s), s.is_current_col)
    return H.expire_versions(cur, latest_batch(spark, data_dir, s), s.business_keys, tracked, LOAD_TS,
                             s.valid_to_col, s.is_current_col)


def employee_insert_versions(spark, data_dir):
    s, tracked = _context(spark, data_dir)
    cur = H.current_rows(opened_history(spark, data_dir, s), s.is_current_col)
    return H.insert_versions(cur, latest_batch(spark, data_dir, s), s.business_keys, tracked, LOAD_TS,
                             s.valid_from_col, s.valid_to_col, s.is_current_col, s.end_of_time)


def _upsert(spark, data_dir, null_safe: bool) -> DataFrame:
    s, tracked = _context(spark, data_dir)
    # The reduced batch feeds both sides of the merge: compute it once.
    latest = materialize(latest_batch(spark, data_dir, s))
    merged, report = H.scd2_upsert(opened_history(spark, data_dir, s), latest,
                              s.business_keys, s.order_by, LOAD_TS, tracked=tracked,
                              end_of_time=s.end_of_time, null_safe=null_safe,
                              valid_from=s.valid_from_col, valid_to=s.valid_to_col,
                              is_current=s.is_current_col, tie_break=tracked,
                              latest_ready=True)
    log.info("employees merged on %s, comparing %s", ", ".join(report.business_keys), ", ".join(report.tracked))
    return merged


def employee_scd2_upsert(spark, data_dir):
    return _upsert(spark, data_dir, True)


def employee_scd2_upsert_hash_mode(spark, data_dir):
    return _upsert(spark, data_dir, False)


def employee_history_as_of(spark, data_dir):
    s, _ = _context(spark, data_dir)
    return history_as_of(opened_history(spark, data_dir, s), AS_OF, s.valid_from_col, s.valid_to_col) \
        .select(*FEED_COLUMNS, s.valid_from_col, s.valid_to_col)


def employee_history_integrity_check(spark, data_dir):
    s, _ = _context(spark, data_dir)
    return history_integrity_check(read_table(spark, data_dir, "employee_history"), s.business_keys,
                                   s.valid_from_col, s.valid_to_col, s.is_current_col)


# Expected-result SQL (DuckDB) for the single-batch merge and its parts.

OPENED_HISTORY_SQL = """
SELECT employee_id, name, department, salary, eff_date, valid_from,
       CASE WHEN is_current IS NULL THEN TIMESTAMP '9999-12-31 23:59:59' ELSE valid_to END AS valid_to,
       coalesce(is_current, true) AS is_current
FROM employee_history"""

LATEST_BATCH_SQL = r"""
SELECT employee_id, name, department, salary, eff_date FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY eff_date DESC NULLS LAST,
         name DESC NULLS LAST, department DESC NULLS LAST, salary DESC NULLS LAST) AS rn
  FROM (SELECT employee_id,
               nullif(regexp_replace(name, '[ \t\n\r\f\v]+$', ''), '') AS name,
               nullif(regexp_replace(department, '[ \t\n\r\f\v]+$', ''), '') AS department,
               salary, eff_date
        FROM employee_rows WHERE employee_id IS NOT NULL))
WHERE rn = 1"""

CURRENT_ROWS_SQL = f"SELECT * FROM ({OPENED_HISTORY_SQL}) WHERE is_current"

CHANGED_ROWS_SQL = f"""
SELECT c.* FROM ({CURRENT_ROWS_SQL}) c
WHERE EXISTS (SELECT 1 FROM ({LATEST_BATCH_SQL}) b WHERE b.employee_id = c.employee_id
              AND (b.name IS DISTINCT FROM c.name OR b.department IS DISTINCT FROM c.department
                   OR b.salary IS DISTINCT FROM c.salary))"""

NEW_OR_CHANGED_ROWS_SQL = f"""
SELECT b.* FROM ({LATEST_BATCH_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM ({CURRENT_ROWS_SQL}) c WHERE b.employee_id = c.employee_id
                  AND b.name IS NOT DISTINCT FROM c.name AND b.department IS NOT DISTINCT FROM c.department
                  AND b.salary IS NOT DISTINCT FROM c.salary)"""

EXPIRE_VERSIONS_SQL = f"""
SELECT employee_id, name, department, salary, eff_date, valid_from,
       TIMESTAMP '2025-01-01 00:00:00' AS valid_to, false AS is_current
FROM ({CHANGED_ROWS_SQL})"""

INSERT_VERSIONS_SQL = f"""
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS valid_from, TIMESTAMP '9999-12-31 23:59:59' AS valid_to,
       true AS is_current
FROM ({NEW_OR_CHANGED_ROWS_SQL})"""

SCD2_UPSERT_SQL = f"""
SELECT * FROM ({OPENED_HISTORY_SQL}) h
WHERE NOT (h.is_current AND EXISTS (SELECT 1 FROM ({LATEST_BATCH_SQL}) b WHERE b.employee_id = h.employee_id
              AND (b.name IS DISTINCT FROM h.name OR b.department IS DISTINCT FROM h.department
                   OR b.salary IS DISTINCT FROM h.salary)))
UNION ALL {EXPIRE_VERSIONS_SQL}
UNION ALL {INSERT_VERSIONS_SQL}"""


def _hash(alias: str) -> str:
    return f"md5({alias}.name || '||' || {alias}.department || '||' || CAST({alias}.salary AS VARCHAR))"


SCD2_UPSERT_HASH_MODE_SQL = f"""
WITH h AS ({OPENED_HISTORY_SQL}), b AS ({LATEST_BATCH_SQL}),
closing AS (
  SELECT c.* FROM h c WHERE c.is_current AND EXISTS (
    SELECT 1 FROM b WHERE b.employee_id = c.employee_id AND {_hash('b')} <> {_hash('c')}))
SELECT * FROM h WHERE NOT (is_current AND EXISTS (
    SELECT 1 FROM b WHERE b.employee_id = h.employee_id AND {_hash('b')} <> {_hash('h')}))
UNION ALL
SELECT employee_id, name, department, salary, eff_date, valid_from, TIMESTAMP '2025-01-01 00:00:00', false
FROM closing
UNION ALL
SELECT b.*, TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59', true FROM b
WHERE NOT EXISTS (SELECT 1 FROM h c WHERE c.is_current AND c.employee_id = b.employee_id
                  AND NOT coalesce({_hash('b')} <> {_hash('c')}, false))"""

HISTORY_AS_OF_SQL = f"""
SELECT employee_id, name, department, salary, eff_date, valid_from, valid_to FROM ({OPENED_HISTORY_SQL})
WHERE (valid_from IS NULL OR valid_from <= TIMESTAMP '2022-06-30 00:00:00')
  AND TIMESTAMP '2022-06-30 00:00:00' < valid_to"""

HISTORY_INTEGRITY_CHECK_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS rid FROM employee_history),
per_key AS (
  SELECT employee_id, sum(CASE WHEN is_current THEN 1 ELSE 0 END)::BIGINT AS open_versions,
         sum(CASE WHEN is_current IS NULL THEN 1 ELSE 0 END)::BIGINT AS legacy_rows,
         sum(CASE WHEN valid_to <= valid_from THEN 1 ELSE 0 END)::BIGINT AS bad_bounds, count(*) AS n
  FROM r GROUP BY employee_id),
dist AS (SELECT employee_id, count(*) AS d FROM (SELECT DISTINCT employee_id, name, department, salary, eff_date,
         valid_from, valid_to, is_current FROM employee_history) GROUP BY employee_id),
ov AS (SELECT a.employee_id, count(*)::BIGINT AS "overlaps" FROM r a JOIN r b
         ON a.employee_id = b.employee_id AND a.rid < b.rid
        WHERE a.valid_from IS NOT NULL AND a.valid_to IS NOT NULL AND b.valid_from IS NOT NULL
          AND b.valid_to IS NOT NULL AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to
          AND a.valid_from < a.valid_to AND b.valid_from < b.valid_to
        GROUP BY a.employee_id)
SELECT p.employee_id, open_versions, legacy_rows, coalesce("overlaps", 0)::BIGINT AS "overlaps",
       (n - d)::BIGINT AS duplicate_rows, bad_bounds
FROM per_key p JOIN dist USING (employee_id) LEFT JOIN ov USING (employee_id)
WHERE open_versions <> 1 OR legacy_rows > 0 OR coalesce("overlaps", 0) > 0 OR n - d > 0 OR bad_bounds > 0"""
