"""Reports over the employee feed: the records of every employee file, without the file id.

Each function takes the folder that holds the feed's tables and returns a
DataFrame; nothing is collected. The feed is read with only the columns a
report needs, so Parquet column pruning applies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.clean import clean_strings
from tidemark.operators import keys, profile, quality
from tidemark.operators.history import row_fingerprint
from tidemark.settings import LoadSettings, read_settings

FEED_COLUMNS = ["employee_id", "name", "department", "salary", "eff_date"]
TEXT_COLUMNS = ["name", "department"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def employee_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """employee_rows without file_id: the five record columns, repeats kept."""
    return read_table(spark, data_dir, "employee_rows").select(*FEED_COLUMNS)


def table_settings(spark: SparkSession, data_dir: str, table: str) -> LoadSettings:
    return read_settings(read_table(spark, data_dir, "load_settings"))[table]


def clean_feed_strings(df: DataFrame, cols: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Trailing white space removed from the text columns, then empty text NULL; other columns copied."""
    return clean_strings(df, cols)


def employee_table_shape(spark, data_dir):
    return profile.table_shape(employee_feed(spark, data_dir))


def employee_missing_ratio(spark, data_dir):
    return profile.missing_ratio(employee_feed(spark, data_dir))


def employee_distinct_counts(spark, data_dir):
    return profile.distinct_counts(employee_feed(spark, data_dir))


def employee_numeric_summary(spark, data_dir):
    return profile.numeric_summary(employee_feed(spark, data_dir))


def employee_profile(spark, data_dir):
    return profile.profile(employee_feed(spark, data_dir))


def employee_approx_numeric_summary(spark, data_dir):
    return profile.approx_numeric_summary(employee_feed(spark, data_dir))


def employee_approx_distinct_counts(spark, data_dir):
    return profile.approx_distinct_counts(employee_feed(spark, data_dir))


def employee_check_not_null(spark, data_dir):
    return quality.check_not_null(employee_feed(spark, data_dir), FEED_COLUMNS)


def employee_check_unique(spark, data_dir):
    return quality.check_unique(employee_feed(spark, data_dir), FEED_COLUMNS)


def employee_check_constant(spark, data_dir):
    return quality.check_constant(employee_feed(spark, data_dir))


def employee_check_missing(spark, data_dir):
    s = table_settings(spark, data_dir, "employees")
    return quality.check_missing(employee_feed(spark, data_dir), s.missing_threshold)


def employee_check_duplicate_rows(spark, data_dir):
    return quality.check_duplicate_rows(employee_feed(spark, data_dir))


def employee_suggest_rules(spark, data_dir):
    return quality.suggest_rules(employee_feed(spark, data_dir))


def employee_drop_duplicate_rows(spark, data_dir):
    return keys.drop_duplicate_rows(employee_feed(spark, data_dir))


def employee_dedup_stats(spark, data_dir):
    return keys.dedup_stats(employee_feed(spark, data_dir))


def employee_clean_strings(spark, data_dir):
    return clean_feed_strings(read_table(spark, data_dir, "employee_rows"))


def employee_row_fingerprint(spark, data_dir):
    s = table_settings(spark, data_dir, "employees")
    rows = read_table(spark, data_dir, "employee_rows")
    return row_fingerprint(rows, s.tracked_columns(FEED_COLUMNS))


def employee_sample_rows(spark, data_dir):
    """The first N records in landing order of their file, then by every column, as CSV lines."""
    from tidemark.operators.sample import sample_rows

    s = table_settings(spark, data_dir, "employees")
    rows = read_table(spark, data_dir, "employee_rows")
    files = read_table(spark, data_dir, "landed_files").select("file_id", "modified_at")
    ordered = rows.join(files, "file_id", "left")
    order = ["modified_at", "file_id", "employee_id", "eff_date", "name", "department", "salary"]
    return sample_rows(ordered, FEED_COLUMNS, order, s.sample_rows)


# Expected-result SQL (DuckDB, tables registered as views under their names) that
# states what each report returns, used by the tests to check the Spark plans.

FEED_VIEW = "(SELECT employee_id, name, department, salary, eff_date FROM employee_rows)"

TABLE_SHAPE_SQL = f"SELECT count(*)::BIGINT AS row_count, 5::INT AS column_count FROM {FEED_VIEW}"

_UNPIVOT = f"""
WITH feed AS {FEED_VIEW},
cells AS (
  SELECT 'employee_id' AS column_name, 1 AS position, CAST(employee_id AS VARCHAR) AS v FROM feed
  UNION ALL SELECT 'name', 2, name FROM feed
  UNION ALL SELECT 'department', 3, department FROM feed
  UNION ALL SELECT 'salary', 4, CAST(salary AS VARCHAR) FROM feed
  UNION ALL SELECT 'eff_date', 5, CAST(eff_date AS VARCHAR) FROM feed
)"""

MISSING_RATIO_SQL = _UNPIVOT + """
SELECT column_name, position::INT AS position,
       round_even(count_if(v IS NULL)::DOUBLE / count(*) * 1000, 0) / 1000 AS missing_ratio
FROM cells GROUP BY column_name, position"""

DISTINCT_COUNTS_SQL = _UNPIVOT + """
SELECT column_name, position::INT AS position, count(DISTINCT v)::BIGINT AS distinct_count
FROM cells GROUP BY column_name, position"""

_NUMERIC = f"""
WITH feed AS {FEED_VIEW},
nums AS (
  SELECT 'employee_id' AS column_name, employee_id::DOUBLE AS x FROM feed
  UNION ALL SELECT 'salary', salary::DOUBLE FROM feed
)"""

NUMERIC_SUMMARY_SQL = _NUMERIC + """
SELECT column_name, count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM nums GROUP BY column_name"""

CHECK_NOT_NULL_SQL = _UNPIVOT + """
SELECT column_name, 'not_null' AS check_name, count_if(v IS NULL)::DOUBLE AS observed,
       count_if(v IS NULL) = 0 AS passed
FROM cells GROUP BY column_name"""

CHECK_UNIQUE_SQL = _UNPIVOT + """
SELECT column_name, 'unique' AS check_name,
       (count(*) - count(DISTINCT v) - least(count_if(v IS NULL), 1))::DOUBLE AS observed,
       (count(*) - count(DISTINCT v) - least(count_if(v IS NULL), 1)) = 0 AS passed
FROM cells GROUP BY column_name"""

CHECK_CONSTANT_SQL = _UNPIVOT + """
SELECT column_name, 'constant' AS check_name, count(DISTINCT v)::DOUBLE AS observed,
       count(DISTINCT v) <> 1 AS passed
FROM cells GROUP BY column_name"""

CHECK_MISSING_SQL = _UNPIVOT + """
SELECT column_name, 'too_many_missing' AS check_name,
       count_if(v IS NULL)::DOUBLE / count(*) AS observed,
       count_if(v IS NULL)::DOUBLE / count(*) <= (SELECT missing_threshold FROM load_settings
                                                   WHERE table_name = 'employees') AS passed
FROM cells GROUP BY column_name"""

CHECK_DUPLICATE_ROWS_SQL = f"""
SELECT NULL::VARCHAR AS column_name, 'duplicate_rows' AS check_name,
       ((SELECT count(*) FROM {FEED_VIEW}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {FEED_VIEW})))::DOUBLE AS observed,
       ((SELECT count(*) FROM {FEED_VIEW}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {FEED_VIEW}))) = 0 AS passed"""

SUGGEST_RULES_SQL = _UNPIVOT + """
SELECT column_name, 'not_null' AS rule FROM cells GROUP BY column_name HAVING count_if(v IS NULL) = 0
UNION ALL
SELECT column_name, 'unique' FROM cells GROUP BY column_name HAVING count(DISTINCT v) = count(*)"""

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT * FROM {FEED_VIEW}"

DEDUP_STATS_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM {FEED_VIEW}))::BIGINT AS cleaned_rows,
       ((SELECT count(*) FROM {FEED_VIEW}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {FEED_VIEW})))::BIGINT
         AS duplicates_removed"""

CLEAN_STRINGS_SQL = r"""
SELECT file_id, employee_id,
       nullif(regexp_replace(name, '[ \t\n\r\f\v]+$', ''), '') AS name,
       nullif(regexp_replace(department, '[ \t\n\r\f\v]+$', ''), '') AS department,
       salary, eff_date
FROM employee_rows"""



def employee_write_cleaned(spark, data_dir):
    """The de-duplicated employee records written as CSV with a header, then read back with their schema.

    The copy in the temporary zone (below the checkpoint root) replaces that of any earlier run.
    """
    from tidemark.session import checkpoint_root
    from tidemark.sources.files import read_cleaned, replace_cleaned

    rows = read_table(spark, data_dir, "employee_rows")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    folder = replace_cleaned(keys.drop_duplicate_rows(rows), f"{checkpoint_root(spark)}/cleaned/employee_rows")
    return read_cleaned(spark, folder, schema)

_CSV_FIELD = "CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches({c}, '[,\"\r\n]') THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END"

SAMPLE_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY f.modified_at NULLS FIRST, r.file_id NULLS FIRST, r.employee_id NULLS FIRST,
                               r.eff_date NULLS FIRST, r.name NULLS FIRST, r.department NULLS FIRST,
                               r.salary NULLS FIRST) AS INT) AS rank,
       {_CSV_FIELD.format(c="CAST(r.employee_id AS VARCHAR)")} || ',' || {_CSV_FIELD.format(c="r.name")} || ',' ||
       {_CSV_FIELD.format(c="r.department")} || ',' || {_CSV_FIELD.format(c="CAST(r.salary AS VARCHAR)")} || ',' ||
       {_CSV_FIELD.format(c="strftime(r.eff_date, '%Y-%m-%d')")} AS csv_line
FROM employee_rows r LEFT JOIN landed_files f USING (file_id)
ORDER BY rank
LIMIT (SELECT sample_rows FROM load_settings WHERE table_name = 'employees')"""
