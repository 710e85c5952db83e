"""Quality checks over whole tables: not-null, unique, constant, too many missing, duplicate records.

Every check yields rows ``(column_name, check_name, observed, passed)`` where
``passed = true`` always means good. All checks are projections of the shared
per-column counts in :mod:`tidemark.operators.profile`, so a full report costs
one scan and one partially aggregated shuffle plus one for duplicate records.
``group_cols`` runs the checks per dataset (for example per landed file).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.profile import column_stats
from tidemark.session import materialize

CHECK_COLUMNS = ["column_name", "check_name", "observed", "passed"]


def _stats(df: DataFrame, group_cols) -> DataFrame:
    return column_stats(df, group_cols=list(group_cols), numeric=False)


def _listed(stats: DataFrame, cols: list[str] | None) -> DataFrame:
    return stats if cols is None else stats.where(F.col("column_name").isin(*cols))


def _check(stats: DataFrame, g: list[str], name: str, observed, passed) -> DataFrame:
    return stats.select(*g, "column_name", F.lit(name).alias("check_name"),
                        observed.cast("double").alias("observed"), passed.alias("passed"))


def check_not_null(df: DataFrame, cols: list[str] | None = None, group_cols=(), stats: DataFrame | None = None) -> DataFrame:
    """Number of NULLs per listed column; passes at 0 (an empty input passes)."""
    g = list(group_cols)
    s = _listed(stats if stats is not None else _stats(df, g), cols)
    return _check(s, g, "not_null", F.col("null_count"), F.col("null_count") == 0)


def check_unique(df: DataFrame, cols: list[str] | None = None, group_cols=(), stats: DataFrame | None = None) -> DataFrame:
    """Surplus rows per listed column, NULL counting as one value: one NULL passes, two fail."""
    g = list(group_cols)
    s = _listed(stats if stats is not None else _stats(df, g), cols)
    surplus = F.col("row_count") - (F.col("distinct_count") + F.least(F.col("null_count"), F.lit(1)))
    return _check(s, g, "unique", surplus, surplus == 0)


def check_constant(df: DataFrame, group_cols=(), stats: DataFrame | None = None) -> DataFrame:
    """Distinct non-NULL values per column; fails at exactly one. An all-NULL column passes."""
    g = list(group_cols)
    s = stats if stats is not None else _stats(df, g)
    return _check(s, g, "constant", F.col("distinct_count"), F.col("distinct_count") != 1)


def check_missing(df: DataFrame, threshold: float = 0.3, group_cols=(), stats: DataFrame | None = None) -> DataFrame:
    """Unrounded missing share per column; fails strictly above ``threshold`` (NULL for no rows passes)."""
    g = list(group_cols)
    s = stats if stats is not None else _stats(df, g)
    share = F.try_divide(F.col("null_count").cast("double"), F.col("row_count"))
    return _check(s, g, "too_many_missing", share, share.isNull() | (share <= F.lit(threshold)))


def duplicate_record_count(df: DataFrame, group_cols=()) -> DataFrame:
    """Rows minus distinct rows (NULL equal to NULL), per group."""
    g = list(group_cols)
    cols = [c for c in df.columns if c not in g]
    per_record = df.groupBy(*g, *cols).agg(F.count(F.lit(1)).alias("__n"))
    return per_record.groupBy(*g).agg(
        F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))


def check_duplicate_rows(df: DataFrame, group_cols=(), dup: DataFrame | None = None) -> DataFrame:
    """One row per group: surplus copies of whole records; passes at 0."""
    g = list(group_cols)
    d = dup if dup is not None else duplicate_record_count(df, g)
    observed = F.coalesce(F.col("row_count") - F.col("distinct_rows"), F.lit(0))
    return d.select(*g, F.lit(None).cast("string").alias("column_name"), F.lit("duplicate_rows").alias("check_name"),
                    observed.cast("double").alias("observed"), (observed == 0).alias("passed"))


def suggest_rules(df: DataFrame, group_cols=(), stats: DataFrame | None = None) -> DataFrame:
    """Rules derived from the data: not_null for complete columns, unique for fully distinct ones."""
    g = list(group_cols)
    s = stats if stats is not None else _stats(df, g)
    not_null = s.where(F.col("null_count") == 0).select(*g, "column_name", F.lit("not_null").alias("rule"))
    unique = s.where(F.col("distinct_count") == F.col("row_count")).select(*g, "column_name", F.lit("unique").alias("rule"))
    return not_null.unionByName(unique)


def quality_report(df: DataFrame, not_null: list[str] | None = None, unique: list[str] | None = None,
                   threshold: float = 0.3, group_cols=()) -> DataFrame:
    """Rule checks (listed or derived), constant and missing checks for every column, and the duplicate check.

    A rule list of None means the rules :func:`suggest_rules` derives, per group.
    """
    g = list(group_cols)
    return quality_report_from(df, _stats(df, g), duplicate_record_count(df, g), not_null, unique, threshold, g)


def quality_report_from(df: DataFrame | None, s: DataFrame, dup: DataFrame, not_null: list[str] | None,
                        unique: list[str] | None, threshold: float, group_cols=()) -> DataFrame:
    """:func:`quality_report` from per-column stats and duplicate counts computed elsewhere.

    The stats (one row per dataset and column) feed every check, so they are
    computed once into the checkpoint folder first.
    """
    g = list(group_cols)
    s = materialize(s)
    parts = []
    rules = suggest_rules(df, g, s)
    if not_null is None:
        chosen = s.join(rules.where(F.col("rule") == "not_null").select(*g, "column_name"), [*g, "column_name"], "left_semi")
        parts.append(check_not_null(df, None, g, chosen))
    else:
        parts.append(check_not_null(df, not_null, g, s))
    if unique is None:
        chosen = s.join(rules.where(F.col("rule") == "unique").select(*g, "column_name"), [*g, "column_name"], "left_semi")
        parts.append(check_unique(df, None, g, chosen))
    else:
        parts.append(check_unique(df, unique, g, s))
    parts.append(check_constant(df, g, s))
    parts.append(check_missing(df, threshold, g, s))
    parts.append(check_duplicate_rows(df, g, dup))
    return reduce(DataFrame.unionByName, parts)
