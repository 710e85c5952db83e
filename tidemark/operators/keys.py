"""Duplicate removal and key discovery.

Keys are always decided on exact counts after whole-record copies are removed,
so one repeated record cannot hide a key. ``group_cols`` runs everything per
dataset (for example per landed file) in one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.profile import column_stats


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each whole record (NULL equal to NULL); partial aggregation removes copies before the shuffle."""
    return df.dropDuplicates()


def dedup_stats(df: DataFrame) -> DataFrame:
    """One row: cleaned_rows (distinct records) and duplicates_removed (rows minus that)."""
    per_record = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_record.agg(F.count(F.lit(1)).alias("cleaned_rows"),
                          F.coalesce(F.sum("__n"), F.lit(0)).alias("__rows")).select(
        F.col("cleaned_rows").cast("bigint"),
        (F.col("__rows") - F.col("cleaned_rows")).cast("bigint").alias("duplicates_removed"))


def candidate_keys(df: DataFrame, group_cols=()) -> DataFrame:
    """Single columns whose distinct non-NULL count equals the record count after de-duplication.

    One NULL disqualifies a column; an empty dataset has no keys.
    """
    g = list(group_cols)
    deduped = df.dropDuplicates()
    s = column_stats(deduped, group_cols=g, numeric=False)
    return (s.where((F.col("row_count") > 0) & (F.col("distinct_count") == F.col("row_count")))
            .select(*g, "column_name", F.col("distinct_count").cast("bigint"), F.col("row_count").cast("bigint")))


def key_violation_count(df: DataFrame, key_cols: list[str], group_cols=()) -> DataFrame:
    """Per group: records whose key holds a NULL or whose key value another record shares."""
    g = list(group_cols)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key_cols])
    per_key = df.groupBy(*g, *key_cols).agg(F.count(F.lit(1)).alias("__n"))
    bad = F.when(any_null | (F.col("__n") > 1), F.col("__n")).otherwise(0)
    return per_key.groupBy(*g).agg(F.sum(bad).cast("bigint").alias("violating_rows"))


def primary_key(df: DataFrame, cols: list[str] | None = None, group_cols=()) -> DataFrame:
    """The key (``cols``, or all candidate keys together) and how many de-duplicated records violate it.

    With ``cols`` None and ``group_cols`` given, each group gets its own
    candidate set; rows then carry their group's key as an array of
    ``(column, value)`` pairs so that one aggregation serves every group.
    """
    g = list(group_cols)
    deduped = df.dropDuplicates()
    data_cols = [c for c in df.columns if c not in g]
    if cols is not None:
        out = key_violation_count(deduped, cols, g)
        return out.select(*g, F.array(*[F.lit(c) for c in cols]).alias("key_columns"),
                          F.coalesce(F.col("violating_rows"), F.lit(0)).cast("bigint").alias("violating_rows"),
                          (F.coalesce(F.col("violating_rows"), F.lit(0)) == 0).alias("is_valid"))
    cands = candidate_keys(df, g)
    order = {c: i for i, c in enumerate(data_cols)}
    if not g:
        # One dataset: its candidate list is a handful of column names.
        found = {r["column_name"] for r in cands.select("column_name").collect()}
        chosen = sorted(found, key=order.get)
        if not chosen:
            return df.sparkSession.createDataFrame(
                [([], 0, True)], "key_columns array<string>, violating_rows bigint, is_valid boolean")
        return primary_key(df, chosen)
    key_lists = cands.groupBy(*g).agg(F.array_sort(F.collect_list(
        F.struct(F.lit(0).alias("_"), F.col("column_name")))).alias("__k"))
    key_lists = key_lists.select(*g, F.transform("__k", lambda x: x["column_name"]).alias("key_columns"))
    # Order the key columns as in the table, not alphabetically.
    pos = F.create_map(*[x for c in data_cols for x in (F.lit(c), F.lit(order[c]))])
    key_lists = key_lists.select(*g, F.array_sort(F.transform("key_columns", lambda c: F.struct(
        pos[c].alias("p"), c.alias("c")))).alias("__k")).select(
        *g, F.transform("__k", lambda x: x["c"]).alias("key_columns"))
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("string").alias("v")) for c in data_cols])
    rows = deduped.join(key_lists, g, "left").select(
        *g, "key_columns",
        F.filter(pairs, lambda x: F.array_contains(F.coalesce(F.col("key_columns"), F.array().cast("array<string>")), x["n"])).alias("__key"))
    per_key = rows.groupBy(*g, "key_columns", "__key").agg(F.count(F.lit(1)).alias("__n"))
    any_null = F.exists("__key", lambda x: x["v"].isNull())
    bad = F.when(F.size("__key") == 0, F.lit(0)).when(any_null | (F.col("__n") > 1), F.col("__n")).otherwise(0)
    out = per_key.groupBy(*g).agg(F.first("key_columns", ignorenulls=True).alias("key_columns"),
                                  F.sum(bad).cast("bigint").alias("violating_rows"))
    return out.select(*g, F.coalesce(F.col("key_columns"), F.array().cast("array<string>")).alias("key_columns"),
                      "violating_rows", (F.col("violating_rows") == 0).alias("is_valid"))


def key_violations(df: DataFrame, key: str, group_cols=()) -> DataFrame:
    """Key values held by more than one de-duplicated record, plus one NULL row when any record lacks the key."""
    g = list(group_cols)
    per_key = df.dropDuplicates().groupBy(*g, key).agg(F.count(F.lit(1)).alias("records"))
    return per_key.where(F.col(key).isNull() | (F.col("records") > 1)).select(
        *g, key, F.col("records").cast("bigint"))
