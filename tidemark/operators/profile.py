"""Column profiling: shape, missing shares, distinct counts and numeric summaries.

All statistics come from one long-form table of value counts per
``(dataset, column, value)``: the input is unpivoted once (narrow rows of
column name, text form and numeric form), aggregated with partial map-side
combining, and every report is a projection of that table. Passing
``group_cols`` (for example ``["file_id"]``) profiles many datasets in the same
job, one result row per dataset and column.

Exact quartiles rank each numeric column's distinct values after range
partitioning them, so ranking is spread over many tasks however many distinct
values a column has. :func:`approx_numeric_summary` swaps that for
``percentile_approx`` (one sketch per column, no ranking) on very large inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import materialize

QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame, columns: list[str] | None = None) -> list[str]:
    """Columns of an integer, decimal or floating type."""
    columns = columns or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return [c for c in columns if isinstance(types[c], T.NumericType)]


def _as_number(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    v = F.col(c).cast("double")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(F.col(c)), v)
    return v


def _as_text(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        # Floating values are compared by value (their number form), not as text.
        return F.lit(None).cast("string")
    if isinstance(dt, (T.MapType,)):
        return F.to_json(F.map_entries(F.col(c)))
    if isinstance(dt, (T.StructType, T.ArrayType)):
        return F.to_json(F.col(c))
    if isinstance(dt, T.BinaryType):
        return F.hex(F.col(c))
    return F.col(c).cast("string")


def unpivot_values(df: DataFrame, columns: list[str] | None = None,
                   group_cols: list[str] | tuple = ()) -> DataFrame:
    """One row per input row and column: group columns, column_name, position, text and number forms.

    NaN counts as missing, as NULL does. Floating columns carry only the number
    form (so -0.0 and 0.0 are one value); other columns carry text, and numeric
    ones also their value as a double.
    """
    columns = list(columns or [c for c in df.columns if c not in group_cols])
    numeric = set(numeric_columns(df, columns))
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            _as_text(df, c).alias("text"),
            (_as_number(df, c) if c in numeric else F.lit(None).cast("double")).alias("number"),
            F.lit(c in numeric).alias("is_numeric"),
        )
        for i, c in enumerate(columns)
    ]
    return df.select(*[F.col(g) for g in group_cols], F.inline(F.array(*cells)))


def value_counts(df: DataFrame, columns: list[str] | None = None,
                 group_cols: list[str] | tuple = ()) -> DataFrame:
    """Count of each distinct value per (group, column), NULL included as one value."""
    g = list(group_cols)
    return long_value_counts(unpivot_values(df, columns, g), g)


def long_value_counts(long: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Value counts of data already in long form (group columns, column_name, position, is_numeric, text, number).

    Datasets whose columns differ (files with their own headers) are profiled
    this way in one job.
    """
    g = list(group_cols)
    return (long.groupBy(*g, "column_name", "position", "is_numeric", "text", "number")
            .agg(F.count(F.lit(1)).alias("cnt")))


def long_column_stats(long: DataFrame, group_cols: list[str] | tuple = (), numeric: bool = True) -> DataFrame:
    """:func:`column_stats` for long-form input."""
    g = list(group_cols)
    vc = long_value_counts(long, g)
    if numeric:
        vc = materialize(vc)
    counts = _column_counts(vc, g)
    if not numeric:
        return counts
    return counts.join(_numeric_stats(vc, g, moment_stats(long, g)), [*g, "column_name"], "left")


def profile_from_stats(s: DataFrame, group_cols: list[str] | tuple = (), column_count: Column | None = None,
                       with_column_count: bool = True) -> DataFrame:
    """Profile rows from per-column stats (see :func:`column_stats`)."""
    g = list(group_cols)
    cols = [*g, "column_name", F.col("position").cast("int").alias("position"),
            F.col("row_count").cast("bigint").alias("row_count")]
    if with_column_count:
        cols.append(column_count.cast("int").alias("column_count"))
    cols += [
        round_ratio(F.try_divide(F.col("null_count"), F.col("row_count"))).alias("missing_ratio"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        F.col("is_numeric"),
        F.when(F.col("is_numeric"), F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("count"),
        *[F.col(c).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
    ]
    return s.select(*cols)


def _column_counts(vc: DataFrame, g: list[str]) -> DataFrame:
    missing = F.col("text").isNull() & F.col("number").isNull()
    return (vc.groupBy(*g, "column_name", "position", "is_numeric")
            .agg(F.sum("cnt").alias("row_count"),
                 F.sum(F.when(missing, F.col("cnt")).otherwise(0)).alias("null_count"),
                 F.count_if(~missing).alias("distinct_count")))


def moment_stats(long: DataFrame, g: list[str]) -> DataFrame:
    """count, mean, sample std, min and max per numeric (group, column) from the cells themselves.

    One partially combined aggregation; Spark's variance merges partial states
    stably, with no second pass over the data.
    """
    nums = long.where(F.col("is_numeric") & F.col("number").isNotNull())
    return nums.groupBy(*g, "column_name").agg(
        F.count("number").alias("count"), F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("__std"), F.min("number").alias("min"), F.max("number").alias("max"))


def _numeric_stats(vc: DataFrame, g: list[str], moments: DataFrame) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max per numeric (group, column).

    Moments come from :func:`moment_stats`; quartiles from the value counts.
    Quartiles are exact (linear interpolation between the values at ranks
    floor and ceil of (n-1)p). Ranks come from a range-partitioned copy of the
    distinct values: each partition holds a contiguous slice of the (group,
    column, value) order, a small table of per-partition counts gives each
    slice its starting rank, and the running count is then local to a slice.
    No window holds more than one partition's rows, so a column with billions
    of distinct values is ranked by many tasks, and small columns share tasks.
    """
    key = [*g, "column_name"]
    nums = vc.where(F.col("is_numeric") & F.col("number").isNotNull()).select(*key, "number", "cnt")
    basic = nums.groupBy(*key).agg(F.sum("cnt").alias("n"))
    # Stored with the partition numbers: both uses below must see the same slices.
    ranged = materialize(nums.repartitionByRange(*[F.col(c) for c in key], F.col("number"))
                         .withColumn("__pid", F.spark_partition_id()))
    slices = ranged.groupBy("__pid", *key).agg(F.sum("cnt").alias("__slice"))
    before = Window.partitionBy(*key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("__pid", *key, F.coalesce(F.sum("__slice").over(before), F.lit(0)).alias("__offset"))
    local = Window.partitionBy("__pid", *key).orderBy("number").rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    ranked = (ranged.select("__pid", *key, "number", "cnt", F.sum("cnt").over(local).alias("__cum"))
              .join(offsets, ["__pid", *key]).drop("__pid")
              .join(basic.select(*key, "n"), key))
    cum = F.col("__offset") + F.col("__cum")
    start, end = cum - F.col("cnt"), cum - 1
    aggs = []
    for p in QUARTILES:
        pos = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        tag = int(p * 100)
        aggs += [
            F.max(F.when((start <= lo) & (lo <= end), F.col("number"))).alias(f"__lo{tag}"),
            F.max(F.when((start <= hi) & (hi <= end), F.col("number"))).alias(f"__hi{tag}"),
            F.first(pos - lo).alias(f"__fr{tag}"),
        ]
    picks = ranked.groupBy(*key).agg(*aggs)
    stats = moments.join(picks, key)
    out = [*key, F.col("count").cast("bigint").alias("count"), "mean",
           F.when(F.col("count") >= 2, F.col("__std")).alias("std"), "min"]
    for p in QUARTILES:
        tag = int(p * 100)
        out.append((F.col(f"__lo{tag}") + (F.col(f"__hi{tag}") - F.col(f"__lo{tag}")) * F.col(f"__fr{tag}"))
                   .alias(f"q{tag}"))
    out.append("max")
    return stats.select(*out)


def column_stats(df: DataFrame, columns: list[str] | None = None, group_cols: list[str] | tuple = (),
                 numeric: bool = True) -> DataFrame:
    """One row per (group, column): position, row_count, null_count, distinct_count, is_numeric and,
    when ``numeric``, the numeric summary (NULL for other columns)."""
    g = list(group_cols)
    counts = _column_counts(value_counts(df, columns, g), g)
    if not g:
        counts = _every_column(df, columns, counts)
    if not numeric:
        return counts
    numbers = numeric_columns(df, columns or [c for c in df.columns if c not in g])
    if numbers:  # only their values are stored, as only they are ranked
        stats = _numeric_stats(materialize(value_counts(df, numbers, g)), g, moment_stats(unpivot_values(df, numbers, g), g))
    else:
        stats = _empty_summary(df, g)
    return counts.join(stats, [*g, "column_name"], "left")


def _column_list(df: DataFrame, columns: list[str] | None) -> DataFrame:
    """One row per column: column_name, position, is_numeric."""
    columns = list(columns or df.columns)
    numeric = set(numeric_columns(df, columns))
    return df.sparkSession.createDataFrame([(c, i + 1, c in numeric) for i, c in enumerate(columns)],
                                           "column_name string, position int, is_numeric boolean")


def _every_column(df: DataFrame, columns: list[str] | None, counts: DataFrame) -> DataFrame:
    """Keep one row per column even for an empty input (counts 0)."""
    joined = _column_list(df, columns).join(counts.drop("position", "is_numeric"), ["column_name"], "left")
    return joined.select("column_name", "position", "is_numeric",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("row_count", "null_count", "distinct_count")])


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count and column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def round_ratio(c: Column) -> Column:
    """Round a share to three decimals, halves to even."""
    return F.rint(c * 1000) / 1000


def missing_ratio(df: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Share of missing values per column, to three decimals; NULL for an empty input."""
    g = list(group_cols)
    s = column_stats(df, group_cols=g, numeric=False)
    return s.select(*g, "column_name", F.col("position").cast("int").alias("position"),
                    round_ratio(F.try_divide(F.col("null_count"), F.col("row_count"))).alias("missing_ratio"))


def distinct_counts(df: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Exact count of distinct non-NULL values per column; text compares exactly."""
    g = list(group_cols)
    s = column_stats(df, group_cols=g, numeric=False)
    return s.select(*g, "column_name", F.col("position").cast("int").alias("position"),
                    F.col("distinct_count").cast("bigint").alias("distinct_count"))


def numeric_summary(df: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """count, mean, std (sample), min, interpolated quartiles and max of every numeric column."""
    g = list(group_cols)
    cols = numeric_columns(df, [c for c in df.columns if c not in g])
    if not cols:
        return _empty_summary(df, g)
    vc = materialize(value_counts(df, cols, g))
    counts = _column_counts(vc, g)
    counts = (counts if g else _every_column(df, cols, counts)).select(*g, "column_name", "position")
    stats = _numeric_stats(vc, g, moment_stats(unpivot_values(df, cols, g), g))
    out = counts.join(stats, [*g, "column_name"], "left")
    return out.select(*g, "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      *[F.col(c).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")])


def _empty_summary(df: DataFrame, g: list[str]) -> DataFrame:
    spark = df.sparkSession
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in g] +
                       ["column_name string", "count bigint"] +
                       [f"{c} double" for c in ("mean", "std", "min", "q25", "q50", "q75", "max")])
    return spark.createDataFrame([], schema)


def approx_numeric_summary(df: DataFrame, group_cols: list[str] | tuple = (), accuracy: int = 10000) -> DataFrame:
    """As :func:`numeric_summary`, with quartiles from ``percentile_approx`` (rank error about 1/accuracy).

    One aggregation with partial combining; nothing is ranked or sorted.
    """
    g = list(group_cols)
    cols = numeric_columns(df, [c for c in df.columns if c not in g])
    if not cols:
        return _empty_summary(df, g)
    long = unpivot_values(df, cols, g)
    agg = long.groupBy(*g, "column_name", "position").agg(
        F.count("number").alias("count"),
        F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("std"),
        F.min("number").alias("min"),
        F.percentile_approx("number", list(QUARTILES), accuracy).alias("__q"),
        F.max("number").alias("max"),
    )
    if not g:
        agg = _column_list(df, cols).join(agg.drop("position"), ["column_name"], "left").na.fill(0, ["count"])
    return agg.select(*g, "column_name", F.col("count").cast("bigint").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                      F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"),
                      "max")


def approx_distinct_counts(df: DataFrame, group_cols: list[str] | tuple = (), rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column (relative error about ``rsd``)."""
    g = list(group_cols)
    long = unpivot_values(df, [c for c in df.columns if c not in g], g)
    counts = long.groupBy(*g, "column_name", "position").agg(
        F.approx_count_distinct(F.coalesce(F.col("text"), F.col("number").cast("string")), rsd).alias("approx_distinct"))
    if not g:
        counts = _column_list(df, df.columns).join(counts.drop("position"), ["column_name"], "left").na.fill(0, ["approx_distinct"])
    return (counts.select(*g, "column_name", F.col("position").cast("int").alias("position"),
                    F.col("approx_distinct").cast("bigint").alias("approx_distinct")))


def profile(df: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Shape, missing share, distinct count and numeric summary, one row per (group, column)."""
    g = list(group_cols)
    ncols = len([c for c in df.columns if c not in g])
    s = column_stats(df, group_cols=g, numeric=True)
    return profile_from_stats(s, g, F.lit(ncols))
