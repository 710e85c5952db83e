"""SCD Type 2 history operators.

A history table holds every version of every business key: the attribute
columns plus ``valid_from`` / ``valid_to`` (load times, half-open) and an
``is_current`` flag. A merge compares each key's *current* version with the
key's newest record in the incoming batch; a changed key is closed and
reopened, a new key is opened, everything else is left alone.

Plan shape: the batch is reduced to one row per key with a partial
(map-side) ``max(struct)`` aggregate, so a hot key costs one row per task
before the shuffle. Only current rows meet the batch, in one left join that
flags each current row as closed, kept or equal to its batch record; the rows
to open are the batch records whose key has no equal row, an anti join between
two sets no larger than the batch. The closed part of the history is carried
over without a shuffle. When the caller has checked that the reduced batch is
small, the left join broadcasts it and the history is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.settings import END_OF_TIME

TS = "timestamp_ntz"


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from text such as ``2024-01-01 00:00:00`` (or a datetime)."""
    if isinstance(value, Column):
        return value.cast(TS)
    return F.lit(str(value)).cast(TS)


def add_history_columns(df: DataFrame, valid_from: str = "valid_from", valid_to: str = "valid_to",
                        is_current: str = "is_current", end_of_time: str = END_OF_TIME) -> DataFrame:
    """Add whichever history columns are missing and open rows written before they existed.

    A row whose current flag is NULL is a legacy row: it becomes current with
    ``valid_to`` at the end of time and keeps a NULL ``valid_from`` (start unknown).
    Where ``valid_to`` is missing, all current rows get the end of time.
    """
    cols = df.columns
    adds = {}
    if valid_from not in cols:
        adds[valid_from] = F.lit(None).cast(TS)
    if valid_to not in cols:
        adds[valid_to] = F.lit(None).cast(TS)
    if is_current not in cols:
        adds[is_current] = F.lit(None).cast("boolean")
    if adds:
        df = df.withColumns(adds)
    opened = F.col(is_current).isNull() | (F.col(is_current) & F.lit(valid_to in adds))
    return df.withColumns({
        valid_to: F.when(opened, ts_literal(end_of_time)).otherwise(F.col(valid_to)),
        is_current: F.coalesce(F.col(is_current), F.lit(True)),
    })


def current_rows(history: DataFrame, is_current: str = "is_current") -> DataFrame:
    """The open versions; a key with two open rows keeps both."""
    return history.where(F.col(is_current))


def row_fingerprint(df: DataFrame, tracked: list[str], name: str = "fingerprint") -> DataFrame:
    """Append an MD5 of the tracked values, equal exactly when the values are (NULL equal to NULL).

    The digest covers JSON of the named fields with NULLs written out, so
    position and NULLs count and no separator can collide.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in tracked]), {"ignoreNullFields": "false"})
    return df.withColumn(name, F.md5(payload))


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str],
                   tie_break: list[str] | None = None) -> DataFrame:
    """The newest record of each key: greatest ``order_by``, then ``tie_break``, then the other columns.

    NULL sorts lowest in every position and text compares by code point, so the
    winner does not depend on input order, repeats or partitioning. Rows with a
    NULL key are dropped. Implemented as ``max(struct(...))`` per key, which
    Spark aggregates partially before the shuffle.
    """
    tie_break = list(tie_break or [])
    lead = list(order_by) + [c for c in tie_break if c not in order_by]
    rest = [c for c in df.columns if c not in keys and c not in lead]
    ranked = lead + rest
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    winners = (df.where(has_key)
               .groupBy(*keys)
               .agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("__winner")))
    return winners.select(*[F.col(k) for k in keys], *[F.col("__winner")[c].alias(c) for c in ranked]) \
        .select(*df.columns)


def _hash_text(prefix: str, tracked: list[str]) -> Column:
    parts = []
    for i, c in enumerate(tracked):
        if i:
            parts.append(F.lit("||"))
        parts.append(F.col(f"{prefix}{c}").cast("string"))
    return F.md5(F.concat(*parts))


def differs(left: str, right: str, tracked: list[str], null_safe: bool = True) -> Column:
    """Whether two rows, their tracked columns prefixed ``left`` and ``right``, hold different versions.

    Null-safe: any tracked value differs, NULL equal to NULL. Hash mode: the
    MD5 of ``a || '||' || b ...`` differs, and a NULL anywhere hides the change.
    """
    if null_safe:
        same = reduce(lambda a, b: a & b,
                      [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in tracked])
        return ~same
    lh, rh = _hash_text(left, tracked), _hash_text(right, tracked)
    return lh.isNotNull() & rh.isNotNull() & (lh != rh)


def _prefixed(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def _key_match(keys: list[str], left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}{k}") == F.col(f"{right}{k}") for k in keys])


def changed_rows(current: DataFrame, latest: DataFrame, keys: list[str], tracked: list[str],
                 null_safe: bool = True) -> DataFrame:
    """Current rows whose key is in the batch with different tracked values (a semi join)."""
    b = _prefixed(latest, keys + tracked, "__b_")
    cur = _prefixed(current, current.columns, "__c_")
    cond = _key_match(keys, "__c_", "__b_") & differs("__c_", "__b_", tracked, null_safe)
    out = cur.join(b, cond, "left_semi")
    return out.select(*[F.col(f"__c_{c}").alias(c) for c in current.columns])


def new_or_changed_rows(latest: DataFrame, current: DataFrame, keys: list[str], tracked: list[str],
                        null_safe: bool = True) -> DataFrame:
    """Batch rows with no equal current row of their key (an anti join); new keys included."""
    c = _prefixed(current, keys + tracked, "__c_")
    b = _prefixed(latest, latest.columns, "__b_")
    cond = _key_match(keys, "__b_", "__c_") & ~differs("__b_", "__c_", tracked, null_safe)
    out = b.join(c, cond, "left_anti")
    return out.select(*[F.col(f"__b_{col}").alias(col) for col in latest.columns])


def expire_versions(current: DataFrame, latest: DataFrame, keys: list[str], tracked: list[str],
                    load_ts, valid_to: str = "valid_to", is_current: str = "is_current",
                    null_safe: bool = True) -> DataFrame:
    """The current rows the batch changes, closed at ``load_ts``."""
    return changed_rows(current, latest, keys, tracked, null_safe).withColumns({
        valid_to: ts_literal(load_ts), is_current: F.lit(False)})


def insert_versions(current: DataFrame, latest: DataFrame, keys: list[str], tracked: list[str],
                    load_ts, valid_from: str = "valid_from", valid_to: str = "valid_to",
                    is_current: str = "is_current", end_of_time: str = END_OF_TIME,
                    null_safe: bool = True) -> DataFrame:
    """New current versions for batch rows that are new or changed, open from ``load_ts``."""
    return new_or_changed_rows(latest, current, keys, tracked, null_safe).withColumns({
        valid_from: ts_literal(load_ts), valid_to: ts_literal(end_of_time), is_current: F.lit(True)})


@dataclass
class MergeReport:
    """What a merge used: business keys and the compared attributes."""

    business_keys: list[str]
    tracked: list[str]
    load_ts: str


def whole_rows(df: DataFrame) -> DataFrame:
    """The same rows; whatever later steps use of them, all columns are computed below this point."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _validate(batch_cols: list[str], keys: list[str], tracked: list[str]) -> None:
    if not keys:
        raise ValueError("business keys must not be empty")
    missing = [k for k in keys if k not in batch_cols]
    if missing:
        raise ValueError(f"business key columns missing from the batch: {missing}")
    if not tracked:
        raise ValueError("the table has no attribute columns to compare")
    absent = [c for c in tracked if c not in batch_cols]
    if absent:
        raise ValueError(f"tracked columns missing from the batch: {absent}")


def scd2_upsert(history: DataFrame | None, batch: DataFrame, keys: list[str], order_by: list[str],
                load_ts, tracked: list[str] | None = None, end_of_time: str = END_OF_TIME,
                null_safe: bool = True, valid_from: str = "valid_from", valid_to: str = "valid_to",
                is_current: str = "is_current", tie_break: list[str] | None = None,
                latest_ready: bool = False) -> tuple[DataFrame, MergeReport]:
    """Merge one batch into a history as SCD Type 2 and return the whole new history.

    ``history`` None (or a table without history columns) is a first load.
    ``tracked`` defaults to every attribute except ``order_by``; an empty key
    list or a table without attributes is refused. Closing and opening share
    the single ``load_ts``. ``latest_ready`` says the batch is already one row
    per key with no NULL key; ``load_ts`` may then be its column ``__load_ts``.
    """
    hist_cols = [valid_from, valid_to, is_current]
    data_cols = [c for c in batch.columns if c not in (*hist_cols, "__load_ts")]
    attrs = [c for c in data_cols if c not in keys]
    if tracked is None:
        tracked = [c for c in attrs if c not in order_by]
    _validate(data_cols, keys, tracked)
    latest = batch if latest_ready else latest_per_key(batch.select(*data_cols), keys, order_by, tie_break)
    latest = latest.select(*data_cols, ts_literal(load_ts).alias("__load_ts"))

    if history is None:
        history = batch.select(*data_cols).limit(0).withColumns({
            valid_from: F.lit(None).cast(TS), valid_to: F.lit(None).cast(TS),
            is_current: F.lit(None).cast("boolean")})
    hist = add_history_columns(history, valid_from, valid_to, is_current, end_of_time)
    out_cols = data_cols + hist_cols
    hist = hist.select(*out_cols)

    closed_before = hist.where(~F.col(is_current))
    cur = hist.where(F.col(is_current))

    # Both uses of the join, and both of the batch, keep all columns, so that Spark finds the same shuffles in them and does
    # each once: large histories and batches move once per merge.
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    b = whole_rows(latest.select(*[F.col(k) for k in keys], *[F.col(c).alias(f"__b_{c}") for c in attrs], "__load_ts")).where(has_key)
    marked = whole_rows(cur.join(b, keys, "left"))
    close = F.col("__load_ts").isNotNull() & differs("", "__b_", tracked, null_safe)
    kept_or_closed = marked.select(
        *[F.col(c) for c in data_cols],
        F.col(valid_from),
        F.when(close, F.col("__load_ts")).otherwise(F.col(valid_to)).alias(valid_to),
        F.when(close, F.lit(False)).otherwise(F.col(is_current)).alias(is_current),
    )
    # Keys with a current row equal to their batch record need no new version. They are
    # about as many as the batch has at most, so the anti join stays small.
    same = F.col("__load_ts").isNotNull() & ~differs("", "__b_", tracked, null_safe)
    equal_keys = marked.where(same).select(*keys)
    opened = whole_rows(b.join(equal_keys, keys, "left_anti")).select(
        *[F.col(k) for k in keys], *[F.col(f"__b_{c}").alias(c) for c in attrs], F.col("__load_ts").alias(valid_from),
        ts_literal(end_of_time).alias(valid_to), F.lit(True).alias(is_current))
    result = closed_before.unionByName(kept_or_closed).unionByName(opened.select(*out_cols))
    return result, MergeReport(list(keys), list(tracked), str(load_ts))
