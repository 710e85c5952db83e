"""Full and incremental loads of one batch into staging and an SCD Type 2 target.

A full load (target absent) checks the raw batch, writes a de-duplicated CSV
copy, infers the table spec, creates staging and target, and merges. An
incremental load replaces staging with the batch and merges it, without
inference. In both, records with a NULL business key are quarantined, the
batch is read back from staging (cutting lineage), only current versions meet
it, and the new target is published in one commit, which leaves versions
closed earlier where they are. A failure before the commit leaves the target
as it was, or absent if this is its first load, and the load can be run again;
replaying the same batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.clean import clean_strings
from tidemark.operators import keys as K
from tidemark.operators import profile as PR
from tidemark.operators import quality as Q
from tidemark.operators.history import add_history_columns, latest_per_key, scd2_upsert
from tidemark.plans.tables import Warehouse, WrittenRows, move_file
from tidemark.session import materialize
from tidemark.settings import LoadSettings
from tidemark.sources.paths import literal_path


@dataclass
class LoadResult:
    """What one load did."""

    table: str
    outcome: str
    rows_read: int
    versions_closed: int
    versions_opened: int
    business_keys: list[str] = field(default_factory=list)
    tracked: list[str] = field(default_factory=list)
    side_outputs: dict[str, str] = field(default_factory=dict)
    null_keys: int = 0
    current_rows: int = 0


def typed_spec(df: DataFrame) -> list[tuple[str, str]]:
    """Spec of an already typed batch: integers widen to bigint, floats to double, others keep their type."""
    out = []
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            name = "bigint"
        elif isinstance(t, (T.FloatType, T.DoubleType)):
            name = "double"
        else:
            name = t.simpleString()
        out.append((f.name, name))
    return out


def clean_batch(batch: DataFrame) -> DataFrame:
    """Trailing white space removed from every text column, then empty text NULL."""
    return clean_strings(batch)


def history_columns(s: LoadSettings) -> list[tuple[str, str]]:
    return [(s.valid_from_col, "timestamp_ntz"), (s.valid_to_col, "timestamp_ntz"), (s.is_current_col, "boolean")]


def ddl_statements(s: LoadSettings, spec: list[tuple[str, str]], key_cols: list[str]) -> list[str]:
    """SQL text that creates both namespaces and tables.

    The primary key is the configured business key, or ``key_cols`` if the table lacks one of its columns; the target
    holds versions, so their start belongs to its key.
    """
    names = [c for c, _ in spec]
    keys = s.business_keys if s.business_keys and all(k in names for k in s.business_keys) else key_cols

    def create(db: str, columns: list[tuple[str, str]], key: list[str]) -> str:
        parts = [f"`{c}` {t.upper()}" for c, t in columns]
        if keys:
            parts.append(f"PRIMARY KEY ({', '.join(f'`{k}`' for k in key)}) NOT ENFORCED")
        return f"CREATE TABLE IF NOT EXISTS `{db}`.`{s.table_name}` ({', '.join(parts)}) USING parquet"

    return [
        f"CREATE SCHEMA IF NOT EXISTS `{s.staging_db}`",
        f"CREATE SCHEMA IF NOT EXISTS `{s.target_db}`",
        create(s.staging_db, spec, keys),
        create(s.target_db, spec + history_columns(s), [*keys, s.valid_from_col]),
    ]


def key_properties(key_cols: list[str]) -> dict[str, str]:
    return {"primary_key": ",".join(key_cols)} if key_cols else {}


def provision(wh: Warehouse, s: LoadSettings, spec: list[tuple[str, str]], key_cols: list[str], with_target: bool = True) -> DataFrame:
    """Create namespaces, staging and target (if absent), save spec and DDL text; return the target's columns.

    A first load creates its target with its first rows instead (``with_target`` False).
    """
    wh.create_table(s.staging_db, s.table_name, spec, key_properties(key_cols))
    if with_target:
        wh.create_table(s.target_db, s.table_name, spec + history_columns(s), key_properties(key_cols))
    rows = [(i + 1, c, t, True, c in key_cols) for i, (c, t) in enumerate(spec)]
    rows += [(len(spec) + j + 1, c, t, False, False) for j, (c, t) in enumerate(history_columns(s))]
    spark = wh.spark
    columns = spark.createDataFrame(rows, "position int, column_name string, data_type string, in_staging boolean, "
                                          "is_key boolean")
    ddl = "\n".join(s_ + ";" for s_ in ddl_statements(s, spec, key_cols))
    saved = columns.withColumn("table_name", F.lit(s.table_name)).withColumn("ddl", F.lit(ddl))
    wh.publish(s.staging_db, f"{s.table_name}__spec", saved)
    return columns


@dataclass(frozen=True)
class StagedBatch:
    """A batch in files, ready for its merge: the staging table's next rows and the newest record of each key.

    The load time stands in a folder's name and is read as a column, ``__load_ts``. Spark compiles each query's code with the
    times that the query names, so naming them would have it compile the same merge again for every file.
    """

    rows: WrittenRows
    latest: DataFrame
    columns: list[str]
    null_keys: int
    side: dict[str, str]


def stage_batch(wh: Warehouse, s: LoadSettings, batch: DataFrame, load_ts: str, tie_break: list[str] | None = None,
                drop_after_ranking: list[str] | None = None, side: dict[str, str] | None = None) -> StagedBatch:
    """Write a cleaned batch for its merge and set NULL keys aside (unless ``side`` names outputs that hold them).

    Nothing here depends on what the target holds, so a batch may be staged while earlier ones are still merged. When
    ranking needs helper columns that staging does not keep, the records are ranked from one written copy.
    """
    drop_after_ranking = list(drop_after_ranking or [])
    keys = s.business_keys
    read = Observation()
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    keyed = batch.observe(read, F.count_if(~has_key).alias("null_keys")).where(has_key)
    if drop_after_ranking:
        batch_path = wh.zone(f"batch/{s.table_name}")
        keyed.write.parquet(batch_path)
        keyed = wh.spark.read.schema(batch.schema).parquet(batch_path)
        rows = wh.write(s.staging_db, s.table_name, keyed.drop(*drop_after_ranking))
    else:
        rows = wh.write(s.staging_db, s.table_name, keyed)
        keyed = wh.spark.read.schema(rows.schema).parquet(literal_path(rows.path))
    null_keys = read.get["null_keys"]
    side = side if side is not None else {"quarantine": quarantine_null_keys(wh, s, batch, null_keys)}
    columns = [c for c in batch.columns if c not in drop_after_ranking]
    latest = latest_per_key(keyed, keys, list(s.order_by) + drop_after_ranking, tie_break or s.tracked_columns(columns)).drop(*drop_after_ranking)
    latest_path = wh.zone(f"latest/{s.table_name}")
    latest.write.parquet(f"{latest_path}/__load_ts={quote(load_ts, safe='')}")
    timed = T.StructType([*latest.schema.fields, T.StructField("__load_ts", T.StringType())])
    return StagedBatch(rows, wh.spark.read.schema(timed).parquet(latest_path), columns, null_keys, side)


def merge_staged(wh: Warehouse, s: LoadSettings, staged: StagedBatch, outcome: str,
                 properties: dict[str, str] | None = None) -> LoadResult:
    """Publish a staged batch as the staging table, merge it into the target and publish that."""
    wh.publish_written(s.staging_db, s.table_name, staged.rows)
    before = wh.last_commit(s.target_db, s.table_name)
    merged, report = scd2_upsert(wh.read(s.target_db, s.table_name, only_current=True), staged.latest, s.business_keys, s.order_by, F.col("__load_ts"),
                                 tracked=s.tracked_columns(staged.columns), end_of_time=s.end_of_time, valid_from=s.valid_from_col,
                                 valid_to=s.valid_to_col, is_current=s.is_current_col, latest_ready=True)
    current, closed = wh.publish(s.target_db, s.table_name, merged.select(*staged.columns, *s.history_cols), flag=s.is_current_col,
                                 keep_closed=True, properties=properties)
    opened = current + closed - (before.rows if before else 0)
    return LoadResult(s.table_name, outcome, staged.rows.current + staged.null_keys, closed, opened, report.business_keys, report.tracked,
                      staged.side, staged.null_keys, current)


def adopt_target(wh: Warehouse, s: LoadSettings, history: DataFrame) -> bool:
    """Take an existing history table over as the target (when absent); rows older than its history columns are opened."""
    if wh.exists(s.target_db, s.table_name):
        return False
    opened = add_history_columns(history, s.valid_from_col, s.valid_to_col, s.is_current_col, s.end_of_time)
    wh.publish(s.target_db, s.table_name, opened, flag=s.is_current_col)
    return True


def null_key_rows(s: LoadSettings, batch: DataFrame) -> DataFrame:
    """The records whose business key holds a NULL, with the reason they are set aside."""
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in s.business_keys])
    return batch.where(missing).withColumn("reason", F.lit("null_business_key"))


def quarantine_null_keys(wh: Warehouse, s: LoadSettings, batch: DataFrame, found: int) -> str:
    """Write the ``found`` records whose business key holds a NULL to the quarantine zone; without any, the batch isn't read."""
    path = wh.zone(f"quarantine/{s.table_name}")
    rows = null_key_rows(s, batch)
    (rows if found else wh.spark.createDataFrame([], rows.schema)).write.parquet(path)
    return path


def check_batch(batch: DataFrame, s: LoadSettings) -> None:
    missing = [k for k in s.business_keys if k not in batch.columns]
    if not s.business_keys:
        raise ValueError(f"{s.table_name}: business keys must not be empty")
    if missing:
        raise ValueError(f"{s.table_name}: business key columns missing from the batch: {missing}")


def report_frames(s: LoadSettings, raw: DataFrame, manifest: DataFrame | None = None) -> dict[str, DataFrame]:
    """Quality report of the raw batch with its companion profile, de-duplication figures, keys and manifest.

    All of them follow from one set of column statistics and one count of distinct records.
    """
    stats = materialize(PR.column_stats(raw))
    copies = materialize(Q.duplicate_record_count(raw))
    records = copies.first()["distinct_rows"]
    parts = {
        "quality_report": Q.quality_report_from(None, stats, copies, s.not_null, s.unique, s.missing_threshold),
        "profile": PR.profile_from_stats(stats, column_count=F.lit(len(raw.columns))),
        "dedup_stats": copies.select(F.col("distinct_rows").cast("bigint").alias("cleaned_rows"),
                                     F.coalesce(F.col("row_count") - F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("duplicates_removed")),
        # as K.candidate_keys: a copy of a record adds no value to any column
        "candidate_keys": stats.where((F.col("distinct_count") == records) & (F.lit(records) > 0)).select(
            "column_name", F.col("distinct_count").cast("bigint"), F.lit(records).cast("bigint").alias("row_count")),
    }
    if manifest is not None:
        parts["file_manifest"] = manifest
    return parts


def write_side_outputs(wh: Warehouse, s: LoadSettings, frames: dict[str, tuple[DataFrame, str]]) -> dict[str, str]:
    """Write independent side outputs as concurrent Spark jobs (one thread each submits its job).

    ``frames`` maps a name to (DataFrame, format). Jobs share the cluster;
    any failure is raised after all have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    from tidemark.sources.files import write_cleaned

    def write(item):
        name, (df, fmt) = item
        path = wh.zone(f"{s.table_name}/{name}")
        if fmt == "csv":
            write_cleaned(df, path)
        else:
            df.write.parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=min(8, len(frames))) as pool:
        return dict(pool.map(write, frames.items()))


def full_load(wh: Warehouse, s: LoadSettings, batch: DataFrame, load_ts: str,
              spec: list[tuple[str, str]] | None = None, key_cols: list[str] | None = None,
              tie_break: list[str] | None = None, drop_after_ranking: list[str] | None = None,
              manifest: DataFrame | None = None, archive: list[tuple[str, str]] | None = None) -> LoadResult:
    """First load of a table: check, de-duplicate, infer, create, stage, merge, publish, then archive."""
    check_batch(batch, s)
    if wh.filled(s.target_db, s.table_name):
        raise ValueError(f"{s.target_db}.{s.table_name} exists; use an incremental load")
    data_cols = [c for c in batch.columns if c not in (drop_after_ranking or [])]
    raw = batch.select(*data_cols)
    cleaned = clean_batch(batch)
    frames = {name: (df, "parquet") for name, df in report_frames(s, raw, manifest).items()}
    frames["cleaned_csv"] = (K.drop_duplicate_rows(raw), "csv")
    frames["quarantine"] = (null_key_rows(s, cleaned), "parquet")
    side = write_side_outputs(wh, s, frames)
    spec = spec or typed_spec(cleaned.select(*data_cols))
    key_cols = key_cols if key_cols is not None else s.business_keys
    provision(wh, s, spec, key_cols, with_target=False)
    staged = stage_batch(wh, s, cleaned, load_ts, tie_break, drop_after_ranking, side)
    result = merge_staged(wh, s, staged, "full_load", key_properties(key_cols))
    archive_files(wh.spark, archive or [])
    return result


def incremental_load(wh: Warehouse, s: LoadSettings, batch: DataFrame, load_ts: str,
                     tie_break: list[str] | None = None, drop_after_ranking: list[str] | None = None,
                     archive: list[tuple[str, str]] | None = None) -> LoadResult:
    """Later load: replace staging with the batch and merge it into the existing target."""
    return begin_incremental_load(wh, s, batch, load_ts, tie_break, drop_after_ranking, archive)()


def begin_incremental_load(wh: Warehouse, s: LoadSettings, batch: DataFrame, load_ts: str, tie_break: list[str] | None = None,
                           drop_after_ranking: list[str] | None = None, archive: list[tuple[str, str]] | None = None) -> Callable[[], LoadResult]:
    """Stage a later load's batch. The call that it returns merges it; earlier batches of the table must be merged by then."""
    check_batch(batch, s)
    if not wh.exists(s.target_db, s.table_name):
        raise ValueError(f"{s.target_db}.{s.table_name} does not exist; run a full load first")
    staged = stage_batch(wh, s, clean_batch(batch), load_ts, tie_break, drop_after_ranking)

    def merge() -> LoadResult:
        result = merge_staged(wh, s, staged, "incremental_load")
        archive_files(wh.spark, archive or [])
        return result
    return merge


def archive_files(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move consumed source files to the archive; called only after the target commit."""
    for source, target in moves:
        move_file(spark, source, target)
