"""Staging and target tables on plain Parquet, published by one small commit record each.

Without a transactional table format, a table is its newest commit record:
``<root>/<db>/<table>/_commits/<version>.json`` names the table's schema, its
properties and the folders that hold its rows. A load writes its rows to a new
folder first; renaming the finished record into place is the single commit.
Whatever stops a load before that, the last record still describes the table,
and nothing of the unfinished load is ever read. A new session reads the same
records.

History tables keep closed versions apart from current ones. A merge writes the
versions that it closes beside those closed earlier, and the current ones anew;
closed versions are never written again.

The catalog has a view for each table, replaced after each commit, so that SQL
users see the published version. A run of many loads may replace it once, when
the run ends. The records decide, not the catalog.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.paths import hadoop_fs, literal_path, path_exists


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename one file (creating the target's folder); a taken name gets the suffix .copy2, .copy3, ..."""
    fs, src = hadoop_fs(spark, source)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    dst, copy = path(target), 1
    while fs.exists(dst):  # a path may be delivered again
        copy += 1
        dst = path(f"{target}.copy{copy}")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; an existing one is an error."""
    fs, target = hadoop_fs(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target.getParent()}/.draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise FileExistsError(f"{path} was written by another job")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@dataclass(frozen=True)
class Commit:
    """One published version of a table. ``closed`` and ``folders`` are names below the table's folder; ``flag`` is the
    column that tells closed rows from current ones, for tables that keep them apart."""

    version: int = 0
    schema: str = ""
    folders: tuple[str, ...] = ()
    closed: tuple[str, ...] = ()
    flag: str | None = None
    rows: int = 0
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema))


@dataclass(frozen=True)
class WrittenRows:
    """Rows that lie in a folder of their table, but in no version of it yet; ``closed`` counts those apart by ``flag``."""

    path: str
    schema: T.StructType
    flag: str | None
    current: int
    closed: int


class Warehouse:
    """Namespaces and versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names: dict[str, str] = {}
        self.newest: dict[tuple[str, str], Commit] = {}
        self.unshown: dict[tuple[str, str], Commit] | None = None

    def namespace(self, db: str) -> str:
        """The catalog's name for ``db``: the same, or with a suffix of this warehouse if another owner has that name."""
        if db not in self.names:
            name, own = db, f"{self.root}/{db}.db".replace("file:", "")
            if self.spark.catalog.databaseExists(db):
                where = self.spark.catalog.getDatabase(db).locationUri.replace("file:", "")
                if "/" + where.lstrip("/") != "/" + own.lstrip("/"):
                    name = f"{db}_{zlib.crc32(self.root.encode()):08x}"
            self.names[db] = name
        return self.names[db]

    def qualified(self, db: str, table: str) -> str:
        return f"`{self.namespace(db)}`.`{table}`"

    def table_root(self, db: str, table: str) -> str:
        return f"{self.root}/{db}/{table}"

    def create_namespace(self, db: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace(db)}` LOCATION '{self.root}/{db}.db'")

    def last_commit(self, db: str, table: str) -> Commit | None:
        """The published version, or None if the table doesn't exist."""
        commits = f"{self.table_root(db, table)}/_commits"
        known = self.newest.get((db, table))
        if known is None:
            fs, folder = hadoop_fs(self.spark, commits)
            if not fs.exists(folder):
                return None
            names = [str(f.getPath().getName()) for f in fs.listStatus(folder)]
            newest = max((n for n in names if n.endswith(".json") and not n.startswith(".")), default=None)
            if newest is None:
                return None
            known = self._record(f"{commits}/{newest}")
        # Versions have no gaps, so those of other writers are found without listing all records again.
        while path_exists(self.spark, later := f"{commits}/{known.version + 1:012d}.json"):
            known = self._record(later)
        self.newest[db, table] = known
        return known

    def _record(self, path: str) -> Commit:
        record = json.loads(read_text(self.spark, path))
        return Commit(**{k: tuple(v) if isinstance(v, list) else v for k, v in record.items()})

    def exists(self, db: str, table: str) -> bool:
        return self.last_commit(db, table) is not None

    def filled(self, db: str, table: str) -> bool:
        """Whether anything was ever loaded into the table."""
        commit = self.last_commit(db, table)
        return commit is not None and bool(commit.folders or commit.closed)

    def _commit(self, db: str, table: str, commit: Commit) -> None:
        write_text_once(self.spark, f"{self.table_root(db, table)}/_commits/{commit.version:012d}.json", json.dumps(commit.__dict__))
        self.newest[db, table] = commit
        if self.unshown is None:
            self._show(db, table, commit)
        else:
            self.unshown[db, table] = commit

    @contextmanager
    def views_at_end(self) -> Iterator[None]:
        """Replace the catalog's views once, when the block ends, however many versions it publishes.

        A view names all folders of its table, so replacing it after each of many loads would cost more with every load.
        """
        if self.unshown is not None:
            yield
            return
        self.unshown = {}
        try:
            yield
        finally:
            published, self.unshown = self.unshown, None
            for (db, table), commit in published.items():
                self._show(db, table, commit)

    def _show(self, db: str, table: str, commit: Commit) -> None:
        """Let the catalog's view of the table show this version."""
        self.create_namespace(db)
        root, fields = self.table_root(db, table), commit.columns.fields

        def rows(folders: list[str], flag: str | None) -> str:
            columns = ", ".join(f"{flag} AS `{f.name}`" if flag and f.name == commit.flag else f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
            return f"SELECT {columns} FROM parquet.`{literal_path(root)}/{{{','.join(folders)}}}`"

        parts = [rows([f"{c}/{commit.flag}=false" for c in commit.closed], "false")] if commit.closed else []
        if commit.folders:
            parts.append(rows([f"{c}/{commit.flag}=true" if commit.flag else c for c in commit.folders], "true" if commit.flag else None))
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(db, table)} AS {' UNION ALL '.join(parts) or f'SELECT {nothing} WHERE false'}")

    def create_table(self, db: str, table: str, columns: list[tuple[str, str]],
                     properties: dict[str, str] | None = None) -> bool:
        """Create the table without rows when absent; an existing table is left as it is."""
        found = self.last_commit(db, table)
        if found is not None:
            self._show(db, table, found)
            return False
        schema = T.StructType([T.StructField(c, T._parse_datatype_string(t)) for c, t in columns])
        self._commit(db, table, Commit(1, schema.json(), properties=dict(properties or {})))
        return True

    def read(self, db: str, table: str, only_current: bool = False) -> DataFrame | None:
        """The published rows (of a history table, those closed and those current), or None without such a table."""
        commit = self.last_commit(db, table)
        if commit is None:
            return None
        root = self.table_root(db, table)
        current = [f"{c}/{commit.flag}=true" if commit.flag else c for c in commit.folders]
        folders = current if only_current else [f"{c}/{commit.flag}=false" for c in commit.closed] + current
        if not folders:
            return self.spark.createDataFrame([], commit.columns)
        # The flag's value stands in the folder names, so a filter on it skips folders.
        rows = self.spark.read.schema(commit.columns).option("basePath", root).parquet(*[literal_path(f"{root}/{c}") for c in folders])
        return rows.select(*commit.columns.names)

    def publish(self, db: str, table: str, df: DataFrame, flag: str | None = None, keep_closed: bool = False,
                properties: dict[str, str] | None = None) -> tuple[int, int]:
        """Write ``df`` and make it the table's next version; returns how many rows it has that are not closed, and closed.

        With ``flag`` (a boolean column) rows where it is false are kept apart as closed; ``keep_closed`` leaves those of
        the version before in the table, so that ``df`` needs only newly closed ones.
        """
        return self.publish_written(db, table, self.write(db, table, df, flag), keep_closed, properties)

    def write(self, db: str, table: str, df: DataFrame, flag: str | None = None) -> WrittenRows:
        """Write ``df`` below the table's folder for a later version; until that is published, nothing shows these rows."""
        before = self.last_commit(db, table) or Commit()
        path = f"{self.table_root(db, table)}/v={before.version + 1:012d}-{uuid.uuid4().hex[:8]}"
        written = Observation()
        counts = [F.count_if(flag).alias("current"), F.count_if(~F.col(flag)).alias("closed")] if flag else [F.count(F.lit(1)).alias("current")]
        rows = df.observe(written, *counts)
        (rows.write.partitionBy(flag) if flag else rows.write).mode("errorifexists").parquet(path)
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])
        return WrittenRows(path, schema, flag, written.get["current"], written.get.get("closed", 0))

    def publish_written(self, db: str, table: str, rows: WrittenRows, keep_closed: bool = False,
                        properties: dict[str, str] | None = None) -> tuple[int, int]:
        """Make written rows the table's next version, as :meth:`publish` does."""
        before, name = self.last_commit(db, table) or Commit(), os.path.basename(rows.path)
        # Rows that are apart by flag have no folder where there are none.
        self._commit(db, table, replace(
            before, version=before.version + 1, schema=rows.schema.json(), flag=rows.flag,
            folders=() if rows.flag and not rows.current else (name,), rows=rows.current, properties={**before.properties, **(properties or {})},
            closed=(before.closed if keep_closed else ()) + ((name,) if rows.closed else ())))
        return rows.current, rows.closed

    def table_property(self, db: str, table: str, key: str) -> str | None:
        commit = self.last_commit(db, table)
        return commit.properties.get(key) if commit else None

    def zone(self, name: str) -> str:
        """A folder for one run's side outputs (reports, cleaned copies, quarantine)."""
        return os.path.join(self.root, "_zones", name, uuid.uuid4().hex[:12])
