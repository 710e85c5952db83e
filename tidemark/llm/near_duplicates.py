"""Documents that share most of their word n-grams: MinHash bands find pairs, full n-gram sets decide.

1. Each text's five-word shingles give a MinHash signature; texts with equal shingle sets become one class.
2. Signatures are cut into bands. ``choose_bands`` picks their number and width for the wanted recall.
3. Classes are shuffled by band hash; every bucket links its members to its smallest one (no pairs are listed).
4. Linked classes meet in groups, large ones cut into blocks, and numpy counts the shared shingles of every pair of
   blocks. Pairs at or above the threshold are counted per document and joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.text_arrays import Words, shingles, slices, utf8
from tidemark.session import materialize

THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 128
BLOCK_DOCS = 512
COLUMNS_AT_ONCE = 8192


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the widest bands that find a pair at ``threshold`` with probability ``recall`` or more."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold ** rows) ** bands >= recall:
                return bands, rows
    raise ValueError("no band setting reaches this recall with so few hashes")


def band_hashes(sets: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes (texts x bands) of non-empty shingle sets laid end to end."""
    factors = np.random.default_rng(11).integers(1, 2**63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(first) - 1, bands), np.uint64)
    for band in range(bands):
        for factor in factors[band]:
            lows = np.minimum.reduceat(sets * factor, first[:-1])
            out[:, band] = (out[:, band] ^ (lows >> np.uint64(7))) * np.uint64(0x9FB21C651E98DF25)
        out[:, band] ^= out[:, band] >> np.uint64(31)
    return out


def _sketches(bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, first = shingles(Words(*utf8(part.column("text"))))
                some = np.flatnonzero(np.diff(first) > 0)
                if not len(some):
                    continue
                starts = first[some]
                hashes = band_hashes(sets, np.append(starts, len(sets)), bands, rows).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(some)),
                    pa.array(np.add.reduceat(sets, starts).view(np.int64)),
                    pa.array(np.bitwise_xor.reduceat(sets * np.uint64(0xD6E8FEB86659FD93), starts).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * bands, pa.array(hashes.ravel())),
                ], ["id", "sum", "xor", "bands"])
    return sketch


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text columns become sorted shingle sets of eight bytes each."""
    for batch in batches:
        for part in slices(batch, "text"):
            sets, first = shingles(Words(*utf8(part.column("text"))))
            packed = pa.Array.from_buffers(pa.large_binary(), part.num_rows,
                                           [None, pa.py_buffer((first * 8).astype(np.int64)), pa.py_buffer(sets)])
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("grp"), part.column("copies"),
                                              part.column("blocks"), packed.cast(pa.binary())],
                                             ["id", "grp", "copies", "blocks", "shingles"])


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left shares with each set on the right."""
    shared = np.zeros((len(left), len(right)), np.float32)
    a, b = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (left, right))
    values = np.concatenate([*left, *right])
    _, column = np.unique(values, return_inverse=True)
    in_a, in_b = column[:len(a)], column[len(a):]
    both = np.zeros(column.max(initial=-1) + 1, bool)
    both[in_a] = True
    there = np.zeros(len(both), bool)
    there[in_b] = True
    both &= there
    number = np.cumsum(both) - 1
    a, in_a = a[both[in_a]], number[in_a[both[in_a]]]
    b, in_b = b[both[in_b]], number[in_b[both[in_b]]]
    order_a, order_b = np.argsort(in_a, kind="stable"), np.argsort(in_b, kind="stable")
    a, in_a, b, in_b = a[order_a], in_a[order_a], b[order_b], in_b[order_b]
    for low in range(0, int(both.sum()), COLUMNS_AT_ONCE):
        block = []
        for row, col, n in ((a, in_a, len(left)), (b, in_b, len(right))):
            i, j = np.searchsorted(col, (low, low + COLUMNS_AT_ONCE))
            dense = np.zeros((n, COLUMNS_AT_ONCE), np.float32)
            dense[row[i:j], col[i:j] - low] = 1
            block.append(dense)
        shared += block[0] @ block[1].T
    return shared


def _verify(threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        """Links inside block i (i = j) or between blocks i and j of one group: counts per document and an edge for each."""
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        ids, copies = (table.column(c).to_numpy() for c in ("id", "copies"))
        block = table.column("block").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        if not len(left) or not len(right):
            linked = np.zeros((len(left), len(right)), bool)
        else:
            size = np.array([len(s) for s in sets], np.float64)
            shared = shared_counts([sets[k] for k in left], [sets[k] for k in right]).astype(np.float64)
            linked = shared >= threshold * (size[left][:, None] + size[right][None, :] - shared) - 1e-9
        if i == j and len(left):
            np.fill_diagonal(linked, False)
        root_a, root_b = _roots(linked, ids[left], ids[right])
        rows = [(ids[left], linked @ copies[right], root_a)]
        if i != j:
            rows.append((ids[right], linked.T @ copies[left], root_b))
        found, links, roots = (np.concatenate(x) for x in zip(*rows, strict=True))
        some = links > 0
        return pa.table({"id": found[some].astype(np.int64), "links": links[some].astype(np.int64), "root": roots[some].astype(np.int64)})
    return verify


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix the smallest id that it is linked to, directly or through others."""
    a, b = left.copy(), right.copy()
    while linked.size:
        lower_a = np.minimum(a, np.where(linked, b[None, :], a[:, None]).min(1))
        lower_b = np.minimum(b, np.where(linked, lower_a[:, None], b[None, :]).min(0))
        if (lower_a == a).all() and (lower_b == b).all():
            break
        a, b = lower_a, lower_b
    return a, b


def _band_edges(classes: DataFrame) -> DataFrame:
    """Every class linked to the smallest class of each bucket that it shares."""
    buckets = classes.select("text_class", F.posexplode("bands").alias("band", "hash"))
    least = buckets.groupBy("band", "hash").agg(F.min("text_class").alias("b"), F.max("text_class").alias("most")).where("b < most")
    return buckets.join(least, ["band", "hash"]).where("text_class > b").select(F.col("text_class").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: (id_col, component, n_links, text_class).

    ``n_links`` counts the other rows whose shingle sets have a Jaccard similarity of ``threshold`` or more,
    ``component`` is the smallest id reachable over such links (a document without links: its own id) and
    ``text_class`` the smallest id with the same shingle set. Null and wordless texts link with nothing. Ids are
    expected to be unique; a row with a null id has no links and null classes. Other columns are ignored.
    Counting the links among m different near copies of one text takes m * m / 2 set comparisons, in blocks of
    ``BLOCK_DOCS`` over many tasks; everything else is linear in the rows.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = materialize(texts.mapInArrow(_sketches(bands, rows), "id bigint, sum bigint, xor bigint, bands array<bigint>"))
    classes = materialize(sketches.groupBy("sum", "xor").agg(
        F.min("id").alias("text_class"), F.count("*").alias("copies"), F.min("bands").alias("bands")))
    groups = connected_components(_band_edges(classes)).withColumnRenamed("component", "grp")
    sizes = groups.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    wanted = groups.join(sizes, "grp").join(classes.select(F.col("text_class").alias("id"), "copies"), "id")

    sets = texts.join(wanted, "id").select("id", "grp", "copies", "blocks", "text").mapInArrow(
        _sets, "id bigint, grp bigint, copies bigint, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    pairs = sets.withColumn("block", block).withColumn("o", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "id", "grp", "copies", "block", "shingles", F.least("block", "o").alias("i"), F.greatest("block", "o").alias("j"))
    links = materialize(pairs.groupBy("grp", "i", "j").applyInArrow(_verify(threshold), "id bigint, links bigint, root bigint"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = classes.select("sum", "xor", "text_class", "copies").join(counts, F.col("text_class") == counts["id"], "left").drop("id")
    found = found.join(components, F.col("text_class") == components["id"], "left").select(
        "sum", "xor", "text_class", F.coalesce("component", "text_class").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = sketches.select("id", "sum", "xor").join(found, ["sum", "xor"]).select("id", "component", "n_links", "text_class")
    own = docs.select(F.col(id_col).alias("given"), F.col(id_col).cast("bigint").alias("id"))
    return own.join(found, "id", "left").select(
        F.col("given").alias(id_col), F.coalesce("component", "id").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("text_class", "id").alias("text_class"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each component, that of the smallest id; rows with a null id stay."""
    found = near_duplicates(docs, id_col, text_col, threshold)
    drop = found.where(F.col("component") < F.col(id_col)).select(id_col).distinct()
    return docs.join(drop, id_col, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
