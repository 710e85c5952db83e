"""A positional inverted index over documents, searched for exact phrases and near ones.

``build_index`` stores one row per shard of whole documents: its distinct terms, and for each term the sorted word
positions (postings). Shards follow the documents, so a very common word is spread over all of them and no term is
shuffled. ``search`` looks up each phrase's words in a shard, starts from the postings of its rarest word and
intersects them with the other words' postings, shifted by their offsets; all phrases of a block go through at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import Words, slices, utf8
from tidemark.session import scratch_dir

WINDOW_WORDS = 10
BLOCK_PHRASES = 500_000
MAX_CANDIDATES = 2_000_000
INDEX_SCHEMA = "doc_ids array<bigint>, first binary, terms binary, counts binary, positions binary"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 4_000_000):
            words = Words(*utf8(part.column("text")))
            order = np.argsort(words.hash, kind="stable")
            terms, counts = np.unique(words.hash[order], return_counts=True)
            packed = [words.first.astype(np.uint32), terms, counts.astype(np.uint32), order.astype(np.uint32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())), *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                ["doc_ids", "first", "terms", "counts", "positions"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of whole ``docs`` (null texts have no words), written below the checkpoint folder.

    A word is a run of digits, letters (ASCII ones in lower case) and non-ASCII characters.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "phrase-index")
    docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _index, INDEX_SCHEMA).write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(INDEX_SCHEMA).parquet(folder)


@dataclass
class Phrases:
    """Word hashes (phrases x width, shorter ones filled with 0), the words of each phrase and its item's id."""

    words: np.ndarray
    length: np.ndarray
    item: np.ndarray


def phrase_windows(table: pa.Table, window: int = WINDOW_WORDS) -> Phrases:
    """All runs of ``window`` words of the texts in ``table`` (id, text); a text of fewer words is one phrase."""
    found = Words(*utf8(table.column("text")))
    count = np.diff(found.first)[found.doc]
    at = np.arange(len(found.hash)) - found.first[found.doc]
    starts = np.flatnonzero((at + window <= count) | ((at == 0) & (count < window)))
    length = np.minimum(window, count[starts])
    padded = np.append(found.hash, np.zeros(window, np.uint64))
    words = padded[starts[:, None] + np.arange(window)]
    words[np.arange(window)[None, :] >= length[:, None]] = 0
    return Phrases(words, length, table.column("id").to_numpy()[found.doc[starts]])


def phrase_blocks(items: DataFrame, id_col: str, text_col: str, window: int, limit: int = BLOCK_PHRASES) -> Iterator[Phrases]:
    """The phrases of all ``items`` in blocks of about ``limit``; the query set streams through the driver."""
    rows, size = [], 0
    for row in items.select(F.col(id_col).cast("bigint"), text_col).where(f"{id_col} is not null and {text_col} is not null").toLocalIterator():
        rows.append(row)
        size += len(row[1]) // 4
        if size >= limit:
            yield phrase_windows(pa.table({"id": [r[0] for r in rows], "text": [r[1] for r in rows]}), window)
            rows, size = [], 0
    yield phrase_windows(pa.table({"id": pa.array([r[0] for r in rows], pa.int64()), "text": pa.array([r[1] for r in rows], pa.string())}), window)


def match_phrases(phrases: Phrases, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, first: np.ndarray,
                  slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, position of its first word) of all matches in one shard.

    With ``slop``, each word may stand up to that many words before or after its exact place.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.length):
        return none
    places = np.searchsorted(terms, phrases.words).clip(max=len(terms) - 1)
    used = np.arange(phrases.words.shape[1])[None, :] < phrases.length[:, None]
    there = np.flatnonzero(((terms[places] == phrases.words) | ~used).all(1))
    if not len(there):
        return none
    places, used = places[there], used[there]
    begins = np.append(0, np.cumsum(counts, dtype=np.int64))
    postings = (np.repeat(np.arange(len(terms), dtype=np.int64), counts) << 32) | positions
    frequency = np.where(used, counts[places].astype(np.int64), np.iinfo(np.int64).max)
    ranked = np.argsort(frequency, axis=1, kind="stable")
    rows = np.arange(len(there))
    fewest = frequency[rows, ranked[:, 0]]
    found = []
    for part in np.split(rows, np.flatnonzero(np.diff(np.cumsum(fewest) // MAX_CANDIDATES)) + 1):
        row = np.repeat(part, fewest[part])
        term = places[row, ranked[row, 0]]
        nth = np.arange(len(row)) - np.repeat(np.cumsum(fewest[part]) - fewest[part], fewest[part])
        anchor = positions[begins[term] + nth].astype(np.int64)
        start = anchor - ranked[row, 0]
        doc = np.searchsorted(first, anchor, "right") - 1
        low, high = first[doc].astype(np.int64), first[doc + 1].astype(np.int64)
        for k in range(1, ranked.shape[1]):
            offset = ranked[row, k]
            ask = phrases.length[there[row]] > k
            place = start + offset
            lowest = np.maximum(place - slop, low)
            key = (places[row, offset].astype(np.int64) << 32) | lowest
            at = np.searchsorted(postings, key).clip(max=len(postings) - 1)
            highest = (key - lowest) + np.minimum(place + slop, high - 1)
            keep = ~ask | ((postings[at] >= key) & (postings[at] <= highest))
            row, start, low, high = row[keep], start[keep], low[keep], high[keep]
        found.append((there[row], start))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search(phrases: Phrases, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            ids = shard.column("doc_ids").flatten()
            first, terms, counts, positions = (np.frombuffer(shard.column(name)[0].as_buffer(), kind) for name, kind in (
                ("first", np.uint32), ("terms", np.uint64), ("counts", np.uint32), ("positions", np.uint32)))
            phrase, start = match_phrases(phrases, terms, counts, positions, first, slop)
            length = phrases.length[phrase]
            start, end = np.maximum(start, 0), np.minimum(start + length, first[-1])
            doc = np.searchsorted(first, start, "right") - 1
            change = np.zeros(int(first[-1]) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            hit = np.cumsum(change) > 0
            edge = np.diff(np.concatenate([[0], hit.astype(np.int8)]))
            edge[first[1:-1][hit[first[1:-1]]]] = 1  # a run ends with its document
            begin = np.flatnonzero(edge == 1)
            stop = np.minimum(np.append(np.flatnonzero(edge == -1), first[-1])[np.searchsorted(np.flatnonzero(edge == -1), begin)],
                              first[np.searchsorted(first, begin, "right")])
            owner = np.searchsorted(first, begin, "right") - 1
            pairs = np.unique(np.stack([doc, phrases.item[phrase]], 1), axis=0) if len(doc) else np.zeros((0, 2), np.int64)
            each = np.arange(len(ids) + 1)
            spans = pa.StructArray.from_arrays([pa.array(begin - first[owner], pa.int64()), pa.array(stop - first[owner], pa.int64())], ["begin", "stop"])
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(np.diff(first.astype(np.int64))),
                pa.ListArray.from_arrays(np.searchsorted(owner, each).astype(np.int32), spans),
                pa.ListArray.from_arrays(np.searchsorted(pairs[:, 0], each).astype(np.int32), pa.array(pairs[:, 1], pa.int64())),
            ], ["id", "n_words", "spans", "items"])
    return search


def search(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW_WORDS,
           slop: int = 0) -> DataFrame:
    """One row per indexed document: (id, n_words, spans, items).

    ``spans`` are the word ranges (begin, stop exclusive) that phrases of ``items`` cover, ``items`` the ids of the
    items they come from. Phrases are all runs of ``window`` words of an item; an item of fewer words is one phrase.
    ``slop`` 0 finds exact phrases, more finds the same words near their places. Items without an id, text or word
    match nothing.
    """
    schema = "id bigint, n_words bigint, spans array<struct<begin:bigint,stop:bigint>>, items array<bigint>"
    parts = [index.mapInArrow(_search(block, slop), schema) for block in phrase_blocks(items, id_col, text_col, window)]
    if len(parts) == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.groupBy("id", "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


COVERED = """aggregate(spans, struct(0L as upto, 0L as n), (a, x) -> struct(greatest(a.upto, x.stop) as upto,
             a.n + greatest(0L, x.stop - greatest(a.upto, x.begin)) as n), a -> a.n)"""


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """How much of each document repeats benchmark items, one row per document.

    ``n_hit`` of ``n_words`` words lie in a phrase of an item, ``n_items`` items have such phrases, ``items_sha256`` is
    the digest of their ids (sorted as strings, joined with commas) and ``contaminated`` tells if there are any.
    """
    found = search(build_index(docs, id_col, text_col), benchmark, item_col, item_text_col, window, slop)
    return found.select(
        F.col("id").alias(id_col), "n_words", F.expr(COVERED).alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>"))), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that repeat a benchmark phrase; rows with a null id stay."""
    found = contamination(docs, benchmark, id_col, text_col).where("contaminated").select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
