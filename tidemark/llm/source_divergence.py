"""How the vocabulary of each source of a corpus differs from that of the other sources of its language.

Copied texts are gathered first: each distinct text of a language is cut into terms once and counts for every source as
often as that source has it. Terms that occur in few documents are left out. A term's share of a group is smoothed and
kept as a whole number of billionths, so every figure is exact and no order of work can change it.

Two sources differ by the sum of ``floor((p - q) * (p - q) / q)`` over all kept terms. Most terms are missing in most
sources, and a missing term has the same share wherever it is missing. So a pair's sum starts as if all terms were
missing in both; each source adds what its own terms change against a source without them, and only terms that both have
are looked at pair by pair, inside the tasks that hold them.

The sources themselves are listed on the driver and sent to the tasks. The result has a row for every two sources of a
language, so that list has at most about the square root of the result's rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import slices, utf8
from tidemark.session import scratch_dir

LEAST_DOCS = 3
MOST_TERMS = 200
HELD_ROWS = 1_500_000
PAIR_ROWS = 2_000_000
# Of a term in a language (its number): the documents that have it, and how often each source (its number) does.
TERM_SCHEMA = "term binary, lang int, docs bigint, uses binary"
USE = np.dtype([("source", "<i4"), ("n", "<i8")])
# All bytes that belong to no term become blanks; bytes.lower() changes only A to Z.
SEPARATORS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def starts_of(keys: np.ndarray) -> np.ndarray:
    """Where a new key begins in sorted ``keys``."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)


def added_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of each of ``values``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = starts_of(keys)
    return keys[at], *(np.add.reduceat(v[order], at) if len(at) else v for v in values)


def term_rows(terms: pa.Array, lang: np.ndarray, docs: np.ndarray, first: np.ndarray, source: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows of ``TERM_SCHEMA``; the uses of row i begin at ``first[i]``."""
    uses = np.empty(len(n), USE)
    uses["source"], uses["n"] = source, n
    offsets = (np.append(first, len(n)) * USE.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(uses)])
    return pa.RecordBatch.from_arrays([terms, pa.array(lang, pa.int32()), pa.array(docs, pa.int64()), packed], ["term", "lang", "docs", "uses"])


def uses_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All uses of a column of packed ones, and the n + 1 offsets of its rows."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // USE.itemsize
    uses = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] * USE.itemsize:offsets[-1] * USE.itemsize].view(USE)
    return uses, offsets.astype(np.int64) - offsets[0]


class _TermCounts:
    """Uses and documents of terms by source, added up until they are given out."""

    def __init__(self, sources: dict[tuple[str, str], int], lang_of: np.ndarray):
        self.sources, self.lang_of = sources, lang_of
        self._reset()

    def _reset(self) -> None:
        self.terms: dict[bytes, int] = {}
        self.parts, self.rows = [], 0

    def add(self, rows: pa.RecordBatch) -> None:
        """Texts with their language and, as ``sources``, the number of copies that each source has."""
        data, offsets = utf8(rows.column("text"))
        data = data.tobytes().lower().translate(SEPARATORS)
        terms, numbers = self.terms, []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            words = data[a:b].split()
            for w in words:
                if w not in terms:
                    terms[w] = len(terms)
            numbers.append(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)))
        sizes = np.array([len(x) for x in numbers])
        keys, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | np.concatenate(numbers), return_counts=True)
        text, term = keys >> 32, keys & 0xFFFFFFFF
        who = rows.column("sources")
        n_sources, who, lang = np.diff(who.offsets.to_numpy()), who.flatten(), rows.column("lang").to_pylist()
        source = np.array([self.sources[lang[i], s] for i, s in
                           zip(np.repeat(np.arange(len(lang)), n_sources).tolist(), who.field("source").to_pylist(), strict=True)], np.int64)
        copies, first, each = who.field("copies").to_numpy(), np.append(0, np.cumsum(n_sources)), n_sources[text]
        upto = np.append(0, np.cumsum(each))
        at = np.repeat(first[text] - upto[:-1], each) + np.arange(upto[-1])
        self.parts.append((np.repeat(term, each) << 32 | source[at], copies[at] * np.repeat(counts, each), copies[at]))
        self.rows += len(at)
        if self.rows > 2 * HELD_ROWS:
            self._merge()

    def _merge(self) -> None:
        self.parts = [added_up(*(np.concatenate(x) for x in zip(*self.parts, strict=True)))]
        self.rows = len(self.parts[0][0])

    def full(self) -> bool:
        return self.rows > HELD_ROWS and len(self.parts) == 1

    def take(self) -> pa.RecordBatch:
        """All counts so far; starts anew."""
        self._merge()
        keys, n, docs = self.parts[0]
        term, source = keys >> 32, keys & 0xFFFFFFFF
        lang = self.lang_of[source]  # sources of a language have consecutive numbers
        first = starts_of(term << 32 | lang)
        names = pa.array(list(self.terms), pa.binary()).take(pa.array(term[first]))
        out = term_rows(names, lang[first], np.add.reduceat(docs, first) if len(first) else docs, first, source, n)
        self._reset()
        return out


def _count(sources: dict[tuple[str, str], int], lang_of: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _TermCounts(sources, lang_of)
        for batch in batches:
            for rows in slices(batch, "text"):
                counts.add(rows)
                if counts.full():
                    yield counts.take()
        if counts.rows:
            yield counts.take()
    return run


def _merge_terms(least_docs: int):
    def merged(batch: pa.RecordBatch) -> pa.RecordBatch:
        """One row for each run of rows with the same term and language."""
        term, lang = batch.column("term"), batch.column("lang").to_numpy()
        new = np.append(True, pc.not_equal(term[1:], term[:-1]).to_numpy(zero_copy_only=False) | (lang[1:] != lang[:-1]))
        first, run = np.flatnonzero(new), np.cumsum(new) - 1
        uses, offsets = uses_of(batch.column("uses"))
        keys, n = added_up(np.repeat(run, np.diff(offsets)) << 32 | uses["source"], uses["n"])
        return term_rows(term.take(pa.array(first)), lang[first], np.add.reduceat(batch.column("docs").to_numpy(), first), starts_of(keys >> 32), keys & 0xFFFFFFFF, n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by term and language; the last run of a batch may go on in the next one."""
        open_row = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if open_row is not None:
                batch = pa.Table.from_batches([open_row, batch]).combine_chunks().to_batches()[0]
            rows = merged(batch)
            open_row = rows.slice(rows.num_rows - 1)
            whole = rows.slice(0, rows.num_rows - 1)
            yield whole.filter(pc.greater_equal(whole.column("docs"), least_docs))
        if open_row is not None and open_row.column("docs")[0].as_py() >= least_docs:
            yield open_row
    return run


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source uses kept terms; below -1 - language, the number of its terms."""
    keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            uses, _ = uses_of(batch.column("uses"))
            lang = -1 - batch.column("lang").to_numpy().astype(np.int64)
            keys, sums = added_up(np.concatenate([keys, uses["source"], lang]), np.concatenate([sums, uses["n"], np.ones(len(lang), np.int64)]))
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], ["key", "total"])


def share(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (n + 1) / size)`` by long division, three digits at a time: exact for sizes up to 9 * 10**15."""
    whole, rest = np.divmod(n + 1, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q) * (p - q) / q)``, exact: shares are at most 10**9 + 1."""
    return (p - q) ** 2 // q


@dataclass
class Sources:
    """All sources in the order of (language, name), and what is known of them: ``size`` is the number of kept terms in
    their texts plus the number of different ones in the language, ``absent`` the share of a term that they lack."""

    lang_of: np.ndarray
    size: np.ndarray
    lang_size: np.ndarray

    def __post_init__(self):
        self.absent = share(np.zeros(len(self.size), np.int64), np.maximum(self.size, 1))
        self.first = np.searchsorted(self.lang_of, np.arange(len(self.lang_size) + 1))


class _Changes:
    """What terms change in the sums of pairs of sources."""

    def __init__(self):
        self.keys, self.sums = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, left: np.ndarray, right: np.ndarray, change: np.ndarray) -> None:
        self.keys, self.sums = added_up(np.append(self.keys, left << 32 | right), np.append(self.sums, change))


def _own_terms(known: Sources, source: np.ndarray, p: np.ndarray, changes: _Changes) -> None:
    """Each use against all other sources of the language as if they lacked the term. Equal shares are taken together."""
    keys, times = np.unique(source << 32 | p, return_counts=True)
    source, p = keys >> 32, keys & 0xFFFFFFFF
    others = np.diff(known.first)[known.lang_of[source]]
    upto, at = np.append(0, np.cumsum(others)), 0
    while at < len(source):  # as many shares at once as give about PAIR_ROWS pairs
        end = max(at + 1, int(np.searchsorted(upto, upto[at] + PAIR_ROWS, "right")) - 1)
        row = np.repeat(np.arange(at, end), others[at:end])
        s, mine = source[row], p[row]
        other = known.first[known.lang_of[s]] + np.arange(len(row)) - (upto[row] - upto[at])
        none = known.absent
        changes.add(s, other, times[row] * (distance(mine, none[other]) - distance(none[s], none[other])))
        changes.add(other, s, times[row] * (distance(none[other], mine) - distance(none[other], none[s])))
        at = end


def _common_terms(known: Sources, source: np.ndarray, p: np.ndarray, first: np.ndarray, changes: _Changes) -> None:
    """What is different from that where both sources have the term; ``first`` are the offsets of the terms."""
    sizes, none = np.diff(first), known.absent
    upto, at = np.append(0, np.cumsum(sizes * sizes)), 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(upto, upto[at] + PAIR_ROWS, "right")) - 1)
        each = np.repeat(sizes[at:end], sizes[at:end])
        left = np.repeat(np.arange(first[at], first[end]), each)
        inside = np.arange(len(left)) - np.repeat(np.append(0, np.cumsum(each))[:-1], each)
        right = np.repeat(np.repeat(first[at:end], sizes[at:end]), each) + inside
        left, right = left[left != right], right[left != right]
        s, t, mine, others = source[left], source[right], p[left], p[right]
        changes.add(s, t, distance(mine, others) - distance(mine, none[t]) - distance(none[s], others) + distance(none[s], none[t]))
        at = end


def _compare(known: Sources, most_terms: int):
    def best(rows: pa.Table) -> pa.Table:
        """The first ``most_terms`` rows of each source by falling value, then term."""
        rows = rows.take(pc.sort_indices(rows, [("source", "ascending"), ("value", "descending"), ("term", "ascending")]))
        source = rows.column("source").to_numpy()
        first = starts_of(source)
        return rows.filter(pa.array(np.arange(len(source)) - np.repeat(first, np.diff(np.append(first, len(source)))) < most_terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changes, top = _Changes(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            uses, first = uses_of(batch.column("uses"))
            source, n, term = uses["source"].astype(np.int64), uses["n"].astype(np.int64), np.repeat(np.arange(batch.num_rows), np.diff(first))
            p = share(n, known.size[source])
            _own_terms(known, source, p, changes)
            _common_terms(known, source, p, first, changes)
            q = share(np.add.reduceat(n, first[:-1]), known.lang_size[batch.column("lang").to_numpy()])[term]
            over = p > q
            rows = pa.table({"source": source[over], "value": distance(p[over], q[over]), "term": batch.column("term").take(pa.array(term[over]))})
            top = best(rows if top is None else pa.concat_tables([top, rows]))
        pairs = pa.table({"source": changes.keys >> 32, "other": changes.keys & 0xFFFFFFFF, "value": changes.sums, "term": pa.nulls(len(changes.keys), pa.binary())})
        yield from pairs.to_batches()
        if top is not None:
            yield from pa.table({"source": top["source"], "other": pa.nulls(len(top), pa.int64()), "value": top["value"], "term": top["term"]}).to_batches()
    return run


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Which sources of a language differ most, and by which terms each stands out: (lang, source, part, item, value, rank).

    Terms are runs of letters and non-ASCII characters, A to Z in lower case; a language keeps those in at least
    ``least_docs`` of its documents. Rows of part ``pair`` compare a source with every other one of its language (item).
    Rows of part ``term`` list up to ``most_terms`` terms that the source uses more than its language does. Ranks go by
    falling value, then by item. Null languages, sources and texts count as empty ones; a source without any terms is
    compared like the others.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    names = sorted((r.lang, r.source) for r in docs.select("lang", "source").distinct().toLocalIterator())
    langs = sorted({lang for lang, _ in names})
    lang_of = np.searchsorted(langs, [lang for lang, _ in names]).astype(np.int64)

    terms = _kept_terms(docs, {name: i for i, name in enumerate(names)}, lang_of, least_docs)
    totals = np.zeros(len(names) + len(langs), np.int64)
    for key, total in terms.mapInArrow(_totals, "key bigint, total bigint").groupBy("key").agg(F.sum("total")).toLocalIterator():
        totals[key] = total  # the numbers of terms stand at the end, the last language first
    n_terms, used = totals[len(names):][::-1], totals[:len(names)]
    known = Sources(lang_of, used + n_terms[lang_of], np.bincount(lang_of, used, len(langs)).astype(np.int64) + n_terms)

    folder = scratch_dir(spark, "source-changes")
    schema = "source bigint, other bigint, value bigint, term binary"
    terms.mapInArrow(_compare(known, most_terms), schema).write.parquet(folder)
    found = spark.read.schema(schema).parquet(folder)

    named = spark.createDataFrame([(i, *name, int(n_terms[at]), int(none)) for i, (name, at, none) in enumerate(zip(names, lang_of, known.absent, strict=True))],
                                  "number bigint, lang string, source string, terms bigint, absent bigint")
    other = named.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("absent").alias("q"))
    pairs = named.join(other, "lang").where("number <> other")
    changed = found.where("other is not null").groupBy(F.col("source").alias("number"), "other").agg(F.sum("value").alias("change"))
    pairs = pairs.join(changed, ["number", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        F.expr("terms * (pow2 div q) + coalesce(change, 0)".replace("pow2", "((absent - q) * (absent - q))")).alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = found.where("term is not null").select(F.col("source").alias("number"), "value", F.col("term").cast("string").alias("item"))
    own = own.join(named, "number").select("lang", "source", F.lit("term").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(
        own.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most_terms))


def _kept_terms(docs: DataFrame, sources: dict[tuple[str, str], int], lang_of: np.ndarray, least_docs: int) -> DataFrame:
    """Terms in at least ``least_docs`` documents of a language, with their uses by source, as a written table.

    A text travels once for each language that has it, to the same place as the numbers of its copies, by its SHA-256
    digest; then each task sends each of its terms once.
    """
    keyed = docs.select("lang", "source", "text", F.unhex(F.sha2("text", 256)).alias("digest"))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies")).groupBy("lang", "digest").agg(
        F.collect_list(F.struct("source", "copies")).alias("sources"))
    counted = texts.join(copies, ["lang", "digest"]).select("lang", "text", "sources").mapInArrow(_count(sources, lang_of), TERM_SCHEMA)
    folder = scratch_dir(docs.sparkSession, "source-terms")
    counted.repartition("term", "lang").sortWithinPartitions("term", "lang").mapInArrow(_merge_terms(least_docs), TERM_SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.schema(TERM_SCHEMA).parquet(folder)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sources of ``documents`` compared within their language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
