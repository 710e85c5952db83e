"""Removes passages that repeat an earlier document: every string of 50 bytes that also starts in one with a smaller id.

Documents are stored in blocks of whole texts, dealt out once; later steps send only small tables to them. Each string of
50 bytes has a key, the smallest hash of the 16-byte grams in it, and neighbouring strings mostly share theirs, so a run of
them forms one piece. Blocks first tell the keys, digests and owners of their pieces. Where all pieces with a key are
equal, that settles them. Different pieces with one key travel as text and are sorted by their suffixes (``suffix_array``),
which brings equal strings together. Keys with very many different pieces travel as single strings instead, which need no
sorting, so no task depends on how often a line or passage occurs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.suffix_array import suffix_array
from tidemark.llm.text_arrays import BYTE_CODES, mix, powers, slices, utf8
from tidemark.session import scratch_dir

PASSAGE_BYTES = 50
GRAM_BYTES = 16
PIECE_STRINGS = 64
BLOCK_BYTES = 1_000_000
CROWDED_PIECES = 20_000
SORT_ROWS = 5_000
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PACKING = pa.Codec("zstd", compression_level=3)

BLOCK_SCHEMA = "ids array<bigint>, sizes array<bigint>, data binary"
NO_ID = np.iinfo(np.int64).min  # smaller than no other id, so nothing of such a document goes


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            data, offsets = utf8(part.column("text"))
            yield pa.RecordBatch.from_arrays([
                pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(offsets)], pa.list_(pa.int64())), pa.array([PACKING.compress(data.tobytes(), asbytes=True)], pa.binary())],
                ["ids", "sizes", "data"])


class Block:
    """The strings of ``width`` bytes in one block of documents: ``key`` for each place, and their pieces."""

    def __init__(self, batch: pa.RecordBatch, row: int, width: int):
        self.width = width
        self.ids = batch.column("ids")[row].values
        self.offsets = np.append(0, np.cumsum(batch.column("sizes")[row].values.to_numpy()))
        self.data = np.frombuffer(pa.decompress(batch.column("data")[row].as_buffer(), int(self.offsets[-1]), "zstd"), np.uint8)
        self.doc = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))
        self.owner = self.ids.fill_null(NO_ID).to_numpy()[self.doc]
        n, gram = len(self.data), min(GRAM_BYTES, width)
        up, self.down = powers(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_CODES[self.data] * up[:n], out=self.sums[1:])
        places = max(n - width + 1, 0)
        self.inside = (self.offsets[self.doc[:places] + 1] - np.arange(places) >= width) & (self.owner[:places] != NO_ID)
        self.key = np.zeros(0, np.uint64)
        if places:
            lowest, span, grams = self.hashes(np.arange(n - gram + 1), gram), 1, width - gram + 1
            while span < grams:
                step = min(span, grams - span)
                lowest = np.minimum(lowest[:-step], lowest[step:])
                span += step
            self.key = lowest

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start])

    def pieces(self, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of strings of each piece; one string each where the key is in ``crowded``."""
        if not len(self.key):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        change = np.flatnonzero((self.key[1:] != self.key[:-1]) | (self.inside[1:] != self.inside[:-1])) + 1
        start = np.append(0, change)
        count = np.diff(np.append(start, len(self.key)))
        start, count = start[self.inside[start]], count[self.inside[start]]
        most = np.where(np.isin(self.key[start], crowded), 1, PIECE_STRINGS)
        parts = -(-count // most)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        most = np.repeat(most, parts)
        return np.repeat(start, parts) + nth * most, np.minimum(np.repeat(count, parts) - nth * most, most)


def _ordered_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by ``columns`` (the first one leads) and the places in it where their values change."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[order][1:] != column[order][:-1]
    return order, np.flatnonzero(new)


def _keys(width: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch, row, width)
                start, count = block.pieces(np.zeros(0, np.uint64))
                if not len(start):
                    continue
                key, digest, owner = block.key[start], block.hashes(start, count + width - 1), block.owner[start]
                order, new = _ordered_runs(key, digest)
                different = np.zeros(len(order), np.int64)
                different[new] = 1
                first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
                different = np.add.reduceat(different, first)
                lowest, highest = np.minimum.reduceat(owner[order], first), np.maximum.reduceat(owner[order], first)
                chosen = order[first]
                as_read = np.argsort(chosen)  # neighbours have the same owner, which compresses well
                yield pa.RecordBatch.from_arrays([pa.array(x[as_read], mask=hidden) for x, hidden in (
                    (key[chosen].view(np.int64), None), ((digest[chosen] >> np.uint64(16)).view(np.int64), different[as_read] > 1),
                    (np.full(len(first), batch.column("block")[row].as_py()), None), (lowest, None), (different + (lowest < highest), None))],
                    ["key", "digest", "block", "owner", "pieces"])
    return keys


def _pieces(width: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch, row, width)
                shared, crowded = (batch.column(name)[row].values.to_numpy().view(np.uint64) for name in ("shared", "crowded"))
                start, count = block.pieces(crowded)
                single = np.isin(block.key[start], crowded)
                asked = single | np.isin(block.key[start], shared)
                start, count, single = start[asked], count[asked], single[asked]
                if not len(start):
                    continue
                digest = block.hashes(start, count + width - 1)
                order, new = _ordered_runs(digest)
                owner = block.owner[start[order]]
                lowest, highest = np.minimum.reduceat(owner, new), np.maximum.reduceat(owner, new)
                chosen = order[new]
                start, count, single = start[chosen], count[chosen], single[chosen]
                text = block.data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(single, digest[chosen], block.key[start]).view(np.int64)),
                    pa.array(np.full(len(start), batch.column("block")[row].as_py())), pa.array(start), pa.array(single), pa.array(lowest), pa.array(lowest < highest),
                    pa.array([text[a:b] for a, b in zip(start.tolist(), (start + count + width - 1).tolist())], pa.binary())],
                    ["key", "block", "start", "single", "owner", "several", "piece"])
    return pieces


def _shared_parts(text: np.ndarray, piece: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of strings of the runs in ``text`` that may hold strings of another piece.

    ``text`` has the pieces end to end, ``piece`` each byte's piece. A string can only be in another piece if all its grams
    of nine tenths of ``width`` are.
    """
    gram = width - width // 10
    up, down = powers(len(text) + 1)
    sums = np.append(np.uint64(0), np.cumsum(BYTE_CODES[text] * up[:len(text)], dtype=np.uint64))
    at = np.flatnonzero(piece[gram - 1:] == piece[:len(piece) - gram + 1])
    value = (sums[at + gram] - sums[at]) * down[at]
    order = np.argsort(value)
    sorted_values, owner = value[order], piece[at[order]]
    new = np.append(0, np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1)
    several = np.minimum.reduceat(owner, new) < np.maximum.reduceat(owner, new)
    lone = np.ones(len(text) + 1, np.int64)
    lone[at[order]] = ~np.repeat(several, np.diff(np.append(new, len(owner))))
    lone = np.append(0, np.cumsum(lone))
    places = np.arange(len(text) - width + 1)
    maybe = np.concatenate([[False], lone[places + width - gram + 1] == lone[places], [False]])
    start = np.flatnonzero(maybe[1:] & ~maybe[:-1])
    return start, np.flatnonzero(maybe[:-1] & ~maybe[1:]) - start


def _lowest_by_string(parts: list[bytes], owners: np.ndarray, width: int) -> np.ndarray:
    """For each string of each part, end to end, the smallest owner of a part with that string, through a suffix array."""
    lengths = np.array([len(part) for part in parts])
    counts = lengths - width + 1
    text, part = np.frombuffer(b"".join(parts), np.uint8), np.repeat(np.arange(len(parts)), lengths)
    at = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ranked = suffix_array(text)
    ranked = ranked[at[ranked] < counts[part[ranked]]]
    strings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, width)[ranked]).view(f"V{width}").ravel()
    new = np.append(0, np.flatnonzero(strings[1:] != strings[:-1]) + 1)
    result = np.zeros(counts.sum(), np.int64)
    result[(np.cumsum(counts) - counts)[part[ranked]] + at[ranked]] = np.repeat(
        np.minimum.reduceat(owners[part[ranked]], new), np.diff(np.append(new, len(ranked))))
    return result


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start`` and have ``count`` numbers."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def first_owners(pieces: list[bytes], keys: np.ndarray, owners: np.ndarray, width: int) -> list[np.ndarray]:
    """For each string of ``width`` bytes in each distinct piece, the smallest owner of a piece with that string.

    Only pieces with the same key can share strings. Of those, the parts that may be in other pieces are cut out, equal
    parts are combined, and parts that still differ within their key are sorted.
    """
    lengths = np.array([len(piece) for piece in pieces])
    counts = lengths - width + 1
    begins = np.cumsum(counts) - counts
    result = np.repeat(owners, counts)
    _, inverse, shares = np.unique(keys, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(shares[inverse] > 1)
    if len(mixed):
        data, piece = b"".join(pieces[i] for i in mixed), np.repeat(mixed, lengths[mixed])
        at = np.arange(len(data)) - np.repeat(np.cumsum(lengths[mixed]) - lengths[mixed], lengths[mixed])
        start, count = _shared_parts(np.frombuffer(data, np.uint8), piece, width)
        parts = pa.array([data[a:b] for a, b in zip(start.tolist(), (start + count + width - 1).tolist())], pa.binary()).dictionary_encode()
        code, parts = parts.indices.to_numpy(), parts.dictionary.to_pylist()
        if parts:
            order, new = _ordered_runs(code)
            lowest, key = np.minimum.reduceat(owners[piece[start[order]]], new), inverse[piece[start[order[new]]]]
            sizes = count[order[new]]
            known = np.repeat(lowest, sizes)
            first = np.cumsum(sizes) - sizes
            unsettled = np.flatnonzero(np.bincount(key)[key] > 1)
            if len(unsettled):
                known[_ranges(first[unsettled], sizes[unsettled])] = _lowest_by_string([parts[i] for i in unsettled], lowest[unsettled], width)
            result[_ranges(begins[piece[start]] + at[start], count)] = known[_ranges(first[code], count)]
    return np.split(result, np.cumsum(counts)[:-1])


def _whole_keys(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows, or one key's, from batches that are sorted by key."""
    kept = None
    for batch in batches:
        kept = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        key = kept.column("key").to_numpy()
        bounds = np.flatnonzero(key[1:] != key[:-1]) + 1
        begin = 0
        while begin + rows <= len(key):
            after = bounds[np.searchsorted(bounds, begin + rows):]
            if not len(after):
                break
            yield kept.slice(begin, after[0] - begin)
            begin = int(after[0])
        kept = kept.slice(begin)
    if kept is not None and kept.num_rows:
        yield kept


def _first_owners(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches, SORT_ROWS):
            coded = table.column("piece").combine_chunks().dictionary_encode()
            code = coded.indices.to_numpy()
            order, new = _ordered_runs(code)
            owners = np.minimum.reduceat(table.column("owner").to_numpy()[order], new)
            found = first_owners(coded.dictionary.to_pylist(), table.column("key").to_numpy()[order[new]], owners, width)
            # A block only hears of pieces with strings that an earlier document has.
            earlier = np.array([x.min() for x in found])[code] < table.column("owner").to_numpy()
            told = pa.array(earlier | table.column("several").to_numpy())
            found = pa.array([x.tobytes() for x in found], pa.binary()).take(pa.array(code).filter(told))
            yield from table.select(["block", "start", "single"]).filter(told).append_column("owners", found).combine_chunks().to_batches()
    return find


def _remove(width: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch, row, width)
                found, equal = (batch.column(name)[row].values for name in ("found", "equal"))
                edges = np.zeros(len(block.data) + 1, np.int64)
                if equal is not None and len(equal):
                    key, lowest = equal.field("key").to_numpy().view(np.uint64), equal.field("lowest").to_numpy()
                    order = np.argsort(key)
                    start, count = block.pieces(np.zeros(0, np.uint64))
                    match = order[np.searchsorted(key[order], block.key[start]).clip(max=len(order) - 1)]
                    hit = (key[match] == block.key[start]) & (lowest[match] < block.owner[start])
                    np.add.at(edges, start[hit], 1)
                    np.add.at(edges, start[hit] + count[hit] + width - 1, -1)
                if found is not None and len(found):
                    at, single = found.field("start").to_numpy(), found.field("single").to_numpy(zero_copy_only=False)
                    start, count = block.pieces(np.unique(block.key[at[single]]))
                    owners = found.field("owners")
                    known = np.frombuffer(b"".join(owners.to_pylist()), np.int64)
                    counts = np.diff(np.frombuffer(owners.buffers()[1], np.int32)[owners.offset:owners.offset + len(owners) + 1]) // 8
                    digest = block.hashes(at, counts + width - 1)
                    order = np.argsort(digest)
                    own = block.hashes(start, count + width - 1)
                    match = order[np.searchsorted(digest[order], own).clip(max=len(order) - 1)]
                    hit = digest[match] == own
                    start, count, match = start[hit], count[hit], match[hit]
                    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    place = np.repeat(start, count) + nth
                    repeated = place[known[np.repeat((np.cumsum(counts) - counts)[match], count) + nth] < block.owner[place]]
                    edges[repeated] += 1
                    edges[repeated + width] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                before = np.append(False, gone[:-1])
                before[block.offsets[:-1][np.diff(block.offsets) > 0]] = False
                begin = np.flatnonzero(gone & ~before)
                after = np.append(gone[1:], False)
                after[block.offsets[1:][np.diff(block.offsets) > 0] - 1] = False
                end = np.flatnonzero(gone & ~after) + 1
                base = block.offsets[block.doc[begin]]
                spans = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], ["begin", "stop"])
                kept = np.append(0, np.cumsum(~gone))[block.offsets].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    block.ids, pa.array(np.diff(block.offsets)),
                    pa.ListArray.from_arrays(np.searchsorted(begin, block.offsets).astype(np.int32), spans),
                    pa.Array.from_buffers(pa.binary(), len(block.ids), [None, pa.py_buffer(kept), pa.py_buffer(block.data[~gone])])],
                    ["id", "n_bytes", "spans", "kept"])
    return remove


def _by_block(table: DataFrame, parts: int) -> DataFrame:
    """``table`` written in buckets by block and read back; joins on the block leave its rows where they are.

    The catalog knows the table only until it is read; the files stay in the shared folder.
    """
    spark, name = table.sparkSession, f"by_block_{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")  # once the table is written, nothing reads the shuffles behind it
    try:
        table.write.bucketBy(parts, "block").option("path", scratch_dir(spark, "text-blocks")).saveAsTable(name)
    finally:
        spark.conf.unset(CLEAN_SHUFFLES) if before is None else spark.conf.set(CLEAN_SHUFFLES, before)
    found = spark.table(name)
    spark.sql(f"drop table {name}")
    return found


def _asked(keys: DataFrame, crowded: int, parts: int) -> DataFrame:
    """What each block learns about its keys: (block, equal, shared, crowded).

    ``equal`` has the keys whose pieces are all equal, with the smallest owner, where the block has a later one. The pieces
    of keys in ``shared`` are wanted as text, those of ``crowded`` ones as single strings.
    """
    told = keys.selectExpr(
        "key", "block", "owner", "pieces", "sum(pieces) over (partition by key) as total", "min(owner) over (partition by key) as lowest",
        "count(digest) over (partition by key) = count(*) over (partition by key) and min(digest) over (partition by key) = max(digest) over (partition by key) as equal")
    return told.where("total > 1 and (not equal or lowest < owner or pieces > 1)").repartition(parts, "block").groupBy("block").agg(
        F.expr("collect_list(struct(key, lowest)) filter (where equal)").alias("equal"),
        F.expr(f"collect_list(key) filter (where not equal and total <= {crowded})").alias("shared"),
        F.expr(f"collect_list(key) filter (where not equal and total > {crowded})").alias("crowded"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = PASSAGE_BYTES,
                             crowded: int = CROWDED_PIECES) -> DataFrame:
    """What is left of each document: (id, n_bytes, spans, kept), one row per row of ``docs``.

    Every byte in a string of ``width`` bytes that also starts in a document with a smaller id is removed. ``spans`` are the
    removed byte ranges (begin, stop exclusive), ``kept`` the UTF-8 bytes that remain, which can end within a character.
    Rows with the same id count as one document, rows without an id stay whole and remove nothing, null texts are empty.
    Keys with more than ``crowded`` pieces are compared string by string; results don't depend on it.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(_blocks, BLOCK_SCHEMA)
    blocks = _by_block(texts.select(F.monotonically_increasing_id().alias("block"), "*").repartition(parts, "block"), parts)
    asked = _by_block(_asked(blocks.mapInArrow(
        _keys(width), "key bigint, digest bigint, block bigint, owner bigint, pieces bigint"), crowded, parts), parts)

    pieces = blocks.join(asked.select("block", "shared", "crowded").where("size(shared) + size(crowded) > 0"), "block").mapInArrow(
        _pieces(width), "key bigint, block bigint, start bigint, single boolean, owner bigint, several boolean, piece binary")
    owners = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(
        _first_owners(width), "block bigint, start bigint, single boolean, owners binary")
    found = owners.groupBy("block").agg(F.collect_list(F.struct("start", "single", "owners")).alias("found"))
    return blocks.join(asked.select("block", "equal"), "block", "left").join(found, "block", "left").mapInArrow(
        _remove(width), "id bigint, n_bytes bigint, spans array<struct<begin:bigint,stop:bigint>>, kept binary").withColumnRenamed("id", id_col)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and the digest of what is left."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", F.expr("aggregate(spans, 0L, (n, x) -> n + x.stop - x.begin)").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")
