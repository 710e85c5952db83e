"""Packing documents into fixed-length training sequences by first-fit decreasing.

Documents are dealt at random into groups of about ``GROUP_IDS`` ids, and every group is packed on its own. Whole
sequences are cut off long documents; the rest of each document goes, longest first, into the first sequence with
enough room, found in a tournament tree over the sequences' free room. Then the emptiest sequences are dissolved into
the room that is left in the others, and the one that stays unfilled is cut into lengths that are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import slices
from tidemark.llm.token_ids import END_ID, shared_tokenizer, tokenizer_path

LENGTH = 2048
GROUP_IDS = 4_000_000
SCHEMA = ("id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "`offset` bigint")


class FreeRoom:
    """A tournament tree over the free room of ``n`` sequences; each inner node holds the larger of its two."""

    def __init__(self, n: int, length: int):
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.most = [length] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Take ``size`` from the first sequence that has as much; its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        most[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            larger = max(most[2 * node], most[2 * node + 1])
            if most[node] == larger:
                break
            most[node] = larger
        return found


def pack(sizes: np.ndarray, length: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, size) that hold every id of documents of these ``sizes`` once."""
    full, rest = np.divmod(sizes, length)
    sequences = [[(int(d), k * length, length)] for d in np.flatnonzero(full) for k in range(int(full[d]))]
    left = [d for d in np.argsort(-rest, kind="stable") if rest[d]]
    room, open_ones = FreeRoom(len(left), length), []
    for d in left:
        at = room.take(int(rest[d]))
        if at == len(open_ones):
            open_ones.append([])
        open_ones[at].append((int(d), int(full[d]) * length, int(rest[d])))
    fill = [sum(p[2] for p in pieces) for pieces in open_ones]
    order = sorted(range(len(fill)), key=lambda i: (-fill[i], i))
    first, last = 0, len(order) - 1
    while first < last:  # fill the fullest from the emptiest
        target, source = order[first], order[last]
        gap = length - fill[target]
        if not gap:
            first += 1
            continue
        d, start, size = open_ones[source].pop()
        moved = min(gap, size)
        open_ones[target].append((d, start + size - moved, moved))
        if size > moved:
            open_ones[source].append((d, start, size - moved))
        fill[target] += moved
        fill[source] -= moved
        if not fill[source]:
            last -= 1
    sequences += [open_ones[i] for i in order[:last] if fill[i]]
    if order:
        sequences += _powers_of_two(open_ones[order[last]])
    return sequences


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """One sequence cut into sequences whose lengths are different powers of two."""
    out, pieces, total = [], pieces[::-1], sum(p[2] for p in pieces)
    for want in (1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1):
        out.append([])
        while want:
            d, start, size = pieces.pop()
            out[-1].append((d, start, min(size, want)))
            if size > want:
                pieces.append((d, start + want, size - want))
            want -= min(size, want)
    return out


def _group(ids: np.ndarray, doc_ids: list, sizes: np.ndarray, length: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    upto, data = np.append(0, np.cumsum(sizes)), memoryview(ids.astype("<u4").tobytes())
    sequences = pack(sizes, length)
    d, start, size, number, offset = np.array(
        [(d, start, size, number, offset) for number, pieces in enumerate(sequences) for (d, start, size), offset
         in zip(pieces, np.cumsum([0, *(p[2] for p in pieces)]).tolist(), strict=False)], np.int64).reshape(-1, 5).T
    at = upto[d] + start
    sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + size).tolist(), strict=True)]
    return pa.RecordBatch.from_arrays([
        pa.array(doc_ids, pa.int64()).take(pa.array(d)), pa.array(start), pa.array(size), pa.array(sums, pa.int64()), pa.array(sizes[d]),
        pa.array(number + first_sequence), pa.array(offset)],
        ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]), len(sequences)


def _pack(path: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sequence = shared_tokenizer(path, end_id), TaskContext.get().partitionId() << 40
        ids, doc_ids, sizes, held = [], [], [], 0

        def close():
            return _group(np.concatenate(ids), doc_ids, np.concatenate(sizes), length, sequence)

        for batch in batches:
            for rows in slices(batch, "text"):
                found, first = tokenizer.encode(rows.column("text").to_pylist())
                ids.append(found)
                doc_ids += rows.column("id").to_pylist()
                sizes.append(np.diff(first))
                held += len(found)
                if held >= GROUP_IDS:
                    packed, n = close()
                    yield packed
                    sequence += n
                    ids, doc_ids, sizes, held = [], [], [], 0
        if held:
            yield close()[0]
    return run


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: (id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all of its ids with the closing ``end_id``,
    ``offset`` the ids before it in its sequence. Sequences have ``length`` ids or a smaller power of two. A null text
    counts as empty and gives one piece with the end id. ``tokenizer`` is the path of a tokenizers file that every
    executor has. Groups follow from a hash of the row, so a task that runs again gives the same pieces.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    dealt = rows.withColumn("deal", F.xxhash64("id", "text")).repartition("deal").sortWithinPartitions("deal", "id")
    return dealt.select("id", "text").mapInArrow(_pack(tokenizer, length, end_id), SCHEMA).withColumnRenamed("id", id_col)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
