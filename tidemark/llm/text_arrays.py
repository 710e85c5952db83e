"""Whole batches of texts as numpy arrays: bytes, words, word hashes and shingles.

The functions work on Arrow record batches inside Spark tasks. A batch is cut into slices of whole
texts of about ``SLICE_BYTES``, so that memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _word_bytes() -> np.ndarray:
    """Bytes of words (digits, letters in lower case, all of non-ASCII characters), 0 for all others."""
    fold = np.zeros(256, np.uint8)
    for b in range(256):
        if b >= 128 or chr(b).isalnum():
            fold[b] = ord(chr(b).lower()) if b < 128 else b
    return fold


WORD_BYTES = _word_bytes()
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of whole rows with about ``limit`` bytes of text, or one longer text."""
    _, offsets = utf8(batch.column(batch.schema.get_field_index(text)))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: nearby values become unrelated."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (h >> np.uint64(29))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of an odd base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            values = np.full(n, base, np.uint64)
            values[0] = 1
            _powers[name] = np.multiply.accumulate(values)
    return _powers["up"], _powers["down"]


class Words:
    """The words of consecutive texts: ``doc`` (text number), ``start``, ``end`` (bytes), ``hash``, and ``first``,
    the n + 1 offsets of the texts' words. Words are runs of digits, ASCII letters in lower case and non-ASCII characters."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        folded = WORD_BYTES[data]
        inside = folded != 0
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = offsets[:-1][np.diff(offsets) > 0]
        starts[filled] = inside[filled]
        ends[filled[1:] - 1] = inside[filled[1:] - 1]
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        up, down = powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[folded] * up[:len(data)], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * down[self.start])
        self.first = np.searchsorted(self.start, offsets)
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words, sorted within the text, and the n + 1 offsets.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    n, counts = len(words.hash), np.diff(words.first)
    rolled = np.zeros(n, np.uint64)
    for i in range(size):
        part = np.zeros(n, np.uint64)
        part[:n - i] = words.hash[i:]
        if i:
            last = words.first[words.doc + 1] - np.arange(n) <= i  # the run would leave the text
            part[last] = 0
        rolled = rolled * np.uint64(_BASE) + part
    begins = np.arange(n) - words.first[words.doc]
    keep = (begins + size <= counts[words.doc]) | (begins == 0)
    doc, rolled = words.doc[keep], mix(rolled[keep])
    order = np.lexsort((rolled, doc))
    doc, rolled = doc[order], rolled[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (rolled[1:] != rolled[:-1])
    doc, rolled = doc[new], rolled[new]
    return rolled, np.searchsorted(doc, np.arange(len(counts) + 1))
