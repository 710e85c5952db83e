"""Static range asymmetric numeral coding of token ids with numpy: many interleaved lanes share one frequency table.

A table is fitted once and serves any number of blocks. A block is coded on its own: step by step, every lane takes one
id. At regular steps the states of all lanes and the place in the stream are kept as a checkpoint, with a checksum of
the ids up to the next one, so decoding can start at any checkpoint and run in parallel.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

LANES = 2048
STEPS = 128
LOW = np.uint64(2**31)
WORD = np.uint64(32)
HEAD = struct.Struct("<QIII")


class DamagedBlock(ValueError):
    """Decoded ids don't match their checksum."""


@dataclass
class Table:
    """Symbols in use, their shares of 2**bits and the shares' running sum."""

    symbols: np.ndarray
    share: np.ndarray
    bits: int

    def __post_init__(self):
        self.below = np.append(0, np.cumsum(self.share))[:-1].astype(np.uint64)

    @classmethod
    def fit(cls, ids: np.ndarray) -> Table:
        """Shares near the frequencies in ``ids``, at least 1 for each symbol that occurs."""
        counts = np.bincount(ids) if len(ids) else np.ones(1, np.int64)
        symbols = np.flatnonzero(counts)
        bits = max(12, int(len(symbols) - 1).bit_length() + 2)
        exact = counts[symbols] * (2.0**bits / counts.sum())
        share = np.maximum(1, exact.astype(np.int64))
        surplus = int(share.sum()) - 2**bits
        order = np.argsort(-share, kind="stable")
        if surplus < 0:
            share[order[0]] -= surplus
        for i in order:  # the largest give what rounding up has taken
            if surplus <= 0:
                break
            given = min(surplus, int(share[i] // 2))
            share[i] -= given
            surplus -= given
        return cls(symbols.astype(np.uint32), share.astype(np.uint64), bits)

    def pack(self) -> bytes:
        """The table as bytes."""
        return struct.pack("<BI", self.bits, len(self.symbols)) + zlib.compress(
            np.diff(self.symbols, prepend=np.uint32(0)).astype("<u4").tobytes() + self.share.astype("<u4").tobytes(), 1)

    @classmethod
    def unpack(cls, data: bytes) -> Table:
        """The table from the bytes of ``pack``."""
        bits, n = struct.unpack_from("<BI", data)
        values = np.frombuffer(zlib.decompress(data[5:]), "<u4")
        return cls(np.cumsum(values[:n], dtype=np.uint32), values[n:].astype(np.uint64), bits)


def encode(ids: np.ndarray, table: Table, lanes: int = LANES, steps: int = STEPS) -> bytes:
    """One block of ``ids``, all of them symbols of ``table``."""
    lanes = max(1, min(lanes, len(ids) // 32))
    rows = -(-len(ids) // lanes)
    place = np.zeros(rows * lanes, np.int64)
    place[:len(ids)] = np.searchsorted(table.symbols, ids)
    share, below = table.share[place].reshape(rows, lanes), table.below[place].reshape(rows, lanes)
    state, bits = np.full(lanes, LOW), np.uint64(table.bits)
    words, kept = [np.zeros(0, np.uint32)] * rows, []
    for i in range(rows - 1, -1, -1):
        f = share[i]
        full = (state >> (np.uint64(63) - bits)) >= f
        words[i] = state[full].astype(np.uint32)
        state = np.where(full, state >> WORD, state)
        whole = state // f
        state = (whole << bits) + (state - whole * f) + below[i]
        if i % steps == 0:
            kept.append(state)
    places = np.append(0, np.cumsum([len(w) for w in words]))[:-1][::steps] if rows else np.zeros(0)
    size = steps * lanes
    sums = [zlib.crc32(ids[i:i + size].astype("<u4").tobytes()) for i in range(0, len(ids), size)]
    return b"".join([HEAD.pack(len(ids), lanes, steps, len(kept)), np.array(sums, "<u4").tobytes(), places.astype("<u8").tobytes(),
                     *(s.astype("<u8").tobytes() for s in reversed(kept)), *(w.astype("<u4").tobytes() for w in words)])


def decode(block: bytes, table: Table, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, read from the last checkpoint before ``start``; ``DamagedBlock`` if a checksum fails."""
    n, lanes, steps, points = HEAD.unpack_from(block)
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    at = HEAD.size
    sums = np.frombuffer(block, "<u4", points, at)
    places = np.frombuffer(block, "<u8", points, at + 4 * points)
    states = np.frombuffer(block, "<u8", points * lanes, at + 12 * points).reshape(points, lanes)
    words = np.frombuffer(block, "<u4", offset=at + 12 * points + 8 * points * lanes)
    size = steps * lanes
    from_point, to_point = start // size, -(-stop // size)
    slot_place = np.repeat(np.arange(len(table.symbols), dtype=np.uint32), table.share.astype(np.int64))
    slot_add = np.arange(2**table.bits, dtype=np.uint64) - table.below[slot_place]
    slot_share, bits, mask = table.share[slot_place], np.uint64(table.bits), np.uint64(2**table.bits - 1)
    rows = min(to_point * steps, -(-n // lanes)) - from_point * steps
    slots = np.empty((rows, lanes), np.int64)
    state, at = states[from_point], int(places[from_point])
    for i in range(rows):
        slot = slots[i] = (state & mask).astype(np.int64)
        state = slot_share[slot] * (state >> bits) + slot_add[slot]
        need = np.flatnonzero(state < LOW)
        if at + len(need) > len(words):
            raise DamagedBlock("the stream ends too early")
        state[need] = (state[need] << WORD) | words[at:at + len(need)]
        at += len(need)
    ids = table.symbols[slot_place[slots.ravel()]][:min(n, to_point * size) - from_point * size]
    for k in range(from_point, to_point):
        low = (k - from_point) * size
        if zlib.crc32(ids[low:low + size].astype("<u4").tobytes()) != sums[k]:
            raise DamagedBlock(f"ids {k * size} to {min(n, (k + 1) * size)} don't match their checksum")
    return ids[start - from_point * size:stop - from_point * size]
