"""Vectorised text primitives for tasks that receive documents as Arrow batches.

A batch's text column is one UTF-8 buffer. Words, lines, windows and their
hashes are found on that buffer with numpy, many documents at a time, without
creating a Python object per word. All separators are ASCII, so working on
bytes never splits a character. A single text can be much longer than a chunk:
sums and hashes over it are built block by block, so no array of eight bytes
for each of its bytes is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once: a few arrays of eight bytes per text byte stay small.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_class(characters: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: Words are runs of anything but ASCII white space.
NOT_SPACE = ~byte_class(b" \t\n\v\f\r")


class Texts(NamedTuple):
    """Documents of one chunk: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """The sum of a per-byte value over each document."""
        return span_totals(per_byte, self.bounds[:-1], self.bounds[1:])


class Words(NamedTuple):
    """Word j is ``data[starts[j]:ends[j]]``; document i has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into slices of about ``size`` bytes of text; a longer text makes a slice alone."""
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("")
        wide = pa.types.is_large_string(texts.type)
        offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32) if len(texts) else np.zeros(1, np.int64)
        offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        raw = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            bounds = offsets[at : upto + 1]
            yield batch.slice(at, upto - at), Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            at = upto


def looked_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]`` for a table of 256 one-byte entries; read-only."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def _blocks(n: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of at most ``CHUNK_BYTES`` positions that cover 0 to ``n``."""
    return ((low, min(low + CHUNK_BYTES, n)) for low in range(0, n, CHUNK_BYTES))


def sums_before(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of ``values[:p]`` for each position p of ``at``, which is in ascending order."""
    sums, carry = np.zeros(len(at), np.int64), 0
    for low, high in _blocks(len(values)):
        running = np.cumsum(values[low:high], dtype=np.int64) + carry
        a, b = np.searchsorted(at, [low, high], "right")
        sums[a:b] = running[at[a:b] - low - 1]
        carry = running[-1]
    return sums


def span_totals(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values[starts:ends]`` for many spans at once, starts and ends in ascending order."""
    return sums_before(values, ends) - sums_before(values, starts)


def runs(texts: Texts, member: np.ndarray) -> Words:
    """Maximal runs of the bytes that ``member`` marks, never across documents."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = looked_up(member, texts.data)
    before, after = inside[:-2].copy(), inside[2:].copy()
    cuts = texts.bounds[1:-1]
    before[cuts[cuts < len(before)]] = False
    after[cuts[cuts > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.bounds))


def single_spaced(texts: Texts) -> Texts:
    """The same words, each followed by exactly one space."""
    data = np.insert(texts.data, texts.bounds[1:], 32)
    bounds = texts.bounds + np.arange(len(texts.bounds))
    in_word = looked_up(NOT_SPACE, data)
    follows = np.zeros(len(data), bool)
    follows[1:] = in_word[:-1] & ~in_word[1:]
    data[follows] = 32
    kept = in_word | follows
    return Texts(data[kept], sums_before(kept, bounds))


def lines(texts: Texts) -> Words:
    """The lines of each document as split at every line feed (empty lines included)."""
    feeds = np.flatnonzero(texts.data == 10)
    starts = np.concatenate([texts.bounds[:-1], feeds + 1])
    ends = np.concatenate([feeds, texts.bounds[1:]])
    owner_start = np.concatenate([np.arange(texts.rows), np.searchsorted(texts.bounds, feeds, "right") - 1])
    owner_end = np.concatenate([np.searchsorted(texts.bounds, feeds, "right") - 1, np.arange(texts.rows)])
    starts = starts[np.lexsort((starts, owner_start))]
    ends = ends[np.lexsort((ends, owner_end))]
    return Words(starts, ends, np.searchsorted(np.sort(owner_start), np.arange(texts.rows + 1)))


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        for slot, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[slot] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[starts:ends]`` that depends on the content alone."""
    powers, inverses = _powers_upto(len(values) + 1)
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=running[1:])
    return scrambled((running[ends] - running[starts]) * inverses[starts])


def byte_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, starts and ends in ascending order; equal to ``span_hashes`` of the bytes' values."""
    powers, inverses = _powers_upto(CHUNK_BYTES + 1)
    before_start, before_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    shift = np.ones(len(starts), np.uint64)
    carry = np.zeros(1, np.uint64)
    for low, high in _blocks(len(texts.data)):
        values = _BYTE_VALUES[texts.data[low:high]] * powers[: high - low]
        running = np.cumsum(values, dtype=np.uint64) * np.uint64(pow(_BASE, low, 1 << 64)) + carry
        for at, sums in ((starts, before_start), (ends, before_end)):
            a, b = np.searchsorted(at, [low, high], "right")
            sums[a:b] = running[at[a:b] - low - 1]
        a, b = np.searchsorted(starts, [low, high])
        shift[a:b] = inverses[starts[a:b] - low] * np.uint64(pow(_INVERSE, low, 1 << 64))
        carry = running[-1:]
    return scrambled((before_end - before_start) * shift)


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive symbols."""
    hashes = np.empty(max(0, len(symbols) - size + 1), np.uint64)
    for low, high in _blocks(len(hashes)):
        at = np.arange(high - low)
        hashes[low:high] = span_hashes(symbols[low : high + size - 1], at, at + size)
    return hashes


def same_owner(owner: np.ndarray, size: int) -> np.ndarray:
    """For every window of ``size`` symbols, whether it lies within one document."""
    n = max(0, len(owner) - size + 1)
    return owner[:n] == owner[size - 1 : size - 1 + n]


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``size`` that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=total + size)
    steps[size:] -= steps[:-size].copy()
    return np.cumsum(steps)[:total] > 0
