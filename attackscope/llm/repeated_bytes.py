"""Byte-level removal of repeated strings, by sorting suffixes with bucket-pointer refinement."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from attackscope.llm import textops as ops
from attackscope.llm.repeated_spans import Unit, cut_repeats

LENGTH = 100  # bytes
_GRAM = 32


def _bytes(texts: ops.Texts) -> ops.Words:
    at = np.arange(len(texts.data) + 1)
    return ops.Words(at[:-1], at[1:], texts.bounds)


def _buckets(keys: np.ndarray) -> np.ndarray:
    """The rank of each key: equal keys share a bucket."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], keys[order][1:] != keys[order][:-1]]))
    return ranks


def repeated_windows(segments: list[bytes], windows: list[int], length: int = LENGTH) -> np.ndarray:
    """For the first ``windows[i]`` positions of each segment: does the string there occur earlier?

    Suffixes start in buckets of equal 8-grams. A bucket is refined by sorting
    its suffixes on the buckets of the positions that follow, so each round
    doubles the compared length by using the result of the round before, until
    ``length`` bytes are compared. Windows that are alone in their bucket are
    done, and later rounds sort only what the others still need.
    """
    data = np.frombuffer(b"".join(segments) + bytes(length), np.uint8)
    size = len(data) - length
    begins = np.cumsum([0, *map(len, segments)])[:-1]
    counts = np.array(windows, np.int64)
    at = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    grams = np.zeros(size, np.uint64)
    for i in range(8):
        grams = grams << np.uint64(8) | data[i : i + size]
    lengths = [8]
    while lengths[-1] < length:
        lengths.append(min(2 * lengths[-1], length))
    offsets = [[0]]  # from a window's start to the positions whose buckets it needs, for the last round first
    for shorter, longer in zip(lengths[-2::-1], lengths[::-1], strict=False):
        offsets.append(sorted({o + step for o in offsets[-1] for step in (0, longer - shorter)}))
    buckets, live = _buckets(grams), np.ones(len(at), bool)
    for shorter, longer, needed in zip(lengths, lengths[1:], offsets[-2::-1], strict=False):
        wanted = np.zeros(size, bool)
        for offset in needed:
            wanted[at[live] + offset] = True
        where = np.flatnonzero(wanted)
        refined = np.full(size, -1, np.int64)
        refined[where] = _buckets(buckets[where] * size + buckets[where + longer - shorter])
        buckets = refined
        live[live] = np.bincount(buckets[where], minlength=1)[buckets[at[live]]] > 1
    again = np.zeros(len(at), bool)
    open_windows = np.flatnonzero(live)
    _, first = np.unique(buckets[at[open_windows]], return_index=True)
    again[open_windows] = True
    again[open_windows[first]] = False
    return again


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts earlier in the corpus.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``. The result has its
    other columns and ``_kept`` (the remaining UTF-8 bytes, which may cut a
    character), ``_n_units`` (bytes), ``_n_removed`` and ``_n_spans`` (maximal
    removed runs). Null texts have no bytes and stay null; texts shorter than ``length``
    stay whole. See ``cut_repeats`` for rows without an id and repeated rows.
    """
    search = lambda segments, windows: repeated_windows(segments, windows, length)
    unit = Unit(_bytes, lambda texts: texts, length, min(_GRAM, length), search)
    return cut_repeats(docs, unit, lambda texts, units, gone: ~gone)
