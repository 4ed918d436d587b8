"""Remove passages that already occurred earlier in the corpus.

A window of ``length`` consecutive units (bytes or words) is a repeat if the
same content starts earlier: in a document with a smaller id, or further up in
the same one. Every unit inside a repeat is removed.

Comparing all windows of a corpus would mean shuffling each text many times
over. Instead, every window names an anchor, the k-gram inside it with the
smallest hash, so equal windows name equal anchors:

1. anchors are counted; a window whose anchor occurs once has no repeat,
2. windows with a shared anchor meet in one place, as short text segments, and
   are compared exactly by the search function of the caller,
3. segments around an anchor with very many occurrences are spread over several
   places; windows that are new in each of them are compared once more by digest,
4. each document gets the list of its repeats and is cut.

Records travel packed, many to a row, so the shuffles carry little besides the
values themselves. Documents are grouped by a hash of their id and shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attackscope.llm import textops as ops

GROUP_BYTES = 4 << 20  # text of the documents that are handled together
PLACE_BYTES = 16 << 20  # text per place where anchors or segments meet
#: Segments of one anchor that are compared in one place.
ANCHOR_SEGMENTS = 1000

#: Given segments in corpus order and how many windows each has, tells for every window whether an earlier one is equal.
Search = Callable[[list[bytes], list[int]], np.ndarray]


class Unit(NamedTuple):
    """What is compared, and how."""

    locate: Callable[[ops.Texts], ops.Words]  # the units of each text
    normal: Callable[[ops.Texts], ops.Texts]  # texts in which equal windows have equal bytes
    length: int  # units in a window
    gram: int  # units in an anchor
    search: Search

    def split(self, texts: ops.Texts) -> tuple[np.ndarray, ops.Words]:
        """The normal bytes of a chunk and the units in them."""
        texts = self.normal(texts)
        return texts.data, self.locate(texts)


class Anchors(NamedTuple):
    """Runs of windows that share an anchor: windows ``first`` to ``last`` of document ``owner``."""

    key: np.ndarray
    first: np.ndarray
    last: np.ndarray
    owner: np.ndarray


def anchors(data: np.ndarray, units: ops.Words, unit: Unit) -> Anchors:
    """The anchor of every window of a chunk; positions count units from the chunk's start.

    Windows are taken in ranges, so the arrays stay small for a long text too. A
    run of windows that crosses two ranges is reported in two parts.
    """
    n = max(0, len(units.starts) - unit.length + 1)
    parts = [_range_anchors(data, units, unit, low, min(low + ops.CHUNK_BYTES, n)) for low in range(0, max(n, 1), ops.CHUNK_BYTES)]
    return Anchors(*(np.concatenate(p) for p in zip(*parts, strict=True)))


def _range_anchors(data: np.ndarray, units: ops.Words, unit: Unit, low: int, high: int) -> Anchors:
    """The anchors of the windows that start at the units from ``low`` to ``high``."""
    upto = high + unit.length - 1
    owner = np.repeat(np.arange(len(units.first) - 1), np.diff(np.clip(units.first, low, upto)))
    inside = np.flatnonzero(ops.same_owner(owner, unit.length)) if high > low else np.zeros(0, np.int64)
    if not inside.size:
        none = np.zeros(0, np.int64)
        return Anchors(none.astype(np.uint64), none, none, none)
    begin, end = units.starts[low], units.ends[upto - 1]
    symbols = ops.byte_hashes(ops.Texts(data[begin:end], np.zeros(1, np.int64)), units.starts[low:upto] - begin, units.ends[low:upto] - begin)
    grams = ops.window_hashes(symbols, unit.gram)
    # Smallest hash, then leftmost: the position fills the lower half.
    lowest = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    span, width = unit.length - unit.gram + 1, 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        width += step
    at = (lowest[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.concatenate([[True], at[1:] != at[:-1]])
    ends = np.concatenate([np.flatnonzero(new)[1:], [len(at)]]) - 1
    return Anchors(grams[at[new]], inside[new] + low, inside[ends] + low, owner[inside[new]])


def _pack(key: np.ndarray, values: dict[str, np.ndarray], sizes: dict[str, np.ndarray] | None = None) -> pa.Table:
    """One row per distinct key, with each value column as the bytes of its array.

    A column named in ``sizes`` holds bytes already, that many for each record.
    """
    order = np.argsort(key, kind="stable")
    key = key[order]
    cuts = np.concatenate([np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), [len(key)]]) if len(key) else np.zeros(1, np.int64)
    columns = {"place": pa.array(key[cuts[:-1]].astype(np.int64))}
    for name, value in values.items():
        if sizes and name in sizes:
            size = sizes[name]
            starts = (np.cumsum(size) - size)[order]
            value, ends = _gathered(value, starts, size[order]), np.concatenate([[0], np.cumsum(size[order])])[cuts]
        else:
            value, ends = value[order], cuts * value.itemsize
        value = np.ascontiguousarray(value)
        columns[name] = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(value)])
    return pa.table(columns)


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of many slices, one after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The content of many slices, one after another, copied some slices at a time."""
    upto = np.concatenate([[0], np.cumsum(sizes)])
    result = np.empty(upto[-1], data.dtype)
    cuts = np.unique(np.append(np.searchsorted(upto, np.arange(0, upto[-1], ops.CHUNK_BYTES)), len(sizes)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        result[upto[a] : upto[b]] = data[_slices(starts[a:b], sizes[a:b])]
    return result


def _unpack(table: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _packed(*names: str) -> str:
    return ", ".join(["place long", *(f"{n} binary" for n in names)])


def _later(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which records have the same keys as one with a smaller document id or start."""
    order = np.lexsort((start, doc, *keys))
    new = np.ones(len(order), bool)
    for k in keys:
        k = k[order]
        new[1:] &= k[1:] == k[:-1]
    new[:1] = False
    doc, start = doc[order], start[order]
    first = np.maximum.accumulate(np.where(new, 0, np.arange(len(order))))
    later = np.zeros(len(order), bool)
    later[order] = new & ((doc != doc[first]) | (start != start[first]))
    return later


def repeats(grouped: DataFrame, unit: Unit, places: int) -> DataFrame:
    """``place, doc, start, end``: packed ranges of repeated windows; ``place`` is the document group."""

    def count_anchors(table: pa.Table) -> pa.Table:
        found = [anchors(*unit.split(texts), unit).key for _, texts in _known(table)]
        keys, times = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        group = np.full(len(keys), table.column("_group")[0].as_py())
        return _pack(keys % np.uint64(places), {"key": keys, "times": times, "group": group})

    def shared_anchors(table: pa.Table) -> pa.Table:
        key, times, group = _unpack(table, "key", np.uint64), _unpack(table, "times"), _unpack(table, "group")
        _, which = np.unique(key, return_inverse=True)
        total = np.bincount(which, times).astype(np.int64)[which]
        shared = total > 1
        return _pack(group[shared], {"key": key[shared], "parts": -(-total[shared] // ANCHOR_SEGMENTS)})

    def cut_segments(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        key, parts = _unpack(wanted, "key", np.uint64), _unpack(wanted, "parts")
        order = np.argsort(key)
        key, parts = key[order], parts[order]
        fields: dict[str, list] = {n: [] for n in ("key", "open", "doc", "start", "windows", "bytes", "text")}
        for batch, texts in _known(docs) if len(key) else ():
            data, units = unit.split(texts)
            a = anchors(data, units, unit)
            at = np.minimum(np.searchsorted(key, a.key), len(key) - 1)
            some = np.flatnonzero(key[at] == a.key)
            doc = batch.column("doc_id").to_numpy()[a.owner[some]].astype(np.int64)
            part = (ops.scrambled(doc.view(np.uint64)) % parts[at[some]].astype(np.uint64)).astype(np.uint64)
            begin, end = units.starts[a.first[some]], units.ends[a.last[some] + unit.length - 1]
            values = (ops.scrambled(a.key[some] + part), (parts[at[some]] > 1).astype(np.int64), doc, a.first[some] - units.first[a.owner[some]])
            for name, value in zip(fields, (*values, a.last[some] - a.first[some] + 1, end - begin, _gathered(data, begin, end - begin)), strict=True):
                fields[name].append(value)
        joined = {n: np.concatenate(v) if v else np.zeros(0, np.uint8 if n == "text" else np.int64) for n, v in fields.items()}
        group = docs.column("_group")[0].as_py() if len(docs) else 0
        joined["group"] = np.full(len(joined["key"]), group)
        return _pack(joined["key"].astype(np.uint64) % np.uint64(places), joined, {"text": joined["bytes"]})

    def compare(table: pa.Table) -> pa.Table:
        key = _unpack(table, "key", np.uint64)
        still_open, doc, start, windows, size, group = (_unpack(table, n) for n in ("open", "doc", "start", "windows", "bytes", "group"))
        text, text_at = b"".join(table.column("text").to_pylist()), np.cumsum(size) - size
        order = np.lexsort((start, doc, key))
        found: list[tuple[int, int, int]] = []  # segment, first and last repeated window
        fresh: list[tuple[int, int, bytes]] = []  # segment, window, digest
        batch, batch_bytes = [], 0

        def search() -> None:
            nonlocal batch, batch_bytes
            segments = [text[text_at[i] : text_at[i] + size[i]] for i, _ in batch]
            again = unit.search([s for s, (_, alone) in zip(segments, batch, strict=True) if not alone], [int(windows[i]) for i, alone in batch if not alone])
            used = 0
            for content, (i, alone) in zip(segments, batch, strict=True):
                n = int(windows[i])
                own = np.zeros(n, bool) if alone else again[used : used + n]
                used += 0 if alone else n
                if own.any():
                    steps = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
                    found.extend((i, int(a), int(b)) for a, b in zip(steps[::2], steps[1::2], strict=True))
                if still_open[i]:
                    _, units = unit.split(ops.Texts(np.frombuffer(content, np.uint8), np.array([0, len(content)])))
                    fresh.extend((i, int(w), hashlib.blake2b(content[units.starts[w] : units.ends[w + unit.length - 1]], digest_size=16).digest()) for w in np.flatnonzero(~own))
            batch, batch_bytes = [], 0

        edges = np.flatnonzero(np.diff(key[order])) + 1
        for same in np.split(order, edges) if len(order) else ():
            distinct: dict[bytes, int] = {}
            for i in same.tolist():
                first = distinct.setdefault(text[text_at[i] : text_at[i] + size[i]], i)
                if first != i and (doc[first], start[first]) != (doc[i], start[i]):
                    found.append((i, 0, int(windows[i])))
            alone = len(distinct) == 1
            if not alone or still_open[same[0]]:
                batch += [(i, alone) for i in distinct.values()]
                batch_bytes += sum(map(len, distinct))
                if batch_bytes > ops.CHUNK_BYTES:
                    search()
        search()
        i, a, b = (np.array(x, np.int64) for x in (zip(*found, strict=True) if found else ((), (), ())))
        done = _pack(group[i], {"doc": doc[i], "start": start[i] + a, "end": start[i] + b})
        digests = np.frombuffer(b"".join(d for _, _, d in fresh), np.uint64).reshape(-1, 2)
        i, w = (np.array([f[k] for f in fresh], np.int64) for k in (0, 1))
        pending = _pack(digests[:, 0] % np.uint64(places), {"doc": doc[i], "start": start[i] + w, "high": digests[:, 0], "low": digests[:, 1], "group": group[i]})
        return pa.concat_tables([done, pending], promote_options="default").select(["place", "doc", "start", "end", "high", "low", "group"])

    def settle(table: pa.Table) -> pa.Table:
        """Pass finished ranges on, and find the repeats among windows that were new in their place."""
        open_rows = table.filter(pc.is_valid(table.column("high")))
        done = table.filter(pc.is_null(table.column("high"))).select(["place", "doc", "start", "end"])
        doc, start, group = (_unpack(open_rows, n) for n in ("doc", "start", "group"))
        again = _later([_unpack(open_rows, "high", np.uint64), _unpack(open_rows, "low", np.uint64)], doc, start)
        more = _pack(group[again], {"doc": doc[again], "start": start[again], "end": start[again] + 1})
        return pa.concat_tables([done, more])

    by_place = lambda df: df.groupBy("place")
    counted = grouped.groupBy("_group").applyInArrow(count_anchors, _packed("key", "times", "group"))
    shared = by_place(counted).applyInArrow(shared_anchors, _packed("key", "parts"))
    segments = grouped.groupBy("_group").cogroup(by_place(shared)).applyInArrow(cut_segments, _packed("key", "open", "doc", "start", "windows", "bytes", "text", "group"))
    compared = by_place(segments).applyInArrow(compare, _packed("doc", "start", "end", "high", "low", "group"))
    return by_place(compared).applyInArrow(settle, _packed("doc", "start", "end"))


def _known(table: pa.Table):
    """Chunks of the documents that have an id."""
    table = table.select(["doc_id", "text"]).combine_chunks()
    return ops.chunks(iter(table.filter(pc.is_valid(table.column("doc_id"))).to_batches()))


def cut_repeats(docs: DataFrame, unit: Unit, cut: Callable[[ops.Texts, ops.Words, np.ndarray], np.ndarray]) -> DataFrame:
    """``docs`` with ``_kept`` (bytes; null for a null text), ``_n_units``, ``_n_removed`` and ``_n_spans``, without ``text``.

    ``cut`` tells which bytes of a text stay, given its units and which of them are removed.
    Documents without an id stay whole and are compared with nothing. Rows that
    share an id are one document that was listed twice, and are cut alike.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, places = total // GROUP_BYTES + 1, total // PLACE_BYTES + 1
    by = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    grouped = docs.withColumn("_group", F.pmod(F.xxhash64(by), F.lit(groups)))
    others = [c for c in docs.columns if c != "text"]
    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField("_kept", T.BinaryType())] + [T.StructField(n, T.LongType()) for n in ("_n_units", "_n_removed", "_n_spans")])

    def apply(table: pa.Table, ranges: pa.Table) -> pa.Table:
        doc, start, end = (_unpack(ranges, n) for n in ("doc", "start", "end"))
        order = np.argsort(doc, kind="stable")
        doc, start, end = doc[order], start[order], end[order]
        parts = []
        for batch, texts in ops.chunks(iter(table.combine_chunks().to_batches())):
            units = unit.locate(texts)
            n_units = np.diff(units.first)
            steps = np.zeros(len(units.starts) + 1, np.int32)
            ids = batch.column("doc_id")
            known = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False))
            value = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)[known]
            low, high = np.searchsorted(doc, value), np.searchsorted(doc, value, "right")
            at = _slices(low, high - low)
            base = np.repeat(units.first[known], high - low)
            np.add.at(steps, base + start[at], 1)
            np.add.at(steps, base + end[at] + unit.length - 1, -1)
            gone = np.cumsum(steps[:-1], dtype=np.int32) > 0
            opened = gone.copy()
            opened[1:] &= ~gone[:-1]
            opened[units.first[:-1][n_units > 0]] = gone[units.first[:-1][n_units > 0]]
            stays = cut(texts, units, gone)
            kept = np.ascontiguousarray(texts.data[stays])
            ends = ops.sums_before(stays, texts.bounds).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(kept)])
            kept = pc.if_else(batch.column("text").is_valid(), kept, None)
            counts = [n_units, ops.span_totals(gone, units.first[:-1], units.first[1:]), ops.span_totals(opened, units.first[:-1], units.first[1:])]
            parts.append(pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), kept, *(pa.array(c.astype(np.int64)) for c in counts)], schema.names))
        return pa.Table.from_batches(parts) if parts else table.slice(0, 0).select(others)

    found = repeats(grouped, unit, places)  # all columns, so that one shuffle of the texts serves every step
    return grouped.groupBy("_group").cogroup(found.groupBy("place")).applyInArrow(apply, schema)
