"""Find passages of benchmark items inside documents: an exact, prefix-filtered set join.

An item is cut into windows of 13 words. A window can only occur where all of
its five-word shingles occur, so it is enough to join on one of them: the one
that is rarest in the corpus. Each hit of that shingle fixes where the window
would have to start (positional bound) and end (length bound); what remains is
compared word by word.

The benchmark is the query set. It is taken in blocks of bounded size, each
broadcast to one pass over the documents; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attackscope.llm import textops as ops
from attackscope.llm.storage import stored

WINDOW = 13  # words
SHINGLE = 5  # words
#: Benchmark text handled in one pass; its index takes about ten times as much memory.
BLOCK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = ops.byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))

FOUND = "array<struct<start: bigint, size: bigint, item_id: string>>"


class Windows(NamedTuple):
    """Benchmark windows of one shingle length, grouped by their rarest shingle."""

    shingle: np.ndarray  # sorted, one entry per window
    offset: np.ndarray  # of the shingle inside the window
    size: np.ndarray
    whole: np.ndarray  # hash of the window
    item: np.ndarray
    words: list[bytes]


class Prepared(NamedTuple):
    texts: ops.Texts
    words: ops.Words
    hashes: np.ndarray


def _prepare(texts: ops.Texts) -> Prepared:
    lowered = ops.Texts(ops.looked_up(_LOWER, texts.data), texts.bounds)
    words = ops.runs(lowered, _WORD)
    return Prepared(lowered, words, ops.byte_hashes(lowered, words.starts, words.ends))


def _joined(p: Prepared, start: int, size: int) -> bytes:
    return b" ".join(p.texts.data[a:b].tobytes() for a, b in zip(p.words.starts[start : start + size], p.words.ends[start : start + size], strict=True))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The items with a text, in lists of about ``BLOCK_BYTES``; at least one list."""
    block, size, any_yet = [], 0, False
    rows = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size, any_yet = [], 0, True
    if block or not any_yet:
        yield block


def _item_windows(words: ops.Words) -> list[tuple[int, int, int]]:
    """(item, first word, words) of every window; an item shorter than a window is one itself."""
    found = []
    for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        size = min(WINDOW, b - a)
        if size:
            found += [(item, start, size) for start in range(a, b - size + 1)]
    return found


def shingle_counts(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each wanted shingle (sorted hashes, by shingle length) occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(hashes), np.int64) for size, hashes in shared.value.items()}
        for _, texts in ops.chunks(batches):
            p = _prepare(texts)
            owner = p.words.owner
            for size, hashes in shared.value.items():
                found = ops.window_hashes(p.hashes, size)[ops.same_owner(owner, size)]
                at = _lookup(hashes, found)[1]
                totals[size] += np.bincount(at, minlength=len(hashes))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"size": np.full(len(seen), size), "at": seen, "n": total[seen]})

    counts = {size: np.zeros(len(hashes), np.int64) for size, hashes in wanted.items()}
    parts = docs.select("text").mapInArrow(count, "size long, at long, n long")
    for size, at, n in parts.groupBy("size", "at").agg(F.sum("n")).toLocalIterator():
        counts[size][at] = n
    return counts


def _lookup(hashes: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``found`` whose value is in sorted ``hashes``, and where it is there."""
    present = np.zeros(1 << 20, bool)
    present[(hashes >> np.uint64(44)).astype(np.int64)] = True
    maybe = np.flatnonzero(present[(found >> np.uint64(44)).astype(np.int64)])
    at = np.searchsorted(hashes, found[maybe])
    hit = at < len(hashes)
    hit[hit] = hashes[at[hit]] == found[maybe[hit]]
    return maybe[hit], at[hit]


def _index(docs: DataFrame, texts: list[str]) -> dict[int, Windows]:
    """Group the windows of one block by their shingle that is rarest in ``docs``."""
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
    p = _prepare(ops.Texts(data, bounds))
    windows = _item_windows(p.words)
    lengths = sorted({min(SHINGLE, size) for _, _, size in windows})
    hashes = {s: ops.window_hashes(p.hashes, s) for s in lengths}
    wanted = {s: np.unique(h) for s, h in hashes.items()}
    counts = shingle_counts(docs, wanted)
    index = {}
    for s in lengths:
        rarity = counts[s][np.searchsorted(wanted[s], hashes[s])]
        own = [(item, start, size) for item, start, size in windows if min(SHINGLE, size) == s]
        item, start, size = (np.array(x, np.int64) for x in zip(*own, strict=True))
        rarest = np.array([a + np.argmin(rarity[a : a + n - s + 1]) for a, n in zip(start, size, strict=True)])
        order = np.argsort(hashes[s][rarest], kind="stable")
        start, size, item, rarest = start[order], size[order], item[order], rarest[order]
        index[s] = Windows(
            hashes[s][rarest],
            rarest - start,
            size,
            ops.span_hashes(p.hashes, start, start + size),
            item,
            [_joined(p, a, n) for a, n in zip(start, size, strict=True)],
        )
    return index


def _occurrences(p: Prepared, owner: np.ndarray, s: int, w: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, words, item) of every benchmark window that occurs in the documents of ``p``."""
    at, _ = _lookup(w.shingle, found := ops.window_hashes(p.hashes, s))
    low, high = np.searchsorted(w.shingle, found[at]), np.searchsorted(w.shingle, found[at], "right")
    each = high - low
    entry = np.repeat(low, each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    start = np.repeat(at, each) - w.offset[entry]
    end = start + w.size[entry]
    fits = (start >= 0) & (end <= len(owner))
    start, end, entry = start[fits], end[fits], entry[fits]
    fits = owner[start] == owner[end - 1]
    start, end, entry = start[fits], end[fits], entry[fits]
    fits = ops.span_hashes(p.hashes, start, end) == w.whole[entry]
    start, end, entry = start[fits], end[fits], entry[fits]
    exact = np.array([_joined(p, a, b - a) == w.words[e] for a, b, e in zip(start, end, entry, strict=True)], bool)
    return start[exact], (end - start)[exact], w.item[entry[exact]]


def _mark(docs: DataFrame, block: list[tuple[str | None, str]]) -> DataFrame:
    """Count the words of each document and append the occurrences of one block to ``_found``."""
    index = _index(docs, [text for _, text in block])
    shared = docs.sparkSession.sparkContext.broadcast((index, pa.array([i for i, _ in block], pa.string())))
    schema = T.StructType([*docs.schema.fields, T.StructField("_count", T.LongType()), T.StructField("_new", docs.schema["_found"].dataType)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = shared.value
        for batch, texts in ops.chunks(batches):
            p = _prepare(texts)
            owner = p.words.owner
            found = [_occurrences(p, owner, s, w) for s, w in index.items()]
            start, size, item = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3))
            order = np.argsort(start, kind="stable")
            start, size, item = start[order], size[order], item[order]
            inner = pa.StructArray.from_arrays(
                [pa.array(start - p.words.first[owner[start]]), pa.array(size), item_ids.take(pa.array(item))], ["start", "size", "item_id"]
            )
            bounds = np.searchsorted(start, p.words.first).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.diff(p.words.first)), pa.ListArray.from_arrays(pa.array(bounds), inner)],
                [*batch.schema.names, "_count", "_new"],
            )

    marked = docs.mapInArrow(find, schema)
    return marked.withColumn("_n_words", F.col("_count")).withColumn("_found", F.concat("_found", "_new")).drop("_count", "_new")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``_n_words``, ``_n_hit``, ``_item_ids`` and ``_contaminated``.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``. A word
    is a run of letters, digits and non-ASCII characters, in lower case. A
    document word is hit if it lies in any occurrence of an item's window;
    ``_item_ids`` are the items that occur, as sorted strings. A document is
    contaminated if at least one in twenty of its words is hit.

    Null and empty texts have no words: such documents are clean, such items
    match nothing. An item without an id still marks words but is not listed.
    Repeated documents get equal results and repeated items count once.
    """
    nothing = {"_n_words": F.lit(0).cast("bigint"), "_found": F.array().cast(FOUND)}
    marked, more = docs.withColumns(nothing), []
    for i, block in enumerate(_blocks(benchmark)):
        if i == 0:
            marked = _mark(marked, block)
            continue
        if i == 1:  # texts are written once, however many blocks follow
            marked = stored(marked.withColumn("_row", F.monotonically_increasing_id()), "marked-documents")
        found = _mark(marked.select("_row", "text").withColumns(nothing), block).where(F.size("_found") > 0)
        more.append(stored(found.select("_row", F.col("_found").alias("_more")), "benchmark-matches"))
    if more:
        others = reduce(DataFrame.unionByName, more).groupBy("_row").agg(F.flatten(F.collect_list("_more")).alias("_more"))
        every = F.concat("_found", F.coalesce("_more", nothing["_found"]))
        marked = marked.join(others, "_row", "left").withColumn("_found", every).drop("_row", "_more")
    hit_words = F.flatten(F.transform("_found", lambda f: F.sequence(f["start"], f["start"] + f["size"] - 1)))
    named = F.filter(F.transform("_found", lambda f: f["item_id"]), lambda i: i.isNotNull())
    some = F.size("_found") > 0
    return marked.withColumns(
        {
            "_n_hit": F.when(some, F.size(F.array_distinct(hit_words))).otherwise(0).cast("bigint"),
            "_item_ids": F.when(some, F.array_sort(F.array_distinct(named))).otherwise(F.array().cast("array<string>")),
        }
    ).withColumn("_contaminated", (F.col("_n_hit") > 0) & (20 * F.col("_n_hit") >= F.col("_n_words"))).drop("_found")


def keep_clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    return benchmark_matches(docs, benchmark).where(~F.col("_contaminated")).select(*docs.columns)
