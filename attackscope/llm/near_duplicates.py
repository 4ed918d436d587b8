"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Fingerprints at most ``distance`` bits apart are linked. Their 64 bits are
grouped into blocks of correlated bits, blocks into partitions, and every
partition gets its own threshold: if the thresholds add up to
``distance - partitions + 1``, two linked fingerprints agree within the
threshold on at least one partition. Dynamic programming picks the thresholds
that cost the fewest probes and candidates, as estimated from counts over all
fingerprints, so a corpus that grows moves to wider, more selective keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attackscope.llm import textops as ops
from attackscope.llm.components import connected_components
from attackscope.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
_BLOCK = 16  # bits: all values of a block can be counted in a small table
_SHINGLES = 1 << 17  # hashed at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Probe(NamedTuple):
    """Bits of one partition and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int


def simhashes(texts: ops.Texts, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """One fingerprint per text: a bit is set if more than half the shingles' hashes have it."""
    import xxhash

    spaced = ops.single_spaced(ops.Texts(ops.looked_up(_LOWER, texts.data), texts.bounds))
    ends = np.flatnonzero(spaced.data == 32)
    first = np.searchsorted(ends, spaced.bounds)
    n_words = np.diff(first)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    before = np.concatenate([[0], np.cumsum(n_shingles)])
    raw, digest = memoryview(spaced.data), xxhash.xxh64_intdigest
    ones = np.zeros((texts.rows, 64), np.int64)
    for low in range(0, before[-1], _SHINGLES):
        at = np.arange(low, min(low + _SHINGLES, before[-1]))
        owner = np.searchsorted(before, at, "right") - 1
        word = first[owner] + at - before[owner]
        last = ends[word + np.minimum(n_words, shingle)[owner] - 1]
        begin = np.where(word > 0, ends[word - 1] + 1, 0)
        hashes = np.array([digest(raw[a:b], SEED) for a, b in zip(begin.tolist(), last.tolist(), strict=True)], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own, begins = np.unique(owner, return_index=True)
        ones[own] += np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
    majority = 2 * ones > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) of every row. One pass, no shuffle."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ops.chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(simhashes(texts, shingle).view(np.int64))], ["doc_id", "fingerprint"])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(hashed, T.StructType([chosen.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def _bit_matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("fingerprint").to_numpy(zero_copy_only=False).astype(np.int64)
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _counted(found: DataFrame, count: callable, cells: int) -> np.ndarray:
    """Sum small count tables, one per task, over all fingerprints."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += count(_bit_matrix(batch))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": seen, "n": total[seen]})

    parts = found.select("fingerprint").mapInArrow(partial, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(cells, np.int64)
    total[parts.column("cell").to_numpy()] = parts.column("n").to_numpy()
    return total


def correlated_blocks(found: DataFrame) -> list[list[int]]:
    """The 64 bits in four blocks, each grown from bits that tend to agree or disagree together."""
    together = _counted(found, lambda bits: (bits.T.astype(np.float64) @ bits).astype(np.int64).ravel(), 4096).reshape(64, 64)
    n = max(1, int(found.count()))
    mean = np.diag(together) / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    tie = np.abs((together / n - np.outer(mean, mean)) / np.outer(spread, spread))
    free, blocks = set(range(64)), []
    while free:
        block = [min(free)]
        free.remove(block[0])
        while len(block) < _BLOCK:
            best = max(sorted(free), key=lambda b: tie[b, block].sum())
            block.append(best)
            free.remove(best)
        blocks.append(block)
    return blocks


def _pair_distances(counts: np.ndarray) -> np.ndarray:
    """How many ordered pairs of values differ in 0, 1, ... bits, from the count of each value."""
    spectrum = counts.astype(np.float64)
    for half in (1 << i for i in range(_BLOCK)):
        pairs = spectrum.reshape(-1, 2, half)
        spectrum = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], 1).ravel()
    pairs = spectrum * spectrum
    for half in (1 << i for i in range(_BLOCK)):
        both = pairs.reshape(-1, 2, half)
        pairs = np.stack([both[:, 0] + both[:, 1], both[:, 0] - both[:, 1]], 1).ravel()
    differing = np.array([v.bit_count() for v in range(1 << _BLOCK)])
    return np.maximum(np.bincount(differing, pairs / len(counts)), 0)


def choose_probes(found: DataFrame, distance: int = MAX_DISTANCE) -> list[Probe]:
    """Partitions and thresholds with the least estimated work for these fingerprints."""
    blocks = correlated_blocks(found)
    weights = 1 << np.arange(_BLOCK)

    def values(bits: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(bits[:, b] @ weights, minlength=1 << _BLOCK) for b in blocks])

    counts = _counted(found, values, len(blocks) << _BLOCK).reshape(len(blocks), -1)
    n = max(1.0, float(counts[0].sum()))
    shares = [_pair_distances(c) / n**2 for c in counts]

    def cost(members: tuple[int, ...], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        width = _BLOCK * len(members)
        variants = sum(len(list(combinations(range(width), k))) for k in range(threshold + 1)) if threshold < 3 else float("inf")
        return n * (1 + variants) + n * n / 2 * reduce(np.convolve, [shares[m] for m in members])[: threshold + 1].sum()

    def best(partitions: list[tuple[int, ...]], left: int) -> tuple[float, list[int]]:
        """Thresholds of at least -1 that add up to ``left``, by dynamic programming over partitions."""
        table = {0: (0.0, [])}
        for members in partitions:
            table = {
                total: min((spent + cost(members, t), [*chosen, t]) for used, (spent, chosen) in table.items() for t in range(-1, distance + 1) if used + t == total)
                for total in {used + t for used in table for t in range(-1, distance + 1)}
            }
        return table[left]

    layouts = [[(0,), (1,), (2,), (3,)], [(0, 1), (2,), (3,)], [(0, 1), (2, 3)]]
    plans = [(best(layout, distance - len(layout) + 1), layout) for layout in layouts]
    (_, thresholds), layout = min(plans, key=lambda plan: plan[0][0])
    return [Probe(tuple(b for m in members for b in blocks[m]), t) for members, t in zip(layout, thresholds, strict=True) if t >= 0]


def _key(bits: tuple[int, ...]) -> Column:
    """The chosen bits of ``fingerprint`` side by side."""
    picked = [F.shiftleft(F.shiftright("fingerprint", b).bitwiseAND(F.lit(1).cast("bigint")), i) for i, b in enumerate(bits)]
    return reduce(Column.bitwiseOR, picked)


def links(found: DataFrame, probes: list[Probe], distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of ``node`` whose fingerprints are at most ``distance`` bits apart; a pair may repeat.

    ``found`` has distinct fingerprints. Candidates are verified inside the join.
    """
    indexed, probing = [], []
    for part, (bits, threshold) in enumerate(probes):
        flips = [sum(1 << i for i in chosen) for k in range(threshold + 1) for chosen in combinations(range(len(bits)), k)]
        keyed = found.select(F.lit(part).alias("part"), _key(bits).alias("key"), "fingerprint", "node")
        indexed.append(keyed)
        probing.append(keyed.withColumn("key", F.explode(F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: F.col("key").bitwiseXOR(flip)))))
    left, right = reduce(DataFrame.union, indexed).alias("l"), reduce(DataFrame.union, probing).alias("r")
    near = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= distance
    matched = (F.col("l.part") == F.col("r.part")) & (F.col("l.key") == F.col("r.key")) & (F.col("l.node") < F.col("r.node"))
    return left.join(right, matched & near).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits. Equal fingerprints are searched as one. Null,
    empty and blank texts have fingerprint zero and are linked like any other.
    Rows without an id can't name a group: they get the group of their
    fingerprint, or null if no row with an id shares it. Repeated rows repeat.
    """
    own = stored(fingerprints(docs, shingle), "fingerprints")
    found = stored(own.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    components = connected_components(links(found, choose_probes(found, distance), distance))
    named = found.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return own.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller id."""
    groups = near_duplicate_groups(docs, shingle, distance)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
