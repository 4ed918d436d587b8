"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are exact whole numbers, computed with fast float32 matrix products: the
components are taken modulo a few small primes, so that every sum stays within
the 24 bits that float32 holds exactly, and the Chinese remainder theorem puts
the signed scores together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attackscope.llm.storage import stored

#: Anchors that one pass over all rows compares. They and their windows are what is broadcast.
ANCHORS_AT_ONCE = 4096
#: Largest size of a scaled component; a row with a larger one takes no part.
MAX_COMPONENT = 1 << 24
#: 1024 products of residues, each at most half a prime, add up to less than 2 ** 24.
_PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199, 197)
_SLICE = 1024
_SCORES_AT_ONCE = 1 << 22


def primes_for(bound: int) -> list[int]:
    """As many primes as tell all whole numbers from ``-bound`` to ``bound`` apart."""
    chosen, product = [], 1
    for prime in _PRIMES:
        if product > 2 * bound:
            break
        chosen.append(prime)
        product *= prime
    return chosen


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between minus and plus half the prime."""
    return (values + prime // 2) % prime - prime // 2


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The whole numbers of ``vectors`` modulo each prime, as float32."""
    return [_centred(vectors, p).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of the rows of two matrices given by their :func:`residues`."""
    total, product = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, prime in zip(left, right, primes, strict=True):
        rest = np.zeros(total.shape, np.int64)
        for at in range(0, a.shape[1], _SLICE):
            rest += (a[:, at : at + _SLICE] @ b[:, at : at + _SLICE].T).astype(np.int64)
        digit = _centred((rest - total) % prime * pow(product, -1, prime), prime)
        total += digit * product
        product *= prime
    return total


class _Best:
    """The first ``k`` rows of each group, by descending score and then ascending id."""

    def __init__(self, groups: int, k: int) -> None:
        self.k, self.found = k, [np.zeros(0, np.int64)] * 3
        self.floor = np.full(groups, np.iinfo(np.int64).min)

    def add(self, group: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        group, score, row_id = (np.concatenate(both) for both in zip(self.found, (group, score, row_id), strict=True))
        order = np.lexsort((row_id, -score, group))
        group, score, row_id = group[order], score[order], row_id[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        last = rank == self.k - 1
        self.floor[group[last]] = score[last]
        self.found = [column[rank < self.k] for column in (group, score, row_id)]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows, short ones filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width).astype(np.int64)
    filled = np.zeros((len(sizes), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = values
    return filled


def _search(rows: DataFrame, anchors: pa.Table, width: int, primes: list[int], k: int, wanted: Callable) -> DataFrame:
    """``group, score, row_id``: the best ``k`` of ``rows`` for each group that ``wanted`` names.

    ``wanted(scores, labels, ids, best)`` yields ``(groups of the anchors, mask)``
    for a block of scores. One task per core, however many rows there are, so what
    the tasks find together grows with the anchors only.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(residues(_matrix(anchors.column("vector").combine_chunks(), width), primes))
    groups = anchors.num_rows * wanted.windows

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, kept = shared.value, _Best(groups, k)
        step = max(1, _SCORES_AT_ONCE // max(1, len(left[0])))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                scores = exact_scores(left, residues(_matrix(part.column("vector"), width), primes), primes)
                for group, mask in wanted(scores, labels, ids, kept.floor):
                    anchor, row = np.nonzero(mask)
                    kept.add(group[anchor], scores[anchor, row], ids[row])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept.found], ["group", "score", "row_id"])

    found = rows.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(best, "group long, score long, row_id long")
    first = Window.partitionBy("group").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


class _SameLabel:
    """Other rows with the anchor's label."""

    windows = 1

    def __init__(self, ids: np.ndarray, labels: np.ndarray) -> None:
        self.ids, self.labels = ids, labels

    def __call__(self, scores, labels, ids, floor):
        same = (self.labels[:, None] == labels) & (self.ids[:, None] != ids)
        yield np.arange(len(scores)), same & (scores >= floor[:, None])


class _InWindow:
    """Rows with another label whose score lies between two bounds, one pair for each positive of an anchor."""

    def __init__(self, labels: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.labels, self.low, self.high, self.windows = labels, low, high, low.shape[1]

    def __call__(self, scores, labels, ids, floor):
        other = self.labels[:, None] != labels
        for j in range(self.windows):
            group = np.arange(len(scores)) * self.windows + j
            lowest = np.maximum(self.low[:, j], floor[group])
            yield group, other & (scores >= lowest[:, None]) & (scores <= self.high[:, j][:, None])


def _share(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``score * percent / 100`` rounded down or up, without leaving 64 bits."""
    whole, rest = np.divmod(score, 100)
    return whole * percent + (-(-rest * percent // 100) if up else rest * percent // 100)


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector``: every component times ``scale``, rounded down; unusable rows drop out."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < MAX_COMPONENT, F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    return vectors.where(known & usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256, anchors_at_once: int = ANCHORS_AT_ONCE
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``. The
    score of two rows is the inner product of their scaled components. Each
    anchor's best ``positives`` other rows of its label are taken, and for each of
    them the best ``negatives`` rows of other labels that score between the two
    percentages ``window`` of the positive's score. Ties go to the smaller id.

    Rows with a null id, label, vector or component, or with a component that is
    not finite or beyond ``MAX_COMPONENT`` once scaled, take no part. Shorter
    vectors count as filled up with zeros. Repeated rows are rows of their own,
    but never partners of an anchor with the same id. Anchors are compared in
    blocks, each with all rows and with the whole cluster at work; a block's
    result is stored, so a lost executor costs part of one pass.
    """
    rows = stored(scaled_vectors(vectors, scale).withColumn("is_anchor", is_anchor), "scaled-vectors")
    peaks = F.transform("vector", lambda x: F.abs(x))
    width, peak, n = rows.agg(F.max(F.size("vector")), F.max(F.array_max(peaks)), F.count_if("is_anchor")).first()
    width, blocks = max(width or 0, 1), -(-n // anchors_at_once)
    primes = primes_for(width * (peak or 1) ** 2)
    candidates, found = rows.select("vec_id", "label", "vector"), []
    for block in range(blocks):
        chosen = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).select("vec_id", "label", "vector")
        anchors = chosen.toArrow()  # about anchors_at_once rows
        if anchors.num_rows:
            found.append(stored(_negatives_of(candidates, anchors, width, primes, positives, negatives, window), "hard-negatives"))
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], empty)


def _negatives_of(rows: DataFrame, anchors: pa.Table, width: int, primes: list[int], positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    ids, labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    near = _search(rows, anchors, width, primes, positives, _SameLabel(ids, labels)).toArrow()  # a few rows an anchor
    group, rank, score = (near.column(c).to_numpy() for c in ("group", "rank", "score"))
    low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)  # empty windows
    low[group, rank - 1], high[group, rank - 1] = _share(score, window[0], up=True), _share(score, window[1], up=False)
    pairs = pa.table({"group": group * positives + rank - 1, "anchor_id": ids[group], "positive_id": near.column("row_id"), "positive_score": score})
    far = _search(rows, anchors, width, primes, negatives, _InWindow(labels, low, high))
    return far.join(F.broadcast(rows.sparkSession.createDataFrame(pairs)), "group").select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
