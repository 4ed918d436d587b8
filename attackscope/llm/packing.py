"""Pack tokenised documents into fixed-length training sequences with little waste.

What packing needs of a corpus is its histogram of piece lengths, which has one
cell per length. Patterns of up to three lengths that fill a sequence exactly
are enumerated over that histogram, non-negative least squares finds how often
to use each, the repeats are rounded, and the pieces left over are packed
best-fit on the histogram as well. Only then are the pieces themselves dealt to
their places, which is a lookup by length and rank.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attackscope.llm.storage import stored

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Lies beside the rank file and lists the tokens that are never split, such as ``<|endoftext|>``.
TOKENIZER_FILE = "byte_bpe_50k.json"

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, Callable[[str], list[int]]] = {}


def encoder(path: str) -> Callable[[str], list[int]]:
    """Texts to ids by the byte-level BPE of a rank file (token and id per line) with its added tokens, made once per process.

    ``tiktoken`` gives up on white space of over a million characters; such texts
    go to the slower ``tokenizers``, which makes the same ids.
    """
    if path not in _encoders:
        import tiktoken

        description = os.path.join(os.path.dirname(path), TOKENIZER_FILE)
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(description, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
        fast = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)

        def encode(text: str) -> list[int]:
            try:
                return fast.encode(text, allowed_special="all")
            except ValueError:
                return _whole_tokenizer(description).encode(text, add_special_tokens=False).ids

        _encoders[path] = encode
    return _encoders[path]


@cache
def _whole_tokenizer(description: str) -> object:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(description)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise every text, end it with ``END_OF_TEXT`` and cut it into pieces of at most ``capacity`` ids.

    ``doc_id, piece, start, length, ids_crc32, task, task_rank[, ids]``: the
    first piece takes the remainder, all others are full. ``task_rank`` counts
    the pieces of one length within one task. The folder with the rank file
    defaults to the environment variable ``TOKENIZER_DIR`` of the executors.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
        ranks = np.zeros(capacity + 1, np.int64).tolist()
        for batch in batches:
            rows, doc_ids = [], []
            for at, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], "<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    own = ids[max(0, end - capacity) if piece else 0 : end]
                    rows.append((piece, end - len(own), len(own), zlib.crc32(own), ranks[len(own)], own.tobytes() if with_ids else None))
                    ranks[len(own)] += 1
                    doc_ids.append(at)
                if len(rows) >= 20_000 or with_ids and len(rows) >= 2_000:
                    yield table(batch, rows, doc_ids)
                    rows, doc_ids = [], []
            yield table(batch, rows, doc_ids)

    def table(batch: pa.RecordBatch, rows: list[tuple], at: list[int]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 6
        arrays = [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int32())]
        arrays += [pa.array(c, pa.int64()) for c in columns[1:5]] + [pa.array(columns[5], pa.binary())] * with_ids
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "task_rank", "ids"][: len(arrays)])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, task_rank long"
    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids binary" * with_ids)
    return pieces.withColumn("task", F.spark_partition_id())


def length_patterns(histogram: np.ndarray, common: int = 48) -> np.ndarray:
    """Patterns of one to three lengths that fill a sequence exactly, as rows padded with zeros.

    All pairs are taken, and triples that hold at least one of the ``common``
    most frequent lengths, so the number of patterns does not depend on the corpus.
    """
    capacity = len(histogram) - 1
    a = np.arange(1, capacity // 2 + 1)
    pairs = np.stack([capacity - a, a, np.zeros_like(a)], 1)
    frequent = np.argsort(-histogram[1:], kind="stable")[:common] + 1
    x, y = (g.ravel() for g in np.meshgrid(frequent, np.arange(1, capacity), indexing="ij"))
    z = capacity - x - y
    triples = -np.sort(-np.stack([x, y, z], 1)[z > 0], axis=1)
    patterns = np.unique(np.concatenate([[[capacity, 0, 0]], pairs, triples]), axis=0)
    return patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats ``x`` so that the patterns' lengths add up to the histogram.

    Projected gradient steps with momentum; ``x`` stays non-negative throughout.
    """
    want = histogram.astype(float)
    want[0] = 0
    used = patterns > 0

    def lengths_of(x: np.ndarray) -> np.ndarray:
        made = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(want))
        made[0] = 0
        return made

    ones = np.ones(len(patterns))
    step = 1 / max(1.0, ((lengths_of(ones)[patterns]) * used).sum(1).max(initial=1.0))
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        slope = ((lengths_of(ahead) - want)[patterns] * used).sum(1)
        nearer = np.maximum(0, ahead - step * slope)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = nearer + (pace - 1) / faster * (nearer - x)
        x, pace = nearer, faster
    return x


Plan = list[tuple[tuple[int, ...], int]]


def plan_sequences(histogram: np.ndarray) -> Plan:
    """(lengths of one sequence, how many such sequences), covering the histogram exactly.

    Where a few lengths dominate, patterns that fill sequences exactly can use up
    the short pieces that long ones need. So the leftovers' best fit is also
    tried on the whole histogram, and the plan with fewer sequences is taken.
    """
    plans = [_plan(histogram, fits) for fits in (3, 0)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(histogram: np.ndarray, fits: int) -> Plan:
    """Fit patterns so many times, each to what rounding left over, then pack the rest best-fit."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan: dict[tuple[int, ...], int] = {}

    def use(lengths: tuple[int, ...], times: int) -> None:
        if times > 0:
            plan[lengths] = plan.get(lengths, 0) + times
            for n in lengths:
                left[n] -= times

    for _ in range(fits):
        patterns = length_patterns(left)
        repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable"):
            lengths = tuple(int(n) for n in patterns[at] if n)
            use(lengths, min([int(repeats[at]), *(int(left[n]) // lengths.count(n) for n in lengths)]))

    while left.any():  # best fit on what is left: the longest piece, then always the longest that still fits
        room, lengths, free = len(left) - 1, [], left.copy()
        while room and (fitting := np.flatnonzero(free[: room + 1])).size:
            lengths.append(int(fitting[-1]))
            free[lengths[-1]] -= 1
            room -= lengths[-1]
        use(tuple(lengths), min(int(left[n]) // lengths.count(n) for n in set(lengths)))
    return list(plan.items())


def slots(plan: Plan) -> pd.DataFrame:
    """``length, from_rank, sequence, offset``: pieces of a length take sequences in order of rank."""
    given: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, given.get(n, 0), sequence, offset))
            given[n] = given.get(n, 0) + times
            offset += n
        sequence += times
    table = pd.DataFrame(rows, columns=["length", "from_rank", "sequence", "offset"], dtype="int64")
    return table.sort_values(["length", "from_rank"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    ``docs`` needs ``doc_id`` and ``text``. A null or empty text is one piece
    that holds ``END_OF_TEXT`` alone. Rows without an id and repeated rows are
    packed like any other. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_dir, capacity, with_ids), "token-pieces")
    counts = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # a row per length
        histogram[length] = n
    places = slots(plan_sequences(histogram))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_earlier"))

    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        key = places["length"].to_numpy() << 44 | places["from_rank"].to_numpy()
        at = np.searchsorted(key, lengths.to_numpy() << 44 | ranks.to_numpy(), "right") - 1
        into = ranks.to_numpy() - places["from_rank"].to_numpy()[at]
        return pd.DataFrame({"sequence_id": places["sequence"].to_numpy()[at] + into, "offset": places["offset"].to_numpy()[at]})

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return (
        pieces.join(earlier, ["task", "length"])
        .withColumn("_place", placed("length", F.col("task_rank") + F.col("_earlier")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset", *["ids"] * with_ids)
    )
