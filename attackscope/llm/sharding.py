"""Balanced shards by a k-d tree over document metadata.

The tree is split at weighted medians, which are found with grouped sums: the
coordinate of a dimension is read digit by digit, and each step sums the bytes
of at most ``DIGIT`` cells per tree node. Only those sums are looked at by the
driver. Documents with equal texts move as one group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from attackscope.llm.storage import stored

DIMENSIONS = ("source", "lang", "length")
_VALUE_BITS, _TIE_BITS, _DIGIT_BITS = 14, 16, 10
#: A group above one part in so many of a node is heavy there, and is dealt to a half before the rest is cut.
HEAVY_PARTS = 16
#: After a split, groups change sides until the halves differ by less than this share, or so many have moved.
EVEN_ENOUGH, MOVES = 1 / 1000, 12


def _size(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def _coordinates() -> dict[str, Column]:
    """Each dimension as a whole number: its value first, then a hash that separates ties."""
    tie = F.shiftrightunsigned(F.col("group_key"), 64 - _TIE_BITS)
    spread = lambda name: F.shiftrightunsigned(F.xxhash64(name), 64 - _VALUE_BITS)
    value = {
        "source": spread("source"),
        "lang": spread("lang"),
        "length": F.least(F.floor(F.log2(F.col("own_size").cast("double")) * (1 << _VALUE_BITS - 6)), F.lit((1 << _VALUE_BITS) - 1)),
    }
    return {name: F.shiftleft(v.cast("bigint"), _TIE_BITS) + tie for name, v in value.items()}


def _chosen(column: dict[int, Column], other: Column) -> Column:
    """``column[node]`` for the row's node."""
    picked = other
    for node, value in column.items():
        picked = F.when(F.col("node") == node, value).otherwise(picked)
    return picked


def _deal_heavy(groups: DataFrame, weights: dict[int, int]) -> tuple[dict[int, int], dict[int, float]]:
    """Which half the few groups take that are heavy for their node, and the bytes that the left half still needs.

    The heaviest goes first, always to the emptier half. A node has at most
    ``HEAVY_PARTS`` of them.
    """
    limit = _chosen({node: F.lit(weight // HEAVY_PARTS) for node, weight in weights.items()}, F.lit(None).cast("bigint"))
    sides, dealt = {}, {node: [0, 0] for node in weights}
    for r in groups.where(F.col("bytes") > limit).orderBy(F.desc("bytes"), "group_key").select("node", "group_key", "bytes").collect():
        side = int(dealt[r.node][0] > dealt[r.node][1])
        sides[r.group_key] = side
        dealt[r.node][side] += r.bytes
    return sides, {node: weight / 2 - dealt[node][0] for node, weight in weights.items()}


def _split(groups: DataFrame, overall: Row) -> Column:
    """Whether a row goes to the right half: beyond the weighted median of its node's widest dimension."""
    spans = groups.groupBy("node").agg(F.sum("bytes").alias("bytes"), *(F.stddev(d).alias(d) for d in DIMENSIONS)).collect()  # a row per node
    widest = {r.node: max(DIMENSIONS, key=lambda d: (r[d] or 0) / (overall[d] or 1)) for r in spans}
    heavy, quotas = _deal_heavy(groups, {r.node: r.bytes for r in spans})
    groups = groups.where(~F.col("group_key").isin(*heavy))
    at = _chosen({node: F.col(d) for node, d in widest.items()}, F.lit(0).cast("bigint"))
    cut, below = dict.fromkeys(widest, 0), dict.fromkeys(widest, 0.0)
    for shift in range(_VALUE_BITS + _TIE_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefix = _chosen({n: F.lit(c >> shift + _DIGIT_BITS) for n, c in cut.items()}, F.lit(0).cast("bigint"))
        digits = (
            groups.where(F.shiftright(at, shift + _DIGIT_BITS) == prefix)
            .groupBy("node", F.shiftright(at, shift).alias("digit"))
            .agg(F.sum("bytes").alias("bytes"))
            .orderBy("node", "digit")
            .collect()  # at most 2 ** _DIGIT_BITS rows a node
        )
        found = set()
        for node, digit, size in digits:
            if node not in found:
                cut[node] = digit << shift
                if below[node] + size >= quotas[node]:
                    found.add(node)
                else:
                    below[node] += size
    right = _chosen({node: F.col(d) > cut[node] for node, d in widest.items()}, F.lit(False))
    for key, side in heavy.items():
        right = F.when(F.col("group_key") == key, F.lit(bool(side))).otherwise(right)
    return right


def _evened(groups: DataFrame) -> dict[int, int]:
    """Which groups to move across a split, and where to, so that both halves weigh nearly the same.

    A cut can only fall between groups, so one half is too heavy by up to a group.
    Each turn moves the group that comes nearest to half the difference.
    """
    weights = dict(groups.groupBy("node").agg(F.sum("bytes")).collect())  # a row per node
    moved: dict[int, int] = {}
    for _ in range(MOVES):
        excess = {}
        for node, weight in weights.items():
            if (more := weight - weights.get(node ^ 1, 0)) > weight * EVEN_ENOUGH:
                excess[node] = more
        if not excess:
            break
        half = _chosen({node: F.lit(more // 2) for node, more in excess.items()}, F.lit(None).cast("bigint"))
        nearest = F.min(F.struct(F.abs(F.col("bytes") - half).alias("off"), "group_key", "bytes")).alias("group")
        found = groups.where(F.col("node").isin(*excess) & ~F.col("group_key").isin(*moved)).groupBy("node").agg(nearest).collect()
        for node, (_, key, size) in found:
            if size < excess[node]:
                moved[key] = node ^ 1
                weights[node] -= size
                weights[node ^ 1] = weights.get(node ^ 1, 0) + size
    return moved


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``docs`` needs ``doc_id, text, lang, source``. ``size`` is the text's UTF-8
    length plus one; shards get nearly equal sums of it. ``slot`` numbers a
    shard's documents from 0 without gaps. ``shards`` is a power of two.

    Equal texts share a shard, unless they alone are larger than one: such a
    group is dealt out in parts by document id. Null texts count as empty but
    form a group of their own; null ids, languages and sources are values like
    any other. Repeated rows get a slot each.
    """
    if shards & shards - 1:
        raise ValueError("the number of shards must be a power of two")
    listed = stored(
        docs.select(
            "doc_id",
            _size("text").alias("size"),
            F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
            F.xxhash64("text", F.length("text")).alias("text_key"),
            "lang",
            "source",
        ),
        "shard-metadata",
    )
    total = listed.agg(F.sum("size")).first()[0] or 0
    target = total / shards
    sizes = listed.groupBy("text_key").agg(F.sum("size").alias("text_bytes")).where(F.col("text_bytes") > target)
    listed = (
        listed.join(F.broadcast(sizes), "text_key", "left")  # fewer groups than shards
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("text_bytes") * 64 / F.lit(max(target, 1.0)))), F.lit(0)))
        .withColumn("group_key", F.xxhash64("text_key", "part"))
    )
    groups = stored(
        listed.groupBy("group_key")
        .agg(F.sum("size").alias("bytes"), F.max("size").alias("own_size"), F.min("lang").alias("lang"), F.min("source").alias("source"))
        .withColumns(_coordinates())
        .select("group_key", "bytes", *DIMENSIONS),
        "shard-groups",
    )
    overall = groups.agg(*(F.stddev(d).alias(d) for d in DIMENSIONS)).first()
    nodes = groups.withColumn("node", F.lit(0))
    for _ in range(int(math.log2(shards))):
        nodes = stored(nodes.withColumn("node", F.col("node") * 2 + _split(nodes, overall).cast("int")), "shard-nodes")
        node = F.col("node")
        for key, other in _evened(nodes).items():
            node = F.when(F.col("group_key") == key, other).otherwise(node)
        nodes = nodes.withColumn("node", node)

    placed = listed.join(nodes.select("group_key", F.col("node").alias("shard")), "group_key")
    return with_slots(placed).select("doc_id", "size", "text_crc32", "shard", "slot")


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0, in many small ranges side by side."""
    ranges = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(placed.withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(ranges))), "shard-places")
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "range").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("from_slot"))
    rank = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("rank", rank).join(starts, ["shard", "range"]).withColumn("slot", F.col("from_slot") + F.col("rank") - 1)
