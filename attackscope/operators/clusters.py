"""Groups of addresses that mostly deal with each other, found by maximising modularity.

Every turn, each address looks for the neighbouring group in which modularity
would be highest, and a half of the addresses, another each time, may move there.
When moves no longer help, groups become single nodes and may merge in the same
way. All of it is joins and grouped sums over the weighted links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attackscope.sources.tables import store

# A level ends when modularity rises by less than this in two turns.
LEAST_GAIN = 1e-3
MAX_TURNS, MAX_LEVELS = 30, 6


def address_links(df: DataFrame) -> DataFrame:
    """``a, b, weight`` in both directions: flows between two different addresses, whichever sent them."""
    ends = df.where("source_ip <> destination_ip").select(F.least("source_ip", "destination_ip").alias("a"), F.greatest("source_ip", "destination_ip").alias("b"))
    pairs = ends.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))
    return pairs.union(pairs.select("b", "a", "weight"))


def _turn(links: DataFrame, nodes: DataFrame, total: float, turn: int) -> DataFrame:
    """``id, degree, inner, home, moves, target``: where each node would like to be, and whether it may go there.

    ``links`` has a node's own inner weight as a link to itself. What a group is
    worth to a node is its weight towards it less what chance would give.
    """
    groups = nodes.groupBy("home").agg(F.sum("degree").alias("group_degree"))
    towards = (
        links.where("a <> b")
        .join(nodes.select(F.col("id").alias("b"), "home"), "b")
        .groupBy(F.col("a").alias("id"), "home")
        .agg(F.sum("weight").alias("weight"))
        .unionByName(nodes.select("id", "home", F.lit(0).cast("bigint").alias("weight")))
        .groupBy("id", "home")
        .agg(F.sum("weight").alias("weight"))
        .join(groups, "home")
        .join(nodes.select("id", "degree", F.col("home").alias("own")), "id")
    )
    at_home = F.col("home") == F.col("own")
    others = F.col("group_degree") - F.when(at_home, F.col("degree")).otherwise(0)
    worth = F.col("weight") - F.col("degree") * others / F.lit(total)
    best = towards.withColumn("worth", worth).groupBy("id", "degree", "own").agg(
        F.max(F.struct("worth", at_home.alias("stay"), "home")).alias("best"),
        F.max(F.when(at_home, F.col("worth"))).alias("now"),
        F.max(F.when(at_home, F.col("weight"))).alias("inner"),
    )
    alone = F.col("best.worth") < 0
    target = F.when(alone, F.col("id")).otherwise(F.col("best.home"))
    better = F.greatest("best.worth", F.lit(0.0)) > F.col("now") + 1e-9
    may_move = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0
    return best.select("id", "degree", "inner", F.col("own").alias("home"), F.when(better & may_move, target).otherwise(F.col("own")).alias("target"))


def _modularity(nodes: DataFrame, loops: int, total: float) -> float:
    per_group = nodes.groupBy("home").agg(F.sum("degree").alias("degree"), F.sum("inner").alias("inner"))
    row = per_group.agg(F.sum("inner"), F.sum((F.col("degree") / total) ** 2)).first()
    return (row[0] + loops) / total - row[1]


def _settled(links: DataFrame) -> tuple[DataFrame, float]:
    """``id, home`` where no more is gained by moving single nodes, and the modularity of those homes."""
    nodes = links.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("degree")).withColumn("home", F.col("id"))
    total, loops = links.agg(F.sum("weight"), F.sum(F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0))).first()
    best, quality, past = nodes, -1.0, [-1.0, -1.0]
    for turn in range(MAX_TURNS):
        moved = store(_turn(links, nodes, float(total), turn), "cluster-turn")
        now = _modularity(moved, loops, float(total))
        if now > quality:
            best, quality = moved.select("id", "home"), now
        if now < past[-2] + LEAST_GAIN and turn > 2:
            break
        past.append(now)
        nodes = moved.select("id", "degree", F.col("target").alias("home"))
    return best, quality


def address_groups(df: DataFrame) -> DataFrame:
    """``address, group_name, flows`` of every address that exchanges rows of ``df`` with another one.

    ``group_name`` is the smallest address of the group and ``flows`` the number of
    the address's rows. Repeated rows count each time, direction does not matter.
    """
    links = store(address_links(df.dropna(subset=["source_ip", "destination_ip"])), "address-links")
    flows = links.groupBy(F.col("a").alias("address")).agg(F.sum("weight").alias("flows"))
    member, quality = flows.select("address", F.col("address").alias("home")), -1.0
    if links.isEmpty():
        return flows.select("address", F.col("address").alias("group_name"), "flows")
    for _ in range(MAX_LEVELS):
        homes, now = _settled(links)
        if now < quality + LEAST_GAIN:
            break
        quality = now
        step = homes.select(F.col("id").alias("home"), F.col("home").alias("next"))
        member = store(member.join(step, "home").select("address", F.col("next").alias("home")), "address-groups")
        a, b = (homes.select(F.col("id").alias(end), F.col("home").alias(f"home_{end}")) for end in "ab")
        merged = links.join(a, "a").join(b, "b").groupBy(F.col("home_a").alias("a"), F.col("home_b").alias("b")).agg(F.sum("weight").alias("weight"))
        links = store(merged, "group-links")
    names = member.groupBy("home").agg(F.min("address").alias("group_name"))
    return member.join(names, "home").join(flows, "address").select("address", "group_name", "flows")
