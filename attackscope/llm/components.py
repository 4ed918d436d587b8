"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attackscope.llm.storage import stored


def _star(links: DataFrame) -> DataFrame:
    """Link every ``b`` of a row ``(a, b)``, and ``a`` itself, to the smallest node beside ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).where("a > b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link; a component is named by its smallest node.

    ``links`` has two columns of long node ids. Links are rewired in turns to
    the smallest neighbour above and below each node until all components are
    stars. The number of turns grows with the logarithm of the largest
    component, and no turn gathers the links of a node in one place.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        links = stored(_star(larger), "links")
        before, now = now, _fingerprint(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b"), F.col("b")).distinct())
