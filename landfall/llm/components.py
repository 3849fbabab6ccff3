"""Connected components of a link table, by alternating star steps.

Each step links every node's larger (or smaller) neighbours to its smallest
one. Groups of any shape shrink to stars in a number of steps that grows with
the logarithm of their length. Every step is two shuffles over the links that
are left; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _print(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` for every node that has a link to another node.

    ``links`` has two long columns; direction, repeats and links of a node to
    itself don't matter. ``component`` is the smallest node reachable. Nodes
    without links are left out, and an empty link table gives no rows.
    """
    first, second = links.columns
    links = scratch.keep(links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct())
    before = _print(links)
    while before[0]:
        links = scratch.keep(_small_star(_large_star(links)))
        now = _print(links)
        if now == before:
            break
        before = now
    roots = links.select("b", "b").distinct()
    return links.select("a", "b").union(roots).toDF("node", "component")
