"""Pairs under values that many rows share, without forming those that are settled.

Where many nodes hold one value, each is first compared with a few hubs. Nodes
that hubs have linked are one group, so only nodes of different groups are
left to compare, and those are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Nodes that a value's nodes are compared with first.
HUBS = 8
#: Nodes of one value that a task compares with the others.
PART = 1000


def hub_pairs(posted: DataFrame, similar: str) -> DataFrame:
    """Pairs ``a``, ``b`` of a value's nodes and its hubs.

    ``posted`` has ``value``, ``node``, ``holders`` (nodes of the value) and
    ``place`` (from 1). ``similar`` is a condition on two rows ``a`` and ``b``.
    """
    return _ordered(posted.where(F.col("place") <= HUBS).alias("a").join(posted.alias("b"), F.expr(f"a.value = b.value and a.place < b.place and {similar}")))


def near_hubs(posted: DataFrame, order: list[Column], compared: list[str], similar: str) -> DataFrame:
    """Adds each node's ``place`` under its value, and ``near``: the hubs before it that are similar to it.

    This finds what ``hub_pairs`` finds while the rows of a value are read in
    ``order``, without a join. ``similar`` uses the columns ``compared`` only.
    """
    each = Window.partitionBy("value").orderBy(*order)
    placed = posted.withColumn("place", F.row_number().over(each))
    hub = F.when(F.col("place") <= HUBS, F.struct("node", *compared))
    earlier = F.collect_list(hub).over(each.rowsBetween(Window.unboundedPreceding, -1))
    near = F.expr(f"transform(filter(hubs, a -> {similar}), a -> a.node)")
    return placed.withColumns({"hubs": earlier, "b": F.struct(*compared)}).withColumn("near", near).drop("hubs", "b")


def open_values(posted: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of crowded values whose nodes ``groups`` has not all put into one component."""
    crowded = posted.where(F.col("holders") > HUBS + 1).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    each = Window.partitionBy("value")
    return crowded.withColumns({"low": F.min("component").over(each), "high": F.max("component").over(each)}).where("low < high").select(*posted.columns)


def open_pairs(posted: DataFrame, groups: DataFrame, similar: str) -> DataFrame:
    """All other pairs of a value's nodes, but for those that ``groups`` (``node``, ``component``) joins already."""
    crowded = posted.where((F.col("holders") > HUBS + 1) & (F.col("place") > HUBS)).join(groups, "node", "left")
    crowded = crowded.withColumns({"component": F.coalesce("component", "node"), "parts": F.ceil(F.col("holders") / PART).cast("int")})
    left = crowded.withColumn("part", F.col("place") % F.col("parts"))
    right = crowded.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return _ordered(left.alias("a").join(right.alias("b"), F.expr(f"a.value = b.value and a.part = b.part and a.place < b.place and a.component <> b.component and {similar}")))


def _ordered(met: DataFrame) -> DataFrame:
    return met.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
