"""Sessions and last-before lookups over each user's events in time order.

A user's events can be too many for one task, so a timeline is cut into
segments that are worked through apart. What crosses a seam depends only on a
row or two of each segment. Those are few, however many events a user has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of a segment, in seconds.
SEGMENT = 3600


def _segment(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).alias("_segment")


def _numbered_sessions(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """``_session``: the number of each row's session among the rows with its keys.

    Rows span ``_start`` to ``_end``; a gap of ``gap`` seconds or more parts them.
    """
    order = Window.partitionBy(*keys).orderBy("_start")
    apart = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(order)) >= gap * 1_000_000
    return rows.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def _merged(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "_session").agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_n"))


def sessions(events: DataFrame, user: str, ts: str, gap: int, segment: int = SEGMENT) -> DataFrame:
    """Each user's events in runs that a silence of ``gap`` seconds or more ends.

    Returns ``user``, ``session_start`` and ``session_end`` (the times of its first
    and last event) and ``events``. Only the first and last session of a segment
    can go on in another one, so all others are final at once.
    """
    points = events.groupBy(user, F.col(ts).alias("_start")).agg(F.count("*").alias("_n"))
    points = points.withColumn("_end", F.col("_start")).withColumn("_segment", _segment("_start", segment))
    part = [user, "_segment"]
    local = _merged(_numbered_sessions(points, part, gap), part)
    local = local.withColumn("_edge", (F.col("_session") == 1) | (F.col("_session") == F.max("_session").over(Window.partitionBy(*part))))
    edges = local.where("_edge").drop("_session")
    found = _merged(_numbered_sessions(edges, [user], gap), [user]).unionByName(local.where("not _edge").select(user, "_session", "_start", "_end", "_n"))
    return found.select(user, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"), F.col("_n").alias("events"))


def last_before(rows: DataFrame, user: str, ts: str, wanted: Column, value: list[str], segment: int = SEGMENT) -> DataFrame:
    """``rows`` with ``last``: ``ts`` and the ``value`` columns of the user's last ``wanted`` row at an earlier time.

    Of several rows at that time the one with the greatest values counts. ``last``
    is NULL where there is none. A segment without such a row before takes the
    last one of the segments before it.
    """
    rows = rows.withColumns({"_at": F.unix_micros(ts), "_segment": _segment(ts, segment), "_wanted": F.when(wanted, F.struct(ts, *value))})
    part = [user, "_segment"]
    earlier = Window.partitionBy(*part).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    carried = Window.partitionBy(user).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*part).agg(F.max("_wanted").alias("_last")).select(*part, F.max("_last").over(carried).alias("_carried"))
    found = rows.withColumn("_near", F.max("_wanted").over(earlier)).join(before, part)
    return found.withColumn("last", F.coalesce("_near", "_carried")).drop("_at", "_segment", "_wanted", "_near", "_carried")
