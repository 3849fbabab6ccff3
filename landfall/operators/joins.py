"""Equi-joins of streams with tables and with other streams.

NULL keys never match. A table side is broadcast only after its row count is
counted against one bound and Spark's size estimate checked against another;
above either, the join shuffles both sides on the keys, and rows of the keys
that a caller names as ``hot`` are salted, which spreads them over several tasks. Stream-stream joins hold
both sides in state; ``within`` adds watermarks and a time bound so that state
can be dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table side that is sent whole to every task: its counted rows and
# Spark's estimate of its bytes must both be within these bounds.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a DataFrame's optimized plan, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark a bounded table for broadcast when it is proven small.

    The row count is counted (stopping one past the bound) and the byte size is
    Spark's estimate; above either bound the table is left to a shuffled join.
    """
    if df.isStreaming:
        return df
    if estimated_bytes(df) > max_bytes:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Buckets that the rows of a hot key are spread over.
SALT_BUCKETS = 16


def hot_keys(rows: DataFrame, on: Sequence[str], share: float = 0.01) -> DataFrame:
    """Keys that hold more than ``share`` of the rows of a bounded table.

    There are fewer than ``1 / share`` of them, so the result is always small.
    """
    counts = rows.groupBy(*on).count()
    return counts.where(F.col("count") > F.lit(share * rows.count())).select(*on)


def salted_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
                hot: DataFrame | None = None, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Equi-join that spreads the rows of ``hot`` keys over ``buckets`` tasks.

    ``hot`` lists keys of ``left`` as :func:`hot_keys` finds them. A left row with
    such a key gets a bucket from a hash of its whole content, and right rows with
    it are copied once per bucket, so each pair still meets exactly once. Rows of
    all other keys are neither salted nor copied. Works for inner, left outer,
    left semi and left anti joins.
    """
    if how not in ("inner", "left", "left_outer", "leftouter", "left_semi", "leftsemi", "left_anti", "leftanti"):
        raise ValueError(f"cannot salt a {how} join")
    if hot is None:
        return left.join(right, on, how)
    marked = F.broadcast(hot.select(*on).distinct().withColumn("_hot", F.lit(True)))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets).cast("long"))
    salted_left = left.join(marked, on, "left").withColumn("_salt", F.when(F.col("_hot"), bucket).otherwise(F.lit(0).cast("long"))).drop("_hot")
    return salted_left.join(_copied(right, marked, on, buckets), [*on, "_salt"], how).drop("_salt")


def _copied(right: DataFrame, marked: DataFrame, on: list[str], buckets: int) -> DataFrame:
    """One copy of each row per bucket where its key is hot, else the row alone."""
    last = F.when(F.col("_hot"), F.lit(buckets - 1)).otherwise(F.lit(0)).cast("long")
    return right.join(marked, on, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("_hot")


def join_checked(
    left: DataFrame, right: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a stream or table to a table.

    The table is broadcast when its size is proven within the bounds. Otherwise
    both sides are shuffled on the keys. Micro-batches run without adaptive skew
    handling; pass a stream's ``hot`` keys to spread them over several tasks.
    """
    small = broadcast_if_small(right, max_rows)
    if small is not right or hot is None:
        return left.join(small, on, how)
    return salted_join(left, right, [on] if isinstance(on, str) else list(on), how, hot)


def _prefixed(df: DataFrame, prefix: str, clashing: set[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") if c in clashing else F.col(c) for c in df.columns])


def join_static_single_key(
    static: DataFrame, stream: DataFrame, key: str,
    static_prefix: str = "static_", stream_prefix: str = "stream_", hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join on one key; clashing non-key columns get a prefix per side."""
    clashing = (set(static.columns) & set(stream.columns)) - {key}
    left = _prefixed(static, static_prefix, clashing)
    right = _prefixed(stream, stream_prefix, clashing)
    return join_checked(right, left, [key], "inner", hot=hot).select(
        key, *[c for c in left.columns if c != key], *[c for c in right.columns if c != key]
    )


def join_static_composite(static: DataFrame, stream: DataFrame, keys: Sequence[str], how: str = "inner", hot: DataFrame | None = None) -> DataFrame:
    """Join on several keys, keeping one copy of them."""
    return join_checked(stream, static, list(keys), how, hot=hot)


def join_static_condition(
    static: DataFrame,
    stream: DataFrame,
    pairs: Sequence[tuple[str, str]],
    cols: Sequence[tuple[str, str, str | None]],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join on explicit equalities ``static.a == stream.b``, then pick each column by side.

    ``cols`` lists ``(side, column, alias)`` with side ``"static"`` or ``"stream"``.
    ``hot`` lists hot keys of the stream, under the stream's column names.
    """
    keys = [f"_key{i}" for i in range(len(pairs))]

    def side(df: DataFrame, name: str, own: list[str]) -> DataFrame:
        return df.select(*[F.col(f"`{c}`").alias(k) for k, c in zip(keys, own)], F.struct("*").alias(name))

    left = side(stream, "stream", [b for _, b in pairs])
    right = side(static, "static", [a for a, _ in pairs])
    hot = hot.toDF(*keys) if hot is not None else None
    joined = join_checked(left, right, keys, "inner", hot=hot)
    return joined.select(*[F.col(f"{name}.`{c}`").alias(alias or c) for name, c, alias in cols])


def join_three_way(static: DataFrame, left: DataFrame, right: DataFrame, keys: Sequence[str], hot: DataFrame | None = None) -> DataFrame:
    """Join a table to one stream projection, then the result to another.

    The first join is stateless; the second joins two streams and keeps both in
    state, so partners from later batches still match.
    """
    first = join_checked(left, static, list(keys), "inner", hot=hot)
    return first.join(right, list(keys), "inner")


def join_static_left_outer(stream: DataFrame, static: DataFrame, keys: Sequence[str], hot: DataFrame | None = None) -> DataFrame:
    """Keep every stream row, NULL-padded where the table has no match."""
    return join_checked(stream, static, list(keys), "left_outer", hot=hot)


@dataclass(frozen=True)
class TimeBound:
    """Limits a stream-stream join in time so old rows leave the state.

    A right row matches a left row only when
    ``left_ts - before <= right_ts <= left_ts + after``; each side's watermark
    allows ``delay`` of lateness. Without a delay a side keeps the watermark it has.
    """

    left_ts: str
    right_ts: str
    before: str = "0 seconds"
    after: str = "1 day"
    left_delay: str | None = "1 hour"
    right_delay: str | None = "1 hour"


def join_stream_stream(
    left: DataFrame, right: DataFrame, keys: Sequence[str] | Sequence[tuple[str, str]],
    within: TimeBound | None = None, how: str = "inner",
) -> DataFrame:
    """Join two streams on keys; each pair is emitted once, whichever arrives first.

    Without ``within`` both sides are kept for ever. Keys are names shared by both
    sides, or ``(left, right)`` name pairs.
    """
    pairs = [(k, k) if isinstance(k, str) else tuple(k) for k in keys]
    shared = all(a == b for a, b in pairs)
    if within is None:
        if shared:
            return left.join(right, [a for a, _ in pairs], how)
        return left.join(right, [left[a] == right[b] for a, b in pairs], how)
    left = left.withWatermark(within.left_ts, within.left_delay) if within.left_delay else left
    right = right.withWatermark(within.right_ts, within.right_delay) if within.right_delay else right
    lt, rt = left.alias("l"), right.alias("r")
    condition: Column = F.lit(True)
    for a, b in pairs:
        condition = condition & (F.col(f"l.`{a}`") == F.col(f"r.`{b}`"))
    condition = (
        condition
        & (F.col(f"r.`{within.right_ts}`") >= F.col(f"l.`{within.left_ts}`") - F.expr(f"INTERVAL {within.before}"))
        & (F.col(f"r.`{within.right_ts}`") <= F.col(f"l.`{within.left_ts}`") + F.expr(f"INTERVAL {within.after}"))
    )
    return lt.join(rt, condition, how)
