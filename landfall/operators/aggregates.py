"""Running aggregates: counts, means and summary statistics per key.

On a stream these keep their groups in state and are refreshed each batch; on a
table they run once. Spark aggregates partially before the shuffle, so a key
holding a large share of rows still sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Key = str | Column


def count_by(df: DataFrame, keys: Sequence[Key], alias: str = "count") -> DataFrame:
    """Rows per key; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def avg_by(df: DataFrame, key: Key, col: str, alias: str | None = None) -> DataFrame:
    """Mean of ``col`` per key, skipping NULLs."""
    return avg_by_keys(df, [key], col, alias)


def avg_by_keys(df: DataFrame, keys: Sequence[Key], col: str, alias: str | None = None) -> DataFrame:
    """Mean of ``col`` per combination of keys, skipping NULLs."""
    return df.groupBy(*keys).agg(F.avg(col).alias(alias or f"avg({col})"))


def avg_with_last_seen(
    df: DataFrame, keys: Sequence[Key], col: str, ts: str,
    avg_alias: str | None = None, ts_alias: str | None = None,
) -> DataFrame:
    """Mean of ``col`` and latest ``ts`` per key."""
    return df.groupBy(*keys).agg(
        F.avg(col).alias(avg_alias or f"avg({col})"),
        F.max(ts).alias(ts_alias or f"max({ts})"),
    )


def count_and_avg(df: DataFrame, keys: Sequence[Key], col: str, count_alias: str, avg_alias: str) -> DataFrame:
    """Row count and mean of ``col`` per key, in one pass."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_alias), F.avg(col).alias(avg_alias))


def count_and_sum(df: DataFrame, keys: Sequence[Key], col: str, count_alias: str, sum_alias: str) -> DataFrame:
    """Row count and total of ``col`` per key, in one pass."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_alias), F.sum(col).alias(sum_alias))


def summary_stats(df: DataFrame, keys: Sequence[Key], col: str, prefix: str | None = None, count_alias: str | None = None) -> DataFrame:
    """Mean, least and greatest ``col`` per key, and optionally the row count."""
    name = prefix or col
    aggs = [F.avg(col).alias(f"avg_{name}"), F.min(col).alias(f"min_{name}"), F.max(col).alias(f"max_{name}")]
    if count_alias:
        aggs.insert(0, F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def sql_summary_stats(
    spark: SparkSession, df: DataFrame, key: str, col: str, where: str | None = None,
    view: str = "summary_input", key_alias: str | None = None,
) -> DataFrame:
    """Mean, minimum and maximum of ``col`` per key through SQL, grouped by a select alias."""
    alias = key_alias or key
    df.createOrReplaceTempView(view)
    condition = f"WHERE {where}" if where else ""
    return spark.sql(
        f"SELECT `{key}` AS `{alias}`, avg(`{col}`), min(`{col}`), max(`{col}`) "
        f"FROM {view} {condition} GROUP BY `{alias}`"
    )


def sql_avg_by(spark: SparkSession, df: DataFrame, key: str, col: str, view: str = "avg_input") -> DataFrame:
    """``SELECT key, avg(col) ... GROUP BY key`` over a (streaming) view."""
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT `{key}`, avg(`{col}`) FROM {view} GROUP BY `{key}`")
