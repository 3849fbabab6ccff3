"""Time windows over event time or arrival time, with optional watermarks.

Windows are half-open, ``[start, end)``, and aligned to 1970-01-01 00:00 UTC, so
7-day windows start on Thursdays. A sliding window puts each row in every window
that covers it. Rows whose time is NULL fall in no window and are dropped.
Results carry ``window_start`` and ``window_end`` instead of a struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.scalar import ingestion_time, parse_event_time

Key = str | Column


def flatten_window(df: DataFrame, name: str = "window") -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != name]
    return df.select(
        F.col(f"{name}.start").alias("window_start"), F.col(f"{name}.end").alias("window_end"), *rest
    )


def window_agg(
    df: DataFrame,
    ts: str,
    size: str,
    keys: Sequence[Key],
    aggs: Sequence[Column],
    *,
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Aggregate per time window and keys; ``watermark`` bounds lateness and state.

    The window refers to the time column by name after the watermark is set, so
    Spark ties the two together (required in append mode).
    """
    if watermark:
        df = df.withWatermark(ts, watermark)
    window = F.window(ts, size, slide) if slide else F.window(ts, size)
    return flatten_window(df.groupBy(window.alias("window"), *keys).agg(*aggs))


def tumbling_window_avg(df: DataFrame, ts: str, size: str, keys: Sequence[Key], col: str, alias: str | None = None) -> DataFrame:
    """Mean of ``col`` per key per fixed window of ``size``."""
    return window_agg(df, ts, size, keys, [F.avg(col).alias(alias or f"avg({col})")])


def sliding_window_avg(
    df: DataFrame, ts: str, size: str, slide: str, keys: Sequence[Key], col: str, alias: str | None = None
) -> DataFrame:
    """Mean of ``col`` per key per window of ``size`` starting every ``slide``."""
    return window_agg(df, ts, size, keys, [F.avg(col).alias(alias or f"avg({col})")], slide=slide)


def derived_time_window_avg(
    df: DataFrame, date_col: str, time_col: str, size: str, keys: Sequence[Key], col: str,
    alias: str | None = None, time_name: str = "event_time", slide: str | None = None,
) -> DataFrame:
    """Mean of ``col`` per key per window of a time parsed from date and time text."""
    timed = df.withColumn(time_name, parse_event_time(F.col(date_col), F.col(time_col)))
    return window_agg(timed, time_name, size, keys, [F.avg(col).alias(alias or f"avg({col})")], slide=slide)


def event_time_watermark_avg(
    df: DataFrame, ts: str, delay: str, size: str, slide: str | None, keys: Sequence[Key], col: str,
    alias: str | None = None,
) -> DataFrame:
    """Mean of ``col`` per key per window of event time, dropping rows behind the watermark."""
    return window_agg(
        df, ts, size, keys, [F.avg(col).alias(alias or f"avg({col})")], slide=slide, watermark=delay
    )


def ingestion_time_watermark_avg(
    df: DataFrame, delay: str, size: str, slide: str | None, keys: Sequence[Key], col: str,
    alias: str | None = None, time_name: str = "ingestion_time",
) -> DataFrame:
    """Mean of ``col`` per key per window of arrival time, with a watermark on it."""
    stamped = ingestion_time(df, time_name)
    return window_agg(
        stamped, time_name, size, keys, [F.avg(col).alias(alias or f"avg({col})")], slide=slide, watermark=delay
    )
