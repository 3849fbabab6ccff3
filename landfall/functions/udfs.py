"""User-defined functions for logic the built-in functions cannot state.

The rating band and event-time parser also exist as native expressions in
``scalar``; those are the default. The Python forms here are Arrow-batched and
are kept for callers that bring their own Python logic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from landfall.functions.scalar import RATING_BANDS, RATING_DEFAULT


def scalar_udf(df: DataFrame, fn: Callable, return_type: DataType, col: str | Column, name: str) -> DataFrame:
    """Apply a Python function of one value to a column, in Arrow batches."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, udf(F.col(col) if isinstance(col, str) else col))


def multi_arg_udf(
    df: DataFrame, fn: Callable, return_type: DataType, cols: Sequence[str | Column], name: str
) -> DataFrame:
    """Apply a Python function of several values, in Arrow batches."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, udf(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def sql_udf(spark: SparkSession, name: str, fn: Callable, return_type: DataType):
    """Register a Python function under ``name`` for use in SQL text."""
    return spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def rating_band_value(rating: float | None) -> str | None:
    """Band of one rating; NULL gives None and NaN the default band."""
    if rating is None:
        return None
    if math.isnan(rating):
        return RATING_DEFAULT
    for bound, label in RATING_BANDS:
        if rating >= bound:
            return label
    return RATING_DEFAULT


_EVENT_TIME = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})")


def event_time_value(date: str | None, time: str | None) -> datetime | None:
    """UTC timestamp of ``M/d/yyyy`` and ``H:m`` text; None when unparsable."""
    if date is None or time is None:
        return None
    match = _EVENT_TIME.fullmatch(f"{date} {time}")
    if not match:
        return None
    month, day, year, hour, minute = (int(g) for g in match.groups())
    try:
        return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)
    except ValueError:
        return None


def band_sql(arg: str, cutoffs=RATING_BANDS, default: str = RATING_DEFAULT) -> str:
    """SQL ``CASE`` text of a band over ``arg``: NULL stays NULL, NaN gets ``default``."""
    steps = " ".join(f"WHEN {arg} >= {bound!r} THEN '{label}'" for bound, label in cutoffs)
    return f"CASE WHEN {arg} IS NULL THEN NULL WHEN isnan({arg}) THEN '{default}' {steps} ELSE '{default}' END"


RATING_BAND_SQL_BODY = band_sql("r")


def register_rating_band(spark: SparkSession, name: str = "rating_band") -> None:
    """Register the rating band for SQL under ``name``, as a SQL function that runs natively."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(r DOUBLE) RETURNS STRING RETURN {RATING_BAND_SQL_BODY}")
