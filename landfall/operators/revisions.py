"""Rows that are sent again, and values that later files revise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def row_digest(df: DataFrame, cols: Sequence[str]) -> Column:
    """SHA-256 of a row's values: equal where all columns are, with NULL equal to NULL and NaN to NaN.

    It stands for the whole row in the state of a stream that drops repeated rows.
    """
    # Adding zero makes -0.0 the same as 0.0.
    same = [(F.col(f"`{c}`") + 0.0).alias(c) if isinstance(df.schema[c].dataType, (DoubleType, FloatType)) else F.col(f"`{c}`") for c in cols]
    return F.sha2(F.to_json(F.struct(*same), {"ignoreNullFields": "false"}), 256)


def distinct_rows(stream: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each different row once, however late it is sent again. Works on streams and tables."""
    return stream.withColumn("_digest", row_digest(stream, cols)).dropDuplicates(["_digest"]).drop("_digest")


def latest(value: str | Column, version: str) -> Column:
    """Aggregate: the non-NULL value of the last ``version`` that has one, there the greatest (NaN above all numbers)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.max(F.when(value.isNotNull(), F.struct(F.col(version), value.alias("value"))))["value"]


def latest_row(version: str, cols: Sequence[str]) -> Column:
    """Aggregate: a struct of ``cols`` from the last ``version``, there the greatest row in the order of ``cols``.

    NULL is below all numbers, NaN above.
    """
    return F.max(F.struct(version, *cols))
