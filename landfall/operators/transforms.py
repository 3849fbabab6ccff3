"""Projections, renames, filters, derived columns and SQL over named views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def select_all(df: DataFrame) -> DataFrame:
    """Pass every column through."""
    return df.select("*")


def project(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Pick and reorder columns, by name or by Column."""
    return df.select(*cols)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, including generated ones such as ``avg(price)``."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def filter_column(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where the predicate is true; NULL drops the row."""
    return df.where(predicate)


def filter_expr(df: DataFrame, *exprs: str) -> DataFrame:
    """Keep rows where every SQL condition is true (the conditions are ANDed)."""
    for condition in exprs:
        df = df.where(condition)
    return df


def derive_column(df: DataFrame, name: str, expr: Column | str) -> DataFrame:
    """Add a computed column, given as a Column or as SQL text."""
    from pyspark.sql import functions as F

    return df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)


def sql_select(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL text over DataFrames (streams too) exposed under the given view names."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
