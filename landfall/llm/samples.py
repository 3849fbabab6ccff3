"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``. Only ids and labels are read to choose;
    the whole texts of the chosen documents follow.
    """
    chosen = (
        labels.where("label is not null")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label")
