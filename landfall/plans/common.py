"""Pieces shared by the jobs: run folders, running to completion, reading back."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.sorts import number_rows
from landfall.session import run_folder, use_utc
from landfall.streaming.runner import run_once
from landfall.streaming.sinks import EpochFolderSink, FileSink, Sink


@contextmanager
def held(table: DataFrame):
    """Keep a table in executor storage while a streaming query joins it.

    Without this every micro-batch reads the table's files again. The blocks
    spill to disk when memory is short and are rebuilt from the files if an
    executor is lost; they are released when the block ends.
    """
    kept = table.persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def prepare(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Pin UTC and return the job's run folder (a new one unless given)."""
    use_utc(spark)
    return folder or run_folder(spark, name)


def append_to_files(df: DataFrame, folder: str, *, fmt: str = "parquet", trigger: str | None = "available_now") -> DataFrame:
    """Append a stream's rows to files exactly once and return them as read back."""
    sink = FileSink(f"{folder}/output", fmt)
    run_once(df, sink, mode="append", checkpoint=f"{folder}/checkpoint", trigger=trigger)
    return sink.read(df.sparkSession)


#: State partitions for jobs with few groups and many small batches, each of which opens and commits every partition.
FEW_GROUPS = 2


def complete_result(df: DataFrame, folder: str, *, trigger: str | None = "available_now", partitions: int | None = None) -> DataFrame:
    """Run a streaming aggregate in complete mode and return its final result.

    ``partitions`` sets the state partitions, by default those of the session.
    """
    sink = EpochFolderSink(f"{folder}/result", latest_only=True)
    run_once(df, sink, mode="complete", checkpoint=f"{folder}/checkpoint", trigger=trigger, partitions=partitions)
    return sink.read(df.sparkSession)


def running_result(df: DataFrame, folder: str, keys: list[str], *, trigger: str | None = "available_now") -> DataFrame:
    """Run a streaming aggregate in update mode and return its final result.

    Each batch writes only the groups it changed, so a batch's output does not
    grow with the number of groups held. The final result is, per key, the row
    written by the latest batch that changed it.
    """
    changes = emitted_rows(df, folder, "update", trigger=trigger)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(*[c for c in df.columns if c in keys], "_latest.*").select(*df.columns)


def emitted_rows(df: DataFrame, folder: str, mode: str, *, trigger: str | None = "available_now") -> DataFrame:
    """Run a streaming query and return every row it emitted, with its ``batch_id``."""
    sink = EpochFolderSink(f"{folder}/emitted")
    run_once(df, sink, mode=mode, checkpoint=f"{folder}/checkpoint", trigger=trigger)
    return sink.read_all(df.sparkSession)


def run_into(df: DataFrame, sink: Sink, folder: str, mode: str, *, trigger: str | None = "available_now") -> DataFrame:
    """Run a streaming query into ``sink`` and return what the sink holds."""
    run_once(df, sink, mode=mode, checkpoint=f"{folder}/checkpoint", trigger=trigger)
    return sink.read(df.sparkSession)


def numbered(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Positions 1..n in ``order``, as the leading column."""
    return number_rows(df, order, name)


def desc_nulls_last(*cols: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def asc_nulls_first(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]
