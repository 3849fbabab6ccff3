"""Start, finish and resume streaming queries.

A query is named, writes to a sink in one output mode, and keeps its offsets,
commits and state in a checkpoint folder of its own. Restarting with the same
checkpoint resumes where the last run stopped: no file is read twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.session import quick_checkpoints, shared_listing, state_partitions
from landfall.streaming.sinks import Sink

OUTPUT_MODES = ("append", "update", "complete")


def _trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None``/"default": next batch as soon as data waits; "available_now"/"once":
    everything present, then stop; any interval such as "5 seconds": fixed cadence."""
    if trigger in (None, "default"):
        return writer
    if trigger in ("available_now", "once"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_stream(
    df: DataFrame,
    sink: Sink,
    *,
    mode: str = "append",
    trigger: str | None = None,
    checkpoint: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` into ``sink`` and return the running query."""
    if mode not in OUTPUT_MODES:
        raise ValueError(f"output mode must be one of {OUTPUT_MODES}")
    writer = df.writeStream.outputMode(mode)
    writer = sink.attach(writer, df)
    writer = _trigger(writer, trigger)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_once(
    df: DataFrame,
    sink: Sink,
    *,
    mode: str = "append",
    checkpoint: str,
    name: str | None = None,
    trigger: str | None = "available_now",
    partitions: int | None = None,
) -> StreamingQuery:
    """Process what is present, then stop; raise if the query failed.

    With a default or interval trigger the query runs until all present data is
    processed and is then stopped. ``partitions`` sets the shuffle and state
    partitions of a query's first run (see ``state_partitions``); a restarted
    query keeps the number in its checkpoint.
    """
    spark = df.sparkSession
    with state_partitions(spark, partitions), shared_listing(spark), quick_checkpoints(spark, checkpoint):
        query = start_stream(df, sink, mode=mode, trigger=trigger, checkpoint=checkpoint, name=name)
        try:
            if trigger in ("available_now", "once"):
                query.awaitTermination()
            else:
                query.processAllAvailable()
        finally:
            if query.isActive:
                query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed") from error
    return query


def run_stream(df: DataFrame, sink: Sink, mode: str = "append", trigger: str | None = None,
               checkpoint: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query: output mode, trigger, checkpoint and name in one call."""
    return start_stream(df, sink, mode=mode, trigger=trigger, checkpoint=checkpoint, name=name)


def output_append(df: DataFrame, sink: Sink, **kw) -> StreamingQuery:
    """Emit each new row once. Aggregates need a watermark for this mode."""
    return start_stream(df, sink, mode="append", **kw)


def output_update(df: DataFrame, sink: Sink, **kw) -> StreamingQuery:
    """Emit only the rows a batch changed."""
    return start_stream(df, sink, mode="update", **kw)


def output_complete(df: DataFrame, sink: Sink, **kw) -> StreamingQuery:
    """Emit the whole result table every batch."""
    return start_stream(df, sink, mode="complete", **kw)


def trigger_default(df: DataFrame, sink: Sink, **kw) -> StreamingQuery:
    """Start the next batch as soon as the last has ended and data waits."""
    return start_stream(df, sink, trigger="default", **kw)


def trigger_interval(df: DataFrame, sink: Sink, every: str, **kw) -> StreamingQuery:
    """Start batches on a fixed cadence such as ``"5 seconds"``."""
    return start_stream(df, sink, trigger=every, **kw)


def trigger_once(df: DataFrame, sink: Sink, **kw) -> StreamingQuery:
    """Process what is present, honouring per-batch file limits, then stop."""
    return start_stream(df, sink, trigger="available_now", **kw)


def checkpoint_resume(df: DataFrame, sink: Sink, checkpoint: str, name: str, **kw) -> StreamingQuery:
    """Start, or restart, a named query from its checkpoint.

    A restart keeps the query id, gets a new run id, and neither rereads nor
    skips files.
    """
    return start_stream(df, sink, checkpoint=checkpoint, name=name, **kw)
