"""Per-batch progress of streaming queries as a table Spark can query.

A running query keeps only its last hundred progress reports. ``ProgressLog``
listens to every report of the queries it follows, so no batch is missed.
"""

from __future__ import annotations

import json
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import LongType, StringType, StructField, StructType

PROGRESS_SCHEMA = StructType([
    StructField("query_id", StringType()),
    StructField("run_id", StringType()),
    StructField("name", StringType()),
    StructField("batch_id", LongType()),
    StructField("timestamp", StringType()),
    StructField("num_input_rows", LongType()),
    StructField("state_rows", LongType()),
    StructField("rows_dropped_by_watermark", LongType()),
    StructField("duration_ms", LongType()),
])


def progress_row(progress: dict) -> tuple:
    """One table row from a progress report given as a dict."""
    operators = progress.get("stateOperators") or []
    state_rows = sum(int(op.get("numRowsTotal", 0)) for op in operators) if operators else None
    dropped = sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in operators) if operators else None
    return (
        str(progress.get("id")),
        str(progress.get("runId")),
        progress.get("name"),
        int(progress.get("batchId")),
        progress.get("timestamp"),
        int(progress.get("numInputRows", 0)),
        state_rows,
        dropped,
        int((progress.get("durationMs") or {}).get("triggerExecution", 0)),
    )


class ProgressLog(StreamingQueryListener):
    """Keeps every progress report of every query in the session."""

    def __init__(self):
        self._rows: list[tuple] = []
        self._ended: set[str] = set()
        self._lock = threading.Lock()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        row = progress_row(json.loads(event.progress.json))
        with self._lock:
            self._rows.append(row)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        with self._lock:
            self._ended.add(str(event.runId))

    def wait_for_end(self, query: StreamingQuery, timeout: float = 60.0) -> None:
        """Wait until the listener has seen the end of ``query``'s run."""
        deadline = time.monotonic() + timeout
        while time.monotonic() < deadline:
            with self._lock:
                if str(query.runId) in self._ended:
                    return
            time.sleep(0.05)

    def rows(self, query: StreamingQuery | None = None) -> list[tuple]:
        with self._lock:
            rows = list(self._rows)
        if query is not None:
            rows = [r for r in rows if r[0] == str(query.id)]
        return sorted(rows, key=lambda r: (r[0], r[3]))


def attach_progress_log(spark: SparkSession) -> ProgressLog:
    """Start recording progress of every query of the session."""
    log = ProgressLog()
    spark.streams.addListener(log)
    return log


def progress_table(spark: SparkSession, query: StreamingQuery, log: ProgressLog | None = None) -> DataFrame:
    """One row per micro-batch: input rows, state rows, late drops and duration.

    With a ``log`` every batch is listed; without, the query's recent history.
    """
    if log is not None:
        if not query.isActive:
            log.wait_for_end(query)
        rows = log.rows(query)
    else:
        rows = [progress_row(json.loads(p.json) if hasattr(p, "json") else dict(p)) for p in query.recentProgress]
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)
