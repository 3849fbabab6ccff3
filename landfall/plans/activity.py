"""Jobs over the events that users of an application send.

Events arrive late and more than once. Each job streams the drop folder into
files exactly once and derives its result from what has landed, so the result
depends neither on the order of files nor on their grouping into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.sorts import running_max
from landfall.operators.timelines import last_before, sessions
from landfall.plans.common import append_to_files, prepare, running_result
from landfall.schemas import EVENT_FEED
from landfall.sources.files import csv_stream_scan

#: Seconds without an event that end a visit.
SILENCE = 30 * 60
#: Sketches of 2**15 registers are off by 0.6% as a rule.
SKETCH_BITS = 15


def events_stream(spark: SparkSession, drop: str, max_files: int | None = None, file_column: str | None = None) -> DataFrame:
    """The event drop folder as a stream."""
    return csv_stream_scan(spark, drop, EVENT_FEED, max_files=max_files, file_column=file_column)


def event_user_sessions(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None, silence: int = SILENCE) -> DataFrame:
    """Each user's visits: events less than ``silence`` seconds apart.

    An event sent again counts once. A late event counts however late, and may
    join two visits into one.
    """
    folder = prepare(spark, "event_user_sessions", folder)
    key = ["event_id", "user_id", "ts"]
    landed = append_to_files(events_stream(spark, drop, max_files).select(*key).dropna(), folder)
    return sessions(landed.dropDuplicates(key), "user_id", "ts", silence)


def event_lateness_profile(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None) -> DataFrame:
    """How many rows arrive how many hours late, and how many arrive later still.

    A row's lateness is the time from it to the latest event in earlier files,
    taken in the order of their names. A watermark with a delay of one hour more
    than ``late_hours`` could lose the ``rows_beyond``.
    """
    folder = prepare(spark, "event_lateness_profile", folder)
    rows = append_to_files(events_stream(spark, drop, max_files, "file").select("file", "ts").where("ts is not null"), folder)
    files = running_max(rows.groupBy("file").agg(F.max("ts").alias("latest")), "file", "latest", "latest_before")
    late = F.greatest(F.lit(0), F.unix_micros("latest_before") - F.unix_micros("ts"))
    hours = F.floor(F.coalesce(late, F.lit(0)) / 3_600_000_000)
    counts = rows.join(files, "file").groupBy(hours.alias("late_hours")).agg(F.count("*").alias("rows"))
    # At most one row for each hour that the feed spans.
    later = Window.orderBy(F.desc("late_hours")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("rows_beyond", F.coalesce(F.sum("rows").over(later), F.lit(0)))


def purchase_last_click(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None) -> DataFrame:
    """Each purchase with the user's last click before it.

    An event sent again counts once, with the greatest of its values. Of several
    clicks at the same time the one with the greatest id is taken.
    """
    folder = prepare(spark, "purchase_last_click", folder)
    key = ["event_id", "user_id", "ts", "event_type"]
    used = events_stream(spark, drop, max_files).where("event_type in ('click', 'purchase')").dropna(subset=key)
    events = append_to_files(used, folder).groupBy(*key).agg(F.max("value").alias("value"))
    found = last_before(events, "user_id", "ts", F.col("event_type") == "click", ["event_id"])
    return found.where("event_type = 'purchase'").select(
        F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchased_at"), "value", F.col("last.event_id").alias("click_id"), F.col("last.ts").alias("clicked_at")
    )


def event_type_rolling_users(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None, days: int = 7) -> DataFrame:
    """About how many users sent each type of event in any ``days`` days.

    The stream keeps one sketch of its users for each day and type, to which late
    events are added. Sketches can be merged, so any span of days is counted
    without reading the events again.
    """
    folder = prepare(spark, "event_type_rolling_users", folder)
    stream = events_stream(spark, drop, max_files).dropna(subset=["ts", "user_id"])
    daily = stream.groupBy(F.date_trunc("day", "ts").alias("day"), "event_type").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    kept = running_result(daily, folder, ["day", "event_type"])
    starts = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.timestamp_add("DAY", -k, F.col("day"))))
    merged = kept.withColumn("window_start", starts).groupBy("window_start", "event_type").agg(F.hll_union_agg("users").alias("users"))
    return merged.select("window_start", F.timestamp_add("DAY", F.lit(days), F.col("window_start")).alias("window_end"), "event_type", F.hll_sketch_estimate("users").cast("double").alias("users"))
