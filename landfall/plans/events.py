"""Jobs over the events stream and the orders and line-item streams.

These tables are Parquet files; a job watches the folder that holds them and
reads each table as a stream. Stored timestamps carry no zone and are read as
UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import join_checked, join_stream_stream
from landfall.operators.windows import window_agg
from landfall.plans.common import append_to_files, complete_result, held, prepare
from landfall.session import rocksdb_state
from landfall.sources.files import table_scan, table_stream_scan


def events_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Events as a stream, with ``ts`` as a UTC timestamp."""
    return table_stream_scan(spark, folder, "events").withColumn("ts", F.col("ts").cast("timestamp"))


def weekly_avg_value(events: DataFrame) -> DataFrame:
    """Mean value per event type per 7-day window."""
    return window_agg(events, "ts", "7 days", ["event_type"], [F.avg("value").alias("avg_value")])


def sliding_window_totals(events: DataFrame) -> DataFrame:
    """Events and total value per event type over 7-day windows sliding by 3 days."""
    return window_agg(
        events, "ts", "7 days", ["event_type"],
        [F.count(F.lit(1)).alias("events"), F.sum("value").alias("total_value")], slide="3 days",
    )


def events_weekly_avg_value(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the events present in ``tables_dir`` once; final weekly means per type."""
    folder = prepare(spark, "events_weekly_avg_value", folder)
    return complete_result(weekly_avg_value(events_stream(spark, tables_dir)), folder)


def events_sliding_window_totals(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the events once; final sliding-window counts and totals per type."""
    folder = prepare(spark, "events_sliding_window_totals", folder)
    return complete_result(sliding_window_totals(events_stream(spark, tables_dir)), folder)


ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderdate"]
LINE_COLUMNS = ["l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice"]


def orders_lineitem_stream_join(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Orders stream joined to line-item stream on order key.

    Both sides stay in state, so a pair is emitted once both rows have arrived,
    in whichever batches.
    """
    folder = prepare(spark, "orders_lineitem_stream_join", folder)
    orders = table_stream_scan(spark, tables_dir, "orders").select(*ORDER_COLUMNS)
    lines = table_stream_scan(spark, tables_dir, "lineitem").select(*LINE_COLUMNS)
    joined = join_stream_stream(orders, lines, [("o_orderkey", "l_orderkey")]).select(
        *ORDER_COLUMNS, "l_linenumber", "l_quantity", "l_extendedprice"
    )
    with rocksdb_state(spark):
        return append_to_files(joined, folder)


def orders_customer_enrich(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Orders stream enriched with customer name and segment from the customer table."""
    folder = prepare(spark, "orders_customer_enrich", folder)
    orders = table_stream_scan(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    customers = table_scan(spark, tables_dir, "customer").select(
        F.col("c_custkey").alias("o_custkey"), "c_name", "c_mktsegment"
    )
    with held(customers) as kept:
        joined = join_checked(orders, kept, "o_custkey", "inner")
        return append_to_files(joined.select("o_orderkey", "o_custkey", "o_totalprice", "c_name", "c_mktsegment"), folder)


# DuckDB statements of the same results over the Parquet tables, used to test
# the jobs. Window starts are whole multiples of the slide since 1970-01-01.
WEEKLY_AVG_VALUE_SQL = """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 604800000000) AS window_end,
       event_type, avg(value) AS avg_value
FROM (SELECT CAST(floor(epoch_us(ts) / 604800000000) AS BIGINT) * 604800000000 AS ws, event_type, value
      FROM events WHERE ts IS NOT NULL)
GROUP BY ws, event_type
"""

SLIDING_WINDOW_TOTALS_SQL = """
WITH t AS (SELECT epoch_us(ts) AS us, event_type, value FROM events WHERE ts IS NOT NULL),
w AS (SELECT (CAST(floor(us / 259200000000) AS BIGINT) - k) * 259200000000 AS ws, us, event_type, value
      FROM t, range(0, 3) r(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 604800000000) AS window_end,
       event_type, count(*) AS events, sum(value) AS total_value
FROM w WHERE us < ws + 604800000000
GROUP BY ws, event_type
"""

ORDERS_LINEITEM_JOIN_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, l_linenumber, l_quantity, l_extendedprice
FROM orders JOIN lineitem ON o_orderkey = l_orderkey
"""

ORDERS_CUSTOMER_ENRICH_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, c_name, c_mktsegment
FROM orders JOIN customer ON o_custkey = c_custkey
"""
