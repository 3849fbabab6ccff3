"""Jobs over two feeds that arrive side by side: orders, and the lines shipped for them.

Both feeds have a watermark. Rows leave the state once no row on time can match
them, so it holds about a month of orders and lines however long the job runs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import TimeBound, join_stream_stream
from landfall.plans.common import append_to_files, prepare
from landfall.schemas import ORDER_FEED, ORDER_LINE_FEED
from landfall.session import rocksdb_state
from landfall.sources.files import csv_stream_scan

#: How long after its order a line may ship to belong to it.
SHIP_WITHIN = "30 days"
#: How late rows may be.
DELAY = "2 days"


def shipping_bound(within: str, delay: str) -> TimeBound:
    """Lines ship at the time of their order or up to ``within`` later."""
    return TimeBound("ordered_at", "shipped_at", before="0 seconds", after=within, left_delay=delay, right_delay=delay)


def orders_lineitem_bounded_join(
    spark: SparkSession, orders_drop: str, lines_drop: str, folder: str | None = None, *, within: str = SHIP_WITHIN, delay: str = DELAY, max_files: int | None = None,
) -> DataFrame:
    """Orders with the lines that shipped ``within`` a time of them, each pair once.

    Pairs with a row that comes ``delay`` or more behind its feed may be missing.
    All files that wait at the start are one batch, in which no row is late,
    unless ``max_files`` bounds it.
    """
    folder = prepare(spark, "orders_lineitem_bounded_join", folder)
    orders = csv_stream_scan(spark, orders_drop, ORDER_FEED, max_files=max_files)
    lines = csv_stream_scan(spark, lines_drop, ORDER_LINE_FEED, max_files=max_files).withColumnRenamed("order_key", "_order")
    joined = join_stream_stream(orders, lines, [("order_key", "_order")], within=shipping_bound(within, delay))
    with rocksdb_state(spark):
        return append_to_files(joined.select(*ORDER_FEED.fieldNames(), *ORDER_LINE_FEED.fieldNames()[1:]), folder)


def overdue_orders(
    spark: SparkSession, orders_drop: str, lines_drop: str, folder: str | None = None, *, within: str = SHIP_WITHIN, delay: str = DELAY, max_files: int | None = None,
) -> DataFrame:
    """Orders of which nothing has shipped ``within`` a time, each reported once.

    An outer join reports an order when both feeds are past the time and the
    ``delay``, so a line on time can no longer come. An order that is sent again
    before that counts once; one sent again afterwards is late and ignored.
    """
    folder = prepare(spark, "overdue_orders", folder)
    orders = csv_stream_scan(spark, orders_drop, ORDER_FEED, max_files=max_files).dropna(subset=["order_key", "ordered_at"])
    orders = orders.withWatermark("ordered_at", delay).dropDuplicatesWithinWatermark(["order_key", "ordered_at"])
    lines = csv_stream_scan(spark, lines_drop, ORDER_LINE_FEED, max_files=max_files).select(F.col("order_key").alias("_order"), "shipped_at")
    bound = replace(shipping_bound(within, delay), left_delay=None)
    joined = join_stream_stream(orders, lines, [("order_key", "_order")], within=bound, how="left_outer")
    with rocksdb_state(spark):
        return append_to_files(joined.where("_order is null").select("order_key", "ordered_at", "cust_key", "total_price"), folder)
