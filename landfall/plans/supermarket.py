"""Jobs over supermarket sales: one row per invoice line of three branches.

Sale files are declared with spaced column names (``Invoice ID``, ``Tax 5%``);
the scan binds by position and renames them to plain names. Event time is the
sale's date and time text parsed together; rows whose text is no real date and
time get NULL and fall out of time windows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from landfall.functions.scalar import ingestion_time, parse_event_time, rating_band
from landfall.functions.udfs import multi_arg_udf, register_rating_band
from landfall.operators.aggregates import avg_by_keys, count_and_avg, count_by
from landfall.operators.revisions import distinct_rows
from landfall.operators.sorts import sort_by_measure
from landfall.operators.transforms import derive_column, project, sql_select
from landfall.operators.windows import derived_time_window_avg, window_agg
from landfall.plans.common import (
    append_to_files,
    asc_nulls_first,
    complete_result,
    emitted_rows,
    numbered,
    prepare,
    run_into,
)
from landfall.schemas import SUPERMARKET_SALES, SUPERMARKET_SALES_DECLARED
from landfall.sources.files import csv_stream_scan
from landfall.session import rocksdb_state
from landfall.streaming.runner import run_once
from landfall.streaming.sinks import KeyedSnapshotSink, RoutedCsvSink, SplitSink

RATING_BAND_SQL = (
    "SELECT `Invoice_ID`, Rating, {fn}(Rating) AS Comments FROM supermarket_sales_stream"
)


def sales_stream(spark: SparkSession, drop: str, max_files: int | None = None) -> DataFrame:
    """The sales drop folder as a stream, bound by position to the declared
    schema and renamed to plain column names."""
    raw = csv_stream_scan(spark, drop, SUPERMARKET_SALES_DECLARED, max_files=max_files)
    return raw.toDF(*SUPERMARKET_SALES.fieldNames())


def with_event_time(sales: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the sale's event time, NULL when its text does not parse."""
    return sales.withColumn(name, parse_event_time("Date", "Time"))


def with_comments(sales: DataFrame) -> DataFrame:
    """Add ``Comments``, the rating band."""
    return derive_column(sales, "Comments", rating_band("Rating"))


def band_counts_by_line(sales: DataFrame) -> DataFrame:
    """Sales per product line and rating band."""
    return count_by(with_comments(sales), ["Product_line", "Comments"], "sales")


def payment_counts(sales: DataFrame) -> DataFrame:
    """Sales and mean total per branch and payment method."""
    return count_and_avg(sales, ["Branch", "Payment"], "Total", "sales", "avg_total")


def hourly_totals(sales: DataFrame) -> DataFrame:
    """Sales and mean total per branch per UTC hour of event time."""
    return window_agg(
        with_event_time(sales), "event_time", "1 hour", ["Branch"],
        [F.count(F.lit(1)).alias("sales"), F.avg("Total").alias("avg_total")],
    )


def weekly_sliding_totals(sales: DataFrame) -> DataFrame:
    """Mean total per product line over 7-day windows sliding by 3 days."""
    return window_agg(
        with_event_time(sales), "event_time", "7 days", ["Product_line"],
        [F.avg("Total").alias("avg_total")], slide="3 days",
    )


def csv_stream_scan_job(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Every sales row as read from the drop folder, each file once."""
    folder = prepare(spark, "csv_stream_scan", folder)
    return append_to_files(sales_stream(spark, drop), folder)


def invoice_event_time(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Invoice id, date, time and the parsed event time of every sale."""
    folder = prepare(spark, "invoice_event_time", folder)
    rows = project(with_event_time(sales_stream(spark, drop)), ["Invoice_ID", "Date", "Time", "event_time"])
    return append_to_files(rows, folder)


def rating_band_comments(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Every sale labelled with its rating band."""
    folder = prepare(spark, "rating_band_comments", folder)
    rows = project(with_comments(sales_stream(spark, drop)), ["Branch", "City", "Product_line", "Rating", "Comments"])
    return append_to_files(rows, folder)


def rating_band_sql(spark: SparkSession, drop: str, folder: str | None = None, *, fn: str = "rating_band") -> DataFrame:
    """Rating band per invoice line, through a function registered for SQL."""
    folder = prepare(spark, "rating_band_sql", folder)
    register_rating_band(spark, fn)
    rows = sql_select(spark, RATING_BAND_SQL.format(fn=fn), supermarket_sales_stream=sales_stream(spark, drop))
    return append_to_files(rows, folder)


def payment_counts_by_branch(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Final complete sales and mean total per branch and payment method."""
    folder = prepare(spark, "payment_counts_by_branch", folder)
    return complete_result(payment_counts(sales_stream(spark, drop)), folder)


def hourly_avg_total_by_branch(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Final complete hourly sales and mean total per branch; late rows counted."""
    folder = prepare(spark, "hourly_avg_total_by_branch", folder)
    return complete_result(hourly_totals(sales_stream(spark, drop)), folder)


def line_weekly_sliding_avg_total(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Final complete sliding-window mean total per product line."""
    folder = prepare(spark, "line_weekly_sliding_avg_total", folder)
    return complete_result(weekly_sliding_totals(sales_stream(spark, drop)), folder)


def city_branch_avg_rating(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Running mean rating per (City, Branch), ordered by the mean."""
    folder = prepare(spark, "city_branch_avg_rating", folder)
    means = avg_by_keys(sales_stream(spark, drop), ["City", "Branch"], "Rating", "avg_rating")
    result = complete_result(sort_by_measure(means, "avg_rating", "City", "Branch"), folder)
    return numbered(result, asc_nulls_first("avg_rating", "City", "Branch"))


def daily_avg_unit_price_closed(
    spark: SparkSession, drop: str, folder: str | None = None, *, delay: str = "2 days", max_files: int | None = None,
) -> DataFrame:
    """Each product line's daily mean unit price, emitted once when the
    watermark on event time closes the day; later rows for a closed day are
    dropped."""
    folder = prepare(spark, "daily_avg_unit_price_closed", folder)
    days = window_agg(
        with_event_time(sales_stream(spark, drop, max_files)), "event_time", "1 day", ["Product_line"],
        [F.avg("Unit_price").alias("avg_unit_price"), F.count(F.lit(1)).alias("sales")], watermark=delay,
    )
    return emitted_rows(days, folder, "append")


def branch_rating_ingestion_windows(
    spark: SparkSession, drop: str, folder: str | None = None, *, mode: str = "complete",
    delay: str = "1 minute", size: str = "1 minute", slide: str = "30 seconds", max_files: int | None = None,
) -> DataFrame:
    """Mean rating per (City, Branch) over sliding windows of arrival time.

    Rows are stamped with their batch's start time and a watermark trails it. In
    complete mode every window is kept and re-emitted; in update or append mode
    windows behind the watermark are dropped from state.
    """
    folder = prepare(spark, "branch_rating_ingestion_windows", folder)
    stamped = ingestion_time(sales_stream(spark, drop, max_files), "ingestion_time")
    windows = window_agg(
        stamped, "ingestion_time", size, ["City", "Branch"],
        [F.avg("Rating").alias("avg_rating"), F.count(F.lit(1)).alias("sales")],
        slide=slide, watermark=delay,
    )
    if mode == "complete":
        return complete_result(windows, folder)
    return emitted_rows(windows, folder, mode)


def sales_routed_by_branch(
    spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None,
) -> DataFrame:
    """Every sale appended, as headerless CSV, to the folder of its branch.

    There are few branches, so a branch with many rows in a batch is split over
    several writers.
    """
    folder = prepare(spark, "sales_routed_by_branch", folder)
    sink = RoutedCsvSink("Branch", ["Invoice_ID", "Date", "Total"], f"{folder}/routed", split_hot_values=True)
    return run_into(sales_stream(spark, drop, max_files), sink, folder, "append").select("Invoice_ID", "Branch", "Date", "Total")


def branch_rating_snapshot(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None) -> DataFrame:
    """Latest sales count and mean rating per branch, one folder per branch."""
    folder = prepare(spark, "branch_rating_snapshot", folder)
    stats = sales_stream(spark, drop, max_files).groupBy("Branch").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("Rating").alias("avg_rating")
    )
    return run_into(stats, KeyedSnapshotSink("Branch", f"{folder}/snapshot"), folder, "update")


def line_daily_avg_unit_price(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Final complete mean unit price per product line per day of parsed sale time."""
    folder = prepare(spark, "line_daily_avg_unit_price", folder)
    daily = derived_time_window_avg(
        sales_stream(spark, drop), "Date", "Time", "1 day", ["Product_line"], "Unit_price", "avg_unit_price"
    )
    return complete_result(daily, folder)


def timed_and_rejected(sales: DataFrame) -> dict[str, DataFrame]:
    """Sales with a ``sale_time``, and the whole rows of those without."""
    return {"sales": sales.where("sale_time is not null").select("sale_time", "Branch", "Total"), "rejects": sales.where("sale_time is null").drop("sale_time")}


def branch_daily_revenue(
    spark: SparkSession, drop: str, sale_time: Callable[[str | None, str | None], datetime | None], folder: str | None = None, *, max_files: int | None = None,
) -> DataFrame:
    """Sales and revenue per branch and day. A sale that is sent again counts once, however late.

    ``sale_time`` makes the time of a sale from its date and time texts, or None.
    Sales without a time go to the table ``rejects`` under ``<folder>/outputs``.
    """
    folder = prepare(spark, "branch_daily_revenue", folder)
    different = distinct_rows(sales_stream(spark, drop, max_files), SUPERMARKET_SALES.fieldNames())
    sink = SplitSink(f"{folder}/outputs", timed_and_rejected)
    with rocksdb_state(spark):
        run_once(multi_arg_udf(different, sale_time, TimestampType(), ["Date", "Time"], "sale_time"), sink, checkpoint=f"{folder}/checkpoint")
    return window_agg(sink.read(spark, "sales"), "sale_time", "1 day", ["Branch"], [F.count("*").alias("sales"), F.sum("Total").alias("revenue")])
