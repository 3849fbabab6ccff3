"""Jobs over used-car advertisements.

Most jobs admit one drop file per micro-batch, oldest first, so each file's rows
are emitted in the batch that reads it. Makes, body types and drives are
compared as stored: ``'Full'`` and ``' full'`` are not ``'full'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from landfall.functions.scalar import ingestion_time, threshold_label
from landfall.operators.aggregates import avg_by, avg_by_keys, avg_with_last_seen, count_by, sql_summary_stats
from landfall.operators.estimates import means_of_others
from landfall.operators.sorts import sort_by_keys, sort_by_measure
from landfall.operators.transforms import derive_column, filter_column, filter_expr, project, rename, sql_select
from landfall.plans.common import (
    FEW_GROUPS,
    append_to_files,
    asc_nulls_first,
    complete_result,
    desc_nulls_last,
    numbered,
    prepare,
    run_into,
)
from landfall.schemas import CAR_ADS
from landfall.sources.files import csv_stream_scan, rate_limited_scan
from landfall.streaming.runner import run_once
from landfall.streaming.sinks import ALL_ROWS, BatchSink, ConsoleSink, EpochFolderSink, captured_console, json_file_sink, last_printed_table

LISTING = ["car", "model", "price", "mileage", "year"]

# Asking price above which an ad is premium.
PREMIUM_PRICE = 70000.0


def ads_stream(spark: SparkSession, drop: str, max_files: int | None = 1) -> DataFrame:
    """The car-ad drop folder as a stream, ``max_files`` files per batch."""
    return csv_stream_scan(spark, drop, CAR_ADS, max_files=max_files)


# Projections and filters ------------------------------------------------------

def recent(ads: DataFrame) -> DataFrame:
    """Ads of model years after 2014; a NULL year is dropped."""
    return filter_column(ads, F.col("year") > 2014)


def priced(ads: DataFrame) -> DataFrame:
    """Ads with a price other than 0 (on request); a NULL price is dropped."""
    return filter_expr(ads, "price != 0")


def with_price_category(ads: DataFrame, name: str) -> DataFrame:
    """``premium`` above the premium price, else ``regular`` (NULL included)."""
    return derive_column(ads, name, threshold_label("price", PREMIUM_PRICE, "premium", "regular"))


def price_category_counts(ads: DataFrame) -> DataFrame:
    """Ads per make and price category."""
    return count_by(with_price_category(ads, "price_category"), ["car", "price_category"], "ads")


FULL_DRIVE_SQL = (
    "SELECT car AS make, model, price, year, drive FROM car_ads_stream "
    "WHERE year > 2013 AND price > 0 AND drive = 'full'"
)


# Streaming jobs -------------------------------------------------------------

def car_ads_projection(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Make, model, price, mileage and year of every ad, one file per batch."""
    folder = prepare(spark, "car_ads_projection", folder)
    return append_to_files(project(ads_stream(spark, drop), LISTING), folder)


def recent_car_ads(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Ads of model years after 2014."""
    folder = prepare(spark, "recent_car_ads", folder)
    return append_to_files(project(recent(ads_stream(spark, drop)), LISTING), folder)


def recent_car_ads_renamed(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Recent ads with ``car`` as ``make`` and ``mileage`` as ``miles``."""
    folder = prepare(spark, "recent_car_ads_renamed", folder)
    rows = rename(project(recent(ads_stream(spark, drop)), LISTING), {"car": "make", "mileage": "miles"})
    return append_to_files(rows, folder)


def priced_recent_car_ads(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Recent ads that carry a price."""
    folder = prepare(spark, "priced_recent_car_ads", folder)
    return append_to_files(project(priced(recent(ads_stream(spark, drop))), LISTING), folder)


def car_price_category(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Recent priced ads labelled premium or regular in ``age_category``."""
    folder = prepare(spark, "car_price_category", folder)
    rows = with_price_category(project(priced(recent(ads_stream(spark, drop))), LISTING), "age_category")
    return append_to_files(rows, folder)


def full_drive_car_ads_sql(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Recent, priced, full-drive ads selected by SQL over the ``car_ads`` view."""
    folder = prepare(spark, "full_drive_car_ads_sql", folder)
    return append_to_files(sql_select(spark, FULL_DRIVE_SQL, car_ads_stream=ads_stream(spark, drop)), folder)


def car_ads_2010(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Ads of model year 2010, selected by a SQL condition."""
    folder = prepare(spark, "car_ads_2010", folder)
    rows = project(filter_expr(ads_stream(spark, drop, None), "year == 2010"), ["car", "price", "mileage", "year", "model"])
    return append_to_files(rows, folder)


def car_avg_price_by_year_make(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Mean price per (year, make), ordered by year then make, both descending."""
    folder = prepare(spark, "car_avg_price_by_year_make", folder)
    means = avg_by_keys(ads_stream(spark, drop, None), ["year", "car"], "price", "average_price")
    result = complete_result(sort_by_keys(means, ["year", "car"], ascending=False), folder)
    return numbered(result, desc_nulls_last("year", "car"))


def car_count_by_body_drive(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Ads per (body, drive), ordered by both keys descending."""
    folder = prepare(spark, "car_count_by_body_drive", folder)
    counts = count_by(ads_stream(spark, drop, None), ["body", "drive"], "ads")
    result = complete_result(sort_by_keys(counts, ["body", "drive"], ascending=False), folder)
    return numbered(result, desc_nulls_last("body", "drive"))


def body_avg_price_last_seen(
    spark: SparkSession, drop: str, folder: str | None = None, *, trigger: str | None = "available_now",
    max_files: int | None = 1,
) -> DataFrame:
    """Mean price and latest batch time per body type, ordered by mean price.

    Rows are stamped with their batch's start time. ``trigger`` is
    ``"available_now"`` (run once over what is present), ``"default"`` (next batch
    as soon as data waits) or an interval such as ``"5 seconds"``.
    """
    folder = prepare(spark, "body_avg_price_last_seen", folder)
    stamped = ingestion_time(ads_stream(spark, drop, max_files), "ingestion_time")
    means = avg_with_last_seen(stamped, ["body"], "price", "ingestion_time", "avg_price", "max_timestamp")
    result = complete_result(sort_by_measure(means, "avg_price", "body"), folder, trigger=trigger, partitions=FEW_GROUPS)
    return numbered(result, asc_nulls_first("avg_price", "body"))


def car_ads_json_export(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None) -> DataFrame:
    """Every ad with its ten columns as JSON lines, exactly once."""
    folder = prepare(spark, "car_ads_json_export", folder)
    return run_into(ads_stream(spark, drop, max_files), json_file_sink(f"{folder}/json"), folder, "append")


_BATCH_SCHEMA = StructType([StructField(n, LongType()) for n in ("files", "rows")])


def batch_size(batch: DataFrame) -> DataFrame:
    """The number of files and rows of a batch.

    A batch has few files, so they are counted as a set, which takes fewer shuffles than a distinct count.
    """
    return batch.agg(F.size(F.collect_set("_file")).cast(LongType()).alias("files"), F.count(F.lit(1)).alias("rows"))


def files_per_batch(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int = 10) -> DataFrame:
    """Admit at most ``max_files`` files per batch; one row per batch with the
    number of files and rows it read."""
    folder = prepare(spark, "rate_limited_scan", folder)
    stream = rate_limited_scan(spark, drop, CAR_ADS, max_files, file_column="_file")
    sizes = EpochFolderSink(f"{folder}/batches", schema=_BATCH_SCHEMA)

    def measure(batch: DataFrame, batch_id: int) -> None:
        sizes.write_batch(batch_size(batch), batch_id)

    run_once(stream, BatchSink(measure), mode="append", checkpoint=f"{folder}/checkpoint")
    return sizes.read_all(spark).select("batch_id", "files", "rows")


def car_price_stats_sql(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Mean, lowest and highest price per make, over priced ads after 2013.

    The zero-price filter is a DataFrame condition; the year condition and the
    grouping by the ``make`` alias are SQL over the stream's view.
    """
    folder = prepare(spark, "car_price_stats_sql", folder)
    stats = sql_summary_stats(
        spark, priced(ads_stream(spark, drop, None)), "car", "price", where="year > 2013",
        view="priced_car_ads_stream", key_alias="make",
    )
    named = rename(stats, {"avg(price)": "avg_price", "min(price)": "min_price", "max(price)": "max_price"})
    return complete_result(named, folder)


def make_avg_mileage(
    spark: SparkSession, drop: str, folder: str | None = None, *, trigger: str = "5 seconds",
    max_files: int | None = None,
) -> DataFrame:
    """Mean mileage per make, refreshed on a fixed-interval trigger."""
    folder = prepare(spark, "make_avg_mileage", folder)
    means = avg_by(ads_stream(spark, drop, max_files), "car", "mileage", "avg_mileage")
    return complete_result(means, folder, trigger=trigger)


def make_ad_counts(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = 10) -> DataFrame:
    """Ads per make, ordered by make descending (NULL last)."""
    folder = prepare(spark, "make_ad_counts", folder)
    counts = count_by(ads_stream(spark, drop, max_files), ["car"], "ads")
    result = complete_result(sort_by_keys(counts, ["car"], ascending=False), folder, partitions=FEW_GROUPS)
    return numbered(result, desc_nulls_last("car"))


def year_ad_counts_console(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = 10) -> DataFrame:
    """Print the number of ads per model year after every batch, newest year first, whole and unshortened.

    Returns the table printed last, as read from the console, with line numbers.
    """
    folder = prepare(spark, "year_ad_counts_console", folder)
    counts = count_by(ads_stream(spark, drop, max_files), ["year"], "car_count").orderBy(*desc_nulls_last("year"))
    with captured_console(spark) as printed:
        run_once(counts, ConsoleSink(ALL_ROWS, truncate=False), mode="complete", checkpoint=f"{folder}/checkpoint", partitions=FEW_GROUPS)
        lines = last_printed_table(printed())
    rows = [(pos, None if year == "NULL" else int(year), int(n)) for pos, (year, n) in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "pos int, year int, car_count long")


def price_estimates(ads: DataFrame) -> DataFrame:
    """Every ad with the price to expect for its car, learned from the prices of other cars.

    Model year tells most, then mileage, make and model. Ads of the same car, alike in
    all but price and file, teach each other nothing, so a seller can't move the
    estimate by posting an ad again. An ad without a price gets an estimate too.
    """
    price = F.when((F.col("price") > 0) & (F.col("price") < F.lit(float("inf"))), F.ln("price"))
    driven = F.floor(F.log2(F.greatest(F.col("mileage"), F.lit(0.0)) + 1))
    levels = [F.col("year"), driven, F.lower(F.trim("car")), F.col("model")]
    found = means_of_others(ads, price, levels, [c for c in ads.columns if c not in ("price", "source_file")], "_log_price")
    # Within these bounds the exponential is a finite number above 0.
    estimate = F.exp(F.greatest(F.least("_log_price", F.lit(700.0)), F.lit(-700.0)))
    return found.select("car", "model", "year", "mileage", "price", estimate.alias("estimate"))
