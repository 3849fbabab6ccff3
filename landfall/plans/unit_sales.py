"""Jobs over unit sales: daily units sold per article and country.

The stream is a drop folder of CSV files read with the declared four-column
schema. Codes and article ids are compared exactly as stored: ``' AT'``,
``'at '`` and ``'AT'`` are three codes, and NULL is a code of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from landfall.functions.scalar import parse_day
from landfall.operators.aggregates import count_and_avg, count_by
from landfall.operators.transforms import project, rename
from landfall.operators.windows import window_agg
from landfall.plans.common import complete_result, emitted_rows, prepare, run_into, running_result
from landfall.schemas import UNIT_SALES
from landfall.session import local_path, qualified, rocksdb_state, work_root
from landfall.sources.files import csv_stream_scan
from landfall.streaming.runner import run_once
from landfall.streaming.sinks import (
    BatchSink,
    EpochCsvSink,
    EpochFolderSink,
    ForeachRowSink,
    KeyedSnapshotSink,
    RoutedCsvSink,
    SplitSink,
    json_file_sink,
    list_subfolders,
)

COLUMNS = ["Date", "Article_ID", "Country_Code", "Sold_Units"]

# Codes the country router keeps; rows of other codes are not exported.
ROUTED_CODES = ("AT", "AI", "FR", "SE")

# Size of the files admitted per batch by jobs that write a code's, or a batch's,
# rows as one file: it bounds what a single writer task receives.
WRITER_BATCH_BYTES = 1 << 30


def sales_stream(spark: SparkSession, drop: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """The unit-sales drop folder as a stream of the four declared columns."""
    return csv_stream_scan(spark, drop, UNIT_SALES, max_files=max_files, max_bytes=max_bytes)


def with_sale_time(df: DataFrame, name: str = "sale_time") -> DataFrame:
    """Midnight UTC of ``Date`` read as ``yyyyMMdd``; other forms give NULL."""
    return df.withColumn(name, parse_day("Date"))


# Tables or streams ---------------------------------------------------------

def article_row_counts(sales: DataFrame) -> DataFrame:
    """Rows per article id as stored. One article holds a large share of rows;
    the count is combined inside each task before the shuffle, so that article
    sends one partial count per task."""
    return count_by(sales, ["Article_ID"], "rows")


def article_avg_units_by_country(sales: DataFrame) -> DataFrame:
    """Rows and mean units per (country code, article)."""
    return count_and_avg(sales, ["Country_Code", "Article_ID"], "Sold_Units", "rows", "avg_units")


def weekly_units_by_article(sales: DataFrame) -> DataFrame:
    """Rows and total units per article per 7-day window of the sale day."""
    return window_agg(
        with_sale_time(sales), "sale_time", "7 days", ["Article_ID"],
        [F.count(F.lit(1)).alias("rows"), F.sum("Sold_Units").cast(LongType()).alias("units")],
    )


def weekly_units_by_country(sales: DataFrame, watermark: str | None = None) -> DataFrame:
    """Rows and mean units per country code per 7-day window of the sale day."""
    return window_agg(
        with_sale_time(sales), "sale_time", "7 days", ["Country_Code"],
        [F.count(F.lit(1)).alias("rows"), F.avg("Sold_Units").alias("avg_units")],
        watermark=watermark,
    )


# Streaming jobs -------------------------------------------------------------

def article_weekly_units(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None) -> DataFrame:
    """Final weekly rows and units per article; late rows are counted.

    Articles times weeks is a large and growing set of groups, so the stream
    runs in update mode: each batch writes only the groups it changed.
    """
    folder = prepare(spark, "article_weekly_units", folder)
    weekly = weekly_units_by_article(sales_stream(spark, drop, max_files))
    with rocksdb_state(spark):
        return running_result(weekly, folder, ["window_start", "window_end", "Article_ID"])


def country_weekly_units(spark: SparkSession, drop: str, folder: str | None = None) -> DataFrame:
    """Final complete weekly rows and mean units per country code."""
    folder = prepare(spark, "country_weekly_units", folder)
    return complete_result(weekly_units_by_country(sales_stream(spark, drop)), folder)


def country_weekly_units_closed(
    spark: SparkSession, drop: str, folder: str | None = None, *, delay: str = "14 days", max_files: int | None = None,
) -> DataFrame:
    """Each country's weekly window, emitted once when the watermark passes its end.

    Rows whose sale day is older than the watermark when they arrive are
    dropped, and a window's state is freed once it is emitted. Windows still open
    when the input runs out are not emitted.
    """
    folder = prepare(spark, "country_weekly_units_closed", folder)
    windows = weekly_units_by_country(sales_stream(spark, drop, max_files), watermark=delay)
    return emitted_rows(windows, folder, "append")


def unit_sales_console_feed(
    spark: SparkSession, drop: str, folder: str | None = None, *, num_rows: int = 20, truncate: bool = True,
) -> DataFrame:
    """Show the first rows of each batch as its files land; keep every row once.

    Each batch's rows are also stored under its batch id, so the returned rows
    are exactly the rows that streamed past.
    """
    folder = prepare(spark, "unit_sales_console_feed", folder)
    stream = sales_stream(spark, drop)
    store = EpochFolderSink(f"{folder}/rows", schema=stream.schema)

    def show_and_store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.show(num_rows, truncate)
            store.write_batch(batch, batch_id)
        finally:
            batch.unpersist()

    run_once(stream, BatchSink(show_and_store), mode="append", checkpoint=f"{folder}/checkpoint")
    return store.read_all(spark).select(*COLUMNS)


def console_preview(
    spark: SparkSession, drop: str, folder: str | None = None, *, num_rows: int = 20, truncate: bool = True,
    max_files: int | None = 100,
) -> DataFrame:
    """Print the first ``num_rows`` rows of each batch; return what was printed.

    The preview is the feature here: only the shown rows of each batch are kept,
    with their batch id. Of each batch, only as many files are opened as these rows need.
    """
    folder = prepare(spark, "console_preview", folder)
    stream = sales_stream(spark, drop, max_files)
    shown = EpochFolderSink(f"{folder}/shown", schema=stream.schema)

    def preview(batch: DataFrame, batch_id: int) -> None:
        rows = batch._jdf.takeAsList(num_rows)
        head = DataFrame(spark._jsparkSession.createDataFrame(rows, batch._jdf.schema()), spark)
        head.show(num_rows, truncate)
        shown.write_batch(head.coalesce(1), batch_id)

    run_once(stream, BatchSink(preview), mode="append", checkpoint=f"{folder}/checkpoint")
    return shown.read_all(spark)


def unit_sales_json_archive(spark: SparkSession, drop: str, folder: str | None = None, **kw) -> DataFrame:
    """Archive every row with its four columns as JSON lines, exactly once."""
    folder = prepare(spark, "unit_sales_json_archive", folder)
    return run_into(sales_stream(spark, drop, kw.get("max_files")), json_file_sink(f"{folder}/json"), folder, "append")


def unit_sales_json_export(spark: SparkSession, drop: str, folder: str | None = None, **kw) -> DataFrame:
    """Export date, country code and units as JSON lines under new names, exactly once."""
    folder = prepare(spark, "unit_sales_json_export", folder)
    renamed = rename(
        project(sales_stream(spark, drop, kw.get("max_files")), ["Date", "Country_Code", "Sold_Units"]),
        {"Date": "date", "Country_Code": "countryCode", "Sold_Units": "soldUnits"},
    )
    return run_into(renamed, json_file_sink(f"{folder}/json"), folder, "append")


def country_count_snapshot(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None) -> DataFrame:
    """Running rows per country code, each code's latest count in its own folder."""
    folder = prepare(spark, "country_count_snapshot", folder)
    counts = count_by(sales_stream(spark, drop, max_files), ["Country_Code"], "count")
    return run_into(counts, KeyedSnapshotSink("Country_Code", f"{folder}/snapshot"), folder, "update")


def country_count_changelog(
    spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None,
) -> DataFrame:
    """Running rows per country code, logging each batch's changed counts.

    Each batch writes the codes it changed, with their new counts, as one
    headerless CSV file under ``changes/<batch id>``. The returned counts are
    rebuilt from the log: per code, the count of the latest batch naming it.
    """
    folder = prepare(spark, "country_count_changelog", folder)
    counts = count_by(sales_stream(spark, drop, max_files), ["Country_Code"], "count")
    log = EpochCsvSink(f"{folder}/changes", num_files=1)
    run_once(counts, log, mode="update", checkpoint=f"{folder}/checkpoint")
    changes = log.read(spark, with_batch="batch_id")
    return changes.groupBy("Country_Code").agg(F.max_by("count", "batch_id").alias("count"))


def country_routed_export(
    spark: SparkSession, drop: str, folder: str | None = None, *, codes=ROUTED_CODES,
    max_files: int | None = None,
) -> DataFrame:
    """Append rows of the listed codes, as headerless CSV, to one folder per code.

    Each code's rows of a batch are one file, written by one task, so batches are
    bounded to ``max_files`` files, or else by their size.
    """
    folder = prepare(spark, "country_routed_export", folder)
    rows = project(sales_stream(spark, drop, max_files, WRITER_BATCH_BYTES), ["Date", "Country_Code", "Sold_Units"])
    sink = RoutedCsvSink("Country_Code", ["Date", "Sold_Units"], f"{folder}/routed", values=list(codes))
    return run_into(rows, sink, folder, "append").select("Date", "Country_Code", "Sold_Units")


def compact_output(
    spark: SparkSession, drop: str, folder: str | None = None, *, num_files: int = 1,
    max_files: int | None = None,
) -> DataFrame:
    """Write each batch as exactly ``num_files`` CSV files under its batch id.

    ``num_files`` tasks write a whole batch, so batches are bounded to
    ``max_files`` files, or else by their size.
    """
    folder = prepare(spark, "compact_output", folder)
    sink = EpochCsvSink(f"{folder}/batches", num_files=num_files)
    return run_into(sales_stream(spark, drop, max_files, WRITER_BATCH_BYTES), sink, folder, "append")


_RECORD_SCHEMA = StructType([StructField("Country_Code", StringType()), StructField("count", LongType())])


class RowRecorder:
    """A user function for ``foreach``: records each row it is handed, by batch.

    Each task writes the rows it receives as JSON lines to a file of its own
    under ``<root>/batch_id=<id>/``. A retried task writes a new file, so a
    row may be recorded more than once, never lost.
    """

    def __init__(self, root: str):
        self.root = root

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.path = f"{self.root}/batch_id={epoch_id}/part-{partition_id:05d}-{uuid.uuid4().hex}.json"
        self.stream = None
        return True

    def process(self, row) -> None:
        import json

        from pyarrow import fs as pafs

        if self.stream is None:
            filesystem, inner = pafs.FileSystem.from_uri(_arrow_uri(self.path))
            filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
            self.stream = filesystem.open_output_stream(inner)
        self.stream.write((json.dumps(row.asDict()) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self.stream is not None:
            self.stream.close()


def _arrow_uri(path: str) -> str:
    if "://" in path:
        return path
    if path.startswith("file:"):
        return "file://" + path[len("file:"):]
    return "file://" + local_path(path)


def foreach_country_counts(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None) -> DataFrame:
    """Hand every row of the running count per code to a recorder on the executors.

    Returns the rows recorded for the last batch, without repeats.
    """
    folder = prepare(spark, "foreach_country_counts", folder)
    counts = count_by(sales_stream(spark, drop, max_files), ["Country_Code"], "count")
    root = qualified(spark, f"{folder}/recorded")
    run_once(counts, ForeachRowSink(RowRecorder(root)), mode="complete", checkpoint=f"{folder}/checkpoint")
    batches = [int(n.split("=", 1)[1]) for n in list_subfolders(spark, root) if n.startswith("batch_id=")]
    if not batches:
        return spark.createDataFrame([], _RECORD_SCHEMA)
    return spark.read.schema(_RECORD_SCHEMA).json(f"{root}/batch_id={max(batches)}").distinct()


def clean_sales(sales: DataFrame) -> dict[str, DataFrame]:
    """``store``: sales with a real day and tidy codes, and their month. ``rejects``: all other rows, unchanged."""
    day = F.coalesce(*[F.when(F.col("Date").rlike(digits), parse_day("Date", form)) for digits, form in (("^[0-9]{8}$", "yyyyMMdd"), ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"))])
    dated = sales.withColumn("sale_day", day.cast("date"))
    store = dated.where("sale_day is not null").select(
        "sale_day",
        F.regexp_replace(F.trim("Article_ID"), "^0+(?=(?s:.))", "").alias("article_id"),
        F.upper(F.trim("Country_Code")).alias("country_code"),
        F.col("Sold_Units").alias("sold_units"),
        F.date_format("sale_day", "yyyy-MM").alias("sale_month"),
    )
    return {"store": store, "rejects": dated.where("sale_day is null").drop("sale_day")}


def unit_sales_clean_store(spark: SparkSession, drop: str, folder: str | None = None, *, max_files: int | None = None) -> DataFrame:
    """Load the sales files into a store with one folder per sale month, and return the whole store.

    Rows without a real day go to ``rejects`` beside it. Calling it again with the
    same ``folder`` loads what has landed since; a batch that was stopped half-way
    is written anew, so no row is lost or doubled.
    """
    folder = prepare(spark, "unit_sales_clean_store", folder)
    sink = SplitSink(f"{folder}/outputs", clean_sales, folders={"store": "sale_month"})
    run_once(sales_stream(spark, drop, max_files), sink, checkpoint=f"{folder}/checkpoint")
    return sink.read(spark, "store").drop("sale_month")


def monthly_best_sellers(sales: DataFrame, places: int = 10) -> DataFrame:
    """The articles that sold most in each country and month, their share of its sales and their place a month before.

    Ties go to the smaller article id. Places are taken among all articles, but only
    ``places`` rows of a country and month are ever brought together: the earlier
    place of an article is one more than the number of articles that sold more.
    """
    group = ["country_code", "month"]
    kept = clean_sales(sales)["store"].where("article_id != '' and country_code != ''").withColumn("month", F.trunc("sale_day", "month"))
    work_root(sales.sparkSession)
    # Read several times below.
    totals = kept.groupBy(*group, "article_id").agg(F.coalesce(F.sum("sold_units"), F.lit(0)).alias("units")).checkpoint()
    order = F.struct((-F.col("units")).alias("fewer"), F.col("article_id"))

    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("units"), "article_id"))
    best = totals.withColumn("place", place).where(F.col("place") <= places)
    sums = totals.groupBy(*group).agg(F.sum("units").alias("_all"))

    asked = best.select("country_code", F.add_months("month", -1).alias("month"), "article_id")
    marks = totals.join(asked, [*group, "article_id"]).groupBy(*group).agg(F.sort_array(F.collect_list(order)).alias("_marks"))
    # An article stands before every mark but the first _passed ones.
    passed = F.size(F.filter("_marks", lambda mark: mark <= order)).alias("_passed")
    counts = totals.join(marks, group).groupBy(*group, passed).agg(F.count("*").alias("_rows"))
    earlier = marks.select(*group, F.posexplode("_marks").alias("_at", "_mark")).join(counts, group)
    before = earlier.groupBy("country_code", F.add_months("month", 1).alias("month"), F.col("_mark.article_id").alias("article_id")).agg(
        (F.coalesce(F.sum(F.when(F.col("_passed") <= F.col("_at"), F.col("_rows"))), F.lit(0)) + 1).cast("int").alias("previous_place")
    )
    share = F.when(F.col("_all") != 0, F.col("units") / F.col("_all"))
    return best.join(sums, group).join(before, [*group, "article_id"], "left").select(*group, "place", "article_id", "units", share.alias("share"), "previous_place")
