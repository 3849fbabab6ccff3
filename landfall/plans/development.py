"""Jobs joining GDP and population to life expectancy per country and year.

GDP usually comes as a static table read from a glob of files; life expectancy
streams in. Keys match only when equal as stored: case, spaces and ``2005.0``
against ``2005`` all count, and a NULL key never matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from landfall.functions.udfs import scalar_udf
from landfall.operators.aggregates import count_and_avg
from landfall.operators.joins import (
    join_checked,
    join_static_composite,
    join_static_condition,
    join_static_left_outer,
    join_static_single_key,
    join_stream_stream,
    join_three_way,
)
from landfall.operators.revisions import latest
from landfall.plans.common import append_to_files, complete_result, emitted_rows, held, prepare
from landfall.schemas import GDP_POPULATION, LIFE_EXPECTANCY
from landfall.session import rocksdb_state
from landfall.sources.files import csv_static_scan, csv_stream_scan, header_checked_scan, raw_stream_scan, split_by_header
from landfall.streaming.runner import run_once
from landfall.streaming.sinks import BatchSink, EpochFolderSink, SplitSink

KEYS = ["Country", "Year"]

# Development statuses a life-expectancy file may hold, trimmed and lower-cased.
STATUSES = ("developed", "developing")


def gdp_table(spark: SparkSession, glob: str) -> DataFrame:
    """The GDP files matching ``glob`` as one bounded table."""
    return csv_static_scan(spark, glob, GDP_POPULATION)


def life_stream(spark: SparkSession, drop: str, max_files: int | None = None, file_column: str | None = None) -> DataFrame:
    """The life-expectancy drop folder as a stream."""
    return csv_stream_scan(spark, drop, LIFE_EXPECTANCY, max_files=max_files, file_column=file_column)


def gdp_stream(spark: SparkSession, drop: str, max_files: int | None = None, file_column: str | None = None) -> DataFrame:
    """The GDP drop folder as a stream."""
    return csv_stream_scan(spark, drop, GDP_POPULATION, max_files=max_files, file_column=file_column)


def status_year_life(life: DataFrame) -> DataFrame:
    """Rows and mean life expectancy per (Status, Year)."""
    return count_and_avg(life, ["Status", "Year"], "LifeExpectancy", "rows", "avg_life")


def gdp_life_country_join(spark: SparkSession, gdp_glob: str, life_drop: str, folder: str | None = None) -> DataFrame:
    """Static GDP joined to the life stream on Country alone, keeping both years."""
    folder = prepare(spark, "gdp_life_country_join", folder)
    with held(gdp_table(spark, gdp_glob)) as gdp:
        joined = join_static_single_key(gdp, life_stream(spark, life_drop), "Country", "gdp_", "life_")
        return append_to_files(joined, folder)


def gdp_life_country_year_join(
    spark: SparkSession, gdp_glob: str, life_drop: str, folder: str | None = None, *, mode: str = "append",
) -> DataFrame:
    """Life stream enriched with static GDP on (Country, Year); append or update mode."""
    folder = prepare(spark, "gdp_life_country_year_join", folder)
    with held(gdp_table(spark, gdp_glob).select(*KEYS, "GDP")) as gdp:
        joined = join_static_composite(
            gdp, life_stream(spark, life_drop).select(*KEYS, "LifeExpectancy"), KEYS,
        ).select(*KEYS, "GDP", "LifeExpectancy")
        if mode == "append":
            return append_to_files(joined, folder)
        return emitted_rows(joined, folder, mode).drop("batch_id")


def gdp_life_condition_join(spark: SparkSession, gdp_glob: str, life_drop: str, folder: str | None = None) -> DataFrame:
    """Static GDP joined to the life stream by explicit equalities; each column
    taken from a chosen side."""
    folder = prepare(spark, "gdp_life_condition_join", folder)
    with held(gdp_table(spark, gdp_glob).select(*KEYS, "GDP")) as gdp:
        joined = join_static_condition(
            gdp, life_stream(spark, life_drop).select(*KEYS, "LifeExpectancy"),
            pairs=[("Country", "Country"), ("Year", "Year")],
            cols=[("static", "Country", None), ("stream", "Year", None), ("static", "GDP", None),
                  ("stream", "LifeExpectancy", None)],
        )
        return append_to_files(joined, folder)


def gdp_life_status_three_way_join(spark: SparkSession, gdp_glob: str, life_drop: str, folder: str | None = None) -> DataFrame:
    """Static GDP joined to the stream's values, then to the same stream's status.

    The second join is between two streams, so life rows are held in state and
    partners from later batches still match; each pair is emitted once.
    """
    folder = prepare(spark, "gdp_life_status_three_way_join", folder)
    life = life_stream(spark, life_drop)
    with held(gdp_table(spark, gdp_glob).select(*KEYS, "GDP")) as gdp, rocksdb_state(spark):
        joined = join_three_way(
            gdp, life.select(*KEYS, "LifeExpectancy"), life.select(*KEYS, "Status"), KEYS,
        ).select(*KEYS, "GDP", "LifeExpectancy", "Status")
        return append_to_files(joined, folder)


def life_gdp_left_join(spark: SparkSession, gdp_glob: str, life_drop: str, folder: str | None = None) -> DataFrame:
    """Every life row, with GDP where the static table has its (Country, Year)."""
    folder = prepare(spark, "life_gdp_left_join", folder)
    with held(gdp_table(spark, gdp_glob).select(*KEYS, "GDP")) as gdp:
        joined = join_static_left_outer(
            life_stream(spark, life_drop).select(*KEYS, "LifeExpectancy"), gdp, KEYS,
        ).select(*KEYS, "GDP", "LifeExpectancy")
        return append_to_files(joined, folder)


def life_gdp_coverage_by_year(spark: SparkSession, gdp_glob: str, life_drop: str, folder: str | None = None) -> DataFrame:
    """Per life Year: join rows that found a GDP partner, and life rows that found none."""
    folder = prepare(spark, "life_gdp_coverage_by_year", folder)
    with held(gdp_table(spark, gdp_glob).select(*KEYS, F.lit(True).alias("_hit"))) as hits:
        joined = join_static_left_outer(life_stream(spark, life_drop).select(*KEYS), hits, KEYS)
        coverage = joined.groupBy("Year").agg(
            F.count("_hit").alias("matched"),
            F.count(F.when(F.col("_hit").isNull(), F.lit(1))).alias("unmatched"),
        )
        return complete_result(coverage, folder)


def gdp_life_stream_join(
    spark: SparkSession, gdp_drop: str, life_drop: str, folder: str | None = None, *, max_files: int | None = None,
) -> DataFrame:
    """GDP stream joined to life stream on (Country, Year); each pair emitted once
    both rows have arrived, whichever batch brought them."""
    folder = prepare(spark, "gdp_life_stream_join", folder)
    joined = join_stream_stream(
        gdp_stream(spark, gdp_drop, max_files).select(*KEYS, "GDP"),
        life_stream(spark, life_drop, max_files).select(*KEYS, "LifeExpectancy"), KEYS,
    ).select(*KEYS, "GDP", "LifeExpectancy")
    with rocksdb_state(spark):
        return append_to_files(joined, folder)


def life_stream_static_feed(spark: SparkSession, gdp_glob: str, life_drop: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load GDP as a bounded table from a glob, and stream life rows unchanged.

    The table is read when the job starts and its row count is written to
    ``static_rows`` in the run folder. Returns the streamed life rows and the
    static table.
    """
    folder = prepare(spark, "life_stream_static_feed", folder)
    static = gdp_table(spark, gdp_glob)
    static.agg(F.count("*").alias("rows")).write.mode("overwrite").json(f"{folder}/static_rows")
    return append_to_files(life_stream(spark, life_drop), folder), static


def bad_status(status: str = "Status"):
    """True for a non-NULL status that is not a development status."""
    cleaned = F.lower(F.trim(F.col(status)))
    return F.col(status).isNotNull() & ~cleaned.isin(*STATUSES)


def split_checked_files(batch: DataFrame, file_col: str = "source_file") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split rows into accepted and quarantined by whole file.

    A file is rejected when any row holds a status that is no development
    status: such files are GDP files bound by position. Returns accepted rows,
    quarantined rows and the rejected file names.
    """
    rejected = batch.where(bad_status()).select(file_col).distinct()
    accepted = join_checked(batch, rejected, file_col, "left_anti")
    quarantined = join_checked(batch, rejected, file_col, "left_semi")
    return accepted, quarantined, rejected


def life_expectancy_checked_ingest(
    spark: SparkSession, life_drop: str, folder: str | None = None, *, max_files: int | None = None,
) -> DataFrame:
    """Ingest life files, quarantining whole files that hold GDP data.

    Every batch writes its accepted rows, its quarantined rows and the names of
    its rejected files under the batch id; nothing is dropped silently.
    """
    folder = prepare(spark, "life_expectancy_checked_ingest", folder)
    stream = life_stream(spark, life_drop, max_files, file_column="source_file")
    accepted_sink = EpochFolderSink(f"{folder}/accepted", schema=stream.schema)
    quarantine_sink = EpochFolderSink(f"{folder}/quarantine", schema=stream.schema)
    rejected_sink = EpochFolderSink(f"{folder}/rejected_files", schema=stream.select("source_file").schema)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted, quarantined, rejected = split_checked_files(batch)
            accepted_sink.write_batch(accepted, batch_id)
            quarantine_sink.write_batch(quarantined, batch_id)
            rejected_sink.write_batch(rejected, batch_id)
        finally:
            batch.unpersist()

    run_once(stream, BatchSink(ingest), mode="append", checkpoint=f"{folder}/checkpoint")
    return accepted_sink.read_all(spark).drop("batch_id")


def checked_ingest_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The quarantined rows and rejected file names of a checked-ingest run."""
    quarantine = EpochFolderSink(f"{folder}/quarantine")
    rejected = EpochFolderSink(f"{folder}/rejected_files")
    return {
        "quarantine": spark.read.parquet(quarantine.path),
        "rejected_files": spark.read.parquet(rejected.path),
    }


def header_checked_life(
    spark: SparkSession, folder_of_files: str, folder: str | None = None, *, check: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Life files read by the declared schema, refusing files whose header differs.

    The refused files are listed with their headers under ``refused`` in the run folder.
    """
    folder = prepare(spark, "header_checked_life", folder)
    accepted, refused = header_checked_scan(spark, folder_of_files, LIFE_EXPECTANCY, check=check)
    refused.write.mode("overwrite").json(f"{folder}/refused")
    return accepted, spark.read.schema(refused.schema).json(f"{folder}/refused")


def header_checked_stream(
    spark: SparkSession, life_drop: str, folder: str | None = None, *, max_files: int | None = None,
) -> DataFrame:
    """Stream life files, refusing each file whose header is not the declared one.

    Each batch writes the typed rows of its accepted files and the names of its
    refused files under the batch id. Returns the accepted rows.
    """
    folder = prepare(spark, "header_checked_stream", folder)
    raw = raw_stream_scan(spark, life_drop, len(LIFE_EXPECTANCY.fields) + 1, max_files=max_files)
    accepted_sink = EpochFolderSink(f"{folder}/accepted", schema=LIFE_EXPECTANCY)
    refused_sink = EpochFolderSink(f"{folder}/refused_files", schema=raw.select(F.col("_file").alias("file_name")).schema)

    def check(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            typed, refused = split_by_header(batch, LIFE_EXPECTANCY)
            accepted_sink.write_batch(typed.drop("_file"), batch_id)
            refused_sink.write_batch(refused, batch_id)
        finally:
            batch.unpersist()

    run_once(raw, BatchSink(check), mode="append", checkpoint=f"{folder}/checkpoint")
    return accepted_sink.read_all(spark).drop("batch_id")


def _trimmed(text: str) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def keyed_rows(rows: DataFrame, *values: Column) -> dict[str, DataFrame]:
    """``kept``: rows with a country and a year, and the ``values`` asked for. ``rejects``: all others, unchanged."""
    year = F.nullif(F.regexp_extract(_trimmed("Year"), r"^([0-9]{4})(\.0)?$", 1), F.lit("")).cast("int")
    tidy = rows.withColumn("_year", year)
    whole = F.coalesce(F.length("_country") > 0, F.lit(False)) & F.col("_year").isNotNull()
    return {"kept": tidy.where(whole).select(F.col("_country").alias("country"), F.col("_year").alias("year"), "file", *values), "rejects": tidy.where(~whole).drop("_country", "_year")}


def gdp_rows(batch: DataFrame) -> dict[str, DataFrame]:
    """GDP and population by country and year, and rejected rows."""
    return keyed_rows(batch, F.col("GDP").alias("gdp"), F.col("Population").alias("population"))


def life_rows(batch: DataFrame) -> dict[str, DataFrame]:
    """Life expectancy and status by country and year, rejected rows, and the rows and names of files set aside."""
    accepted, aside, files = split_checked_files(batch, "file")
    return keyed_rows(accepted, F.col("LifeExpectancy").alias("life_expectancy"), F.lower(_trimmed("Status")).alias("status")) | {"aside": aside.drop("_country"), "aside_files": files}


def country_year_panel(
    spark: SparkSession, gdp_drop: str, life_drop: str, clean_country: Callable[[str], str], folder: str | None = None, *, max_files: int | None = None,
) -> DataFrame:
    """One row per country and year with the latest values of both feeds.

    ``clean_country`` makes the name that a country goes by from a name as sent. A
    value comes from the last file that has one. A life-expectancy file that holds
    GDP data is set aside whole. ``<folder>/gdp`` and ``<folder>/life`` hold the
    tables ``rejects`` (rows without a country or year), and the latter ``aside`` and
    ``aside_files``.
    """
    folder = prepare(spark, "country_year_panel", folder)

    def clean(name: str | None) -> str | None:
        return None if name is None else clean_country(name)

    def landed(stream: DataFrame, name: str, split: Callable[[DataFrame], dict[str, DataFrame]]) -> DataFrame:
        sink = SplitSink(f"{folder}/{name}", split)
        run_once(scalar_udf(stream, clean, StringType(), "Country", "_country"), sink, checkpoint=f"{folder}/{name}-checkpoint")
        return sink.read(spark, "kept")

    gdp = landed(gdp_stream(spark, gdp_drop, max_files, "file"), "gdp", gdp_rows)
    life = landed(life_stream(spark, life_drop, max_files, "file"), "life", life_rows)
    # Both feeds under one key need no join: a column is NULL in the other feed's rows, which latest() leaves out.
    both = gdp.unionByName(life, allowMissingColumns=True)
    return both.groupBy("country", "year").agg(*[latest(c, "file").alias(c) for c in ("gdp", "population", "life_expectancy", "status")])


def latest_measure(rows: DataFrame, measure: str) -> DataFrame:
    """The last known ``measure`` of each country and year that is a finite number above 0."""
    real = (F.col(measure) > 0) & (F.col(measure) < F.lit(float("inf")))
    return rows.where(real).dropna(subset=KEYS).groupBy(*KEYS).agg(latest(measure, "source_file").alias(measure))


def life_expectancy_gap(gdp: DataFrame, life: DataFrame) -> DataFrame:
    """How much longer or shorter people live than their country's GDP suggests.

    Each year has a line of its own, fitted by least squares to life expectancy over
    the logarithm of GDP. A year of fewer than three countries, or of one GDP
    value, has none, and its gaps are NULL. Files that hold GDP data in place of
    life expectancy are left out whole.
    """
    accepted, _, _ = split_checked_files(life)
    both = latest_measure(gdp, "GDP").join(latest_measure(accepted, "LifeExpectancy"), KEYS)
    wealth = F.ln("GDP")
    lines = both.groupBy("Year").agg(
        F.when((F.count("*") >= 3) & (F.min("GDP") < F.max("GDP")), F.regr_slope("LifeExpectancy", wealth)).alias("_slope"),
        F.avg(wealth).alias("_wealth"),
        F.avg("LifeExpectancy").alias("_life"),
    )
    expected = F.col("_life") + F.col("_slope") * (wealth - F.col("_wealth"))
    fitted = both.join(lines, "Year").withColumn("expected", expected)
    return fitted.select(*KEYS, "GDP", "LifeExpectancy", "expected", (F.col("LifeExpectancy") - F.col("expected")).alias("gap"))
