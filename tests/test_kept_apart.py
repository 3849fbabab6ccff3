"""Empty strings and NULLs stay apart, and results don't hang on cluster settings."""

import json
import os

import pytest

from landfall.functions.scalar import parse_event_time
from landfall.plans.unit_sales import compact_output, country_count_changelog, country_count_snapshot, country_weekly_units
from landfall.session import state_partitions
from landfall.streaming.sinks import EMPTY_NAME, RoutedCsvSink
from tests.conftest import write_drop

SALES = ["Date", "Article_ID", "Country_Code", "Sold_Units"]


@pytest.fixture
def sales_drop(tmp_path):
    folder = str(tmp_path / "sales")
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as f:
        f.write(",".join(SALES) + '\n20190101,1,"",1\n20190101,1,"",2\n20190102,"",FR,3\n20190103,3,,4\n')
    return folder


def test_counts_keep_empty_and_null_keys_apart(spark, sales_drop, tmp_path):
    for k, job in enumerate((country_count_snapshot, country_count_changelog)):
        got = sorted(((r.Country_Code, r["count"]) for r in job(spark, sales_drop, str(tmp_path / f"r{k}")).collect()), key=str)
        assert got == sorted([("", 2), ("FR", 1), (None, 1)], key=str)


def test_cells_keep_empty_and_null_apart(spark, sales_drop, tmp_path):
    rows = compact_output(spark, sales_drop, str(tmp_path / "r")).collect()
    assert sorted(((r.Article_ID, r.Country_Code) for r in rows), key=str) == sorted([("1", ""), ("1", ""), ("", "FR"), ("3", None)], key=str)


def test_routed_folders_give_every_key_back(spark, tmp_path):
    keys = ["", None, "a", EMPTY_NAME, EMPTY_NAME * 2]
    rows = spark.createDataFrame([(k, "") for k in keys], "k string, v string")
    sink = RoutedCsvSink("k", ["v"], str(tmp_path / "routed"))
    sink.schema = rows.select("v", "k").schema
    sink.write_batch(rows, 0)
    assert {(r.k, r.v) for r in sink.read(spark).collect()} == {(k, "") for k in keys}


def test_results_do_not_need_success_files(spark, sales_drop, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(key, "false")
    try:
        assert country_weekly_units(spark, sales_drop, str(tmp_path / "r")).count() > 0
    finally:
        conf.unset(key)


def test_fields_of_a_time_have_one_or_two_digits(spark):
    rows = [("1/5/2023", "13:08"), ("01/05/2023", "9:5"), ("001/5/2023", "13:08"), ("1/5/2023", "0013:08"), ("13/45/2023", "1:1")]
    got = spark.createDataFrame(rows, "d string, t string").select(parse_event_time("d", "t").alias("x")).collect()
    assert [r.x is not None for r in got] == [True, True, False, False, False]


@pytest.fixture
def year_files(tmp_path):
    """A file per ticker and year, as they land; each holds its whole year."""
    header = ["Date", "Open", "High", "Low", "Close", "Adjusted_Close", "Volume", "Name"]
    folder, at = str(tmp_path / "prices"), 1_600_000_000
    for year in (2018, 2019):
        for ticker in "ABCDEF":
            rows = [[f"{year}-{month:02d}-03T00:00:00.000Z", 1, month, 1, 1, 1, 1, ticker] for month in range(1, 13)]
            write_drop(folder, f"{year}-{ticker}.csv", header, rows, at)
            at += 1
    return folder


def test_state_partitions_are_kept_in_the_checkpoint(spark, sales_drop, tmp_path):
    with state_partitions(spark, 64):
        country_weekly_units(spark, sales_drop, str(tmp_path / "r"))
    with open(tmp_path / "r" / "checkpoint" / "offsets" / "0") as f:
        settings = json.loads(f.read().split("\n")[1])["conf"]
    assert settings["spark.sql.shuffle.partitions"] == "64"
