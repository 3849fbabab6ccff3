"""Jobs over folders of many small files: few batches, few listing tasks, little state to open."""

import os

import pytest

from landfall.plans import car_ads, supermarket, unit_sales
from landfall.schemas import CAR_ADS, SUPERMARKET_SALES_DECLARED, UNIT_SALES
from landfall.session import MOUNTED_CHECKPOINTS, quick_checkpoints, shared_listing
from landfall.sources.files import csv_options, csv_static_scan
from landfall.streaming.runner import run_once
from landfall.streaming.sinks import FileSink
from tests.conftest import write_drop


def drop_of(folder, schema, row, files):
    for i in range(files):
        write_drop(f"{folder}/drop", f"{i:04d}.csv", schema.fieldNames(), [row], 1_600_000_000 + i)
    return f"{folder}/drop"


def batches(folder):
    return len([n for n in os.listdir(f"{folder}/job/checkpoint/commits") if n.isdigit()])


def test_a_batch_is_listed_in_few_tasks(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    with shared_listing(spark):
        assert int(spark.conf.get(key)) == 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(key) == before


def test_checkpoints_in_mounted_folders_are_plain_renames(spark, tmp_path):
    key = "spark.sql.streaming.checkpointFileManagerClass"
    chosen = []

    class Watched(FileSink):
        def attach(self, writer, df):
            chosen.append(spark.conf.get(key, None))
            return super().attach(writer, df)

    drop = drop_of(tmp_path, CAR_ADS, ["Ford", 5.0, "van", 1.0, "2", "Gas", "yes", 2015, "T", "full"], 3)
    sink = Watched(f"{tmp_path}/job/output")
    run_once(car_ads.ads_stream(spark, drop), sink, checkpoint=f"{tmp_path}/job/checkpoint")
    assert chosen == [MOUNTED_CHECKPOINTS] and spark.conf.get(key, None) is None
    assert batches(tmp_path) == sink.read(spark).count() == 3


def test_a_session_keeps_the_checkpoint_manager_it_chose(spark, tmp_path):
    key = "spark.sql.streaming.checkpointFileManagerClass"
    spark.conf.set(key, "the.session.Manager")
    try:
        with quick_checkpoints(spark, str(tmp_path)):
            assert spark.conf.get(key) == "the.session.Manager"
        assert spark.conf.get(key) == "the.session.Manager"
    finally:
        spark.conf.unset(key)


@pytest.mark.parametrize("job", [unit_sales.compact_output, unit_sales.country_routed_export])
def test_size_bounds_the_batches_of_single_writers(spark, tmp_path, job):
    drop = drop_of(tmp_path, UNIT_SALES, ["20200101", "7", "AT", 3], 101)
    assert job(spark, drop, f"{tmp_path}/job").count() == 101
    assert batches(tmp_path) == 1


def test_sales_are_routed_in_one_batch(spark, tmp_path):
    row = ["1", "A", "Ulm", "Member", "x", "Food", 1.0, 1, 0.1, 2.0, "1/2/2019", "10:00", "Cash", 1.0, 1.0, 1.0, 9.0]
    drop = drop_of(tmp_path, SUPERMARKET_SALES_DECLARED, row, 201)
    assert supermarket.sales_routed_by_branch(spark, drop, f"{tmp_path}/job").count() == 201
    assert batches(tmp_path) == 1


@pytest.mark.parametrize("job", [car_ads.body_avg_price_last_seen, car_ads.make_ad_counts, car_ads.year_ad_counts_console])
def test_few_groups_have_few_state_partitions(spark, tmp_path, job):
    drop = drop_of(tmp_path, CAR_ADS, ["Ford", 5.0, "van", 1.0, "2", "Gas", "yes", 2015, "T", "full"], 2)
    assert job(spark, drop, f"{tmp_path}/job").count() == 1
    assert len([n for n in os.listdir(f"{tmp_path}/job/checkpoint/state/0") if n.isdigit()]) == 2


def test_a_small_file_takes_a_small_parser_buffer_and_long_lines_stay_whole(spark, tmp_path):
    size = int(csv_options()["inputBufferSize"])
    assert size <= 1 << 16
    # Texts made up for this test: with quotes, commas and spaces at the buffer's edge.
    rows = [["20200101", f"{'x' * (size - k)}\", , '{'y' * size}", " AT", k] for k in range(8, 24)]
    write_drop(f"{tmp_path}/drop", "0.csv", UNIT_SALES.fieldNames(), rows, 1_600_000_000)
    got = csv_static_scan(spark, f"{tmp_path}/drop", UNIT_SALES, options={"escape": '"'}).collect()
    assert sorted(map(list, got), key=lambda r: r[3]) == rows


def test_a_preview_opens_no_more_files_than_it_shows(spark, tmp_path):
    drop = f"{tmp_path}/drop"
    write_drop(drop, "0.csv", UNIT_SALES.fieldNames(), [["20200101", "7", None, k] for k in range(9)], 1_600_000_000)
    # Made up for this test: not the compressed file that its name promises, so reading it fails.
    with open(f"{drop}/1.csv.gz", "wb") as file:
        file.write(b"\x1f\x8bbroken")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        shown = unit_sales.console_preview(spark, drop, f"{tmp_path}/job", num_rows=2)
        assert [tuple(r) for r in shown.collect()] == [("20200101", "7", None, 0, 0), ("20200101", "7", None, 1, 0)]
    finally:
        spark.conf.set(key, before)


def test_a_batch_is_measured_in_one_shuffle(spark):
    batch = spark.createDataFrame([("a",), ("b",), ("a",)], "_file string")
    size = car_ads.batch_size(batch)
    assert str(size._jdf.queryExecution().sparkPlan()).count("Aggregate(") == 2
    assert [tuple(r) for r in size.collect()] == [(2, 3)]
    assert [tuple(r) for r in car_ads.batch_size(batch.limit(0)).collect()] == [(0, 0)]
