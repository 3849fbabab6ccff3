import glob
import math
import os
import random
from landfall.plans.development import life_expectancy_checked_ingest
from landfall.plans.unit_sales import (
    country_count_changelog,
    country_count_snapshot,
    country_routed_export,
    foreach_country_counts,
    unit_sales_json_export,
)
from landfall.schemas import LIFE_EXPECTANCY, UNIT_SALES
from landfall.streaming.sinks import EpochCsvSink, RoutedCsvSink
from tests.conftest import write_drop

HEADER = UNIT_SALES.fieldNames()

# Made-up sales rows with odd codes, a NULL code and a repeated row.
SALES = [
    ("20190101", "1", "AT", 1), ("20190101", "1", "AT", 1), ("20190102", "2", "FR", 2),
    ("20190102", "2", "fr", 3), ("20190103", "3", " AT", 4), ("20190103", "3", None, 5),
    ("20190104", "4", "FI", 6), ("20190104", "4", "SE", None), ("20190105", "5", "AI", 7),
]


def _land(drop, rows, start, per_file=2):
    for i in range(0, len(rows), per_file):
        write_drop(drop, f"f{start + i:04d}.csv", HEADER, rows[i:i + per_file], 1000 + start + i)


def test_json_export_survives_restart(spark, tmp_path):
    drop, run = str(tmp_path / "drop"), str(tmp_path / "run")
    _land(drop, SALES[:4], 0)
    first = unit_sales_json_export(spark, drop, run, max_files=1)
    assert first.count() == 4
    _land(drop, SALES[4:], 4)
    again = unit_sales_json_export(spark, drop, run, max_files=1)
    got = sorted((tuple(r) for r in again.collect()), key=str)
    want = sorted(((d, c, u) for d, _, c, u in SALES), key=str)
    assert got == want
    lines = [line for path in glob.glob(f"{run}/json/*.json") for line in open(path)]
    assert not any('"countryCode":null' in line for line in lines)


def test_epoch_csv_replay_overwrites(spark, tmp_path):
    sink = EpochCsvSink(str(tmp_path / "log"), num_files=1)
    batch = spark.createDataFrame(SALES, UNIT_SALES).repartition(3)
    sink.schema = batch.schema
    sink.write_batch(batch, 0)
    sink.write_batch(batch, 0)
    files = [f for f in os.listdir(tmp_path / "log" / "0") if f.endswith(".csv")]
    assert len(files) == 1
    assert sink.read(spark).count() == len(SALES)


def test_routed_replay_adds_no_copy(spark, tmp_path):
    sink = RoutedCsvSink("Country_Code", ["Date", "Sold_Units"], str(tmp_path / "routed"))
    batch = spark.createDataFrame(SALES, UNIT_SALES)
    sink.schema = batch.select("Date", "Sold_Units", "Country_Code").schema
    sink.write_batch(batch, 3)
    sink.write_batch(batch, 3)
    got = sorted(((r.Date, r.Country_Code, r.Sold_Units) for r in sink.read(spark).collect()), key=str)
    assert got == sorted(((d, c, u) for d, _, c, u in SALES), key=str)
    folders = sorted(os.listdir(tmp_path / "routed"))
    assert "Country_Code=__HIVE_DEFAULT_PARTITION__" in folders and "Country_Code= AT" in folders


def test_routed_export_keeps_listed_codes(spark, tmp_path):
    drop = str(tmp_path / "drop")
    _land(drop, SALES, 0)
    got = sorted((tuple(r) for r in country_routed_export(spark, drop, str(tmp_path / "run"), max_files=2).collect()), key=str)
    want = sorted(((d, c, u) for d, _, c, u in SALES if c in ("AT", "AI", "FR", "SE")), key=str)
    assert got == want


def test_snapshot_and_changelog_match_final_counts(spark, tmp_path):
    drop = str(tmp_path / "drop")
    _land(drop, SALES, 0)
    want = {}
    for _, _, code, _ in SALES:
        want[code] = want.get(code, 0) + 1
    snap = {r.Country_Code: r["count"] for r in country_count_snapshot(spark, drop, str(tmp_path / "s"), max_files=1).collect()}
    assert snap == want
    run = str(tmp_path / "c")
    log = {r.Country_Code: r["count"] for r in country_count_changelog(spark, drop, run, max_files=1).collect()}
    assert log == want
    # Each batch folder names only the codes that batch changed, in one file.
    for folder in sorted(glob.glob(f"{run}/changes/*")):
        assert len(glob.glob(f"{folder}/part-*.csv")) == 1
    first = open(glob.glob(f"{run}/changes/0/part-*.csv")[0]).read().splitlines()
    assert sorted(first) == ["AT,2"]


def test_foreach_records_last_complete_result(spark, tmp_path):
    drop = str(tmp_path / "drop")
    _land(drop, SALES, 0)
    got = {r.Country_Code: r["count"] for r in foreach_country_counts(spark, drop, str(tmp_path / "run"), max_files=2).collect()}
    want = {}
    for _, _, code, _ in SALES:
        want[code] = want.get(code, 0) + 1
    assert got == want


def test_checked_ingest_quarantines_whole_files(spark, tmp_path):
    drop = str(tmp_path / "life")
    header = LIFE_EXPECTANCY.fieldNames()
    # Made-up rows; the second file is a GDP file bound by position.
    write_drop(drop, "a.csv", header, [("A", "2000", " developed", 80.0), ("B", "2000", None, 70.0)], 1000)
    write_drop(drop, "b.csv", header, [("A", "2001", "Developing", 81.0), ("C", "2001", "1234.5", 9.0)], 1001)
    write_drop(drop, "c.csv", header, [("D", "2002", "DEVELOPING", 60.0)], 1002)
    run = str(tmp_path / "run")
    accepted = sorted((tuple(r) for r in life_expectancy_checked_ingest(spark, drop, run, max_files=1).collect()), key=str)
    assert accepted == sorted([
        ("A", "2000", " developed", 80.0, "a.csv"), ("B", "2000", None, 70.0, "a.csv"),
        ("D", "2002", "DEVELOPING", 60.0, "c.csv"),
    ], key=str)
    quarantined = spark.read.parquet(f"{run}/quarantine")
    assert quarantined.count() == 2
    assert [r.source_file for r in spark.read.parquet(f"{run}/rejected_files").collect()] == ["b.csv"]


def test_empty_drop_folder_gives_empty_results(spark, tmp_path):
    drop = tmp_path / "empty"
    drop.mkdir()
    assert unit_sales_json_export(spark, str(drop), str(tmp_path / "j")).count() == 0
    assert country_count_snapshot(spark, str(drop), str(tmp_path / "s")).count() == 0
    assert country_count_changelog(spark, str(drop), str(tmp_path / "c")).count() == 0
    assert country_routed_export(spark, str(drop), str(tmp_path / "r")).count() == 0
    assert foreach_country_counts(spark, str(drop), str(tmp_path / "f")).count() == 0


def test_routed_hot_value_spread_over_writers(spark, tmp_path):
    sink = RoutedCsvSink("Country_Code", ["Date", "Sold_Units"], str(tmp_path / "routed"), split_hot_values=True)
    # A third of the rows carry one code.
    rows = [("20190101", str(i), "AT" if i % 3 == 0 else f"C{i % 7}", i) for i in range(3000)]
    batch = spark.createDataFrame(rows, UNIT_SALES).repartition(8)
    sink.schema = batch.select("Date", "Sold_Units", "Country_Code").schema
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2k")
    try:
        sink.write_batch(batch, 0)
    finally:
        spark.conf.set(key, before)
    files = glob.glob(str(tmp_path / "routed" / "Country_Code=AT" / "batch_id=0" / "*.csv"))
    assert len(files) > 1
    got = sorted(((r.Date, r.Country_Code, r.Sold_Units) for r in sink.read(spark).collect()), key=str)
    assert got == sorted(((d, c, u) for d, _, c, u in rows), key=str)


def test_unfinished_batch_folder_is_not_read(spark, tmp_path):
    from landfall.streaming.sinks import EpochFolderSink

    sink = EpochFolderSink(str(tmp_path / "result"))
    batch = spark.createDataFrame(SALES, UNIT_SALES)
    sink.schema = batch.schema
    sink.write_batch(batch, 0)
    # A later batch folder without its success marker, as after a crash mid-write.
    os.makedirs(tmp_path / "result" / "batch_id=1")
    assert sink.latest_batch(spark) == 0
    assert sink.read(spark).count() == len(SALES)


def test_compact_output_writes_exactly_n_files_per_batch(spark, tmp_path):
    from landfall.plans.unit_sales import compact_output

    drop, run = str(tmp_path / "drop"), str(tmp_path / "run")
    rows = [("2019010%d" % (i % 9 + 1), str(i), "AT", i) for i in range(60)]
    for i in range(0, 60, 20):
        write_drop(drop, f"f{i:03d}.csv", HEADER, rows[i:i + 20], 1000 + i)
    got = compact_output(spark, drop, run, num_files=3, max_files=1)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    for batch in sorted(os.listdir(os.path.join(run, "batches"))):
        files = [f for f in os.listdir(os.path.join(run, "batches", batch)) if f.endswith(".csv")]
        assert len(files) == 3, batch


def test_superseded_results_are_removed(spark, tmp_path):
    from landfall.streaming.sinks import EpochFolderSink

    rows = spark.range(3)
    (tmp_path / "r/batch_id=0").mkdir(parents=True)  # left by an earlier run, so it stays
    sink = EpochFolderSink(str(tmp_path / "r"), schema=rows.schema, latest_only=True)
    for epoch in (1, 2, 2, 3, 4):
        sink.write_batch(rows.limit(epoch), epoch)
    assert sorted(p.name for p in (tmp_path / "r").iterdir()) == ["batch_id=0", "batch_id=3", "batch_id=4"]
    assert sink.read(spark).count() == 3
