from pyspark.sql import functions as F

from landfall.operators.aggregates import avg_by
from landfall.plans.car_ads import body_avg_price_last_seen
from landfall.schemas import CAR_ADS, STOCK_PRICES
from landfall.sources.files import csv_stream_scan
from landfall.streaming.metrics import attach_progress_log, progress_table
from landfall.streaming.runner import run_once, start_stream
from landfall.streaming.sinks import EpochFolderSink
from tests.conftest import write_drop

# Made-up car ads: repeated body types, a NULL price, a zero price and a NaN price.
ADS = [
    ("A", 100.0, "sedan"), ("B", None, "sedan"), ("C", 0.0, "van"), ("D", 300.0, "van"),
    ("E", "NaN", "other"), ("F", 50.0, None),
]


def _ads_drop(tmp_path):
    drop = str(tmp_path / "ads")
    for i, (car, price, body) in enumerate(ADS):
        write_drop(drop, f"a{i}.csv", CAR_ADS.fieldNames(), [(car, price, body, 1.0, "1.6", "Gas", "yes", 2015, "M", "full")], 1000 + i)
    return drop


def test_triggers_give_same_means(spark, tmp_path):
    drop = _ads_drop(tmp_path)
    results = []
    for i, trigger in enumerate(["available_now", "default", "1 second"]):
        got = body_avg_price_last_seen(spark, drop, str(tmp_path / f"run{i}"), trigger=trigger, max_files=2)
        results.append([(r.pos, r.body, None if r.avg_price is None else round(r.avg_price, 6) if r.avg_price == r.avg_price else "NaN")
                        for r in got.orderBy("pos").collect()])
        assert all(r.max_timestamp is not None for r in got.collect())
    assert results[0] == results[1] == results[2]
    assert results[0] == [(1, None, 50.0), (2, "sedan", 100.0), (3, "van", 150.0), (4, "other", "NaN")]


def test_progress_covers_every_batch(spark, tmp_path):
    drop = str(tmp_path / "prices")
    for i in range(4):
        write_drop(drop, f"p{i}.csv", STOCK_PRICES.fieldNames(),
                   [("2020-01-0%d 00:00:00" % (i + 1), 1, 2, 0.5, 1.5, 1.5, 10, f"T{i % 2}")] * (i + 1), 1000 + i)
    means = avg_by(csv_stream_scan(spark, drop, STOCK_PRICES, max_files=1), "Name", "Close")
    log = attach_progress_log(spark)
    try:
        query = run_once(means, EpochFolderSink(str(tmp_path / "out")), mode="complete", checkpoint=str(tmp_path / "cp"))
        rows = progress_table(spark, query, log).where("num_input_rows > 0").orderBy("batch_id").collect()
    finally:
        spark.streams.removeListener(log)
    assert [r.batch_id for r in rows] == [0, 1, 2, 3]
    assert sum(r.num_input_rows for r in rows) == 10
    assert rows[-1].state_rows == 2


def test_named_query_resumes_with_same_id(spark, tmp_path):
    drop = _ads_drop(tmp_path)
    stream = csv_stream_scan(spark, drop, CAR_ADS)
    sink = EpochFolderSink(str(tmp_path / "out"))
    counts = stream.groupBy("body").count()
    first = run_once(counts, sink, mode="complete", checkpoint=str(tmp_path / "cp"), name="body_counts")
    write_drop(drop, "late.csv", CAR_ADS.fieldNames(), [("G", 1.0, "van", 1.0, "1.6", "Gas", "yes", 2015, "M", "full")], 2000)
    second = run_once(csv_stream_scan(spark, drop, CAR_ADS).groupBy("body").count(), sink, mode="complete",
                      checkpoint=str(tmp_path / "cp"), name="body_counts")
    assert first.id == second.id and first.runId != second.runId and second.name == "body_counts"
    got = {r.body: r["count"] for r in sink.read(spark).collect()}
    assert got == {"sedan": 2, "van": 3, "other": 1, None: 1}


def test_start_stream_rejects_unknown_mode(spark, tmp_path):
    import pytest

    stream = csv_stream_scan(spark, _ads_drop(tmp_path), CAR_ADS)
    with pytest.raises(ValueError):
        start_stream(stream, EpochFolderSink(str(tmp_path / "o")), mode="upsert")


def test_state_partitions_are_the_sessions_and_restored(spark):
    from landfall.session import state_partitions

    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "200")
    try:
        with state_partitions(spark) as n:
            assert n == 200
            assert spark.conf.get(key) == str(n)
        assert spark.conf.get(key) == "200"
        with state_partitions(spark, 3) as n:
            assert n == 3
    finally:
        spark.conf.set(key, before)


def test_command_line_runs_a_job(spark, data_dir, capsys):
    from landfall.__main__ import main

    main(["tables.ticker_close_stats", f"{data_dir}/sf0.001", "--show", "2"])
    out = capsys.readouterr().out
    assert "avg_close" in out and out.strip().endswith("rows")
