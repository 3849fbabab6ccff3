"""Operators used directly, on small made-up rows with odd values."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from landfall.operators.aggregates import avg_with_last_seen, sql_avg_by, sql_summary_stats, summary_stats
from landfall.operators.transforms import derive_column, filter_expr, project, rename, select_all, sql_select
from landfall.operators.windows import derived_time_window_avg, ingestion_time_watermark_avg

# Made-up car ads: a zero price, a NULL price, a NaN price and an old year.
ADS = [("A", 100.0, 2015), ("A", 0.0, 2015), ("A", 300.0, 2016), ("B", None, 2015),
       ("B", float("nan"), 2014), ("C", 50.0, 2010), (None, 20.0, 2015)]


def _ads(spark):
    return spark.createDataFrame(ADS, "car string, price double, year int")


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) < 1e-9


def test_sql_summary_stats_groups_by_alias(spark):
    priced = filter_expr(_ads(spark), "price != 0")
    stats = sql_summary_stats(spark, priced, "car", "price", where="year > 2013", view="ads_for_test", key_alias="make")
    assert stats.columns == ["make", "avg(price)", "min(price)", "max(price)"]
    got = {r.make: tuple(r)[1:] for r in stats.collect()}
    assert got.keys() == {"A", "B", None}
    assert all(_close(x, y) for x, y in zip(got["A"], (200.0, 100.0, 300.0)))
    # NaN counts as greater than every number: it is the maximum and poisons the mean.
    assert math.isnan(got["B"][0]) and math.isnan(got["B"][1]) and math.isnan(got["B"][2])
    assert got[None] == (20.0, 20.0, 20.0)


def test_sql_avg_by_and_summary_stats_agree(spark):
    df = _ads(spark)
    by_sql = {r.car: r["avg(price)"] for r in sql_avg_by(spark, df, "car", "price", view="ads_avg_for_test").collect()}
    by_df = {r.car: r.avg_price for r in summary_stats(df, ["car"], "price").collect()}
    assert by_sql.keys() == by_df.keys()
    assert all(_close(by_sql[k], by_df[k]) for k in by_sql)


def test_transforms_compose(spark):
    df = select_all(_ads(spark))
    out = rename(project(derive_column(df, "double_price", "price * 2"), ["car", "double_price"]), {"car": "make"})
    assert out.columns == ["make", "double_price"]
    rows = sql_select(spark, "SELECT make FROM renamed_for_test WHERE double_price > 150", renamed_for_test=out).collect()
    # NaN is greater than every number in Spark, so B's NaN price passes too.
    assert sorted(r.make for r in rows) == ["A", "A", "B"]


def test_last_seen_keeps_latest_time(spark):
    rows = [("x", 1.0, datetime(2020, 1, 1)), ("x", 3.0, datetime(2020, 1, 3)), ("y", None, datetime(2020, 1, 2))]
    df = spark.createDataFrame(rows, "k string, v double, t timestamp")
    got = {r.k: (r.avg_v, r.last) for r in avg_with_last_seen(df, ["k"], "v", "t", "avg_v", "last").collect()}
    assert got == {"x": (2.0, datetime(2020, 1, 3)), "y": (None, datetime(2020, 1, 2))}


def test_daily_window_on_parsed_time(spark):
    rows = [("1/5/2023", "23:59", "Toys", 10.0), ("1/5/2023", "0:00", "Toys", 20.0),
            ("1/6/2023", "0:00", "Toys", 30.0), ("13/45/2023", "10:00", "Toys", 99.0)]
    df = spark.createDataFrame(rows, "Date string, Time string, line string, price double")
    got = {r.window_start: r.avg_price for r in
           derived_time_window_avg(df, "Date", "Time", "1 day", ["line"], "price", "avg_price").collect()}
    assert got == {datetime(2023, 1, 5): 15.0, datetime(2023, 1, 6): 30.0}


def test_arrival_time_windows_cover_every_row(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "k string, v double")
    out = ingestion_time_watermark_avg(df, "1 minute", "1 minute", "30 seconds", ["k"], "v", "avg_v").collect()
    per_key = {}
    for r in out:
        per_key.setdefault(r.k, set()).add(r.avg_v)
        assert r.window_end - r.window_start == (datetime(2020, 1, 1, 0, 1) - datetime(2020, 1, 1))
    assert per_key == {"a": {2.0}, "b": {None}}
    assert len(out) == 4
