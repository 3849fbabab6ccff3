from landfall.operators.joins import (
    broadcast_if_small,
    join_static_left_outer,
    join_static_single_key,
    join_stream_stream,
)
from landfall.plans.common import append_to_files
from landfall.plans.development import gdp_life_status_three_way_join, gdp_life_stream_join
from landfall.schemas import GDP_POPULATION, LIFE_EXPECTANCY
from landfall.sources.files import csv_stream_scan
from tests.conftest import write_drop

GDP_HEADER = GDP_POPULATION.fieldNames()
LIFE_HEADER = LIFE_EXPECTANCY.fieldNames()

# Made-up country rows: a duplicate key, an unmatched key, NULL keys, a year
# written as 2005.0 and a country in capitals.
GDP = [
    ("Aland", "2005", 10.0, 1.0),
    ("Aland", "2005", 11.0, 1.0),
    ("Borva", "2006", 20.0, 2.0),
    (None, "2007", 30.0, 3.0),
    ("Corin", "2005", 40.0, 4.0),
]
LIFE = [
    ("Aland", "2005", "Developed", 80.0),
    ("Borva", "2006", "Developing", 60.0),
    ("Borva", "2006", "Developing", 61.0),
    (None, "2007", "Developing", 50.0),
    ("Corin", "2005.0", "Developed", 70.0),
    ("CORIN", "2005", "Developed", 71.0),
    ("Dulan", "2005", "Developed", 75.0),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_left_outer_pads_unmatched_and_null_keys(spark):
    life = spark.createDataFrame(LIFE, LIFE_EXPECTANCY).select("Country", "Year", "LifeExpectancy")
    gdp = spark.createDataFrame(GDP, GDP_POPULATION).select("Country", "Year", "GDP")
    got = _rows(join_static_left_outer(life, gdp, ["Country", "Year"]).select("Country", "Year", "GDP", "LifeExpectancy"))
    assert got == sorted([
        ("Aland", "2005", 10.0, 80.0), ("Aland", "2005", 11.0, 80.0),
        ("Borva", "2006", 20.0, 60.0), ("Borva", "2006", 20.0, 61.0),
        (None, "2007", None, 50.0), ("Corin", "2005.0", None, 70.0),
        ("CORIN", "2005", None, 71.0), ("Dulan", "2005", None, 75.0),
    ], key=str)


def test_single_key_join_keeps_both_years(spark):
    gdp = spark.createDataFrame(GDP, GDP_POPULATION)
    life = spark.createDataFrame(LIFE, LIFE_EXPECTANCY)
    joined = join_static_single_key(gdp, life, "Country", "gdp_", "life_")
    assert joined.columns == ["Country", "gdp_Year", "GDP", "Population", "life_Year", "Status", "LifeExpectancy"]
    # Aland 2x1, Borva 1x2, Corin 1x1; NULL never matches.
    assert joined.count() == 5


def test_broadcast_only_under_bound(spark):
    small = spark.range(10)
    hinted = broadcast_if_small(small, 100)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in hinted
    plain = broadcast_if_small(small, 5)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plain


def _stage_pairs(tmp_path):
    gdp_drop, life_drop = str(tmp_path / "gdp"), str(tmp_path / "life")
    # Partners land in different files, so in different batches.
    for i, row in enumerate(GDP):
        write_drop(gdp_drop, f"g{i}.csv", GDP_HEADER, [row], 1000 + i)
    for i, row in enumerate(LIFE):
        write_drop(life_drop, f"l{i}.csv", LIFE_HEADER, [row], 1100 + i)
    return gdp_drop, life_drop


def test_stream_stream_pairs_once_across_batches(spark, tmp_path):
    gdp_drop, life_drop = _stage_pairs(tmp_path)
    got = _rows(gdp_life_stream_join(spark, gdp_drop, life_drop, str(tmp_path / "run"), max_files=1))
    assert got == sorted([
        ("Aland", "2005", 10.0, 80.0), ("Aland", "2005", 11.0, 80.0),
        ("Borva", "2006", 20.0, 60.0), ("Borva", "2006", 20.0, 61.0),
    ], key=str)


def test_three_way_is_g_times_s_squared(spark, tmp_path):
    gdp_drop, life_drop = _stage_pairs(tmp_path)
    got = gdp_life_status_three_way_join(spark, f"{gdp_drop}/*.csv", life_drop, str(tmp_path / "run"))
    counts = {}
    for r in got.collect():
        counts[(r.Country, r.Year)] = counts.get((r.Country, r.Year), 0) + 1
    # Aland: g=2, s=1; Borva: g=1, s=2.
    assert counts == {("Aland", "2005"): 2, ("Borva", "2006"): 4}


def test_time_bounded_join_keeps_pairs_within_bound(spark, tmp_path):
    from datetime import datetime

    left = str(tmp_path / "o")
    right = str(tmp_path / "l")
    write_drop(left, "o.csv", ["k", "t"], [(1, "2020-01-01 00:00:00"), (2, "2020-01-01 00:00:00")], 1000)
    write_drop(right, "l.csv", ["k", "u"], [(1, "2020-01-05 00:00:00"), (2, "2020-03-01 00:00:00")], 1000)
    from pyspark.sql.types import LongType, StructField, StructType, TimestampType

    from landfall.operators.joins import TimeBound

    o = csv_stream_scan(spark, left, StructType([StructField("k", LongType()), StructField("t", TimestampType())]))
    l = csv_stream_scan(spark, right, StructType([StructField("k", LongType()), StructField("u", TimestampType())]))
    bound = TimeBound("t", "u", before="0 days", after="30 days")
    joined = join_stream_stream(o, l.withColumnRenamed("k", "lk"), [("k", "lk")], within=bound).select("k", "u")
    got = append_to_files(joined, str(tmp_path / "run")).collect()
    assert [(r.k, r.u) for r in got] == [(1, datetime(2020, 1, 5))]


def test_broadcast_refused_above_byte_bound(spark):
    small = spark.range(10)
    plan = broadcast_if_small(small, 100, max_bytes=1)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plan


def test_salted_join_equals_plain_join_with_hot_key(spark):
    from landfall.operators.joins import hot_keys, salted_join

    # A third of the left rows share one key.
    left = spark.createDataFrame([(i % 3 if i % 3 else 0, i) for i in range(300)] + [(None, 1)], "k int, v int")
    right = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c"), (5, "d"), (None, "e")], "k int, w string")
    hot = hot_keys(left, ["k"], 0.3)
    for how in ("inner", "left_outer", "left_semi", "left_anti"):
        want = sorted(map(tuple, left.join(right, ["k"], how).collect()), key=repr)
        got = sorted(map(tuple, salted_join(left, right, ["k"], how, hot, buckets=4).collect()), key=repr)
        assert got == want, how


def test_only_hot_keys_are_spread_and_copied(spark):
    from pyspark.sql import functions as F

    from landfall.operators.joins import _copied, hot_keys

    left = spark.createDataFrame([(0 if i % 2 else i, i) for i in range(400)], "k int, v int")
    hot = hot_keys(left, ["k"])
    assert [r.k for r in hot.collect()] == [0]
    right = spark.range(400).select(F.col("id").cast("int").alias("k"))
    copies = {r.k: r["count"] for r in _copied(right, hot.withColumn("_hot", F.lit(True)), ["k"], 8).groupBy("k").count().collect()}
    assert copies == {k: 8 if k == 0 else 1 for k in range(400)}


def test_stream_join_falls_back_to_salted_shuffle(spark, tmp_path):
    from landfall.operators.joins import join_checked

    drop = str(tmp_path / "life")
    write_drop(drop, "a.csv", LIFE_HEADER, LIFE, 1000)
    stream = csv_stream_scan(spark, drop, LIFE_EXPECTANCY).select("Country", "Year", "LifeExpectancy")
    gdp = spark.createDataFrame(GDP, GDP_POPULATION).select("Country", "Year", "GDP")
    joined = join_checked(stream, gdp, ["Country", "Year"], "inner", max_rows=1, hot=gdp.limit(1).select("Country", "Year"))
    got = sorted((tuple(r) for r in append_to_files(joined.select("Country", "Year", "GDP", "LifeExpectancy"),
                                                     str(tmp_path / "run")).collect()), key=str)
    assert got == sorted([
        ("Aland", "2005", 10.0, 80.0), ("Aland", "2005", 11.0, 80.0),
        ("Borva", "2006", 20.0, 60.0), ("Borva", "2006", 20.0, 61.0),
    ], key=str)


def test_condition_join_picks_columns_by_side(spark):
    from landfall.operators.joins import join_static_condition

    gdp = spark.createDataFrame(GDP, GDP_POPULATION).select("Country", "Year", "GDP")
    life = spark.createDataFrame(LIFE, LIFE_EXPECTANCY).select("Country", "Year", "LifeExpectancy")
    joined = join_static_condition(
        gdp, life, pairs=[("Country", "Country"), ("Year", "Year")],
        cols=[("static", "Country", None), ("stream", "Year", "life_year"), ("static", "GDP", None),
              ("stream", "LifeExpectancy", None)],
    )
    assert joined.columns == ["Country", "life_year", "GDP", "LifeExpectancy"]
    assert _rows(joined) == sorted([
        ("Aland", "2005", 10.0, 80.0), ("Aland", "2005", 11.0, 80.0),
        ("Borva", "2006", 20.0, 60.0), ("Borva", "2006", 20.0, 61.0),
    ], key=str)


def test_all_table_joins_spread_hot_keys_of_big_tables(spark, monkeypatch):
    from landfall.operators import joins

    # Takes every table for one that is too big to broadcast.
    monkeypatch.setattr(joins, "broadcast_if_small", lambda df, *bounds: df)
    stream = spark.createDataFrame([(0 if i % 3 else i, i) for i in range(300)], "k int, v int")
    table = spark.createDataFrame([(i, i * 2) for i in range(0, 200, 3)], "k int, w int")
    hot = joins.hot_keys(stream, ["k"])
    assert [r.k for r in hot.collect()] == [0]
    calls = {
        "single": lambda **kw: joins.join_static_single_key(table, stream, "k", **kw),
        "composite": lambda **kw: joins.join_static_composite(table, stream, ["k"], **kw),
        "condition": lambda **kw: joins.join_static_condition(table, stream, [("k", "k")], [("stream", "v", None), ("static", "w", None)], **kw),
        "three_way": lambda **kw: joins.join_three_way(table, stream, stream.limit(5).withColumnRenamed("v", "u"), ["k"], **kw),
        "left_outer": lambda **kw: joins.join_static_left_outer(stream, table, ["k"], **kw),
    }
    for name, call in calls.items():
        assert sorted(call(hot=hot).collect(), key=repr) == sorted(call().collect(), key=repr), name
        assert "_salt" in call(hot=hot)._jdf.queryExecution().optimizedPlan().toString(), name
