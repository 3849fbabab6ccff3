from datetime import datetime

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from landfall.functions.scalar import parse_day, parse_event_time, rating_band, threshold_label
from landfall.functions.udfs import (
    event_time_value,
    multi_arg_udf,
    rating_band_value,
    register_rating_band,
    scalar_udf,
)

RATINGS = [9.0, 8.0, 5.0, 4.9, None, float("nan"), 10.0, 8.99, 0.0]
BANDS = ["Amazing", "Good", "Average", "Bad", None, "Bad", "Amazing", "Good", "Bad"]


def _ratings(spark):
    return spark.createDataFrame([(i, r) for i, r in enumerate(RATINGS)], "i int, r double")


def test_rating_band_edges(spark):
    got = [row.b for row in _ratings(spark).select("i", rating_band("r").alias("b")).orderBy("i").collect()]
    assert got == BANDS


def test_rating_band_python_agrees(spark):
    assert [rating_band_value(r) for r in RATINGS] == BANDS
    df = scalar_udf(_ratings(spark), rating_band_value, StringType(), "r", "b")
    assert [row.b for row in df.orderBy("i").collect()] == BANDS


def test_rating_band_in_sql(spark):
    register_rating_band(spark, "band_for_test")
    _ratings(spark).createOrReplaceTempView("ratings_for_test")
    got = [row.b for row in spark.sql("SELECT band_for_test(r) AS b FROM ratings_for_test ORDER BY i").collect()]
    assert got == BANDS


def test_threshold_label_edges(spark):
    prices = [70000.0, 70000.01, None, float("nan"), 0.0]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "i int, p double")
    got = [r.c for r in df.select("i", threshold_label("p", 70000, "premium", "regular").alias("c")).orderBy("i").collect()]
    assert got == ["regular", "premium", "regular", "premium", "regular"]


# Made-up sale dates and times, including impossible ones.
TIMES = [
    ("1/5/2023", "13:08", datetime(2023, 1, 5, 13, 8)),
    ("12/31/2023", "20:59", datetime(2023, 12, 31, 20, 59)),
    ("3/7/2023", "9:5", datetime(2023, 3, 7, 9, 5)),
    ("13/45/2023", "13:08", None),
    ("2/30/2023", "10:00", None),
    ("2023-01-05", "10:00", None),
    ("1/5/2023", "25:10", None),
    (None, "10:00", None),
    ("1/5/2023", None, None),
]


def test_parse_event_time(spark):
    schema = StructType([StructField("i", StringType()), StructField("d", StringType()), StructField("t", StringType())])
    df = spark.createDataFrame([(str(i), d, t) for i, (d, t, _) in enumerate(TIMES)], schema)
    got = {r.i: r.ts for r in df.select("i", parse_event_time("d", "t").alias("ts")).collect()}
    assert [got[str(i)] for i in range(len(TIMES))] == [want for _, _, want in TIMES]


def test_event_time_python_agrees(spark):
    for d, t, want in TIMES:
        value = event_time_value(d, t)
        assert (value.replace(tzinfo=None) if value else None) == want
    schema = StructType([StructField("i", StringType()), StructField("d", StringType()), StructField("t", StringType())])
    df = spark.createDataFrame([(str(i), d, t) for i, (d, t, _) in enumerate(TIMES)], schema)
    df = multi_arg_udf(df, event_time_value, TimestampType(), ["d", "t"], "ts")
    got = {r.i: r.ts for r in df.collect()}
    assert [got[str(i)] for i in range(len(TIMES))] == [want for _, _, want in TIMES]


def test_parse_day(spark):
    df = spark.createDataFrame([("20190105",), ("2019-01-05",), (None,), ("20190230",)], "d string")
    got = [r.ts for r in df.select(parse_day("d").alias("ts")).collect()]
    assert got == [datetime(2019, 1, 5), None, None, None]


def test_native_band_stays_in_generated_code(spark):
    plan = _ratings(spark).select(rating_band("r"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_python_function_registered_for_sql(spark):
    from landfall.functions.udfs import sql_udf

    sql_udf(spark, "band_by_python", rating_band_value, StringType())
    _ratings(spark).createOrReplaceTempView("ratings_for_python")
    got = [row.b for row in spark.sql("SELECT band_by_python(r) AS b FROM ratings_for_python ORDER BY i").collect()]
    assert got == BANDS


def test_registered_band_runs_natively(spark):
    register_rating_band(spark, "band_native_for_test")
    _ratings(spark).createOrReplaceTempView("ratings_native_for_test")
    plan = spark.sql("SELECT band_native_for_test(r) FROM ratings_native_for_test")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
