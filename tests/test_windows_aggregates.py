from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from landfall.operators.aggregates import count_by
from landfall.operators.windows import window_agg
from landfall.plans.common import complete_result, emitted_rows
from landfall.plans.unit_sales import article_row_counts, weekly_units_by_country
from landfall.schemas import UNIT_SALES
from landfall.sources.files import csv_stream_scan
from tests.conftest import write_drop

HEADER = UNIT_SALES.fieldNames()

# Made-up unit sales with odd rows: codes with spaces and case, NULLs, a repeated
# row, a return, a non-yyyyMMdd date and an impossible date.
SALES = [
    ("20190101", "4471", "AT", 3),
    ("20190101", "4471", "AT", 3),
    ("20190102", " 4471", " AT", -1),
    ("20190103", "04471", "at ", 5),
    ("20190109", "1", None, 2),
    ("20190110", None, "FR", None),
    ("2019-01-10", "2", "FR", 4),
    ("20190230", "2", "FR", 4),
    (None, "3", "SE", 1),
    ("20181227", "3", "SE", 8),
]


def _stage(tmp_path, splits):
    drop = str(tmp_path / f"drop{len(splits)}")
    start = 0
    for i, size in enumerate(splits):
        write_drop(drop, f"f{i:02d}.csv", HEADER, SALES[start:start + size], 1000 + i)
        start += size
    return drop


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stream_equals_batch_for_any_split(spark, tmp_path):
    batch = _rows(weekly_units_by_country(spark.createDataFrame(SALES, UNIT_SALES)))
    for splits in ([10], [3, 3, 4], [1] * 10):
        drop = _stage(tmp_path, splits)
        stream = csv_stream_scan(spark, drop, UNIT_SALES, max_files=2)
        got = _rows(complete_result(weekly_units_by_country(stream), str(tmp_path / f"run{len(splits)}")))
        assert got == batch


def test_weekly_windows_start_on_thursday(spark):
    rows = weekly_units_by_country(spark.createDataFrame(SALES, UNIT_SALES)).collect()
    starts = {r.window_start for r in rows}
    assert all(s.weekday() == 3 and s.hour == 0 for s in starts)
    # 2019-01-03 is a Thursday: it opens a window, the day before closes one.
    at = {(r.window_start, r.Country_Code): r.rows for r in rows}
    assert at[(datetime(2018, 12, 27), "AT")] == 2
    assert at[(datetime(2019, 1, 3), "at ")] == 1
    # Non-yyyyMMdd, impossible and NULL dates fall in no window.
    assert sum(r.rows for r in rows) == 7


def test_skewed_article_counts_sum_to_rows(spark):
    df = spark.createDataFrame(SALES * 50, UNIT_SALES)
    got = {r.Article_ID: r.rows for r in article_row_counts(df).collect()}
    assert got["4471"] == 100 and got[" 4471"] == 50 and got["04471"] == 50 and got[None] == 50
    assert sum(got.values()) == len(SALES) * 50


def test_sliding_window_edges(spark):
    days = [datetime(2020, 1, 2), datetime(2020, 1, 3), datetime(2020, 1, 4)]
    df = spark.createDataFrame([(d, 1.0) for d in days], "ts timestamp, v double")
    out = window_agg(df, "ts", "7 days", [], [F.count(F.lit(1)).alias("n")], slide="3 days").collect()
    membership = {d: sum(1 for w in out if w.window_start <= d < w.window_end) for d in days}
    assert [membership[d] for d in days] == [2, 3, 2]
    assert all(((w.window_start - datetime(1970, 1, 1)).days % 3 == 0) for w in out)


def _late_drop(tmp_path):
    drop = str(tmp_path / "late")
    times = ["2020-01-01 00:00:10", "2020-01-01 01:00:00", "2020-01-01 02:00:00", "2020-01-01 00:00:20"]
    for i, t in enumerate(times):
        write_drop(drop, f"t{i}.csv", ["ts", "v"], [(t, 1.0)], 1000 + i)
    return drop


LATE_SCHEMA = StructType([StructField("ts", TimestampType()), StructField("v", DoubleType())])


def _first_window(rows):
    first = [r for r in rows if r.window_start == datetime(2020, 1, 1, 0, 0)]
    return first


def test_late_row_counted_in_complete_mode(spark, tmp_path):
    stream = csv_stream_scan(spark, _late_drop(tmp_path), LATE_SCHEMA, max_files=1)
    windows = window_agg(stream, "ts", "1 minute", [], [F.count(F.lit(1)).alias("n")], watermark="1 minute")
    rows = complete_result(windows, str(tmp_path / "complete")).collect()
    assert [r.n for r in _first_window(rows)] == [2]


def test_late_row_dropped_in_append_and_update(spark, tmp_path):
    drop = _late_drop(tmp_path)
    for mode in ("append", "update"):
        stream = csv_stream_scan(spark, drop, LATE_SCHEMA, max_files=1)
        windows = window_agg(stream, "ts", "1 minute", [], [F.count(F.lit(1)).alias("n")], watermark="1 minute")
        rows = emitted_rows(windows, str(tmp_path / mode), mode).collect()
        assert [r.n for r in _first_window(rows)] == [1], mode


def test_counts_null_key_group(spark):
    df = spark.createDataFrame(SALES, UNIT_SALES)
    got = {r.Country_Code: r["count"] for r in count_by(df, ["Country_Code"], "count").collect()}
    assert got[None] == 1 and got["AT"] == 2 and got[" AT"] == 1 and got["at "] == 1


def test_running_result_equals_complete_result(spark, tmp_path):
    from landfall.plans.unit_sales import article_weekly_units, weekly_units_by_article

    drop = _stage(tmp_path, [2, 2, 2, 2, 2])
    got = _rows(article_weekly_units(spark, drop, str(tmp_path / "run"), max_files=1))
    assert got == _rows(weekly_units_by_article(spark.createDataFrame(SALES, UNIT_SALES)))
