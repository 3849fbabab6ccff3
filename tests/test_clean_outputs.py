"""Jobs that clean feeds into stores: each row once, rejected rows kept apart, whatever the batches."""

import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.functions.udfs import event_time_value
from landfall.plans import unit_sales
from landfall.plans.car_ads import year_ad_counts_console
from landfall.plans.development import country_year_panel
from landfall.plans.supermarket import branch_daily_revenue
from landfall.schemas import CAR_ADS, GDP_POPULATION, LIFE_EXPECTANCY, SUPERMARKET_SALES, UNIT_SALES
from landfall.streaming.sinks import SplitSink, captured_console
from tests.conftest import write_drop

GROUPINGS = pytest.mark.parametrize("max_files", [None, 1, 3])


def land(folder, schema, files):
    for k, rows in enumerate(files):
        write_drop(str(folder), f"f{k}.csv", schema.fieldNames(), rows, 1_600_000_000 + k)
    return str(folder)


def sale(invoice, branch, total, day, time, rating="5"):
    """An invented invoice line."""
    return [invoice, branch, "City", "Member", "Female", "Food", 1, 1, 1, total, day, time, "Cash", 1, 4.7, 1, rating]


@GROUPINGS
def test_sales_sent_again_count_once(spark, tmp_path, max_files):
    first = [sale("1", "A", 10, "1/5/2023", "9:5"), sale("2", "A", 20, "01/05/2023", "23:59"), sale("3", None, None, "1/6/2023", "00:00"), sale("4", "B", "NaN", "1/6/2023", "10:00", "NaN")]
    bad = [sale("5", "A", 1, "13/45/2023", "10:00"), sale("6", "A", 1, "2023-01-05", "10:00"), sale("7", "A", 1, None, "10:00"), sale("8", "A", 1, "1/5/2023", "25:10")]
    drop = land(tmp_path / "d", SUPERMARKET_SALES, [first + first[:1], bad + first, [*bad, sale("1", "A", 11, "1/5/2023", "9:5")], first + bad])
    got = branch_daily_revenue(spark, drop, event_time_value, str(tmp_path / "r"), max_files=max_files)
    assert sorted((str(r[0]), str(r[1]), r[2] or "", r[3], str(r[4])) for r in got.collect()) == [
        ("2023-01-05 00:00:00", "2023-01-06 00:00:00", "A", 3, "41.0"),
        ("2023-01-06 00:00:00", "2023-01-07 00:00:00", "", 1, "None"),
        ("2023-01-06 00:00:00", "2023-01-07 00:00:00", "B", 1, "nan"),
    ]
    rejects = SplitSink(f"{tmp_path}/r/outputs", None).read(spark, "rejects")
    assert rejects.columns == SUPERMARKET_SALES.fieldNames()
    assert sorted(r.Invoice_ID for r in rejects.collect()) == ["5", "6", "7", "8"]


@GROUPINGS
def test_panel_keeps_the_latest_known_values(spark, tmp_path, max_files):
    gdp = [
        [["Osk", "2005", 1, 10], ["OSK ", " 2005", 3, None], ["Pell", "2006", None, 5], [None, "2005", 1, 1], ["Pell", "05", 1, 1]],
        [["osk", "2005.0", 2, None], ["Pell", "2006", "NaN", None], ["Pell", "2006", 9, None]],
        [["Osk", "2005", None, None], [" ", "2005", 1, 1]],
    ]
    life = [
        [["Ｏsk", "2005", "Developing", 70], ["Nor", "2007", " developed", 80]],
        [["Osk", "2005", "developing", 99], ["Osk", "2005", "1234.5", 98], ["Osk", "2005", None, 97]],
        [["Osk", "2005", None, 71], ["Nor", "2007", None, None], ["Nor", None, None, 1]],
    ]
    drops = land(tmp_path / "g", GDP_POPULATION, gdp), land(tmp_path / "l", LIFE_EXPECTANCY, life)
    got = country_year_panel(spark, *drops, lambda name: unicodedata.normalize("NFKC", name).casefold().strip(), str(tmp_path / "r"), max_files=max_files)
    assert got.columns == ["country", "year", "gdp", "population", "life_expectancy", "status"]
    assert sorted(str(tuple(r)) for r in got.collect()) == ["('nor', 2007, None, None, 80.0, 'developed')", "('osk', 2005, 2.0, 10.0, 71.0, 'developing')", "('pell', 2006, nan, 5.0, None, None)"]
    tables = {name: SplitSink(f"{tmp_path}/r/{name}", None) for name in ("gdp", "life")}
    assert tables["gdp"].read(spark, "rejects").count() == 3
    assert tables["life"].read(spark, "rejects").count() == 1
    assert tables["life"].read(spark, "aside").count() == 3
    assert [r.file for r in tables["life"].read(spark, "aside_files").collect()] == ["f1.csv"]


SALES = [
    [["20190105", " 4471", "at ", 3], ["20190105", "04471", "AT", 3], ["2019-02-01", "000", "fr", -1], ["20190230", "1", "FR", 1], [None, "1", "FR", 1]],
    [["20190105", " 4471", "at ", 3], ["5.1.2019", "1", "FR", 1], ["20181231", None, None, None]],
    [["20190131", "7", "SE", 1]],
]
CLEAN = Counter({("2019-01-05", "4471", "AT", 3): 3, ("2019-02-01", "0", "FR", -1): 1, ("2018-12-31", None, None, None): 1, ("2019-01-31", "7", "SE", 1): 1})


def stored(table):
    return Counter((str(r.sale_day), r.article_id, r.country_code, r.sold_units) for r in table.collect())


@GROUPINGS
def test_every_sale_is_stored_or_rejected(spark, tmp_path, max_files):
    drop = land(tmp_path / "d", UNIT_SALES, SALES)
    got = unit_sales.unit_sales_clean_store(spark, drop, str(tmp_path / "r"), max_files=max_files)
    assert got.columns == ["sale_day", "article_id", "country_code", "sold_units"]
    assert stored(got) == CLEAN
    assert sorted(p.name for p in (tmp_path / "r/outputs/store").iterdir() if p.is_dir()) == ["sale_month=2018-12", "sale_month=2019-01", "sale_month=2019-02"]
    rejects = SplitSink(f"{tmp_path}/r/outputs", None).read(spark, "rejects")
    assert sorted(map(str, (r.Date for r in rejects.collect()))) == ["20190230", "5.1.2019", "None"]


def test_a_stop_between_two_writes_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    drop = land(tmp_path / "d", UNIT_SALES, SALES)
    whole, batches = unit_sales.clean_sales, []

    def stopping(sales):
        """Fails while the second batch writes its rejects, after its store rows are written."""
        tables = whole(sales)
        batches.append(tables)
        if len(batches) == 3:  # the first call only asks for the columns
            tables["rejects"] = tables["rejects"].withColumn("Date", F.raise_error(F.lit("stopped for the test")).cast("string"))
        return tables

    monkeypatch.setattr(unit_sales, "clean_sales", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        unit_sales.unit_sales_clean_store(spark, drop, str(tmp_path / "r"), max_files=1)
    half = SplitSink(f"{tmp_path}/r/outputs", None)
    assert half.read(spark, "store").count() + half.read(spark, "rejects").count() == len(SALES[0])
    monkeypatch.setattr(unit_sales, "clean_sales", whole)
    assert stored(unit_sales.unit_sales_clean_store(spark, drop, str(tmp_path / "r"), max_files=1)) == CLEAN
    assert half.read(spark, "rejects").count() == 3


def test_year_counts_are_read_back_from_the_console(spark, tmp_path):
    rng = random.Random(1)
    years = [rng.choice([None, 0, *range(1975, 2016)]) for _ in range(300)]
    files = [[["Ford", 1, "van", 1, "1", "Gas", "yes", y, "m", "full"] for y in years[k::5]] for k in range(5)]
    with captured_console(spark) as printed:
        got = year_ad_counts_console(spark, land(tmp_path / "d", CAR_ADS, files), str(tmp_path / "r"), max_files=2).orderBy("pos").collect()
        assert printed().count("Batch: ") == 3
    counts = Counter(years)
    order = sorted((y for y in counts if y is not None), reverse=True) + [None]
    assert [tuple(r) for r in got] == [(k, y, counts[y]) for k, y in enumerate(order, 1)]
