"""Physical plans: filters reach the scan, columns are pruned, no Python runs."""

from landfall.plans import car_ads, unit_sales
from landfall.schemas import CAR_ADS, UNIT_SALES
from landfall.sources.files import csv_static_scan
from tests.conftest import write_drop


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _drop(tmp_path, name, schema):
    folder = str(tmp_path / name)
    write_drop(folder, "a.csv", schema.fieldNames(), [], 1000)
    return f"{folder}/*.csv"


def test_year_filter_reaches_the_scan(spark, tmp_path):
    ads = csv_static_scan(spark, _drop(tmp_path, "ads", CAR_ADS), CAR_ADS)
    plan = _plan(car_ads.priced(car_ads.recent(ads)).select(*car_ads.LISTING))
    assert "GreaterThan(year,2014)" in plan and "Not(EqualTo(price,0.0))" in plan
    assert "ReadSchema: struct<car:string,price:double,mileage:double,year:int,model:string>" in plan


def test_aggregate_combines_before_the_shuffle(spark, tmp_path):
    units = csv_static_scan(spark, _drop(tmp_path, "units", UNIT_SALES), UNIT_SALES)
    plan = _plan(unit_sales.article_row_counts(units))
    assert plan.index("partial_count") > plan.index("Exchange")
