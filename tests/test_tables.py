"""Whole-table and Parquet-stream jobs against DuckDB statements of the same result."""

import math

import duckdb
import pytest

from landfall.plans import events, tables

CASES = [
    (tables.article_row_counts, tables.ARTICLE_ROW_COUNTS_SQL),
    (tables.article_avg_units_by_country, tables.ARTICLE_AVG_UNITS_BY_COUNTRY_SQL),
    (tables.car_price_category_counts, tables.CAR_PRICE_CATEGORY_COUNTS_SQL),
    (tables.ticker_close_stats, tables.TICKER_CLOSE_STATS_SQL),
    (tables.rating_band_counts_by_line, tables.RATING_BAND_COUNTS_BY_LINE_SQL),
    (tables.avg_life_expectancy_by_status_year, tables.AVG_LIFE_EXPECTANCY_BY_STATUS_YEAR_SQL),
    (events.events_weekly_avg_value, events.WEEKLY_AVG_VALUE_SQL),
    (events.events_sliding_window_totals, events.SLIDING_WINDOW_TOTALS_SQL),
    (events.orders_lineitem_stream_join, events.ORDERS_LINEITEM_JOIN_SQL),
    (events.orders_customer_enrich, events.ORDERS_CUSTOMER_ENRICH_SQL),
]

TABLES = ["unit_sales", "car_ads", "stock_prices", "supermarket_sales", "gdp_population",
          "life_expectancy", "events", "orders", "lineitem", "customer"]


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("nan",) if math.isnan(v) else ("f", round(v, 6)))
        elif hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            out.append(v.replace(tzinfo=None))
        else:
            out.append(v)
    return tuple(out)


def _sorted(rows):
    return sorted((_norm(r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    df = job(spark, folder)
    assert df.columns == want_cols
    got = [tuple(r) for r in df.collect()]
    a, b = _sorted(got), _sorted(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for p, q in zip(x, y):
            if isinstance(p, tuple) and p and p[0] == "f" and isinstance(q, tuple) and q and q[0] == "f":
                assert math.isclose(p[1], q[1], rel_tol=1e-6, abs_tol=1e-6)
            else:
                assert p == q


def test_table_scan_prunes_columns(spark, data_dir):
    plan = tables.article_row_counts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Article_ID:string>" in plan
