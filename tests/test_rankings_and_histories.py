"""Best sellers, price estimates, falls, gaps and price versions against plain Python over made-up rows."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.types import StringType

from landfall.plans.car_ads import price_estimates
from landfall.plans.development import life_expectancy_gap
from landfall.plans.unit_sales import monthly_best_sellers
from landfall.schemas import CAR_ADS, UNIT_SALES, with_field

NAN, INF = float("nan"), float("inf")


def test_best_sellers_equal_a_full_ranking(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["20190105", "2019-01-31", "20190201", "20181215", "20190230", None, "2019-1-5"]), rng.choice([" 0", "", None, *[f"{' 0' * (k % 2)}{k}" for k in range(1, 40)]]),
             rng.choice(["FR", " fr", "AT", None, " "]), rng.choice([None, -3, *range(6)])) for _ in range(4000)]
    units = defaultdict(int)
    for day, article, country, sold in rows:
        article, country = (article or "").strip(), (country or "").strip().upper()
        if article and country and day in ("20190105", "2019-01-31", "20190201", "20181215"):
            digits = day.replace("-", "")
            units[country, date(int(digits[:4]), int(digits[4:6]), 1), article.lstrip("0") or "0"] += sold or 0
    ranks = defaultdict(list)
    for (country, month, article), sold in units.items():
        ranks[country, month].append((-sold, article))
    place = {(c, m, a): k for (c, m), group in ranks.items() for k, (_, a) in enumerate(sorted(group), 1)}
    want = set()
    for (country, month), group in ranks.items():
        total = -sum(less for less, _ in group)
        for less, article in sorted(group)[:10]:
            before = (month - timedelta(days=1)).replace(day=1)
            want.add((country, month, place[country, month, article], article, -less, round(-less / total, 9) if total else None, place.get((country, before, article))))
    got = monthly_best_sellers(spark.createDataFrame(rows, UNIT_SALES)).collect()
    assert {(*r[:5], None if r.share is None else round(r.share, 9), r.previous_place) for r in got} == want and len(got) == len(want)
    assert any(r.previous_place and r.previous_place > 10 for r in got)


def test_month_without_net_sales_has_no_share(spark):
    rows = [("20190101", "1", "FR", 2), ("20190102", "2", "FR", -2)]
    got = monthly_best_sellers(spark.createDataFrame(rows, UNIT_SALES)).orderBy("place").collect()
    assert [(r.place, r.article_id, r.units, r.share) for r in got] == [(1, "1", 2, None), (2, "2", -2, None)]
    assert monthly_best_sellers(spark.createDataFrame([], UNIT_SALES)).count() == 0


def ads_table(spark, rows):
    """Invented ads: (car, price, mileage, year, model, file)."""
    full = [(car, price, "sedan", miles, "1.6", None, "yes", year, model, "front", file) for car, price, miles, year, model, file in rows]
    return spark.createDataFrame(full, with_field(CAR_ADS, "source_file", StringType()))


def test_estimate_leaves_out_prices_of_the_same_car(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["Aro", "Bel", None]), rng.choice([None, 0.0, NAN, 900.0 * 1.3 ** (year - 2000)]), rng.choice([None, NAN, 10.0, 200.0]), year, rng.choice(["x", None]), "a")
            for year in rng.choices(range(2000, 2012), k=500)]
    same = [("Cor", 500.0, 10.0, 2005, "y", "a"), ("Cor", None, 10.0, 2005, "y", "b"), ("Cor", 700.0, 10.0, 2005, "y", "b"), (None, None, None, None, None, "a")]
    dearer = [(car, price and price * 1e6, *rest) for car, price, *rest in same]
    got = price_estimates(ads_table(spark, rows + same)).collect()
    again = price_estimates(ads_table(spark, dearer + rows[::-1])).collect()
    assert len(got) == len(again) == len(rows) + 4
    assert all(0 < r.estimate < INF for r in got)
    ours, theirs = ({r.estimate for r in table if r.car == "Cor"} for table in (got, again))
    assert len(ours) == 1 and ours == theirs
    known = [(math.log(r.price), math.log(r.estimate)) for r in got if r.price and r.price > 0]
    middle = sorted(p for p, _ in known)[len(known) // 2]
    assert sum(abs(p - e) for p, e in known) < 0.5 * sum(abs(p - middle) for p, _ in known)


def test_estimates_of_few_or_extreme_ads_are_finite(spark):
    alone = [("Aro", 5.0, 1.0, 2000, "x", "a"), ("Aro", 9.0, 1.0, 2000, "x", "a")]
    assert {r.estimate for r in price_estimates(ads_table(spark, alone)).collect()} == {1.0}
    extreme = [("Aro", 1.7e308, 1.0, 2000, "x", "a"), ("Bel", 5e-324, 1.0, 2000, "x", "a"), ("Cor", INF, None, None, None, None)]
    assert all(0 < r.estimate < INF for k in range(3) for r in price_estimates(ads_table(spark, extreme[k:])).collect())


def test_gaps_are_what_a_years_line_leaves(spark):
    gdp = [("A", "2000", math.e, "f1"), ("B", "2000", math.e ** 2, "f1"), ("C", "2000", math.e ** 3, "f1"), ("C", "2000", 1.0, "f0"), ("C", "2000", NAN, "f2"),
           ("A", "2001", 5.0, "f1"), ("B", "2001", 5.0, "f1"), ("C", "2001", 5.0, "f1"), ("A", "2002", 5.0, "f1"), (None, "2000", 5.0, "f1"), ("D", "2000", -1.0, "f1")]
    life = [("A", "2000", "Developed", 50.0, "g1"), ("B", "2000", " developing", 80.0, "g1"), ("C", "2000", None, 70.0, "g1"), ("C", "2000", "Developed", 60.0, "g1"),
            *[(c, "2001", "Developed", 70.0, "g1") for c in "ABC"], ("A", "2002", "Developed", 60.0, "g1"), ("D", "2000", "Developed", 60.0, "g1"),
            ("A", "2000", "1234.5", 9e6, "g2"), ("B", "2000", "Developed", 1.0, "g2")]
    got = life_expectancy_gap(spark.createDataFrame(gdp, "Country string, Year string, GDP double, source_file string"),
                              spark.createDataFrame(life, "Country string, Year string, Status string, LifeExpectancy double, source_file string")).collect()
    found = {(r.Country, r.Year): (r.LifeExpectancy, r.expected, r.gap) for r in got}
    # Through (1, 50), (2, 80), (3, 70) goes the line 200/3 + 10 * (x - 2).
    assert found.pop(("A", "2000")) == pytest.approx((50, 170 / 3, -20 / 3))
    assert found.pop(("B", "2000")) == pytest.approx((80, 200 / 3, 40 / 3))
    assert found.pop(("C", "2000")) == pytest.approx((70, 230 / 3, -20 / 3))
    assert found == {**{(c, "2001"): (70, None, None) for c in "ABC"}, ("A", "2002"): (60, None, None)}


def key(value):
    """NULL below all numbers, NaN above."""
    return (-1, 0) if value is None else (1, 0) if math.isnan(value) else (0, value)


def versions_of(files):
    """Plain Python: what each file changes, one after another."""
    out, current = [], {}
    for name, rows in files:
        sent = {}
        for row in rows:
            if row[0]:
                values = [key(row[c]) for c in (4, 1, 2, 3, 5, 6)]
                sent[row[7], row[0]] = max(sent.get((row[7], row[0]), values), values)
        for record, values in sent.items():
            if record not in current or out[current[record]][1] != values:
                if record in current:
                    out[current[record]][3] = name
                current[record] = len(out)
                out.append([record, values, name, None])
    return sorted(map(repr, out))
