"""Jobs whose output depends on batching or time, checked against brute force."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from landfall.plans.supermarket import branch_rating_ingestion_windows, daily_avg_unit_price_closed
from landfall.plans.unit_sales import console_preview, country_weekly_units_closed
from landfall.schemas import SUPERMARKET_SALES_DECLARED, UNIT_SALES
from tests.conftest import write_drop

EPOCH = datetime(1970, 1, 1)
WEEK = timedelta(days=7)


def _week_start(day):
    return EPOCH + ((day - EPOCH) // WEEK) * WEEK


def _made_up_sales(n, seed):
    rnd = random.Random(seed)
    start = datetime(2019, 1, 1)
    rows = []
    for i in range(n):
        day = start + timedelta(days=i // 4)
        rows.append((day.strftime("%Y%m%d"), str(rnd.randint(1, 5)), rnd.choice(["AT", "FR", None, " AT"]), rnd.randint(-2, 20)))
    return rows


def test_closed_windows_match_brute_force_when_nothing_is_late(spark, tmp_path):
    rows = _made_up_sales(240, 3)
    drop = str(tmp_path / "drop")
    for i in range(0, len(rows), 20):
        write_drop(drop, f"f{i:04d}.csv", UNIT_SALES.fieldNames(), rows[i:i + 20], 1000 + i)
    got = country_weekly_units_closed(spark, drop, str(tmp_path / "run"), delay="3 days", max_files=2).collect()

    latest = max(datetime.strptime(d, "%Y%m%d") for d, _, _, _ in rows)
    watermark = latest - timedelta(days=3)
    groups = defaultdict(list)
    for d, _, code, units in rows:
        groups[(_week_start(datetime.strptime(d, "%Y%m%d")), code)].append(units)
    want = {k: (len(v), sum(v) / len(v)) for k, v in groups.items() if k[0] + WEEK <= watermark}
    emitted = {(r.window_start, r.Country_Code): (r.rows, r.avg_units) for r in got}
    assert len(got) == len(emitted)
    assert emitted.keys() == want.keys()
    for key, (n, mean) in want.items():
        assert emitted[key][0] == n and abs(emitted[key][1] - mean) < 1e-9


def test_closed_windows_drop_rows_behind_the_watermark(spark, tmp_path):
    drop = str(tmp_path / "drop")
    header = UNIT_SALES.fieldNames()
    write_drop(drop, "a.csv", header, [("20190103", "1", "AT", 1)], 1000)
    write_drop(drop, "b.csv", header, [("20190301", "1", "AT", 2)], 1001)
    write_drop(drop, "c.csv", header, [("20190401", "1", "AT", 3)], 1002)
    # Lands after the watermark has passed its week: dropped.
    write_drop(drop, "d.csv", header, [("20190104", "1", "AT", 100)], 1003)
    write_drop(drop, "e.csv", header, [("20190501", "1", "AT", 4)], 1004)
    got = {r.window_start: (r.rows, r.avg_units) for r in
           country_weekly_units_closed(spark, drop, str(tmp_path / "run"), delay="1 day", max_files=1).collect()}
    assert got[datetime(2019, 1, 3)] == (1, 1.0)


def _sales_row(i, line, date, time, price, rating, branch="A", city="Pellary"):
    return (f"{100 + i}-00-0000", branch, city, "Member", "Female", line, price, 1, price * 0.05, price * 1.05,
            date, time, "Cash", price, 4.761904762, price * 0.05, rating)


def test_daily_closed_unit_price_matches_brute_force(spark, tmp_path):
    rnd = random.Random(5)
    rows = []
    for i in range(60):
        day = datetime(2023, 1, 1) + timedelta(days=i // 6)
        rows.append(_sales_row(i, rnd.choice(["Toys", "Pantry"]), f"{day.month}/{day.day}/{day.year}",
                               f"{rnd.randint(10, 20)}:{rnd.randint(0, 59)}", round(rnd.uniform(10, 100), 2), 7.0))
    drop = str(tmp_path / "sales")
    for i in range(0, len(rows), 6):
        write_drop(drop, f"s{i:03d}.csv", SUPERMARKET_SALES_DECLARED.fieldNames(), rows[i:i + 6], 1000 + i)
    got = daily_avg_unit_price_closed(spark, drop, str(tmp_path / "run"), delay="1 day", max_files=2).collect()
    times = [datetime.strptime(f"{r[10]} {r[11]}", "%m/%d/%Y %H:%M") for r in rows]
    watermark = max(times) - timedelta(days=1)
    groups = defaultdict(list)
    for r, t in zip(rows, times):
        groups[(datetime(t.year, t.month, t.day), r[5])].append(r[6])
    want = {k: sum(v) / len(v) for k, v in groups.items() if k[0] + timedelta(days=1) <= watermark}
    emitted = {(r.window_start, r.Product_line): r.avg_unit_price for r in got}
    assert emitted.keys() == want.keys()
    assert all(abs(emitted[k] - want[k]) < 1e-9 for k in want)


def test_ingestion_windows_mean_per_city_branch(spark, tmp_path):
    rows = [
        _sales_row(0, "Toys", "1/5/2023", "10:00", 10.0, 9.0),
        _sales_row(1, "Toys", "1/5/2023", "10:00", 10.0, 7.0),
        _sales_row(2, "Toys", "1/5/2023", "10:00", 10.0, None, branch="B", city="Osk Marin"),
        _sales_row(3, "Toys", "1/5/2023", "10:00", 10.0, 4.0, branch="B", city="Osk Marin "),
    ]
    drop = str(tmp_path / "sales")
    write_drop(drop, "s.csv", SUPERMARKET_SALES_DECLARED.fieldNames(), rows, 1000)
    got = branch_rating_ingestion_windows(spark, drop, str(tmp_path / "run")).collect()
    # One batch: every row has one arrival time, so each group sits in two windows.
    per_group = defaultdict(list)
    for r in got:
        per_group[(r.City, r.Branch)].append((r.avg_rating, r.sales, r.window_end - r.window_start))
    assert per_group[("Pellary", "A")] == [(8.0, 2, timedelta(minutes=1))] * 2
    assert per_group[("Osk Marin", "B")] == [(None, 1, timedelta(minutes=1))] * 2
    assert per_group[("Osk Marin ", "B")] == [(4.0, 1, timedelta(minutes=1))] * 2


def test_console_preview_shows_at_most_n_rows_per_batch(spark, tmp_path):
    rows = _made_up_sales(50, 9)
    drop = str(tmp_path / "drop")
    for i in range(0, 50, 10):
        write_drop(drop, f"f{i:03d}.csv", UNIT_SALES.fieldNames(), rows[i:i + 10], 1000 + i)
    shown = console_preview(spark, drop, str(tmp_path / "run"), num_rows=3, max_files=2).collect()
    per_batch = defaultdict(int)
    for r in shown:
        per_batch[r.batch_id] += 1
    assert sorted(per_batch) == [0, 1, 2] and all(n == 3 for n in per_batch.values())
    assert all((r.Date, r.Article_ID, r.Country_Code, r.Sold_Units) in set(rows) for r in shown)
