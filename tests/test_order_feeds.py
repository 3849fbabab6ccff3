"""Time-bounded pairs of orders and shipped lines, and orders of which nothing ships."""

import random
from datetime import datetime, timedelta

import pytest

from landfall.plans.order_feeds import orders_lineitem_bounded_join, overdue_orders
from landfall.schemas import ORDER_FEED, ORDER_LINE_FEED
from tests.conftest import write_drop

START = datetime(2023, 1, 1)
DAY = 86_400
#: Seconds from an order to its line: the edges of the bound, and values to both sides.
LAGS = [-1, 0, 1, 5 * DAY, 29 * DAY, 30 * DAY - 1, 30 * DAY, 30 * DAY + 1, 45 * DAY]


def text(seconds):
    return None if seconds is None else str(START + timedelta(seconds=seconds))


def made_up_feeds():
    """Invented orders over 200 days, most with lines, in order of time; some come twice or without a key."""
    rng = random.Random(12)
    orders = [(k, k % 5, k * DAY + rng.randrange(3600), float(k)) for k in range(200)]
    lines = [(k, n, 1.0, 2.0, t + rng.choice(LAGS)) for k, _, t, _ in orders for n in range(rng.randrange(3))]
    orders += rng.sample(orders, 20)
    return sorted(orders, key=lambda r: r[2]) + [(None, 1, 200 * DAY, 1.0)], sorted(lines, key=lambda r: r[4]) + [(5, 9, 1.0, 2.0, None), (999, 1, 1.0, 2.0, 200 * DAY)]


def landed(folder, rows, schema, times, files):
    """Write the rows to so many files in their order, with times as text."""
    size = -(-len(rows) // files)
    for k in range(files):
        part = [[text(v) if i == times else v for i, v in enumerate(row)] for row in rows[k * size : (k + 1) * size]]
        write_drop(folder, f"f{k:03d}.csv", schema.fieldNames(), part, 1_600_000_000 + k)
    return folder


@pytest.mark.parametrize(("files", "max_files"), [(1, None), (7, None), (7, 2)])
def test_pairs_and_overdue_orders_equal_brute_force(spark, tmp_path, files, max_files):
    orders, lines = made_up_feeds()
    drops = landed(str(tmp_path / "o"), orders, ORDER_FEED, 2, files), landed(str(tmp_path / "l"), lines, ORDER_LINE_FEED, 4, files)

    def in_time(order, line):
        return order[0] == line[0] and line[4] is not None and 0 <= line[4] - order[2] <= 30 * DAY

    expected = sorted((*o[:2], text(o[2]), o[3], *n[1:4], text(n[4])) for o in orders for n in lines if in_time(o, n))
    joined = orders_lineitem_bounded_join(spark, *drops, str(tmp_path / "join"), max_files=max_files)
    assert sorted((*r[:2], str(r[2]), *r[3:7], str(r[7])) for r in joined.collect()) == expected

    latest = min(max(o[2] for o in orders), max(n[4] for n in lines if n[4] is not None))
    overdue = {(o[0], text(o[2]), o[1], o[3]) for o in orders if o[0] is not None and o[2] + 32 * DAY < latest and not any(in_time(o, n) for n in lines)}
    assert len(overdue) > 20
    reported = [(r.order_key, str(r.ordered_at), r.cust_key, r.total_price) for r in overdue_orders(spark, *drops, str(tmp_path / "overdue"), max_files=max_files).collect()]
    assert sorted(reported) == sorted(overdue)


def test_late_rows_never_make_a_wrong_pair(spark, tmp_path):
    orders = [(1, 1, 0, 1.0), (2, 1, 90 * DAY, 1.0), (3, 1, 89 * DAY, 1.0), (1, 2, 0, 5.0)]
    lines = [(1, 1, 1.0, 1.0, DAY), (2, 1, 1.0, 1.0, 91 * DAY), (3, 1, 1.0, 1.0, 90 * DAY), (2, 2, 1.0, 1.0, 100 * DAY)]
    drops = landed(str(tmp_path / "o"), orders, ORDER_FEED, 2, 4), landed(str(tmp_path / "l"), lines, ORDER_LINE_FEED, 4, 4)
    got = orders_lineitem_bounded_join(spark, *drops, str(tmp_path / "r"), max_files=1)
    # The order sent again 90 days late may be missed; everything on time is there.
    assert {(1, 1), (2, 1), (3, 1), (2, 2)} == {(r.order_key, r.line_number) for r in got.where("cust_key = 1").collect()}
