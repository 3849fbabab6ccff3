"""Sessions, lateness, clicks before purchases and rolling users, for several groupings of files."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from landfall.operators.timelines import last_before, sessions
from landfall.plans import activity
from tests.conftest import write_drop

HEADER = ["event_id", "ts", "user_id", "event_type", "value"]
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds):
    return START + timedelta(seconds=seconds)


def made_up_events():
    """Invented visits of five users, one of them busy, with pauses of exactly half an hour or a second off."""
    rng, rows = random.Random(4), []
    for user in range(5):
        clock = 0
        for _ in range(300 if user == 0 else 40):
            clock += rng.choice([0, 60, 600, 1799, 1800, 1801, 4000])
            rows.append((len(rows), clock, user, rng.choice(["click", "purchase", "view", None]), rng.choice([None, 1.5, 2.5])))
    return rows


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    """Six files with late rows, rows sent again and rows without a key."""
    rng, rows = random.Random(8), made_up_events()
    files = [[] for _ in range(6)]
    for k, row in enumerate(rows):
        files[min(5, max(0, row[1] // 80_000 + rng.choice([0, 0, 0, 1, 3])))].append(row)
        if k % 9 == 0:
            files[rng.randrange(6)].append(row)
    files[2] += [(None, 5, 1, "click", 1.0), (9000, None, 1, "click", 1.0), (9001, 7, None, "click", 1.0)]
    drop = str(tmp_path_factory.mktemp("events"))
    for k, part in enumerate(files):
        write_drop(drop, f"e{k}.csv", HEADER, [[i, None if t is None else at(t).strftime("%Y-%m-%d %H:%M:%S"), u, e, v] for i, t, u, e, v in part], 1_600_000_000 + k)
    return drop, files


GROUPINGS = pytest.mark.parametrize("max_files", [None, 1, 4])


@GROUPINGS
def test_visits_end_after_half_an_hour(spark, feed, tmp_path, max_files):
    expected, last = [], {}
    for _, t, user, *_ in sorted({r for r in made_up_events()}, key=lambda r: (r[2], r[1], r[0])):
        if user in last and t - last[user][2] < 1800:
            last[user][2], last[user][3] = t, last[user][3] + 1
        else:
            last[user] = [user, t, t, 1]
            expected.append(last[user])
    got = activity.event_user_sessions(spark, feed[0], str(tmp_path / "r"), max_files=max_files)
    assert got.columns == ["user_id", "session_start", "session_end", "events"]
    found = [(r.user_id, r.session_start.timestamp(), r.session_end.timestamp(), r.events) for r in got.collect()]
    assert sorted(found) == sorted((user, at(first).timestamp(), at(end).timestamp(), n) for user, first, end, n in expected)


def test_sessions_do_not_depend_on_segments(spark):
    rows = spark.createDataFrame([(u, at(t)) for _, t, u, *_ in made_up_events()], "user long, ts timestamp")
    results = [sorted(sessions(rows, "user", "ts", 1800, segment).collect()) for segment in (600, 3600, 10**7)]
    assert results[0] == results[1] == results[2]


@GROUPINGS
def test_lateness_follows_earlier_files(spark, feed, tmp_path, max_files):
    hours, latest = Counter(), None
    for part in feed[1]:
        times = [r[1] for r in part if r[1] is not None]
        hours.update(max(0, latest - t) // 3600 if latest is not None else 0 for t in times)
        latest = max([*times, latest or 0])
    expected = [(h, n, sum(m for g, m in hours.items() if g > h)) for h, n in sorted(hours.items())]
    assert len(expected) > 5
    got = activity.event_lateness_profile(spark, feed[0], str(tmp_path / "r"), max_files=max_files)
    assert [tuple(r) for r in got.orderBy("late_hours").collect()] == expected


@GROUPINGS
def test_purchases_get_the_last_click_before(spark, feed, tmp_path, max_files):
    rows = made_up_events()
    expected = set()
    for i, t, user, kind, value in rows:
        if kind == "purchase":
            clicks = [(s, j) for j, s, u, k, _ in rows if u == user and k == "click" and s < t]
            s, j = max(clicks, default=(None, None))
            expected.add((i, user, at(t), value, j, None if s is None else at(s)))
    got = activity.purchase_last_click(spark, feed[0], str(tmp_path / "r"), max_files=max_files)
    assert {(*r[:2], r[2].astimezone(timezone.utc), *r[3:5], r[5] and r[5].astimezone(timezone.utc)) for r in got.collect()} == expected


def test_last_before_does_not_depend_on_segments(spark):
    rows = spark.createDataFrame([(i, at(t), u, e) for i, t, u, e, _ in made_up_events()], "id long, ts timestamp, user long, kind string")
    results = [sorted(last_before(rows, "user", "ts", rows["kind"] == "click", ["id"], segment).select("id", "last").collect()) for segment in (600, 10**7)]
    assert results[0] == results[1]


@GROUPINGS
def test_rolling_users_are_close(spark, tmp_path, max_files):
    rng = random.Random(6)
    events = [(rng.randrange(20), rng.randrange(900), rng.choice(["view", None])) for _ in range(9000)]
    drop = str(tmp_path / "drop")
    for k in range(4):
        write_drop(drop, f"{k}.csv", HEADER, [[i, at(86400 * d + i).strftime("%Y-%m-%d %H:%M:%S"), u, e, 1] for i, (d, u, e) in enumerate(events[k::4])], 1_600_000_000 + k)
    users = {}
    for day, user, kind in events:
        for k in range(7):
            users.setdefault((at(86400 * (day - k)), kind), set()).add(user)
    got = activity.event_type_rolling_users(spark, drop, str(tmp_path / "r"), max_files=max_files).collect()
    assert {(r.window_start.astimezone(timezone.utc), r.event_type) for r in got} == set(users)
    for r in got:
        true = len(users[r.window_start.astimezone(timezone.utc), r.event_type])
        assert abs(r.users - true) <= 0.05 * true
        assert r.window_end - r.window_start == timedelta(days=7)
