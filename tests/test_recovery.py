"""A batch that wrote its output but did not commit is replayed on restart; no row
may be lost or doubled."""

import os

from landfall.plans.unit_sales import compact_output, country_routed_export, unit_sales_json_export
from landfall.schemas import UNIT_SALES
from tests.conftest import write_drop

# Made-up sales rows, some repeated.
SALES = [("2019010%d" % (i % 9 + 1), str(i % 4), ["AT", "FR", "SE", "FI"][i % 4], i % 5) for i in range(24)]


def _land(drop):
    for i in range(0, len(SALES), 6):
        write_drop(drop, f"f{i:03d}.csv", UNIT_SALES.fieldNames(), SALES[i:i + 6], 1000 + i)


def _forget_last_commit(run):
    commits = os.path.join(run, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Drop the record of the last batch's commit, as if the job died right after writing.
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_json_export_replay_adds_no_rows(spark, tmp_path):
    drop, run = str(tmp_path / "drop"), str(tmp_path / "run")
    _land(drop)
    unit_sales_json_export(spark, drop, run, max_files=1)
    assert _forget_last_commit(run) == 3
    again = unit_sales_json_export(spark, drop, run, max_files=1)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(((d, c, u) for d, _, c, u in SALES), key=str)


def test_routed_export_replay_adds_no_rows(spark, tmp_path):
    drop, run = str(tmp_path / "drop"), str(tmp_path / "run")
    _land(drop)
    country_routed_export(spark, drop, run, max_files=1)
    _forget_last_commit(run)
    again = country_routed_export(spark, drop, run, max_files=1)
    want = [(d, c, u) for d, _, c, u in SALES if c in ("AT", "AI", "FR", "SE")]
    assert sorted(map(tuple, again.collect()), key=str) == sorted(want, key=str)


def test_compact_output_replay_overwrites_its_folder(spark, tmp_path):
    drop, run = str(tmp_path / "drop"), str(tmp_path / "run")
    _land(drop)
    compact_output(spark, drop, run, max_files=1)
    last = _forget_last_commit(run)
    again = compact_output(spark, drop, run, max_files=1)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(SALES, key=str)
    files = [f for f in os.listdir(os.path.join(run, "batches", str(last))) if f.endswith(".csv")]
    assert len(files) == 1
