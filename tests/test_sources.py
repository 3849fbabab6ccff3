import pytest

from landfall.plans.car_ads import files_per_batch
from landfall.plans.common import append_to_files
from landfall.schemas import CAR_ADS, LIFE_EXPECTANCY, UNIT_SALES
from landfall.sources.files import csv_static_scan, csv_stream_scan, file_headers, header_checked_scan
from tests.conftest import write_drop

HEADER = ["Date", "Article_ID", "Country_Code", "Sold_Units"]


def test_stream_requires_schema(spark, tmp_path):
    with pytest.raises(ValueError):
        csv_stream_scan(spark, str(tmp_path), None)


def test_stream_keeps_text_and_binds_by_position(spark, tmp_path):
    drop = str(tmp_path / "drop")
    # Header names differ from the schema: columns bind by position.
    write_drop(drop, "a.csv", ["d", "a", "c", "u"], [
        ("20190101", " 4471", "at ", 5),
        ("20190101", "04471", None, "x"),
        ("20190102", "x,y", "FR", -3),
    ], 1000)
    write_drop(drop, "b.csv", HEADER, [("20190103", "1", "SE", 7), ("20190103", "1", "SE", 7)], 1001)
    rows = append_to_files(csv_stream_scan(spark, drop, UNIT_SALES), str(tmp_path / "run"))
    got = sorted(tuple(r) for r in rows.collect())
    assert sorted(got, key=str) == sorted([
        ("20190101", " 4471", "at ", 5),
        ("20190101", "04471", None, None),
        ("20190102", "x,y", "FR", -3),
        ("20190103", "1", "SE", 7),
        ("20190103", "1", "SE", 7),
    ], key=str)


def test_quoted_empty_cell_stays_empty_string(spark, tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()
    (drop / "a.csv").write_text('Date,Article_ID,Country_Code,Sold_Units\n"",,FR,1\n')
    rows = csv_static_scan(spark, str(drop / "*.csv"), UNIT_SALES).collect()
    assert [tuple(r) for r in rows] == [("", None, "FR", 1)]


def test_each_file_once_and_rate_limit(spark, tmp_path):
    drop = str(tmp_path / "drop")
    for i in range(5):
        write_drop(drop, f"f{i}.csv", CAR_ADS.fieldNames(), [("Make", 1.0, "sedan", 2.0, "1.6", "Gas", "yes", 2015, "M", "full")] * (i + 1), 1000 + i)
    batches = files_per_batch(spark, drop, str(tmp_path / "run"), max_files=2).orderBy("batch_id").collect()
    assert [(r.batch_id, r.files, r.rows) for r in batches] == [(0, 2, 3), (1, 2, 7), (2, 1, 5)]


def test_static_scan_reads_glob(spark, tmp_path):
    drop = str(tmp_path / "gdp")
    write_drop(drop, "g1.csv", ["Country", "Year", "GDP", "Population"], [("A", "2000", 1.5, 10)], 1000)
    write_drop(drop, "g2.csv", ["Country", "Year", "GDP", "Population"], [("B", "2001", None, "NaN")], 1001)
    write_drop(drop, "skip.txt", ["x"], [], 1002)
    from landfall.schemas import GDP_POPULATION

    rows = sorted(tuple(r) for r in csv_static_scan(spark, f"{drop}/*.csv", GDP_POPULATION).collect())
    assert rows[0] == ("A", "2000", 1.5, 10.0)
    assert rows[1][:3] == ("B", "2001", None)


def test_header_check_refuses_and_lists(spark, tmp_path):
    drop = str(tmp_path / "life")
    write_drop(drop, "good.csv", LIFE_EXPECTANCY.fieldNames(), [("A", "2000", "Developed", 80.0)], 1000)
    write_drop(drop, "gdp.csv", ["Country", "Year", "GDP", "Population"], [("B", "2000", "1234.5", 99.0)], 1001)
    accepted, refused = header_checked_scan(spark, drop, LIFE_EXPECTANCY)
    assert [tuple(r) for r in accepted.collect()] == [("A", "2000", "Developed", 80.0)]
    assert [(r.file_name, r.header) for r in refused.collect()] == [("gdp.csv", "Country,Year,GDP,Population")]
    everything, none = header_checked_scan(spark, drop, LIFE_EXPECTANCY, check=False)
    assert everything.count() == 2 and none.count() == 0


def test_file_headers_reads_only_heads(spark, tmp_path):
    drop = str(tmp_path / "h")
    write_drop(drop, "a.csv", ["x", "y"], [(1, 2)] * 1000, 1000)
    heads = file_headers(spark, drop).collect()
    assert [(h.file_name, h.header) for h in heads] == [("a.csv", "x,y")]


def test_stream_header_check_refuses_files(spark, tmp_path):
    from landfall.plans.development import header_checked_stream

    drop = str(tmp_path / "life")
    write_drop(drop, "a.csv", LIFE_EXPECTANCY.fieldNames(), [("A", "2000", "Developed", "80.5"), ("B", "2001", None, "x")], 1000)
    write_drop(drop, "b.csv", ["Country", "Year", "GDP", "Population"], [("C", "2000", "1234.5", "99")], 1001)
    write_drop(drop, "c.csv", LIFE_EXPECTANCY.fieldNames(), [("D", " 2005", " developing", "NaN")], 1002)
    run = str(tmp_path / "run")
    rows = sorted((tuple(r) for r in header_checked_stream(spark, drop, run, max_files=2).collect()), key=str)
    assert rows[0] == ("A", "2000", "Developed", 80.5)
    assert rows[1] == ("B", "2001", None, None)
    assert rows[2][:3] == ("D", " 2005", " developing") and rows[2][3] != rows[2][3]
    assert [r.file_name for r in spark.read.parquet(f"{run}/refused_files").collect()] == ["b.csv"]


def test_only_the_first_line_can_be_the_header(spark, tmp_path):
    from landfall.plans.development import header_checked_stream

    drop = tmp_path / "life"
    drop.mkdir()
    header = ",".join(LIFE_EXPECTANCY.fieldNames())
    (drop / "late.csv").write_text(f"Osk,2005,Developed,70\n{header}\nOsk,2006,Developed,71\n")
    (drop / "twice.csv").write_text(f"{header}\nPell,2005,Developed,80\n{header}\n")
    got = header_checked_stream(spark, str(drop), str(tmp_path / "run"))
    assert sorted((r.Country, r.LifeExpectancy) for r in got.collect()) == [("Country", None), ("Pell", 80.0)]
    assert [r.file_name for r in spark.read.parquet(str(tmp_path / "run/refused_files")).collect()] == ["late.csv"]
