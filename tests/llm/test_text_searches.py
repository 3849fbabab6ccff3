import random

import numpy as np
from pyspark.sql import functions as F

from landfall.llm import decontamination, license_scan, line_dedup
from tests.llm.odd_rows import PROSE, documents, odd_documents


def test_items_are_found_inside_long_documents(spark):
    filler = " ".join(f"f{i}" for i in range(3000))
    changed = PROSE.replace("wizards", "witches")  # five of twenty shingles differ
    docs = documents(spark, [f"{filler} {PROSE.upper()}! {filler}", filler, changed, None, "", PROSE])
    items = spark.createDataFrame([(7, PROSE), (9, PROSE + "."), (3, None), (4, ""), (5, "two words")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.containment) for r in decontamination.find_items(docs, items).collect()}
    assert got == {(0, 7, 1.0), (5, 7, 1.0)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {1, 2, 3, 4}


def test_decontamination_bears_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, PROSE)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_items(docs, items).collect()} == {4, 5, 6, 8}
    assert decontamination.drop_contaminated(docs, items).columns == docs.columns
    assert decontamination.find_items(docs.limit(0), items).count() == 0
    assert decontamination.find_items(docs, items.limit(0)).count() == 0


def test_the_first_of_equal_and_fuzzy_lines_stays(spark):
    line = "please read the terms of this service before you register an account with us today"
    fuzzy = line.replace("register", "registers")
    docs = documents(spark, [f"one\n{line}\ntwo", f"{line.upper()}!\nthree", f"four\n{fuzzy}", "one\ntwo", None, ""])
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[0] == f"one\n{line}\ntwo"
    assert got[1] == "three"
    assert got[2] == "four"
    assert (got[3], got[4], got[5]) == ("one\ntwo", None, "")


def edited(line, edits, rng):
    """The line with words replaced, put in or taken out."""
    words = line.split()
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [f"new{rng.random()}"[:12].replace(".", "")] * rng.randint(0, 1)
    return " ".join(words)


def test_all_lines_within_the_allowed_edits_are_found(spark):
    rng = random.Random(5)
    lines = [" ".join(f"w{rng.randrange(500)}" for _ in range(n)) for n in (10, 20, 50, 200) for _ in range(25)]
    changed = [edited(line, len(line.split()) // 11 or 1, rng) for line in lines]
    changed = [c if len(c.split()) >= 10 else line.replace(line.split()[4], "other", 1) for c, line in zip(changed, lines, strict=True)]
    got = [r.text for r in line_dedup.without_repeated_lines(documents(spark, lines + changed)).orderBy("doc_id").collect()]
    assert got[:100] == lines
    assert got[100:] == [""] * 100


def test_similar_lines_far_from_a_crowd_meet(spark):
    base = [f"w{i}" for i in range(40)]

    def variant(k, places):
        return " ".join(f"v{k}x{i}" if i in places else w for i, w in enumerate(base))

    # Frequent variants, each unlike all others, and two rare ones that are like each other only.
    crowd = [variant(k, range(k % 4, 30, 4)) for k in range(12)]
    pair = [variant(99, range(0, 30, 4)), variant(99, range(0, 33, 4))]
    got = [r.text for r in line_dedup.without_repeated_lines(documents(spark, [*pair, *crowd, *crowd])).orderBy("doc_id").collect()]
    assert got == [pair[0], "", *crowd, *[""] * 12]


def test_line_dedup_bears_odd_and_empty_tables(spark):
    docs = odd_documents(spark).withColumns({c: F.lit("own") for c in ("lines", "_lines", "_removed", "removed", "short")})
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [0, 1, 2, 3, 4, 4, 7, 8, 9]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_licenses_by_phrase_and_by_notice(spark):
    texts = [
        "Released under the MIT License. Again: under the (MIT) license",
        "This work, licensed under the GNU General Public License version 3.",
        "the mit\nunder license",
        None,
        "",
    ]
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert got[0] == (10, 2, 1, 6, "mit", "mit", 1.0)
    assert got[1][1:6] == (0, None, None, "", "gpl")
    assert 0.85 <= got[1][6] < 1
    assert got[2][1:] == (0, None, None, "", "", 0.0)
    assert got[3] == got[4] == (0, 0, None, None, "", "", 0.0)
    assert license_scan.scan_licenses(odd_documents(spark)).count() == 11


def test_notices_wrapped_over_lines_are_found(spark):
    import textwrap

    long = [(label, text) for label, text in license_scan.TEMPLATES if len(text.split()) > 15]
    wrapped = ["Some code.\n\n" + "\n".join(f" * {x}" for x in textwrap.wrap(text, 50)) + "\nand more" for _, text in long]
    apart = wrapped[0].replace("\n * ", "\n\n * ")
    got = [(r.labels, r.score) for r in license_scan.scan_licenses(documents(spark, [*wrapped, apart])).orderBy("doc_id").collect()]
    assert got == [*((label, 1.0) for label, _ in long), ("", 0.0)]


def test_prefix_index_finds_what_comparing_all_words_finds():
    index = license_scan.TemplateIndex((("x", "a b c d e f g h i j"),), {}, 0.8)
    assert index.needed == [8]
    assert len(index.keys) == 3
    assert np.isin(index.keys, index.words[0]).all()
