import re
from collections import Counter

from landfall.llm import quality_rules
from tests.llm.odd_rows import PROSE, documents, odd_documents


def by_hand(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_count_by_hand(spark):
    docs = odd_documents(spark).select("doc_id", "text").union(documents(spark, ["a b c a b c a b", "x#\nx#\n \nx#", "a b c d a b c e"]).selectExpr("doc_id + 100", "text"))
    for r in quality_rules.with_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(r.text)


def test_rules_drop_what_labels_call_bad(spark):
    good, bad = PROSE + " " + " ".join(f"w{i}" for i in range(40)), " ".join(f"w{i}### a{i}" for i in range(40))
    docs = documents(spark, [good + f" n{i}" if i % 3 else bad + f" n{i}" for i in range(90)])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as quality")
    verdicts = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert verdicts == {i: i % 3 > 0 for i in range(90)}
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == 60


def test_without_labels_the_base_rule_decides(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality_rules.apply_quality_rules(docs, labels)
    assert got.count() == docs.count()
    assert got.where("kept").count() == 0
    assert quality_rules.keep_good(docs.limit(0), labels).count() == 0


def test_filters_stay_above_the_statistics(spark):
    plan = quality_rules.judge(documents(spark, [PROSE]), []).where("kept")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 3
