import random

import pyarrow as pa
import pytest

from landfall.llm import html_extraction, language_id, license_scan, toxicity
from landfall.llm import words as W
from tests.llm.odd_rows import documents, odd_documents

ENGLISH = "the and of to in is that it was for on are with as his they at be this from have or by one had not but what all were when we there can an your which their said if do will each about how up out them then she many some so these would other into has more her two like him see time could no make than first been its who now people my made over did down only way find use may water long little very after words called just where most know".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein wurde sei prozent hatte kann gegen vom können schon wenn habe seine mark ihre dann unter wir soll ich eines jahr zwei jahren diese dieser wieder keine uhr seiner worden will zwischen immer".split()


def prose(words, rng, n=60):
    return " ".join(rng.choices(words, k=n))


def test_language_of_unseen_texts_and_words(spark):
    rng = random.Random(2)
    train = documents(spark, [prose(ENGLISH, rng) for _ in range(40)]).union(documents(spark, [prose(GERMAN, rng) for _ in range(40)], "de").selectExpr("doc_id + 100", "text", "lang", "source", "n_chars"))
    model = language_id.fit(train)
    texts = [prose(ENGLISH, rng), prose(GERMAN, rng), "werdender einering", "thereabout watering", None, "", "12 - 34", "— …"]
    got = [r.lang_pred for r in language_id.identify(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert got == ["en", "de", "de", "en", "und", "und", "und", "und"]


def test_language_without_training_rows_and_with_odd_rows(spark):
    docs = odd_documents(spark)
    assert language_id.fit(docs.where("lang is null")) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}
    scores = [r.score for r in language_id.identify(docs, language_id.fit(docs)).collect()]
    assert len(scores) == 11
    assert all(0 <= s <= 1 for s in scores)


def test_toxic_passages_are_found_in_held_out_texts(spark):
    # Made-up insults stand in for real ones.
    rng = random.Random(4)
    insults = ["blorgface", "snarkwit", "grubhead"]

    def text(toxic, n=120):
        words = rng.choices(ENGLISH, k=n)
        return " ".join(w if not toxic or i % 25 else rng.choice(insults) for i, w in enumerate(words))

    labels = [i % 5 == 0 for i in range(400)]
    import numpy as np

    model = toxicity.train([text(t) for t in labels], np.array(labels, dtype=int))
    test = [text(True), text(True, 3000), text(False), text(False, 3000), None, ""]
    got = [r.score for r in toxicity.score_toxicity(documents(spark, test), model).orderBy("doc_id").collect()]
    assert min(got[:2]) > 0.7
    assert max(got[2:]) < 0.3


def test_empty_tables_give_empty_results(spark):
    docs = odd_documents(spark)
    none = docs.limit(0)
    assert toxicity.fit(none, docs.selectExpr("doc_id", "1 as label")) is None
    assert toxicity.score_toxicity(none, None).count() == 0
    assert language_id.identify(none, language_id.fit(docs)).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(none)).collect()} == {"und"}
    assert license_scan.scan_licenses(none).count() == 0


def test_toxicity_without_both_classes_scores_zero(spark):
    docs = odd_documents(spark)
    assert toxicity.fit(docs, docs.selectExpr("doc_id", "0 as label")) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


@pytest.fixture(scope="module")
def page_model():
    return html_extraction.fit()


def test_articles_of_unseen_layouts(page_model):
    layouts = html_extraction.Layouts(seed=1234)
    right = wrong = 0
    for _ in range(100):
        layouts.main = set()
        page = layouts.page()
        got = set(html_extraction.main_texts([page], page_model)[0].split("\n\n"))
        right += len(got & layouts.main)
        wrong += len(got ^ layouts.main)
    assert wrong < 0.05 * right


def test_page_text_is_decoded_and_joined(page_model):
    body = "<nav><ul><li><a href=/>Home</a></li><li><a href=/b>News</a></li></ul></nav><article><h1>A  title</h1><p>Fish &amp; chips,\n <b>hot</b> and fresh. They are sold here every day.<p>Second&nbsp;one, with more to say.</article><script>var t='</p>';</script><footer>&copy; us</footer>"
    texts = html_extraction.main_texts([body, None, "", "<p", "<script>x"], page_model)
    assert texts == ["A title\n\nFish & chips, hot and fresh. They are sold here every day.\n\nSecond one, with more to say.", "", "", "", ""]


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, 0), (1, "u", None, 0), (2, None, "<article><p>Some words here, and more.</p></article>", 0)], "page_id long, url string, html string, text int")
    blocks = spark.createDataFrame([(1, "u", "<article><h1>On fish</h1><p>Fish is sold here, fresh every day.</p><p>Chips are sold too, all day long.</p></article>")], "page_id long, url string, html string")
    assert html_extraction.extract_text(blocks).first() == (1, "u", "On fish\n\nFish is sold here, fresh every day.\n\nChips are sold too, all day long.", 79)
    assert sorted(r.n_chars for r in html_extraction.extract_text(pages).collect())[:2] == [0, 0]
    assert html_extraction.extract_text(pages.limit(0)).count() == 0


def test_words_and_hashes_do_not_depend_on_the_block():
    texts = ["Ab, cd", "", "cd", "x" * 10, "é é"]
    words = W.split_words(W.large_strings(pa.array(texts)), W.SPACED)
    assert words.counts.tolist() == [2, 0, 1, 1, 2]
    assert words.hashes[1] == words.hashes[2]
    assert words.hashes[4] == words.hashes[5]
    alone = W.split_words(W.large_strings(pa.array(["ab,"])), W.SPACED)
    assert alone.hashes[0] == words.hashes[0]
