import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import piece_encoding, url_filters
from landfall.llm import words as W
from tests.llm.odd_rows import odd_documents


@pytest.mark.parametrize("section_keys", [1000, 60])
def test_cascade_is_exact_for_its_universe(spark, section_keys):
    keys = spark.range(2000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 9 == 0).alias("listed"))
    cascade = url_filters.BloomCascade(keys, section_keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def test_rules_then_the_list_decide(spark):
    urls = {
        "http://WWW.Example.com/en/a?b": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://x.net/es/#top": ("x.net", "/es/", "net/es/", "block"),
        "http://m.free-bets.org/a": ("m.free-bets.org", "/a", None, "block"),
        "http://telecom/": ("telecom", "/", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id long, url string, rule int")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filters.filter_urls(pages).collect()}
    assert got == urls
    assert url_filters.filter_urls(pages.limit(0)).count() == 0


def test_a_table_of_sites_equals_looking_each_host_up(spark):
    sites = {"bad", "b.org", "x.y.net", "com", *(f"s{k}" for k in range(0, 300, 7))}
    hosts = [f"{a}.{b}" for a in ("www", "bad", "x.y", "a.b", *(f"s{k}" for k in range(300))) for b in ("org", "net", "b.org")] + ["com", "b.com", "comb"]
    pages = spark.createDataFrame([(k, f"ftp://{h}/") for k, h in enumerate(hosts + hosts[:50])], "page_id long, url string")
    table = spark.createDataFrame([(s, 1) for s in [*sites, None, "", "bad"]], "site string, host int")
    got = url_filters.filter_urls(pages, rules=(), sites=table).collect()
    assert len(got) == len(hosts) + 50
    for r in got:
        labels = r.host.split(".")
        assert r.listed == bool(sites & {*labels, *(".".join(labels[k:]) for k in range(len(labels)))}), r.host
        assert r.verdict == ("block" if r.listed else "allow")
    assert not any(r.listed for r in url_filters.filter_urls(pages, sites=table.limit(0)).collect())


@pytest.fixture(scope="module")
def pieces():
    return piece_encoding.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE))


def best_by_hand(word, pieces):
    """The highest score over all ways to cut a word."""
    table = dict(zip(pieces.texts, pieces.scores.tolist(), strict=True))
    best = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = max([best[end - 1] + piece_encoding.BYTE_SCORE, *(best[s] + table[word[s:end]] for s in range(end) if word[s:end] in table)])
    return best[-1]


def test_relational_lattice_equals_the_one_in_tasks(spark, pieces):
    words = [" hello", " internationally", "a", "日本語", " é😀", "\n", " ▁x", " zzxqj"]
    got = {r.word: r.ids for r in piece_encoding.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()}
    assert set(got) == set(words)
    encoder = piece_encoding.Encoder(pieces)
    scores = dict(zip(pieces.ids.tolist(), pieces.scores.tolist(), strict=True))
    for word, ids in got.items():
        data = np.frombuffer(word.encode(), np.uint8)
        assert encoder._search(data, np.array([0]), np.array([len(data)]))[0].tolist() == ids
        assert sum(scores.get(i, piece_encoding.BYTE_SCORE) for i in ids) == pytest.approx(best_by_hand(word.encode(), pieces))


def test_the_shared_vocabulary_takes_little_memory(spark, pieces):
    # Words and paths made up for this test.
    n = 50_000
    paths = pa.ListArray.from_arrays(pa.array(np.arange(0, 3 * n + 1, 3), pa.int32()), pa.array(np.arange(3 * n) % 30_000 + 300, pa.int32()))
    known = pa.table({"word": [f" w{k:x}" for k in range(n)], "ids": paths})
    tracemalloc.start()
    try:
        encoder = piece_encoding.Encoder(pieces, known)
        assert tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()
    ids, counts = encoder.encode(pa.array(["w0 wc34f"], pa.large_string()))
    assert ids.tolist() == [*paths[0].as_py(), *paths[0xC34F].as_py()] and counts.tolist() == [6]


def test_every_text_comes_back(spark, pieces):
    texts = ["hello world", "", None, "a  b\nc ▁ d  \n\n", "日本語 é😀", "x" * 300 + "é" * 200, "  "]
    encoder = piece_encoding.Encoder(pieces)
    ids, counts = encoder.encode(W.large_strings(pa.array(texts)))
    data, offsets = encoder.decode(ids, counts)
    assert [bytes(data[a:b]).decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == [t or "" for t in texts]
    docs = odd_documents(spark)
    got = piece_encoding.encode_documents(docs, encoder).collect()
    assert len(got) == docs.count()
    assert all(r.restored for r in got)
    assert piece_encoding.encode_documents(docs.limit(0), encoder).count() == 0


def test_every_word_is_encoded_relationally(spark, pieces):
    # Texts made up for this test: more than 2,000 documents, each with a word of its own.
    texts = [None, "", "日本語 é😀", *(f"text{k:x} of many  words\n" for k in range(2_500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")
    plain = {r.doc_id: r.ids for r in piece_encoding.encode_documents(docs, piece_encoding.Encoder(pieces)).collect()}
    encoder, folder = piece_encoding.Encoder(pieces), piece_encoding.write_vocabulary(docs, pieces)
    # Without its own search the encoder knows only the words in the folder.
    encoder._search = None
    got = piece_encoding.encode_documents(docs, encoder, folder).collect()
    assert {r.doc_id: r.ids for r in got} == plain and len(got) == len(texts)
    assert all(r.restored for r in got)


def test_training_tokens_come_from_a_vocabulary_of_all_documents(spark, monkeypatch):
    docs = odd_documents(spark)
    seen = []
    write = piece_encoding.write_vocabulary
    monkeypatch.setattr(piece_encoding, "write_vocabulary", lambda d, pieces: seen.append(d.count()) or write(d, pieces))
    got = corpus_pipeline.training_tokens(spark, docs, "").collect()
    assert seen == [docs.count()] == [len(got)]
    assert all(r.restored for r in got)
