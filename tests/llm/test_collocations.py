import random
import re
from collections import Counter

import numpy as np

from landfall.llm.collocations import Summary, collocations
from tests.llm.odd_rows import documents, odd_documents


def by_hand(rows, min_count, top):
    """All sequences counted in memory, straight from the definition."""
    counts, words_of = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    result = []
    for (lang, words), a in frequent.items():
        around = [b for (g, v), b in frequent.items() if g == lang and len(v) > len(words) and any(v[i : i + len(words)] == words for i in range(len(v)))]
        if any(100 * b >= 80 * a for b in around):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        result.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, place = set(), Counter()
    for lang, score, a, phrase, l, r in sorted(result):
        place[lang] += 1
        if place[lang] <= top:
            ranked.add((lang, place[lang], phrase.decode(), -a, l, r, words_of[lang], -score))
    return ranked


def test_phrases_equal_counting_everything(spark):
    rng = random.Random(5)
    words = ["of", "the", "New", "york", "é", "日本", "a-b", "x", "Y", "zz"]
    rows = []
    for k in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n"]) + ("in new York city " if rng.random() < 0.2 else "") for _ in range(rng.randint(0, 80)))
        rows.append((text, ["en", "de", None, "und"][k % 4]))
    table = spark.createDataFrame(rows, "text string, lang string")
    expected = by_hand(rows, 5, 12)
    assert len(expected) == 36
    assert {tuple(r) for r in collocations(table, min_count=5, top=12).collect()} == expected


def test_every_frequent_key_survives_merging():
    rng = np.random.default_rng(7)
    for threshold in (5, 30):
        batches = [np.unique(rng.zipf(1.3, 2000).astype(np.uint64), return_counts=True) for _ in range(50)]
        mass = sum(int(c.sum()) for _, c in batches)
        summary = Summary(mass // threshold + 1)
        exact = Counter()
        for keys, counts in batches:
            summary.add(keys, counts)
            exact.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
        kept = set(summary.reaching(threshold).tolist())
        assert summary.taken < threshold
        assert {k for k, n in exact.items() if n >= threshold} <= kept
        assert len(kept) <= summary.capacity


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    got = {r.phrase: r for r in collocations(docs).collect()}
    assert got["the quick brown fox"].a == 404
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(documents(spark, [None, "", "one two"])).count() == 0
