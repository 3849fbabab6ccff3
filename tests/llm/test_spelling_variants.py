import random
import re
from collections import Counter

import pytest

from landfall.llm.spelling_variants import near_words, variant_groups
from tests.llm.odd_rows import documents, odd_documents


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def groups_by_hand(texts):
    """Every word with its form, root and counts, all pairs of words compared."""
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", fold(t)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_groups_equal_all_pairs_compared(spark):
    rng = random.Random(3)
    letters = "abcdeéÿ"

    def edited(w):
        at = rng.randrange(len(w))
        return rng.choice([w[:at] + w[at + 1 :], w[:at] + rng.choice(letters) + w[at:], w[:at] + rng.choice(letters) + w[at + 1 :]])

    common = ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(30)]
    rarer = [edited(w) for w in common for _ in range(3)]
    rarest = [edited(w) for w in rarer for _ in range(3)]
    weights = [25] * len(common) + [6] * len(rarer) + [1] * len(rarest)
    texts = [" ".join(rng.choices(common + rarer + rarest, weights, k=300)) for _ in range(20)]
    expected = groups_by_hand(texts)
    assert sum(r[1] is not None and r[1] != r[2] for r in expected) > 5
    for parts in (2, 4, 6):
        assert {tuple(r) for r in variant_groups(documents(spark, texts), parts=parts).collect()} == expected


def test_every_kind_of_edit_meets(spark):
    words = ["planet", "planets", "lanet", "planét", "plaanet", "pxanet", "tenalp", "planetary", "xlanetx"]
    rows = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    got = {frozenset((r.a, r.b)) for r in near_words(rows).collect()}
    assert got == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_no_table_of_words_is_sent_to_every_task(spark, tmp_path, capsys):
    spark.createDataFrame([(w, 5) for w in ("planet", "planets")], "word string, n long").write.parquet(f"{tmp_path}/words")
    near_words(spark.read.parquet(f"{tmp_path}/words")).explain()
    variant_groups(documents(spark, ["planet " * 9 + "planett " * 3])).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    got = {r.word: r for r in variant_groups(docs).collect()}
    assert got["quick"].n == 4 + 400
    assert got["quick"].root == "quick"
    assert variant_groups(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="ratio"):
        variant_groups(docs, ratio=1)
