import random
import re

from landfall.llm import components, crowds, near_dedup
from landfall.llm.storage import Scratch
from tests.llm.odd_rows import documents, odd_documents


def shingle_set(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def groups_by_hand(texts, size, percent):
    """Smallest index reachable over links between full sets."""
    sets = [shingle_set(t, size) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_groups_equal_all_pairs_compared(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(4, 120))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    got = near_dedup.near_duplicates(documents(spark, texts), 3, 0.85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == groups_by_hand(texts, 3, 85)
    assert all(r.kept == (r.component_id == r.doc_id) for r in got)


def test_odd_rows_have_defined_groups(spark):
    docs = odd_documents(spark)
    got = sorted((r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect())
    assert got == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 4), (6, 4), (7, 7), (8, 4), (9, 9)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 4").count() == 1
    assert kept.where("doc_id = 5").count() == 0


def test_match_threshold_follows_similarity():
    counts = [near_dedup.least_matches(s) for s in (0.5, 0.8, 0.85, 1.0)]
    assert counts == sorted(counts)
    assert counts[-1] == near_dedup.COORDINATES


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {(r.node, r.component) for r in components.connected_components(links, Scratch(spark, "chain")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
    assert components.connected_components(links.limit(0), Scratch(spark, "none")).count() == 0


def test_pairs_far_from_the_hubs_of_a_value_are_formed(spark):
    posted = spark.createDataFrame([(1, k, k + 1, 30, k // 3) for k in range(30)], "value long, node long, place int, holders long, kind int")
    groups = spark.createDataFrame([(27, 27), (28, 27)], "node long, component long")
    met = crowds.hub_pairs(posted, "a.kind = b.kind").union(crowds.open_pairs(posted, groups, "a.kind = b.kind"))
    wanted = {(a, b) for a in range(30) for b in range(a + 1, 30) if a // 3 == b // 3}
    assert sorted(tuple(r) for r in met.collect()) == sorted(wanted - {(27, 28)})


def test_copies_of_copies_are_one_group(spark):
    rng = random.Random(8)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(150)]]
    for k in range(250):
        copy = list(rng.choice(texts))
        for _ in range(3):
            copy[rng.randrange(150)] = f"c{k}x{rng.randrange(9)}"
        texts.append(copy)
    texts = [" ".join(t) for t in texts]
    got = near_dedup.near_duplicates(documents(spark, texts), 3, 0.85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == groups_by_hand(texts, 3, 85)
