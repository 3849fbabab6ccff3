"""Spelling variants: words one character apart, joined through their letters.

A word is taken as a binary vector: one dimension for each letter and each time
that it occurs. A character put in or left out changes one dimension and a
replaced one changes two, so the vectors of near words differ in two places at
most. The letters are dealt into ``PARTS`` parts, and differences can touch only
two of them (one where the lengths differ). A word is therefore posted once for
every way to leave out that many parts, under a hash of its letters in the
others. Near words always meet under one of these signatures.

One edit also leaves either the first or the second half of a word alone. That
half is part of every signature, which keeps anagrams apart and groups small.
Words that meet are verified by their edit distance.

All tables here grow with the vocabulary, so joins ask for a merge. Spark would
take a posted table for as small as the file of its words, which is a fraction
of its size, and send it whole through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import words as W
from landfall.llm.storage import Scratch
from landfall.llm.tallies import tallied

#: Shorter words are near to too many others by chance.
MIN_LENGTH = 5
#: Rarer words are left out.
MIN_COUNT = 3
#: How many times as frequent a form must be as its variant.
RATIO = 2
#: Parts that the letters are dealt into. More parts mean more signatures and fewer chance meetings.
PARTS = 4

# What a posted word can be in a pair: one of equal length, or the shorter or longer one.
_EQUAL, _SHORTER, _LONGER = 0, 1, 2


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: all runs of Latin letters (``A-Z a-z`` and U+00C0 to U+00FF) in ``text``, A-Z in lower case."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table]]:
            for _, texts in W.blocks(batches):
                words = W.latin_words(texts)
                keys, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
                yield keys, counts, pa.table({"word": W.span_strings(words.data, words.starts[first], words.ends[first])})

        yield from tallied(parts())

    return docs.select("text").mapInArrow(read, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _part_sums(codes: np.ndarray, sizes: np.ndarray, parts: int) -> np.ndarray:
    """For each word and part, a hash of the letters there, whatever their order."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((codes, owner))
    letters = codes[order]
    new = np.ones(len(letters), dtype=bool)
    new[1:] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
    runs = np.flatnonzero(new)
    times = np.arange(len(letters)) - np.repeat(runs, np.diff(np.append(runs, len(letters))))
    sums = np.zeros((len(sizes), parts), dtype=np.uint64)
    np.add.at(sums, (owner, letters % parts), W.mix(letters.astype(np.uint64) * np.uint64(1 << 32) + times.astype(np.uint64) + np.uint64(1)))
    return sums


def signatures(words: list[str], parts: int = PARTS) -> tuple[np.ndarray, np.ndarray]:
    """Every word's signatures, one row per word, and the role that each column stands for."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    sums = _part_sums(codes, sizes, parts)
    halves = W.span_hasher(codes.astype("<u4").view(np.uint8))
    salts = W.constants(parts, 41)
    columns, roles = [], []
    for role, hidden in ((_EQUAL, 2), (_SHORTER, 1), (_LONGER, 1)):
        shorter = sizes - (role == _LONGER)
        middle = shorter // 2
        first = W.mix(halves(4 * starts, 4 * (starts + middle)) + shorter.astype(np.uint64))
        second = W.mix(halves(4 * (starts + sizes - shorter + middle), 4 * (starts + sizes)) - shorter.astype(np.uint64))
        for shown in combinations(range(parts), max(parts - hidden, 0)):
            letters = np.full(len(sizes), sum(1 << p for p in shown) + (hidden << 32), dtype=np.uint64)
            for p in shown:
                letters += W.mix(sums[:, p] + salts[p])
            columns += [W.mix(letters ^ first), W.mix(letters ^ second)]
            roles += [role, role]
    return np.stack(columns, axis=1), np.array(roles, dtype=np.int8)


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """Pairs ``a``, ``b`` of words one inserted, deleted or replaced character apart, with ``a_n`` and ``b_n``.

    ``words`` has distinct ``word`` values and ``n``. Each pair comes once.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, roles = signatures(batch.column("word").to_pylist(), parts)
            firsts = np.arange(len(keys) + 1) * len(roles)
            posts = pa.StructArray.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(np.tile(roles, len(keys)))], ["key", "role"])
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), posts)], ["word", "n", "posts"])

    posted = words.select("word", "n").mapInArrow(post, "word string, n long, posts array<struct<key: long, role: byte>>").select("word", "n", F.inline("posts"))
    meet = f"a.key = b.key and (a.role = {_SHORTER} and b.role = {_LONGER} or a.role = {_EQUAL} and b.role = {_EQUAL} and a.word < b.word)"
    near = posted.alias("a").join(posted.alias("b").hint("merge"), F.expr(f"{meet} and levenshtein(a.word, b.word, 1) = 1"))
    return near.select(F.col("a.word").alias("a"), F.col("b.word").alias("b"), F.col("a.n").alias("a_n"), F.col("b.n").alias("b_n")).distinct()


def _roots(forms: DataFrame, most: int, scratch: Scratch) -> DataFrame:
    """``word`` and ``root``: where the forms lead. Each step doubles the way that a word has gone.

    A form is at least ``RATIO`` times as frequent, so no way is longer than the
    number of bits in the greatest count ``most``.
    """
    ways = forms.select("word", F.col("form").alias("root"))
    for _ in range(most.bit_length().bit_length()):
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ways = scratch.keep(ways.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return ways


def variant_groups(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO, parts: int = PARTS) -> DataFrame:
    """The words of a corpus with the more frequent spelling that each is taken to vary.

    ``docs`` has ``text``; other columns are ignored. Words have ``min_length``
    characters and ``min_count`` occurrences or more. Returns a row per word:
    ``word``; ``form``, the most frequent of its near words (of equally frequent
    ones the first in code-point order) if that is at least ``ratio`` (2 or more)
    times as frequent, else null; ``root``, where form after form leads, or the
    word itself; its count ``n``; ``n_near``, the number of its near words; and
    ``form_n``, the form's count. Null and empty texts have no words, repeated
    rows count each time, and an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    scratch = Scratch(docs.sparkSession, "spelling-variants")
    words = scratch.keep(word_counts(docs).where((F.col("n") >= min_count) & (F.length("word") >= min_length)))
    pairs = near_words(words, parts)
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = scratch.keep(
        words.join(best.hint("merge"), "word", "left")
        .withColumn("_varies", -F.col("best.less") >= ratio * F.col("n"))
        .select("word", F.when(F.col("_varies"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("_varies"), -F.col("best.less")).alias("form_n"))
    )
    most = found.agg(F.max("form_n")).first()[0] or 0
    roots = _roots(found.where("form is not null"), most, scratch)
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
