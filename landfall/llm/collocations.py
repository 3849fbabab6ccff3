"""Phrase mining: word sequences that stand together far more often than their parts do.

Counting every word sequence exactly would keep mostly rare ones in memory, so
frequent ones are found in two passes:

1. Sequences are dealt into hash partitions. Each task adds up its own
   occurrences, and the tasks' summaries of a partition are merged into one
   Misra-Gries summary. Its capacity exceeds the partition's mass (the number of
   occurrences) divided by the threshold, so every sequence that reaches the
   threshold survives, whatever the order of merging.
2. The survivors are counted exactly in a second reading of the texts, and those
   below the threshold go.

Words and word pairs come first. A longer sequence can only be frequent if all
pairs in it are, so no others are summarised.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm import words as W
from landfall.llm.sieve import Sieve
from landfall.llm.storage import Scratch
from landfall.llm.tallies import tallied

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one around it has this share of its occurrences, in percent.
COVERED = 80
#: Phrases reported for each language.
TOP = 2000
#: Counters that a merged summary should need at most; it sets the number of hash partitions.
COUNTERS = 1 << 18
#: Bytes of text that are read together: the more there are, the more sequences repeat.
BLOCK_BYTES = 1 << 20
#: Parts in which a language's phrases are ranked first.
RANKED_APART = 64
#: Occurrences that a task gathers for one summary.
GATHERED = 1 << 22

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORDS = W.byte_class(b" \t" + _BREAKS)
_IS_BREAK = ~W.byte_class(_BREAKS)


class _Sequences:
    """The words of a block of texts, and the word sequences that no break parts."""

    def __init__(self, batch: pa.RecordBatch, texts: pa.Array) -> None:
        self.words = words = W.split_words(texts, _WORDS)
        langs = W.large_strings(batch.column("lang"))
        data, offsets = W.text_bytes(langs)
        self.langs = langs
        self.text = np.repeat(np.arange(len(texts)), words.counts)
        self.lang_keys = W.hash_spans(data, offsets[:-1], offsets[1:])
        # Both terms only grow, so words have an equal sum where they share text and piece.
        self.piece = np.searchsorted(np.flatnonzero(_IS_BREAK[words.data]), words.starts) + self.text
        self.total = self.lang_keys[self.text]

    def next_size(self, size: int, factor: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """First words and keys of all sequences of ``size``; call for 1, 2 and so on."""
        n = max(len(self.piece) - size + 1, 0)
        self.total = self.total[:n] + self.words.hashes[size - 1 :] * factor
        whole = np.flatnonzero(self.piece[:n] == self.piece[size - 1 :])
        return whole, W.mix(self.total[whole])


def _found(batch: pa.RecordBatch, texts: pa.Array, sizes: range, pairs: Sieve | None) -> Iterator[tuple[_Sequences, int, np.ndarray, np.ndarray]]:
    """Sequences of the given sizes; with ``pairs``, only those whose word pairs all pass it."""
    found = _Sequences(batch, texts)
    factors = W.constants(sizes.stop, 51)
    frequent = np.zeros(len(found.piece) + 1, dtype=bool)
    for size in range(1, sizes.stop):
        first, keys = found.next_size(size, factors[size - 1])
        if pairs and size == 2:
            frequent[first] = pairs.passes(keys)
        if size in sizes:
            if pairs:
                passing = np.logical_and.reduce([frequent[first + k] for k in range(size - 1)])
                first, keys = first[passing], keys[passing]
            yield found, size, first, keys


def _packed(values: np.ndarray) -> bytes:
    """Numbers below 2**32 with their equal high bytes side by side, so that they compress well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by ``taken`` at most.

    With a capacity above mass / threshold, ``taken`` stays below the threshold.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.taken = capacity, 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge the counters of another summary that has lost nothing."""
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > 2 * self.capacity:
            self._merge()

    def _merge(self) -> None:
        keys, place = np.unique(np.concatenate([k for k, _ in self.waiting]), return_inverse=True)
        counts = np.zeros(len(keys), dtype=np.int64)
        np.add.at(counts, place, np.concatenate([c for _, c in self.waiting]))
        if len(keys) > self.capacity:
            least = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.taken += least
            keys, counts = keys[counts > least], counts[counts > least] - least
        self.waiting, self.size = [(keys, counts)], len(keys)

    def reaching(self, threshold: int) -> np.ndarray:
        """All keys that may have reached the threshold, and few others."""
        if not self.waiting:
            return np.zeros(0, dtype=np.uint64)
        self._merge()
        keys, counts = self.waiting[0]
        return keys[counts + self.taken >= threshold]


def frequent_keys(docs: DataFrame, sizes: range, threshold: int, pairs: Sieve | None, parts_bits: int) -> DataFrame:
    """``key``: the leading bits of all sequences that may stand ``threshold`` times in one language.

    A key has ``parts_bits`` bits for its hash partition and 32 more. Sequences
    that share them only add a few false survivors.
    """
    shift = np.uint64(32 - parts_bits)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []

        def summary() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(gathered) >> shift, return_counts=True)
            part = (keys >> np.uint64(32)).astype(np.int64)
            used, starts = np.unique(part, return_index=True)
            spans = list(zip(starts.tolist(), [*starts.tolist()[1:], len(keys)], strict=True))
            low = [keys[a:b] & np.uint64(0xFFFFFFFF) for a, b in spans]
            mass = pa.array([int(counts[a:b].sum()) for a, b in spans])
            packed = pa.array([_packed(np.diff(k, prepend=np.uint64(0))) for k in low], pa.binary())
            columns = [pa.array(used, pa.int32()), mass, packed, pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "mass", "keys", "counts"])

        size = 0
        for batch, texts in W.blocks(batches, size=BLOCK_BYTES):
            for _, _, _, keys in _found(batch, texts, sizes, pairs):
                gathered.append(keys)
                size += len(keys)
            if size > GATHERED:
                yield summary()
                gathered, size = [], 0
        if size:
            yield summary()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, merged = None, 0, None

        def survivors() -> Iterator[pa.RecordBatch]:
            if merged is not None:
                keys = (merged.reaching(threshold) | np.uint64(part << 32)) << shift
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    yield from survivors()
                    part, mass, merged = row["part"], 0, None
                if row["keys"] is None:
                    mass += row["mass"]
                else:
                    merged = merged or Summary(mass // threshold + 1)
                    merged.add(np.cumsum(_unpacked(row["keys"]).astype(np.uint64), dtype=np.uint64), _unpacked(row["counts"]).astype(np.int64))
        yield from survivors()

    summaries = docs.mapInArrow(summarise, "part int, mass long, keys binary, counts binary")
    # A partition's masses arrive before its summaries, so that its capacity is known when merging starts.
    rows = F.array(F.struct("part", "mass", F.lit(None).cast("binary").alias("keys"), F.lit(None).cast("binary").alias("counts")), F.struct("part", "mass", "keys", "counts"))
    dealt = summaries.select(F.inline(rows)).repartition("part").sortWithinPartitions("part", F.col("keys").isNotNull())
    return dealt.mapInArrow(merge, "key long")


def exact_counts(docs: DataFrame, sizes: range, threshold: int, survivors: Sieve, pairs: Sieve | None) -> DataFrame:
    """``lang``, ``phrase`` (words parted by a space), ``size``, ``key`` and ``n`` of all frequent sequences.

    With single words among the ``sizes``, the empty phrase counts all words of a language.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table]]:
            for batch, texts in W.blocks(batches, size=BLOCK_BYTES):
                plain = spans = None
                for found, size, first, keys in _found(batch, texts, sizes, pairs):
                    words = found.words
                    if plain is None:
                        lengths = words.ends - words.starts + 1
                        spans = np.concatenate([[0], np.cumsum(lengths)])
                        plain = np.append(words.data, np.uint8(32))[W.ranges(words.starts, lengths)]
                        plain[spans[1:] - 1] = 32
                    if size == 1:
                        yield found.lang_keys, words.counts, pa.table({"lang": found.langs, "phrase": pa.array([""] * len(texts)), "size": pa.array(np.zeros(len(texts), np.int32)), "key": pa.array(found.lang_keys.view(np.int64))})
                    hit = survivors.passes(keys)
                    keys, at, counts = np.unique(keys[hit], return_index=True, return_counts=True)
                    at = first[hit][at]
                    phrase = W.span_strings(plain, spans[at], spans[at + size] - 1)
                    yield keys, counts, pa.table({"lang": found.langs.take(pa.array(found.text[at])), "phrase": phrase, "size": pa.array(np.full(len(at), size, np.int32)), "key": pa.array(keys.view(np.int64))})

        for rows in tallied(parts()):
            yield rows.set_column(0, "lang", rows.column("lang").cast(pa.string()))

    counted = docs.mapInArrow(read, "lang string, phrase string, size int, key long, n long").groupBy("lang", "phrase", "size", "key").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= threshold) | (F.col("size") == 0))


def frequent_phrases(docs: DataFrame, max_words: int, threshold: int, scratch: Scratch) -> DataFrame:
    """Exact counts of all sequences of up to ``max_words`` words that stand ``threshold`` times in a language."""
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and its separator take two bytes at least, and each word starts two sequences of a pass.
    parts_bits = min(max(ceil(log2(max(length / threshold / COUNTERS, 1))), 3), 31)

    def pass_over(sizes: range, pairs: Sieve | None) -> DataFrame:
        survivors = Sieve.of(frequent_keys(docs, sizes, threshold, pairs, parts_bits))
        return scratch.keep(exact_counts(docs, sizes, threshold, survivors, pairs))

    short = pass_over(range(1, 3), None)
    if max_words < 3:
        return short
    return short.union(pass_over(range(3, max_words + 1), Sieve.of(short.where("size = 2").select("key"))))


def _words_of(phrase: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def _exact(count: str | Column) -> Column:
    """A count whose products don't overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut: ``a``, ``l``, ``r`` and ``score``."""
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": _words_of("phrase", F.lit(1), F.col("k")), "rest": _words_of("phrase", F.col("k") + 1, F.col("size") - F.col("k"))})
    first, rest = (counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("first", "l"), ("rest", "r")))
    both = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
    both = both.withColumns({"scaled": _exact("a") * 2_000_000, "parts": (_exact("l") + _exact("r")).cast("decimal(38,0)")}).withColumn("score", F.expr("scaled div parts"))
    weakest = both.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def covered(counts: DataFrame, percent: int) -> DataFrame:
    """``lang`` and ``phrase`` of those that mostly stand inside one longer phrase."""
    longer = counts.where("size > 2").select("lang", F.col("phrase").alias("longer"), "size", "n").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inside = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    most = inside.groupBy("lang", _words_of("longer", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("around"))
    return counts.join(most, ["lang", "phrase"]).where(_exact("around") * 100 >= _exact("n") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP, covered_percent: int = COVERED) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their parts belong together.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns are ignored.
    With A-Z in lower case, texts are cut into pieces at ``. , ; : ! ?`` and line
    breaks, and pieces into words at spaces and tabs. Phrases have two to
    ``max_words`` words within a piece and ``min_count`` occurrences or more.
    Cutting a phrase in two gives it 2,000,000 times its own count over the sum of
    the parts' counts, rounded down; its ``score`` is that of the weakest cut.
    Phrases of which ``covered_percent`` or more stand in one longer phrase are
    left out. Returns ``lang``, ``rank`` (from 1; ties by count, then by phrase),
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the weakest cut's
    parts, ``n`` (words of the language) and ``score``. Null and empty texts have
    no words, repeated rows count each time, and an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = frequent_phrases(texts, max_words, min_count, scratch)
    firm = scored(counts).join(covered(counts, covered_percent), ["lang", "phrase"], "left_anti")
    # However many phrases a language has, only the best of a fixed number of parts meet in one task.
    parts = [["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))], ["lang"]]
    best = firm
    for part in parts:
        order = Window.partitionBy(*part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in the documents table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
