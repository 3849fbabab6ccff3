"""Line deduplication across documents, with lines that differ a little taken as one.

1. Lines of ``MIN_WORDS`` words or more are normalised to their words in lower
   case. Equal ones are one line from here on, so copies never form pairs.
2. Lines that are similar enough share a run of ``RUN`` words, whatever the edits
   are. All runs have one order, rarest first as far as known. Each line posts
   its first runs, up to where one more of them stand apart than it can bear
   edits: no edit changes two runs that stand apart, so two similar lines also
   share a posted run. Lines meet under equal runs.
3. Lines that meet are sifted by their lengths and by a 128-bit parity of their
   words, of which an edit turns at most two bits. The rest are verified by edit
   similarity over words, and linked lines form groups.
4. Of each group the first occurrence in the corpus stays (the smallest doc_id,
   then the first line); the others are cut out of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm import words as W
from landfall.llm.components import connected_components
from landfall.llm.crowds import near_hubs, open_pairs, open_values
from landfall.llm.sieve import Sieve
from landfall.llm.storage import Scratch

#: Shorter lines repeat by chance and stay.
MIN_WORDS = 5
#: Least share of the longer line's words that need no edit.
SIMILARITY = 0.9
#: Words in a run, where lines are long enough for their edits.
RUN = 3
#: One document of so many shows which runs are common. That sets their order, not what is found.
SAMPLED = 64
COMMON_RUNS = 1 << 16


def _lines(words: W.Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number, first word, number of words and hash of every line that is long enough."""
    texts, lines = W.lines_of(words)
    new = np.ones(len(lines), dtype=bool)
    new[1:] = (texts[1:] != texts[:-1]) | (lines[1:] != lines[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(lines)))
    place = np.arange(len(lines)) - np.repeat(starts, sizes)
    keys = np.add.reduceat(W.mix(words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts) if len(starts) else words.hashes
    long = sizes >= min_words
    return texts[starts][long], lines[starts][long], starts[long], sizes[long], W.mix(keys[long])


def most_edits(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Edits between a line of each size and the longest line that can be similar to it."""
    return np.floor((1 - similarity) * np.floor(sizes / similarity + 1e-9) + 1e-9).astype(np.int64)


def run_words(min_words: int, similarity: float) -> int:
    """The longest run, up to ``RUN`` words, that no line can lose all of by its edits."""
    sizes = np.arange(max(min_words, 1), 1000)
    edits = most_edits(sizes, similarity)
    return max(1, min([RUN, *(sizes // (edits + 1))[edits > 0].tolist()]))


def _runs(words: W.Words, starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words in each line, and the number of the line."""
    counts = np.maximum(sizes - length + 1, 0)
    at = W.ranges(starts, counts)
    total = np.zeros(len(at), dtype=np.uint64)
    for k, factor in enumerate(W.constants(length, 31)):
        total += words.hashes[at + k] * factor
    return W.mix(total) >> np.uint64(16), np.repeat(np.arange(len(starts)), counts)


def _apart(runs: np.ndarray, lines: np.ndarray, length: int) -> np.ndarray:
    """Marks runs that come before all runs they overlap, so that no two marked ones share a word."""
    least = np.ones(len(runs), dtype=bool)
    for d in range(1, length):
        other = lines[d:] != lines[:-d]
        earlier = runs[:-d] <= runs[d:]
        least[:-d] &= other | earlier
        least[d:] &= other | ~earlier
    return least


def _ranked(runs: np.ndarray, lines: np.ndarray, places: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Sets ``found`` to the run at each line's place in ascending order, from 0, or its last; returns which lines have that many."""
    order = np.lexsort((runs, lines))
    bounds = np.searchsorted(lines[order], np.arange(len(places) + 1))
    counts = np.diff(bounds)
    some = counts > 0
    found[some] = runs[order[bounds[:-1][some] + np.minimum(places, counts - 1)[some]]]
    return counts > places


def common_runs(docs: DataFrame, min_words: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common runs in a sample of documents, ascending, and how often they stand there."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in W.blocks(batches):
            words = W.split_words(block, W.ALPHANUMERIC)
            _, _, starts, sizes, _ = _lines(words, min_words)
            runs, counts = np.unique(_runs(words, starts, sizes, length)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], ["run", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    counted = sample.mapInArrow(read, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where("n > 2")
    found = counted.orderBy(F.desc("n"), "run").limit(COMMON_RUNS).toArrow().sort_by("run")
    return found["run"].to_numpy().astype(np.uint64), found["n"].to_numpy().astype(np.uint64)


def _posts(words: W.Words, starts: np.ndarray, sizes: np.ndarray, length: int, similarity: float, common: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """Each line's first runs, as many as its edits can't all change; none if it bears no edit."""
    edits = most_edits(sizes, similarity)
    runs, lines = _runs(words, starts, np.where(edits > 0, sizes, 0), length)
    at, known = W.find(common[0], runs)
    runs[known] |= np.minimum(common[1][at[known]], np.uint64(0x7FFF)) << np.uint64(48)
    apart = np.flatnonzero(_apart(runs, lines, length))
    last = np.zeros(len(starts), dtype=np.uint64)
    enough = _ranked(runs[apart], lines[apart], edits, last)
    few = np.flatnonzero(~enough[lines])
    _ranked(runs[few], lines[few], length * edits, last)
    first = np.flatnonzero(runs <= last[lines])
    runs, lines = runs[first], lines[first]
    order = np.lexsort((runs, lines))
    runs, lines = runs[order], lines[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (lines[1:] != lines[:-1])
    return W.long_lists(runs[new], np.searchsorted(lines[new], np.arange(len(starts) + 1)))


def _parities(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Two 64-bit words per line: for each of 128 classes of words, whether the line has an odd number."""
    bits = np.uint64(1) << (hashes & np.uint64(63))
    upper = (hashes >> np.uint64(6)) & np.uint64(1) == 1
    bounds = np.stack([starts, starts + sizes], axis=1).ravel()
    halves = [np.bitwise_xor.reduceat(np.append(np.where(half, bits, np.uint64(0)), np.uint64(0)), bounds)[::2] for half in (upper, ~upper)]
    return np.stack(halves, axis=1).view(np.int64)


def _plain(words: W.Words, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each line as a text with one character for each word, so that an edit distance between two such texts counts words."""
    codes = (words.hashes >> np.uint64(44)).astype(np.uint32) + np.uint32(0x10000)
    # All these characters take four bytes in UTF-8.
    parts = [(codes >> np.uint32(shift)) & np.uint32(mask) | np.uint32(lead) for shift, mask, lead in ((18, 7, 0xF0), (12, 63, 0x80), (6, 63, 0x80), (0, 63, 0x80))]
    return W.span_strings(np.stack(parts, axis=1).astype(np.uint8).ravel(), 4 * starts, 4 * (starts + sizes))


def _short(words: W.Words, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The same in one byte for each word. Different words may look equal, so a distance is never above the true one."""
    return W.span_strings((words.hashes >> np.uint64(57)).astype(np.uint8), starts, starts + sizes)


def different_lines(docs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Each different line: ``key``, how often it stands in the corpus, where first, its size, parities and posted runs."""
    length = run_words(min_words, similarity)
    common = common_runs(docs, min_words, length)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in W.blocks(batches):
            words = W.split_words(block, W.ALPHANUMERIC)
            texts, lines, starts, sizes, keys = _lines(words, min_words)
            if len(keys):
                odd = _parities(words.hashes, starts, sizes)
                columns = [pa.array(keys.view(np.int64)), batch.column("doc_id").take(pa.array(texts)), pa.array(lines.astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(odd[:, 0].copy()), pa.array(odd[:, 1].copy()), _posts(words, starts, sizes, length, similarity, common)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "line", "size", "odd_a", "odd_b", "runs"])

    found = docs.select("doc_id", "text").mapInArrow(read, "key long, doc_id long, line int, size int, odd_a long, odd_b long, runs array<long>")
    return found.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first"), *(F.first(c).alias(c) for c in ("size", "odd_a", "odd_b", "runs")))


def occurrences(docs: DataFrame, keys: DataFrame, min_words: int, with_words: bool = False) -> DataFrame:
    """Where lines of the given ``key`` column may stand: ``key``, and their place or their words, ``plain`` and ``short``."""
    sieve = Sieve.of(keys)
    names = ["key", "plain", "short"] if with_words else ["key", "doc_id", "line"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in W.blocks(batches):
            words = W.split_words(block, W.ALPHANUMERIC)
            texts, lines, starts, sizes, hashes = _lines(words, min_words)
            hit = np.flatnonzero(sieve.passes(hashes))
            if not len(hit):
                continue
            if with_words:
                found = [_plain(words, starts[hit], sizes[hit]), _short(words, starts[hit], sizes[hit])]
            else:
                found = [batch.column("doc_id").take(pa.array(texts[hit])), pa.array(lines[hit].astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[hit].view(np.int64)), *found], names)

    return docs.select("doc_id", "text").mapInArrow(read, "key long, plain string, short string" if with_words else "key long, doc_id long, line int")


def line_words(docs: DataFrame, keys: DataFrame, min_words: int) -> DataFrame:
    """The words of each line in the ``key`` column, once."""
    wanted = keys.distinct()
    found = occurrences(docs, wanted, min_words, with_words=True).groupBy("key").agg(F.first("plain").alias("plain"), F.first("short").alias("short"))
    return found.join(wanted, "key", "left_semi")


def meeting_lines(lines: DataFrame, similar: str) -> DataFrame:
    """Lines (``node``) under every posted run (``value``) that several have, the most frequent first.

    ``near`` lists those of the run's hubs that are ``similar`` to the line.
    """
    posted = lines.select("key", F.explode("runs").alias("value"))
    shared = posted.withColumn("holders", F.count("*").over(Window.partitionBy("value"))).where("holders > 1")
    known = shared.join(lines.select("key", "n", "size", "odd_a", "odd_b"), "key").withColumnRenamed("key", "node")
    return near_hubs(known, [F.desc("n"), F.col("node")], ["size", "odd_a", "odd_b"], similar).drop("n")


def verified(pairs: DataFrame, plain: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Those pairs of lines whose edit similarity over words is enough."""
    allowed = f"cast(floor({1 - similarity!r}D * greatest(length(a_plain), length(b_plain)) + 1e-9) as int)"
    return scratch.keep(
        pairs.join(plain.select(F.col("key").alias("a"), F.col("plain").alias("a_plain")), "a")
        .join(plain.select(F.col("key").alias("b"), F.col("plain").alias("b_plain")), "b")
        .where(F.expr(f"levenshtein(a_plain, b_plain, {allowed}) >= 0"))
        .select("a", "b")
    )


def similar_groups(docs: DataFrame, lines: DataFrame, min_words: int, similarity: float, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` of all lines that similar lines link with others."""
    allowed = f"floor({1 - similarity!r}D * greatest(a.size, b.size) + 1e-9)"
    similar = f"abs(a.size - b.size) <= {allowed} and bit_count(a.odd_a ^ b.odd_a) + bit_count(a.odd_b ^ b.odd_b) <= 2 * {allowed}"
    met = scratch.keep(meeting_lines(lines, similar))
    hubs = scratch.keep(met.select(F.explode("near").alias("a"), F.col("node").alias("b")).distinct())
    words = scratch.keep(line_words(docs, hubs.select(F.explode(F.array("a", "b")).alias("key")), min_words))
    groups = scratch.keep(connected_components(verified(hubs, words, similarity, scratch), scratch))
    left = scratch.keep(open_values(met.drop("near"), groups))
    words = scratch.keep(line_words(docs, left.select(F.col("node").alias("key")), min_words))
    known = left.join(words.select(F.col("key").alias("node"), "short"), "node")
    # Many lines of a crowd are only just too different, so their words are compared before pairs are formed.
    close = f"{similar} and levenshtein(a.short, b.short, cast({allowed} as int)) >= 0"
    more = verified(open_pairs(known, groups, close), words, similarity, scratch)
    return connected_components(groups.toDF("a", "b").union(more), scratch) if more.take(1) else groups


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``lines``: the numbers of its lines that stand elsewhere before."""
    scratch = Scratch(docs.sparkSession, "line-dedup")
    lines = scratch.keep(different_lines(docs, min_words, similarity))
    groups = similar_groups(docs, lines, min_words, similarity, scratch)
    grouped = lines.join(groups, lines["key"] == groups["node"], "left").where("n > 1 or component is not null").select("key", "first", F.coalesce("component", "key").alias("component"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    keepers = scratch.keep(grouped.join(kept, "component").select("key", "kept"))
    again = occurrences(docs, keepers.select("key"), min_words).join(keepers, "key").where(F.struct("doc_id", "line") != F.col("kept"))
    return scratch.keep(again.groupBy("doc_id").agg(F.collect_set("line").alias("lines")))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY, removed: str = "_removed") -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and a last column, named ``removed``, that counts them.

    Lines are parted by \\\\n. All other columns and untouched texts stay as they are;
    a null text stays null. Rows of the same doc_id and text are one document,
    so both keep the same lines. An empty table gives an empty result.
    """
    again = repeated_lines(docs, min_words, similarity)
    lines = again["lines"]

    def rest(parts: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), lines)
        return F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n")

    # The one-element array makes the split text a variable, so it is split once and not for every line.
    cut = F.get(F.transform(F.array(F.split(docs["text"], "\n")), rest), 0)
    text = F.when(lines.isNull(), docs["text"]).otherwise(cut)
    joined = docs.join(again, docs["doc_id"] == again["doc_id"], "left")
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns), F.when(lines.isNull(), 0).otherwise(F.size(lines)).alias(removed))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ``text`` without repeated lines, and how many were cut."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs, removed="n_removed")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with repeated lines cut, columns unchanged.

    Documents that have lost every word are dropped, as all they said stands
    elsewhere. ``n_chars``, where there is such a column, follows the new text.
    """
    removed = "_".join(["removed", *docs.columns])  # longer than any column's name, so it is none of them
    cut = without_repeated_lines(docs, min_words, similarity, removed)
    rest = cut.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    sized = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rest
    return sized.select(*docs.columns)
