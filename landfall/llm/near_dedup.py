"""Near-duplicate documents by MinHash, joined through an inverted index.

Every document gets a signature of ``coordinates`` MinHash values over its word
shingles. Two documents whose shingle sets are similar agree on many of them:

1. Documents with the same shingle set form a class; only classes are compared.
2. Classes are posted under their signature values. To agree on ``m`` of ``k``
   values, two signatures must share one of their ``k - m + 1`` rarest, so only
   those are posted; a value that no other class has needs no posting at all.
3. Pairs that meet under a posted value are counted over their whole
   signatures; the long lists of common values are skipped that way.
4. Pairs with at least ``m`` agreements are confirmed on their full shingle
   sets, and linked documents form groups.

Under a value that very many classes share, each class first meets the few
whose signatures are the most common. Classes that this has not put into one
group are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm import words as W
from landfall.llm.components import connected_components
from landfall.llm.crowds import hub_pairs, open_pairs
from landfall.llm.storage import Scratch

COORDINATES = 32
#: Share of true pairs, just at the similarity asked for, that the match count may miss.
MISSED = 0.001


def least_matches(similarity: float, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """The largest match count that pairs at ``similarity`` reach but for a share ``missed``."""
    below = 0.0
    for m in range(coordinates + 1):
        below += comb(coordinates, m) * similarity**m * (1 - similarity) ** (coordinates - m)
        if below > missed:
            return max(1, m)
    return coordinates


def signatures(docs: DataFrame, shingle_words: int, coordinates: int = COORDINATES) -> DataFrame:
    """Per document: its number of distinct shingles, a 128-bit print of the set, its signature.

    ``low_a`` and ``low_b`` hold four bits of each of the first 32 signature values.

    ``docs`` has ``doc_id`` and ``text``. Without words the signature is empty.
    """
    factors, salts = W.constants(coordinates, 21), W.constants(coordinates, 22)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in W.blocks(batches):
            grams, firsts = W.distinct(*W.shingles(W.split_words(texts, W.SPACED), shingle_words))
            sizes = np.diff(firsts)
            full = np.flatnonzero(sizes)
            at = firsts[full]
            prints = np.zeros((2, len(sizes)), dtype=np.uint64)
            values = np.zeros((len(full), coordinates), dtype=np.uint64)
            if len(full):
                prints[0, full] = np.add.reduceat(grams, at)
                prints[1, full] = np.add.reduceat(W.mix(grams + np.uint64(1)), at)
                for k in range(coordinates):
                    values[:, k] = np.minimum.reduceat((grams ^ salts[k]) * factors[k], at)
                values = W.mix(values + salts)
            low = np.zeros((2, len(sizes)), dtype=np.uint64)
            for k in range(min(coordinates, 32)):
                low[k // 16, full] |= (values[:, k] & np.uint64(15)) << np.uint64(4 * (k % 16))
            lists = np.concatenate([[0], np.cumsum(np.where(sizes > 0, coordinates, 0))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)), W.long_lists(values.ravel(), lists), pa.array(low[0].view(np.int64)), pa.array(low[1].view(np.int64))],
                ["doc_id", "n_shingles", "print_a", "print_b", "signature", "low_a", "low_b"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, print_a long, print_b long, signature array<long>, low_a long, low_b long")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document its distinct shingles, as an ascending list of 64-bit hashes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in W.blocks(batches):
            sets = W.distinct(*W.shingles(W.split_words(texts, W.SPACED), shingle_words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), W.long_lists(*sets)], ["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(gather, "doc_id long, grams array<long>")


def meeting_classes(classes: DataFrame, matches: int, coordinates: int = COORDINATES) -> DataFrame:
    """Classes (``node``) under each of their rarest signature values (``value``) that several have."""
    posted = classes.select("doc_id", F.explode("signature").alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    spare = coordinates - matches + 1
    # Values of one class alone come first in the order of rarity, so each takes one of the places.
    ranked = (
        posted.join(shared, "value")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("held"), F.sum("n").alias("common"))
        .withColumn("places", F.lit(spare - coordinates) + F.size("held"))
        .where("places > 0")
        .select("doc_id", "common", F.explode(F.slice("held", 1, F.col("places"))).alias("post"))
        .select("doc_id", "common", F.col("post.value").alias("value"))
    )
    each = Window.partitionBy("value")
    known = ranked.join(classes.select("doc_id", "n_shingles", "low_a", "low_b"), "doc_id").withColumnRenamed("doc_id", "node")
    return known.withColumns({"place": F.row_number().over(each.orderBy(F.desc("common"), "node")), "holders": F.count("*").over(each)}).where("holders > 1")


def may_agree(matches: int, similarity: float, coordinates: int) -> str:
    """A condition on classes ``a`` and ``b`` that all pairs with enough agreements meet."""
    differ = [f"bit_count((x | shiftrightunsigned(x, 1) | shiftrightunsigned(x, 2) | shiftrightunsigned(x, 3)) & {0x1111111111111111})".replace("x", f"(a.{c} ^ b.{c})") for c in ("low_a", "low_b")]
    return f"least(a.n_shingles, b.n_shingles) >= {similarity!r}D * greatest(a.n_shingles, b.n_shingles) and {' + '.join(differ)} <= {coordinates - matches}"


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, coordinates: int = COORDINATES) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are separated by white space, with A-Z in lower case. Returns a row
    per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest doc_id that links lead to, itself included)
    and ``kept`` (whether that is its own). A text of fewer words than a shingle
    is one shingle. A null, empty or blank text has no shingles and is linked
    with nothing. Repeated rows are copies of one another; an empty table gives
    an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    matches = least_matches(similarity, coordinates)
    signed = scratch.keep(signatures(docs, shingle_words, coordinates))
    key = ["print_a", "print_b", "n_shingles"]
    classes = scratch.keep(signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("signature", "low_a", "low_b"))))
    met = scratch.keep(meeting_classes(classes, matches, coordinates))
    side = classes.select("doc_id", "n_shingles", "signature")
    left, right = (side.select(*(F.col(c).alias(f"{p}_{c}") for c in side.columns)) for p in "ab")
    agreeing = F.aggregate(F.zip_with("a_signature", "b_signature", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    small, large = F.least("a_n_shingles", "b_n_shingles"), F.greatest("a_n_shingles", "b_n_shingles")

    def links(pairs: DataFrame) -> DataFrame:
        counted = scratch.keep(
            pairs.join(left, F.col("a") == F.col("a_doc_id"))
            .join(right, F.col("b") == F.col("b_doc_id"))
            .where(small >= F.lit(similarity) * large)
            .where(agreeing >= matches)
            .select("a", "b")
        )
        return scratch.keep(confirm(docs, counted, shingle_words, similarity, scratch))

    similar = may_agree(matches, similarity, coordinates)
    found = scratch.keep(connected_components(links(hub_pairs(met, similar)), scratch))
    more = links(open_pairs(met, found, similar))
    if more.take(1):
        found = connected_components(found.toDF("a", "b").union(more), scratch)
    labels = (
        classes.select(*key, F.col("doc_id").alias("node"), "copies")
        .join(found, "node", "left")
        .where("copies > 1 or component is not null")
        .select(*key, F.coalesce("component", "node").alias("component"))
    )
    return signed.join(labels, key, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def confirm(docs: DataFrame, pairs: DataFrame, shingle_words: int, similarity: float, scratch: Scratch) -> DataFrame:
    """Those pairs whose full shingle sets reach the similarity."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The ids grow with the corpus, so texts meet them in a shuffle at every size.
    texts = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi")
    sets = scratch.keep(shingle_sets(texts, shingle_words).dropDuplicates(["doc_id"]))
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    union = F.size("a_grams") + F.size("b_grams") - shared
    percent = round(100 * similarity)
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("a_grams")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("b_grams")), "b")
        .where(100 * shared >= percent * union)
        .select("a", "b")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=3, similarity=0.85)


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group, columns unchanged.

    The document with the smallest doc_id stays; of rows with the same doc_id and
    text, one does. Documents without words all stay.
    """
    groups = near_duplicates(docs, shingle_words, similarity)
    others = groups.where("not kept").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, docs["doc_id"] == others["_other"], "left_anti").dropDuplicates(["doc_id", "text"])
