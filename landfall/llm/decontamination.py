"""Benchmark decontamination: find short test items inside long documents.

An item is found in a document that holds a given share of its word shingles.
As documents may be any length, similarity between the two says little; the
search samples each item instead and looks for the sample in the documents:

1. Items are partitioned by size, in powers of two. Each partition has a MinHash
   sketch length: so many of an item's lowest shingle hashes that a document
   with the share asked for must hold one of them. Nothing is missed.
2. One pass over the documents keeps those with a shingle from any sketch, and
   of their shingles those that any item has. Two bit tables of fixed size do
   the sifting; a false hit there costs a row and changes no result.
3. A join on the sketch values gives the candidate pairs.
4. Each pair is verified by the exact share of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import words as W
from landfall.llm.sieve import Sieve
from landfall.llm.storage import Scratch

SHINGLE_WORDS = 5
CONTAINED = 0.8


def benchmark_items(benchmark: DataFrame, shingle_words: int, contained: float) -> DataFrame:
    """Items with different shingle sets: ``item_id`` (the smallest of equal ones), ``grams``, ``sketch``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in W.blocks(batches):
            sets = W.distinct(*W.shingles(W.split_words(texts, W.ALPHANUMERIC), shingle_words))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), W.long_lists(*sets)], ["item_id", "grams"])

    items = benchmark.select("item_id", "text").mapInArrow(gather, "item_id long, grams array<long>")
    partition = F.pow(F.lit(2), F.ceil(F.log2(F.size("grams"))))
    length = (partition - F.ceil(partition * contained - 1e-9) + 1).cast("int")
    different = items.where(F.size("grams") > 0).groupBy("grams").agg(F.min("item_id").alias("item_id"))
    return different.select("item_id", "grams", F.slice("grams", 1, length).alias("sketch"))


def _sift(docs: DataFrame, sketched: Sieve, held: Sieve, shingle_words: int) -> DataFrame:
    """Documents that may hold a sketch value: ``hits`` on sketches and ``grams`` that items may have."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in W.blocks(batches):
            grams, firsts = W.shingles(W.split_words(texts, W.ALPHANUMERIC), shingle_words)
            known = held.passes(grams)
            text = np.repeat(np.arange(len(texts)), np.diff(firsts))[known]
            grams = grams[known]
            hit = sketched.passes(grams)
            rows = np.unique(text[hit])
            if not len(rows):
                continue
            lists = []
            for chosen in (hit, np.isin(text, rows)):
                own = text[chosen]
                lists.append(W.long_lists(*W.distinct(grams[chosen], np.append(np.searchsorted(own, rows), len(own)))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *lists], ["doc_id", "hits", "grams"])

    return docs.select("doc_id", "text").mapInArrow(sift, "doc_id long, hits array<long>, grams array<long>")


def find_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS, contained: float = CONTAINED) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Words are runs of letters and digits, A-Z in lower case. Returns ``doc_id``,
    ``item_id``, ``n_shingles`` (of the item), ``n_shared`` and ``containment``, a row
    for each pair with at least the share ``contained``. Items with the same
    shingles are reported once, under the smallest id, and repeated documents
    once. Items of fewer words than a shingle are found only in documents of
    just those words. Null and empty texts on either side match nothing.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = scratch.keep(benchmark_items(benchmark, shingle_words, contained))
    found = scratch.keep(_sift(docs, Sieve.of(items.select(F.explode("sketch"))), Sieve.of(items.select(F.explode("grams"))), shingle_words))
    sketches = items.select("item_id", F.explode("sketch").alias("value"))
    pairs = found.select("doc_id", F.explode("hits").alias("value")).join(sketches, "value").select("doc_id", "item_id").distinct()
    shared = F.size(F.array_intersect("grams", "item_grams"))
    return (
        pairs.join(items.select("item_id", F.col("grams").alias("item_grams")), "item_id")
        .join(found.select("doc_id", "grams"), "doc_id")
        .select("doc_id", "item_id", F.size("item_grams").cast("long").alias("n_shingles"), shared.cast("long").alias("n_shared"))
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.max("n_shared").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= contained)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged."""
    held = find_items(docs, benchmark).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(held, docs["doc_id"] == held["_held"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
