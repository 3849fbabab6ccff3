"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before has kept. Its result is
written before the next one starts, so a lost executor or a failed stage never
costs more than that stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import decontamination, line_dedup, near_dedup, piece_encoding, quality_rules
from landfall.llm.storage import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rule and the decision list learned from labels."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier document or further up."""
    return line_dedup.drop_repeated_lines(docs)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    return piece_encoding.encode_corpus(docs, model)


STAGES = [
    ("quality_rules", good_documents),
    ("line_dedup", fresh_lines),
    ("near_dedup", different_documents),
    ("decontamination", clean_of_benchmarks),
    ("piece_encoding", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
