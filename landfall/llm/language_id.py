"""Language identification by known words, backing off to ever shorter character runs.

A word that the training texts hold is scored by the logarithm of its frequency
in each language. An unseen word is scored by its runs of ``LONGEST`` characters
that are known, or else by shorter runs. A text's language is the one with the
highest sum over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import words as W
from landfall.llm.samples import fold, labelled_texts

#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 8_000
LONGEST = 4
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Ascending hashes of words (size 0) and character runs, with log frequencies per language."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def score(self, words: W.Words) -> np.ndarray:
        """Sums of the words' log frequencies: a row per text, a column per language."""
        keys, logs = self.tables[0]
        at, known = W.find(keys, words.hashes)
        scores = np.zeros((len(at), len(self.languages)))
        scores[known] = logs[at[known]]
        left = np.flatnonzero(~known)
        for size in range(LONGEST, 0, -1):
            if not len(left):
                break
            keys, logs = self.tables[size]
            grams, counts = W.char_grams(words, left, size)
            at, known = W.find(keys, grams)
            hits = W.sums_by(known.astype(float), counts)
            values = np.where(known[:, None], logs[at], 0) if len(keys) else np.zeros((len(at), len(self.languages)))
            total = W.sums_by(values, counts)
            found = hits > 0.5
            scores[left[found]] = total[found] / hits[found, None]
            left = left[~found]
        return W.sums_by(scores, words.counts)


def count_features(texts: DataFrame) -> DataFrame:
    """How often each word and character run occurs in texts of each ``label``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in W.blocks(batches):
            words = W.split_words(text, W.LETTERS)
            row = np.repeat(np.arange(len(text)), words.counts)
            everything = np.arange(len(row))
            for size in range(LONGEST + 1):
                keys, rows = words.hashes, row
                if size:
                    keys, counts = W.char_grams(words, everything, size)
                    rows = np.repeat(row, counts)
                names, codes = np.unique(batch.column("label").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                for code, name in enumerate(names):
                    found, n = np.unique(keys[codes[rows] == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), size, np.int32)), pa.array(found.view(np.int64)), pa.array([str(name)] * len(found), pa.string()), pa.array(n.astype(np.int64))],
                        ["size", "key", "label", "n"],
                    )

    return texts.mapInArrow(count, "size int, key long, label string, n long").groupBy("size", "key", "label").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model from the texts and ``lang`` of at most ``sample_rows`` documents; None without any.

    Words and runs that the sample holds only once are left to the back-off.
    """
    texts = labelled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), sample_rows)
    counts = count_features(texts)
    seen = counts.groupBy("size", "key").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("by"), F.sum("n").alias("total")).where("total > 1")
    rows = seen.select("size", "key", F.map_keys("by").alias("names"), F.map_values("by").alias("n")).toArrow()
    if not rows.num_rows:
        return None
    sizes, keys = rows["size"].to_numpy(), rows["key"].to_numpy().view(np.uint64)
    names = rows["names"].combine_chunks()
    languages, codes = np.unique(names.flatten().to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    table = np.zeros((rows.num_rows, len(languages)))
    table[np.repeat(np.arange(rows.num_rows), names.value_lengths().to_numpy()), codes] = rows["n"].combine_chunks().flatten().to_numpy()
    tables = {}
    for size in range(LONGEST + 1):
        own = np.flatnonzero(sizes == size)
        own = own[np.argsort(keys[own])]
        smooth = table[own] + 0.5
        tables[size] = keys[own], np.log(smooth / np.maximum(smooth.sum(axis=0), 1)).astype(np.float32)
    return LanguageModel([str(x) for x in languages], tables)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs`` (``doc_id``, ``text``).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text where there is no model. Languages that tie give the first by name.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in W.blocks(batches):
            if model is None:
                names, chance = [UNKNOWN] * len(text), np.zeros(len(text))
            else:
                scores = model.score(W.split_words(text, W.LETTERS))
                best = scores.argmax(axis=1)
                chance = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                letters = batch.column("letters").to_numpy(zero_copy_only=False)
                names = [model.languages[k] if has else UNKNOWN for k, has in zip(best, letters, strict=True)]
                chance = np.where(letters, chance, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(chance)], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = fold("doc_id", 3) == 1
    return identify(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
