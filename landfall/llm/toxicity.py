"""Toxicity scores from subword embeddings and a linear softmax, trained together.

A word is the mean of the vectors of itself and its character runs, so a
misspelling that was never seen shares most vectors with the word it hides. A
passage is the mean of its words, and a linear softmax over that mean gives the
two classes. Vectors and softmax are trained jointly by gradient descent.

Labels mark whole documents, but insults sit in single passages. Training
therefore picks, of each toxic document, the passage that looks worst so far,
and a document's score is that of its worst passage. Every word of a text lies
in a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import words as W
from landfall.llm.samples import fold, labelled_texts

#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 8_000
PASSAGE_WORDS = 10
BUCKET_BITS = 18
DIMENSIONS = 4
RUNS = (3, 4, 5)
#: Subwords of less than one in this many training texts have no vector, within these bounds.
RAREST = 100
LEAST_TEXTS, ENOUGH_TEXTS = 5, 20
TOXIC_FROM = 0.3


def read_words(texts: pa.Array) -> W.Words:
    """The words of each text, with a word that is said again and again taken once."""
    words = W.split_words(texts, W.ALPHANUMERIC)
    fresh = np.ones(len(words.hashes), dtype=bool)
    fresh[1:] = words.hashes[1:] != words.hashes[:-1]
    fresh[words.firsts[:-1][words.counts > 0]] = True
    firsts = np.concatenate([[0], np.cumsum(fresh)])[words.firsts]
    return W.Words(words.data, words.hashes[fresh], words.starts[fresh], words.ends[fresh], firsts, words.offsets)


def subwords(words: W.Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of each chosen word and of its character runs, and how many each word has."""
    parts = [(words.hashes[chosen], np.ones(len(chosen), dtype=np.int64))]
    parts += [W.char_grams(words, chosen, size) for size in RUNS]
    owners = np.concatenate([np.repeat(np.arange(len(chosen)), n) for _, n in parts])
    order = np.argsort(owners, kind="stable")
    keys = np.concatenate([k for k, _ in parts])[order]
    return (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.bincount(owners, minlength=len(chosen))


def passages(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths in words of the consecutive passages of texts, and how many each text has."""
    pieces = -(-counts // PASSAGE_WORDS)
    lengths = np.full(pieces.sum(), PASSAGE_WORDS)
    full = pieces > 0
    lengths[np.cumsum(pieces)[full] - 1] = (counts - (pieces - 1) * PASSAGE_WORDS)[full]
    return lengths, pieces


class _Descent:
    """Gradient descent with momentum and a step size of its own for each component.

    Steps are damped relative to the array's largest gradients, so subwords of a
    few texts move little while those that many toxic passages share move most.
    """

    def __init__(self, *arrays: np.ndarray, rate: float, damping: float) -> None:
        self.arrays, self.rate, self.damping = arrays, rate, damping
        self.moments = [(np.zeros_like(a), np.zeros_like(a)) for a in arrays]

    def update(self, *gradients: np.ndarray) -> None:
        for array, (mean, square), g in zip(self.arrays, self.moments, gradients, strict=True):
            mean += 0.3 * (g - mean)
            square += 0.1 * (g * g - square)
            array -= self.rate * mean / (np.sqrt(square) + self.damping * np.sqrt(square.max(initial=1e-30)))


class _Bags:
    """Means of members over consecutive bags, and the way back for gradients."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray, n_members: int, over: np.ndarray | None = None) -> None:
        """``over``: what to divide each bag's sum by, if not its size."""
        self.members, self.sizes, self.n_members = members, sizes, n_members
        self.over = (sizes if over is None else over)[:, None]
        self.bag = np.repeat(np.arange(len(sizes)), sizes)

    def means(self, values: np.ndarray) -> np.ndarray:
        return W.sums_by(values[self.members], self.sizes) / self.over

    def back(self, gradients: np.ndarray) -> np.ndarray:
        each = (gradients / self.over)[self.bag]
        return np.stack([np.bincount(self.members, each[:, d], self.n_members) for d in range(each.shape[1])], axis=1)


def _first_of_each(owner: np.ndarray, rank: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` places of each owner, lowest rank first; ``owner`` ascends."""
    order = np.lexsort((rank, owner))
    sizes = np.bincount(owner)
    sizes = sizes[sizes > 0]
    return order[np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < most]


def _vocabulary(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All word hashes and their number in each text; subwords of each distinct word, by hash, and their number.

    Texts are read in blocks, so only hashes and the distinct words' subwords are held.
    """
    hashes, sizes, new, keys, counts = [], [], [], [], []
    seen = np.zeros(0, dtype=np.uint64)
    for _, block in W.blocks(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])])):
        words = read_words(block)
        hashes.append(words.hashes)
        sizes.append(words.counts)
        found, first = np.unique(words.hashes, return_index=True)
        fresh = ~W.find(seen, found)[1]
        own, n = subwords(words, first[fresh])
        new.append(found[fresh])
        keys.append(own)
        counts.append(n)
        seen = np.union1d(seen, found)
    counts, keys = np.concatenate(counts), np.concatenate(keys)
    order = np.argsort(np.concatenate(new))
    return np.concatenate(hashes), np.concatenate(sizes), keys[W.ranges((np.cumsum(counts) - counts)[order], counts[order])], counts[order]


def train(texts: list[str], labels: np.ndarray, rounds: int = 5, steps: int = 16, rate: float = 0.5, damping: float = 0.1, seed: int = 5) -> tuple[np.ndarray, float]:
    """Each subword's pull towards the toxic class, and the bias of that class.

    Both follow from the trained vectors and softmax: as a passage is a mean, its
    log-odds are the mean of its subwords' products with the softmax weights.
    """
    hashes, text_words, keys, counts = _vocabulary(texts)
    _, word = np.unique(hashes, return_inverse=True)
    key_word = np.repeat(np.arange(len(counts)), counts)
    in_texts = np.bincount(np.unique(np.repeat(np.arange(len(texts)), text_words) * len(counts) + word) % len(counts), minlength=len(counts))
    least = min(max(len(texts) // RAREST, LEAST_TEXTS), ENOUGH_TEXTS)
    common = (np.bincount(keys, in_texts[key_word], 1 << BUCKET_BITS) >= least)[keys]
    keys, known = keys[common], np.bincount(key_word[common], minlength=len(counts))
    key_starts = np.cumsum(known) - known
    lengths, pieces = passages(text_words)
    owner = np.repeat(np.arange(len(texts)), pieces)
    starts = np.cumsum(lengths) - lengths
    rng = np.random.default_rng(seed)
    vectors = np.zeros((1 << BUCKET_BITS, DIMENSIONS))
    softmax = rng.normal(0, 1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    toxic = labels[owner] == 1
    chosen = _first_of_each(owner, rng.random(len(owner)), 4)
    for _ in range(rounds):
        n = lengths[chosen]
        tokens = word[W.ranges(starts[chosen], n)]
        held, tokens = np.unique(tokens, return_inverse=True)
        sizes = known[held]
        used, own_keys = np.unique(keys[W.ranges(key_starts[held], sizes)], return_inverse=True)
        bags = _Bags(tokens, n, len(held)), _Bags(own_keys, sizes, len(used), counts[held])
        target = np.eye(2)[labels[owner[chosen]]]
        weight = (target / (2 * np.maximum(target.sum(axis=0), 1))).sum(axis=1, keepdims=True)
        own_vectors = vectors[used]
        descent = _Descent(own_vectors, softmax, bias, rate=rate, damping=damping)
        for _ in range(steps):
            means = bags[0].means(bags[1].means(own_vectors))
            logits = means @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - target) * weight
            to_vectors = bags[1].back(bags[0].back(error @ softmax.T))
            descent.update(to_vectors, means.T @ error, error.sum(axis=0))
        vectors[used] = own_vectors
        pull = W.sums_by((vectors @ (softmax[:, 1] - softmax[:, 0]))[keys], known) / counts
        odds = W.sums_by(pull[word], lengths) / lengths
        # The worst passage of each document: what makes a toxic text toxic, and the clean ones hardest to tell.
        clean = np.flatnonzero(~toxic)
        chosen = np.concatenate([_first_of_each(owner, -odds, 1), rng.permutation(clean)[: len(texts)]])
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float] | None:
    """A model from at most ``sample_rows`` documents with a ``label``; None if either class is missing."""
    rows = labelled_texts(docs, labels, sample_rows).where("text is not null").toArrow()
    marks = (rows["label"].to_numpy() > 0).astype(int)
    if not 0 < marks.sum() < len(marks):
        return None
    return train(rows["text"].to_pylist(), marks)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float] | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    Null texts and texts without words score 0, as do all texts without a model.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in W.blocks(batches):
            worst = np.zeros(len(texts))
            if model is not None:
                table, bias = model
                words = read_words(texts)
                _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
                keys, counts = subwords(words, first)
                pull = W.sums_by(table[keys].astype(float), counts) / np.maximum(counts, 1)
                lengths, pieces = passages(words.counts)
                odds = W.sums_by(pull[word], lengths) / lengths + bias
                full = np.flatnonzero(pieces)
                if len(full):
                    top = np.maximum.reduceat(odds, (np.cumsum(pieces) - pieces)[full])
                    worst[full] = 1 / (1 + np.exp(-np.clip(top, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(worst)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    held_out = fold("doc_id", 4) == 2
    scored = score_toxicity(docs, fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
