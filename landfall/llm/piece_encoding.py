"""SentencePiece encoding and decoding as shortest paths through a lattice of pieces.

A text is cut into words, each with the space before it. All substrings of a
word up to the longest piece are joined to the piece table; the hits are edges
from their start to their end, and a Viterbi fold finds the path of the highest
score. Characters without a piece are spelt in byte pieces, so decoding gives
back every text exactly.

:func:`encode_words` does this relationally, a row per substring and edge, once for
each different word of all texts. :func:`write_vocabulary` deals the words and their
ids out to the partitions of the texts that have them, and each task looks its words
up there. If a table is dealt to tasks in another way when it is read again, a task
takes the words that it misses through the same lattice itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import sentencepiece
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from landfall.llm import words as W
from landfall.session import run_folder
from landfall.sources.files import _arrow_uri

MODEL_FILE = "piece_bpe_32k.model"
#: A word of more bytes is encoded in parts.
WORD_BYTES = 48
BYTE_SCORE = -32.0
#: Edges that are folded together.
EDGES = 1 << 17
#: A task that has added more words than this starts anew from its vocabulary.
MOST_WORDS = 1 << 20


@dataclass
class Pieces:
    """The piece table: texts as bytes, ids and scores, and the ids of the 256 byte pieces."""

    texts: list[bytes]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file. Scores follow Zipf's law for the piece's rank: a merge
        model stores only ranks, whose sums would favour no natural reading."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        spelt = [i for i in every if model.is_byte(i)]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        texts = [model.id_to_piece(i).replace("▁", " ").encode() for i in plain]
        single = [k for k, t in enumerate(texts) if len(t) > 0 and not t.startswith(b"  ") and len(t) <= WORD_BYTES]
        ids = np.array(plain)[single]
        return cls([texts[k] for k in single], ids, -np.log(ids), np.array(spelt))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = zip((t.decode() for t in self.texts), self.ids.tolist(), self.scores.tolist(), strict=True)
        return spark.createDataFrame(list(rows), "piece string, id int, score double")


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Each row of ``words`` with the ``ids`` of the best path of its ``word``. Words should be different.

    The join keeps the order of its left side, so the edges of a word follow one another
    and are folded as they come. The first one carries the row.
    """
    longest = max(len(t.decode()) for t in pieces.texts)
    byte_ids = pieces.byte_ids.astype(np.int32)
    placed = words.select(*words.columns, F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    ends = F.explode(F.sequence(F.col("start") + 1, F.least(F.length("word"), F.col("start") + longest)))
    cut = placed.select(*words.columns, "start", ends.alias("end")).withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")))
    first = (F.col("start") == 0) & (F.col("end") == 1)
    edges = cut.join(F.broadcast(pieces.table(words.sparkSession)), "piece", "left").where(F.col("id").isNotNull() | first)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_words(batches):
            ids, counts = table_paths(table, byte_ids)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([table["row"].combine_chunks().drop_null(), lists], ["row", "ids"])

    schema = StructType([StructField("row", words.schema), StructField("ids", ArrayType(IntegerType()))])
    return edges.select(F.when(first, F.struct(*words.columns)).alias("row"), "start", "end", "score", "id").mapInArrow(fold, schema).select("row.*", "ids")


def whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The edges in tables of about ``EDGES`` rows that end with the last edge of a word."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        firsts = np.flatnonzero(batch.column("row").is_valid().to_numpy(zero_copy_only=False))
        if len(firsts) and sum(b.num_rows for b in held) + firsts[-1] >= EDGES:
            yield pa.Table.from_batches([*held, batch.slice(0, firsts[-1])])
            held, batch = [], batch.slice(firsts[-1])
        held.append(batch)
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def table_paths(edges: pa.Table, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best path of each word, as :func:`best_paths` gives it. Edges count characters, paths bytes."""
    rows = edges["row"].combine_chunks()
    data, offsets = W.text_bytes(W.large_strings(rows.drop_null().field("word")))
    owner = np.cumsum(rows.is_valid().to_numpy(zero_copy_only=False)) - 1
    known = edges["id"].is_valid().to_numpy()
    start, end, score, ids = (edges[c].filter(pa.array(known)).to_numpy() for c in ("start", "end", "score", "id"))
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    before = np.searchsorted(characters, offsets[:-1])[owner[known]]
    begin = characters[before + start]
    return best_paths(np.diff(offsets), data, byte_ids, [(begin + owner[known], characters[before + end] - begin, score, ids)])


def best_paths(sizes: np.ndarray, spelt: np.ndarray, byte_ids: np.ndarray, edges: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """The best path through each word of so many bytes: all ids end to end, and how many each word has.

    ``spelt`` has the bytes of all words. A word has a node before each byte and one at its
    end. ``edges`` are arrays of first nodes, lengths, scores and ids; byte pieces come on top.
    """
    base = np.cumsum(sizes + 1) - sizes - 1
    node = W.ranges(base, sizes)
    best = np.full(sizes.sum() + len(sizes), -np.inf)
    best[base] = 0
    back, piece = np.zeros(len(best), dtype=np.int64), np.zeros(len(best), dtype=np.int32)
    edges = [*edges, (node, np.ones(len(node), dtype=np.int64), np.full(len(node), BYTE_SCORE), byte_ids[spelt])]
    begin, length, score, ids = (np.concatenate(x) for x in zip(*edges, strict=True))
    depth = begin - np.repeat(base, sizes + 1)[begin] + length
    # Edges by depth of their end, then by end, the longest first, which wins ties.
    order = np.argsort((depth << 40) | ((begin + length) << 8) | (255 - length))
    begin, score, ids, end = begin[order], score[order], ids[order], (begin + length)[order]
    steps = np.append(np.flatnonzero(np.diff(depth[order], prepend=-1)), len(order))
    for a, b in zip(steps[:-1], steps[1:], strict=True):
        total = best[begin[a:b]] + score[a:b]
        groups = np.flatnonzero(np.diff(end[a:b], prepend=-1))
        most = np.maximum.reduceat(total, groups)
        equal = np.flatnonzero(total == np.repeat(most, np.diff(np.append(groups, b - a))))
        top = a + equal[np.searchsorted(equal, groups)]
        best[end[top]], back[end[top]], piece[end[top]] = most, begin[top], ids[top]
    spans, found, here = np.arange(len(sizes)), [], base + sizes
    while len(spans):
        found.append((spans, piece[here]))
        here = back[here]
        more = here > base[spans]
        spans, here = spans[more], here[more]
    owner = np.concatenate([f[0] for f in found][::-1])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([f[1] for f in found][::-1])[order], np.bincount(owner, minlength=len(sizes))

class Encoder:
    """Encodes texts inside a task: a vocabulary of encoded words, and the lattice for the rest."""

    def __init__(self, pieces: Pieces, vocabulary: pa.Table | None = None) -> None:
        order, self.keys = self._by_hash(pieces.texts)
        self.ids, self.scores = pieces.ids[order].astype(np.int32), pieces.scores[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        self.byte_ids = pieces.byte_ids.astype(np.int32)
        self.lengths = sorted({len(t) for t in pieces.texts}, reverse=True)
        self.learn(vocabulary or pa.table({"word": pa.array([], pa.string()), "ids": pa.array([], pa.list_(pa.int32()))}))
        by_id = dict(zip(pieces.ids.tolist(), pieces.texts, strict=True)) | {int(i): bytes([k]) for k, i in enumerate(pieces.byte_ids)}
        spelt = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.piece_sizes = np.array([len(t) for t in spelt])
        self.piece_bytes = np.frombuffer(b"".join(spelt), dtype=np.uint8)

    def learn(self, vocabulary: pa.Table) -> None:
        """Take another vocabulary: each ``word`` and the ``ids`` of its best path."""
        # Words and paths stay in Arrow and numpy: as Python objects they would take many times the memory.
        data, offsets = W.text_bytes(W.large_strings(vocabulary["word"].combine_chunks()))
        hashes = W.hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        paths = vocabulary["ids"].combine_chunks()
        sizes = pc.list_value_length(paths).to_numpy(zero_copy_only=False).astype(np.int64)
        self.words, self.path_sizes, self.path_starts = hashes[order], sizes[order], (np.cumsum(sizes) - sizes)[order]
        self.paths = paths.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        self.shared, self.most = len(self.paths), len(self.words) + MOST_WORDS

    @staticmethod
    def _by_hash(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(sizes)
        hashes = W.hash_spans(np.frombuffer(b"".join(texts), dtype=np.uint8), ends - sizes, ends) if texts else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        return order, hashes[order]

    def _search(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best path of each span: all ids end to end, and how many each span has."""
        at = W.ranges(starts, sizes)
        node = W.ranges(np.cumsum(sizes + 1) - sizes - 1, sizes)
        left = np.repeat(starts + sizes, sizes) - at
        edges = []
        hashes = W.span_hasher(data)
        for length in self.lengths:
            fits = np.flatnonzero(left >= length)
            keys = hashes(at[fits], at[fits] + length)
            likely = self.maybe[keys >> np.uint64(44)]
            fits, keys = fits[likely], keys[likely]
            place, known = W.find(self.keys, keys)
            edges.append((node[fits[known]], np.full(known.sum(), length), self.scores[place[known]], self.ids[place[known]]))
        return best_paths(sizes, data[at], self.byte_ids, edges)

    def _forget(self) -> None:
        """Back to the vocabulary."""
        keep = self.path_starts < self.shared
        self.words, self.path_starts, self.path_sizes = self.words[keep], self.path_starts[keep], self.path_sizes[keep]
        self.paths = self.paths[: self.shared]

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add words and their paths, so that later blocks find them."""
        where = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, where, hashes)
        self.path_starts = np.insert(self.path_starts, where, len(self.paths) + np.cumsum(counts) - counts)
        self.path_sizes = np.insert(self.path_sizes, where, counts)
        self.paths = np.concatenate([self.paths, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        data, offsets = spaced_texts(texts)
        starts, sizes = word_spans(data, offsets)
        hashes, first, word = np.unique(W.hash_spans(data, starts, starts + sizes), return_index=True, return_inverse=True)
        if len(self.words) > self.most:
            self._forget()
        new = ~W.find(self.words, hashes)[1]
        if new.any():
            ids, n = self._search(data, starts[first[new]], sizes[first[new]])
            self._remember(hashes[new], ids, n)
        place, _ = W.find(self.words, hashes)
        at, counts = self.path_starts[place], self.path_sizes[place]
        pool = self.paths
        ends = np.concatenate([[0], np.cumsum(counts[word])])
        return pool[W.ranges(at[word], counts[word])], np.diff(ends[np.searchsorted(starts, offsets)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of each text, end to end, and their offsets."""
        sizes = self.piece_sizes[ids]
        data = self.piece_bytes[W.ranges((np.cumsum(self.piece_sizes) - self.piece_sizes)[ids], sizes)]
        offsets = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        full = np.diff(offsets) > 0
        return np.delete(data, offsets[:-1][full]), offsets - np.concatenate([[0], np.cumsum(full)])


def spaced_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, each with a space before it, and their offsets. Empty texts stay empty."""
    plain, offsets = W.text_bytes(texts)
    full = np.diff(offsets) > 0
    return np.insert(plain, offsets[:-1][full], 32), offsets + np.concatenate([[0], np.cumsum(full)])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of every word: cut before spaces, around line breaks and between texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = (data == 32) | (data == 10)
    new[1:] |= data[:-1] == 10
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(new)
    inside = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    part = np.flatnonzero((inside > 0) & (inside % (WORD_BYTES - 3) == 0))
    for _ in range(3):  # on to the start of a character
        part = part + ((data[np.minimum(part, len(data) - 1)] & 0xC0) == 0x80)
    new[part[part < len(data)]] = True
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(data)))


def partition_words(docs: DataFrame) -> DataFrame:
    """Each different ``word`` of each partition (``part``) of ``docs``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(0, dtype=np.uint64)
        for _, texts in W.blocks(batches):
            data, offsets = spaced_texts(texts)
            starts, sizes = word_spans(data, offsets)
            hashes, first = np.unique(W.hash_spans(data, starts, starts + sizes), return_index=True)
            new = ~W.find(seen, hashes)[1]
            seen = np.insert(seen, np.searchsorted(seen, hashes[new]), hashes[new])
            starts, sizes = starts[first[new]], sizes[first[new]]
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            found = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(data[W.ranges(starts, sizes)]))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sizes), part, dtype=np.int32)), found], ["part", "word"])

    return docs.select("doc_id", "text").mapInArrow(cut, "part int, word string")


def write_vocabulary(docs: DataFrame, pieces: Pieces) -> str:
    """Encode every different word of ``docs`` relationally, once. Returns a new folder with the words and ids of each partition."""
    words = partition_words(docs).repartition("word").groupBy("word").agg(F.collect_list("part").alias("parts"))
    folder = run_folder(docs.sparkSession, "vocabulary")
    encoded = encode_words(words, pieces).select(F.explode("parts").alias("part"), "word", "ids")
    encoded.repartition("part").write.partitionBy("part").option("compression", "zstd").parquet(folder)
    return folder


def read_vocabulary(folder: str, part: int) -> pa.Table | None:
    """The words and ids of one partition, None if it has no words."""
    filesystem, root = pafs.FileSystem.from_uri(_arrow_uri(folder))
    path = f"{root}/part={part}"
    if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    return pq.read_table(path, filesystem=filesystem, columns=["word", "ids"], partitioning=None)


def encode_documents(docs: DataFrame, encoder: Encoder, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``ids``, and ``restored``: whether decoding gave the same text.

    A null or empty text has no ids and counts as restored. ``vocabulary`` is the
    folder that :func:`write_vocabulary` made for ``docs``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = read_vocabulary(vocabulary, TaskContext.get().partitionId()) if vocabulary else None
        if known is not None:
            encoder.learn(known)
        for batch, texts in W.blocks(batches):
            ids, counts = encoder.encode(texts)
            plain, offsets = W.text_bytes(texts)
            data, ends = encoder.decode(ids, counts)
            same = np.diff(ends) == np.diff(offsets)
            if same.all():
                wrong = np.flatnonzero(plain != data)
                same[np.unique(np.searchsorted(offsets, wrong, side="right") - 1)] = False
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), lists, pa.array(same)], ["doc_id", "n_bytes", "ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_bytes long, ids array<int>, restored boolean")


def encode_corpus(docs: DataFrame, model_path: str) -> DataFrame:
    """:func:`encode_documents` with every word of ``docs`` encoded relationally first."""
    pieces = Pieces.load(model_path)
    return encode_documents(docs, Encoder(pieces), write_vocabulary(docs, pieces))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with the model in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
