"""Token ids in compact binary files that give single documents back quickly.

Documents are compressed one by one, so a reader can take one without its
neighbours. Short documents would compress badly that way; a Zstandard
dictionary, trained on the ids of a sample and shared by all files, makes up for it.

A folder holds

- ``dictionary``: the shared dictionary;
- ``*.tokens``: a header (magic number, bytes per id, SHA-256 of the dictionary),
  one frame per document, then an index (doc_id, end of the frame, number of ids;
  64 bits each) and a trailer (number of documents, magic number);
- ``files``: a Parquet table that lists each file with its first and last doc_id and
  its number of documents and ids.

Files hold ascending doc_ids and don't overlap. A task gives each file a name of its own
and reports it in the list, so what a lost or repeated task has left is never read.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import words as W
from landfall.session import qualified, run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
MAGIC = b"LFTOKEN1"
#: The dictionary is trained on at most so many documents of at most so many bytes.
SAMPLED = 2000
SHORT = 8192
DICTIONARY_BYTES = 1 << 16
#: Bytes of text that are encoded together: the more there are, the more words repeat.
BLOCK_BYTES = 1 << 21
#: Bytes that a task may keep of encoded words.
REMEMBERED = 1 << 27
_MARKS = ~W.byte_class(b",.;:!?'\"()-")
_LETTERS = ~W.byte_class(bytes([*range(65, 91), *range(97, 123)]))
_INDEX = np.dtype([("doc_id", "<i8"), ("end", "<u8"), ("n_tokens", "<u8")])
_HEADER = len(MAGIC) + 1 + 32
_TRAILER = 8 + len(MAGIC)


class Encoder:
    """A tokenizer that encodes each different word once and remembers it.

    A byte-level tokenizer first cuts a text into words and encodes each by
    itself. Where such a cut is certain, words can be encoded apart from their
    texts with the same result. Tokenizers of another kind get whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark runs a task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        cutter = parts["pre_tokenizer"] or {}
        special = pa.array([t["content"] for t in parts["added_tokens"]], pa.large_string())
        by_words = parts["normalizer"] is None and cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter["add_prefix_space"]
        self.by_words = by_words and len(word_starts(*W.text_bytes(special))) == len(special)
        self.known: dict[int, bytes] = {}
        self.held = 0

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        data, offsets = W.text_bytes(texts)
        if not self.by_words or not len(data):
            return [np.frombuffer(ids, dtype="<u4") for ids in self._encoded(texts.to_pylist())]
        starts = word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, first, place = np.unique(W.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        at = first[new]
        for i, ids in zip(new, self._encoded(W.span_strings(data, starts[at], ends[at]).to_pylist()), strict=True):
            self.known[keys[i]] = ids
            self.held += len(ids) + 150
        found = [self.known[key] for key in keys]
        sizes = np.array([len(ids) for ids in found]) // 4
        ids = np.frombuffer(b"".join(found), dtype="<u4")[W.ranges((np.cumsum(sizes) - sizes)[place], sizes[place])]
        total = np.concatenate([[0], np.cumsum(sizes[place])])[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(total[:-1].tolist(), total[1:].tolist(), strict=True)]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer is sure to start a new word.

    That is at each text's start, at a single space between two visible
    characters, and at a punctuation mark after a letter. Of the characters
    beyond ASCII only U+00C0 to U+00FF count as visible; others just don't cut.
    """
    cut = np.zeros(len(data), dtype=bool)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    visible = (data > 32) & (data < 127)
    lead = data == 0xC3
    ends_visible = visible.copy()
    ends_visible[1:] |= lead[:-1]
    cut[1:-1] |= (data[1:-1] == 32) & ends_visible[:-2] & (visible | lead)[2:]
    cut[1:] |= _MARKS[data[1:]] & _LETTERS[data[:-1]]
    return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _ids(texts: pa.Array, definition: str, end_id: int | None) -> Iterator[np.ndarray]:
    last = [] if end_id is None else [end_id]
    for ids in _encoder(definition).encode(texts):
        yield np.append(ids, np.array(last, dtype=np.uint32))


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return pafs.FileSystem.from_uri(path)


def train_dictionary(docs: DataFrame, definition: str, end_id: int | None, id_bytes: int) -> bytes:
    """A dictionary for the ids of short documents, from at most ``SAMPLED`` of them, chosen by a hash of their id."""
    # A share that gives a few times as many as needed keeps the task that picks them small.
    share = min(1.0, 10 * SAMPLED / max(docs.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.lit(int(share * (1 << 40)))
    short = docs.where(drawn & F.octet_length("text").between(1, SHORT)).select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in W.blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array([i.astype(f"<u{id_bytes}").tobytes() for i in _ids(texts, definition, end_id)], pa.binary())], ["ids"])

    samples = short.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLED).mapInArrow(encode, "ids binary").toArrow()["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to learn from, so they are the dictionary themselves
        return b"".join(samples)[:DICTIONARY_BYTES] or b"\0" * 8


def write_tokens(docs: DataFrame, definition: str, folder: str, end_id: int | None = None) -> None:
    """Encode every whole text and write the ids to a new ``folder`` in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. ``definition``
    is the content of a tokenizer's JSON file; ``end_id`` is appended to each
    document. A null text is an empty one. Repeated rows are written each time, a
    null doc_id counts as the smallest number, and an empty table gives a folder without documents.
    """
    spark = docs.sparkSession
    folder = qualified(spark, folder)
    highest = max([*Tokenizer.from_str(definition).get_vocab().values(), end_id or 0])
    id_bytes = 2 if highest < 1 << 16 else 4
    docs = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "text")
    dictionary = train_dictionary(docs, definition, end_id, id_bytes)
    filesystem, root = _open(folder)
    filesystem.create_dir(root)
    with filesystem.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = W.blocks(batches, size=BLOCK_BYTES)
        first = next(rows, None)
        if first is None:
            return
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
        name = f"{uuid.uuid4().hex}.tokens"
        filesystem, root = _open(folder)
        ids, ends, sizes, end = [], [], [], _HEADER
        with filesystem.open_output_stream(f"{root}/{name}") as out:
            out.write(MAGIC + bytes([id_bytes]) + hashlib.sha256(dictionary).digest())
            while first is not None:
                batch, texts = first
                for tokens in _ids(texts, definition, end_id):
                    frame = compressor.compress(tokens.astype(f"<u{id_bytes}").tobytes())
                    out.write(frame)
                    end += len(frame)
                    ends.append(end)
                    sizes.append(len(tokens))
                ids.append(batch.column("doc_id").to_numpy())
                first = next(rows, None)
            index = np.empty(len(ends), dtype=_INDEX)
            index["doc_id"], index["end"], index["n_tokens"] = np.concatenate(ids), ends, sizes
            out.write(index.tobytes() + len(ends).to_bytes(8, "little") + MAGIC)
        yield pa.RecordBatch.from_pylist([{"name": name, "first_doc": int(index["doc_id"][0]), "last_doc": int(index["doc_id"][-1]), "n_docs": len(index), "n_tokens": int(sum(sizes))}])

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "name string, first_doc long, last_doc long, n_docs long, n_tokens long").write.parquet(f"{folder}/files")


class TokenFile:
    """One file of documents, read at random."""

    def __init__(self, path: str, dictionary: bytes) -> None:
        filesystem, inner = _open(path)
        self.file = filesystem.open_input_file(inner)
        size = self.file.size()
        header, trailer = self.file.read_at(_HEADER, 0), self.file.read_at(_TRAILER, size - _TRAILER)
        if header[: len(MAGIC)] != MAGIC or trailer[8:] != MAGIC:
            raise ValueError(f"{path} is not a whole token file")
        if header[len(MAGIC) + 1 :] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was written with another dictionary")
        self.id_type = f"<u{header[len(MAGIC)]}"
        documents = int.from_bytes(trailer[:8], "little")
        self.index = np.frombuffer(self.file.read_at(documents * _INDEX.itemsize, size - _TRAILER - documents * _INDEX.itemsize), dtype=_INDEX)
        self.decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def tokens(self, place: int) -> np.ndarray:
        """The ids of the document at a place in the index; only its own frame is read."""
        start = int(self.index["end"][place - 1]) if place else _HEADER
        frame = self.file.read_at(int(self.index["end"][place]) - start, start)
        return np.frombuffer(self.decompressor.decompress(frame), dtype=self.id_type).astype("<u4")

    def close(self) -> None:
        self.file.close()


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` as little-endian 32-bit integers.

    With ``doc_ids`` only the files that can hold them are opened, and only the
    frames of these documents are read.
    """
    folder = qualified(spark, folder)
    filesystem, root = _open(folder)
    with filesystem.open_input_stream(f"{root}/dictionary") as source:
        dictionary = source.read()
    wanted = None if doc_ids is None else np.unique(np.array(doc_ids, dtype=np.int64))
    # One row per file, so the running sum stays small.
    before = Window.orderBy("first_doc", "last_doc", "name").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    if wanted is not None:
        files = files.where(F.exists(F.array(*[F.lit(int(i)) for i in wanted]), lambda i: i.between(F.col("first_doc"), F.col("last_doc"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for listed in batch.to_pylist():
                file = TokenFile(f"{folder}/{listed['name']}", dictionary)
                starts = listed["start"] + np.cumsum(file.index["n_tokens"]) - file.index["n_tokens"]
                places = np.arange(len(file.index)) if wanted is None else np.flatnonzero(np.isin(file.index["doc_id"], wanted))
                for some in _groups(places, file.index["n_tokens"]):
                    ids = pa.array([file.tokens(p).tobytes() for p in some.tolist()], pa.binary())
                    columns = [pa.array(file.index["doc_id"][some]), pa.array(starts[some].astype(np.int64)), pa.array(file.index["n_tokens"][some].astype(np.int64)), ids]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                file.close()

    return files.select("name", "start").repartition("name").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _groups(places: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Consecutive places with about ``BLOCK_BYTES`` ids in all."""
    if len(places):
        total = np.cumsum(sizes[places].astype(np.int64))
        yield from np.split(places, np.flatnonzero(np.diff(total // W.BLOCK_BYTES)) + 1)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids stand in the corpus, how many there are, and their CRC-32, read back from token files.

    The tokenizer is the byte-level one in the folder that TOKENIZER_DIR names; id 2 ends each document.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as source:
        definition = source.read()
    folder = f"{run_folder(spark, 'token-files')}/tokens"
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), definition, folder, end_id=2)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
