import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import token_files
from tests.llm.odd_rows import PROSE, documents, odd_documents


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as source:
        return source.read()


def test_files_give_every_document_back(spark, definition, tmp_path):
    texts = [f"{PROSE} {i} {'é😀' * (i % 7)}\n" * (i % 40) for i in range(400)]
    docs = documents(spark, texts).withColumn("doc_id", F.col("doc_id") * -3).repartition(5)
    token_files.write_tokens(docs, definition, str(tmp_path / "t"), end_id=2)
    got = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_str(definition), 0
    for row, i in zip(got, reversed(range(400)), strict=True):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (-3 * i, start, len(ids))
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        start += len(ids)


def test_words_encoded_apart_give_the_ids_of_whole_texts(definition):
    rng = random.Random(2)
    bits = ["word", "Don't", " ", "  ", "\n", "\t", ",", ".", "'s", "'", "é", "ß ", "日本", "\u00a0", "\u3000", "12", "-", "<|endoftext|>", "(a)", "😀", "ÿ", "|", "\x85"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(3000)]
    encoder = token_files.Encoder(definition)
    assert encoder.by_words
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.large_string()))] == expected
    encoder.by_words = False
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.large_string()))] == expected


def test_single_documents_can_be_read(spark, definition, tmp_path):
    token_files.write_tokens(documents(spark, [f"{PROSE} {i}" for i in range(200)]), definition, str(tmp_path / "t"))
    whole = {r.doc_id: r for r in token_files.read_tokens(spark, str(tmp_path / "t")).collect()}
    some = token_files.read_tokens(spark, str(tmp_path / "t"), [150, 7, 999]).collect()
    assert sorted(some) == [whole[7], whole[150]]


def test_the_dictionary_helps_and_is_checked(spark, definition, tmp_path):
    token_files.write_tokens(documents(spark, [f"{PROSE} {i}" for i in range(300)]), definition, str(tmp_path / "t"))
    listed = spark.read.parquet(str(tmp_path / "t/files")).first()
    path = str(tmp_path / "t" / listed.name)
    assert os.path.getsize(path) < 40 * listed.n_docs + 2 * listed.n_tokens // 4
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.TokenFile("file://" + path, b"something else")


def test_odd_rows_and_empty_tables(spark, definition, tmp_path):
    docs = odd_documents(spark)
    token_files.write_tokens(docs, definition, str(tmp_path / "a"), end_id=2)
    got = token_files.read_tokens(spark, str(tmp_path / "a")).withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9]
    assert got[0].n_tokens == got[1].n_tokens == 1
    assert got[0].crc == zlib.crc32(b"\2\0\0\0")
    assert got[4].ids == got[5].ids
    token_files.write_tokens(docs.limit(0), definition, str(tmp_path / "b"))
    assert token_files.read_tokens(spark, str(tmp_path / "b")).count() == 0
