"""Ids against the tiktoken library and exact round trips; odd texts are made up for the tests."""

import hashlib

import pytest
import tiktoken
from pyspark.sql import functions as F

from expworks.llm.bpe import PATTERN, decode, document_tokens, encode_documents, read_tokens, tokenizer_file
from expworks.sources.tables import load

ODD = [None, "", " ", "  \n\n \t x", "don't I'LL we've", "naïve Straße 北京 🙂🙂", "a" * 3000, "  x\u0000y", "<|endoftext|>",
       "x1234567890 +-*/ ===" * 50, "ab " * 20000]


@pytest.fixture(scope="module")
def tokens():
    return read_tokens(tokenizer_file())


def library(tokens):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, tokens):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    rows = encode_documents(docs, tokens).withColumn("back", decode(F.col("token_ids"), tokens)).collect()
    enc = library(tokens)
    for r in rows:
        assert r.token_ids == enc.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_whole_table(spark, tokens, sf0001):
    enc = library(tokens)
    texts = {r.doc_id: r.text or "" for r in load(spark, sf0001, "documents").collect()}
    for r in document_tokens(spark, sf0001).collect():
        ids = enc.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_empty_table(spark, tokens):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), tokens).collect() == []
