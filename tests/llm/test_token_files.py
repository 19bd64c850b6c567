"""Token files: round trip, keyed access and the perfect hash."""

import os
import sys
import tracemalloc
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from expworks.llm.tables import kept_by_worker
from expworks.llm.token_files import (
    END_ID, PerfectHash, Shard, Tokenizer, document_token_files, pack_shard, read_token_files, read_vocabulary, write_token_files,
)
from expworks.session import fresh_dir
from expworks.sources.tables import load


@pytest.fixture(scope="module")
def plain():
    import tokenizers

    loaded = tokenizers.Tokenizer.from_str(read_vocabulary())
    loaded.encode_special_tokens = True
    return lambda text: loaded.encode(text or "", add_special_tokens=False).ids + [END_ID]


def test_every_key_has_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 50_000)).view(np.uint64)
    slots = PerfectHash.of(keys).slots(keys)
    assert sorted(slots.tolist()) == list(range(len(keys)))
    assert PerfectHash.of(keys[:0]).slots(keys[:2]).tolist() == [-1, -1]


def test_round_trip_of_the_documents(spark, sf0001, plain):
    docs = load(spark, sf0001, "documents").collect()
    start, expected = 0, {}
    for row in sorted(docs, key=lambda r: r.doc_id):
        ids = plain(row.text)
        expected[row.doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in document_token_files(spark, sf0001).collect()} == expected


def test_odd_rows_small_shards_and_lookups(spark, plain):
    texts = [(7, "one two three"), (7, None), (None, "no key"), (3, ""), (-5, "a long text " * 2000), (2**62, "<|endoftext|> as text"),
             (None, None), (9, "naïve 漢字 \U0001f600")] + [(100 + i, f"number {i}") for i in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, row int").repartition(5)
    path = fresh_dir(spark, "token-test")
    write_token_files(docs, read_vocabulary(), path, shard_bytes=512)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    told = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert told == sorted((str(i), plain(t)) for i, t in texts)
    found = read_token_files(spark, path, [7, 2**62, 0, 250, 12345]).collect()
    assert sorted(r.doc_id for r in found) == [7, 7, 250, 2**62]
    assert {(r.doc_id, r.start) for r in found} <= {(r.doc_id, r.start) for r in rows}


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = fresh_dir(spark, "token-test")
    write_token_files(docs, read_vocabulary(), path)
    assert read_token_files(spark, path).agg(F.count("*")).first()[0] == 0


def test_a_worker_keeps_its_vocabulary_between_tasks(spark):
    def told(batches):
        for _ in batches:
            made = kept_by_worker("vocabulary of this test", lambda: uuid.uuid4().hex)
            yield pa.RecordBatch.from_pydict({"worker": [os.getpid()], "made": [made]})

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    try:
        seen = [r for _ in range(6) for r in spark.range(0, 4, 1, 4).mapInArrow(told, "worker long, made string").collect()]
    finally:
        cloudpickle.unregister_pickle_by_value(sys.modules[__name__])
    assert len({r.worker for r in seen}) == len({r.made for r in seen}) < len(seen)


def test_a_shard_is_packed_without_spare_copies_of_its_ids():
    payload = np.zeros(8 << 20, np.uint16)
    tracemalloc.start()
    try:
        shard = pack_shard(0, np.arange(4), 0, payload, np.full(4, 2 << 20))
        assert tracemalloc.get_traced_memory()[1] < 1.5 * payload.nbytes
    finally:
        tracemalloc.stop()
    assert Shard(shard).ids(3).tolist() == [0] * (2 << 20)


def test_words_with_the_separator_are_encoded_like_others(plain):
    words = ["one", "\x01", "two\x01three", "", "Four,"]
    found = Tokenizer(read_vocabulary(), END_ID)(pa.array([" ".join(words), None, "\x01", "five"]))
    texts = [plain(t) for t in (" ".join(words), None, "\x01", "five")]
    assert found[0].tolist() == sum(texts, []) and found[1].tolist() == [len(t) for t in texts]
