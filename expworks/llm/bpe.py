"""Byte-level BPE encoding and decoding with a vocabulary given as ranks.

The rank file (a base64 token and its rank per line) is turned into a sentencepiece model
without any training: each token becomes a piece, its bytes written as 256 stand-in
characters, scored by its negative rank, with an identity normaliser. Sentencepiece then
merges the best-scored neighbours first, which is the order of the ranks. A text is first
cut by the split pattern and each match is encoded separately. Decoding looks up the bytes
of each id.

The driver reads the rank file and sends the model (about 1 MB) with the UDF, so executors
need no copy of the file. A Python worker remembers the ids of short, frequent matches in a
table of fixed size.

Defined results: a null text is an empty one and has no ids; null ids decode to no bytes.
Special tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
import struct
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.sources.tables import load

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED, SHORT = 500_000, 32
_BYTE_TO_CHAR = {b: chr(256 + b) for b in range(256)}
_BPE, _NORMAL, _UNKNOWN = 2, 1, 2


def read_tokens(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ranks, which are their ids."""
    with open(path, "rb") as file:
        ranked = [line.split() for line in file if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in ranked}
    return [tokens[i] for i in range(len(tokens))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: text or message, whole number, or 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _stand_ins(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    pieces = [_field(1, _stand_ins(t).encode()) + _field(2, float(-i)) + _field(3, _NORMAL) for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    none = (1 << 64) - 1  # -1: no such special piece
    trainer = _field(3, _BPE) + _field(4, len(pieces)) + _field(40, len(tokens)) + b"".join(_field(k, none) for k in (41, 42, 43))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, identity)


class KnownParts(dict):
    """Ids of the matches seen before; a new match is encoded when it is first asked for."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, part: str) -> list[int]:
        ids = self.encode(_stand_ins(part.encode()))
        if len(part) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids


_KNOWN: dict[bytes, KnownParts] = {}  # of this worker's last model; it outlives a task


class Encoder:
    """Encodes texts inside a worker; the sentencepiece processor is built on first use."""

    def __init__(self, model: bytes):
        self.model, self.known = model, None

    def __getstate__(self):
        return self.model

    def __setstate__(self, model):
        self.__init__(model)

    def __call__(self, texts: list[str | None]) -> pa.Array:
        if self.known is None:
            import regex

            if self.model not in _KNOWN:
                _KNOWN.clear()
                _KNOWN[self.model] = KnownParts(self.model)
            self.split, self.known = regex.compile(PATTERN).findall, _KNOWN[self.model]
        ids, ends = [np.zeros(0, np.int32)], [0]
        for text in texts:
            ids.append(np.fromiter(chain.from_iterable(map(self.known.__getitem__, self.split(text or ""))), np.int32))
            ends.append(ends[-1] + len(ids[-1]))
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate(ids)))


def encode(text: Column, tokens: list[bytes]) -> Column:
    """array<int>: the token ids of a text."""
    encoder = Encoder(sentencepiece_model(tokens))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encoder(texts.to_pylist()).cast(pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """binary: the bytes that the ids stand for; they are the text's UTF-8 when it was encoded whole."""

    @F.arrow_udf("binary")
    def data(rows: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in rows], pa.binary())

    return data(ids)


def encode_and_decode(text: Column, tokens: list[bytes]) -> Column:
    """struct of ids, as ``encode`` gives them, and decoded, the bytes that these ids stand for."""
    encoder = Encoder(sentencepiece_model(tokens))

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = encoder(texts.to_pylist()).cast(pa.list_(pa.int32()))
        ends, flat = ids.offsets.to_pylist(), ids.values.to_numpy()
        decoded = [b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])]
        return pa.StructArray.from_arrays([ids, pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both(text)


def tokenizer_file(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """docs with its token ids in the column ``token_ids``."""
    return docs.withColumn("token_ids", encode(F.col("text"), tokens))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    tokens = read_tokens(tokenizer_file())
    coded = load(spark, data_dir, "documents").select("doc_id", encode_and_decode(F.col("text"), tokens).alias("coded"))
    ids = F.col("coded.ids")
    return coded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded"), 256).alias("decoded_sha256"))
