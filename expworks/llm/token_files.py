"""Token ids in binary shard files with keyed access through a minimal perfect hash index.

Documents are sorted by doc_id over the whole table and encoded once; each task writes shards of
about SHARD_BYTES. A shard file holds, one after the other:

    header       8 bytes 'TOKENS01', then the numbers of HEADER as 64-bit integers
    payload      the ids of all its documents as raw 16-bit or 32-bit integers, without separators
    starts       where each document begins, and the end of the last, counted in ids
    doc_ids      the documents' keys in ascending order, those without a key first
    hash levels  the bits of the perfect hash
    fingerprint  32 bits for each slot of the hash, to turn away unknown keys
    record       for each slot the number of its key's first document in the shard

All integers are little-endian. The hash gives every key a slot of its own without gaps: a key goes
to the first level where it does not collide, and its slot is the number of set bits before it. So a
lookup costs a fixed number of reads however large the shard is. Spark writes the files, so a lost
task leaves nothing behind, and any store that Spark reaches can hold them.

Defined results: a null text is an empty one and holds the end id only. Rows that repeat a doc_id
lie next to each other, and a lookup gives them all. A null doc_id is kept but has no key. A text's
own special token strings are ordinary text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from expworks.llm.tables import kept_by_worker, written
from expworks.llm.word_hashes import mix, slices
from expworks.session import fresh_dir
from expworks.sources.tables import load

VOCABULARY_FILE, END_ID = "word_bpe_49k.json", 2
SHARD_BYTES = 64 << 20
REMEMBERED, SHORT = 500_000, 64  # words that a worker keeps the ids of, and their greatest length
SEPARATOR, TOGETHER = "\x01", 512  # words are encoded so many at a time, with this word between them
MAGIC = b"TOKENS01"
HEADER = ("shard", "tokens", "documents", "without_key", "keys", "levels", "id_bytes")
ROOM = 2  # bits of a hash level for each key that reaches it


def _level_position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that do not depend on its slot."""
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Slots 0 to n - 1 for n different 64-bit keys, one each."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels, counts = levels, [int(level.sum()) for level in levels]
        self.before = [np.cumsum(level) - level + sum(counts[:i]) for i, level in enumerate(levels)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-ROOM * len(keys) // 64) * 64
            at = _level_position(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that is not among the n gets -1 or any slot."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for i, level in enumerate(self.levels):
            at = _level_position(keys[left], i, len(level))
            out[left[level[at]]] = self.before[i][at[level[at]]]
            left = left[~level[at]]
        return out


def pack_shard(number: int, doc_ids: np.ndarray, without_key: int, payload: np.ndarray, lengths: np.ndarray) -> bytes:
    """The bytes of a shard file; doc_ids ascend and the first ``without_key`` of them do not count."""
    keys, record = np.unique(doc_ids[without_key:], return_index=True)
    keys = keys.view(np.uint64)
    index = PerfectHash.of(keys)
    by_slot = np.argsort(index.slots(keys))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    sizes = np.array([len(level) for level in index.levels], np.int64)
    header = [number, len(payload), len(doc_ids), without_key, len(keys), len(sizes), payload.itemsize]
    return b"".join([MAGIC, np.array(header, np.int64).tobytes(), memoryview(payload), starts.astype(np.int64).tobytes(), doc_ids.tobytes(),
                     sizes.tobytes(), *(np.packbits(level).tobytes() for level in index.levels),
                     fingerprints(keys)[by_slot].tobytes(), (record + without_key)[by_slot].astype(np.uint32).tobytes()])


class Shard:
    """One shard file in memory."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.data, self.at = data, 8
        told = dict(zip(HEADER, self._next(np.int64, len(HEADER)).tolist()))
        self.number, self.without_key = told["shard"], told["without_key"]
        self.payload = self._next(np.dtype(f"<u{told['id_bytes']}"), told["tokens"])
        self.starts = self._next(np.int64, told["documents"] + 1)
        self.doc_ids = self._next(np.int64, told["documents"])
        sizes = self._next(np.int64, told["levels"]).tolist()
        self.index = PerfectHash([np.unpackbits(self._next(np.uint8, n // 8)).astype(bool) for n in sizes])
        self.fingerprint = self._next(np.uint32, told["keys"])
        self.record = self._next(np.uint32, told["keys"])

    def _next(self, kind, n: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, n, self.at)
        self.at += found.nbytes
        return found

    def ids(self, record: int) -> np.ndarray:
        return self.payload[self.starts[record]:self.starts[record + 1]]

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """The numbers of all documents with these keys; unknown keys have none."""
        keys = np.asarray(doc_ids, np.int64).view(np.uint64)
        slots = self.index.slots(keys)
        known = slots >= 0
        known[known] = self.fingerprint[slots[known]] == fingerprints(keys[known])
        first = self.record[slots[known]].astype(np.int64)
        first = first[self.doc_ids[first] == keys[known].view(np.int64)]
        end = np.searchsorted(self.doc_ids[self.without_key:], self.doc_ids[first], "right") + self.without_key
        return np.concatenate([np.zeros(0, np.int64), *map(np.arange, first, end)])


class Tokenizer:
    """Encodes texts inside a worker; the vocabulary is loaded on first use.

    White space separates tokens and is dropped, so the ids of a text are those of its words in turn.
    Each different word of a slice is looked up once, and short ones are remembered: when half of
    the room is full, words that were not seen since it was last full are forgotten.
    """

    def __init__(self, vocabulary: str, end_id: int):
        self.vocabulary, self.end_id, self.loaded = vocabulary, end_id, None

    def _load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        import tokenizers

        self.loaded, self.known = kept_by_worker(
            ("token files", self.vocabulary), lambda: (tokenizers.Tokenizer.from_str(self.vocabulary), [{}, {}]))
        self.loaded.encode_special_tokens = True
        separator = self.loaded.encode(SEPARATOR, add_special_tokens=False).ids
        self.separator = separator[0] if len(separator) == 1 else -1
        self.kind = np.dtype(np.uint16 if max(self.loaded.get_vocab_size(), self.end_id + 1) <= 1 << 16 else np.uint32)

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word; a call of its own for each would take twice the time."""
        for start in range(0, len(words), TOGETHER):
            some = words[start:start + TOGETHER]
            joined, = self.loaded.encode_batch_fast([f" {SEPARATOR} ".join(some)], add_special_tokens=False)
            ids = np.array(joined.ids, self.kind)
            ends = np.flatnonzero(ids == self.separator)
            if len(ends) == len(some) - 1:
                data, ends = ids.tobytes(), ends * ids.itemsize
                yield from (data[i:j] for i, j in zip([0, *(ends + ids.itemsize).tolist()], [*ends.tolist(), len(data)]))
            else:  # a word holds the separator
                yield from (np.array(e.ids, self.kind).tobytes() for e in self.loaded.encode_batch_fast(some, add_special_tokens=False))

    def _ids(self, words: list[str]) -> list[bytes]:
        recent, older = self.known
        ids = [recent.get(w) for w in words]
        missing = [w for w, i in zip(words, ids) if i is None]
        found = {w: older[w] for w in missing if w in older}
        new = [w for w in missing if w not in found]
        found.update(zip(new, self._encode(new)))
        if len(recent) + len(found) > REMEMBERED // 2:
            self.known[:] = {}, recent
        self.known[0].update((w, i) for w, i in found.items() if len(w) <= SHORT)
        return [found[w] if i is None else i for w, i in zip(words, ids)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text with the end id, and how many each text has."""
        if self.loaded is None:
            self._load()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        ids = self._ids(words.dictionary.to_pylist())
        size = np.array([len(i) for i in ids], np.int64) // self.kind.itemsize
        word = words.indices.to_numpy()
        n = size[word]
        to = np.cumsum(n)
        flat = np.frombuffer(b"".join(ids), self.kind)
        flat = flat[np.repeat((np.cumsum(size) - size)[word] - to + n, n) + np.arange(n.sum())]
        ends = np.concatenate([[0], to])[np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.insert(flat, ends, self.end_id), np.diff(ends, prepend=0) + 1


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode docs(doc_id, text) with a tokenizers vocabulary (its JSON text) into a new folder of shards."""
    encode = Tokenizer(vocabulary, end_id)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        number, size = TaskContext.get().partitionId() << 32, 0

        def packed() -> pa.RecordBatch:
            # At most two copies of the ids are in memory at a time, and Arrow takes the shard's bytes as they are.
            doc_ids, null, payload, lengths = (list(column) for column in zip(*held))
            held.clear()
            ids = np.concatenate(payload)
            payload.clear()
            shard = pack_shard(number, np.concatenate(doc_ids), sum(null), ids, np.concatenate(lengths))
            ends = pa.py_buffer(np.array([0, len(shard)], np.int32))
            return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), 1, [None, ends, pa.py_buffer(shard)])], ["shard"])

        for batch in batches:
            for part in slices(batch):
                doc_ids = part.column("doc_id")
                held.append((doc_ids.fill_null(0).to_numpy(zero_copy_only=False), doc_ids.null_count, *encode(part.column("text"))))
                size += held[-1][2].nbytes
                if size >= shard_bytes:
                    yield packed()
                    number, size = number + 1, 0
        if held:
            yield packed()

    # The row number lets a range of rows with one doc_id be split between tasks.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    placed = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    # One shard is one row in a text file of its own; the line end after it is never read.
    placed.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def shard_table(spark: SparkSession, path: str) -> DataFrame:
    """One small row per shard file: path, shard, tokens, documents and ``before``, the ids in earlier shards."""
    content = spark.read.format("binaryFile").load(path).select("path", F.hex(F.substring("content", 1, 8 + 8 * len(HEADER))).alias("h")).filter("h != ''")

    def number(i: int):
        digits = [F.substring("h", 17 + 16 * i + 2 * b, 2) for b in reversed(range(8))]
        return F.conv(F.concat(*digits), 16, 10).cast("long")

    told = written(content.select("path", *[number(i).alias(name) for i, name in enumerate(HEADER)]), "token-shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return told.select("path", "shard", "tokens", "documents", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start, n_tokens and ids for each document of a folder of shards, or for some keys.

    ``start`` counts the ids of all documents before it in the folder. ``ids`` are 32-bit
    little-endian integers, the end id included.
    """
    wanted = None if doc_ids is None else np.array(doc_ids, np.int64)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0), batch.column(1)):
                if not len(data.as_buffer()):
                    continue
                shard = Shard(data.as_buffer())
                found = np.arange(len(shard.doc_ids)) if wanted is None else shard.find(wanted)
                for some in np.array_split(found, max(len(found) >> 10, 1)):
                    ids = [shard.ids(i).astype("<u4").tobytes() for i in some]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(some), name.as_py())), pa.array(shard.doc_ids[some], mask=some < shard.without_key),
                        pa.array(shard.starts[some]), pa.array(shard.starts[some + 1] - shard.starts[some]), pa.array(ids, pa.binary())],
                        ["path", "doc_id", "start", "n_tokens", "ids"])

    rows = spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        documents, "path string, doc_id long, start long, n_tokens long, ids binary")
    # One row per shard of some 64 MB, so this side is about a millionth of the files.
    before = F.broadcast(shard_table(spark, path).select("path", "before"))
    return rows.join(before, "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary's JSON text in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to shard files, read these back and tell what each holds."""
    path = fresh_dir(spark, "token-files")
    write_token_files(load(spark, data_dir, "documents"), read_vocabulary(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
