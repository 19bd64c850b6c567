"""Collocations: phrases that occur far more often than their parts let expect.

A text is cut into pieces at punctuation and line ends, and a phrase is a run of words inside one
piece. From every word the WORDS words that begin there are counted, once for all the phrases they
start with. A task counts them in a trie over word ids: it branches on the leading bits of the first
word's id, below which hash containers hold whole rows, and a container that grows too large bursts
into a node that branches on the second word. When the trie
is full, its largest subtrees are spilled as sorted runs. Each run goes to partitions by prefix, is
merged there with the others, and the counts of all longer and shorter phrases are sums over
neighbouring rows.

The prefix of a partition has variable length: it ends with the first word that makes up less than
one in HOT words of the corpus. So no prefix holds more than such a share, however frequent a word
or a word pair is. Phrases of hot words only are summed over the partitions afterwards.

A word id is a 64-bit hash of language and word. Among 100 million different words, the chance that
any two share an id is about 3 in 10,000.

Defined results: a null text has no words, a null language counts as 'und', and repeated rows count
each time. Ties in a list are broken by frequency and then by the phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from expworks.llm.tables import written
from expworks.llm.word_hashes import hashes_between, mix, slices, text_bytes, word_hashes
from expworks.sources.tables import load

WORDS = 5
CAPACITY, BURST = 500_000, 20_000  # different rows in a task's trie, and in one hash container
FIRST_SHIFT, SECOND_SHIFT = 54, 58  # bits of an id below those that the trie branches on
PART_WORDS = 1_500_000  # words of the corpus for each part that is merged at once
HOT = 1000
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_SEPARATOR = _BREAK.copy()
_SEPARATOR[list(b" \t")] = True


def word_ids(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all words of the texts: ids, first and last bytes, numbers of their texts and of their pieces."""
    data, ends = text_bytes(texts)
    hashes, first, last = hashes_between(data, ends, _SEPARATOR, lower=True)
    text = np.searchsorted(ends, first, "right") - 1
    lang, _ = word_hashes(langs)
    ids = np.maximum(mix(hashes ^ mix(lang[text])), 1)
    return ids, first, last, text, np.cumsum(_BREAK[data])[first] if len(first) else first


def word_table(docs: DataFrame) -> DataFrame:
    """(id, lang, word, n) for every word of docs(lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, first, last, text, _ = word_ids(part.column("text"), part.column("lang"))
                data = text_bytes(part.column("text"))[0].tobytes()
                found, at, n = np.unique(ids, return_index=True, return_counts=True)
                words = [data[a:b].lower().decode() for a, b in zip(first[at].tolist(), (last[at] + 1).tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), part.column("lang").take(pa.array(text[at])), pa.array(words, pa.string()),
                                                  pa.array(n)], ["id", "lang", "word", "n"])

    counted = docs.mapInArrow(count, "id long, lang string, word string, n long")
    return written(counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")), "phrase-words")


def phrase_starts(ids: np.ndarray, text: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """A row of WORDS ids for each word that begins a phrase, filled up with zeros where the phrase must end."""
    follows = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    follows = np.concatenate([follows, np.zeros(WORDS, bool)])
    start = np.flatnonzero(follows)
    rows = np.zeros((len(start), WORDS), np.uint64)
    goes_on = np.ones(len(start), bool)
    padded = np.concatenate([ids, np.zeros(WORDS, np.uint64)])
    for k in range(WORDS):
        rows[:, k] = np.where(goes_on, padded[start + k], 0)
        goes_on &= follows[start + k]
    return rows


class PhraseTrie:
    """Counts rows of WORDS word ids; sorted runs come out when it is full and at the end."""

    def __init__(self, capacity: int = CAPACITY, burst: int = BURST):
        self.root: dict[int, Counter | dict[int, Counter]] = {}
        self.capacity, self.burst, self.size = capacity, burst, 0

    def add(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not len(rows):
            return
        first, second = (rows[:, 0] >> np.uint64(FIRST_SHIFT)).astype(np.uint16), (rows[:, 1] >> np.uint64(SECOND_SHIFT)).astype(np.uint16)
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        keys = np.ascontiguousarray(rows[order]).view(f"V{rows.itemsize * WORDS}").ravel().tolist()
        for branch, a, b in _groups(first, 0, len(first)):
            below = self.root.setdefault(branch, Counter())
            if isinstance(below, Counter):
                self.size += _count(below, keys[a:b])
                if len(below) > self.burst:
                    self.root[branch] = self._burst(below)
            else:
                for inner, c, d in _groups(second, a, b):
                    self.size += _count(below.setdefault(inner, Counter()), keys[c:d])
        if self.size > self.capacity:
            yield self.spill(self.capacity // 2)

    @staticmethod
    def _burst(container: Counter) -> dict[int, Counter]:
        node: dict[int, Counter] = {}
        for key, n in container.items():
            node.setdefault(int.from_bytes(key[8:16], "little") >> SECOND_SHIFT, Counter())[key] = n
        return node

    def spill(self, keep: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until ``keep`` rows are left: (rows in order, counts)."""
        sizes = {branch: len(b) if isinstance(b, Counter) else sum(map(len, b.values())) for branch, b in self.root.items()}
        keys, counts = [], []
        for branch in sorted(sizes, key=sizes.__getitem__, reverse=True):
            if self.size <= keep:
                break
            below = self.root.pop(branch)
            for container in [below] if isinstance(below, Counter) else below.values():
                keys += container.keys()
                counts += container.values()
            self.size -= sizes[branch]
        return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, WORDS), np.array(counts, np.int64)


def _groups(column: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int, int]]:
    """(value, first, end) for each run of equal values in a part of a column."""
    part = column[start:end]
    cuts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
    return zip(part[cuts[:-1]].tolist(), (cuts[:-1] + start).tolist(), (cuts[1:] + start).tolist())


def _count(container: Counter, keys: list[bytes]) -> int:
    """Count the keys; how many of them are new."""
    before = len(container)
    container.update(keys)
    return len(container) - before


def hot_prefix(rows: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """How many words at the start of each row are hot."""
    at = np.minimum(np.searchsorted(hot, rows), max(len(hot) - 1, 0))
    is_hot = hot[at] == rows if len(hot) else np.zeros(rows.shape, bool)
    return np.cumprod(is_hot, axis=1).sum(axis=1)


def pack_runs(rows: np.ndarray, counts: np.ndarray, hot: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """(part, run) for each part that the prefixes of the rows belong to."""
    prefix, h = hot_prefix(rows, hot), rows[:, 0]
    for k in range(1, WORDS):
        h = np.where(prefix >= k, mix(h) + rows[:, k], h)
    part = mix(h) % np.uint64(parts)
    order = np.lexsort((*rows.T[::-1], part))
    rows, counts, part = rows[order], counts[order], part[order]
    pack = zstandard.ZstdCompressor(level=1).compress
    for number, a, b in _groups(part, 0, len(part)):
        words, at = np.unique(rows[a:b], return_inverse=True)
        columns = at.reshape(-1, WORDS).T.astype(np.uint16 if len(words) <= 1 << 16 else np.uint32)
        yield number, pack(np.array([len(words), b - a], np.int64).tobytes() + words.tobytes() + counts[a:b].tobytes() + columns.tobytes())


def unpack_run(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(run)
    n_words, n = np.frombuffer(data, np.int64, 2).tolist()
    words, counts = np.frombuffer(data, np.uint64, n_words, 16), np.frombuffer(data, np.int64, n, 16 + 8 * n_words)
    columns = np.frombuffer(data, np.uint16 if n_words <= 1 << 16 else np.uint32, offset=16 + 8 * (n_words + n))
    return words[columns.reshape(WORDS, n).T], counts


def merged_phrases(runs: list[bytes], hot: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(phrases, counts) of two words and more in the runs of one part, for each length.

    A phrase of hot words only may go on in other parts, so it is kept whatever its count here.
    """
    rows, counts = (np.concatenate(c) for c in zip(*map(unpack_run, runs)))
    order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    differs = rows[1:] != rows[:-1]
    for length in range(2, WORDS + 1):
        start = np.concatenate([[0], np.flatnonzero(differs[:, :length].any(axis=1)) + 1])
        n = np.add.reduceat(counts, start)
        phrases = rows[start, :length]
        partial = hot_prefix(phrases, hot) == length if length < WORDS else False
        keep = (phrases[:, -1] != 0) & ((n >= least) | partial)
        yield phrases[keep], n[keep]


def phrase_counts(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(phrase, f): phrases of one word to WORDS as word ids, with that many occurrences at least."""
    total = words.agg(F.sum("n")).first()[0] or 0
    hot = np.sort(np.array([r.id for r in words.filter(F.col("n") * HOT > total).select("id").collect()], np.int64).view(np.uint64))
    parts = total // PART_WORDS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def packed(rows, counts):
            for number, run in pack_runs(rows, counts, hot, parts):
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([run], pa.binary())], ["part", "run"])

        for batch in batches:
            for part in slices(batch):
                ids, _, _, text, piece = word_ids(part.column("text"), part.column("lang"))
                for spilled in trie.add(phrase_starts(ids, text, piece)):
                    yield from packed(*spilled)
        if trie.size:
            yield from packed(*trie.spill())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, runs = None, []
        for batch in batches:
            for number, run in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number != part and runs:
                    yield from merged(runs)
                    runs = []
                part = number
                runs.append(run)
        if runs:
            yield from merged(runs)

    def merged(runs: list[bytes]) -> Iterator[pa.RecordBatch]:
        for phrases, n in merged_phrases(runs, hot, least):
            ends = np.arange(len(n) + 1, dtype=np.int32) * phrases.shape[1]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases.ravel().view(np.int64))), pa.array(n)], ["phrase", "f"])

    runs = docs.mapInArrow(count, "part long, run binary").repartition("part").sortWithinPartitions("part")
    found = runs.mapInArrow(merge, "phrase array<long>, f long").groupBy("phrase").agg(F.sum("f").alias("f"))
    single = words.select(F.array("id").alias("phrase"), F.col("n").alias("f"))
    return written(single.unionByName(found).filter(F.col("f") >= least), "phrase-counts")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the best phrases of docs(lang, text) in each language.

    With a, l and r the occurrences of a phrase and of its two parts, and n all words, the score is
    1000 * a * n / (l * r) rounded down, at the cut where it is lowest. A phrase is left out if a
    longer one always contains it.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = word_table(docs)
    counts = phrase_counts(docs, words, least)
    long = counts.filter(F.size("phrase") > 1)
    cut = long.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    parts = cut.withColumn("left", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("right", F.slice("phrase", F.col("k") + 1, F.lit(WORDS)))
    left, right = (counts.select(F.col("phrase").alias(side), F.col("f").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    inside = long.filter(F.size("phrase") > 2).select(F.explode(F.array(
        F.slice("phrase", F.lit(1), F.size("phrase") - 1), F.slice("phrase", F.lit(2), F.lit(WORDS)))).alias("phrase"), F.col("f").alias("longer"))
    always = inside.groupBy("phrase").agg(F.max("longer").alias("longer"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    placed = long.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    named = placed.groupBy("phrase").agg(F.any_value("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = named.select("phrase", "lang", F.array_join(F.col("words.word"), " ").alias("text")).join(totals, "lang")

    a, n, l, r = (f"CAST({c} AS DECIMAL(19, 0))" for c in ("a * 1000", "n", "l", "r"))
    scored = (parts.join(left, "left").join(right, "right").join(named, "phrase").withColumn("score", F.expr(f"({a} * {n}) DIV ({l} * {r})"))
              .groupBy("phrase", "lang", "text", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    free = scored.join(always, "phrase", "left").filter("longer is null or longer < a")
    best = free.select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of the documents in each language."""
    return collocations(load(spark, data_dir, "documents"))
