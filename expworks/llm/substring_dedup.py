"""Passages repeated across documents, found in prefix-partitioned suffix trees.

A suffix begins at every word. Cut off at ``length`` words, the suffixes of all documents
form a tree whose deepest internal nodes are the word sequences that occur more than once.
The tree is built in parts: a prefix of one or more words, longer where many suffixes share
it, names the group a suffix belongs to, so that groups fit into a task. Within a group the
suffixes are sorted by their path, a 64-bit hash of all their words, and each run of equal
paths is a node. Every suffix of a node except those of its smallest document repeats
earlier text, and the words it covers can go.

Most suffixes occur once and need not travel. Every sequence of ``length`` words is marked
by the smallest hash among its ANCHOR-word parts, and equal sequences have equal marks. So
only the marks are compared first, about one for every five words, and only documents with a
mark known elsewhere send those suffixes that bear it. Suffixes that repeat within a batch
of documents are decided there and spread over all tasks, hence a passage in a third of
all documents burdens no single task.

Defined results: a null text has no words, and a text shorter than ``length`` words loses
nothing. Rows that repeat a doc_id do not remove words from each other; rows with a null
doc_id lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from expworks.llm.tables import written
from expworks.llm.word_hashes import slices, window_hashes, word_hashes
from expworks.sources.tables import load

LENGTH, ANCHOR = 13, 6
PREFIXES = (1, 2, 4)  # lengths to choose from; the whole path where even the longest is frequent
COUNTERS = 1 << 16


def marked_windows(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, first word, mark) of every window of ``length`` words inside one text."""
    parts = window_hashes(words, ANCHOR)
    marks = parts[:max(len(words) - length + 1, 0)].copy()
    for k in range(1, length - ANCHOR + 1):
        np.minimum(marks, parts[k:k + len(marks)], out=marks)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(marks)]
    at = np.flatnonzero(np.arange(len(marks)) + length <= first[1:][text])
    return text[at], at, marks[at]


def _shared_marks(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, marks): the marks of a document that occur in another document too."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for part in slices(batch):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                text, _, mark = marked_windows(*word_hashes(part.column("text")), length)
                new = np.ones(len(mark), bool)
                new[1:] = (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])
                marks.append(mark[new])
                owners.append(ids[text[new]])
            mark, owner = np.concatenate(marks), np.concatenate(owners)
            order = np.lexsort((owner, mark))
            mark, owner = mark[order], owner[order]
            same = mark[1:] == mark[:-1]
            keep = np.append(True, ~same | (owner[1:] != owner[:-1]))[:len(mark)]
            mark, owner = mark[keep], owner[keep]
            follows = np.append(False, mark[1:] == mark[:-1])[:len(mark)]
            known = follows | np.append(mark[1:] == mark[:-1], False)[:len(mark)]
            # One row per batch speaks for a mark that several of its documents share.
            spread = np.where(follows, owner, -1)
            yield pa.RecordBatch.from_arrays([pa.array(mark.view(np.int64)), pa.array(owner), pa.array(spread), pa.array(known)],
                                             ["mark", "doc_id", "spread", "known"])

    posted = docs.mapInArrow(post, "mark long, doc_id long, spread long, known boolean")
    order = Window.partitionBy("mark", "spread").orderBy("doc_id")
    other = F.coalesce(F.lag("doc_id").over(order) != F.col("doc_id"), F.lit(False)) | F.coalesce(
        F.lead("doc_id").over(order) != F.col("doc_id"), F.lit(False))
    return posted.withColumn("shared", F.col("known") | other).filter("shared").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))


def _candidates(part: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """(words, text number, first word, first word within the text) of windows with shared marks."""
    words, first = word_hashes(part.column("text"))
    text, at, mark = marked_windows(words, first, length)
    keep = np.zeros(len(text), bool)
    bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
    for i, shared in enumerate(part.column("marks")):
        own = slice(bounds[i], bounds[i + 1])
        keep[own] = np.isin(mark[own], shared.values.to_numpy().view(np.uint64))
    return words, text[keep], at[keep], at[keep] - first[text[keep]]


def _frequent_prefixes(passages: DataFrame, length: int) -> np.ndarray:
    """For each prefix length, which counters hold more than their share of suffixes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(PREFIXES), COUNTERS), np.int64)
        for batch in batches:
            for part in slices(batch):
                words, _, at, _ = _candidates(part, length)
                for row, n in zip(counts, PREFIXES):
                    row += np.bincount(window_hashes(words, n)[at] >> np.uint64(48), minlength=COUNTERS)
        often = np.flatnonzero(counts > 1000 + counts.sum() / len(PREFIXES) / 1000)
        yield pa.RecordBatch.from_arrays([pa.array(often)], ["counter"])

    frequent = np.zeros(len(PREFIXES) * COUNTERS, bool)
    frequent[[r[0] for r in passages.mapInArrow(count, "counter long").distinct().collect()]] = True
    return frequent.reshape(len(PREFIXES), COUNTERS)


def repeated_suffixes(passages: DataFrame, length: int) -> DataFrame:
    """(row, at): suffixes of passages(row, doc_id, text, marks) whose words begin in a smaller document too."""
    frequent = _frequent_prefixes(passages, length)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, text, at, place = _candidates(part, length)
                path = window_hashes(words, length)[at]
                prefix = path.copy()
                for n, often in reversed([*zip(PREFIXES, frequent)]):
                    short = window_hashes(words, n)[at]
                    prefix = np.where(often[(short >> np.uint64(48)).astype(np.int64)], prefix, short)
                owner = part.column("doc_id").to_numpy()[text]
                order = np.lexsort((owner, path))
                path, owner = path[order], owner[order]
                start = np.append(True, path[1:] != path[:-1])[:len(path)]
                decided = owner > owner[start][np.cumsum(start) - 1] if len(path) else start
                prefix = np.where(decided, owner.view(np.uint64), prefix[order])
                yield pa.RecordBatch.from_arrays([
                    pa.array(prefix.view(np.int64)), pa.array(path.view(np.int64)), pa.array(owner), pa.array(part.column("row").to_numpy()[text][order]),
                    pa.array(place[order].astype(np.int32)), pa.array(decided)], ["prefix", "path", "doc_id", "row", "at", "decided"])

    suffixes = passages.mapInArrow(send, "prefix long, path long, doc_id long, row long, at int, decided boolean").repartition("prefix")
    node = Window.partitionBy("prefix", "path").orderBy("doc_id")
    return suffixes.withColumn("least", F.first("doc_id").over(node)).filter("decided or doc_id > least").select("row", "at")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For docs(doc_id, text): doc_id, n_words, n_removed, and text_sha256 and kept_sha256 of the words
    before and after, joined by one space; texts that lose words also have them, as kept_text."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(t.as_py() or "").encode().split() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words])],
                ["doc_id", "n_words", "text_sha256"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(*(batch.column(c) for c in ("doc_id", "text", "starts"))):
                words = text.as_py().encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                starts = np.unique(starts.values.to_numpy())
                edge[starts] += 1
                np.subtract.at(edge, starts + length, 1)
                kept = [w for w, gone in zip(words, np.cumsum(edge)) if not gone]
                rest = b" ".join(kept)
                rows.append((doc_id.as_py(), hashlib.sha256(b" ".join(words)).hexdigest(), len(words) - len(kept), hashlib.sha256(rest).hexdigest(), rest.decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "sha", "n_removed", "kept_sha256", "kept_text"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = docs.filter("doc_id is not null and text is not null")
    shared = _shared_marks(named, length)
    passages = written(named.join(shared, "doc_id").withColumn("row", F.monotonically_increasing_id()), "passages")
    starts = repeated_suffixes(passages, length).groupBy("row").agg(F.collect_list("at").alias("starts"))
    removed = passages.join(starts, "row").select("doc_id", "text", "starts").mapInArrow(
        cut, "id long, sha string, n_removed long, kept_sha256 string, kept_text string").dropDuplicates(["id", "sha"])
    every = docs.mapInArrow(whole, "doc_id long, n_words long, text_sha256 string")
    told = every.join(removed, (F.col("doc_id") == F.col("id")) & (F.col("text_sha256") == F.col("sha")), "left")
    return told.select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                       F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"), "text_sha256", "kept_text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, how many repeat passages of smaller documents, and a digest of the rest."""
    return without_repeats(load(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
