"""Benchmark items found in documents despite small edits.

An item counts as leaked when its text occurs in a document with at most ERROR_RATE edits
per character. By the pigeonhole principle, an item cut into one piece more than the edits
allowed keeps at least one piece unchanged. An Aho-Corasick automaton finds all pieces in
one pass over a document, and Myers' bit-parallel algorithm computes the edit distance of
the item around each hit.

Letters and digits count, in lower case; everything between them is one space. Benchmarks
of any size are handled in blocks of bounded length, so a worker's automaton stays small;
documents are only read, never moved.

Defined results: null or empty documents leak nothing, and neither do items without letters and
digits. Ordinary text resembles short items by chance, so those of fewer than MIN_LENGTH
characters must occur unchanged and as whole words. Items that repeat under several ids are each
reported.
"""

from __future__ import annotations

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.sources.tables import load

ERROR_RATE = 0.06
MIN_LENGTH = 30
BLOCK_CHARACTERS = 4_000_000
LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
_SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def normalized(text: str | None) -> str:
    return b" ".join((text or "").lower().encode(errors="replace").translate(_SPACES).split()).decode()


def best_distance(item: str, text: str) -> int:
    """The fewest edits that turn some part of the text into the item (Myers 1999)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        same = masks.get(c, 0)
        diagonal = ((same & up) + up ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        if right & last:
            score += 1
        elif left & last:
            score -= 1
            best = min(best, score)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
    return best


class LeakFinder:
    """Finds the items of one block in texts; its automaton is built on first use in a worker."""

    def __init__(self, items: list[tuple[int, str | None]], error_rate: float = ERROR_RATE):
        self.items = [(i, t) for i, t in ((i, normalized(t)) for i, t in items) if t]
        self.error_rate, self.automaton = error_rate, None

    def _build(self) -> None:
        import ahocorasick

        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(self.items):
            count = self.budget(text) + 1
            cuts = [len(text) * k // count for k in range(count + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def budget(self, text: str) -> int:
        return int(len(text) * self.error_rate) if len(text) >= MIN_LENGTH else 0

    def __call__(self, text: str | None) -> list[dict]:
        """item_id and distance of every item that the text contains."""
        if self.automaton is None:
            self._build()
        text, tried, best = normalized(text), {}, {}
        if not self.items or not text:
            return []
        for end, (length, places) in self.automaton.iter(text):
            for n, offset in places:
                start, item = end + 1 - length - offset, self.items[n][1]
                if len(item) < MIN_LENGTH:
                    if text[start - 1:start] in ("", " ") and text[end + 1:end + 2] in ("", " "):
                        best[n] = 0
                    continue
                allowed = self.budget(item)
                near = tried.setdefault(n, {})
                zone = start // (allowed + 1)
                if best.get(n) == 0 or zone in near:
                    continue
                near[zone] = True  # the span below covers every start in this zone
                first = zone * (allowed + 1)
                span = text[max(0, first - allowed):first + len(item) + 2 * allowed + 1]
                distance = best_distance(item, span)
                if distance <= allowed:
                    best[n] = min(distance, best.get(n, distance))
        return [{"item_id": self.items[n][0], "distance": d} for n, d in sorted(best.items())]


def finders(benchmark: DataFrame, error_rate: float = ERROR_RATE) -> list[LeakFinder]:
    """One finder for each block of benchmark(item_id, text), a block holding a bounded length."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_CHARACTERS)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    return [LeakFinder(sorted((r.item_id, r.text) for r in benchmark.filter("text is not null and item_id is not null")
                              .filter(block == b).select("item_id", "text").distinct().collect()), error_rate) for b in range(blocks)]


def leaks(text: Column, finder: LeakFinder) -> Column:
    """array<struct<item_id, distance>>: the items of a block that the text contains."""

    @F.arrow_udf("array<struct<item_id: bigint, distance: int>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([finder(t.as_py()) for t in texts], LEAKS)

    return found(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, distance) for every benchmark item that a document contains."""
    parts = [docs.select("doc_id", F.explode(leaks(F.col("text"), f)).alias("leak")).select("doc_id", "leak.item_id", "leak.distance")
             for f in finders(benchmark, error_rate) or [LeakFinder([])]]
    return reduce(DataFrame.unionByName, parts)


def drop_leaky(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return reduce(lambda d, f: d.filter(F.size(leaks(F.col("text"), f)) == 0), finders(benchmark, error_rate), docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item found in it, with the number of edits."""
    return find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
