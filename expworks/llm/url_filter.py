"""URL rules judged through a cascade of Bloom filters.

A rule is a host followed by a path prefix, such as ``example.net/en/``. It fits the
host and all its subdomains when the URL's path starts with the rule's path, and the
longest fitting rule decides. The candidate keys of a URL are its host suffixes joined
with its path prefixes, so "which rule fits" is a question of exact set membership.

Membership is answered without a join. The first filter encodes the listed keys; the
second encodes those keys of the corpus that the first accepts by mistake; the third the
listed keys that the second accepts, and so on until no mistake is left. As every key
that occurs in the corpus was tried while building, the answers are exact for it. The
false positive rate of the first filter falls with the size of the corpus, so that about
as many mistakes as listed keys remain: the filters take some 30 bits per listed key,
whatever the corpus holds, and reach the tasks as scalar subqueries.

Defined results: a null URL, or one without ``://``, has an empty host and path and fits
no rule. A key listed with both verdicts blocks. Of two rules of equal length the one with
the longer host wins. Repeated rows are judged one by one, and extra columns stay.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.llm.tables import ascii_lower, written
from expworks.sources.tables import load

DEFAULT_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """The distinct (labels in the host, characters in the path) of a rule list.

    They say which keys of a URL can be listed at all. Their number follows the variety
    of the rule list and not the corpus.
    """
    host = F.substring_index("rule", "/", 1)
    shape = F.size(F.split(host, r"\.")), F.length("rule") - F.length(host)
    return sorted((r[0], r[1]) for r in rules.select(*shape).distinct().collect())


def _mask(key: Column, level: int, hashes: int) -> Column:
    """The bits of a key inside its 64-bit word."""
    h = F.xxhash64(key, F.lit(level))
    return reduce(lambda a, b: a.bitwiseOR(b), [
        _one_bit(F.shiftright(h, 6 * i).bitwiseAND(F.lit(63))) for i in range(hashes)])


def _one_bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def _word(key: Column, level: int, words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), key), F.lit(words).cast("long"))


def _bits(keys: DataFrame, level: int, words: int, hashes: int) -> DataFrame:
    """One row with the filter as an array of 64-bit words."""
    key = F.col("key")
    set_bits = keys.select(_word(key, level, words).alias("word"), _mask(key, level, hashes).alias("bits"))
    none = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    merged = none.unionByName(set_bits).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return merged.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("bits"))


def filter_size(keys: int, rate: float) -> tuple[int, int]:
    """(words, hashes) of a filter that accepts at most this share of foreign keys.

    All bits of a key lie in one word, so a lookup reads a single word; the number of keys
    that share a word follows a Poisson distribution.
    """
    hashes = min(10, max(1, round(-math.log2(rate))))
    words = math.ceil(keys / 45)
    while True:
        load, share, accepted = keys / words, math.exp(-keys / words), 0.0
        for j in range(1, int(load + 12 * math.sqrt(load) + 12)):
            share *= load / j
            accepted += share * (1 - (1 - 1 / 64) ** (j * hashes)) ** hashes
        if accepted <= rate * 1.05:
            return words, hashes
        words = math.ceil(words * 1.25)


class BloomCascade:
    """Exact membership of the corpus's keys in a listed set."""

    def __init__(self, levels: list[tuple[DataFrame, int, int]]):
        self.levels = levels

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, universe_size: int) -> BloomCascade:
        """listed, universe: tables of one column ``key``. universe_size: at least the number
        of distinct keys in the universe; it sets the rate of the first filter only."""
        inside, outside, levels = written(listed.select("key").distinct(), "listed-keys"), universe, []
        n = inside.count()
        while n:
            rate = 0.5 if levels else min(0.5, math.sqrt(0.5) * n / max(universe_size, 1))
            words, hashes = filter_size(n, rate)
            level = (written(_bits(inside, len(levels), words, hashes), "bloom-level"), words, hashes)
            mistaken = outside.filter(cls._accepts(F.col("key"), level, len(levels))).select("key").distinct()
            if not levels:
                mistaken = mistaken.join(inside, "key", "left_anti")
            levels.append(level)
            inside, outside = written(mistaken, "bloom-mistakes"), inside
            n = inside.count()
        return cls(levels)

    @staticmethod
    def _accepts(key: Column, level: tuple[DataFrame, int, int], depth: int) -> Column:
        bits, words, hashes = level
        mask = _mask(key, depth, hashes)
        return F.get(bits.scalar(), _word(key, depth, words).cast("int")).bitwiseAND(mask) == mask

    def contains(self, key: Column) -> Column:
        """True for listed keys: the first filter that refuses a key settles it."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in reversed(range(len(self.levels))):
            refused = F.lit(depth % 2 == 1)
            answer = F.when(self._accepts(key, self.levels[depth], depth), answer).otherwise(refused)
        return answer


def _key(shape: tuple[int, int]) -> Column:
    labels, path = shape
    return F.concat(F.substring_index("host", ".", -labels), F.left("path", F.lit(path)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Append host, path, rule and verdict to a table of URLs.

    rules: columns rule (host and path prefix) and verdict (allow or block). A URL that no
    rule fits gets a null rule and the default verdict.
    """
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    shapes = rule_shapes(rules)
    if not shapes:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = parts.select(F.explode(F.array(*map(_key, shapes))).alias("key"))
    most = pages.count() * len(shapes)
    fits = []
    for verdict in ("allow", "block"):
        listed = rules.filter(F.col("verdict") == verdict).select(F.col("rule").alias("key"))
        cascade = BloomCascade.build(listed, keys, most)
        for labels, path in shapes:
            key = _key((labels, path))
            fits.append(F.when(cascade.contains(key), F.struct(
                F.length(key).alias("length"), F.length(F.substring_index("host", ".", -labels)).alias("host_length"),
                F.lit(verdict).alias("verdict"), key.alias("rule"))))
    best = F.greatest(*fits)
    return parts.withColumn("_best", best).withColumns({
        "rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that decides and the verdict."""
    rules = spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string")
    return judge_urls(load(spark, data_dir, "pages").select("page_id", "url"), rules)
