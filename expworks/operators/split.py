"""Splitters: divide a table into parts (train and test for an experiment)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expworks.functions.keyed import cumulative_bounds, key_unit, part_index


def keyed_parts(df: DataFrame, key: str, weights: list[float], seed: int = 42) -> list[DataFrame]:
    """Split by a hash of the key: reproducible on any partitioning, and every row of
    one key lands in the same part. Each part is a filter over the same plan, so the
    hash is computed inside the scan's codegen stage and no shuffle is needed."""
    n = len(cumulative_bounds(weights))
    part = part_index(key_unit(F.col(key), seed), weights)
    return [df.filter(part == F.lit(i)) for i in range(n)]


def with_keyed_part(df: DataFrame, key: str, weights: list[float], seed: int = 42,
                    names: list[str] | None = None) -> DataFrame:
    """Add u and the part (an index, or a name from names) as columns."""
    u = key_unit(F.col(key), seed)
    out = df.withColumn("u", u).withColumn("part", part_index(F.col("u"), weights))
    if names:
        out = out.withColumn("part", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("part") + 1))
    return out


@dataclass
class KeyedSplitter:
    """Splitter slot: keyed hash split (see keyed_parts)."""

    key: str
    weights: list[float] = field(default_factory=lambda: [0.8, 0.2])
    seed: int = 42

    def split(self, df: DataFrame) -> list[DataFrame]:
        return keyed_parts(df, self.key, self.weights, self.seed)


@dataclass
class RandomSplitter:
    """Splitter slot: Spark's random split by weight. Sizes are approximate; with a seed
    the split repeats for the same input layout."""

    weights: list[float] = field(default_factory=lambda: [0.8, 0.2])
    seed: int | None = None

    def split(self, df: DataFrame) -> list[DataFrame]:
        ws = [float(w) for w in self.weights]
        cumulative_bounds(ws)
        if self.seed is None:
            return df.randomSplit(ws)
        return df.randomSplit(ws, int(self.seed))


@dataclass
class NoSplitter:
    """Without a splitter, train and test are both the whole table."""

    def split(self, df: DataFrame) -> list[DataFrame]:
        return [df, df]
