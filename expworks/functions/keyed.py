"""Keyed hashing: a row's position in [0, 1) computed from its key alone.

A split or a fold assignment built on these values depends only on the key and
the seed, never on partitioning, row order or the number of executors, so a
rerun on another cluster layout puts every row on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def key_unit(key: Column | str, seed: int | str = 42) -> Column:
    """u = first 8 hex digits of md5('<seed>:' + key as text), read as an integer / 2^32."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def cumulative_bounds(weights: list[float]) -> list[float]:
    """Upper bounds of each part in [0, 1] for weights scaled to sum to 1."""
    ws = [float(w) for w in weights]
    if not ws or any(w < 0 for w in ws) or sum(ws) <= 0:
        raise ValueError(f"weights must be non-negative with a positive sum, got {weights!r}")
    total = sum(ws)
    bounds, acc = [], 0.0
    for w in ws:
        acc += w / total
        bounds.append(acc)
    bounds[-1] = 1.0
    return bounds


def part_index(u: Column, weights: list[float]) -> Column:
    """Index of the part whose cumulative bound first exceeds u."""
    bounds = cumulative_bounds(weights)
    expr = F.lit(len(bounds) - 1)
    for i in range(len(bounds) - 2, -1, -1):
        expr = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr
