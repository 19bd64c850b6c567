"""Helpers shared by the corpus operators: written intermediate tables, ASCII text rules."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expworks.session import fresh_dir

SPACE = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of files, never the work
    behind them, and branches that use the table do not repeat that work.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_by_worker(key: Any, make: Callable[[], Any]) -> Any:
    """What make() gives, kept by this Python worker for its later tasks until another key is asked for.

    Each task gets the library's functions by value, with module variables of its own. What is
    kept there is made anew by every task, while the last task's still takes up memory.
    """
    kept = vars(sys).setdefault("_kept_by_worker", {})
    if key not in kept:
        kept.clear()
        kept[key] = make()
    return kept[key]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def single_spaced(text: Column) -> Column:
    """Every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")
