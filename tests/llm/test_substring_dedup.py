"""Repeated passages against brute force; the texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from expworks.llm.substring_dedup import without_repeats


def brute_force(rows, length=13):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    least = {}
    for i, words in split:
        for k in range(len(words) - length + 1 if i is not None else 0):
            window = tuple(words[k:k + length])
            least[window] = min(i, least.get(window, i))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - length + 1 if i is not None else 0):
            if least[tuple(words[k:k + length])] < i:
                gone.update(range(k, k + length))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i or -1, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["É", "a b", "x\u0085"]
    passages = [rng.choices(words, k=k) for k in (12, 13, 14, 40, 90)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, " ".join(["again"] * 60)), (4, " ".join(["again"] * 30))]
    for i in range(5, 90):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += rng.choices(words, k=rng.randrange(0, 30)) + rng.choice([*passages, [], []])
        rows.append((i, rng.choice([" ", "\t ", "\n"]).join(parts)))
    rng.shuffle(rows)
    return rows + [(7, rows[3][1]), rows[5], rows[5], (None, " ".join(passages[4]))]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = made_up_rows(seed)
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    told = sorted((r.doc_id or -1, r.n_words, r.n_removed, r.kept_sha256) for r in got.collect())
    assert told == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").filter(F.lit(False))
    assert without_repeats(docs).collect() == []
