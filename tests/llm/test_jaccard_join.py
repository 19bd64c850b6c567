"""Components of near duplicates against brute force; the texts are made up for the tests."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from expworks.llm.jaccard_join import THRESHOLD, _may_be_similar, keep_one_of_each, parity, similar_components, wide_parity


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    top = {i: i for i, _ in rows}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                top[high] = low
    return {(i, len(s), find(i)) for i, s in sets}


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    common = rng.choices(vocabulary, k=25)
    rows = [(0, None), (1, ""), (2, " \t"), (3, "one"), (4, "ONE"), (5, "a b c d"), (6, "a b c d e"), (7, "A b\nc d e")]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([6, 8, 9, 12, 20, 60, 200])) + common * rng.randrange(2)
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25 + 2)):
                copy[rng.choice([0, -1, rng.randrange(len(copy))])] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy[:rng.choice([len(copy), len(copy) - 1])])))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = made_up_rows(seed)
    got = similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == brute_force(rows) and len(got) == len(rows)


def test_many_copies_with_independent_changes_equal_brute_force(spark):
    rng = random.Random(5)
    base = [f"b{i}" for i in range(50)]
    rows = [(0, " ".join(base))]
    for i in range(1, 160):
        copy = list(base)
        for _ in range(rng.choice([1, 2, 2, 3])):
            at = rng.randrange(len(copy))
            copy[at:at + rng.choice([0, 1, 1, 2])] = [f"new{rng.randrange(300)}"]
        rows.append((i, " ".join(copy)))
    got = similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == brute_force(rows)


def test_one_document_of_each_component_stays(spark):
    rows = [(i, t, "x") for i, t in made_up_rows(3)] + [(None, "no id at all here", "x"), (3, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    stay = keep_one_of_each(docs)
    assert stay.columns == docs.columns
    tops = {c for _, _, c in brute_force([(i, t) for i, t, _ in rows if i is not None])}
    assert {r.doc_id for r in stay.collect()} == tops | {None}


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").filter(F.lit(False))
    assert similar_components(docs, Fraction(1, 2)).collect() == []


def test_bitmaps_tell_long_texts_apart_and_keep_similar_ones(spark):
    values = np.random.default_rng(7).integers(0, 2**63, 12000, dtype=np.uint64)
    sets = [values[:4000], values[300:4300], values[3000:7000], values[:4500], values[7000:11500]]  # two widths of bitmap
    rows = [(i, len(s), parity(s).tolist(), wide_parity(s).tolist()) for i, s in enumerate(sets)]
    groups = spark.createDataFrame(rows, "set_id long, size int, parity array<long>, wide array<long>")
    pairs = groups.select(F.col("set_id").alias("a")).join(groups.select(F.col("set_id").alias("b")), F.col("a") < F.col("b"))
    assert {tuple(r) for r in _may_be_similar(pairs, groups, THRESHOLD).collect()} == {(0, 1), (0, 3), (1, 3)}
