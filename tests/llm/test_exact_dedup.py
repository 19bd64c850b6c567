"""Exact duplicates against a brute-force grouping; all texts are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from expworks.llm.exact_dedup import drop_exact_copies, exact_copies

LONG = "One sentence of many words stands here. " * 300
ROWS = [
    (5, "a b", "x"), (3, "a  b", "y"), (4, "a\tb", None), (9, "a b ", "x"), (8, None, "x"), (7, "", "x"),
    (11, LONG, "x"), (10, LONG.replace(" ", "\n"), "x"), (12, LONG + "end", "x"), (13, "no.breaks" * 3000, "x"),
    (14, "no.breaks" * 3000, "x"), (15, "same", "x"), (15, "same", "x"), (15, "other", "x"), (None, "a b", "x"),
]


def brute_force(rows):
    groups = {}
    for i, (doc_id, text, _) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append((doc_id is None, doc_id or 0, doc_id))
    return {k: (min(v)[2], len(v)) for k, v in groups.items()}


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.length(c).cast("long")])
def test_equals_brute_force_even_when_chunk_hashes_clash(spark, chunk_hash):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string")
    got = exact_copies(docs, chunk_hash).collect()
    want = brute_force(ROWS)
    expected = sorted((r[0] or -1, want[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")]) for r in ROWS)
    assert sorted((r.doc_id or -1, (r.keep_id, r.group_size)) for r in got) == expected
    assert sum(r.kept for r in got) == len(want)


def test_rows_that_stay_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string")
    stay = drop_exact_copies(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == [3, 7, 9, 10, 12, 13, 15, 15]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(docs).collect() == []
