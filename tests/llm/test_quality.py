"""Model probabilities against a plain implementation, and held-out labels. Short texts are made up for the tests."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from expworks.llm import quality
from expworks.llm.quality import ORDER, _discounts, count_sequences, judge_quality, sequence_probabilities
from expworks.sources.tables import load

TEXTS = ["the cat sat on the mat", "the dog sat on the log", "é è ê", "", None, "a man, a plan, a canal: panama " * 20]


def windows(text):
    data = b"\n" * (ORDER - 1) + text.encode()
    return [data[i:i + ORDER] for i in range(len(data) - ORDER + 1)]


def plain_model(texts, spark):
    counts = {ORDER: Counter(w for t in texts for w in windows(t or ""))}
    for k in range(ORDER - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    discounts = {k: _discounts(spark.createDataFrame([(n,) for n in c.values()], "n long")) for k, c in counts.items()}
    totals, free = defaultdict(int), defaultdict(float)
    for k, c in counts.items():
        for g, n in c.items():
            totals[k, g[:-1]] += n
            free[k, g[:-1]] += discounts[k][min(n, 3) - 1]

    def p(g):
        k = len(g)
        below = p(g[1:]) if k > 1 else 1 / 256
        if not totals[k, g[:-1]]:
            return below
        n = counts[k][g]
        own = n - discounts[k][min(n, 3) - 1] if n else 0.0
        return (own + free[k, g[:-1]] * below) / totals[k, g[:-1]]

    return p


def test_probabilities_equal_a_plain_model(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    other = spark.createDataFrame([("the cow, é!",), ("zzz the",)], "text string")
    got = {r.gram.to_bytes(ORDER, "big"): r.p for r in sequence_probabilities(count_sequences(docs), count_sequences(other)).collect()}
    p = plain_model(TEXTS, spark)
    assert set(got) == {w for t in ("the cow, é!", "zzz the") for w in windows(t)}
    for gram, value in got.items():
        assert value == pytest.approx(p(gram), rel=1e-9)


def test_labelled_documents_and_parts(spark, sf001, monkeypatch):
    docs, labels = load(spark, sf001, "documents"), load(spark, sf001, "labels")
    learned = labels.filter("quality = 1 and doc_id % 2 = 0")
    told = judge_quality(docs, learned)
    assert told.count() == docs.count()
    held_out = told.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    share = {r.quality: r.kept for r in held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.9 and share[0] < 0.35
    monkeypatch.setattr(quality, "PART_ROWS", 20_000)
    again = judge_quality(docs, learned)
    columns = "doc_id", F.round("perplexity", 3), "kept"
    assert sorted(map(tuple, again.select(*columns).collect())) == sorted(map(tuple, told.select(*columns).collect()))


def test_odd_rows(spark):
    rows = [(1, "en", "fine words here"), (1, "en", "fine words here"), (2, None, "fine words"), (3, "xx", ""), (None, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    none = docs.filter(F.lit(False))
    told = judge_quality(docs, docs).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in told if r.perplexity is None) == [(0, False), (3, False)]
    assert len(told) == 5 and judge_quality(none, docs).collect() == [] and judge_quality(docs, none).count() == 5
