"""Learned jobs against planted coefficients, plain formulas and baselines. Small rows are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.clustering import BisectingKMeans
from pyspark.sql import functions as F

from expworks.functions.keyed import key_unit
from expworks.plans import corpus
from expworks.plans.experiments import seizure_spectrum_experiment
from expworks.plans.recommend import DrugRecommender, recommend_drugs_by_condition
from expworks.plans.runlogs import TIME_FACTORS, fit_task_times
from expworks.plans.splits import leakage
from expworks.sources.tables import load


def test_spectrum_equals_the_plain_formula(spark, sf001):
    rows = {r.segment_id: r for r in load(spark, sf001, "eeg_segments").collect()}
    n, k = np.arange(178), np.arange(178)[:, None]
    cosines = np.cos(np.pi * k * (2 * n + 1) / 356) * np.where(k == 0, math.sqrt(1 / 178), math.sqrt(2 / 178))
    scored = seizure_spectrum_experiment(spark, sf001).collect()
    for r in scored:
        samples = np.array([rows[r.segment_id][f"x{i}"] for i in range(1, 179)], float)
        assert np.allclose(r.spectrum, cosines @ samples, atol=1e-6) and r.label == rows[r.segment_id].y
    assert np.mean([r.label == r.prediction for r in scored]) >= 0.75


def test_task_times_recover_planted_factors(spark):
    draw = np.random.default_rng(7)
    n, planted = 6000, dict(zip(TIME_FACTORS, (0.5, 0.3, 0.02, -0.01, 0.0)))
    x = np.column_stack([draw.integers(0, 2, n), draw.integers(0, 2, n), draw.uniform(0, 50, n), draw.uniform(0, 80, n), np.zeros(n)])
    times = np.exp(6 + x @ np.array(list(planted.values())) + 0.4 * np.log(draw.exponential(size=n)))
    limit = draw.exponential(3000, n)  # some tasks are killed before they end
    rows = [(float(min(t, c)), bool(t <= c), *map(float, f)) for t, c, f in zip(times, limit, x)]
    told = fit_task_times(spark.createDataFrame(rows, ["duration_ms", "successful", *TIME_FACTORS]))
    assert math.log(told["base"]) == pytest.approx(6, abs=0.06) and told["sigma"] == pytest.approx(0.4, abs=0.03)
    for name, b in planted.items():
        assert math.log(told[name]) == pytest.approx(b, abs=0.05 if name in ("scoring", "remote") else 0.002)
    killed = spark.createDataFrame([(5.0, False, 0.0, 0.0, 0.0, 0.0, 0.0)], ["duration_ms", "successful", *TIME_FACTORS])
    assert fit_task_times(killed) == {}


def test_recommended_ratings_beat_the_mean(spark):
    draw = np.random.default_rng(3)
    taste, quality = draw.normal(size=(30, 2)), draw.normal(size=(40, 2))
    pairs = [(i, j) for i in range(30) for j in range(40)]
    rows = [(f"c{i}", f"d{j}", float(np.clip(round(6 + 1.5 * taste[i] @ quality[j] + draw.normal(0, 0.5)), 1, 10)), bool(draw.random() < 0.7)) for i, j in pairs * 2]
    reviews = spark.createDataFrame(rows, "condition string, drug_name string, rating double, train boolean")
    told = DrugRecommender(reviews.filter("train"))
    seen = reviews.filter("train").select("condition", "drug_name").distinct()
    error = told.expect(reviews.filter("not train").join(seen, ["condition", "drug_name"], "left_anti")).agg(
        F.avg((F.col("rating") - F.col("expected_rating")) ** 2), F.avg((F.col("rating") - told.mean) ** 2)).first()
    assert error[0] < 0.6 * error[1]
    unknown = spark.createDataFrame([("c0", "new"), ("new", "d0")], "condition string, drug_name string")
    assert [r.expected_rating for r in told.expect(unknown).collect()] == pytest.approx([told.mean] * 2)


def test_every_condition_gets_recommendations(spark, sf0001):
    best = recommend_drugs_by_condition(spark, sf0001, top=2).collect()
    conditions = {r.condition for r in load(spark, sf0001, "drug_reviews").collect()} - {None}
    assert {r.condition for r in best} == conditions and {r["rank"] for r in best} <= {1, 2}
    assert all(1 <= r.expected_rating <= 10 for r in best)


def test_leaked_rows_equal_brute_force(spark):
    nan = float("nan")
    rows = [(i, i % 3, [i % 7, None], nan if i % 5 == 0 else float(i % 11)) for i in range(200)] * 2
    table = spark.createDataFrame(rows, "id int, y int, a array<int>, b double")
    train = {r.id for r in table.filter(key_unit(F.col("id"), 42) < 0.8).collect()}
    answers: dict = {}
    for i, y, a, b in rows:
        if i in train:
            answers.setdefault((a[0], str(b)), set()).add(y)
    test = [(y, answers.get((a[0], str(b)))) for i, y, a, b in rows if i not in train]
    leaked, answered = sum(m is not None for _, m in test), sum(m == {y} for y, m in test)
    assert tuple(leakage(table, "id", "y", ["a", "b"]).first()) == (len(test), leaked, answered, leaked / len(test))
    assert tuple(leakage(table.limit(0), "id", "y", ["a", "b"]).first()) == (0, 0, 0, None)


def test_document_clusters_are_learned_from_vectors_cached_by_the_learner(spark, tmp_path, monkeypatch):
    triples = [(d, 1 + w + 50 * (d % 2), 1) for d in range(20) for w in range(5)]
    spark.createDataFrame(triples, "doc_id bigint, word_id int, cnt int").write.parquet(str(tmp_path / "word_triples.parquet"))
    cached, fit = [], BisectingKMeans.fit

    def watched(learner, docs):
        cached.append(docs.storageLevel.useMemory or docs.storageLevel.useDisk)
        return fit(learner, docs)

    monkeypatch.setattr(BisectingKMeans, "fit", watched)
    found = {r.doc_id: r.cluster for r in corpus.bisecting_kmeans_documents(spark, str(tmp_path), k=2).collect()}
    assert cached == [False]  # over a cached table the learner would decode every vector in each pass
    assert len(found) == 20 and found[0] != found[1]
    assert all(found[d] == found[d % 2] for d in found)
