"""Dataset jobs against brute force. Small rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from expworks.operators.importance import areas_under_roc, permutation_importance
from expworks.operators.learners import class1
from expworks.operators.neighbours import cells_to_search, nearest_neighbours
from expworks.plans.datasets import similar_recordings, training_set_profile
from expworks.plans.learners import collider_attribute_importance
from expworks.sources.tables import SEIZURE_FEATURES


def true_distances(keys, groups, vectors):
    far = np.sqrt(((vectors[:, None] - vectors[None]) ** 2).sum(2))
    far[np.array(groups)[:, None] == np.array(groups)] = np.inf
    return {k: np.sort(row) for k, row in zip(keys, far)}


def test_similar_recordings_reach_the_true_distances(spark, sf001):
    table = spark.read.parquet(f"{sf001}/eeg_segments.parquet").toPandas().drop_duplicates("segment_id")
    vectors = table[SEIZURE_FEATURES].to_numpy(float)
    truth = true_distances(table.segment_id, [s.split("-")[0] for s in table.segment_id], vectors)
    place, labels = dict(zip(table.segment_id, vectors)), dict(zip(table.segment_id, table.y))
    rows = similar_recordings(spark, sf001).collect()
    assert len(rows) == 5 * len(table) == len({(r.segment_id, r.neighbour_id) for r in rows})
    hits = {}
    for r in rows:
        assert r.segment_id.split("-")[0] != r.neighbour_id.split("-")[0]
        assert (r.label, r.neighbour_label) == (labels[r.segment_id], labels[r.neighbour_id])
        assert r.distance == pytest.approx(np.linalg.norm(place[r.segment_id] - place[r.neighbour_id]))
        hits.setdefault(r.label, []).append(r.distance <= truth[r.segment_id][4] + 1e-9)
    assert np.mean(sum(hits.values(), [])) >= 0.9 and min(map(np.mean, hits.values())) >= 0.8


def test_a_group_that_fills_its_own_cells_still_finds_others(spark):
    # Group a holds most rows, far from all others; b and c have four rows, d has a missing value.
    rng = np.random.default_rng(3)
    rows = [(i, "a", *map(float, rng.normal(0, 1, 2))) for i in range(300)]
    rows += [(1000 + i, g, 500.0 + i, 500.0) for i, g in enumerate("bbcc")] + [(2000, "d", None, 1.0), (2001, None, 900.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, g string, x double, y double")
    whole = [r for r in rows if r[2] is not None]
    truth = true_distances([r[0] for r in whole], [r[1] or "" for r in whole], np.array([r[2:] for r in whole]))
    for block in (2000, 20):
        got = {}
        for r in nearest_neighbours(df, "id", "g", ["x", "y"], wanted=5, block_rows=block).collect():
            got.setdefault(r.key, []).append(r.distance)
        assert set(got) == set(truth)
        for key, found in got.items():
            assert len(found) == 5 and (key >= 1000 or np.allclose(sorted(found), truth[key][:5]))
    assert nearest_neighbours(df.limit(0), "id", "g", ["x", "y"]).collect() == []
    assert nearest_neighbours(df.filter("g = 'a'"), "id", "g", ["x", "y"]).collect() == []


def test_cells_without_enough_others_do_not_count():
    order, others = np.array([3, 1, 0, 2, 4]), np.array([9, 2, 9, 0, 9])
    assert cells_to_search(order, others, 5, 1).tolist() == [1, 0]
    assert cells_to_search(order, others, 5, 2).tolist() == [1, 0, 2]
    assert cells_to_search(order, others, 10, 1).tolist() == [1, 0, 2, 4]


def test_profile_of_repeated_nan_and_missing_rows(spark):
    df = spark.createDataFrame([(1, 0.0, 1), (1, 0.0, 1), (2, float("nan"), 1), (3, 2.0, 0)], "id int, x double, label int")
    used = F.array_compact(F.array(F.when(F.col("x") != 0, F.lit(0))))
    assert tuple(training_set_profile("t", df, used, "label").first()) == ("t", 3, 1, 1, 2, 2 / 3, 2, 2 / 3)
    assert tuple(training_set_profile("t", df.limit(0), used, "label").first()) == ("t", 0, 0, 0, 0, None, 0, None)


def test_areas_equal_the_evaluator(spark):
    rng = np.random.default_rng(1)
    rows = [(int(g), float(s), int(rng.random() < s / 9)) for g, s in zip(rng.integers(0, 3, 500), rng.integers(0, 9, 500))]
    df = spark.createDataFrame([*rows, (7, 1.0, 1)], "g int, score double, label int")
    got = dict(map(tuple, areas_under_roc(df, "g").collect()))
    assert got.pop(7) is None
    judge = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    for g, area in got.items():
        assert area == pytest.approx(judge.evaluate(df.filter(F.col("g") == g)))


def test_only_the_deciding_feature_matters(spark):
    rng = np.random.default_rng(2)
    rows = [(i, float(a), float(b), float(a > 0)) for i, (a, b) in enumerate(rng.normal(0, 1, (400, 2)))]
    df = spark.createDataFrame(rows, "id long, a double, b double, label double")
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), DecisionTreeClassifier(maxDepth=1)]).fit(df)
    first, second = permutation_importance(model, df, "id", ["a", "b"], class1("probability")).orderBy("rank").collect()
    assert (first.feature, second.feature, second.auc_drop) == ("a", "b", 0.0)
    assert first.auc == second.auc > 0.95 and 0.4 < first.auc - first.auc_drop < 0.6


def test_collision_masses_matter_most(spark, data_root):
    rows = collider_attribute_importance(spark, f"{data_root}/sf0.1").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 29)) and len({r.auc for r in rows}) == 1
    assert {r.feature for r in rows[:2]} == {"m_bb", "m_wwbb"}
    assert all(abs(r.auc_drop) < 0.02 for r in rows if r.feature.endswith("_phi"))
