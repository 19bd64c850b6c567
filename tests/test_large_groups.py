"""Jobs whose groups, clusters or categories may be large, against brute force; the rows are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from expworks.operators import evaluate
from expworks.operators.features import CategoryCountCheck
from expworks.operators.learners import FeatureCompactor, url_examples
from expworks.plans import corpus, experiments, learners
from expworks.plans.specs import build_experiment, validate_document


def test_silhouette_in_blocks_of_clusters(spark, monkeypatch):
    from pyspark.ml.functions import array_to_vector

    rows = [([float(i % 7), float(i * i % 11)], i % 5) for i in range(40)]
    df = spark.createDataFrame(rows, "x array<double>, c int").select(array_to_vector("x").alias("f"), "c")
    whole = evaluate.silhouette(df, "f", "c").first()["value"]
    monkeypatch.setattr(evaluate, "BLOCK", 2)
    assert evaluate.silhouette(df, "f", "c").first()["value"] == pytest.approx(whole)


def test_feature_outside_the_space_fails(spark):
    df = spark.createDataFrame([([1, 7], [1.0, 2.0])], "feat_idx array<int>, feat_val array<double>")
    assert FeatureCompactor(max_features=7).fit(df).size == 2
    with pytest.raises(Exception, match="outside the feature space"):
        FeatureCompactor(max_features=6).fit(df)


def test_categories_are_counted_before_indexing(spark):
    df = spark.range(31).select(F.col("id").cast("string").alias("c")).union(spark.createDataFrame([(None,)], "c string"))
    assert CategoryCountCheck(inputCols=["c"], maxBins=32).transform(df) is df
    with pytest.raises(ValueError, match="maxBins"):
        CategoryCountCheck(inputCols=["c"], maxBins=31).transform(df)


def test_review_experiment_ends_without_a_report(spark, sf001):
    got = experiments.drug_review_experiment_as_shipped(spark, sf001)
    assert got.columns == ["name", "value"] and got.count() == 0


def test_calibrated_probability_follows_the_margin(spark, sf001):
    rows = learners.isotonic_margin_calibration(spark, sf001).orderBy("margin").collect()
    assert rows and all(0 <= r.p_malicious <= 1 for r in rows)
    assert all(a.p_malicious <= b.p_malicious for a, b in zip(rows, rows[1:]))


def test_a_component_as_a_parameter():
    def document(classifier):
        return {
            "spark": {}, "execution": {"storage": "MEMORY_ONLY", "lazily": False}, "metrics": {},
            "workflow": {
                "reader": {"classname": "reader.SparkReader", "parameters": {"location": "t.parquet"}},
                "transformers": [], "preprocessors": [], "postprocessors": [], "evaluators": {},
                "estimators": [{"classname": "org.apache.spark.ml.classification.OneVsRest", "parameters": {
                    "classifier": {"classname": classifier, "parameters": {"maxIter": 3}}}}],
            }}

    good = document("org.apache.spark.ml.classification.LinearSVC")
    assert validate_document(json.dumps(good)) == []
    assert build_experiment(good, None, "out").estimators[0].getClassifier().getMaxIter() == 3
    assert validate_document(json.dumps(document("org.apache.spark.ml.classification.Deep"))) == ["unknown_class"]


def test_distinct_words_are_estimated_without_a_sketch_for_every_document(spark, tmp_path):
    rows = [(1, w, 1) for w in range(1, 6)] + [(2, w, 1) for w in range(3, 30)] + [(3, 1, 2), (3, 1, 2), (None, 77, 1)]
    spark.createDataFrame(rows, "doc_id long, word_id int, cnt int").write.parquet(str(tmp_path / "word_triples.parquet"))
    got = corpus.approx_distinct_words(spark, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {("short", 2, 5), ("long", 1, 27), ("all", 3, 30)}
    sketches = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "approx_count_distinct" in line]
    assert len(sketches) == 2 and not any("doc_id" in line for line in sketches)


def test_sparse_vectors_are_built_in_small_batches(spark):
    urls = spark.createDataFrame([("u1", 1, [2, 9], [1.0, 0.5]), ("u2", -1, [9], [2.0])],
                                 "url_id string, label int, feat_idx array<int>, feat_val array<double>")
    compact = FeatureCompactor().fit(urls).transform(urls).select("url_id", "compact")
    whole = url_examples(urls).select("url_id", "features")
    assert {r.url_id: r.compact.toArray().tolist() for r in compact.collect()} == {"u1": [1.0, 0.5], "u2": [0.0, 2.0]}
    assert {r.url_id: r.features.indices.tolist() for r in whole.collect()} == {"u1": [1, 8], "u2": [8]}
    for vectors in (compact, whole):  # an Arrow batch would hold up to 10,000 rows as Python objects
        assert "ArrowEvalPython" not in vectors._jdf.queryExecution().executedPlan().toString()
