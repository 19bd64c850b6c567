"""Results that depend on plan details, concurrent runs or document shapes."""

import json
from threading import Thread

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from expworks.operators.features import NumberedAssembler
from expworks.operators.ranking import position_in_group
from expworks.operators.split import KeyedSplitter
from expworks.plans.experiments import SEED, collider_experiment
from expworks.plans.specs import ml_class, run_document, validate_document
from expworks.plans.workflow import Experiment, run_experiment


def test_tree_is_ranked_by_probability(spark, sf001):
    run = collider_experiment(spark, sf001, estimator=DecisionTreeClassifier(maxDepth=6, seed=SEED))
    rows = run.results.select("label", F.element_at(F.unwrap_udt("probability")["values"], 2).alias("p")).collect()
    good, bad = ([r.p for r in rows if r.label == k] for k in (1.0, 0.0))
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert run.values["auc"] == pytest.approx(auc, abs=1e-9)


def test_positions_are_gap_free_without_exchange_reuse(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_000_000).select(F.lit("g").alias("g"), F.xxhash64("id").alias("v"))
        told = position_in_group(rows, "g", [F.col("v")]).agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(told) == (1_000_000, 0, 999_999)


def test_concurrent_runs_report_their_own_jobs(spark, sf0001):
    found = {}

    def run(name):
        result = run_experiment(spark, Experiment(
            reader=lambda s: s.read.parquet(f"{sf0001}/eeg_segments.parquet"),
            transformers=[NumberedAssembler(prefix="x", count=178, labelSource="y")],
            splitter=KeyedSplitter("segment_id", [0.8, 0.2], seed=42),
            estimators=[DecisionTreeClassifier(maxDepth=3, seed=42)],
            evaluators={"f1": MulticlassClassificationEvaluator(metricName="f1")}, metrics_level="stage"))
        found[name] = result.run_id, {r.job_group for r in result.metrics.select("job_group").distinct().collect()}

    threads = [Thread(target=run, args=(k,)) for k in "ab"]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    for run_id, groups in found.values():
        assert groups == {f"fit-{run_id}", f"score-{run_id}"}
    assert len(found) == 2


def document(location):
    """A small valid document made up for the tests."""
    return {
        "spark": {}, "execution": {"storage": "MEMORY_ONLY", "lazily": True}, "metrics": {},
        "workflow": {"reader": {"classname": "reader.SparkReader", "parameters": {"format": "parquet", "location": location}},
                     "transformers": [{"classname": "own.Assembler", "parameters": {"prefix": "x", "count": 178, "labelSource": "y"}}],
                     "preprocessors": [], "postprocessors": [], "evaluators": {},
                     "estimators": [{"classname": "org.apache.spark.ml.classification.DecisionTreeClassifier", "parameters": {"maxDepth": 2}}]}}


def test_documents_use_their_own_locations_and_components(spark, sf0001, tmp_path):
    text = json.dumps(document(f"{sf0001}/eeg_segments.parquet"))
    assert validate_document(text) == ["unknown_class"]
    run = run_document(spark, text, None, str(tmp_path), {"own.Assembler": NumberedAssembler})
    assert run.values["testCount"] > 0


@pytest.mark.parametrize("path", [("workflow", "transformers"), ("workflow", "reader"), ("execution", "lazily")])
def test_null_for_a_required_key_is_a_bad_shape(path):
    doc = document("t.parquet")
    doc[path[0]][path[1]] = None
    assert "bad_shape" in validate_document(json.dumps(doc), ("own.Assembler",))


def test_only_stages_and_evaluators_are_known_classes():
    assert ml_class("org.apache.spark.ml.feature.StringIndexer") is not None
    assert ml_class("org.apache.spark.ml.evaluation.RegressionEvaluator") is not None
    for name in ("linalg.Vectors", "classification.DataFrame", "feature.Any"):
        assert ml_class(f"org.apache.spark.ml.{name}") is None
