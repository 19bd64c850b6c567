"""Specification document validation."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from expworks.plans.specs import validate_document


def comp(classname, **params):
    return {"classname": classname, "parameters": params}


def _doc(**changes):
    """A made-up specification document, with the given keys changed or removed."""
    d = {
        "spark": {},
        "execution": {"storage": "MEMORY_ONLY", "lazily": False},
        "metrics": {"spark": {"level": "task", "writer": comp("writer.SparkWriter", location="m")}},
        "workflow": {
            "reader": comp("reader.SparkReader", format="parquet", location="t.parquet"),
            "transformers": [comp("transformer.ColumnRenamer", existingName="y", newName="label")],
            "splitter": comp("splitter.RandomSplitter", weights=[8, 2]),
            "preprocessors": [],
            "estimators": [comp("org.apache.spark.ml.classification.DecisionTreeClassifier", maxDepth=3)],
            "postprocessors": [],
            "evaluators": {"f1": comp("org.apache.spark.ml.evaluation.MulticlassClassificationEvaluator")},
        },
    }
    for path, value in changes.items():
        node = d
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        if value is None:
            del node[keys[-1]]
        else:
            node[keys[-1]] = value
    return json.dumps(d)


def test_valid_document():
    assert validate_document(_doc()) == []


def test_error_codes():
    assert validate_document('{"spark": {}') == ["malformed_json"]
    assert validate_document("[1, 2]") == ["malformed_json"]
    assert validate_document(_doc(execution__lazily=None)) == ["missing_key"]
    assert validate_document(_doc(workflow__transformers={"a": 1})) == ["bad_shape"]
    assert validate_document(_doc(execution__storage="MEMORY_SOMETIMES")) == ["bad_storage"]
    assert validate_document(_doc(metrics__spark__level="job")) == ["bad_level"]
    assert validate_document(_doc(workflow__splitter={"classname": "splitter.RandomSplitter",
                                                      "parameters": {"weights": [0.6, 0.3, 0.1]}})) == ["split_weights"]
    assert validate_document(_doc(workflow__evaluators={"fitTime": {
        "classname": "org.apache.spark.ml.evaluation.MulticlassClassificationEvaluator", "parameters": {}}})) == [
        "reserved_name"]
    assert validate_document(_doc(workflow__estimators=[{"classname": "org.apache.spark.ml.classification.Deep",
                                                         "parameters": {}}])) == ["unknown_class"]
    assert validate_document(_doc(workflow__reader={"classname": "reader.SparkReader"})) == ["bad_shape"]
    assert validate_document(_doc(execution__storage="NOPE", metrics__spark__level="x")) == ["bad_level", "bad_storage"]


def _runnable(location: str) -> str:
    """A made-up runnable document over the collision table, writing under location."""
    feats = ["lepton_pt", "m_bb", "m_wwbb"]
    return json.dumps({
        "spark": {"spark.master": "local"},
        "execution": {"storage": "MEMORY_AND_DISK_SER", "lazily": False},
        "metrics": {
            "applicative": {"writer": comp("writer.SparkWriter", location=f"./{location}/report.csv", format="csv",
                                           coalesce=1, options={"header": True})},
            "spark": {"level": "stage", "writer": comp("writer.SparkWriter", location=f"./{location}/metrics.csv",
                                                       format="csv", coalesce=1, options={"header": True})},
        },
        "workflow": {
            "reader": comp("reader.SparkReader", format="parquet", location="collider_events.parquet", options={}),
            "transformers": [comp("org.apache.spark.ml.feature.VectorAssembler", inputCols=feats, outputCol="features")],
            "splitter": comp("splitter.RandomSplitter", weights=[8, 2], seed=3),
            "preprocessors": [],
            "estimators": [comp("org.apache.spark.ml.classification.LogisticRegression", maxIter=10)],
            "postprocessors": [],
            "evaluators": {"auc": comp("org.apache.spark.ml.evaluation.BinaryClassificationEvaluator",
                                       metricName="areaUnderROC")},
        },
    })


def test_run_document_inline_and_from_file(spark, sf0001, tmp_path):
    from expworks.plans.specs import run_document
    from expworks.session import data_files

    out = str(tmp_path / "runs")
    inline = run_document(spark, _runnable("a"), sf0001, out)
    path = tmp_path / "doc.json"
    path.write_text(_runnable("b"))
    from_file = run_document(spark, str(path), sf0001, out)
    assert inline.values["auc"] == from_file.values["auc"]
    assert inline.values["trainCount"] + inline.values["testCount"] == 150
    assert len(data_files(spark, f"{out}/a/report.csv")) == 1
    assert len(data_files(spark, f"{out}/b/metrics.csv")) == 1


def test_run_specs_skips_invalid_and_records_failures(spark, sf0001, tmp_path):
    from expworks.plans.specs import run_specs

    docs = [(1, _runnable("x")), (2, '{"spark": {}'), (3, _runnable("x"))]
    specs = spark.createDataFrame(docs, "spec_id long, spec_text string")
    reports, failures = run_specs(spark, specs, sf0001, str(tmp_path / "runs"))
    assert {r.spec_id for r in reports.collect()} == {1}
    assert {r.name for r in reports.collect()} == {"auc", "fitTime", "transformTime", "trainCount", "testCount",
                                                   "resultsFirstRowSize"}
    failed = failures.collect()
    assert [r.spec_id for r in failed] == [3] and "exists" in failed[0].error


def test_spec_catalog(spark, sf001):
    from expworks.plans.specs import spec_catalog

    rows = {r.spec_id: r for r in spec_catalog(spark, sf001).collect()}
    assert len(rows) == 72
    valid = [r for r in rows.values() if r.valid]
    assert valid and all(r.table in ("eeg_segments", "drug_reviews", "collider_events") for r in valid)
    assert all(r.estimators for r in valid)
    assert all(r.errors == [] for r in valid)


def test_custom_components_in_every_slot(spark, sf001):
    from expworks.plans.custom import custom_component_slots

    rows = {r.name: r.value for r in custom_component_slots(spark, sf001).collect()}
    assert set(rows) == {"brier", "auc", "fitTime", "transformTime", "trainCount", "testCount",
                         "resultsFirstRowSize"}
    assert 0.0 <= rows["brier"] <= 1.0 and rows["auc"] > 0.6
    total = spark.read.parquet(f"{sf001}/collider_events.parquet").count()
    assert rows["trainCount"] + rows["testCount"] == total


def test_output_locations_stay_in_the_run_folder():
    import pytest

    from expworks.plans.specs import resolve_output

    assert resolve_output("hdfs://nn:8020/w/runs", "./metrics/run000/app-metrics.csv") == \
        "hdfs://nn:8020/w/runs/metrics/run000/app-metrics.csv"
    assert resolve_output("/w/runs/", "/a/b.csv") == "/w/runs/a/b.csv"
    with pytest.raises(ValueError):
        resolve_output("/w/runs", "../elsewhere")


class OddRows:
    """A made-up splitter without parameters."""

    def split(self, df):
        return [df.filter("event_id % 2 = 1"), df.filter("event_id % 2 = 0")]


def test_user_components_and_locations_as_given(spark, sf0001, tmp_path):
    from expworks.plans.specs import run_document

    doc = json.loads(_runnable("x"))
    doc["workflow"]["splitter"] = comp("lab.OddRows")
    doc["workflow"]["reader"]["parameters"]["location"] = f"{sf0001}/collider_events.parquet"
    for part in ("applicative", "spark"):
        doc["metrics"][part]["writer"]["parameters"]["location"] = f"file://{tmp_path}/out/{part}"
    assert validate_document(json.dumps(doc)) == ["split_weights", "unknown_class"]
    assert validate_document(json.dumps(doc), {"lab.OddRows": OddRows}) == []
    result = run_document(spark, json.dumps(doc), registry={"lab.OddRows": OddRows})
    rows = {r.event_id % 2 for r in result.results.select("event_id").collect()}
    assert rows == {0}
    assert spark.read.option("header", True).csv(str(tmp_path / "out" / "applicative")).count() == 6
    assert spark.read.option("header", True).csv(str(tmp_path / "out" / "spark")).count() > 0
    doc["workflow"]["estimators"] = [comp("lab.OddRows")]
    assert validate_document(json.dumps(doc), {"lab.OddRows": OddRows}) == ["wrong_slot"]


def test_catalogue_of_finished_runs(spark, sf0001, tmp_path):
    from expworks.plans.specs import run_catalogue, run_specs

    plain = json.loads(_runnable("b"))
    del plain["workflow"]["splitter"], plain["metrics"]["spark"], plain["metrics"]["applicative"]
    specs = spark.createDataFrame([(1, _runnable("a")), (2, json.dumps(plain))], "spec_id long, spec_text string")
    reports, failures = run_specs(spark, specs, sf0001, str(tmp_path))
    assert failures.isEmpty()
    told = {r.spec_id: r for r in run_catalogue(spark, specs, str(tmp_path)).collect()}
    scores = {r.name: r.value for r in reports.filter("spec_id = 1").collect()}
    first = told[1]
    assert (first.table_name, first.learner, first.metrics_level) == ("collider_events.parquet", "LogisticRegression", "stage")
    assert first.train_count + first.test_count == 150 and first.fit_ms == scores["fitTime"]
    assert [tuple(s) for s in first.scores] == [("auc", scores["auc"])]
    written = spark.read.option("header", True).csv(f"{tmp_path}/a/metrics.csv")
    assert first.metric_rows == written.count() > 0
    assert first.executor_run_ms == written.agg(F.sum("executor_run_time_ms")).first()[0]
    assert told[2].train_count is None and told[2].scores is None and told[2].metric_rows is None
