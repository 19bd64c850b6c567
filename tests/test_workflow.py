"""The experiment workflow: fitting scopes, eager and lazy runs, outputs and errors."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from expworks.operators.split import KeyedSplitter, RandomSplitter
from expworks.plans.experiments import seizure_experiment
from expworks.plans.workflow import Experiment, report_table, run_experiment
from expworks.session import data_files, fresh_dir


def _exp(df, **kw):
    base = dict(
        reader=df,
        transformers=[VectorAssembler(inputCols=["x"], outputCol="features")],
        splitter=KeyedSplitter("k", [0.5, 0.5], 1),
        estimators=[DecisionTreeClassifier(maxDepth=2, seed=1)],
        evaluators={"accuracy": MulticlassClassificationEvaluator(metricName="accuracy")},
    )
    base.update(kw)
    return Experiment(**base)


@pytest.fixture()
def toy(spark):
    return spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") % 10).cast("double").alias("x"),
                                      (F.col("id") % 10 >= 5).cast("double").alias("label"))


def test_report_rows(spark, toy):
    res = run_experiment(spark, _exp(toy))
    v = res.values
    assert set(v) == {"accuracy", "fitTime", "transformTime", "trainCount", "testCount", "resultsFirstRowSize"}
    assert v["trainCount"] + v["testCount"] == 400 and v["accuracy"] == 1.0
    assert v["resultsFirstRowSize"] == len(res.results.columns)


def test_only_what_is_read_is_cached_and_one_table_only_once(spark, toy, monkeypatch):
    cached, persist = [], type(toy).persist
    monkeypatch.setattr(type(toy), "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    res = run_experiment(spark, _exp(
        toy, splitter=None, preprocessors=[StandardScaler(inputCol="features", outputCol="scaled")],
        estimators=[KMeans(k=2, featuresCol="scaled", seed=1)], evaluators={"silhouette": ClusteringEvaluator(featuresCol="scaled")}))
    assert cached == [["scaled"], ["scaled", "prediction"]]
    assert res.results.columns == ["k", "x", "label", "features", "scaled", "prediction"]
    assert res.values["trainCount"] == res.values["testCount"] == 400 and res.values["resultsFirstRowSize"] == 6

    cached.clear()
    run_experiment(spark, _exp(toy, evaluators={"rows": lambda results: float(results.select("k").count())}))
    assert cached[0] == cached[1] == ["k", "x", "label", "features"]


def test_reserved_and_three_way_split_fail(spark, toy):
    with pytest.raises(ValueError):
        run_experiment(spark, _exp(toy, evaluators={"fitTime": MulticlassClassificationEvaluator()}))
    with pytest.raises(ValueError):
        run_experiment(spark, _exp(toy, splitter=RandomSplitter([1, 1, 1], 3)))
    with pytest.raises(ValueError):
        run_experiment(spark, _exp(toy, storage="MEMORY_SOMETIMES"))
    with pytest.raises(ValueError):
        run_experiment(spark, _exp(toy, metrics_level="job"))
    with pytest.raises(ValueError):
        report_table(spark, {"testCount": 1.0}, {})


def test_preprocessor_fitted_on_train_only(spark, toy):
    # The test half gets huge x values; a scaler fitted on train rows never sees them.
    df = toy.withColumn("x", F.when(F.col("k") % 2 == 1, F.col("x") * 1000).otherwise(F.col("x")))
    class OddEven:
        def split(self, d):
            return [d.filter(F.col("k") % 2 == 0), d.filter(F.col("k") % 2 == 1)]

    exp = _exp(df, transformers=[VectorAssembler(inputCols=["x"], outputCol="raw")], splitter=OddEven(),
               preprocessors=[StandardScaler(inputCol="raw", outputCol="features", withMean=True)])
    res = run_experiment(spark, exp)
    assert res.values["trainCount"] == 200
    # Train rows have x = 0, 2, 4, 6 and 8, forty times each.
    spread = (8 * 200 / 199) ** 0.5
    scaled = {r.x: r.features[0] for r in res.results.select("x", "features").distinct().collect()}
    assert scaled == {x: pytest.approx((x - 4) / spread) for x in (1000.0, 3000.0, 5000.0, 7000.0, 9000.0)}


def test_eager_and_lazy_scores_agree(spark, toy):
    a = run_experiment(spark, _exp(toy)).values
    b = run_experiment(spark, _exp(toy, lazily=True)).values
    for k in ("accuracy", "trainCount", "testCount", "resultsFirstRowSize"):
        assert a[k] == b[k]


def test_outputs_single_file_and_rerun_rules(spark, sf0001):
    out = fresh_dir(spark, "test_rerun")
    first = seizure_experiment(spark, sf0001, out).values
    assert len(data_files(spark, f"{out}/report")) == 1
    assert len(data_files(spark, f"{out}/metrics")) == 1
    with pytest.raises(FileExistsError):
        seizure_experiment(spark, sf0001, out)
    second = seizure_experiment(spark, sf0001, out, overwrite=True).values
    for k in ("f1", "accuracy", "trainCount", "testCount", "resultsFirstRowSize"):
        assert first[k] == second[k]
    assert len(data_files(spark, f"{out}/report")) == 1


def test_stage_totals_match_task_totals(spark, sf0001):
    from expworks.operators.eventlog import STAGE_SUMS
    from expworks.plans.runlogs import stage_metrics_table, task_metrics_table

    attempt = ["app_id", "stage_id", "stage_attempt"]
    stages = stage_metrics_table(spark, sf0001).filter("task_ends > 0").select(*attempt, "task_ends", *STAGE_SUMS)
    tasks = task_metrics_table(spark, sf0001).join(stages.select(*attempt), attempt, "left_semi")
    totals = tasks.groupBy(*attempt).agg(F.count(F.lit(1)), *[F.coalesce(F.sum(c), F.lit(0)) for c in STAGE_SUMS])
    assert sorted(map(tuple, stages.collect())) == sorted(map(tuple, totals.collect())) != []


def test_stage_level_metrics_of_a_run(spark, sf0001):
    res = seizure_experiment(spark, sf0001, metrics_level="stage")
    assert res.metrics.count() > 0
    groups = {r.job_group.split("-")[0] for r in res.metrics.select("job_group").distinct().collect()}
    assert groups == {"fit", "score"}
    assert res.metrics.filter(F.col("job_group").startswith("fit-")).count() >= 1


def test_caches_released_when_fit_fails(spark, toy):
    from pyspark.ml.classification import LinearSVC

    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    # A label of 7 is not a binary label, so the SVM fails after the parts were cached.
    bad = _exp(toy.withColumn("label", F.lit(7.0)), estimators=[LinearSVC(maxIter=2)])
    with pytest.raises(Exception):
        run_experiment(spark, bad)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == cached_before


def test_several_metric_levels(spark, sf0001):
    from expworks.plans.experiments import collider_experiment

    out = fresh_dir(spark, "test_levels")
    res = collider_experiment(spark, sf0001, metrics_level="stage", task_metrics_too=True, out_dir=out)
    assert len(data_files(spark, f"{out}/metrics")) == 1
    assert len(data_files(spark, f"{out}/task_metrics")) == 1
    assert "stage_name" in res.metrics.columns


def test_empty_test_part_is_a_clear_error(spark, toy):
    class AllTrain:
        def split(self, d):
            return [d, d.filter(F.lit(False))]

    with pytest.raises(ValueError, match="test part is empty"):
        run_experiment(spark, _exp(toy, splitter=AllTrain()))


def test_renamer_copy_and_persistence(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel

    from expworks.operators.features import ColumnRenamer, NumberedAssembler

    stage = ColumnRenamer(existingName="y", newName="label")
    copied = stage.copy()
    assert copied.getOrDefault(copied.existingName) == "y" and copied.getOrDefault(copied.newName) == "label"
    df = spark.createDataFrame([(1.0, 2.0, 1)], "x1 double, x2 double, y int")
    model = Pipeline(stages=[NumberedAssembler(prefix="x", count=2, labelSource="y", labelCol="label")]).fit(df)
    path = str(tmp_path / "model")
    model.write().save(path)
    again = PipelineModel.load(path)
    assert again.transform(df).columns == model.transform(df).columns == ["x1", "x2", "label", "features"]


def test_empty_chain_is_identity(spark, toy):
    from expworks.plans.workflow import fit_transform_chain

    out = fit_transform_chain([], toy).transform(toy)
    assert out.columns == toy.columns
    assert out.exceptAll(toy).count() == 0 and toy.exceptAll(out).count() == 0


def test_unknown_format_fails_before_writing(spark, toy, tmp_path):
    from expworks.sources.io import SparkWriter
    from expworks.session import path_exists

    target = str(tmp_path / "out")
    with pytest.raises(ValueError):
        SparkWriter("spreadsheet", target).write(toy)
    assert not path_exists(spark, target)
