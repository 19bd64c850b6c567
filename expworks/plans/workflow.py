"""The experiment workflow: read, transform, split, preprocess, fit, score, postprocess, evaluate.

The four stage lists differ in which rows they are fitted on:

* transformers   -- fitted on all rows, before the split (so test rows shape them);
* preprocessors  -- fitted on train rows only, then applied to both parts;
* estimators     -- fitted on train as one chain, which then scores test;
* postprocessors -- fitted on the scored test rows.

An eager run caches both parts at the configured storage level and counts them
before timing, so preparation is outside fitTime and transformTime; scoring is
timed with the predictions computed (a no-op write), not just planned. A lazy run
skips the caching and counts, so its timings include preparation. Scores are the
same either way. Only the columns that the fit, the scoring and the evaluators read
are cached, where the stages' parameters tell them; the results keep every column.

The run returns its report, a (name, value) table of the evaluator scores plus
fitTime, transformTime (milliseconds), trainCount, testCount and
resultsFirstRowSize (the number of result columns), and, when asked, the task or
stage metrics of its fit and score jobs.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.operators.eventlog import check_level, metrics_table
from expworks.operators.features import fuse_string_indexers
from expworks.operators.evaluate import REPORT_SCHEMA
from expworks.plans.capture import RunEventLog, job_group, jobs_of_group, new_run_id
from expworks.session import fresh_dir, storage_level
from expworks.sources.io import SparkWriter

BUILT_IN_ROWS = ("fitTime", "transformTime", "trainCount", "testCount", "resultsFirstRowSize")


@dataclass
class Experiment:
    """One experiment run, as Python objects.

    reader: a DataFrame, a callable(spark) -> DataFrame, or an object with read(spark).
    splitter: an object with split(df) -> [train, test]; None means train = test = all rows.
    evaluators: name -> pyspark Evaluator, or callable(results) -> float.
    """

    reader: Any
    transformers: list = field(default_factory=list)
    splitter: Any = None
    preprocessors: list = field(default_factory=list)
    estimators: list = field(default_factory=list)
    postprocessors: list = field(default_factory=list)
    evaluators: dict[str, Any] = field(default_factory=dict)
    storage: str = "MEMORY_ONLY"
    lazily: bool = False
    report_writer: SparkWriter | None = None
    metrics_level: str | None = None
    metrics_writer: SparkWriter | None = None
    extra_metrics: dict[str, SparkWriter] = field(default_factory=dict)
    run_id: str | None = None

    def metric_levels(self) -> dict[str, SparkWriter | None]:
        """Every metrics level the run records, with its writer (None: returned only)."""
        levels: dict[str, SparkWriter | None] = dict(self.extra_metrics)
        if self.metrics_level is not None:
            levels[self.metrics_level] = self.metrics_writer
        return levels

    def validate(self, spark: SparkSession) -> None:
        """Checks that need no data: names, levels and output folders."""
        clash = sorted(set(self.evaluators) & set(BUILT_IN_ROWS))
        if clash:
            raise ValueError(f"evaluator names clash with built-in report rows: {clash}")
        storage_level(self.storage)
        for level in self.metric_levels():
            check_level(level)
        if self.metric_levels() and not RunEventLog.available(spark):
            raise RuntimeError("event logging is not available in this session; metrics cannot be recorded")
        for w in (self.report_writer, self.metrics_writer, *self.extra_metrics.values()):
            if w is not None:
                w.check(spark)


@dataclass
class RunResult:
    run_id: str
    values: dict[str, float]
    report: DataFrame
    model: PipelineModel
    results: DataFrame
    metrics: DataFrame | None = None
    chain: PipelineModel | None = None  # transformers, preprocessors and estimators as fitted, for new rows


def save_chain(chain: PipelineModel, path: str) -> None:
    """Save a fitted chain, own stages included, to a new folder on any file system."""
    chain.write().save(path)


def load_chain(path: str) -> PipelineModel:
    """A saved chain, ready to score new rows."""
    return PipelineModel.load(path)


def _read(spark: SparkSession, reader: Any) -> DataFrame:
    if isinstance(reader, DataFrame):
        return reader
    if hasattr(reader, "read"):
        return reader.read(spark)
    return reader(spark)


def fit_transform_chain(stages: list, fit_on: DataFrame) -> PipelineModel:
    """Fit an ordered chain of stages; an empty chain is the identity. Consecutive
    single-column string indexers are fitted together in one pass."""
    return Pipeline(stages=fuse_string_indexers(list(stages))).fit(fit_on)


def _check_parts(counts: dict[str, float]) -> None:
    for part in ("train", "test"):
        if counts[f"{part}Count"] == 0:
            raise ValueError(f"the experiment cannot be scored: the {part} part is empty")


def _evaluate(ev: Any, results: DataFrame) -> float:
    if isinstance(ev, Evaluator):
        return float(ev.evaluate(results))
    return float(ev(results))


def columns_read(df: DataFrame, users: list) -> DataFrame:
    """df with only the columns that these Spark ML stages and evaluators name in their parameters.

    All columns stay when one of the users may read others: a function, a class from elsewhere,
    or a stage that names columns in a statement, in a formula or in stages of its own.
    """
    names: set[str] = set()
    for user in users:
        if not type(user).__module__.startswith("pyspark.ml.") or any(
                user.hasParam(p) for p in ("statement", "formula", "stages", "estimator", "classifier")):
            return df
        for param in user.params:
            if param.name.endswith(("Col", "Cols")) and user.isDefined(param):
                value = user.getOrDefault(param)
                names.update([value] if isinstance(value, str) else value or [])
    found = [c for c in df.columns if c in names]
    return df.select(*("`" + c.replace("`", "``") + "`" for c in found)) if found else df


def run_experiment(spark: SparkSession, exp: Experiment) -> RunResult:
    """Run one experiment (see module docstring)."""
    exp.validate(spark)
    run_id = exp.run_id or new_run_id()
    level = storage_level(exp.storage)

    raw = _read(spark, exp.reader)
    prepared: list = []
    data = raw
    if exp.transformers:
        fitted = fit_transform_chain(exp.transformers, raw)
        prepared += fitted.stages
        data = fitted.transform(raw)

    splitter = exp.splitter
    parts = splitter.split(data) if splitter is not None else [data, data]
    if len(parts) != 2:
        raise ValueError(f"an experiment needs exactly two parts (train, test), the splitter gave {len(parts)}")
    train, test = parts
    if exp.preprocessors:
        pre = fit_transform_chain(exp.preprocessors, train)
        prepared += pre.stages
        # Without a splitter both parts are one table, which is then prepared and cached once.
        whole = train is test
        train = pre.transform(train)
        test = train if whole else pre.transform(test)

    cached: list[DataFrame] = []
    try:
        result = _fit_score_evaluate(spark, exp, run_id, level, train, test, cached)
        result.chain = PipelineModel([*prepared, *result.model.stages])
        return result
    finally:
        for df in cached:
            df.unpersist()


def _fit_score_evaluate(spark: SparkSession, exp: Experiment, run_id: str, level, train: DataFrame,
                        test: DataFrame, cached: list[DataFrame]) -> RunResult:
    counts: dict[str, float] = {}
    users = [*exp.estimators, *exp.postprocessors, *exp.evaluators.values()]
    every_column, whole = test, train is test
    train = columns_read(train, users)
    test = train if whole else columns_read(test, users)
    if not exp.lazily:
        for df in [train] if whole else [train, test]:
            df.persist(level)
            cached.append(df)
        counts["trainCount"] = float(train.count())
        counts["testCount"] = float(test.count())
        _check_parts(counts)

    levels = exp.metric_levels()
    capture = None
    if levels:
        capture = RunEventLog(spark, fresh_dir(spark, f"eventlog-{run_id}"), run_id).start()
    fit_group, score_group = f"fit-{run_id}", f"score-{run_id}"
    try:
        with job_group(spark, fit_group):
            t0 = time.perf_counter()
            model = fit_transform_chain(exp.estimators, train)
            fit_ms = (time.perf_counter() - t0) * 1000.0
        with job_group(spark, score_group):
            t0 = time.perf_counter()
            predictions = model.transform(test)
            if not exp.lazily:
                predictions.write.format("noop").mode("overwrite").save()
            transform_ms = (time.perf_counter() - t0) * 1000.0
        if capture is not None:
            capture.wait_for_jobs(jobs_of_group(spark, fit_group) + jobs_of_group(spark, score_group))
    finally:
        if capture is not None:
            capture.stop()

    post = fit_transform_chain(exp.postprocessors, predictions) if exp.postprocessors else None
    scored = post.transform(predictions) if post is not None else predictions
    scored = columns_read(scored, list(exp.evaluators.values())).persist(level)
    cached.append(scored)
    results = model.transform(every_column)
    results = post.transform(results) if post is not None else results
    if exp.lazily:
        counts["trainCount"] = float(train.count())
        counts["testCount"] = float(test.count())
        _check_parts(counts)
    values = {name: _evaluate(ev, scored) for name, ev in exp.evaluators.items()}
    values.update({
        "fitTime": fit_ms,
        "transformTime": transform_ms,
        "trainCount": counts["trainCount"],
        "testCount": counts["testCount"],
        "resultsFirstRowSize": float(len(results.columns)),
    })
    report = spark.createDataFrame([(k, float(v)) for k, v in values.items()], REPORT_SCHEMA)
    # Runs of one session may overlap, and each log then holds the jobs of both.
    own = F.col("job_group").isin(fit_group, score_group)
    tables = {lvl: metrics_table(capture.lines(), lvl).filter(own) for lvl in levels} if capture is not None else {}
    if exp.report_writer is not None:
        exp.report_writer.write(report)
    for lvl, writer in levels.items():
        if writer is not None:
            writer.write(tables[lvl])
    metrics = tables.get(exp.metrics_level) if exp.metrics_level else next(iter(tables.values()), None)
    return RunResult(run_id, values, report, model, results, metrics)


def report_table(spark: SparkSession, scores: dict[str, float], builtins: dict[str, float]) -> DataFrame:
    """Combine evaluator scores with the built-in rows; an evaluator named like a built-in fails."""
    clash = sorted(set(scores) & set(BUILT_IN_ROWS))
    if clash:
        raise ValueError(f"evaluator names clash with built-in report rows: {clash}")
    missing = [b for b in BUILT_IN_ROWS if b not in builtins]
    if missing:
        raise ValueError(f"missing built-in report values: {missing}")
    rows = {**scores, **{k: builtins[k] for k in BUILT_IN_ROWS}}
    return spark.createDataFrame([(k, float(v)) for k, v in rows.items()], REPORT_SCHEMA)

