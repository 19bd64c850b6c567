"""Experiment specification documents: validation and spec-driven runs.

A document is one JSON object:

    {"spark": {...}, "execution": {"storage": ..., "lazily": ...},
     "metrics": {"applicative": {"writer": C}, "spark": {"level": ..., "writer": C}},
     "workflow": {"reader": C, "transformers": [C], "splitter": C?, "preprocessors": [C],
                  "estimators": [C], "postprocessors": [C], "evaluators": {name: C}}}

where a component C is {"classname": ..., "parameters": {...}}. Stages and
evaluators name Spark ML classes by their fully qualified JVM names; the runner's
own components are reader.SparkReader, splitter.RandomSplitter, writer.SparkWriter
and transformer.ColumnRenamer. A caller may register more, such as a splitter of its own. The ``spark`` block is accepted but not applied:
the caller owns the session.

Validation runs as a Spark job over a table of documents (each document checked
by a small Python helper in Arrow batches) and happens before any data is read.
"""

from __future__ import annotations

import importlib
import inspect
import json
import os
from typing import Any

import pandas as pd
from pyspark.ml import Estimator, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.functions.shipping import ship_by_value
from expworks.session import STORAGE_LEVELS

RESERVED_NAMES = ("fitTime", "transformTime", "trainCount", "testCount", "resultsFirstRowSize")
OWN_COMPONENTS = ("reader.SparkReader", "splitter.RandomSplitter", "writer.SparkWriter", "transformer.ColumnRenamer")
STAGE_LISTS = ("transformers", "preprocessors", "estimators", "postprocessors")
_ML_PREFIX = "org.apache.spark.ml."


def ml_class(classname: str):
    """The PySpark stage or evaluator for a Spark ML class name, or None when there is none."""
    if not isinstance(classname, str) or not classname.startswith(_ML_PREFIX):
        return None
    module, _, name = classname[len(_ML_PREFIX):].rpartition(".")
    try:
        found = getattr(importlib.import_module(f"pyspark.ml.{module}"), name, None) if module else None
    except ImportError:
        return None
    usable = inspect.isclass(found) and issubclass(found, (Transformer, Estimator, Evaluator)) and not inspect.isabstract(found)
    return found if usable else None


def _is_component(c: Any) -> bool:
    return isinstance(c, dict) and isinstance(c.get("classname"), str) and isinstance(c.get("parameters"), dict)


def _is_number(v: Any) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def component_slot(component: Any) -> str | None:
    """The slot of an experiment that a user's class fits; None for a plain function, which may build anything."""
    component = getattr(component, "func", component)  # a class with some arguments bound
    if not inspect.isclass(component):
        return None
    if issubclass(component, (Transformer, Estimator)):
        return "stage"
    methods = {"read": "reader", "split": "splitter", "write": "writer", "evaluate": "evaluator", "__call__": "evaluator"}
    return next((slot for method, slot in methods.items() if any(method in vars(c) for c in component.__mro__)), None)


def validate_document(text: str, registry: dict[str, Any] | tuple[str, ...] = ()) -> list[str]:
    """Sorted error codes of one specification document; empty when valid.

    ``registry`` maps the class names of a user's own components to these. A component
    named in a slot that it does not fit gives ``wrong_slot``; its parameters are its own.
    Names alone may be given too; they fit any slot.
    """
    registry = registry if isinstance(registry, dict) else dict.fromkeys(registry)
    try:
        doc = json.loads(text)
    except (ValueError, TypeError):
        return ["malformed_json"]
    if not isinstance(doc, dict):
        return ["malformed_json"]
    errors: set[str] = set()
    components: list[tuple[str, Any]] = []

    def need(obj: Any, key: str) -> Any:
        if not isinstance(obj, dict) or key not in obj:
            errors.add("missing_key")
            return None
        if obj[key] is None:
            errors.add("bad_shape")
        return obj[key]

    spark_conf = need(doc, "spark")
    if spark_conf is not None and not (isinstance(spark_conf, dict)
                                       and all(isinstance(v, (str, int, float, bool)) for v in spark_conf.values())):
        errors.add("bad_shape")

    execution = doc.get("execution")
    if "execution" in doc and not isinstance(execution, dict):
        errors.add("bad_shape")
    storage = need(execution if isinstance(execution, dict) else {}, "storage")
    if storage is not None:
        if not isinstance(storage, str):
            errors.add("bad_shape")
        elif storage not in STORAGE_LEVELS:
            errors.add("bad_storage")
    lazily = need(execution if isinstance(execution, dict) else {}, "lazily")
    if lazily is not None and not isinstance(lazily, bool):
        errors.add("bad_shape")

    metrics = need(doc, "metrics")
    if metrics is not None:
        if not isinstance(metrics, dict):
            errors.add("bad_shape")
        else:
            app = metrics.get("applicative")
            if app is not None:
                if not isinstance(app, dict):
                    errors.add("bad_shape")
                elif "writer" in app:
                    components.append(("writer", app["writer"]))
            sm = metrics.get("spark")
            if sm is not None:
                if not isinstance(sm, dict):
                    errors.add("bad_shape")
                else:
                    if sm.get("level") not in ("task", "stage"):
                        errors.add("bad_level")
                    if "writer" in sm:
                        components.append(("writer", sm["writer"]))

    workflow = doc.get("workflow")
    if "workflow" in doc and not isinstance(workflow, dict):
        errors.add("bad_shape")
    wf = workflow if isinstance(workflow, dict) else {}
    reader = need(wf, "reader")
    if reader is not None:
        components.append(("reader", reader))
    for key in STAGE_LISTS:
        stages = need(wf, key)
        if stages is None:
            continue
        if not isinstance(stages, list):
            errors.add("bad_shape")
        else:
            components.extend(("stage", c) for c in stages)
    evaluators = need(wf, "evaluators")
    if evaluators is not None:
        if not isinstance(evaluators, dict):
            errors.add("bad_shape")
        else:
            components.extend(("evaluator", c) for c in evaluators.values())
            if any(name in RESERVED_NAMES for name in evaluators):
                errors.add("reserved_name")
    splitter = wf.get("splitter")
    if splitter is not None:
        components.append(("splitter", splitter))
        if _is_component(splitter) and splitter["classname"] not in registry:
            weights = splitter["parameters"].get("weights")
            if not (isinstance(weights, list) and len(weights) == 2
                    and all(_is_number(w) and w > 0 for w in weights)):
                errors.add("split_weights")

    while components:
        slot, c = components.pop()
        if not _is_component(c):
            errors.add("bad_shape")
            continue
        components.extend(("stage", v) for v in c["parameters"].values() if _is_component(v))
        name = c["classname"]
        if name in registry:
            if component_slot(registry[name]) not in (None, slot):
                errors.add("wrong_slot")
        elif name not in OWN_COMPONENTS and ml_class(name) is None:
            errors.add("unknown_class")
    return sorted(errors)


ship_by_value(__name__)


def validation_table(specs: DataFrame) -> DataFrame:
    """(spec_id, valid, errors) for a table of (spec_id, spec_text)."""

    @F.pandas_udf("array<string>")
    def check(texts: pd.Series) -> pd.Series:
        return texts.map(validate_document)

    checked = specs.select("spec_id", check(F.col("spec_text")).alias("errors"))
    return checked.select("spec_id", (F.size("errors") == 0).alias("valid"), "errors")


# ---------------------------------------------------------------------------
# Building and running an experiment from a document

def java_string_hash(text: str) -> int:
    """Java's String.hashCode of text, as a signed 32-bit integer."""
    h = 0
    for unit in text.encode("utf-16-be").hex(" ", 2).split():
        h = (31 * h + int(unit, 16)) & 0xFFFFFFFF
    return h - (1 << 32) if h & 0x80000000 else h


def _stage(component: dict, registry: dict):
    """The stage or evaluator of a component. A parameter may itself be a component, such as
    the classifier of a one-vs-rest estimator."""
    from expworks.operators.features import ColumnRenamer

    name = component["classname"]
    params = {k: _stage(v, registry) if _is_component(v) else v for k, v in component["parameters"].items()}
    if name in registry:
        return registry[name](**params)
    if name == "transformer.ColumnRenamer":
        return ColumnRenamer(**params)
    cls = ml_class(name)
    if cls is None:
        raise ValueError(f"unknown class {name}")
    stage = cls(**params)
    if stage.hasParam("seed") and "seed" not in params:
        # The JVM stage's default seed is the hash of its class name, the same in every
        # process; Python's default depends on per-process string hashing.
        stage.setSeed(java_string_hash(name))
    return stage


def resolve_output(out_dir: str | None, location: str) -> str:
    """Where a document's output goes. A location with a scheme, such as hdfs://, is used as
    given, and so is every location without an out_dir. Others lie inside out_dir; one that
    climbs out of it is an error."""
    import posixpath

    if out_dir is None or "://" in location:
        return location
    rel = posixpath.normpath(location.lstrip("/"))
    if rel == ".." or rel.startswith("../"):
        raise ValueError(f"output location {location!r} leaves the run folder")
    return f"{out_dir.rstrip('/')}/{rel}"


def build_experiment(doc: dict, data_dir: str | None, out_dir: str | None, registry: dict | None = None):
    """An Experiment from a document: the reader's table is looked up by file name in
    data_dir, and writer locations are resolved inside out_dir; without these folders both
    are used as given. A registry maps extra class names to user-supplied components
    (reader, splitter, writer, stage, evaluator)."""
    from expworks.operators.split import RandomSplitter
    from expworks.plans.workflow import Experiment
    from expworks.sources.io import SparkReader, SparkWriter

    registry = registry or {}

    def make(component: dict):
        name = component["classname"]
        if name in registry:
            return registry[name](**component["parameters"])
        return None

    def reader(component: dict):
        custom = make(component)
        if custom is not None:
            return custom
        p = component["parameters"]
        location = str(p["location"])
        if data_dir is not None:
            location = f"{data_dir.rstrip('/')}/{os.path.basename(location.rstrip('/'))}"
        return SparkReader(p.get("format", "parquet"), location, p.get("options", {}))

    def writer(component: dict | None):
        if component is None:
            return None
        custom = make(component)
        if custom is not None:
            return custom
        p = component["parameters"]
        return SparkWriter(p.get("format", "csv"), resolve_output(out_dir, str(p["location"])),
                           p.get("options", {}), p.get("coalesce"))

    def stage(component: dict):
        return _stage(component, registry)

    wf, metrics = doc["workflow"], doc.get("metrics", {})
    split = wf.get("splitter")
    splitter = None
    if split is not None:
        splitter = make(split)
        if splitter is None:
            p = split["parameters"]
            splitter = RandomSplitter([float(w) for w in p["weights"]], p.get("seed"))
    spark_metrics = metrics.get("spark") or {}
    return Experiment(
        reader=reader(wf["reader"]),
        transformers=[stage(c) for c in wf["transformers"]],
        splitter=splitter,
        preprocessors=[stage(c) for c in wf["preprocessors"]],
        estimators=[stage(c) for c in wf["estimators"]],
        postprocessors=[stage(c) for c in wf["postprocessors"]],
        evaluators={n: stage(c) for n, c in wf["evaluators"].items()},
        storage=doc["execution"]["storage"],
        lazily=bool(doc["execution"]["lazily"]),
        report_writer=writer((metrics.get("applicative") or {}).get("writer")),
        metrics_level=spark_metrics.get("level"),
        metrics_writer=writer(spark_metrics.get("writer")),
    )


def document_text(spark: SparkSession, doc_or_path: str) -> str:
    """The text of a document given inline or as a file path."""
    from expworks.session import path_exists

    if doc_or_path.lstrip().startswith("{"):
        return doc_or_path
    if os.path.isfile(doc_or_path):
        with open(doc_or_path, encoding="utf-8") as fh:
            return fh.read()
    if "://" in doc_or_path or doc_or_path.startswith("/"):
        if path_exists(spark, doc_or_path):
            return spark.read.text(doc_or_path, wholetext=True).first()["value"]
    return doc_or_path


def run_document(spark: SparkSession, doc_or_path: str, data_dir: str | None = None, out_dir: str | None = None,
                 registry: dict | None = None):
    """Validate, then run one document: inline JSON text, a local file path, or the
    path of a file on any Hadoop-compatible file system. With a data_dir, readers take the
    table of that name from it; without one, they read their locations as given. In the same
    way, outputs go into out_dir or, without one, to the locations as given."""
    from expworks.plans.workflow import run_experiment

    text = document_text(spark, doc_or_path)
    errors = validate_document(text, registry or {})
    if errors:
        raise ValueError(f"invalid experiment document: {errors}")
    return run_experiment(spark, build_experiment(json.loads(text), data_dir, out_dir, registry))


def run_specs(spark: SparkSession, specs: DataFrame, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run every valid document in spec_id order.

    Returns (reports, failures): reports has one row per (spec_id, name) of each
    finished run; failures has (spec_id, error) for runs that failed at run time.
    Invalid documents are never run. Each run releases its caches when it ends.
    """
    checked = validation_table(specs)
    valid = specs.join(checked.filter("valid"), "spec_id").select("spec_id", "spec_text").orderBy("spec_id")
    reports, failures = [], []
    for row in valid.toLocalIterator():
        try:
            res = run_document(spark, row["spec_text"], data_dir, out_dir)
            reports.extend((row["spec_id"], k, float(v)) for k, v in res.values.items())
        except Exception as err:
            failures.append((row["spec_id"], f"{type(err).__name__}: {err}"))
    rep = spark.createDataFrame(reports, "spec_id bigint, name string, value double")
    fail = spark.createDataFrame(failures, "spec_id bigint, error string")
    return rep, fail


def run_catalogue(spark: SparkSession, specs: DataFrame, out_dir: str) -> DataFrame:
    """One row per document of specs(spec_id, spec_text), with what its run wrote.

    The report and the execution metrics are read back from the places that the document
    names, in their formats. An output that it does not ask for gives nulls. The list of
    documents is configuration, and each adds two small files to the plan.
    """
    from functools import reduce

    from expworks.sources.io import read_source

    described, reports, metrics = [], [], []
    for row in specs.select("spec_id", "spec_text").toLocalIterator():
        doc = json.loads(row["spec_text"])
        wf, asked = doc["workflow"], doc["metrics"]
        level = (asked.get("spark") or {}).get("level")
        location = str(wf["reader"]["parameters"].get("location", "")).rstrip("/")
        learner = wf["estimators"][-1]["classname"].rpartition(".")[2] if wf["estimators"] else None
        described.append((row["spec_id"], os.path.basename(location), learner, doc["execution"]["storage"], doc["execution"]["lazily"], level))

        def written(part: str, spec_id=row["spec_id"], asked=asked) -> DataFrame | None:
            writer = (asked.get(part) or {}).get("writer")
            if writer is None:
                return None
            p = writer["parameters"]
            found = read_source(spark, p.get("format", "csv"), resolve_output(out_dir, str(p["location"])), p.get("options", {}))
            return found.select(F.lit(spec_id).cast("bigint").alias("spec_id"), "*")

        report, measured = written("applicative"), written("spark")
        if report is not None:
            reports.append(report.select("spec_id", "name", F.col("value").cast("double").alias("value")))
        if measured is not None:
            metrics.append(measured.select("spec_id", F.col("executor_run_time_ms").cast("bigint").alias("ms")))

    out = spark.createDataFrame(described, "spec_id bigint, table_name string, learner string, storage string, lazily boolean, metrics_level string")
    empty = spark.createDataFrame([], "spec_id bigint, name string, value double, ms bigint")
    rows = reduce(DataFrame.unionByName, reports, empty.select("spec_id", "name", "value"))
    names = {"trainCount": ("train_count", "bigint"), "testCount": ("test_count", "bigint"), "fitTime": ("fit_ms", "double"), "transformTime": ("transform_ms", "double")}
    own = [F.max(F.when(F.col("name") == name, F.col("value"))).cast(kind).alias(column) for name, (column, kind) in names.items()]
    score = F.when(~F.col("name").isin(*RESERVED_NAMES), F.struct("name", "value"))
    report = rows.groupBy("spec_id").agg(*own, F.array_sort(F.collect_list(score)).alias("scores"))
    cost = reduce(DataFrame.unionByName, metrics, empty.select("spec_id", "ms")).groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("metric_rows"), F.coalesce(F.sum("ms"), F.lit(0)).alias("executor_run_ms"))
    return out.join(report, "spec_id", "left").join(cost, "spec_id", "left")


def validate_experiment_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and error codes of every specification document; invalid documents
    are also written, with their codes, to a quarantine table."""
    from expworks.session import fresh_dir
    from expworks.sources.tables import load

    specs = load(spark, data_dir, "experiment_specs")
    checked = validation_table(specs)
    quarantine = fresh_dir(spark, "spec_quarantine")
    specs.join(checked.filter(~F.col("valid")), "spec_id").write.parquet(quarantine)
    return checked


def run_experiment_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows of every valid specification document that runs to the end."""
    from expworks.session import fresh_dir
    from expworks.sources.tables import load

    out_dir = fresh_dir(spark, "spec_runs")
    reports, failures = run_specs(spark, load(spark, data_dir, "experiment_specs"), data_dir, out_dir)
    failures.write.parquet(f"{out_dir}/failed_runs")
    return reports


def compare_spec_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every finished run wrote: settings, part sizes, times, scores and executor time."""
    from expworks.session import fresh_dir
    from expworks.sources.tables import load

    out_dir, specs = fresh_dir(spark, "compared_runs"), load(spark, data_dir, "experiment_specs")
    reports, _ = run_specs(spark, specs, data_dir, out_dir)
    return run_catalogue(spark, specs.join(reports.select("spec_id").distinct(), "spec_id", "left_semi"), out_dir)


def experiment_failures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid document whose run stopped, with the whole error; also written beside the runs' outputs."""
    from expworks.session import fresh_dir
    from expworks.sources.tables import load

    out_dir = fresh_dir(spark, "spec_runs")
    _, failures = run_specs(spark, load(spark, data_dir, "experiment_specs"), data_dir, out_dir)
    failures.write.parquet(f"{out_dir}/failed_runs")
    return spark.read.parquet(f"{out_dir}/failed_runs")


def spec_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each specification document would run: validity, the table it reads, its
    splitter and learner classes, evaluator names, storage level, eagerness and metrics
    level. Fields are read with JSON path lookups; a malformed document has nulls."""
    from expworks.sources.tables import load

    specs = load(spark, data_dir, "experiment_specs")
    checked = validation_table(specs)

    def js(path: str):
        return F.get_json_object("spec_text", path)

    def short(classname):
        return F.element_at(F.split(classname, r"\."), -1)

    location = js("$.workflow.reader.parameters.location")
    estimators = F.from_json(js("$.workflow.estimators"), "array<struct<classname:string>>")
    evaluators = F.from_json(js("$.workflow.evaluators"), "map<string,string>")
    out = specs.select(
        "spec_id", "submitted_at",
        F.regexp_extract(location, r"([^/]+?)(\.parquet)?/?$", 1).alias("table"),
        short(js("$.workflow.splitter.classname")).alias("splitter"),
        F.transform(estimators, lambda e: short(e["classname"])).alias("estimators"),
        F.array_sort(F.map_keys(evaluators)).alias("evaluators"),
        js("$.execution.storage").alias("storage"),
        js("$.execution.lazily").cast("boolean").alias("lazily"),
        js("$.metrics.spark.level").alias("metrics_level"),
    )
    return out.join(checked, "spec_id")
