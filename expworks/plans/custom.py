"""User-supplied components in every slot of an experiment.

A document may name classes from a registry the caller passes in; each is built
from the document's parameters and used in its slot: a reader with read(spark), a
splitter with split(df), a writer with check(spark) and write(df), any Spark ML
stage, and an evaluator that is either a Spark ML Evaluator or a callable from the
results to one number.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.functions.keyed import key_unit
from expworks.sources.tables import COLLIDER_FEATURES, load


class TableReader:
    """Reader slot: one named table of a data folder, optionally with only some columns."""

    def __init__(self, data_dir: str, table: str, columns: list[str] | None = None):
        self.data_dir, self.table, self.columns = data_dir, table, columns

    def read(self, spark: SparkSession) -> DataFrame:
        df = load(spark, self.data_dir, self.table)
        return df.select(*self.columns) if self.columns else df


class HashSplitter:
    """Splitter slot: train when u(key, seed) < share."""

    def __init__(self, key: str, share: float = 0.8, seed: int = 42):
        self.key, self.share, self.seed = key, float(share), seed

    def split(self, df: DataFrame) -> list[DataFrame]:
        u = key_unit(F.col(self.key), self.seed)
        return [df.filter(u < self.share), df.filter(u >= self.share)]


class GroupSplitter:
    """Splitter slot: all rows of a group on one side, train when u(group, seed) < share.

    The group is the key up to its first ``separator``, or all of it, such as the subject of a recording.
    """

    def __init__(self, key: str, separator: str = "-", share: float = 0.8, seed: int = 42):
        self.key, self.separator, self.share, self.seed = key, separator, float(share), seed

    def split(self, df: DataFrame) -> list[DataFrame]:
        u = key_unit(F.substring_index(F.col(self.key), self.separator, 1), self.seed)
        return [df.filter(u < self.share), df.filter(u >= self.share)]


class ParquetWriter:
    """Writer slot: a Parquet folder that must not exist yet."""

    def __init__(self, location: str):
        self.location = location

    def check(self, spark: SparkSession) -> None:
        from expworks.session import path_exists

        if path_exists(spark, self.location):
            raise FileExistsError(self.location)

    def write(self, df: DataFrame) -> None:
        df.write.parquet(self.location)


class LogScaler(Transformer):
    """Stage slot: log(1 + x) of one numeric column into another."""

    inputCol = Param(Params._dummy(), "inputCol", "input column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "x", outputCol: str = "log_x"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOrDefault(self.outputCol), F.log1p(F.col(self.getOrDefault(self.inputCol))))


class BrierScore:
    """Evaluator slot: mean squared difference between class-1 probability and label."""

    def __init__(self, probabilityCol: str = "probability", labelCol: str = "label"):
        self.probability, self.label = probabilityCol, labelCol

    def __call__(self, results: DataFrame) -> float:
        from pyspark.ml.functions import vector_to_array

        p1 = vector_to_array(F.col(self.probability))[1]
        return float(results.agg(F.avg((p1 - F.col(self.label)) ** 2)).first()[0])


def custom_components_document(location: str) -> str:
    """A document whose every slot names a user component."""
    feats = [c for c in COLLIDER_FEATURES if c != "m_bb"] + ["log_m_bb"]
    return json.dumps({
        "spark": {},
        "execution": {"storage": "MEMORY_AND_DISK", "lazily": False},
        "metrics": {"applicative": {"writer": {"classname": "user.ParquetWriter",
                                               "parameters": {"location": location}}}},
        "workflow": {
            "reader": {"classname": "user.TableReader", "parameters": {"table": "collider_events"}},
            "transformers": [
                {"classname": "user.LogScaler", "parameters": {"inputCol": "m_bb", "outputCol": "log_m_bb"}},
                {"classname": "org.apache.spark.ml.feature.VectorAssembler",
                 "parameters": {"inputCols": feats, "outputCol": "features"}},
            ],
            "splitter": {"classname": "user.HashSplitter", "parameters": {"key": "event_id", "share": 0.8}},
            "preprocessors": [],
            "estimators": [{"classname": "org.apache.spark.ml.classification.LogisticRegression",
                            "parameters": {"maxIter": 30}}],
            "postprocessors": [],
            "evaluators": {
                "brier": {"classname": "user.BrierScore", "parameters": {}},
                "auc": {"classname": "org.apache.spark.ml.evaluation.BinaryClassificationEvaluator",
                        "parameters": {"metricName": "areaUnderROC"}},
            },
        },
    })


def custom_component_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run report of an experiment whose reader, splitter, writer, one stage and one
    evaluator are user components; the report is also written by the user writer."""
    from functools import partial

    from expworks.plans.specs import run_document
    from expworks.session import fresh_dir

    registry = {
        "user.TableReader": partial(TableReader, data_dir),
        "user.HashSplitter": HashSplitter,
        "user.ParquetWriter": ParquetWriter,
        "user.LogScaler": LogScaler,
        "user.BrierScore": BrierScore,
    }
    document = custom_components_document(f"{fresh_dir(spark, 'custom_components')}/report")
    return run_document(spark, document, registry=registry).report
