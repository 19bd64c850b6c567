"""Jobs that look at training data before an experiment: size and balance of the tables,
recordings whose labels are in doubt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.operators.neighbours import nearest_neighbours
from expworks.sources.tables import COLLIDER_FEATURES, SEIZURE_FEATURES, load


def training_set_profile(name: str, rows: DataFrame, used: Column, label: str | None = None, instance: str | None = None) -> DataFrame:
    """One row on a training set; repeated rows count once, except in ``repeats``.

    ``used`` is the array of a row's attributes whose value isn't 0. Instances are rows, or the
    different values of ``instance`` where a training example spans several rows.
    """
    different = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")).select(
        (F.col(label) if label else F.lit(None).cast("int")).alias("label"), used.alias("used"), "_copies",
        *([F.col(instance).alias("instance")] if instance else []))
    instances = F.count_distinct("instance") if instance else F.count(F.lit(1))
    classes = different.groupBy("label").agg(
        instances.alias("n"), F.sum(F.col("_copies") - 1).alias("repeats"), F.sum(F.size("used")).alias("nonzero"))
    total = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "repeats", "nonzero")]
    balance = [F.count("label").alias("classes"), F.max("n").alias("top")] if label else [
        F.lit(None).cast("long").alias("classes"), F.lit(None).cast("long").alias("top")]
    # The filter holds for every row; it keeps _copies, so that both branches share one shuffle of the
    # rows. A plain explode would filter the rows before that shuffle, and they would be shuffled twice.
    attributes = different.filter("_copies > 0").select(F.explode_outer("used").alias("a")).agg(F.count_distinct("a").alias("attributes"))
    parts = classes.agg(*total, *balance).unionByName(attributes, allowMissingColumns=True)
    cells = F.col("instances").cast("double") * F.col("attributes_used")
    return parts.agg(F.max("n").alias("instances"), F.max("repeats").alias("repeats"), F.max("attributes").alias("attributes_used"),
                     F.max("nonzero").alias("nonzero"), F.max("classes").alias("classes"), F.max("top").alias("top")).select(
        F.lit(name).alias("table_name"), "instances", "repeats", "attributes_used", "nonzero",
        F.when(cells > 0, F.col("nonzero") / cells).alias("density"),
        "classes", F.when(F.col("instances") > 0, F.col("top") / F.col("instances")).alias("top_class_share"))


def _nonzero_columns(columns: list[str]) -> Column:
    return F.array_compact(F.array(*[F.when(F.col(c) != 0, F.lit(i)) for i, c in enumerate(columns)]))


def training_set_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, repeats, attributes in use, sparsity and class balance of the four numeric training sets."""
    sparse = F.filter("feat_idx", lambda _, i: F.get("feat_val", i) != 0)
    counted = F.when(F.col("cnt") != 0, F.array("word_id")).otherwise(F.array().cast("array<int>"))
    return reduce(DataFrame.unionByName, [
        training_set_profile("eeg_segments", load(spark, data_dir, "eeg_segments"), _nonzero_columns(SEIZURE_FEATURES), "y"),
        training_set_profile("collider_events", load(spark, data_dir, "collider_events"), _nonzero_columns(COLLIDER_FEATURES), "label"),
        training_set_profile("url_vectors", load(spark, data_dir, "url_vectors"), sparse, "label"),
        training_set_profile("word_triples", load(spark, data_dir, "word_triples"), counted, instance="doc_id"),
    ])


def _profile_sql(name: str, used: str, label: str | None, instance: str = "") -> str:
    count = f"count(DISTINCT {instance})" if instance else "count(*)"
    top = f"(SELECT max(n) FROM (SELECT {count} AS n FROM d GROUP BY {label}))" if label else "NULL::BIGINT"
    return f"""
SELECT '{name}' AS table_name, i AS instances, r AS repeats, a AS attributes_used, z AS nonzero,
       CASE WHEN i * a > 0 THEN z / (i::DOUBLE * a) END AS density, c AS classes, CASE WHEN i > 0 THEN t / i END AS top_class_share
FROM (WITH d AS (SELECT DISTINCT * FROM {name}), u AS (SELECT unnest({used}) AS a FROM d)
      SELECT (SELECT {count} FROM d) AS i, (SELECT count(*) FROM {name}) - (SELECT count(*) FROM d) AS r,
             (SELECT count(DISTINCT a) FROM u) AS a, (SELECT count(a) FROM u) AS z,
             {f'(SELECT count(DISTINCT {label}) FROM d)' if label else 'NULL::BIGINT'} AS c, {top} AS t)"""


def _nonzero_sql(columns: list[str]) -> str:
    return "[" + ", ".join(f"CASE WHEN {c} <> 0 THEN {i} END" for i, c in enumerate(columns)) + "]"


TRAINING_SET_OVERVIEW_SQL = " UNION ALL ".join([
    _profile_sql("eeg_segments", _nonzero_sql(SEIZURE_FEATURES), "y"),
    _profile_sql("collider_events", _nonzero_sql(COLLIDER_FEATURES), "label"),
    _profile_sql("url_vectors", "list_transform(list_zip(feat_idx, feat_val), lambda p: CASE WHEN p[2] <> 0 THEN p[1] END)", "label"),
    _profile_sql("word_triples", "[CASE WHEN cnt <> 0 THEN word_id END]", None, "doc_id"),
])


def similar_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar recordings of other subjects for every recording, with both labels.

    A subject is the part of the segment id before its first dash."""
    segments = load(spark, data_dir, "eeg_segments").dropDuplicates(["segment_id"]).withColumn(
        "subject", F.substring_index("segment_id", "-", 1))
    found = nearest_neighbours(segments, "segment_id", "subject", SEIZURE_FEATURES)
    own = segments.select(F.col("segment_id").alias("key"), F.col("y").cast("int").alias("label"))
    other = own.select(F.col("key").alias("neighbour"), F.col("label").alias("neighbour_label"))
    return found.join(own, "key").join(other, "neighbour").select(
        F.col("key").alias("segment_id"), F.col("neighbour").alias("neighbour_id"), "distance", "label", "neighbour_label")
