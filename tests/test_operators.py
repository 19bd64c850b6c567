"""Operators on small tables built here, including odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from expworks.functions.keyed import cumulative_bounds, key_unit
from expworks.operators.evaluate import multiclass_scores, per_class_scores, regression_scores, silhouette
from expworks.operators.features import ColumnRenamer, category_index_table, rename_column
from expworks.operators.split import KeyedSplitter, NoSplitter, RandomSplitter


def test_rename_checks_names_before_reading(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        rename_column(df, "missing", "c")
    with pytest.raises(ValueError):
        rename_column(df, "a", "b")
    with pytest.raises(ValueError):
        rename_column(df, "A", "c")
    out = ColumnRenamer(existingName="a", newName="c").transform(df)
    assert out.columns == ["c", "b"]


def test_index_order_frequency_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    table = {r["value"]: r["idx"] for r in category_index_table(df, ["v"]).collect()}
    assert table == {"c": 0, "a": 1, "b": 2, None: 3}
    model = StringIndexer(inputCol="v", outputCol="i", handleInvalid="keep").fit(df)
    got = {r["v"]: r["i"] for r in model.transform(df).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0, None: 3.0}


def test_index_numbers_compare_as_text(spark):
    df = spark.createDataFrame([(2,), (10,), (1,)], "v int")
    table = {r["value"]: r["idx"] for r in category_index_table(df, ["v"]).collect() if r["value"] is not None}
    assert table == {"1": 0, "10": 1, "2": 2}


def test_keyed_split_is_layout_free_and_covers_rows(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    parts = KeyedSplitter("k", [8, 2], 42).split(df.repartition(7))
    again = KeyedSplitter("k", [0.8, 0.2], 42).split(df.coalesce(1))
    a = {r.k for r in parts[0].collect()}
    b = {r.k for r in again[0].collect()}
    assert a == b
    assert a.isdisjoint({r.k for r in parts[1].collect()})
    assert len(a) + parts[1].count() == 2000
    assert cumulative_bounds([8, 2]) == [0.8, 1.0]


def test_key_unit_matches_known_value(spark):
    u = spark.range(1).select(key_unit(F.lit(1), 42).alias("u")).first()["u"]
    import hashlib
    expected = int(hashlib.md5(b"42:1").hexdigest()[:8], 16) / 2**32
    assert u == pytest.approx(expected)


def test_random_and_no_split(spark):
    df = spark.range(0, 1000)
    a, b = RandomSplitter([0.8, 0.2], 7).split(df)
    assert a.count() + b.count() == 1000
    assert a.join(b, "id").count() == 0
    t, s = NoSplitter().split(df)
    assert t.count() == s.count() == 1000


def test_multiclass_scores_brute_force(spark):
    pairs = [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (3.0, 3.0), (3.0, 3.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    got = {r.name: r.value for r in multiclass_scores(df).collect()}
    n = len(pairs)
    f1 = 0.0
    for c in {p[0] for p in pairs}:
        nc = sum(1 for p in pairs if p[0] == c)
        mc = sum(1 for p in pairs if p[1] == c)
        tp = sum(1 for p in pairs if p == (c, c))
        f1 += nc / n * 2 * tp / (nc + mc)
    assert got["f1"] == pytest.approx(f1)
    assert got["accuracy"] == pytest.approx(sum(1 for a, b in pairs if a == b) / n)
    empty = spark.createDataFrame([], "label double, prediction double")
    assert {r.name: r.value for r in multiclass_scores(empty).collect()} == {"f1": 0.0, "accuracy": 0.0}
    per = {r.cls: r for r in per_class_scores(df).collect()}
    assert per[2.0].precision == pytest.approx(1 / 3) and per[1.0].recall == pytest.approx(0.5)


def test_regression_scores(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "prediction double, label double")
    got = {r.name: r.value for r in regression_scores(df).collect()}
    assert got["rmse"] == pytest.approx(math.sqrt(2 / 3))
    assert got["mae"] == pytest.approx(2 / 3)
    assert got["r2"] == pytest.approx(1 - 2 / 2)


def test_silhouette_brute_force(spark):
    from pyspark.ml.linalg import Vectors

    pts = [(Vectors.dense([0.0, 0.0]), 0), (Vectors.dense([0.0, 1.0]), 0), (Vectors.dense([5.0, 5.0]), 1),
           (Vectors.dense([6.0, 5.0]), 1), (Vectors.dense([9.0, 9.0]), 2)]
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql.types import IntegerType, StructField, StructType

    schema = StructType([StructField("f", VectorUDT()), StructField("c", IntegerType())])
    df = spark.createDataFrame(pts, schema)
    got = silhouette(df, "f", "c").first()["value"]

    def d(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    s = []
    for x, c in pts:
        own = [p for p, k in pts if k == c]
        if len(own) == 1:
            s.append(0.0)
            continue
        a = sum(d(x, p) for p in own) / len(own)
        b = min(sum(d(x, p) for p, k in pts if k == o) / sum(1 for _, k in pts if k == o)
                for o in {k for _, k in pts} if o != c)
        s.append((b - a) / max(a, b))
    assert got == pytest.approx(sum(s) / len(s))


def test_position_in_group_matches_window(spark):
    from pyspark.sql.window import Window

    from expworks.operators.ranking import position_in_group

    # One large group spanning many sorted partitions, small ones, and a one-row group.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") < 4000, F.lit("big")).when(F.col("id") < 4999, F.lit("mid")).otherwise(F.lit("one"))
        .alias("g"),
        (F.col("id") % 37).alias("score"), F.col("id").alias("tie"),
    ).repartition(13)
    order = [F.col("score").desc(), F.col("tie").asc()]
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = {(r.g, r.tie): r.pos for r in position_in_group(df, "g", order).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {(r.g, r.tie): r.p for r in df.withColumn(
        "p", F.row_number().over(Window.partitionBy("g").orderBy(*order)) - 1).collect()}
    assert got == want


def test_fused_indexers_match_separate_ones(spark, sf001):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    from expworks.operators.features import fuse_string_indexers

    df = spark.read.parquet(f"{sf001}/drug_reviews.parquet")
    stages = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep")
              for c in ("drug_name", "condition", "review_date")]
    stages.append(VectorAssembler(inputCols=["drug_name_i", "condition_i"], outputCol="v"))
    stages.append(StringIndexer(inputCol="drug_name_i", outputCol="again", handleInvalid="keep"))
    fused = fuse_string_indexers(stages)
    assert len(fused) == 3 and fused[0].getInputCols() == ["drug_name", "condition", "review_date"]
    cols = ["review_id", "drug_name_i", "condition_i", "review_date_i", "again"]
    a = Pipeline(stages=stages).fit(df).transform(df).select(*cols)
    b = Pipeline(stages=fused).fit(df).transform(df).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
