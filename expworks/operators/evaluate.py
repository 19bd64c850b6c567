"""Evaluators: quality scores of scored rows, as (name, value) tables or per-class tables.

Every score is an aggregate over the scored rows. Multiclass scores derive from the
confusion counts, a partial (map-side) aggregation whose size is classes squared,
so the whole evaluation costs one pass over the rows whatever their number.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from expworks.functions.shipping import ship_by_value

REPORT_SCHEMA = "name string, value double"


def report_rows(spark: SparkSession, values: dict[str, float]) -> DataFrame:
    """A (name, value) table from scalars computed on the cluster."""
    return spark.createDataFrame([(k, float(v)) for k, v in values.items()], REPORT_SCHEMA)


def _stack(pairs: list[tuple[str, Column]]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(n).alias("name"), c.cast("double").alias("value"))
                               for n, c in pairs]))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (true class, predicted class) pair that occurs."""
    return df.groupBy(
        F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def _class_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """(cls, support, predicted, tp) for every class that occurs as a label or a prediction."""
    conf = confusion_counts(df, label, prediction)
    by_label = conf.groupBy(F.col("label").alias("cls")).agg(
        F.sum("n_rows").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n_rows")).otherwise(0)).alias("tp"),
    )
    by_pred = conf.groupBy(F.col("prediction").alias("cls")).agg(F.sum("n_rows").alias("predicted"))
    return by_label.join(by_pred, "cls", "full_outer").select(
        "cls",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("predicted", F.lit(0)).cast("bigint").alias("predicted"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
    )


def per_class_scores(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support, predicted count, precision, recall and F1 of every class that occurs
    as a label or a prediction."""
    j = _class_counts(df, label, prediction)
    return j.select(
        "cls", "support", "predicted",
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0).alias("recall"),
        F.when(F.col("support") + F.col("predicted") > 0,
               2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(0.0).alias("f1"),
    )


def multiclass_scores(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support-weighted F1 (sum over true classes of n/N * 2tp/(n+m)) and accuracy.

    An empty input gives 0.0 for both.
    """
    pc = _class_counts(df, label, prediction)
    f1_c = F.when(F.col("support") > 0, 2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(0.0)
    totals = pc.agg(
        F.sum("support").alias("n"),
        F.sum(F.col("support") * f1_c).alias("f1_num"),
        F.sum("tp").alias("correct"),
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    return totals.select(
        _stack([
            ("f1", F.when(n > 0, F.col("f1_num") / n).otherwise(0.0)),
            ("accuracy", F.when(n > 0, F.col("correct") / n).otherwise(0.0)),
        ]).alias("r")
    ).select("r.name", "r.value")


def binary_scores(df: DataFrame, score: str = "rawPrediction", label: str = "label") -> dict[str, float]:
    """Exact area under the ROC and the precision-recall curve.

    Points are taken at every distinct score (no down-sampling), so tied scores
    count one half in the ROC area, and the PR curve starts at recall 0 with the
    precision of its first point. The curve is built by a distributed sort.
    """
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0)
    data = df.select(F.col(score), F.col(label).cast("double").alias(label))
    return {
        "areaUnderROC": ev.setMetricName("areaUnderROC").evaluate(data),
        "areaUnderPR": ev.setMetricName("areaUnderPR").evaluate(data),
    }


def regression_scores(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Root mean squared error, mean absolute error and R squared in one pass."""
    p, y = F.col(prediction).cast("double"), F.col(label).cast("double")
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((p - y) * (p - y)).alias("sse"),
        F.sum(F.abs(p - y)).alias("sae"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
    )
    n = F.col("n")
    sst = F.col("syy") - F.col("sy") * F.col("sy") / n
    return agg.select(
        _stack([
            ("rmse", F.sqrt(F.col("sse") / n)),
            ("mae", F.col("sae") / n),
            ("r2", 1.0 - F.col("sse") / sst),
        ]).alias("r")
    ).select("r.name", "r.value")


BLOCK = 1000  # clusters that a batch of rows is compared with at a time


def silhouette(df: DataFrame, features: str, cluster: str) -> DataFrame:
    """Mean silhouette with squared Euclidean distance.

    For row i in cluster A, a(i) is the mean squared distance to the rows of A
    (i itself included, at distance 0) and b(i) the smallest such mean over the
    other clusters; s(i) = (b - a) / max(a, b), and 0 when A has one row.
    Means use sum |x - y|^2 = n|x|^2 - 2 x.S + Q with per-cluster sums S and Q,
    so the cost is one aggregation plus one pass. Only the per-cluster sums reach
    the driver and the tasks: they are as large as the centres of the clustering
    model itself, and rows are compared with BLOCK clusters at a time.
    """
    import numpy as np
    import pandas as pd
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.stat import Summarizer

    spark = df.sparkSession
    data = df.select(vector_to_array(F.col(features)).alias("x"), F.col(cluster).cast("long").alias("c"))
    stats_df = df.groupBy(F.col(cluster).cast("long").alias("c")).agg(
        Summarizer.sum(F.col(features)).alias("s"),
        F.sum(F.aggregate(vector_to_array(F.col(features)), F.lit(0.0), lambda a, v: a + v * v)).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    rows = stats_df.select("c", vector_to_array("s").alias("s"), "q", "n").collect()
    ids = np.array([r["c"] for r in rows], dtype=np.int64)
    sums = np.array([r["s"] for r in rows], dtype=np.float64).reshape(len(rows), -1)
    sq = np.array([r["q"] for r in rows], dtype=np.float64)
    cnt = np.array([r["n"] for r in rows], dtype=np.float64)
    bc = spark.sparkContext.broadcast((ids, sums, sq, cnt))

    def score(batches):
        ids_, sums_, sq_, cnt_ = bc.value
        pos = {int(c): i for i, c in enumerate(ids_)}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(np.float64)
            own = np.array([pos[int(c)] for c in pdf["c"]])
            norms = (x * x).sum(axis=1)
            a, b = np.zeros(len(own)), np.full(len(own), np.inf)
            for start in range(0, len(ids_), BLOCK):
                block = slice(start, start + BLOCK)
                mean_d = norms[:, None] + (sq_[block] - 2.0 * x @ sums_[block].T) / cnt_[block]
                here = np.flatnonzero((own >= start) & (own < start + BLOCK))
                a[here] = mean_d[here, own[here] - start]
                mean_d[here, own[here] - start] = np.inf
                b = np.minimum(b, mean_d.min(axis=1))
            alone = (cnt_[own] <= 1) | (len(ids_) == 1)
            b = np.where(alone, a, b)
            denom = np.maximum(a, b)
            s = np.where(denom > 0, (b - a) / np.where(denom > 0, denom, 1.0), 0.0)
            yield pd.DataFrame({"s": s})

    per_row = data.mapInPandas(score, schema=T.StructType([T.StructField("s", T.DoubleType())]))
    try:
        value = per_row.agg(F.avg("s")).first()[0]
    finally:
        bc.destroy()
    return spark.createDataFrame([("silhouette", value)], REPORT_SCHEMA)


ship_by_value(__name__)
