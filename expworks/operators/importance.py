"""How much a fitted model's ranking needs each feature, measured on held-out rows."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from expworks.operators.ranking import running_total


def areas_under_roc(scored: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """(group, auc) for many rankings at once; ties count one half, a ranking of one class has no area.

    Sums are whole numbers, so equal rankings have exactly equal areas. ``group`` is never null."""
    positive = (F.col(label) > 0).cast("long")
    counts = scored.groupBy(group, score).agg(F.sum(positive).alias("pos"), F.sum(1 - positive).alias("neg"))
    ranked = running_total(counts, [group], score, "neg", "below")
    halves = F.col("pos").cast("decimal(18,0)") * (2 * F.col("below") - F.col("neg")).cast("decimal(19,0)")
    sums = ranked.groupBy(group).agg(F.sum(halves).cast("double").alias("won"), F.sum("pos").cast("double").alias("p"), F.sum("neg").cast("double").alias("n"))
    return sums.select(group, F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("won") / (2 * F.col("p") * F.col("n"))).alias("auc"))


def permutation_importance(model: Model, test: DataFrame, key: str, features: list[str], score: Column, label: str = "label", seed: int = 42) -> DataFrame:
    """(feature, auc, auc_drop, rank): the loss of area when one feature's values are shuffled among the test rows.

    The rows are put in one random order by their unique ``key``, and a shuffled feature takes the
    value of the row before. The model scores all variants in one pass."""
    order = F.struct(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
    placed = running_total(test.select(key, label, *features, order.alias("_order"), F.lit(1).alias("_one")), [], "_order", "_one", "_pos").drop("_order", "_one")
    placed = placed.checkpoint()
    before = placed.select((F.col("_pos") % F.lit(placed.count()) + 1).alias("_pos"), F.struct(*features).alias("_other"))
    variants = placed.join(before, "_pos").withColumn("_variant", F.explode(F.sequence(F.lit(0), F.lit(len(features)))))
    shuffled = variants.select("_variant", label, *[
        F.when(F.col("_variant") == i, F.col("_other")[f]).otherwise(F.col(f)).alias(f) for i, f in enumerate(features, 1)])
    areas = areas_under_roc(model.transform(shuffled).select("_variant", label, score.alias("score")), "_variant", "score", label)
    base = F.max(F.when(F.col("_variant") == 0, F.col("auc"))).over(Window.partitionBy())
    names = F.array(*map(F.lit, features))
    drops = areas.select("_variant", base.alias("auc"), (base - F.col("auc")).alias("auc_drop")).filter("_variant > 0").select(
        F.element_at(names, F.col("_variant")).alias("feature"), "auc", "auc_drop")
    return drops.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("auc_drop"), "feature")))
