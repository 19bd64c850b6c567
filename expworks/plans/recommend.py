"""Drugs recommended for a condition, pairs that nobody has reviewed included."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.sources.tables import load

SIDES = ["condition", "drug_name"]


class DrugRecommender:
    """Expected ratings of (condition, drug) pairs by alternating matrix factorisation.

    What is factorised is how far a pair's mean rating lies from the mean of all ratings. A pair
    with few reviews is drawn towards that mean, as if ``prior`` average ratings had been given too.
    Reviews without a condition or with a NaN rating are left out.
    """

    def __init__(self, reviews: DataFrame, rank: int = 8, reg: float = 0.1, prior: float = 2.0, seed: int = 42):
        known = reviews.filter(F.col("condition").isNotNull() & ~F.isnan("rating"))
        self.mean = known.agg(F.avg("rating")).first()[0]
        self.indexer = StringIndexer(inputCols=SIDES, outputCols=["c", "d"], handleInvalid="skip").fit(known)
        pairs = known.groupBy(*SIDES).agg((F.sum(F.col("rating") - self.mean) / (F.count(F.lit(1)) + prior)).alias("rest"))
        self.model = ALS(rank=rank, regParam=reg, maxIter=10, userCol="c", itemCol="d", ratingCol="rest", seed=seed).fit(self._coded(pairs))

    def _coded(self, pairs: DataFrame) -> DataFrame:
        return self.indexer.transform(pairs).withColumns({k: F.col(k).cast("int") for k in "cd"})

    def _rating(self, rest: Column) -> Column:
        return F.least(F.lit(10.0), F.greatest(F.lit(1.0), self.mean + rest.cast("double")))

    def expect(self, pairs: DataFrame) -> DataFrame:
        """pairs(condition, drug_name) with expected_rating; a name without reviews gets the mean of all ratings."""
        found = self.model.transform(self._coded(pairs.select(*SIDES).distinct())).select(*SIDES, F.col("prediction").alias("rest"))
        return pairs.join(found, SIDES, "left").withColumn("expected_rating", self._rating(F.coalesce("rest", F.lit(0.0)))).drop("rest")

    def recommend(self, top: int) -> DataFrame:
        """(condition, drug_name, expected_rating, rank): the best drugs of each condition."""
        found = self.model.recommendForAllUsers(top).select("c", F.posexplode("recommendations").alias("at", "r"))
        named = found.select("c", F.col("r.d").alias("d"), self._rating(F.col("r.rating")).alias("expected_rating"), (F.col("at") + 1).alias("rank"))
        for code, name, labels in zip("cd", SIDES, self.indexer.labelsArray):
            named = IndexToString(inputCol=code, outputCol=name, labels=labels).transform(named.withColumn(code, F.col(code).cast("double")))
        return named.select(*SIDES, "expected_rating", "rank")


def recommend_drugs_by_condition(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The drugs with the highest expected rating for each condition."""
    reviews = load(spark, data_dir, "drug_reviews").dropDuplicates(["review_id"])
    return DrugRecommender(reviews).recommend(top)
