"""URL rows arriving as a stream: daily counts with late rows set aside, and
scoring with a model fitted once beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

URL_SCHEMA = ("url_id bigint, day int, label int, feat_idx array<int>, feat_val array<double>, "
              "logged_at timestamp_ntz")


def stream_urls(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(URL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def late_flag(collection_start: str, allowed_hours: int) -> F.Column:
    """True when a row was logged more than allowed_hours after the end of its day.

    Times are zone-free (timestamp_ntz), so the rule does not depend on the session
    time zone; day 0 starts at collection_start."""
    start = F.to_timestamp_ntz(F.lit(collection_start))
    day_end = F.timestamp_add("DAY", F.col("day") + 1, start)
    return F.col("logged_at") > F.timestamp_add("HOUR", F.lit(allowed_hours), day_end)


def start_daily_counts_stream(urls: DataFrame, out_dir: str, checkpoint: str,
                              collection_start: str = "2025-07-01", allowed_hours: int = 48):
    """Per batch: late rows to the side table, kept rows' per-day partial counts and
    distinct (day, url_id) pairs to their tables; batch-keyed folders make replays
    idempotent, and the final counts do not depend on how rows are batched."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("late", late_flag(collection_start, allowed_hours)).persist()
        try:
            marked.filter("late").drop("late").write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")
            kept = marked.filter(~F.col("late"))
            kept.groupBy("day").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum(F.when(F.col("label") > 0, 1).otherwise(0)).alias("malicious"),
            ).write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")
            kept.select("day", "url_id").distinct().write.mode("overwrite").parquet(
                f"{out_dir}/urls/batch_id={batch_id}")
        finally:
            marked.unpersist()

    return (urls.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{out_dir}/counts").groupBy("day").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("malicious").cast("bigint").alias("malicious"))
    urls = spark.read.parquet(f"{out_dir}/urls").groupBy("day").agg(F.countDistinct("url_id").alias("distinct_urls"))
    late = spark.read.parquet(f"{out_dir}/late").groupBy("day").agg(F.count(F.lit(1)).alias("late_dropped"))
    out = counts.filter(F.col("rows") > 0).join(urls, "day", "left").join(late, "day", "left")
    return out.select("day", "rows", "malicious", F.coalesce("distinct_urls", F.lit(0)).cast("bigint").alias("distinct_urls"),
                      F.coalesce("late_dropped", F.lit(0)).cast("bigint").alias("late_dropped"))


def stream_url_daily_counts(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Run (or resume) the daily-count stream over the landing folder, then return the counts."""
    start_daily_counts_stream(stream_urls(spark, landing_dir), out_dir, f"{out_dir}/_checkpoint").awaitTermination()
    return read_daily_counts(spark, out_dir)


def start_scoring_stream(urls: DataFrame, scorer, out_dir: str, checkpoint: str):
    """Score streamed rows with an already fitted scorer (DataFrame -> DataFrame).

    The fitted model is part of the streaming plan, built once; a file sink with a
    checkpoint writes each scored row exactly once across restarts.
    """
    return (scorer(urls).writeStream.format("parquet").option("path", f"{out_dir}/scored")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def url_svm_scorer(spark: SparkSession, train_rows: DataFrame, test_only: bool = True):
    """Fit the URL linear SVM once on train rows; return a function that scores test rows."""
    from pyspark.ml.classification import LinearSVC

    from expworks.functions.keyed import key_unit
    from expworks.operators.learners import FeatureCompactor, url_examples

    examples = url_examples(train_rows)
    compactor = FeatureCompactor().fit(examples)
    model = LinearSVC(maxIter=20, regParam=0.01, featuresCol="compact", standardization=False).fit(compactor.transform(examples))

    def score(rows: DataFrame) -> DataFrame:
        if test_only:
            rows = rows.filter(key_unit(F.col("url_id"), 42) >= 0.8)
        scored = model.transform(compactor.transform(url_examples(rows)))
        return scored.select("url_id", "day", "label", "prediction")

    return score


def stream_score_urls(spark: SparkSession, train_rows: DataFrame, landing_dir: str, out_dir: str) -> DataFrame:
    """Fit once on train rows, score the streamed test rows, return the scored table."""
    scorer = url_svm_scorer(spark, train_rows)
    start_scoring_stream(stream_urls(spark, landing_dir), scorer, out_dir, f"{out_dir}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out_dir}/scored")
