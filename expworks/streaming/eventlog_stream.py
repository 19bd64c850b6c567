"""Event-log metrics maintained while log lines arrive as a stream.

Each micro-batch is handled with ordinary DataFrame jobs (foreachBatch). Everything
a batch writes goes to folders keyed by the batch id and is overwritten on replay,
so a restart from the checkpoint neither loses nor repeats rows. State that spans
batches -- which job, and so which job group, each stage belongs to -- is kept as
a table of JobStart entries: within one application lines arrive in order, so a
task's JobStart is always in its own batch or an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from expworks.operators.eventlog import APP_END, JOB_START, all_task_ends, parse_events, run_group

LINE_SCHEMA = "app_id string, line_no bigint, line string"


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _job_entries(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event") == JOB_START).select(
        "app_id",
        F.explode(F.col("e")["Stage IDs"]).alias("stage_id"),
        F.col("e")["Job ID"].alias("job_id"),
        F.col("e")["Properties"]["spark.jobGroup.id"].alias("job_group"),
    )


def _stage_groups(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Stage -> lowest listing job's group, over every JobStart seen up to this batch."""
    entries = spark.read.parquet(state_dir).filter(F.col("batch_id") <= batch_id)
    return entries.groupBy("app_id", "stage_id").agg(
        F.min_by("job_group", "job_id").alias("job_group"),
        F.count(F.lit(1)).alias("listed_by"),
    )


def start_task_metrics_stream(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Maintain {out_dir}/tasks (one row per TaskEnd of fit-/score- jobs) from a stream
    of (app_id, line_no, line); runs until the available input is consumed."""
    state_dir, task_dir = f"{out_dir}/stage_jobs", f"{out_dir}/tasks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = parse_events(batch).persist()
        try:
            _write_batch(_job_entries(events), state_dir, batch_id)
            groups = _stage_groups(spark, state_dir, batch_id)
            tasks = all_task_ends(events, groups).filter(run_group(F.col("job_group")))
            _write_batch(tasks, task_dir, batch_id)
        finally:
            events.unpersist()

    return (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_app_summary_stream(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Maintain per-batch partial summaries of each application under {out_dir}/parts."""
    state_dir, part_dir = f"{out_dir}/stage_jobs", f"{out_dir}/parts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            events = parse_events(batch)
            _write_batch(_job_entries(events), state_dir, batch_id)
            groups = _stage_groups(spark, state_dir, batch_id)
            tasks = all_task_ends(events, groups)
            fit, score = F.col("job_group").startswith("fit-"), F.col("job_group").startswith("score-")
            run_ms = F.coalesce(F.col("executor_run_time_ms"), F.lit(0))
            task_part = tasks.groupBy("app_id").agg(
                F.sum(F.when(fit, 1).otherwise(0)).alias("fit_tasks"),
                F.sum(F.when(score, 1).otherwise(0)).alias("score_tasks"),
                F.sum(F.when(fit, run_ms).otherwise(0)).alias("fit_run_ms"),
                F.sum(F.when(score, run_ms).otherwise(0)).alias("score_run_ms"),
                F.sum(F.when(F.col("failed"), 1).otherwise(0)).alias("failed_tasks"),
            )
            ends = events.filter(F.col("event") == APP_END).select("app_id").distinct().withColumn("ended", F.lit(True))
            last = batch.groupBy("app_id").agg(F.max_by("line", "line_no").alias("line"), F.max("line_no").alias("last_line"))
            last = last.select("app_id", "last_line", F.json_object_keys("line").isNotNull().alias("last_valid"))
            part = last.join(task_part, "app_id", "left").join(ends, "app_id", "left")
            _write_batch(part, part_dir, batch_id)
        finally:
            batch.unpersist()

    return (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


TASK_STREAM_COLUMNS = ["app_id", "job_group", "stage_id", "stage_attempt", "task_id", "executor_run_time_ms",
                       "successful"]


def read_task_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/tasks").select(*TASK_STREAM_COLUMNS)


def _total(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def read_app_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.parquet(f"{out_dir}/parts")
    return parts.groupBy("app_id").agg(
        _total("fit_tasks").alias("fit_tasks"), _total("score_tasks").alias("score_tasks"),
        _total("fit_run_ms").alias("fit_run_ms"), _total("score_run_ms").alias("score_run_ms"),
        _total("failed_tasks").alias("failed_tasks"),
        F.coalesce(F.bool_or("ended"), F.lit(False)).alias("ended"),
        F.max_by("last_valid", "last_line").alias("last_line_valid"),
    )


def stream_lines(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Log lines arriving as Parquet files in a landing folder, oldest file first."""
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def stream_task_metrics(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Run (or resume) the task-metrics stream over the landing folder, then return the table."""
    start_task_metrics_stream(stream_lines(spark, landing_dir), out_dir, f"{out_dir}/_checkpoint").awaitTermination()
    return read_task_metrics(spark, out_dir)


def stream_app_run_summary(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Run (or resume) the application-summary stream, then return the summary."""
    start_app_summary_stream(stream_lines(spark, landing_dir), out_dir, f"{out_dir}/_checkpoint").awaitTermination()
    return read_app_summary(spark, out_dir)
