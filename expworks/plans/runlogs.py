"""Jobs over raw event-log lines: task and stage metrics, executor skew, stage
anomalies and task-duration percentiles of the experiment runs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.operators.eventlog import (
    STAGE_COMPLETED, TASK_END, all_task_ends, check_level, core_use, parse_events, run_group, stage_jobs,
    stage_metrics, task_metrics,
)
from expworks.sources.tables import load


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "event_log_lines")


def task_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per task attempt of the runs' fit and score jobs."""
    return task_metrics(event_lines(spark, data_dir))


def stage_metrics_table(spark: SparkSession, data_dir: str, level: str = "stage") -> DataFrame:
    """One row per completed stage attempt of the runs' fit and score jobs."""
    check_level(level)
    return stage_metrics(event_lines(spark, data_dir))


def core_use_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each run kept its cores busy while fitting and scoring, to size the next cluster."""
    return core_use(event_lines(spark, data_dir))


TIME_FACTORS = ["scoring", "remote", "input_mb", "shuffle_read_mb", "spilled_mb"]


def fit_task_times(tasks: DataFrame) -> dict[str, float]:
    """Factors on a task's duration under a Weibull model of tasks(duration_ms, successful, *TIME_FACTORS).

    A task that did not succeed was cut short, so it only tells that it would have taken longer."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import AFTSurvivalRegression

    data = VectorAssembler(inputCols=TIME_FACTORS, outputCol="features").transform(tasks.select(
        F.col("duration_ms").cast("double").alias("label"), F.col("successful").cast("double").alias("censor"), *TIME_FACTORS)).persist()
    try:
        if data.filter("censor = 1").isEmpty():
            return {}
        model = AFTSurvivalRegression(maxIter=500, tol=1e-9).fit(data)
    finally:
        data.unpersist()
    return {"base": math.exp(model.intercept), "sigma": model.scale, **{name: math.exp(b) for name, b in zip(TIME_FACTORS, model.coefficients)}}


def task_time_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """What makes fit and score tasks take longer: by how much one more unit multiplies their time."""
    tasks = all_task_ends(parse_events(event_lines(spark, data_dir))).filter(run_group(F.col("job_group")) & (F.col("duration_ms") > 0))

    def megabytes(*columns: str):
        return sum(F.coalesce(c, F.lit(0)) for c in columns) / 1e6

    told = tasks.select(
        "duration_ms", F.coalesce("successful", F.lit(False)).alias("successful"), F.col("job_group").startswith("score-").cast("double").alias("scoring"),
        F.coalesce((F.col("locality") == "ANY").cast("double"), F.lit(0.0)).alias("remote"), megabytes("input_bytes").alias("input_mb"),
        megabytes("shuffle_read_bytes").alias("shuffle_read_mb"), megabytes("memory_bytes_spilled", "disk_bytes_spilled").alias("spilled_mb"))
    return spark.createDataFrame(list(fit_task_times(told).items()), "term string, factor double")


def executor_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and executor: run-task counts and time, and the executor's mean
    task time over the application's median executor."""
    events = parse_events(event_lines(spark, data_dir))
    tasks = all_task_ends(events).filter(run_group(F.col("job_group")))
    per_exec = tasks.groupBy("app_id", "executor_id").agg(
        F.max("host").alias("host"),
        F.count(F.lit(1)).alias("tasks"),
        F.sum("executor_run_time_ms").cast("bigint").alias("run_ms"),
    ).withColumn("mean_run_ms", F.col("run_ms") / F.col("tasks"))
    medians = per_exec.groupBy("app_id").agg(F.percentile("mean_run_ms", 0.5).alias("median_ms"))
    return per_exec.join(medians, "app_id").select(
        "app_id", "executor_id", "host", "tasks", "run_ms", "mean_run_ms",
        (F.col("mean_run_ms") / F.col("median_ms")).alias("ratio"),
    )


def retried_and_skipped_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages with failed attempts, retries, skips, failed or killed tasks (all jobs)."""
    events = parse_events(event_lines(spark, data_dir))
    jobs = stage_jobs(events).select("app_id", "stage_id", (F.col("listed_by") > 1).alias("skipped"))
    si = F.col("e")["Stage Info"]
    attempts = events.filter(F.col("event") == STAGE_COMPLETED).groupBy(
        "app_id", si["Stage ID"].alias("stage_id")
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(si["Failure Reason"]).alias("failed_attempts"),
    )
    ti = F.col("e")["Task Info"]
    tasks = events.filter(F.col("event") == TASK_END).groupBy(
        "app_id", F.col("e")["Stage ID"].alias("stage_id")
    ).agg(
        F.sum(F.when(ti["Failed"], 1).otherwise(0)).alias("failed_tasks"),
        F.sum(F.when(ti["Killed"], 1).otherwise(0)).alias("killed_tasks"),
    )
    out = jobs.join(attempts, ["app_id", "stage_id"], "full_outer").join(tasks, ["app_id", "stage_id"], "full_outer")
    out = out.select(
        "app_id", "stage_id",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
        F.coalesce("skipped", F.lit(False)).alias("skipped"),
        F.coalesce("failed_tasks", F.lit(0)).cast("bigint").alias("failed_tasks"),
        F.coalesce("killed_tasks", F.lit(0)).cast("bigint").alias("killed_tasks"),
    )
    return out.filter(
        (F.col("attempts") != 1) | (F.col("failed_attempts") > 0) | F.col("skipped")
        | (F.col("failed_tasks") > 0) | (F.col("killed_tasks") > 0)
    )


def approx_task_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Task-duration percentiles (50, 90, 99) per application and run job group, from
    mergeable quantile sketches: each value is an actual duration whose rank is within
    n / accuracy of the exact rank."""
    tasks = task_metrics(event_lines(spark, data_dir)).filter(F.col("successful"))
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return tasks.groupBy("app_id", "job_group").agg(F.count(F.lit(1)).alias("n_tasks"), q.alias("q")).select(
        "app_id", "job_group", "n_tasks",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def run_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each run's fit and score time went: per application and job group, the
    completed stage attempts and their summed duration, task ends, executor run time,
    the CPU and GC shares of that run time, and shuffle and input volume."""
    stages = stage_metrics(event_lines(spark, data_dir))
    agg = stages.groupBy("app_id", "job_group").agg(
        F.count(F.lit(1)).alias("stage_attempts"),
        F.sum(F.col("failed").cast("int")).cast("bigint").alias("failed_attempts"),
        F.sum("duration_ms").cast("bigint").alias("stage_ms"),
        F.sum("task_ends").cast("bigint").alias("task_ends"),
        F.sum("executor_run_time_ms").cast("bigint").alias("run_ms"),
        F.sum("executor_cpu_time_ns").alias("cpu_ns"),
        F.sum("jvm_gc_time_ms").alias("gc_ms"),
        F.sum("shuffle_read_bytes").cast("bigint").alias("shuffle_read_bytes"),
        F.sum("shuffle_bytes_written").cast("bigint").alias("shuffle_bytes_written"),
        F.sum("input_bytes").cast("bigint").alias("input_bytes"),
    )
    run = F.col("run_ms")
    return agg.select(
        "app_id", "job_group", "stage_attempts", "failed_attempts", "stage_ms", "task_ends", "run_ms",
        F.when(run > 0, F.col("cpu_ns") / 1e6 / run).alias("cpu_share"),
        F.when(run > 0, F.col("gc_ms") / run).alias("gc_share"),
        "shuffle_read_bytes", "shuffle_bytes_written", "input_bytes",
    )


# DuckDB statements of the results above, over views named like the input tables.

# Task ends of fit- and score- jobs, parsed straight from the JSON lines. A stage
# belongs to the lowest job listing it; invalid lines are skipped.
_EVENTS_CTE = """
WITH v AS (
  SELECT app_id, line_no, line::JSON AS j FROM event_log_lines WHERE json_valid(line)
), js AS (
  SELECT app_id, (j->>'Job ID')::INTEGER AS job_id, j->'Properties'->>'spark.jobGroup.id' AS grp,
         unnest(from_json(j->'Stage IDs', '["INTEGER"]')) AS stage_id
  FROM v WHERE j->>'Event' = 'SparkListenerJobStart'
), sj AS (
  SELECT app_id, stage_id, arg_min(grp, job_id) AS job_group FROM js GROUP BY app_id, stage_id
), te AS (
  SELECT v.app_id, sj.job_group, (j->>'Stage ID')::INTEGER AS stage_id,
         (j->>'Stage Attempt ID')::INTEGER AS stage_attempt, j
  FROM v JOIN sj ON sj.app_id = v.app_id AND sj.stage_id = (v.j->>'Stage ID')::INTEGER
  WHERE j->>'Event' = 'SparkListenerTaskEnd'
    AND (sj.job_group LIKE 'fit-%' OR sj.job_group LIKE 'score-%')
)
"""

TASK_METRICS_SQL = _EVENTS_CTE + """
SELECT app_id, job_group, stage_id, stage_attempt,
       (j->'Task Info'->>'Task ID')::BIGINT AS task_id,
       (j->'Task Info'->>'Attempt')::INTEGER AS task_attempt,
       (j->'Task Info'->>'Index')::INTEGER AS task_index,
       j->'Task Info'->>'Executor ID' AS executor_id,
       j->'Task Info'->>'Host' AS host,
       (j->'Task Info'->>'Launch Time')::BIGINT AS launch_time_ms,
       (j->'Task Info'->>'Finish Time')::BIGINT AS finish_time_ms,
       (j->'Task Info'->>'Finish Time')::BIGINT - (j->'Task Info'->>'Launch Time')::BIGINT AS duration_ms,
       (j->'Task Metrics'->>'Executor Run Time')::BIGINT AS executor_run_time_ms,
       (j->'Task Metrics'->>'Executor CPU Time')::BIGINT AS executor_cpu_time_ns,
       (j->'Task Metrics'->>'JVM GC Time')::BIGINT AS jvm_gc_time_ms,
       (j->'Task Metrics'->>'Result Size')::BIGINT AS result_size_bytes,
       (j->'Task Metrics'->>'Peak Execution Memory')::BIGINT AS peak_execution_memory_bytes,
       (j->'Task Metrics'->>'Memory Bytes Spilled')::BIGINT AS memory_bytes_spilled,
       (j->'Task Metrics'->>'Disk Bytes Spilled')::BIGINT AS disk_bytes_spilled,
       coalesce((j->'Task Metrics'->'Shuffle Read Metrics'->>'Remote Bytes Read')::BIGINT, 0)
         + coalesce((j->'Task Metrics'->'Shuffle Read Metrics'->>'Local Bytes Read')::BIGINT, 0) AS shuffle_read_bytes,
       (j->'Task Metrics'->'Shuffle Read Metrics'->>'Total Records Read')::BIGINT AS shuffle_records_read,
       (j->'Task Metrics'->'Shuffle Write Metrics'->>'Shuffle Bytes Written')::BIGINT AS shuffle_bytes_written,
       (j->'Task Metrics'->'Shuffle Write Metrics'->>'Shuffle Records Written')::BIGINT AS shuffle_records_written,
       (j->'Task Metrics'->'Shuffle Write Metrics'->>'Shuffle Write Time')::BIGINT AS shuffle_write_time_ns,
       (j->'Task Metrics'->'Input Metrics'->>'Bytes Read')::BIGINT AS input_bytes,
       (j->'Task Metrics'->'Input Metrics'->>'Records Read')::BIGINT AS input_records,
       (j->'Task Metrics'->'Output Metrics'->>'Bytes Written')::BIGINT AS output_bytes,
       (j->'Task End Reason'->>'Reason') = 'Success' AS successful,
       (j->'Task Info'->>'Speculative')::BOOLEAN AS speculative
FROM te
"""

STAGE_METRICS_SQL = _EVENTS_CTE + """
, sums AS (
  SELECT app_id, stage_id, stage_attempt, count(*) AS task_ends,
         sum((j->'Task Metrics'->>'Executor Run Time')::BIGINT) AS run_ms,
         sum((j->'Task Metrics'->>'Executor CPU Time')::BIGINT) AS cpu_ns,
         sum((j->'Task Metrics'->>'JVM GC Time')::BIGINT) AS gc_ms,
         max((j->'Task Metrics'->>'Peak Execution Memory')::BIGINT) AS peak,
         sum(coalesce((j->'Task Metrics'->'Shuffle Read Metrics'->>'Remote Bytes Read')::BIGINT, 0)
             + coalesce((j->'Task Metrics'->'Shuffle Read Metrics'->>'Local Bytes Read')::BIGINT, 0)) AS sr,
         sum((j->'Task Metrics'->'Shuffle Write Metrics'->>'Shuffle Bytes Written')::BIGINT) AS sw,
         sum((j->'Task Metrics'->'Input Metrics'->>'Bytes Read')::BIGINT) AS ib,
         sum((j->'Task Metrics'->'Input Metrics'->>'Records Read')::BIGINT) AS ir
  FROM te GROUP BY ALL
), sc AS (
  SELECT v.app_id, sj.job_group, (j->'Stage Info'->>'Stage ID')::INTEGER AS stage_id,
         (j->'Stage Info'->>'Stage Attempt ID')::INTEGER AS stage_attempt, j
  FROM v JOIN sj ON sj.app_id = v.app_id AND sj.stage_id = (v.j->'Stage Info'->>'Stage ID')::INTEGER
  WHERE j->>'Event' = 'SparkListenerStageCompleted'
    AND (sj.job_group LIKE 'fit-%' OR sj.job_group LIKE 'score-%')
)
SELECT sc.app_id, sc.job_group, sc.stage_id, sc.stage_attempt,
       j->'Stage Info'->>'Stage Name' AS stage_name,
       (j->'Stage Info'->>'Number of Tasks')::INTEGER AS num_tasks,
       (j->'Stage Info'->>'Submission Time')::BIGINT AS submission_time_ms,
       (j->'Stage Info'->>'Completion Time')::BIGINT AS completion_time_ms,
       (j->'Stage Info'->>'Completion Time')::BIGINT - (j->'Stage Info'->>'Submission Time')::BIGINT AS duration_ms,
       (j->'Stage Info'->>'Failure Reason') IS NOT NULL AS failed,
       coalesce(task_ends, 0) AS task_ends, coalesce(run_ms, 0)::BIGINT AS executor_run_time_ms,
       coalesce(cpu_ns, 0)::BIGINT AS executor_cpu_time_ns, coalesce(gc_ms, 0)::BIGINT AS jvm_gc_time_ms,
       coalesce(peak, 0)::BIGINT AS peak_execution_memory_bytes, coalesce(sr, 0)::BIGINT AS shuffle_read_bytes,
       coalesce(sw, 0)::BIGINT AS shuffle_bytes_written, coalesce(ib, 0)::BIGINT AS input_bytes,
       coalesce(ir, 0)::BIGINT AS input_records
FROM sc LEFT JOIN sums USING (app_id, stage_id, stage_attempt)
"""

# Per application and executor: run-task counts, time, and mean over the median executor.
EXECUTOR_SKEW_SQL = _EVENTS_CTE + """
, per AS (
  SELECT app_id, j->'Task Info'->>'Executor ID' AS executor_id, max(j->'Task Info'->>'Host') AS host,
         count(*) AS tasks, sum((j->'Task Metrics'->>'Executor Run Time')::BIGINT)::BIGINT AS run_ms
  FROM te GROUP BY ALL
), m AS (SELECT *, run_ms::DOUBLE / tasks AS mean_run_ms FROM per)
SELECT app_id, executor_id, host, tasks, run_ms, mean_run_ms,
       mean_run_ms / median(mean_run_ms) OVER (PARTITION BY app_id) AS ratio
FROM m
"""

# Stage anomalies over all jobs: attempts, failed attempts, skips, failed and killed tasks.
RETRIED_AND_SKIPPED_SQL = """
WITH v AS (
  SELECT app_id, line::JSON AS j FROM event_log_lines WHERE json_valid(line)
), listed AS (
  SELECT app_id, stage_id, count(*) > 1 AS skipped FROM (
    SELECT app_id, unnest(from_json(j->'Stage IDs', '["INTEGER"]')) AS stage_id
    FROM v WHERE j->>'Event' = 'SparkListenerJobStart') GROUP BY ALL
), att AS (
  SELECT app_id, (j->'Stage Info'->>'Stage ID')::INTEGER AS stage_id, count(*) AS attempts,
         count(j->'Stage Info'->>'Failure Reason') AS failed_attempts
  FROM v WHERE j->>'Event' = 'SparkListenerStageCompleted' GROUP BY ALL
), tk AS (
  SELECT app_id, (j->>'Stage ID')::INTEGER AS stage_id,
         count(*) FILTER (WHERE (j->'Task Info'->>'Failed')::BOOLEAN) AS failed_tasks,
         count(*) FILTER (WHERE (j->'Task Info'->>'Killed')::BOOLEAN) AS killed_tasks
  FROM v WHERE j->>'Event' = 'SparkListenerTaskEnd' GROUP BY ALL
), keys AS (
  SELECT app_id, stage_id FROM listed UNION SELECT app_id, stage_id FROM att UNION SELECT app_id, stage_id FROM tk
)
SELECT k.app_id, k.stage_id, coalesce(attempts, 0) AS attempts, coalesce(failed_attempts, 0) AS failed_attempts,
       coalesce(skipped, false) AS skipped, coalesce(failed_tasks, 0) AS failed_tasks,
       coalesce(killed_tasks, 0) AS killed_tasks
FROM keys k LEFT JOIN listed USING (app_id, stage_id) LEFT JOIN att USING (app_id, stage_id)
     LEFT JOIN tk USING (app_id, stage_id)
WHERE coalesce(attempts, 0) <> 1 OR coalesce(failed_attempts, 0) > 0 OR coalesce(skipped, false)
      OR coalesce(failed_tasks, 0) > 0 OR coalesce(killed_tasks, 0) > 0
"""

# Fit and score time per application and run job group, from completed stage attempts.
RUN_TIME_BREAKDOWN_SQL = "WITH st AS (" + STAGE_METRICS_SQL + """)
SELECT app_id, job_group, count(*) AS stage_attempts, count(*) FILTER (WHERE failed) AS failed_attempts,
       sum(duration_ms)::BIGINT AS stage_ms, sum(task_ends)::BIGINT AS task_ends,
       sum(executor_run_time_ms)::BIGINT AS run_ms,
       CASE WHEN sum(executor_run_time_ms) > 0 THEN sum(executor_cpu_time_ns) / 1e6 / sum(executor_run_time_ms) END
         AS cpu_share,
       CASE WHEN sum(executor_run_time_ms) > 0 THEN sum(jvm_gc_time_ms)::DOUBLE / sum(executor_run_time_ms) END
         AS gc_share,
       sum(shuffle_read_bytes)::BIGINT AS shuffle_read_bytes, sum(shuffle_bytes_written)::BIGINT AS shuffle_bytes_written,
       sum(input_bytes)::BIGINT AS input_bytes
FROM st GROUP BY app_id, job_group
"""
