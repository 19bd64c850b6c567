"""Execution metrics from Spark's JSON event logs, as DataFrame jobs.

Input is a table of log lines (app_id, line_no, line), one JSON event per line, as
written by Spark's event logging. Lines that are not valid JSON (such as the cut-off
last line of a log copied while running) and event types not used here are skipped.

Rules shared by every table here:

* A stage belongs to the lowest Job ID whose JobStart lists it; a stage listed by
  more than one job ran only once and was skipped by the others.
* A task's job group is that job's ``spark.jobGroup.id`` property.
* Experiment runs tag fitting jobs ``fit-<run>`` and scoring jobs ``score-<run>``.
* Every key includes app_id, because stage and task IDs restart in each application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOB_START = "SparkListenerJobStart"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"
APP_END = "SparkListenerApplicationEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
USED_EVENTS = [JOB_START, STAGE_COMPLETED, TASK_END, APP_END, EXECUTOR_ADDED]
RUN_GROUP_PREFIXES = ("fit-", "score-")

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT_SCHEMA = _struct(
    ("Event", _S),
    ("Job ID", _I),
    ("Submission Time", _L),
    ("Stage IDs", T.ArrayType(_I)),
    ("Properties", T.MapType(_S, _S)),
    ("Stage ID", _I),
    ("Stage Attempt ID", _I),
    ("Task Type", _S),
    ("Task End Reason", _struct(("Reason", _S))),
    ("Task Info", _struct(
        ("Task ID", _L), ("Index", _I), ("Attempt", _I), ("Launch Time", _L), ("Finish Time", _L),
        ("Executor ID", _S), ("Host", _S), ("Locality", _S), ("Speculative", _B),
        ("Getting Result Time", _L), ("Failed", _B), ("Killed", _B),
    )),
    ("Task Metrics", _struct(
        ("Executor Deserialize Time", _L), ("Executor Deserialize CPU Time", _L),
        ("Executor Run Time", _L), ("Executor CPU Time", _L), ("Peak Execution Memory", _L),
        ("Result Size", _L), ("JVM GC Time", _L), ("Result Serialization Time", _L),
        ("Memory Bytes Spilled", _L), ("Disk Bytes Spilled", _L),
        ("Shuffle Read Metrics", _struct(
            ("Remote Blocks Fetched", _L), ("Local Blocks Fetched", _L), ("Fetch Wait Time", _L),
            ("Remote Bytes Read", _L), ("Remote Bytes Read To Disk", _L), ("Local Bytes Read", _L),
            ("Total Records Read", _L),
        )),
        ("Shuffle Write Metrics", _struct(
            ("Shuffle Bytes Written", _L), ("Shuffle Write Time", _L), ("Shuffle Records Written", _L),
        )),
        ("Input Metrics", _struct(("Bytes Read", _L), ("Records Read", _L))),
        ("Output Metrics", _struct(("Bytes Written", _L), ("Records Written", _L))),
    )),
    ("Stage Info", _struct(
        ("Stage ID", _I), ("Stage Attempt ID", _I), ("Stage Name", _S), ("Number of Tasks", _I),
        ("Submission Time", _L), ("Completion Time", _L), ("Failure Reason", _S),
    )),
    ("Executor Info", _struct(("Total Cores", _I))),
    ("Timestamp", _L),
    ("_corrupt", _S),
)


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse the lines of the used event types: app_id, event, e (the parsed event).

    The event type is read first with a cheap path lookup so that long lines of
    other types (environment dumps, SQL plans) are never fully parsed. Lines that
    do not parse as complete JSON are dropped.
    """
    typed = lines.select("app_id", "line", F.get_json_object("line", "$.Event").alias("event"))
    used = typed.filter(F.col("event").isin(USED_EVENTS))
    parsed = used.select(
        "app_id", "event",
        F.from_json("line", EVENT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}).alias("e"),
    )
    return parsed.filter(F.col("e").isNotNull() & F.col("e._corrupt").isNull() & (F.col("e.Event") == F.col("event")))


def stage_jobs(events: DataFrame) -> DataFrame:
    """(app_id, stage_id) -> the lowest job listing it, its job group, and how many jobs list it."""
    starts = events.filter(F.col("event") == JOB_START).select(
        "app_id",
        F.col("e")["Job ID"].alias("job_id"),
        F.col("e")["Properties"]["spark.jobGroup.id"].alias("job_group"),
        F.explode(F.col("e")["Stage IDs"]).alias("stage_id"),
    )
    return starts.groupBy("app_id", "stage_id").agg(
        F.min_by(F.struct("job_id", "job_group"), F.col("job_id")).alias("j"),
        F.count(F.lit(1)).alias("listed_by"),
    ).select("app_id", "stage_id", F.col("j.job_id").alias("job_id"),
             F.col("j.job_group").alias("job_group"), "listed_by")


def run_group(group: Column) -> Column:
    """True for job groups of experiment runs (fit-... or score-...)."""
    return group.startswith(RUN_GROUP_PREFIXES[0]) | group.startswith(RUN_GROUP_PREFIXES[1])


def _task_columns() -> list[Column]:
    ti, tm = F.col("e")["Task Info"], F.col("e")["Task Metrics"]
    sr, sw = tm["Shuffle Read Metrics"], tm["Shuffle Write Metrics"]
    return [
        F.col("e")["Stage ID"].alias("stage_id"),
        F.col("e")["Stage Attempt ID"].alias("stage_attempt"),
        ti["Task ID"].alias("task_id"),
        ti["Attempt"].alias("task_attempt"),
        ti["Index"].alias("task_index"),
        ti["Executor ID"].alias("executor_id"),
        ti["Host"].alias("host"),
        ti["Locality"].alias("locality"),
        ti["Launch Time"].alias("launch_time_ms"),
        ti["Finish Time"].alias("finish_time_ms"),
        (ti["Finish Time"] - ti["Launch Time"]).alias("duration_ms"),
        tm["Executor Run Time"].alias("executor_run_time_ms"),
        tm["Executor CPU Time"].alias("executor_cpu_time_ns"),
        tm["JVM GC Time"].alias("jvm_gc_time_ms"),
        tm["Result Size"].alias("result_size_bytes"),
        tm["Peak Execution Memory"].alias("peak_execution_memory_bytes"),
        tm["Memory Bytes Spilled"].alias("memory_bytes_spilled"),
        tm["Disk Bytes Spilled"].alias("disk_bytes_spilled"),
        (F.coalesce(sr["Remote Bytes Read"], F.lit(0)) + F.coalesce(sr["Local Bytes Read"], F.lit(0)))
        .alias("shuffle_read_bytes"),
        sr["Total Records Read"].alias("shuffle_records_read"),
        sw["Shuffle Bytes Written"].alias("shuffle_bytes_written"),
        sw["Shuffle Records Written"].alias("shuffle_records_written"),
        sw["Shuffle Write Time"].alias("shuffle_write_time_ns"),
        tm["Input Metrics"]["Bytes Read"].alias("input_bytes"),
        tm["Input Metrics"]["Records Read"].alias("input_records"),
        tm["Output Metrics"]["Bytes Written"].alias("output_bytes"),
        (F.col("e")["Task End Reason"]["Reason"] == F.lit("Success")).alias("successful"),
        ti["Speculative"].alias("speculative"),
        ti["Failed"].alias("failed"),
        ti["Killed"].alias("killed"),
    ]


TASK_COLUMNS = [
    "app_id", "job_group", "stage_id", "stage_attempt", "task_id", "task_attempt", "task_index",
    "executor_id", "host", "launch_time_ms", "finish_time_ms", "duration_ms", "executor_run_time_ms",
    "executor_cpu_time_ns", "jvm_gc_time_ms", "result_size_bytes", "peak_execution_memory_bytes",
    "memory_bytes_spilled", "disk_bytes_spilled", "shuffle_read_bytes", "shuffle_records_read",
    "shuffle_bytes_written", "shuffle_records_written", "shuffle_write_time_ns", "input_bytes",
    "input_records", "output_bytes", "successful", "speculative",
]


def all_task_ends(events: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Every TaskEnd with its stage's job group (null when no job lists the stage),
    plus failed and killed flags."""
    jobs = stage_jobs(events) if jobs is None else jobs
    ends = events.filter(F.col("event") == TASK_END).select("app_id", *_task_columns())
    return ends.join(jobs.select("app_id", "stage_id", "job_group"), ["app_id", "stage_id"], "left")


def task_metrics(lines: DataFrame) -> DataFrame:
    """One row per task attempt (failed and killed included) of fit- and score- jobs."""
    events = parse_events(lines)
    tasks = all_task_ends(events)
    return tasks.filter(run_group(F.col("job_group"))).select(*TASK_COLUMNS)


STAGE_SUMS = [
    "executor_run_time_ms", "executor_cpu_time_ns", "jvm_gc_time_ms",
    "shuffle_read_bytes", "shuffle_bytes_written", "input_bytes", "input_records",
]
STAGE_COLUMNS = [
    "app_id", "job_group", "stage_id", "stage_attempt", "stage_name", "num_tasks",
    "submission_time_ms", "completion_time_ms", "duration_ms", "failed", "task_ends",
    "executor_run_time_ms", "executor_cpu_time_ns", "jvm_gc_time_ms", "peak_execution_memory_bytes",
    "shuffle_read_bytes", "shuffle_bytes_written", "input_bytes", "input_records",
]


def stage_metrics(lines: DataFrame) -> DataFrame:
    """One row per completed stage attempt of fit- and score- jobs, task counters summed
    (peak memory is the maximum). Attempts without task ends have zero sums."""
    events = parse_events(lines)
    jobs = stage_jobs(events)
    tasks = all_task_ends(events, jobs).filter(run_group(F.col("job_group")))
    sums = tasks.groupBy("app_id", "stage_id", "stage_attempt").agg(
        F.count(F.lit(1)).alias("task_ends"),
        *[F.sum(c).alias(c) for c in STAGE_SUMS],
        F.max("peak_execution_memory_bytes").alias("peak_execution_memory_bytes"),
    )
    si = F.col("e")["Stage Info"]
    done = events.filter(F.col("event") == STAGE_COMPLETED).select(
        "app_id",
        si["Stage ID"].alias("stage_id"),
        si["Stage Attempt ID"].alias("stage_attempt"),
        si["Stage Name"].alias("stage_name"),
        si["Number of Tasks"].alias("num_tasks"),
        si["Submission Time"].alias("submission_time_ms"),
        si["Completion Time"].alias("completion_time_ms"),
        (si["Completion Time"] - si["Submission Time"]).alias("duration_ms"),
        si["Failure Reason"].isNotNull().alias("failed"),
    )
    staged = done.join(jobs.select("app_id", "stage_id", "job_group"), ["app_id", "stage_id"], "inner")
    staged = staged.filter(run_group(F.col("job_group")))
    out = staged.join(sums, ["app_id", "stage_id", "stage_attempt"], "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
            ["task_ends", *STAGE_SUMS, "peak_execution_memory_bytes"]}
    return out.withColumns(zero).select(*STAGE_COLUMNS)


def core_use(lines: DataFrame) -> DataFrame:
    """How busy each application kept its cores in each fit- and score- job group.

    A task runs from its launch up to its finish. Launches and finishes are added up per
    moment, and a running total over the moments of a group, in a distributed sort, tells
    how many tasks run. Time without tasks is what lies between the moments where the total
    reaches zero and those where it leaves zero, so no moment has to know the next one.
    """
    from expworks.operators.ranking import running_total

    events, group = parse_events(lines), ["app_id", "job_group"]
    tasks = all_task_ends(events).filter(run_group(F.col("job_group"))).select(*group, "launch_time_ms", "finish_time_ms")
    spans = tasks.groupBy(*group).agg(
        F.min("launch_time_ms").alias("first"), (F.max("finish_time_ms") - F.min("launch_time_ms")).alias("span_ms"),
        F.sum(F.col("finish_time_ms") - F.col("launch_time_ms")).alias("busy_ms"))
    ends = F.array(F.struct(F.col("launch_time_ms").alias("at"), F.lit(1).alias("step")), F.struct(F.col("finish_time_ms").alias("at"), F.lit(-1).alias("step")))
    steps = tasks.filter("finish_time_ms > launch_time_ms").select(*group, F.inline(ends)).groupBy(*group, "at").agg(F.sum("step").alias("step"))
    running = running_total(steps.filter("step != 0"), group, "at", "step", "after").withColumn("before", F.col("after") - F.col("step"))
    since = F.col("at") - F.col("first")
    idle = running.join(spans.select(*group, "first"), group).groupBy(*group).agg(
        F.max("after").alias("peak_tasks"),
        F.sum(F.when(F.col("before") == 0, since).otherwise(0) - F.when(F.col("after") == 0, since).otherwise(0)).alias("between"))
    cores = events.filter(F.col("event") == EXECUTOR_ADDED).groupBy("app_id").agg(F.sum(F.col("e")["Executor Info"]["Total Cores"]).alias("cores"))
    told = spans.join(idle, group, "left").join(cores, "app_id", "left")
    available = F.col("span_ms") * F.col("cores")
    return told.select(*group, F.col("cores").cast("bigint").alias("cores"), "span_ms", "busy_ms",
                       (F.col("span_ms") + F.coalesce("between", F.lit(0))).alias("idle_ms"), F.coalesce("peak_tasks", F.lit(0)).cast("bigint").alias("peak_tasks"),
                       F.when(available > 0, F.col("busy_ms") / available).alias("core_use"))


def metrics_table(lines: DataFrame, level: str) -> DataFrame:
    """Task- or stage-level metrics table; any other level is an error."""
    check_level(level)
    return task_metrics(lines) if level == "task" else stage_metrics(lines)


def check_level(level: str) -> None:
    if level not in ("task", "stage"):
        raise ValueError(f"metrics level must be 'task' or 'stage', got {level!r}")
