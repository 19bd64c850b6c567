"""Event-log metrics on a small log written here, with odd lines."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from expworks.operators.eventlog import stage_metrics, task_metrics


def _task(stage, attempt, tid, run_ms, reason="Success", failed=False, killed=False, executor="1"):
    return {"Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": attempt, "Task Type": "ResultTask",
            "Task End Reason": {"Reason": reason},
            "Task Info": {"Task ID": tid, "Index": 0, "Attempt": 0, "Launch Time": 1000, "Finish Time": 1000 + run_ms,
                          "Executor ID": executor, "Host": "h", "Locality": "PROCESS_LOCAL", "Speculative": False,
                          "Getting Result Time": 0, "Failed": failed, "Killed": killed},
            "Task Metrics": {"Executor Run Time": run_ms, "Executor CPU Time": 5, "Peak Execution Memory": run_ms,
                             "Result Size": 1, "JVM GC Time": 0,
                             "Shuffle Read Metrics": {"Remote Bytes Read": 2, "Local Bytes Read": 3,
                                                      "Total Records Read": 1},
                             "Shuffle Write Metrics": {"Shuffle Bytes Written": 4, "Shuffle Write Time": 9,
                                                       "Shuffle Records Written": 1},
                             "Input Metrics": {"Bytes Read": 7, "Records Read": 1},
                             "Output Metrics": {"Bytes Written": 0, "Records Written": 0}}}


def _log(spark):
    # A made-up event log; its last line is cut off on purpose, as in a log copied while running.
    events = [
        {"Event": "SparkListenerLogStart"},
        {"Event": "SparkListenerJobStart", "Job ID": 0, "Stage IDs": [0], "Properties": {}},
        {"Event": "SparkListenerJobStart", "Job ID": 1, "Stage IDs": [1, 2],
         "Properties": {"spark.jobGroup.id": "fit-r1"}},
        {"Event": "SparkListenerJobStart", "Job ID": 2, "Stage IDs": [2, 3],
         "Properties": {"spark.jobGroup.id": "score-r1"}},
        _task(0, 0, 1, 10),
        _task(1, 0, 2, 20),
        _task(1, 0, 3, 30, reason="ExceptionFailure", failed=True),
        _task(1, 1, 4, 40),
        _task(3, 0, 5, 50),
        {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 1, "Stage Attempt ID": 0,
                                                                "Stage Name": "s1", "Number of Tasks": 2,
                                                                "Submission Time": 1, "Completion Time": 5,
                                                                "Failure Reason": "boom"}},
        {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 1, "Stage Attempt ID": 1,
                                                                "Stage Name": "s1", "Number of Tasks": 1,
                                                                "Submission Time": 6, "Completion Time": 9}},
        {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 3, "Stage Attempt ID": 0,
                                                                "Stage Name": "s3", "Number of Tasks": 1,
                                                                "Submission Time": 6, "Completion Time": 9}},
    ]
    lines = [json.dumps(e) for e in events] + ['{"Event":"SparkListenerTaskEnd","Stage ID":3,"Stage Att']
    return spark.createDataFrame([("app-1", i + 1, l) for i, l in enumerate(lines)], "app_id string, line_no bigint, line string")


def test_task_rows_only_for_run_groups(spark):
    t = {r.task_id: r for r in task_metrics(_log(spark)).collect()}
    assert sorted(t) == [2, 3, 4, 5]
    assert t[5].job_group == "score-r1" and t[2].job_group == "fit-r1"
    assert not t[3].successful and t[2].shuffle_read_bytes == 5 and t[4].duration_ms == 40


def test_stage_rows_sum_their_tasks(spark):
    s = {(r.stage_id, r.stage_attempt): r for r in stage_metrics(_log(spark)).collect()}
    assert sorted(s) == [(1, 0), (1, 1), (3, 0)]
    assert s[(1, 0)].failed and s[(1, 0)].task_ends == 2 and s[(1, 0)].executor_run_time_ms == 50
    assert s[(1, 0)].peak_execution_memory_bytes == 30
    assert s[(1, 1)].task_ends == 1 and s[(3, 0)].duration_ms == 3
    tasks = task_metrics(_log(spark)).agg(F.sum("executor_run_time_ms")).first()[0]
    stages = stage_metrics(_log(spark)).agg(F.sum("executor_run_time_ms")).first()[0]
    assert tasks == stages
