"""Saved chains and monthly retraining. Small rows are made up for the tests."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from expworks.operators.eventlog import core_use
from expworks.operators.learners import CompactedFeatures, FeatureCompactorStage
from expworks.session import fresh_dir
from expworks.sources.tables import load


def test_compacted_features_survive_saving(spark):
    train = spark.createDataFrame([([1, 70000], [1.0, 2.0]), ([5], [3.0])], "feat_idx array<int>, feat_val array<double>")
    new = spark.createDataFrame([([1, 2, 5, 3000000], [1.0, 9.0, 2.0, 9.0]), ([2], [1.0])], train.schema)
    fitted = FeatureCompactorStage(outputCol="small").fit(train)
    path = fresh_dir(spark, "compacted")
    fitted.write().save(path)
    loaded = CompactedFeatures.load(path)
    assert loaded.uid == fitted.uid
    assert [r.small.toArray().tolist() for r in loaded.transform(new).collect()] == [[1.0, 2.0, 0.0], [0.0, 0.0, 0.0]]
    stage = fresh_dir(spark, "compactor")
    FeatureCompactorStage(outputCol="small").write().save(stage)
    assert FeatureCompactorStage.load(stage).fit(train).transform(new).collect() == fitted.transform(new).collect()


@pytest.mark.parametrize("tasks", [
    [(0, 10), (10, 20), (30, 40)],  # touching, then a gap
    [(5, 50), (5, 50), (7, 9), (49, 60), (80, 80), (90, 95)],
    [(3, 3)],
    [(i * 7 % 101, i * 7 % 101 + i % 13) for i in range(300)],
])
def test_core_use_equals_a_count_per_millisecond(spark, tasks):
    def line(i, **event):
        return ("app", i, json.dumps(event))

    lines = [line(1, Event="SparkListenerJobStart", **{"Job ID": 0, "Stage IDs": [0], "Properties": {"spark.jobGroup.id": "fit-a"}}),
             line(2, Event="SparkListenerExecutorAdded", **{"Executor Info": {"Host": "h", "Total Cores": 2}}),
             line(3, Event="SparkListenerExecutorAdded", **{"Executor Info": {"Host": "h", "Total Cores": 1}})]
    lines += [line(4 + i, Event="SparkListenerTaskEnd", **{"Stage ID": 0, "Stage Attempt ID": 0, "Task Info": {
        "Task ID": i, "Launch Time": 10**12 + a, "Finish Time": 10**12 + b}}) for i, (a, b) in enumerate(tasks)]
    got = core_use(spark.createDataFrame(lines, "app_id string, line_no long, line string").repartition(5, F.rand(1))).first()
    first, last = min(a for a, _ in tasks), max(b for _, b in tasks)
    running = [sum(a <= t < b for a, b in tasks) for t in range(first, last)]
    busy = sum(b - a for a, b in tasks)
    assert tuple(got)[:7] == ("app", "fit-a", 3, last - first, busy, running.count(0), max(running, default=0))
    assert got.core_use == (pytest.approx(busy / (3 * (last - first))) if last > first else None)
