"""Streaming jobs: a stop and restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from expworks.operators.eventlog import task_metrics
from expworks.streaming import eventlog_stream, url_stream


def _land(df, folder, chunk, ks, order):
    for k in ks:
        df.filter(chunk == k).repartition(1).sortWithinPartitions(*order).write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_task_stream_restart(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "event_log_lines.parquet"))
    chunk = F.floor((F.col("line_no") - 1) / 300)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    n_chunks = lines.agg(F.max(chunk)).first()[0] + 1
    _land(lines, landing, chunk, range(0, 2), ["app_id", "line_no"])
    q = eventlog_stream.start_task_metrics_stream(eventlog_stream.stream_lines(spark, landing), out, out + "/_cp")
    q.awaitTermination()
    first = eventlog_stream.read_task_metrics(spark, out).count()
    _land(lines, landing, chunk, range(2, n_chunks), ["app_id", "line_no"])
    q = eventlog_stream.start_task_metrics_stream(eventlog_stream.stream_lines(spark, landing), out, out + "/_cp")
    q.awaitTermination()
    streamed = eventlog_stream.read_task_metrics(spark, out)
    batch = task_metrics(lines).select(*eventlog_stream.TASK_STREAM_COLUMNS)
    assert first < streamed.count()
    assert _same(streamed, batch)


def test_url_counts_restart(spark, sf001, tmp_path):
    urls = spark.read.parquet(os.path.join(sf001, "url_vectors.parquet"))
    chunk = F.floor(F.col("day") / 30)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(urls, landing, chunk, range(0, 2), ["logged_at"])
    url_stream.stream_url_daily_counts(spark, landing, out)
    _land(urls, landing, chunk, range(2, 5), ["logged_at"])
    after = url_stream.stream_url_daily_counts(spark, landing, out)
    # The same rows landed as one file in another folder give the same counts.
    landing2, out2 = str(tmp_path / "landing2"), str(tmp_path / "out2")
    urls.repartition(1).write.parquet(landing2)
    once = url_stream.stream_url_daily_counts(spark, landing2, out2)
    assert _same(after, once)
    total = after.agg(F.sum("rows") + F.sum("late_dropped")).first()[0]
    assert total == urls.count()


def test_app_summary_restart(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "event_log_lines.parquet"))
    chunk = F.floor((F.col("line_no") - 1) / 250)
    n_chunks = lines.agg(F.max(chunk)).first()[0] + 1
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(lines, landing, chunk, range(0, 1), ["app_id", "line_no"])
    eventlog_stream.stream_app_run_summary(spark, landing, out)
    _land(lines, landing, chunk, range(1, n_chunks), ["app_id", "line_no"])
    resumed = eventlog_stream.stream_app_run_summary(spark, landing, out)
    landing2, out2 = str(tmp_path / "landing2"), str(tmp_path / "out2")
    lines.repartition(1).sortWithinPartitions("app_id", "line_no").write.parquet(landing2)
    once = eventlog_stream.stream_app_run_summary(spark, landing2, out2)
    assert _same(resumed, once)
