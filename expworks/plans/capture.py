"""Run-scoped event logs: record the Spark events of one experiment run.

A session's own event log is fixed when the session starts and may be off, so a
run attaches Spark's event-log writer for its own span, writing uncompressed JSON
lines to a folder of the run. The metrics tables are then ordinary DataFrame jobs
over that folder (see expworks.operators.eventlog).
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.session import make_dirs


class RunEventLog:
    """Attach, and later detach, an event-log listener writing to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, app_id: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.app_id = app_id
        self._listener = None

    @staticmethod
    def available(spark: SparkSession) -> bool:
        """Event capture needs the classic (JVM-backed) session."""
        try:
            return spark.sparkContext._jvm is not None
        except Exception:
            return False

    def start(self) -> "RunEventLog":
        sc = self.spark.sparkContext
        jvm = sc._jvm
        conf = sc._jsc.sc().conf().clone()
        conf.set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        conf.set("spark.eventLog.overwrite", "false")
        make_dirs(self.spark, self.folder)
        uri = jvm.org.apache.hadoop.fs.Path(self.folder).toUri()
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            self.app_id, jvm.scala.Option.apply(None), uri, conf, sc._jsc.hadoopConfiguration()
        )
        self._listener.start()
        sc._jsc.sc().addSparkListener(self._listener)
        return self

    def lines(self) -> DataFrame:
        """The run's log as (app_id, line_no, line); line_no orders lines within the file."""
        raw = self.spark.read.text(f"{self.folder}/{self.app_id}*")
        return raw.select(
            F.lit(self.app_id).alias("app_id"),
            (F.monotonically_increasing_id() + 1).alias("line_no"),
            F.col("value").alias("line"),
        )

    def _tail(self, size: int = 1 << 18) -> str:
        """The last `size` bytes of the run's log file, read through the Hadoop file system."""
        sc = self.spark.sparkContext
        jvm = sc._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
        files = [st for st in fs.listStatus(folder) if st.getPath().getName().startswith(self.app_id)]
        if not files:
            return ""
        status = files[0]
        stream = fs.open(status.getPath())
        try:
            stream.seek(max(0, status.getLen() - size))
            data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8", "replace")

    def _ends_in_full_log(self, want: set[int]) -> int:
        return (
            self.spark.read.text(f"{self.folder}/{self.app_id}*")
            .filter(F.col("value").contains('"SparkListenerJobEnd"'))
            .select(F.get_json_object("value", "$['Job ID']").cast("int").alias("j"))
            .filter(F.col("j").isin(list(want)))
            .distinct()
            .count()
        )

    def wait_for_jobs(self, job_ids: list[int], timeout_s: float = 60.0) -> None:
        """Wait, up to a time limit, until the end events of these jobs are in the log.

        Events are written in the order the listener receives them, so the end event
        of the last job is looked for in the tail of the file, a read of constant size
        however long the log; after a few tries the whole log is scanned instead.
        """
        if not job_ids:
            return
        want = {int(j) for j in job_ids}
        marker = f'"Event":"SparkListenerJobEnd","Job ID":{max(want)},'
        deadline = time.monotonic() + timeout_s
        tries = 0
        while True:
            tries += 1
            if tries <= 40:
                if marker in self._tail():
                    return
            elif self._ends_in_full_log(want) >= len(want):
                return
            if time.monotonic() > deadline:
                raise TimeoutError(f"event log missing end events of jobs {sorted(want)}")
            time.sleep(0.05)

    def stop(self) -> None:
        if self._listener is not None:
            sc = self.spark.sparkContext
            sc._jsc.sc().removeSparkListener(self._listener)
            self._listener.stop()
            self._listener = None


@contextmanager
def job_group(spark: SparkSession, group: str):
    """Run the block's jobs under a job group, then restore the caller's group."""
    sc = spark.sparkContext
    before = sc.getLocalProperty("spark.jobGroup.id")
    before_desc = sc.getLocalProperty("spark.job.description")
    sc.setJobGroup(group, group)
    try:
        yield group
    finally:
        sc.setLocalProperty("spark.jobGroup.id", before)
        sc.setLocalProperty("spark.job.description", before_desc)


def jobs_of_group(spark: SparkSession, group: str) -> list[int]:
    return list(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def new_run_id() -> str:
    return "run-" + uuid.uuid4().hex[:12]
