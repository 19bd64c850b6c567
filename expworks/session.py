"""Session-level helpers: the shared work folder, file-system checks, storage levels."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, stream checkpoints and lineage cuts.

    This is the folder the session names in ``spark.checkpoint.dir`` (or the
    checkpoint folder set on its SparkContext). Only a local session without either
    gets a fresh temporary folder; a cluster session without one is an error,
    because executors on other hosts could not see a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="expworks-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used (not created yet)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists, on any Hadoop-compatible file system."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on any Hadoop-compatible file system."""
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files in a written folder (hidden and marker files left out)."""
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


STORAGE_LEVELS = {
    "NONE": StorageLevel(False, False, False, False, 1),
    "DISK_ONLY": StorageLevel(True, False, False, False, 1),
    "DISK_ONLY_2": StorageLevel(True, False, False, False, 2),
    "DISK_ONLY_3": StorageLevel(True, False, False, False, 3),
    "MEMORY_ONLY": StorageLevel(False, True, False, True, 1),
    "MEMORY_ONLY_2": StorageLevel(False, True, False, True, 2),
    "MEMORY_ONLY_SER": StorageLevel(False, True, False, False, 1),
    "MEMORY_ONLY_SER_2": StorageLevel(False, True, False, False, 2),
    "MEMORY_AND_DISK": StorageLevel(True, True, False, True, 1),
    "MEMORY_AND_DISK_2": StorageLevel(True, True, False, True, 2),
    "MEMORY_AND_DISK_SER": StorageLevel(True, True, False, False, 1),
    "MEMORY_AND_DISK_SER_2": StorageLevel(True, True, False, False, 2),
    "OFF_HEAP": StorageLevel(True, True, True, False, 1),
}


def storage_level(name: str) -> StorageLevel:
    """Map a storage level name to a StorageLevel; unknown names are an error."""
    try:
        return STORAGE_LEVELS[name]
    except KeyError:
        raise ValueError(f"unknown storage level {name!r}") from None
