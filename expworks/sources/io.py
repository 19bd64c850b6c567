"""Readers and writers with a free format name, plus one-file CSV export."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from expworks.session import data_files, path_exists


def _options(options: dict[str, Any] | None) -> dict[str, str]:
    """Spark takes option values as text; booleans become 'true' or 'false'."""
    out = {}
    for k, v in (options or {}).items():
        out[k] = str(v).lower() if isinstance(v, bool) else str(v)
    return out


@contextmanager
def installed(fmt: str):
    """Report a format that neither Spark nor an installed connector knows as a ValueError."""
    try:
        yield
    except Exception as err:
        if "DATA_SOURCE_NOT_FOUND" in str(err):
            raise ValueError(f"unknown format {fmt!r}: no installed connector has this name") from err
        raise


def read_source(spark: SparkSession, fmt: str, location: str, options: dict[str, Any] | None = None,
                schema: StructType | str | None = None) -> DataFrame:
    """Load one location in any batch format that Spark or an installed connector knows. A declared schema skips inference."""
    reader = spark.read.format(fmt).options(**_options(options))
    if schema is not None:
        reader = reader.schema(schema)
    with installed(fmt):
        return reader.load(location)


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   infer_schema: bool = True, multiline: bool = False,
                   schema: StructType | str | None = None) -> DataFrame:
    """Delimited text. Records may span lines when multiline is set; quoted fields use
    doubled quotes inside."""
    opts = {"sep": sep, "header": header, "multiLine": multiline, "quote": '"', "escape": '"'}
    if schema is None:
        opts["inferSchema"] = infer_schema
    return read_source(spark, "csv", path, opts, schema)


@dataclass
class SparkReader:
    """Reader slot of an experiment: format, location and options of one table."""

    format: str
    location: str
    options: dict[str, Any] = field(default_factory=dict)
    schema: Any = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_source(spark, self.format, self.location, self.options, self.schema)


@dataclass
class SparkWriter:
    """Writer slot: writes a table to a folder in any format.

    ``coalesce`` caps the number of output files; it is applied as a repartition so
    the work before the write keeps its parallelism and only the final write
    narrows. Without mode 'overwrite', an existing folder is an error, checked by
    check() before a run starts and again by Spark at write time.
    """

    format: str
    location: str
    options: dict[str, Any] = field(default_factory=dict)
    coalesce: int | None = None
    mode: str = "errorifexists"

    def check(self, spark: SparkSession) -> None:
        if self.mode in ("error", "errorifexists") and path_exists(spark, self.location):
            raise FileExistsError(f"output folder already exists: {self.location}")

    def write(self, df: DataFrame) -> None:
        out = df.repartition(int(self.coalesce)) if self.coalesce else df
        with installed(self.format):
            out.write.format(self.format).options(**_options(self.options)).mode(self.mode).save(self.location)


def write_single_csv(df: DataFrame, folder: str, overwrite: bool = False) -> str:
    """Write a table as exactly one headed CSV file inside folder.

    Fields holding the separator, quotes or line breaks are quoted, with inner
    quotes doubled. An existing folder is an error unless overwrite is set, in
    which case it is replaced. The rows are shuffled into one partition for the
    write, so the work before it still runs in parallel.
    """
    writer = SparkWriter("csv", folder, {"header": True, "quote": '"', "escape": '"'}, coalesce=1,
                         mode="overwrite" if overwrite else "errorifexists")
    writer.check(df.sparkSession)
    writer.write(df)
    files = data_files(df.sparkSession, folder)
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {folder}, found {files}")
    return folder


def read_single_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read back a headed CSV folder under a declared schema, records spanning lines."""
    return read_delimited(spark, folder, ",", header=True, multiline=True, schema=schema)
