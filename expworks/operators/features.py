"""Feature preparation stages: checked renames, numbered assembly, category indexes."""

from __future__ import annotations

import re

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ColumnRenamer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Rename one column in place, keeping its position, nullability and metadata.

    Names match case-sensitively. A missing source column, or a target name that
    already exists, fails when the stage is applied, before any row is read.
    """

    existingName = Param(Params._dummy(), "existingName", "column to rename",
                         typeConverter=TypeConverters.toString)
    newName = Param(Params._dummy(), "newName", "new name of the column",
                    typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, existingName: str | None = None, newName: str | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @keyword_only
    def setParams(self, *, existingName: str | None = None, newName: str | None = None):
        return self._set(**self._input_kwargs)

    def setExistingName(self, value: str):
        return self._set(existingName=value)

    def setNewName(self, value: str):
        return self._set(newName=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return rename_column(dataset, self.getOrDefault(self.existingName),
                             self.getOrDefault(self.newName))


def rename_column(df: DataFrame, existing: str, new: str) -> DataFrame:
    """Checked in-place rename; see ColumnRenamer."""
    cols = df.columns
    if existing not in cols:
        raise ValueError(f"cannot rename {existing!r}: no such column in {cols[:8]}...")
    if new in cols:
        raise ValueError(f"cannot rename {existing!r} to {new!r}: that column already exists")
    fields = {f.name: f for f in df.schema.fields}
    out = [
        F.col(f"`{c}`").alias(new, metadata=fields[c].metadata) if c == existing else F.col(f"`{c}`")
        for c in cols
    ]
    return df.select(*out)


def numbered_columns(columns: list[str], prefix: str) -> list[str]:
    """Columns named prefix + number, in numeric order (x2 before x10)."""
    pat = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    found = [(int(m.group(1)), c) for c in columns if (m := pat.match(c))]
    return [c for _, c in sorted(found)]


class NumberedAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Assemble prefix1..prefixN into one vector in numeric order and rename the label.

    The stage for wide numeric tables whose feature columns are numbered, such as
    x1..x178 with class column y.
    """

    prefix = Param(Params._dummy(), "prefix", "prefix of the numbered feature columns",
                   typeConverter=TypeConverters.toString)
    count = Param(Params._dummy(), "count", "number of feature columns (0 = all present)",
                  typeConverter=TypeConverters.toInt)
    labelSource = Param(Params._dummy(), "labelSource", "column renamed to labelCol",
                        typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "name of the label column",
                     typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "name of the feature vector column",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, prefix: str = "x", count: int = 0, labelSource: str = "y",
                 labelCol: str = "label", outputCol: str = "features"):
        super().__init__()
        self._setDefault(prefix="x", count=0, labelSource="y", labelCol="label", outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prefix = self.getOrDefault(self.prefix)
        cols = numbered_columns(dataset.columns, prefix)
        count = self.getOrDefault(self.count)
        if count:
            wanted = [f"{prefix}{i}" for i in range(1, count + 1)]
            missing = [c for c in wanted if c not in dataset.columns]
            if missing:
                raise ValueError(f"missing feature columns {missing[:5]}")
            cols = wanted
        assembled = VectorAssembler(inputCols=cols, outputCol=self.getOrDefault(self.outputCol)).transform(dataset)
        return rename_column(assembled, self.getOrDefault(self.labelSource), self.getOrDefault(self.labelCol))


def category_index_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """Category -> index maps of several columns as one table.

    For each column: distinct non-null values ordered by row count descending,
    ties by value in binary order, indexed from 0; null (and any unseen value)
    gets n, the number of distinct non-null values. This is the order of
    StringIndexer(stringOrderType='frequencyDesc', handleInvalid='keep').
    Values are compared as text. Counting is a partial (map-side) aggregation and
    positions come from a distributed sort (see expworks.operators.ranking), so no
    task holds a whole column's values.
    """
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                for c in columns
            ])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    from expworks.operators.ranking import position_in_group

    seen = counts.filter(F.col("value").isNotNull())
    indexed = position_in_group(seen, "column_name", [F.col("n_rows").desc(), F.col("value").asc()], "idx")
    sizes = seen.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("n"))
    nulls = (
        counts.filter(F.col("value").isNull()).select("column_name", "n_rows")
    )
    null_rows = (
        sizes.join(nulls, "column_name", "left")
        .select("column_name", F.lit(None).cast("string").alias("value"),
                F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), F.col("n").alias("idx"))
    )
    return indexed.select("column_name", "value", "n_rows", "idx").unionByName(null_rows)


def hot_position(vec: Column) -> Column:
    """Position of the 1.0 in a sparse one-hot vector, null when the vector is all zero."""
    return F.get(F.unwrap_udt(vec)["indices"], F.lit(0))


class CategoryCountCheck(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pass rows on unless a column has too many distinct values for a tree's maxBins.

    Values are counted on the cluster, before an indexer would bring every one of them to
    the driver. An indexer that keeps null and unseen values needs one more bin.
    """

    inputCols = Param(Params._dummy(), "inputCols", "columns to be indexed", typeConverter=TypeConverters.toListString)
    maxBins = Param(Params._dummy(), "maxBins", "bins of the tree", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, maxBins: int = 32):
        super().__init__()
        self._setDefault(maxBins=32)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns, bins = self.getOrDefault(self.inputCols), self.getOrDefault(self.maxBins)
        hashes = [F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))) for c in columns]
        for name, n in zip(columns, dataset.agg(*[F.count_distinct(h) for h in hashes]).first()):
            if n + 1 > bins:
                raise ValueError(f"maxBins ({bins}) is smaller than the number of values of the categorical feature {name} ({n + 1})")
        return dataset


class ReviewTextCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Stage form of the review text cleaning (see expworks.functions.text.clean_text)."""

    inputCol = Param(Params._dummy(), "inputCol", "raw text column", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "cleaned text column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "review", outputCol: str = "review_clean"):
        super().__init__()
        self._setDefault(inputCol="review", outputCol="review_clean")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from expworks.functions.text import clean_text

        return dataset.withColumn(self.getOrDefault(self.outputCol), clean_text(F.col(self.getOrDefault(self.inputCol))))


def fuse_string_indexers(stages: list) -> list:
    """Replace runs of consecutive single-column StringIndexers that share their
    settings, and do not read each other's outputs, by one multi-column indexer.

    Each indexer's fit is a pass over the data; the fused indexer learns the same
    maps (frequency order, ties by value) in one pass. Other stages are kept as they are.
    """
    out: list = []
    group: list[StringIndexer] = []

    def settings(s: StringIndexer) -> tuple:
        return (s.getOrDefault(s.handleInvalid), s.getOrDefault(s.stringOrderType))

    def single(s) -> bool:
        return (type(s) is StringIndexer and s.isSet(s.inputCol) and s.isSet(s.outputCol)
                and not s.isSet(s.inputCols))

    def flush() -> None:
        if len(group) == 1:
            out.append(group[0])
        elif group:
            invalid, order = settings(group[0])
            out.append(StringIndexer(inputCols=[g.getInputCol() for g in group],
                                     outputCols=[g.getOutputCol() for g in group],
                                     handleInvalid=invalid, stringOrderType=order))
        group.clear()

    for stage in stages:
        if single(stage) and group and (settings(stage) != settings(group[0])
                                        or stage.getInputCol() in {g.getOutputCol() for g in group}):
            flush()
        if single(stage):
            group.append(stage)
        else:
            flush()
            out.append(stage)
    flush()
    return out
