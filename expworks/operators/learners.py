"""Building blocks shared by the learner jobs: keyed train/test parts, feature
vectors of the input tables, and extraction of class-1 scores."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expworks.functions.keyed import key_unit
from expworks.functions.vectors import sparse_vector
from expworks.sources.tables import URL_FEATURE_SPACE


def keyed_train_test(df: DataFrame, key: str, seed: int = 42, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Train rows have u(key) < train_share, test rows the rest."""
    u = key_unit(F.col(key), seed)
    return df.filter(u < train_share), df.filter(u >= train_share)


def class1(vec_col: str) -> Column:
    """Element 1 of a two-element vector (class-1 probability or margin)."""
    return vector_to_array(F.col(vec_col))[1]


class SparseVectorizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Stage that turns parallel 1-based index and value arrays into a sparse vector
    of a fixed size; vectors are never expanded to dense columns."""

    indicesCol = Param(Params._dummy(), "indicesCol", "1-based feature indices", TypeConverters.toString)
    valuesCol = Param(Params._dummy(), "valuesCol", "feature values", TypeConverters.toString)
    size = Param(Params._dummy(), "size", "vector size", TypeConverters.toInt)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, indicesCol: str = "feat_idx", valuesCol: str = "feat_val",
                 size: int = URL_FEATURE_SPACE, outputCol: str = "features"):
        super().__init__()
        self._setDefault(indicesCol="feat_idx", valuesCol="feat_val", size=URL_FEATURE_SPACE, outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault
        return dataset.withColumn(g(self.outputCol), sparse_vector(g(self.size), F.col(g(self.indicesCol)),
                                                                   F.col(g(self.valuesCol))))


def url_examples(urls: DataFrame) -> DataFrame:
    """URL rows with a sparse feature vector and the label mapped from +1/-1 to 1.0/0.0."""
    vec = SparseVectorizer(size=URL_FEATURE_SPACE).transform(urls)
    return vec.withColumn("label", F.when(F.col("label") > 0, 1.0).otherwise(0.0))


def one_split_tree(df: DataFrame, feature: str, label: str, max_bins: int = 32, seed: int = 1) -> DataFrame:
    """Fit a depth-1 Gini tree on one numeric feature and describe its split.

    The threshold is recovered from the leaves the fitted tree assigns: the midpoint
    between the largest feature value sent left and the smallest sent right, which is
    the candidate threshold the tree chose. Returns one row: threshold, left and right
    predictions (majority label, ties to 0), rows per side and the Gini gain.
    """
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=[feature], outputCol="f").transform(
        df.select(F.col(feature).cast("double").alias(feature), F.col(label).cast("double").alias("label")))
    tree = DecisionTreeClassifier(featuresCol="f", labelCol="label", maxDepth=1, maxBins=max_bins,
                                  impurity="gini", seed=seed, leafCol="leaf")
    leaves = tree.fit(data).transform(data).groupBy("leaf").agg(
        F.min(feature).alias("lo"), F.max(feature).alias("hi"),
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"),
    )
    sides = leaves.agg(
        F.min_by(F.struct("lo", "hi", "n", "pos"), F.col("lo")).alias("l"),
        F.max_by(F.struct("lo", "hi", "n", "pos"), F.col("lo")).alias("r"),
    )

    def gini(n: Column, pos: Column) -> Column:
        p = pos / n
        return 1.0 - p * p - (1.0 - p) * (1.0 - p)

    ln, lp, rn, rp = F.col("l.n"), F.col("l.pos"), F.col("r.n"), F.col("r.pos")
    total = ln + rn
    return sides.select(
        ((F.col("l.hi") + F.col("r.lo")) / 2.0).alias("threshold"),
        F.when(lp > ln - lp, 1.0).otherwise(0.0).alias("left_prediction"),
        F.when(rp > rn - rp, 1.0).otherwise(0.0).alias("right_prediction"),
        ln.cast("bigint").alias("left_rows"),
        rn.cast("bigint").alias("right_rows"),
        (gini(total, lp + rp) - (ln / total) * gini(ln, lp) - (rn / total) * gini(rn, rp)).alias("gain"),
    )


class FeatureCompactor:
    """Re-index a huge sparse feature space to the features seen when fitting.

    Linear learners give zero weight to a feature that is zero in every training
    row (its gradient is zero and L2 regularisation keeps it there), so fitting on
    the features seen in training yields the same predictions while every
    per-feature statistic the learner aggregates shrinks from the full space to
    the used features. Features unseen in fitting are dropped at transform time.
    The fitted state is the sorted array of used indices, bounded by the feature
    space size, broadcast once to the executors.
    """

    def __init__(self, indices_col: str = "feat_idx", values_col: str = "feat_val", output_col: str = "compact",
                 max_features: int = URL_FEATURE_SPACE, min_rows: int = 1):
        self.indices_col, self.values_col, self.output_col = indices_col, values_col, output_col
        self.max_features, self.min_rows = max_features, min_rows

    def fit(self, df: DataFrame) -> "FeatureCompactorModel":
        """Learn the features present in at least min_rows rows of df (indices are
        distinct within a row, so a feature's row count is its number of entries)."""
        import numpy as np

        entries = df.select(F.explode(self.indices_col).alias("i"))
        if self.min_rows <= 1:
            used = entries.distinct()
        else:
            used = entries.groupBy("i").count().filter(F.col("count") >= self.min_rows).select("i")
        inside = F.col("i").between(1, self.max_features)
        outside = F.raise_error(F.concat(F.lit("feature index outside the feature space: "), F.col("i").cast("string")))
        checked = used.select(F.when(inside, F.col("i")).otherwise(outside.cast("int")).alias("i"))
        arr = np.sort(checked.toPandas()["i"].to_numpy(np.int64))
        return FeatureCompactorModel(df.sparkSession, arr, self)


class FeatureCompactorModel:
    def __init__(self, spark, used, params: FeatureCompactor):
        self.size = int(len(used))
        self.used, self.params = used, params
        self._bc = spark.sparkContext.broadcast(used)

    def transform(self, df: DataFrame) -> DataFrame:
        import numpy as np
        from pyspark.ml.linalg import Vectors, VectorUDT

        bc, size = self._bc, self.size

        def compact(idx, val):
            if idx is None or val is None:
                return None
            used = bc.value
            i = np.asarray(idx, dtype=np.int64)
            v = np.asarray(val, dtype=np.float64)
            pos = np.searchsorted(used, i)
            ok = (pos < len(used)) & (used[np.minimum(pos, len(used) - 1)] == i) if len(used) else np.zeros(len(i), bool)
            return Vectors.sparse(size, pos[ok].tolist(), v[ok].tolist())

        # Without Arrow a worker holds a hundred rows' entries as Python objects at a time, not 10,000 rows'.
        udf = F.udf(compact, VectorUDT(), useArrow=False)
        p = self.params
        return df.withColumn(p.output_col, udf(F.col(p.indices_col), F.col(p.values_col)))


class _CompactorParams(Params):
    indicesCol = Param(Params._dummy(), "indicesCol", "1-based feature indices", TypeConverters.toString)
    valuesCol = Param(Params._dummy(), "valuesCol", "feature values", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", TypeConverters.toString)

    def _compactor(self) -> FeatureCompactor:
        return FeatureCompactor(*(self.getOrDefault(p) for p in (self.indicesCol, self.valuesCol, self.outputCol)))


class FeatureCompactorStage(Estimator, _CompactorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage form of FeatureCompactor, for preprocessor lists."""

    @keyword_only
    def __init__(self, *, indicesCol: str = "feat_idx", valuesCol: str = "feat_val", outputCol: str = "compact"):
        super().__init__()
        self._setDefault(indicesCol="feat_idx", valuesCol="feat_val", outputCol="compact")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CompactedFeatures":
        return self._copyValues(CompactedFeatures(self._compactor().fit(dataset)))


class CompactedFeatures(Model, _CompactorParams, MLReadable, MLWritable):
    """A fitted FeatureCompactorStage. Saved, it is its parameters and a table of the features in use."""

    def __init__(self, fitted: FeatureCompactorModel | None = None):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset)

    def write(self) -> MLWriter:
        return _CompactedWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CompactedReader()


class _CompactedWriter(MLWriter):
    def __init__(self, model: CompactedFeatures):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        import pandas as pd

        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        used = pd.DataFrame({"feature": self.model.fitted.used})
        self.sparkSession.createDataFrame(used, "feature bigint").write.parquet(f"{path}/features")


class _CompactedReader(MLReader):
    def load(self, path: str) -> CompactedFeatures:
        import numpy as np

        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = CompactedFeatures()
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        used = self.sparkSession.read.parquet(f"{path}/features").toPandas()["feature"].to_numpy(np.int64)
        model.fitted = FeatureCompactorModel(self.sparkSession, np.sort(used), model._compactor())
        return model
