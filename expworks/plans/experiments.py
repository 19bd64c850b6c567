"""The shipped experiments and their variants, as runnable jobs over a data folder.

Each job builds an Experiment (see expworks.plans.workflow), runs it, writes its
report (and metrics when asked) as one headed CSV file per folder under the
session's work folder, and returns the report table.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.operators.features import NumberedAssembler
from expworks.operators.split import KeyedSplitter
from expworks.plans.workflow import Experiment, RunResult, run_experiment
from expworks.session import fresh_dir
from expworks.sources.io import SparkWriter
from expworks.sources.tables import load

SEED = 42


def csv_writer(location: str, overwrite: bool = False) -> SparkWriter:
    """One headed CSV file in its own folder, as the shipped runs write their outputs."""
    return SparkWriter("csv", location, {"header": True}, coalesce=1,
                       mode="overwrite" if overwrite else "errorifexists")


def multiclass_evaluators() -> dict:
    return {
        "f1": MulticlassClassificationEvaluator(metricName="f1"),
        "accuracy": MulticlassClassificationEvaluator(metricName="accuracy"),
    }


def seizure_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None, *,
                       max_depth: int = 10, metrics_level: str | None = "task",
                       storage: str = "MEMORY_ONLY", lazily: bool = False,
                       overwrite: bool = False) -> RunResult:
    """The wide-numeric experiment: x1..x178 in numeric order, y renamed label, keyed
    80/20 split on segment_id, a depth-limited Gini tree with 32 bins."""
    out_dir = out_dir or fresh_dir(spark, "seizure_experiment")
    exp = Experiment(
        reader=lambda s: load(s, data_dir, "eeg_segments"),
        transformers=[NumberedAssembler(prefix="x", count=178, labelSource="y", labelCol="label")],
        splitter=KeyedSplitter("segment_id", [0.8, 0.2], SEED),
        estimators=[DecisionTreeClassifier(maxDepth=max_depth, maxBins=32, impurity="gini", seed=SEED)],
        evaluators=multiclass_evaluators(),
        storage=storage,
        lazily=lazily,
        report_writer=csv_writer(f"{out_dir}/report", overwrite),
        metrics_level=metrics_level,
        metrics_writer=csv_writer(f"{out_dir}/metrics", overwrite) if metrics_level else None,
    )
    return run_experiment(spark, exp)


def seizure_tree_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run report of the shipped wide-numeric tree experiment."""
    return seizure_experiment(spark, data_dir).report


def seizure_spectrum_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seizure tree on frequency coefficients instead of samples: every scored recording
    with its spectrum. Report and task metrics are written as for the other experiments."""
    from pyspark.ml.feature import DCT
    from pyspark.ml.functions import vector_to_array

    out_dir = fresh_dir(spark, "seizure_spectrum_experiment")
    exp = Experiment(
        reader=lambda s: load(s, data_dir, "eeg_segments"),
        transformers=[NumberedAssembler(prefix="x", count=178, labelSource="y", labelCol="label", outputCol="samples"),
                      DCT(inputCol="samples", outputCol="features")],
        splitter=KeyedSplitter("segment_id", [0.8, 0.2], SEED),
        estimators=[DecisionTreeClassifier(maxDepth=10, maxBins=32, impurity="gini", seed=SEED)],
        evaluators=multiclass_evaluators(),
        report_writer=csv_writer(f"{out_dir}/report"),
        metrics_level="task", metrics_writer=csv_writer(f"{out_dir}/metrics"),
    )
    return run_experiment(spark, exp).results.select(
        "segment_id", F.col("label").cast("int").alias("label"), vector_to_array("features").alias("spectrum"), "prediction")


# ---------------------------------------------------------------------------
# Review experiments

def drug_review_experiment_as_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped review experiment: five indexed text columns plus useful_count into a
    depth-10 tree with 32 bins. The indexed columns are categorical with more values
    than bins, so the run fails before they are indexed; the job then returns no rows and
    has written nothing. With few enough values it runs and returns its report."""
    from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler

    from expworks.operators.features import CategoryCountCheck, ColumnRenamer
    from expworks.operators.evaluate import REPORT_SCHEMA

    text_cols = ["review_id_text", "drug_name", "condition", "review", "review_date"]
    out_dir = fresh_dir(spark, "drug_review_experiment_as_shipped")
    exp = Experiment(
        reader=lambda s: load(s, data_dir, "drug_reviews"),
        transformers=[
            SQLTransformer(statement="SELECT *, CAST(review_id AS STRING) AS review_id_text FROM __THIS__"),
            CategoryCountCheck(inputCols=text_cols, maxBins=32),
            StringIndexer(inputCols=text_cols, outputCols=[c + "_indexed" for c in text_cols], handleInvalid="keep"),
            VectorAssembler(inputCols=[c + "_indexed" for c in text_cols] + ["useful_count"], outputCol="features"),
            ColumnRenamer(existingName="rating", newName="label"),
        ],
        splitter=KeyedSplitter("review_id", [0.8, 0.2], SEED),
        estimators=[DecisionTreeClassifier(maxDepth=10, maxBins=32, seed=SEED)],
        evaluators=multiclass_evaluators(),
        report_writer=csv_writer(f"{out_dir}/report"),
        metrics_level="task",
        metrics_writer=csv_writer(f"{out_dir}/metrics"),
    )
    try:
        return run_experiment(spark, exp).report
    except ValueError as err:
        if "maxBins" not in str(err):
            raise
        return spark.createDataFrame([], REPORT_SCHEMA)


def drug_review_rating_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating predicted from indexed drug and condition plus useful_count by a depth-10
    tree with enough bins for every category; the run report.

    Leaves hold at least 2% of the training rows: drug and condition carry little
    signal about the rating, and smaller leaves fit noise, scoring below the
    most-common-rating baseline on held-out rows."""
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    from expworks.operators.features import ColumnRenamer

    reviews = load(spark, data_dir, "drug_reviews")
    widest = int(reviews.agg(F.greatest(F.countDistinct("drug_name"), F.countDistinct("condition"))).first()[0])
    out_dir = fresh_dir(spark, "drug_review_rating_tree")
    exp = Experiment(
        reader=reviews,
        transformers=[
            StringIndexer(inputCols=["drug_name", "condition"], outputCols=["drug_idx", "condition_idx"],
                          handleInvalid="keep"),
            VectorAssembler(inputCols=["drug_idx", "condition_idx", "useful_count"], outputCol="features"),
            ColumnRenamer(existingName="rating", newName="label"),
        ],
        splitter=KeyedSplitter("review_id", [0.8, 0.2], SEED),
        estimators=[DecisionTreeClassifier(maxDepth=10, maxBins=max(32, widest + 2), seed=SEED,
                                           minWeightFractionPerNode=0.02)],
        evaluators=multiclass_evaluators(),
        report_writer=csv_writer(f"{out_dir}/report"),
        metrics_level="task",
        metrics_writer=csv_writer(f"{out_dir}/metrics"),
    )
    return run_experiment(spark, exp).report


def review_text_rating_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourable-review experiment: cleaned, tokenised term counts (fitted on all rows),
    inverse document frequency fitted on train, logistic regression; the run report."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StopWordsRemover

    from expworks.functions.text import TOKEN_PATTERN
    from expworks.operators.features import ReviewTextCleaner

    reviews = load(spark, data_dir, "drug_reviews").select("review_id", "review", "rating").distinct().withColumn(
        "label", F.when(F.col("rating") >= 7, 1.0).otherwise(0.0))
    out_dir = fresh_dir(spark, "review_text_rating_experiment")
    exp = Experiment(
        reader=reviews,
        transformers=[
            ReviewTextCleaner(inputCol="review", outputCol="review_clean"),
            RegexTokenizer(inputCol="review_clean", outputCol="raw_tokens", pattern=TOKEN_PATTERN, gaps=False,
                           toLowercase=True),
            StopWordsRemover(inputCol="raw_tokens", outputCol="tokens"),
            CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=5000, minDF=2.0),
        ],
        splitter=KeyedSplitter("review_id", [0.8, 0.2], SEED),
        preprocessors=[IDF(inputCol="tf", outputCol="features")],
        estimators=[LogisticRegression(maxIter=50, regParam=0.01)],
        evaluators={
            "auc": BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0),
            "accuracy": MulticlassClassificationEvaluator(metricName="accuracy"),
        },
        report_writer=csv_writer(f"{out_dir}/report"),
    )
    return run_experiment(spark, exp).report


# ---------------------------------------------------------------------------
# Collision-table experiments

def collider_experiment(spark: SparkSession, data_dir: str, estimator=None, *, storage: str = "MEMORY_ONLY",
                        lazily: bool = False, splitter=None, metrics_level: str | None = "stage",
                        task_metrics_too: bool = False, out_dir: str | None = None) -> RunResult:
    """28 features scaled with train statistics, keyed 80/20 split on event_id, a
    linear SVM by default; evaluators auc (from the raw margin) and accuracy."""
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from expworks.sources.tables import COLLIDER_FEATURES

    out_dir = out_dir or fresh_dir(spark, "collider_experiment")
    estimator = estimator if estimator is not None else LinearSVC(maxIter=20, regParam=0.01)
    # A tree's raw prediction counts training rows, so leaves of different size can't be ranked by it.
    ranked_by = "probability" if estimator.hasParam("probabilityCol") else "rawPrediction"
    exp = Experiment(
        reader=lambda s: load(s, data_dir, "collider_events"),
        transformers=[VectorAssembler(inputCols=COLLIDER_FEATURES, outputCol="raw_features")],
        splitter=splitter or KeyedSplitter("event_id", [0.8, 0.2], SEED),
        preprocessors=[StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)],
        estimators=[estimator],
        evaluators={
            "auc": BinaryClassificationEvaluator(rawPredictionCol=ranked_by, metricName="areaUnderROC", numBins=0),
            "accuracy": MulticlassClassificationEvaluator(metricName="accuracy"),
        },
        storage=storage,
        lazily=lazily,
        report_writer=csv_writer(f"{out_dir}/report"),
        metrics_level=metrics_level,
        metrics_writer=csv_writer(f"{out_dir}/metrics") if metrics_level else None,
        extra_metrics={"task": csv_writer(f"{out_dir}/task_metrics")} if task_metrics_too else {},
    )
    return run_experiment(spark, exp)


def collider_svm_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run report of the linear SVM on the dense collision table (stage metrics written)."""
    return collider_experiment(spark, data_dir).report


class TrainSubsetSplitter:
    """Keyed 80/20 split whose train part is cut to rows with a second hash v < fraction,
    so each smaller training set is contained in the larger ones."""

    def __init__(self, key: str, fraction: float, seed: int = SEED, subset_seed: int = 7):
        self.key, self.fraction, self.seed, self.subset_seed = key, fraction, seed, subset_seed

    def split(self, df: DataFrame) -> list[DataFrame]:
        from expworks.functions.keyed import key_unit

        train, test = KeyedSplitter(self.key, [0.8, 0.2], self.seed).split(df)
        return [train.filter(key_unit(F.col(self.key), self.subset_seed) < self.fraction), test]


def train_size_scaling_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit time and held-out AUC of the collision SVM on growing nested training sets;
    the stage and task metrics of every run are written next to its report."""
    rows = []
    for fraction in (0.125, 0.25, 0.5, 1.0):
        r = collider_experiment(spark, data_dir, splitter=TrainSubsetSplitter("event_id", fraction),
                                metrics_level="stage", task_metrics_too=True).values
        rows.append((fraction, int(r["trainCount"]), int(r["testCount"]), r["fitTime"], r["auc"]))
    return spark.createDataFrame(rows, "fraction double, train_count bigint, test_count bigint, fit_ms double, auc double")


def storage_level_comparison(spark: SparkSession, data_dir: str,
                             levels: tuple[str, ...] = ("MEMORY_ONLY", "MEMORY_AND_DISK", "MEMORY_AND_DISK_SER",
                                                        "DISK_ONLY")) -> DataFrame:
    """The collision SVM run eagerly under each cache storage level."""
    from expworks.session import storage_level

    for level in levels:
        storage_level(level)
    rows = []
    for level in levels:
        r = collider_experiment(spark, data_dir, storage=level, metrics_level=None).values
        rows.append((level, r["fitTime"], r["transformTime"], r["auc"], r["accuracy"],
                     int(r["trainCount"]), int(r["testCount"])))
    return spark.createDataFrame(
        rows, "storage string, fit_ms double, transform_ms double, auc double, accuracy double, "
              "train_count bigint, test_count bigint")


def learner_comparison_collider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree, linear SVM, logistic regression and random forest on one keyed split."""
    from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier

    learners = {
        "tree": DecisionTreeClassifier(maxDepth=10, seed=SEED),
        "svm": LinearSVC(maxIter=20, regParam=0.01),
        "logistic": LogisticRegression(maxIter=50),
        "forest": RandomForestClassifier(numTrees=50, maxDepth=8, seed=SEED),
    }
    rows = []
    for name, est in learners.items():
        r = collider_experiment(spark, data_dir, est, metrics_level=None).values
        rows.append((name, r["auc"], r["accuracy"], r["fitTime"], int(r["testCount"])))
    return spark.createDataFrame(rows, "learner string, auc double, accuracy double, fit_ms double, test_count bigint")


def fit_and_score_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scaler then a depth-5 tree, fitted as one chain on train; held-out predictions."""
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from expworks.operators.learners import class1
    from expworks.sources.tables import COLLIDER_FEATURES

    exp = Experiment(
        reader=lambda s: load(s, data_dir, "collider_events"),
        transformers=[VectorAssembler(inputCols=COLLIDER_FEATURES, outputCol="raw_features")],
        splitter=KeyedSplitter("event_id", [0.8, 0.2], SEED),
        estimators=[StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
                    DecisionTreeClassifier(maxDepth=5, seed=SEED)],
    )
    res = run_experiment(spark, exp)
    return res.results.select("event_id", "label", "prediction", class1("probability").alias("p1"))


def postprocess_fit_on_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM margins rescaled to [0, 1] by a min-max scaler fitted on the scored test rows."""
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler

    from expworks.operators.learners import class1
    from expworks.sources.tables import COLLIDER_FEATURES

    exp = Experiment(
        reader=lambda s: load(s, data_dir, "collider_events"),
        transformers=[VectorAssembler(inputCols=COLLIDER_FEATURES, outputCol="raw_features")],
        splitter=KeyedSplitter("event_id", [0.8, 0.2], SEED),
        estimators=[StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
                    LinearSVC(maxIter=20, regParam=0.01)],
        postprocessors=[MinMaxScaler(inputCol="rawPrediction", outputCol="scaled_raw", min=0.0, max=1.0)],
    )
    res = run_experiment(spark, exp)
    return res.results.select("event_id", class1("rawPrediction").alias("margin"), class1("scaled_raw").alias("scaled"))


# ---------------------------------------------------------------------------
# URL experiments

def url_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> RunResult:
    """Sparse URL vectors (labels mapped to 0/1 by a transformer stage), keyed split on
    url_id, features re-indexed to those seen in training, linear SVM without
    standardisation (rare binary tokens would otherwise be inflated)."""
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import SQLTransformer

    from expworks.operators.learners import FeatureCompactorStage, SparseVectorizer

    out_dir = out_dir or fresh_dir(spark, "url_reputation_svm_experiment")
    exp = Experiment(
        reader=lambda s: load(s, data_dir, "url_vectors"),
        transformers=[
            SparseVectorizer(indicesCol="feat_idx", valuesCol="feat_val", outputCol="features"),
            SQLTransformer(statement="SELECT url_id, day, feat_idx, feat_val, logged_at, features, "
                                     "CASE WHEN label > 0 THEN 1.0 ELSE 0.0 END AS label FROM __THIS__"),
        ],
        splitter=KeyedSplitter("url_id", [0.8, 0.2], SEED),
        preprocessors=[FeatureCompactorStage(outputCol="compact")],
        estimators=[LinearSVC(maxIter=20, regParam=0.01, featuresCol="compact", standardization=False)],
        evaluators={
            "auc": BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0),
            "accuracy": MulticlassClassificationEvaluator(metricName="accuracy"),
        },
        report_writer=csv_writer(f"{out_dir}/report"),
    )
    return run_experiment(spark, exp)


def url_reputation_svm_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run report of the linear SVM on very sparse URL vectors (labels mapped to 0/1)."""
    return url_experiment(spark, data_dir).report


def cross_validated_svm(spark: SparkSession, data_dir: str, reg_params=(0.001, 0.01, 0.1)) -> DataFrame:
    """Three-fold cross-validation of the SVM regularisation over keyed URL folds."""
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    from expworks.functions.keyed import key_unit
    from expworks.operators.learners import FeatureCompactor, url_examples

    data = url_examples(load(spark, data_dir, "url_vectors")).withColumn(
        "fold", F.floor(key_unit(F.col("url_id"), SEED) * 3).cast("int"))
    data = FeatureCompactor().fit(data).transform(data).select("compact", "label", "fold").persist()
    try:
        svm = LinearSVC(maxIter=20, featuresCol="compact", standardization=False)
        grid = ParamGridBuilder().addGrid(svm.regParam, list(reg_params)).build()
        cv = CrossValidator(estimator=svm, estimatorParamMaps=grid, foldCol="fold", numFolds=3,
                            evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0),
                            parallelism=3, seed=SEED)
        metrics = cv.fit(data).avgMetrics
    finally:
        data.unpersist()
    pairs = [(float(pm[svm.regParam]), float(m)) for pm, m in zip(grid, metrics)]
    best = max(pairs, key=lambda p: (p[1], p[0]))
    rows = [(r, m, (r, m) == best) for r, m in pairs]
    return spark.createDataFrame(rows, "reg_param double, mean_auc double, chosen boolean")


# ---------------------------------------------------------------------------
# Variants of the wide-numeric experiment

def rerun_seizure_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seizure experiment run twice into the same folders, the second time with
    overwrite; the report read back from its folder after the second run."""
    from expworks.operators.evaluate import REPORT_SCHEMA
    from expworks.sources.io import read_single_csv

    out_dir = fresh_dir(spark, "rerun_seizure_experiment")
    seizure_experiment(spark, data_dir, out_dir)
    seizure_experiment(spark, data_dir, out_dir, overwrite=True)
    return read_single_csv(spark, f"{out_dir}/report", REPORT_SCHEMA)


def eager_vs_lazy_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seizure experiment run eagerly and lazily, report values side by side."""
    eager = seizure_experiment(spark, data_dir, metrics_level=None).values
    lazy = seizure_experiment(spark, data_dir, metrics_level=None, lazily=True).values
    rows = [(k, eager[k], lazy[k], eager[k] == lazy[k]) for k in eager]
    return spark.createDataFrame(rows, "name string, eager_value double, lazy_value double, same boolean")


def tree_depth_sweep(spark: SparkSession, data_dir: str, depths=(2, 4, 6, 8, 10, 12)) -> DataFrame:
    """The seizure experiment at several tree depths, one run report written per depth."""
    rows = []
    for depth in depths:
        v = seizure_experiment(spark, data_dir, max_depth=depth, metrics_level=None).values
        rows.append((depth, v["accuracy"], v["f1"], v["fitTime"], int(v["trainCount"]), int(v["testCount"])))
    return spark.createDataFrame(
        rows, "depth int, accuracy double, f1 double, fit_ms double, train_count bigint, test_count bigint")


def seizure_experiment_stage_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-level metrics of the seizure experiment's own fit and score jobs."""
    res = seizure_experiment(spark, data_dir, metrics_level="stage")
    return res.metrics.select(
        F.split("job_group", "-")[0].alias("job_group"), "stage_id", "stage_attempt", "task_ends",
        "executor_run_time_ms")
