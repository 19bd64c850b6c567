"""Learner jobs: each fits one Spark ML learner on a keyed split of an input table
and returns held-out predictions or a small (name, value) quality table."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes, OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, PCA, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from expworks.functions.keyed import key_unit
from expworks.functions.text import clean_text
from expworks.functions.vectors import sparse_vector
from expworks.operators.evaluate import binary_scores, regression_scores, report_rows
from expworks.operators.importance import permutation_importance
from expworks.operators.learners import FeatureCompactor, class1, keyed_train_test, url_examples
from expworks.plans.reviews import VOCABULARY_TERMS
from expworks.session import work_root
from expworks.operators.text_features import review_tokens, term_counts, top_vocabulary
from expworks.sources.tables import COLLIDER_FEATURES, COLLIDER_MASSES, SEIZURE_FEATURES, load

SEED = 42


def _scaled(features: list[str], out: str = "features") -> list:
    return [VectorAssembler(inputCols=features, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol=out, withMean=True, withStd=True)]


def _quality(spark: SparkSession, scored: DataFrame, train: DataFrame, test_count: int, extra=None) -> DataFrame:
    values = dict(extra or {})
    values["trainCount"] = float(train.count())
    values["testCount"] = float(test_count)
    return report_rows(spark, values)


def one_vs_rest_svm_seizure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five one-against-rest linear SVMs on standardised readings; held-out predictions."""
    df = load(spark, data_dir, "eeg_segments").withColumn("label", (F.col("y") - 1).cast("double"))
    train, test = keyed_train_test(df, "segment_id")
    model = Pipeline(stages=[
        *_scaled(SEIZURE_FEATURES),
        OneVsRest(classifier=LinearSVC(maxIter=50, regParam=0.01), parallelism=5),
    ]).fit(train)
    return model.transform(test).select(
        "segment_id", (F.col("label") + 1).alias("label"), (F.col("prediction") + 1).alias("prediction"))


def logistic_regression_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out malicious probabilities from regularised logistic regression on sparse URL vectors.

    Features are used as given (no standardisation): dividing rare binary token
    features by their small deviations inflates them and hurts held-out quality."""
    data = url_examples(load(spark, data_dir, "url_vectors"))
    train, test = keyed_train_test(data, "url_id")
    compactor = FeatureCompactor().fit(train)
    model = LogisticRegression(regParam=0.001, elasticNetParam=0.0, maxIter=50, featuresCol="compact",
                               standardization=False).fit(compactor.transform(train))
    scored = model.transform(compactor.transform(test))
    return scored.select("url_id", "day", "label", class1("probability").alias("p1"))


def _collider_report(spark, data_dir, learner, extra=None) -> DataFrame:
    df = load(spark, data_dir, "collider_events")
    train, test = keyed_train_test(df, "event_id")
    train = train.persist()
    try:
        model = Pipeline(stages=[VectorAssembler(inputCols=COLLIDER_FEATURES, outputCol="features"), learner]).fit(train)
        scored = model.transform(test).select("label", "prediction", class1("probability").alias("p1")).persist()
        try:
            auc = binary_scores(scored, "p1", "label")["areaUnderROC"]
            acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
            values = {"areaUnderROC": auc, "accuracy": acc, "trainCount": float(train.count()),
                      "testCount": float(scored.count()), **(extra or {})}
        finally:
            scored.unpersist()
    finally:
        train.unpersist()
    return report_rows(spark, values)


def random_forest_collider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of a 50-tree, depth-8 random forest on the collision table."""
    return _collider_report(spark, data_dir, RandomForestClassifier(numTrees=50, maxDepth=8, seed=SEED))


def collider_attribute_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 collision attributes by how much the random forest's held-out area under ROC needs them."""
    train, test = keyed_train_test(load(spark, data_dir, "collider_events"), "event_id")
    forest = RandomForestClassifier(numTrees=50, maxDepth=8, seed=SEED)
    model = Pipeline(stages=[VectorAssembler(inputCols=COLLIDER_FEATURES, outputCol="features"), forest]).fit(train)
    return permutation_importance(model, test, "event_id", COLLIDER_FEATURES, class1("probability"))


def gradient_boosted_collider(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Held-out quality of gradient-boosted trees (depth 5, step 0.1, logistic loss).

    The boosting rounds cut their lineage every 10 rounds into the work folder, so a
    lost executor costs at most 10 rounds of recomputation."""
    work_root(spark)
    gbt = GBTClassifier(maxIter=rounds, maxDepth=5, stepSize=0.1, lossType="logistic", seed=SEED,
                        checkpointInterval=10)
    return _collider_report(spark, data_dir, gbt, {"rounds": float(rounds)})


def review_count_vectors(df: DataFrame) -> DataFrame:
    """(review_id, features): counts of the vocabulary terms as a sparse vector, one row
    per distinct review (reviews without vocabulary terms get an empty vector)."""
    tok = review_tokens(df)
    counts = term_counts(tok)
    vocab = top_vocabulary(counts, VOCABULARY_TERMS, 2)
    per_review = counts.join(F.broadcast(vocab.select("term", "term_index")), "term").groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.struct("term_index", "cnt"))).alias("tc"))
    ids = tok.select("review_id")
    joined = ids.join(per_review, "review_id", "left").select(
        "review_id",
        F.coalesce(F.col("tc.term_index"), F.array().cast("array<int>")).alias("idx"),
        F.coalesce(F.col("tc.cnt"), F.array().cast("array<int>")).alias("cnt"),
    )
    return joined.select("review_id", sparse_vector(VOCABULARY_TERMS, F.col("idx"), F.col("cnt"),
                                                    one_based=False).alias("features"))


def naive_bayes_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out favourable-review predictions of multinomial naive Bayes on term counts."""
    reviews = load(spark, data_dir, "drug_reviews")
    labels = reviews.select("review_id", "rating").distinct().select(
        "review_id", F.when(F.col("rating") >= 7, 1.0).otherwise(0.0).alias("label"))
    data = review_count_vectors(reviews).join(labels, "review_id")
    train, test = keyed_train_test(data, "review_id")
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    return model.transform(test).select("review_id", "label", "prediction", class1("probability").alias("p1"))


def mlp_seizure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and F1 of a 178-32-5 feed-forward network on standardised readings."""
    df = load(spark, data_dir, "eeg_segments").withColumn("label", (F.col("y") - 1).cast("double"))
    train, test = keyed_train_test(df, "segment_id")
    train = train.persist()
    try:
        model = Pipeline(stages=[
            *_scaled(SEIZURE_FEATURES),
            MultilayerPerceptronClassifier(layers=[178, 32, 5], maxIter=100, seed=SEED),
        ]).fit(train)
        scored = model.transform(test).select("label", "prediction").persist()
        try:
            values = {
                "accuracy": MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored),
                "f1": MulticlassClassificationEvaluator(metricName="f1").evaluate(scored),
                "trainCount": float(train.count()),
                "testCount": float(scored.count()),
            }
        finally:
            scored.unpersist()
    finally:
        train.unpersist()
    return report_rows(spark, values)


def linear_regression_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of least squares on useful count, review length and one-hot condition.

    Coefficients are penalised on the raw feature scale: standardising would inflate
    the one-hot columns of rare conditions and let them fit noise."""
    rows = load(spark, data_dir, "drug_reviews").dropDuplicates()
    data = rows.withColumn("n_chars", F.char_length(clean_text(F.col("review"))).cast("double")) \
        .withColumn("label", F.col("rating"))
    encode = Pipeline(stages=[
        StringIndexer(inputCol="condition", outputCol="condition_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["condition_idx"], outputCols=["condition_vec"], dropLast=True),
    ]).fit(load(spark, data_dir, "drug_reviews"))
    data = encode.transform(data)
    train, test = keyed_train_test(data, "review_id")
    train = train.persist()
    try:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=["useful_count", "n_chars", "condition_vec"], outputCol="features"),
            LinearRegression(regParam=0.01, standardization=False),
        ]).fit(train)
        scored = model.transform(test).select("label", "prediction")
        scores = {r["name"]: r["value"] for r in regression_scores(scored).collect()}
        values = {"rmse": scores["rmse"], "r2": scores["r2"],
                  "trainCount": float(train.count()), "testCount": float(test.count())}
    finally:
        train.unpersist()
    return report_rows(spark, values)


def kmeans_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 5) cluster of every reading row, features standardised over all rows."""
    df = load(spark, data_dir, "eeg_segments")
    model = Pipeline(stages=[*_scaled(SEIZURE_FEATURES), KMeans(k=5, maxIter=20, seed=SEED)]).fit(df)
    return model.transform(df).select("segment_id", F.col("prediction").cast("int").alias("cluster"))


def pca_readings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Variance explained by the first k principal components, and |weight on x1|."""
    df = VectorAssembler(inputCols=SEIZURE_FEATURES, outputCol="features").transform(
        load(spark, data_dir, "eeg_segments"))
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(df)
    explained = model.explainedVariance.toArray()
    pc = model.pc.toArray()
    rows = [(i + 1, float(explained[i]), float(abs(pc[0, i]))) for i in range(k)]
    return spark.createDataFrame(rows, "component int, explained double, loading_x1 double")


def gaussian_mixture_collider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component Gaussian mixture over the derived masses; posterior of every event."""
    df = VectorAssembler(inputCols=COLLIDER_MASSES, outputCol="features").transform(
        load(spark, data_dir, "collider_events"))
    model = GaussianMixture(k=2, maxIter=100, tol=0.01, seed=SEED).fit(df)
    prob = vector_to_array(F.col("probability"))
    return model.transform(df).select(
        "event_id", F.col("prediction").cast("int").alias("component"),
        prob[0].alias("p0"), prob[1].alias("p1"))


MARGIN_BINS = 100_000  # bins per unit of the margin's arc tangent


def isotonic_margin_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM margins on test URLs calibrated to probabilities by isotonic regression
    fitted on one half of the held-out rows (second keyed hash), applied to the other half.

    The fit ends on the driver, so it gets the mean label and row count of narrow margin
    bins, at most about 3 * MARGIN_BINS whatever the number of rows; every row counts."""
    data = url_examples(load(spark, data_dir, "url_vectors"))
    train, test = keyed_train_test(data, "url_id")
    compactor = FeatureCompactor().fit(train)
    svm = LinearSVC(maxIter=20, regParam=0.01, featuresCol="compact", standardization=False).fit(compactor.transform(train))
    margins = svm.transform(compactor.transform(test)).select("url_id", "label", class1("rawPrediction").alias("margin"))
    v = key_unit(F.col("url_id"), 7)
    fit_part, rest = margins.filter(v < 0.5), margins.filter(v >= 0.5)
    bins = fit_part.groupBy(F.floor(F.atan("margin") * MARGIN_BINS).alias("bin")).agg(
        F.avg("margin").alias("margin"), F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n_rows"))
    iso = IsotonicRegression(isotonic=True, featuresCol="margin", labelCol="label", weightCol="n_rows").fit(bins)
    return iso.transform(rest).select("url_id", "margin", F.col("prediction").alias("p_malicious"))


def chi_square_select_readings(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The readings most dependent on the class: chi-squared test of sign bin against y."""
    df = load(spark, data_dir, "eeg_segments")
    bins = df.select(*[F.when(F.col(c) < 0, 0.0).otherwise(1.0).alias(c) for c in SEIZURE_FEATURES],
                     F.col("y").cast("double").alias("label"))
    data = VectorAssembler(inputCols=SEIZURE_FEATURES, outputCol="features").transform(bins)
    res = ChiSquareTest.test(data, "features", "label")
    per_col = res.select(F.posexplode(F.arrays_zip(
        vector_to_array("pValues").alias("p"), vector_to_array("statistics").alias("s"))).alias("pos", "ps"))
    names = F.element_at(F.array(*[F.lit(c) for c in SEIZURE_FEATURES]), F.col("pos") + 1)
    ranked = per_col.select(
        names.alias("column_name"), F.col("ps.s").alias("chi2"), F.col("ps.p").alias("p_value"), "pos",
    ).withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("p_value").asc(), F.col("chi2").desc(), F.col("pos").asc())).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("column_name", "chi2", "p_value", "rank")


def boosting_rounds_curve(spark: SparkSession, data_dir: str, rounds: int = 50, every: int = 10) -> DataFrame:
    """Held-out area under ROC of the boosted collision model after every `every` rounds.

    Boosting is sequential, so the first n trees of one fitted model are the model an
    n-round fit would give; the curve therefore needs one fit, and each point is the
    AUC of the partial margin sum(w_i * tree_i(x), i < n) over the test rows.
    """
    work_root(spark)
    df = load(spark, data_dir, "collider_events")
    train, test = keyed_train_test(df, "event_id")
    assembler = VectorAssembler(inputCols=COLLIDER_FEATURES, outputCol="features")
    gbt = GBTClassifier(maxIter=rounds, maxDepth=5, stepSize=0.1, lossType="logistic", seed=SEED,
                        checkpointInterval=10).fit(assembler.transform(train))
    scored = assembler.transform(test).select("label", "features")
    for i, tree in enumerate(gbt.trees):
        scored = tree.copy().setPredictionCol(f"_t{i}").transform(scored)
    weights = gbt.treeWeights
    margins = {n: sum((F.col(f"_t{i}") * weights[i] for i in range(n)), F.lit(0.0))
               for n in range(every, rounds + 1, every)}
    scored = scored.select("label", *[m.alias(f"m{n}") for n, m in margins.items()]).persist()
    try:
        rows = [(n, binary_scores(scored, f"m{n}", "label")["areaUnderROC"]) for n in margins]
    finally:
        scored.unpersist()
    return spark.createDataFrame(rows, "rounds int, auc double")


def url_feature_pruning(spark: SparkSession, data_dir: str, min_rows=(1, 2, 5)) -> DataFrame:
    """The URL linear SVM fitted on the features seen in at least k training rows, for
    each k: kept features and held-out AUC and accuracy, to choose how far the very
    sparse token space can be pruned before learning. k = 1 keeps every seen feature,
    which is the model of the URL experiment."""
    data = url_examples(load(spark, data_dir, "url_vectors"))
    train, test = keyed_train_test(data, "url_id")
    train, test = train.persist(), test.persist()
    rows = []
    try:
        for k in min_rows:
            compactor = FeatureCompactor(min_rows=k).fit(train)
            svm = LinearSVC(maxIter=20, regParam=0.01, featuresCol="compact", standardization=False)
            scored = svm.fit(compactor.transform(train)).transform(compactor.transform(test)).select(
                "label", "prediction", class1("rawPrediction").alias("margin")).persist()
            try:
                auc = binary_scores(scored, "margin", "label")["areaUnderROC"]
                acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
            finally:
                scored.unpersist()
            rows.append((int(k), compactor.size, auc, acc))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "min_rows int, kept_features bigint, auc double, accuracy double")
