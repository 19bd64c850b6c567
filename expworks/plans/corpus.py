"""Jobs over the bag-of-words corpus (word_triples) and its vocabulary."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.operators.corpus import clean_triples, document_arrays, document_vectors, document_word_sets
from expworks.operators.topics import learn_topics
from expworks.plans.workflow import Experiment, run_experiment
from expworks.session import fresh_dir
from expworks.sources.tables import VOCABULARY_SIZE, load

SEED = 42


def bag_of_words_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: vector size, stored entries, total count and smallest word id."""
    arrays = document_arrays(load(spark, data_dir, "word_triples"))
    return arrays.select(
        "doc_id",
        F.lit(VOCABULARY_SIZE).cast("int").alias("size"),
        F.size("word_ids").cast("int").alias("nnz"),
        F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, c: a + c).alias("total"),
        F.col("word_ids")[0].alias("first_word"),
    )


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vocabulary word: documents, occurrences and share of documents containing it."""
    pairs = clean_triples(load(spark, data_dir, "word_triples"))
    n_docs_total = pairs.select("doc_id").distinct().count()
    per_word = pairs.groupBy("word_id").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("cnt").alias("occurrences"))
    vocab = load(spark, data_dir, "vocabulary")
    out = vocab.join(per_word, "word_id", "left")
    return out.select(
        "word_id", "word",
        F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
        (F.coalesce("n_docs", F.lit(0)) / F.lit(float(max(n_docs_total, 1)))).alias("df_share"),
    )


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact documents and estimated distinct words per size band ('short' <= 8 words) and overall.

    The triples are shuffled once, by document. What is left for the estimates is one row per
    band and word with the number of documents listed under it, each under one of its words.
    """
    docs = load(spark, data_dir, "word_triples").groupBy("doc_id").agg(F.collect_set(F.struct("word_id")).alias("words"))
    band = F.when(F.col("doc_id").isNotNull(), F.when(F.size("words") <= 8, "short").otherwise("long"))
    words = docs.select(band.alias("band"), F.posexplode("words").alias("at", "word")).groupBy("band", "word.word_id").agg(
        F.count(F.when(F.col("at") == 0, F.col("band"))).alias("n_docs"))
    sizes = [F.coalesce(F.sum("n_docs"), F.lit(0)).alias("n_docs"), F.approx_count_distinct("word_id", rsd).alias("approx_words")]
    overall = words.agg(*sizes).select(F.lit("all").alias("band"), "n_docs", "approx_words")
    # Triples without a document have no band and count no documents. Filtering by n_docs lets both parts share one shuffle.
    return words.groupBy("band").agg(*sizes).filter("n_docs > 0").unionByName(overall)


def frequent_word_sets(spark: SparkSession, data_dir: str, min_support: float = 0.02) -> DataFrame:
    """Word sets contained in at least min_support of the documents (parallel FP-growth)."""
    sets = document_word_sets(load(spark, data_dir, "word_triples"))
    n_docs = sets.count()
    model = FPGrowth(itemsCol="words", minSupport=min_support, minConfidence=1.0).fit(sets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("words"),
        F.col("freq").cast("bigint").alias("n_docs"),
        (F.col("freq") / F.lit(float(n_docs))).alias("support"),
    )


def lda_topics(spark: SparkSession, data_dir: str, k: int = 8, top: int = 10) -> DataFrame:
    """Top words of k LDA topics learned from the document count vectors."""
    docs = document_arrays(load(spark, data_dir, "word_triples")).persist()
    try:
        topics = learn_topics(docs, VOCABULARY_SIZE, k, steps=20, seed=SEED)
    finally:
        docs.unpersist()
    rows = [(t, rank, int(w) + 1, float(weights[w])) for t, weights in enumerate(topics)
            for rank, w in enumerate(np.argsort(-weights, kind="stable")[:top], 1)]
    top_words = spark.createDataFrame(rows, "topic int, rank int, word_id int, weight double")
    vocab = load(spark, data_dir, "vocabulary")
    # k x top rows, bounded by the parameters, so this side is the one broadcast.
    return vocab.join(F.broadcast(top_words), "word_id").select("topic", "rank", "word", "weight")


def bisecting_kmeans_documents(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Leaf cluster of every document from repeated two-way k-means splits."""
    # Over a table that isn't cached, the learner caches the vectors themselves; from a cached one it would
    # decode them anew in each of its many passes. It reads twice and counts on the same order, so from files.
    path = fresh_dir(spark, "document-vectors")
    document_vectors(load(spark, data_dir, "word_triples"), VOCABULARY_SIZE).write.parquet(path)
    docs = spark.read.parquet(path)
    model = BisectingKMeans(k=k, maxIter=20, seed=SEED, minDivisibleClusterSize=1.0).fit(docs)
    return model.transform(docs).select("doc_id", F.col("prediction").cast("int").alias("cluster"))


def bag_of_words_kmeans_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run report of k-means (k = 8) over the document count vectors, no split."""
    docs = document_vectors(load(spark, data_dir, "word_triples"), VOCABULARY_SIZE)
    exp = Experiment(
        reader=docs,
        estimators=[KMeans(k=8, maxIter=20, seed=SEED, featuresCol="features")],
        evaluators={"silhouette": ClusteringEvaluator(featuresCol="features",
                                                      distanceMeasure="squaredEuclidean")},
    )
    return run_experiment(spark, exp).report


# DuckDB statements of the results above, over views named like the input tables.

# Per document: vector size, stored entries, total count and smallest word id.
BAG_OF_WORDS_VECTORS_SQL = """
WITH pairs AS (SELECT DISTINCT doc_id, word_id, cnt FROM word_triples)
SELECT doc_id, 20000 AS size, count(*)::INTEGER AS nnz, sum(cnt)::BIGINT AS total, min(word_id) AS first_word
FROM pairs GROUP BY doc_id
"""

# Documents and occurrences of every vocabulary word.
WORD_DOCUMENT_FREQUENCY_SQL = """
WITH pairs AS (SELECT DISTINCT doc_id, word_id, cnt FROM word_triples),
     d AS (SELECT count(DISTINCT doc_id) AS n FROM pairs),
     w AS (SELECT word_id, count(*) AS n_docs, sum(cnt) AS occurrences FROM pairs GROUP BY word_id)
SELECT v.word_id, v.word, coalesce(w.n_docs, 0) AS n_docs, coalesce(w.occurrences, 0)::BIGINT AS occurrences,
       coalesce(w.n_docs, 0)::DOUBLE / d.n AS df_share
FROM vocabulary v LEFT JOIN w USING (word_id), d
"""
