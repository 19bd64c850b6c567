"""Bag-of-words corpus operators over (doc_id, word_id, cnt) triples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def clean_triples(triples: DataFrame) -> DataFrame:
    """One row per (doc_id, word_id). A line repeated verbatim counts once; two
    different counts for one document and word fail the job."""
    g = triples.groupBy("doc_id", "word_id").agg(F.min("cnt").alias("lo"), F.max("cnt").alias("hi"))
    conflict = F.raise_error(F.concat(
        F.lit("conflicting counts for doc "), F.col("doc_id").cast("string"),
        F.lit(" word "), F.col("word_id").cast("string")))
    return g.select("doc_id", "word_id",
                    F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(conflict.cast("int")).alias("cnt"))


def document_arrays(triples: DataFrame) -> DataFrame:
    """(doc_id, word_ids, counts): each document's words in increasing order.

    One aggregation per document: a set of (word_id, cnt) drops lines repeated
    verbatim, and a word id left twice in the set means two different counts, which
    fails the job. A document holds at most one entry per vocabulary word, so the
    arrays are bounded by the vocabulary size; the set is built partially per
    partition before the shuffle.
    """
    wc = triples.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("word_id", "cnt"))).alias("wc"))
    ids = F.col("wc.word_id")
    conflict = F.raise_error(F.concat(F.lit("conflicting counts for doc "), F.col("doc_id").cast("string")))
    checked = F.when(F.size(F.array_distinct(ids)) == F.size(ids), ids).otherwise(conflict.cast("array<int>"))
    return wc.select("doc_id", checked.alias("word_ids"), F.col("wc.cnt").alias("counts"))


def document_vectors(triples: DataFrame, vocabulary_size: int) -> DataFrame:
    """(doc_id, features): a sparse count vector per document, word w at position w - 1.

    Each document becomes its word ids as tokens, each repeated by its count, and a
    count-vectorizer model whose vocabulary is "1".."vocabulary_size" in order
    builds the vectors in the JVM (the vocabulary is fixed by the corpus, not learned).
    """
    from pyspark.ml.feature import CountVectorizerModel

    arrays = document_arrays(triples)
    tokens = arrays.select("doc_id", F.flatten(F.transform(
        F.arrays_zip("word_ids", "counts"),
        lambda x: F.array_repeat(x["word_ids"].cast("string"), x["counts"]))).alias("_tokens"))
    model = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(1, vocabulary_size + 1)], inputCol="_tokens", outputCol="features")
    return model.transform(tokens).select("doc_id", "features")


def document_word_sets(triples: DataFrame) -> DataFrame:
    """(doc_id, words): the distinct word ids of each document, sorted."""
    return triples.groupBy("doc_id").agg(F.array_sort(F.collect_set("word_id")).alias("words"))
