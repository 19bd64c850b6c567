"""Prepare a document corpus for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Stages are written as
Parquet to the shared work folder and read again, so each begins from files and a lost
executor never repeats an earlier stage. All stages but the last keep the columns of docs.
"""

from pyspark.sql import DataFrame, SparkSession

from expworks.llm import bpe, decontamination, exact_dedup, jaccard_join, toxicity
from expworks.llm.tables import written
from expworks.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go; it learns from the labelled documents."""
    model = toxicity.train(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts the one with the smallest doc_id stays."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each component of near duplicates the document with the smallest doc_id stays."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return decontamination.drop_leaky(docs, load(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of the documents that are left."""
    return bpe.encode_documents(docs, bpe.read_tokens(bpe.tokenizer_file())).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result holds the ids of each remaining text."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
