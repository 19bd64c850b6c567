"""Readers for the text exports the experiments take as input: comma- and
tab-separated tables, headerless numeric CSV, libsvm lines and bag-of-words triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.sources.io import read_delimited, read_source


def read_seizure_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated export with a header and inferred types; a blank header cell
    becomes _c0."""
    return read_delimited(spark, path, ",", header=True, infer_schema=True)


def column_profile(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, non_null) for every column, in one pass."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])).alias("p")).select("p.*")


# The review export's columns in file order, typed as the review table.
REVIEW_EXPORT_SCHEMA = ("review_id bigint, drug_name string, condition string, review string, rating double, "
                        "review_date string, useful_count int")


def read_review_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated review export whose quoted fields may span lines; typed by a
    declared schema (no inference pass), an empty condition read as null."""
    return read_delimited(spark, path, "\t", header=True, multiline=True, schema=REVIEW_EXPORT_SCHEMA)


def read_headerless_doubles(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Headerless comma-separated numbers under a declared all-double schema."""
    schema = ", ".join(f"`{c}` double" for c in columns)
    return read_delimited(spark, path, ",", header=False, schema=schema)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """'label index:value ...' lines as (label, features), vectors of a fixed size
    (no pass to infer the largest index)."""
    return read_source(spark, "libsvm", path, {"numFeatures": num_features})


def read_word_triples(spark: SparkSession, path: str) -> DataFrame:
    """Bag-of-words text: three header lines (documents, vocabulary size, triple lines)
    then 'docID wordID count' lines.

    The header is checked against the body in one aggregation before the triples are
    returned: the job fails when the number of different documents or of triple lines
    differs from the header, or a word id falls outside 1..vocabulary size.
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("pos"),
        F.split(F.trim(F.col("value")), r"\s+").alias("t"),
    ).filter(F.col("t")[0] != "")
    header = [int(r["t"][0]) for r in lines.filter(F.size("t") == 1).orderBy("pos").limit(3).collect()]
    if len(header) != 3:
        raise ValueError(f"expected three header lines, found {len(header)}")
    n_docs, vocab_size, n_lines = header
    triples = lines.filter(F.size("t") == 3).select(
        F.col("t")[0].cast("bigint").alias("doc_id"),
        F.col("t")[1].cast("int").alias("word_id"),
        F.col("t")[2].cast("int").alias("cnt"),
    )
    check = triples.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("doc_id").alias("docs"),
                        F.min("word_id").alias("lo"), F.max("word_id").alias("hi")).first()
    if check["n"] != n_lines:
        raise ValueError(f"header promises {n_lines} triple lines, the body has {check['n']}")
    if check["docs"] != n_docs:
        raise ValueError(f"header promises {n_docs} documents, the body has {check['docs']}")
    if check["n"] and (check["lo"] < 1 or check["hi"] > vocab_size):
        raise ValueError(f"word ids {check['lo']}..{check['hi']} fall outside 1..{vocab_size}")
    return triples
