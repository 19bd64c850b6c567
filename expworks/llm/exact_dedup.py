"""Exact duplicates found by comparing recipes of content-defined chunks.

Texts are equal when they are identical after every run of white space became one space.
A text is cut where its content says so: at the end of a sentence once a chunk is long
enough, so equal texts have equal chunks. Each chunk gets an identifier, its 64-bit hash,
and the distinct chunks are compared by content once: where two different chunks share a
hash, their rank tells them apart. The recipe of a document, the ordered list of its
identifiers, is then equal to another's exactly when the texts are equal. Grouping and
joining move recipes only, some 1% of the text; the text itself moves once at most, as
distinct chunks.

Defined results: a null text counts as empty, and all empty texts are copies of each
other. Of equal texts the row with the smallest doc_id stays; a null doc_id counts as the
largest, and of rows that repeat the same doc_id and text exactly one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.llm.tables import single_spaced, written
from expworks.sources.tables import load

MIN_CHUNK, MAX_CHUNK = 512, 4096


def chunks(text: Column) -> Column:
    """Cut after a sentence's last mark once MIN_CHUNK characters have passed, at MAX_CHUNK at the latest."""
    cut = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?] |.{{1,{MAX_CHUNK}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def _ranks_of_clashes(texts: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """(hash, chunk, rank) of the different chunks that share a hash; nearly always empty."""
    distinct = texts.select(F.explode("chunks").alias("chunk")).select(chunk_hash(F.col("chunk")).alias("hash"), "chunk").distinct()
    clashing = written(distinct.groupBy("hash").count().filter("count > 1").select("hash"), "chunk-clashes")
    if clashing.isEmpty():
        return clashing.select("hash", F.lit("").alias("chunk"), F.lit(0).alias("rank"))
    members = distinct.join(clashing, "hash").groupBy("hash").agg(F.array_sort(F.collect_set("chunk")).alias("same"))
    return members.select("hash", F.posexplode("same").alias("rank", "chunk"))


def recipes(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(doc_id, text_sha256, recipe, ranks, row) for every row of docs(doc_id, text), written once."""
    texts = docs.select("doc_id", single_spaced(F.col("text")).alias("text")).withColumn("chunks", chunks(F.col("text")))
    own = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                       F.transform("chunks", lambda c: chunk_hash(c)).alias("recipe"), F.monotonically_increasing_id().alias("row"))
    clashes = written(_ranks_of_clashes(texts, chunk_hash), "chunk-ranks")
    if clashes.isEmpty():
        return written(own.withColumn("ranks", F.lit(None).cast("array<int>")), "recipes")
    placed = texts.select(F.sha2("text", 256).alias("text_sha256"), F.posexplode("chunks").alias("at", "chunk"))
    ranks = (placed.distinct().withColumn("hash", chunk_hash(F.col("chunk"))).join(clashes, ["hash", "chunk"])
             .groupBy("text_sha256").agg(F.array_sort(F.collect_list(F.struct("at", "rank"))).alias("found"))
             .select("text_sha256", F.transform("found", lambda x: x["rank"]).alias("ranks")))
    return written(own.join(ranks, "text_sha256", "left"), "recipes")


def exact_copies(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of docs(doc_id, text): doc_id, keep_id, group_size, kept, text_sha256."""
    rows = recipes(docs, chunk_hash)
    last = F.lit(2**63 - 1)
    order = F.struct(F.coalesce("doc_id", last).alias("id"), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    groups = written(rows.groupBy("recipe", "ranks").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")), "recipe-groups")
    g = groups.select(F.col("recipe").alias("_recipe"), F.col("ranks").alias("_ranks"), "first.keep_id", "first.keep_row", "group_size")
    same = (F.col("recipe") == F.col("_recipe")) & F.col("ranks").eqNullSafe(F.col("_ranks"))
    return rows.join(g, same).select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of docs that stay, with all their columns."""
    # One key for the join and for repeated rows, so that the texts are shuffled once.
    kept = exact_copies(docs).filter("kept").select(_row_key(F.col("text_sha256")).alias("_key"))
    keyed = docs.withColumn("_key", _row_key(F.sha2(single_spaced(F.col("text")), 256)))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def _row_key(text_sha256: Column) -> Column:
    """doc_id and text in one binary value; a null doc_id leaves the text's digest alone."""
    doc_id = F.coalesce(F.concat(F.lit(":"), F.col("doc_id").cast("string")), F.lit(""))
    return F.concat(F.unhex(text_sha256), doc_id.cast("binary"))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place and the size of its group."""
    return exact_copies(load(spark, data_dir, "documents"))
