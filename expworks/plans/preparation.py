"""Feature-preparation jobs over the input tables: renames, assembly, category
indexes, stage chains and encodings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Bucketizer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.operators.features import NumberedAssembler, category_index_table, hot_position, rename_column
from expworks.sources.tables import SEIZURE_FEATURES, load


def rename_column_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """y renamed to label in place (position, nullability and metadata kept)."""
    renamed = rename_column(load(spark, data_dir, "eeg_segments"), "y", "label")
    return renamed.select("segment_id", "x1", "label")


def assemble_numbered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1..x178 assembled in numeric order; a summary of each row's vector."""
    df = load(spark, data_dir, "eeg_segments")
    out = NumberedAssembler(prefix="x", count=178, labelSource="y", labelCol="label").transform(df)
    arr = vector_to_array(F.col("features"))
    return out.select(
        "segment_id",
        F.col("label").cast("double").alias("label"),
        arr.alias("a"),
    ).select(
        "segment_id", "label",
        F.size("a").cast("int").alias("n"),
        F.col("a")[0].alias("f0"),
        F.col("a")[9].alias("f9"),
        F.col("a")[177].alias("f177"),
        F.aggregate("a", F.lit(0.0), lambda acc, v: acc + v).alias("total"),
    )


def assemble_with_policy(df: DataFrame, columns: list[str], policy: str) -> DataFrame:
    """Assemble numeric columns under a null policy: 'error' fails the job on a null,
    'skip' drops rows with a null, 'keep' turns nulls into NaN."""
    return VectorAssembler(inputCols=columns, outputCol="features", handleInvalid=policy).transform(df)


def assemble_with_null_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and NaN cells under the skip and keep policies."""
    df = load(spark, data_dir, "drug_reviews").withColumn("cond_len", F.char_length("condition"))
    cols = ["useful_count", "rating", "cond_len"]
    parts = []
    for policy in ("skip", "keep"):
        arr = vector_to_array(F.col("features"))
        nan_cells = F.aggregate(arr, F.lit(0), lambda acc, v: acc + F.when(F.isnan(v), 1).otherwise(0))
        parts.append(
            assemble_with_policy(df, cols, policy).agg(
                F.count(F.lit(1)).alias("rows_out"), F.sum(nan_cells).cast("bigint").alias("nan_cells")
            ).select(F.lit(policy).alias("policy"), "rows_out",
                     F.coalesce("nan_cells", F.lit(0)).cast("bigint").alias("nan_cells"))
        )
    return parts[0].unionByName(parts[1])


def index_drug_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category -> index maps of drug_name and condition (frequency order, null last)."""
    return category_index_table(load(spark, data_dir, "drug_reviews"), ["drug_name", "condition"])


# Bucket boundaries of useful_count: [-inf, 0), [0, 5), [5, 20), [20, 100), [100, +inf).
USEFUL_COUNT_SPLITS = [float("-inf"), 0.0, 5.0, 20.0, 100.0, float("inf")]


def bucket_sql_chain() -> Pipeline:
    """Two named stages in one chain: bucket useful_count, then keep favourable rows."""
    return Pipeline(stages=[
        Bucketizer(splits=USEFUL_COUNT_SPLITS, inputCol="useful_count", outputCol="bucket"),
        SQLTransformer(statement="SELECT *, 1 AS good FROM __THIS__ WHERE rating >= 7"),
    ])


def stage_chain_bucket_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per bucket after the bucket-then-SQL chain."""
    df = load(spark, data_dir, "drug_reviews")
    out = bucket_sql_chain().fit(df).transform(df)
    return out.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_rows"))


def one_hot_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition index (fitted on all rows) as a one-hot vector with the last category dropped."""
    df = load(spark, data_dir, "drug_reviews")
    model = Pipeline(stages=[
        StringIndexer(inputCol="condition", outputCol="condition_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["condition_idx"], outputCols=["condition_vec"], dropLast=True),
    ]).fit(df)
    out = model.transform(df.select("review_id", "condition").distinct())
    return out.select(
        "review_id",
        F.unwrap_udt("condition_vec")["size"].alias("vec_size"),
        hot_position(F.col("condition_vec")).alias("hot"),
    )


# DuckDB statements of the results above, over views named like the input tables.

# Category indexes of drug_name and condition: frequency descending, ties by value; null last.
INDEX_DRUG_CATEGORIES_SQL = """
WITH stacked AS (
  SELECT 'drug_name' AS column_name, drug_name AS value FROM drug_reviews
  UNION ALL SELECT 'condition', condition FROM drug_reviews
), counts AS (
  SELECT column_name, value, count(*) AS n_rows FROM stacked GROUP BY ALL
), seen AS (
  SELECT column_name, value, n_rows,
         (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1)::INTEGER AS idx
  FROM counts WHERE value IS NOT NULL
)
SELECT * FROM seen
UNION ALL
SELECT c.column_name, NULL, coalesce((SELECT n_rows FROM counts k WHERE k.column_name = c.column_name
                                      AND k.value IS NULL), 0),
       count(*)::INTEGER
FROM seen c GROUP BY c.column_name
"""

# Rows per useful_count bucket among favourable reviews.
STAGE_CHAIN_BUCKET_SQL = """
SELECT CASE WHEN useful_count < 0 THEN 0.0 WHEN useful_count < 5 THEN 1.0 WHEN useful_count < 20 THEN 2.0
            WHEN useful_count < 100 THEN 3.0 ELSE 4.0 END::DOUBLE AS bucket,
       count(*) AS n_rows
FROM drug_reviews WHERE rating >= 7 GROUP BY 1
"""

# Rows kept and NaN cells of the skip and keep null policies.
ASSEMBLE_NULL_POLICY_SQL = """
SELECT 'skip' AS policy, count(*) FILTER (WHERE condition IS NOT NULL) AS rows_out, 0::BIGINT AS nan_cells
FROM drug_reviews
UNION ALL
SELECT 'keep', count(*), count(*) FILTER (WHERE condition IS NULL) FROM drug_reviews
"""

# Summary of the numbered feature vector of every reading row.
ASSEMBLE_NUMBERED_SQL = """
SELECT segment_id, y::DOUBLE AS label, 178 AS n, x1::DOUBLE AS f0, x10::DOUBLE AS f9, x178::DOUBLE AS f177,
       ({total})::DOUBLE AS total
FROM eeg_segments
""".format(total=" + ".join(SEIZURE_FEATURES))

RENAME_COLUMN_SQL = "SELECT segment_id, x1, y AS label FROM eeg_segments"

# One-hot position of each review's condition index (null condition: no position).
ONE_HOT_CONDITIONS_SQL = """
WITH counts AS (SELECT condition, count(*) AS n FROM drug_reviews WHERE condition IS NOT NULL GROUP BY 1),
     idx AS (SELECT condition, (row_number() OVER (ORDER BY n DESC, condition) - 1)::INTEGER AS i FROM counts),
     r AS (SELECT DISTINCT review_id, condition FROM drug_reviews)
SELECT r.review_id, (SELECT count(*) FROM counts)::INTEGER AS vec_size, idx.i AS hot
FROM r LEFT JOIN idx USING (condition)
"""
