"""Split jobs: keyed, random and no split, and where stage lists are fitted relative
to the split (all rows versus train rows only)."""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.functions.keyed import key_unit
from expworks.operators.split import NoSplitter, RandomSplitter, with_keyed_part
from expworks.sources.tables import COLLIDER_FEATURES, load

SEED = 42


def split_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part ('train' or 'test') and hash position u of every event."""
    df = load(spark, data_dir, "collider_events").select("event_id")
    return with_keyed_part(df, "event_id", [0.8, 0.2], SEED, ["train", "test"]).select("event_id", "part", "u")


def split_random_seeded(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Row counts of a seeded random 80/20 split."""
    parts = RandomSplitter([0.8, 0.2], seed).split(load(spark, data_dir, "collider_events"))
    counted = [p.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(i).alias("part"), "n_rows")
               for i, p in enumerate(parts)]
    return counted[0].unionByName(counted[1])


def split_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """Without a splitter, train and test both hold every row."""
    train, test = NoSplitter().split(load(spark, data_dir, "eeg_segments"))
    return train.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("train").alias("part"), "n_rows").unionByName(
        test.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("test").alias("part"), "n_rows"))


def transform_all_then_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition index fitted on all rows, then the keyed split: part and index per review."""
    df = load(spark, data_dir, "drug_reviews")
    indexed = StringIndexer(inputCol="condition", outputCol="condition_idx", handleInvalid="keep").fit(df).transform(df)
    one = indexed.select("review_id", "condition_idx").distinct()
    parted = with_keyed_part(one, "review_id", [0.8, 0.2], SEED, ["train", "test"])
    return parted.select("review_id", "part", "condition_idx")


def index_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """drug_name index fitted on train rows only and applied to both parts."""
    df = with_keyed_part(load(spark, data_dir, "drug_reviews"), "review_id", [0.8, 0.2], SEED, ["train", "test"])
    model = StringIndexer(inputCol="drug_name", outputCol="drug_idx", handleInvalid="keep").fit(
        df.filter(F.col("part") == "train"))
    return model.transform(df.select("review_id", "part", "drug_name").distinct()).select(
        "review_id", "part", "drug_idx")


def standardize_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features standardised with train-row statistics (sample deviation), both parts scaled."""
    df = with_keyed_part(load(spark, data_dir, "collider_events"), "event_id", [0.8, 0.2], SEED, ["train", "test"])
    vec = VectorAssembler(inputCols=COLLIDER_FEATURES, outputCol="raw").transform(df)
    scaler = StandardScaler(inputCol="raw", outputCol="z", withMean=True, withStd=True).fit(
        vec.filter(F.col("part") == "train"))
    z = vector_to_array(F.col("z"))
    return scaler.transform(vec).select(
        "event_id", "part",
        z[COLLIDER_FEATURES.index("m_bb")].alias("z_m_bb"),
        z[COLLIDER_FEATURES.index("lepton_pt")].alias("z_lepton_pt"),
    )


def approx_useful_count_buckets(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """useful_count cut into five buckets at approximate quintiles: bucket = number of
    boundaries <= value, boundaries from one mergeable-sketch pass (rank error n/accuracy)."""
    df = load(spark, data_dir, "drug_reviews")
    bounds = df.agg(F.percentile_approx("useful_count", [0.2, 0.4, 0.6, 0.8], accuracy).alias("b")).first()["b"]
    b = F.array(*[F.lit(float(x)) for x in bounds])
    bucket = F.size(F.filter(b, lambda x: x <= F.col("useful_count").cast("double"))).cast("double")
    return df.withColumn("bucket", bucket).groupBy("bucket").agg(
        F.min("useful_count").alias("lo"), F.max("useful_count").alias("hi"), F.count(F.lit(1)).alias("n_rows"))


# DuckDB statements of the results above, over views named like the input tables.

# Keyed 80/20 split of the collision events (seed 42).
SPLIT_KEYED_SQL = """
SELECT event_id,
       CASE WHEN ('0x' || substr(md5('42:' || event_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS part,
       ('0x' || substr(md5('42:' || event_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
FROM collider_events
"""

# Without a splitter both parts are the whole table.
SPLIT_NONE_SQL = """
SELECT 'train' AS part, count(*) AS n_rows FROM eeg_segments
UNION ALL SELECT 'test', count(*) FROM eeg_segments
"""

# Condition index (fitted on all rows) and keyed part of every review.
TRANSFORM_ALL_THEN_SPLIT_SQL = """
WITH counts AS (SELECT condition, count(*) AS n FROM drug_reviews WHERE condition IS NOT NULL GROUP BY 1),
     idx AS (SELECT condition, (row_number() OVER (ORDER BY n DESC, condition) - 1)::DOUBLE AS i FROM counts),
     r AS (SELECT DISTINCT ON (review_id) review_id, condition FROM drug_reviews)
SELECT r.review_id,
       CASE WHEN ('0x' || substr(md5('42:' || r.review_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS part,
       coalesce(idx.i, (SELECT count(*) FROM counts)::DOUBLE) AS condition_idx
FROM r LEFT JOIN idx USING (condition)
"""

# drug_name index fitted on train rows only, applied to every review.
INDEX_FIT_ON_TRAIN_SQL = """
WITH t AS (SELECT *, ('0x' || substr(md5('42:' || review_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
           FROM drug_reviews),
     counts AS (SELECT drug_name, count(*) AS n FROM t WHERE u < 0.8 AND drug_name IS NOT NULL GROUP BY 1),
     idx AS (SELECT drug_name, (row_number() OVER (ORDER BY n DESC, drug_name) - 1)::DOUBLE AS i FROM counts),
     r AS (SELECT DISTINCT ON (review_id) review_id, drug_name, u FROM t)
SELECT r.review_id, CASE WHEN r.u < 0.8 THEN 'train' ELSE 'test' END AS part,
       coalesce(idx.i, (SELECT count(*) FROM counts)::DOUBLE) AS drug_idx
FROM r LEFT JOIN idx USING (drug_name)
"""

# Two collision features standardised with train-row mean and sample deviation.
STANDARDIZE_FIT_ON_TRAIN_SQL = """
WITH t AS (SELECT *, ('0x' || substr(md5('42:' || event_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
           FROM collider_events),
     s AS (SELECT avg(m_bb) AS mb, stddev_samp(m_bb) AS sb, avg(lepton_pt) AS ml, stddev_samp(lepton_pt) AS sl
           FROM t WHERE u < 0.8)
SELECT event_id, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS part,
       CASE WHEN sb = 0 THEN 0.0 ELSE (m_bb - mb) / sb END AS z_m_bb,
       CASE WHEN sl = 0 THEN 0.0 ELSE (lepton_pt - ml) / sl END AS z_lepton_pt
FROM t, s
"""


def leakage(rows: DataFrame, key: str, answer: str, match: list) -> DataFrame:
    """(test_rows, leaked_rows, answered_rows, leaked_share): test rows that match a training row in
    ``match``, and those where all such training rows carry the row's own answer.

    Both sides are counted per distinct match first, so a value in many rows is joined once."""
    u = key_unit(F.col(key), 42)
    told = rows.select((u < 0.8).alias("train"), F.struct(*match).alias("m"), F.col(answer).alias("answer"))
    train = told.filter("train").groupBy("m").agg(F.min("answer").alias("low"), F.max("answer").alias("high"))
    test = told.filter("not train").groupBy("m", "answer").agg(F.count(F.lit(1)).alias("n"))
    found = test.join(train, "m", "left")
    known = F.col("low").isNotNull()
    own = known & (F.col("low") == F.col("answer")) & (F.col("high") == F.col("answer"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in
            (("test_rows", F.col("n")), ("leaked_rows", F.when(known, F.col("n"))), ("answered_rows", F.when(own, F.col("n"))))]
    return found.agg(*sums).withColumn("leaked_share", F.when(F.col("test_rows") > 0, F.col("leaked_rows") / F.col("test_rows")))


def test_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of each experiment's split whose answer could be looked up among the training rows."""
    from functools import reduce

    tables = {
        "eeg_segments": ("segment_id", "y", [F.substring_index("segment_id", "-", 1)]),
        "drug_reviews": ("review_id", "rating", ["review"]),
        "collider_events": ("event_id", "label", COLLIDER_FEATURES),
        "url_vectors": ("url_id", "label", ["feat_idx", "feat_val"]),
    }
    found = [leakage(load(spark, data_dir, name), *how).select(F.lit(name).alias("table_name"), "*") for name, how in tables.items()]
    return reduce(DataFrame.unionByName, found)
