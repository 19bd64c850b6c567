"""Nearest neighbours of dense vectors, searched in cells around learned centres.

Every row belongs to the cell of its closest centre. A row is compared with the rows of the
few cells closest to it, so the work grows with n * sqrt(n) instead of n * n. Cells of any
size are cut into blocks, and a task compares one block of seekers with one block of members.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from expworks.functions.keyed import key_unit
from expworks.functions.shipping import ship_by_value
from expworks.session import work_root

MAX_CELLS = 16_384
BATCH = 1024


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def cells_to_search(order: np.ndarray, others: np.ndarray, wanted: int, probes: int) -> np.ndarray:
    """Cells of one row, closest first: as many as hold ``probes`` cells with enough rows of other groups.

    ``others`` counts these rows in every cell. Cells without any are passed over; those with
    fewer than wanted are searched on the way, but do not count.
    """
    order = order[others[order] > 0]
    full = others[order] >= wanted
    return order[np.cumsum(full) - full < probes]


def nearest_neighbours(rows: DataFrame, key: str, group: str, features: list[str], wanted: int = 5, probes: int = 8,
                       sample_rows: int = 100_000, block_rows: int = 2000, seed: int = 1) -> DataFrame:
    """(key, neighbour, distance): the closest rows of other groups by Euclidean distance.

    ``key`` is unique; rows with a missing feature take no part. The distance of a pair is exact;
    a closer row is missed when its cell is not among the ``probes`` cells searched. Every row gets
    ``wanted`` neighbours if other groups have that many rows. The centres, sqrt(n) of them up to
    MAX_CELLS, are learned from at most about ``sample_rows`` rows; all rows are placed and searched.
    """
    spark = rows.sparkSession
    work_root(spark)
    kind = rows.schema[key].dataType.simpleString()
    vector = F.array(*[F.col(f).cast("double") for f in features])
    points = rows.dropna(subset=[key, *features]).select(
        F.col(key).alias("key"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("grp"), vector.alias("vector"))
    total = points.count()
    if total == 0:
        return spark.createDataFrame([], f"key {kind}, neighbour {kind}, distance double")
    sample = points.filter(key_unit("key", seed) < min(1.0, sample_rows / total)).select(array_to_vector("vector").alias("features"))
    cells = min(MAX_CELLS, max(2, math.ceil(math.sqrt(total))))
    centres = np.array(KMeans(k=cells, maxIter=10, seed=seed).fit(sample).clusterCenters())

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        parts = [squared_distances(np.stack(vectors[i:i + BATCH]), centres).argmin(1) for i in range(0, len(vectors), BATCH)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="int32")

    placed = points.withColumn("cell", home("vector")).checkpoint()
    held = placed.groupBy("cell", "grp").agg(F.count(F.lit(1)).alias("own"))
    sizes = held.groupBy("cell").agg(F.sum("own").alias("size"))
    size = np.zeros(len(centres), np.int64)
    for r in sizes.collect():
        size[r["cell"]] = r["size"]
    # A cell in which a group leaves too few rows to others. Apart from cells of fewer than
    # 2 * wanted rows, only one group can do so, which bounds this list by the cells.
    filled: dict[str, list[tuple[int, int]]] = {}
    for r in held.join(F.broadcast(sizes), "cell").filter(F.col("size") - F.col("own") < wanted).collect():
        filled.setdefault(r["grp"], []).append((r["cell"], r["size"] - r["own"]))

    @F.pandas_udf("array<int>")
    def near(vectors: pd.Series, groups: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(vectors), BATCH):
            orders = squared_distances(np.stack(vectors[i:i + BATCH]), centres).argsort(1, kind="stable")
            for order, own in zip(orders, groups[i:i + BATCH]):
                others = size.copy()
                for cell, left in filled.get(own, ()):
                    others[cell] = left
                out.append(cells_to_search(order, others, wanted, probes).astype(np.int32))
        return pd.Series(out, dtype=object)

    seekers = placed.select("key", "grp", "vector", near("vector", "grp").alias("near")).checkpoint()
    asked = seekers.select(F.explode("near").alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("asked"))
    blocks = F.broadcast(sizes.join(asked, "cell").select(
        "cell", F.ceil(F.col("size") / block_rows).alias("members"), F.ceil(F.col("asked") / block_rows).alias("seekers")))

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return side.join(blocks, "cell").withColumn(f"{own}_block", F.pmod(F.xxhash64(side.columns[0]), own)).withColumn(
            f"{other}_block", every).select("cell", "members_block", "seekers_block", *side.columns[:3])

    def compare(seeking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(seeking) or not len(members):
            return pd.DataFrame({"key": [], "neighbour": [], "distance": []})
        a, b = np.stack(seeking["vector"]), np.stack(members["member_vector"])
        far = squared_distances(a, b)
        far[seeking["grp"].to_numpy()[:, None] == members["member_grp"].to_numpy()] = np.inf
        best = np.argpartition(far, wanted - 1, 1)[:, :wanted] if len(b) > wanted else np.tile(np.arange(len(b)), (len(a), 1))
        row = np.repeat(np.arange(len(a)), best.shape[1])
        column = best.ravel()
        kept = np.isfinite(far[row, column])
        row, column = row[kept], column[kept]
        return pd.DataFrame({"key": seeking["key"].to_numpy()[row], "neighbour": members["member"].to_numpy()[column],
                             "distance": np.sqrt(((a[row] - b[column]) ** 2).sum(1))})

    on = "cell", "members_block", "seekers_block"
    looking = spread(seekers.select("key", "grp", "vector", F.explode("near").alias("cell")), "seekers", "members")
    members = spread(placed.toDF("member", "member_grp", "member_vector", "cell"), "members", "seekers")
    found = looking.groupBy(*on).cogroup(members.groupBy(*on)).applyInPandas(
        compare, f"key {kind}, neighbour {kind}, distance double")
    place = F.row_number().over(Window.partitionBy("key").orderBy("distance", "neighbour"))
    return found.withColumn("_place", place).filter(F.col("_place") <= wanted).drop("_place")


ship_by_value(__name__)
