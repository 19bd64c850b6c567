"""Positions and running totals of rows within groups, computed without putting a group in one task.

A window partitioned by the group would hold a whole group in one task. Here the
rows are range-partitioned by (group, order) with a distributed sort, each sorted
partition numbers its own rows, and a small table of per-partition counts gives
each partition's offset within every group it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from expworks.session import work_root


def position_in_group(df: DataFrame, group: str, order: list[Column], out: str = "pos") -> DataFrame:
    """Add `out`: 0-based position of each row within its group under `order`
    (ties must be broken by the order columns for positions to be deterministic).

    The offsets table has one row per (sorted partition, group) pair, at most
    partitions + groups rows, and is broadcast; this suits a few large groups (such
    as the columns of a category index), not millions of small ones, for which a
    window partitioned by the group is the better plan."""
    work_root(df.sparkSession)
    # Kept once: sorting again could place the partition bounds differently.
    sorted_df = df.orderBy(F.col(group), *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(*order)) - 1)
    sizes = sorted_df.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", group, "_offset")
    return local.join(F.broadcast(offsets), ["_part", group]).withColumn(
        out, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")


def running_total(df: DataFrame, group: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of a group up to this one, by ascending `order`.

    `order` must be unique within a group. Each sorted partition adds up its own rows; what
    earlier partitions hold of a group comes from a table of one row per (partition, group).
    """
    work_root(df.sparkSession)
    # Kept once: sorting again could place the partition bounds differently.
    placed = df.orderBy(*group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = placed.withColumn("_local", F.sum(value).over(Window.partitionBy("_part", *group).orderBy(order)))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part", *group).agg(F.sum(value).alias("_sum")).withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    joined = local.join(offsets.drop("_sum"), ["_part", *group])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")
