"""Gapless numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.runtime import checkpointed


def number_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of every ``group`` value from 0, without gaps, in column ``name``.

    The rows are materialised first, so their partitions are fixed.  Each
    (group, partition) pair is numbered on its own and shifted by the rows of
    the group in earlier partitions.  A group may therefore hold most of the
    table: no task sees more of it than one partition.  Rows with a null group
    form a group of their own.
    """
    fixed = checkpointed(rows).select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__row"),
    )
    earlier = Window.partitionBy("__group").orderBy("__part_of").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        fixed.groupBy(F.col(group).alias("__group"), F.col("__part").alias("__part_of"))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select("__group", "__part_of", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "__part").orderBy("__row"))
    return (
        fixed.withColumn("__inside", inside)
        .join(before, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__part_of")))
        .withColumn(name, F.col("__before") + F.col("__inside") - 1)
        .drop("__part", "__row", "__group", "__part_of", "__before", "__inside")
    )
