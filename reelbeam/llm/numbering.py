"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeam.session import materialize


def gapless_slots(df: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """Number the rows of every ``group`` from 0 without gaps, in no particular order.

    No group is brought together: every task numbers its own rows of a group, and the
    counts per task and group, far fewer than rows, give each task its first number.
    ``group`` must have few values per task and no nulls.
    """
    placed = materialize(
        df.sortWithinPartitions(group).withColumns(
            {"_id": F.monotonically_increasing_id(), "_task": F.spark_partition_id()}
        ),
        "gapless_slots",
    )
    counts = placed.groupBy(group, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_task", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.join(starts, [group, "_task"]).withColumn(name, F.col("_start") + F.col("_id") - F.col("_first")).drop(
        "_id", "_task", "_first", "_start"
    )
