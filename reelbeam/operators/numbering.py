"""Global running numbers without funnelling every row through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbeam.session import materialize

_ROW_BITS = 33


def running_number(df: DataFrame, order: Sequence[str], name: str = "number", partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in ``order`` (which must be a unique key), without gaps.

    Rows are range-partitioned and sorted on the order key, so every task holds one
    contiguous slice of similar size even when many rows share a day or a client.
    The slice and row position come from monotonically_increasing_id (slice index in
    the upper bits); the sorted slices are written once to the shared checkpoint
    folder so that the slice numbering is fixed before it is counted. Per-slice counts
    (one row per slice, bounded by the partition count) give each slice its offset,
    which is broadcast back.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ids = F.monotonically_increasing_id()
    sliced = ranged.withColumn("_id", ids).withColumns(
        {
            "_slice": F.shiftright(F.col("_id"), _ROW_BITS).cast("int"),
            "_row": F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    ).drop("_id")
    sliced = materialize(sliced, "running_number")
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_slice",
        (F.sum("_n").over(_slice_window()) - F.col("_n")).alias("_offset"),
    )
    out = sliced.join(F.broadcast(offsets), "_slice")
    return out.withColumn(name, (F.col("_offset") + F.col("_row") + F.lit(1)).cast("bigint")).drop("_slice", "_row", "_offset")


def _slice_window():
    from pyspark.sql import Window

    return Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def numbered(df: DataFrame, column: str) -> DataFrame:
    """(``column``, ``column``_number): each different value once, with a number that orders as the
    values do. Numbers have gaps; nulls are numbered as a value. ``df`` is read twice: pass a written table.
    """
    ordered = df.select(column).distinct().repartitionByRange(column).sortWithinPartitions(column)
    return materialize(ordered.withColumn(f"{column}_number", F.monotonically_increasing_id()), "numbered")
