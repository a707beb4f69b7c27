"""Per-key comparisons along arrival order that stay balanced when one key is hot.

A window partitioned by the key alone would put a hot key's whole history (one
sensor can send a large share of all messages) into one task. Instead the rows are
sorted by key and arrival over all tasks and cut into slices of at most
``rows_per_slice`` rows, whatever times they span. Work inside a slice is a window over
(key, slice); what a slice needs from its predecessors (the running maximum, the last
value) comes from a small per-(key, slice) summary, carried forward with a window over
the slices of one key, and joined back on (key, slice).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeam.session import materialize

ROWS_PER_SLICE = 1_000_000
#: The low bits of a monotonically increasing id number the rows of one task.
ROW_BITS = 33


def _sliced(df: DataFrame, key: str, order: Sequence[str], rows_per_slice: int) -> DataFrame:
    """The input with its slice, numbered along (key, order).

    The input is written to the shared checkpoint folder before it is sorted, because
    finding the sort's ranges reads it once more, and the slices are written because both
    their summary and the window inside them must see the same numbers.
    """
    ordered = materialize(df, "arrivals").repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    row = F.monotonically_increasing_id()
    placed = ordered.withColumn("_slice", row).withColumn(
        "_slice", F.col("_slice") - F.col("_slice").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) % F.lit(rows_per_slice)
    )
    return materialize(placed, "arrival_slices")


def max_before(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``out`` = the maximum of ``value`` over rows of the same key strictly earlier
    in ``order`` (null for the first). ``order`` must be unique within the key."""
    sliced = _sliced(df, key, order, rows_per_slice)
    summary = sliced.groupBy(key, "_slice").agg(F.max(value).alias("_smax"))
    over_slices = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(key, "_slice", F.max("_smax").over(over_slices).alias("_prior"))
    joined = sliced.join(carried, [key, "_slice"])
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(out, F.greatest(F.col("_prior"), F.max(value).over(in_slice))).drop("_slice", "_prior")


def previous_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same key in ``order`` (null for
    the first). ``value`` must be non-null and ``order`` unique within the key."""
    sliced = _sliced(df, key, order, rows_per_slice)
    last = sliced.groupBy(key, "_slice").agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_slast")
    )
    over_slices = Window.partitionBy(key).orderBy("_slice")
    carried = last.select(key, "_slice", F.lag("_slast").over(over_slices).alias("_carry"))
    joined = sliced.join(carried, [key, "_slice"])
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order)
    return joined.withColumn(out, F.coalesce(F.lag(value).over(in_slice), F.col("_carry"))).drop("_slice", "_carry")


def running_sum(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``out`` = the sum of ``value`` over rows of the same key up to and including
    this one in ``order`` (which must be unique within the key)."""
    sliced = _sliced(df, key, order, rows_per_slice)
    totals = sliced.groupBy(key, "_slice").agg(F.sum(value).alias("_ssum"))
    over_slices = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_slice", F.coalesce(F.sum("_ssum").over(over_slices), F.lit(0)).alias("_before"))
    joined = sliced.join(carried, [key, "_slice"])
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn(out, F.col("_before") + F.sum(value).over(in_slice)).drop("_slice", "_before")
