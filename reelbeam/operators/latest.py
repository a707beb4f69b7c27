"""Latest record per key and newest-N logs, in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is greatest in ``order``.

    A single hash aggregate with max_by, so a hot key is reduced map-side before the
    shuffle. The same expression works on a stream.
    """
    rec = F.struct(*[F.col(c) for c in values])
    agg = df.groupBy(*keys).agg(F.max_by(rec, F.struct(*[F.col(c) for c in order])).alias("_latest"))
    return agg.select(*keys, *[F.col("_latest")[c].alias(c) for c in values])


def last_n(df: DataFrame, order: Sequence[str], n: int, position: str = "position") -> DataFrame:
    """The last ``n`` rows in ``order``, numbered from 1 for the newest.

    The limit runs as a distributed partial top-k; the numbering then sees only n rows.
    """
    desc = [F.col(c).desc() for c in order]
    newest = df.orderBy(*desc).limit(n)
    w = Window.orderBy(*desc)
    return newest.withColumn(position, F.row_number().over(w))


def last_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, position: str = "position") -> DataFrame:
    """The last ``n`` rows of every key, position 1 for the newest."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= F.lit(n))
