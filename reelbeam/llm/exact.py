"""Exact deduplication with a split for heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeam.llm.text import lower_ascii
from reelbeam.session import materialize

#: A digest that holds more than this share of all rows is treated as a heavy hitter.
FREQUENT_SHARE = 1 / 1024


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    frequent_share: float = FREQUENT_SHARE,
) -> DataFrame:
    """Which row of every group of equal texts stays: the one with the largest id.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.
    Returns one row per input row: the id, the columns named in ``carry``, ``keep_id`` (id of
    the row that stays), ``group_size``, ``kept`` and ``text_sha256``. Rows that share the
    largest id (or have only null ids) are told apart, so exactly one row of a group is kept.
    An empty table gives an empty result; other columns are ignored.

    A Misra-Gries pass over the digests finds every digest above ``frequent_share`` (at most
    1 / share candidates). The candidates' winners are aggregated exactly, with map-side
    partial results, and broadcast: rows of large groups are decided where they lie. Only
    the remaining digests, none of which holds more than that share, are shuffled.
    """
    digests = materialize(
        docs.select(
            F.col(id_col).alias("_id"),
            F.struct(*carry).alias("_carry") if carry else F.lit(None).cast("int").alias("_carry"),
            F.sha2(lower_ascii(F.col(text_col)), 256).alias("_digest"),
            F.monotonically_increasing_id().alias("_uid"),
        ),
        "exact_digests",
    )
    order = F.struct(F.col("_id"), F.col("_uid"))
    # Which digests are candidates depends on the order of partial results. They are written, so
    # that both branches below split the rows at the same ones.
    candidates = materialize(
        digests.stat.freqItems(["_digest"], frequent_share).select(F.explode("_digest_freqItems").alias("_digest")), "frequent_digests"
    )
    winners = (
        digests.join(F.broadcast(candidates), "_digest", "left_semi")
        .groupBy("_digest")
        .agg(F.max(order).alias("_best"), F.count(F.lit(1)).alias("_n"))
    )
    frequent = digests.join(F.broadcast(winners), "_digest")
    group = Window.partitionBy("_digest")
    rest = digests.join(F.broadcast(candidates), "_digest", "left_anti").select(
        "_digest", "_id", "_carry", "_uid", F.max(order).over(group).alias("_best"), F.count(F.lit(1)).over(group).alias("_n")
    )
    return frequent.unionByName(rest).select(
        F.col("_id").alias(id_col),
        *[F.col("_carry")[c].alias(c) for c in carry],
        F.col("_best._id").alias("keep_id"),
        F.col("_n").alias("group_size"),
        (F.col("_uid") == F.col("_best._uid")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )
