"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeam.llm.text import word_count
from reelbeam.session import materialize

#: Weights given to the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this on average, and no document either.
MAX_REPEATS = 3
#: Documents rounded together by one task, and how many groups' residuals meet in the next.
GROUP_ROWS = 50_000
FAN_IN = 256


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: shares of the total by weight.

    Targets stop at ``max_repeats`` times their source's size and the excess is shared again
    by weight until none is above. In the order of limit over weight the limited sources
    come first, so one pass of running sums finds the final share. There is one row per
    source, not per document, so a single ordered window is small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_ratio", "_place").rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumns({"_place": place, "_w": weight}).withColumns(
        {"_limit": F.col("source_size") * F.lit(float(max_repeats)), "_ratio": F.col("source_size") * max_repeats / F.col("_w")}
    )
    shared = ranked.withColumn(
        "_share",
        (F.sum(F.col("source_size")).over(everything) - F.coalesce(F.sum("_limit").over(by_limit), F.lit(0.0)))
        / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(by_limit), F.lit(0.0))),
    ).withColumn("_limited", F.col("_ratio") <= F.col("_share"))
    first_free = F.when(~F.col("_limited"), F.struct("_ratio", "_place"))
    share = F.min_by("_share", first_free).over(everything)
    return shared.withColumn(
        "target", F.when(F.col("_limited"), F.col("_limit")).otherwise(F.col("_w") * share)
    ).select("source", "source_size", "target")


def pivotal_round(part: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round the copy probabilities ``part`` so that the words they stand for stay the same.

    Two open documents pass words between each other until one of them becomes 0 or 1; the
    direction is drawn so that every probability keeps its expectation. Returns the new
    values and the index of the one document left open, or -1.
    """
    part, draws, open_ = part.copy(), rng.random(len(part)), -1
    for j in np.flatnonzero((part > 0) & (part < 1)):
        if open_ < 0:
            open_ = j
            continue
        i = open_
        up = min((1 - part[i]) * size[i], part[j] * size[j])  # words that may move from j to i
        down = min(part[i] * size[i], (1 - part[j]) * size[j])
        moved = up if draws[j] * (up + down) < down else -down
        part[i] += moved / size[i]
        part[j] -= moved / size[j]
        for k in (i, j):
            part[k] = 0.0 if part[k] < 1e-9 else 1.0 if part[k] > 1 - 1e-9 else part[k]
        open_ = i if 0 < part[i] < 1 else j if 0 < part[j] < 1 else -1
    return part, open_


def _rounder(level: int, seed: int, last: bool):
    """Rounds one group of open documents, source by source; on the last level the remaining
    document of each source is drawn by its own probability."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["source", "_row", "size"], na_position="last", kind="stable").reset_index(drop=True)
        part, done = group["_part"].to_numpy(copy=True), np.ones(len(group), dtype=bool)
        rng = np.random.default_rng([seed, level, int(group["_group"].iloc[0])])
        for rows in group.groupby("source", dropna=False, sort=False).indices.values():
            part[rows], left = pivotal_round(part[rows], group["size"].to_numpy()[rows], rng)
            if left >= 0 and last:
                part[rows[left]] = float(rng.random() < part[rows[left]])
            elif left >= 0:
                done[rows[left]] = False
        return group.assign(_part=part, _done=done)

    return run


def mix_sources(
    docs: DataFrame,
    key: str,
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 20,
    carry: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target.

    Returns ``key``, the columns in ``carry``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies``. Every document of a source has the same expected copies,
    target over size; the whole part is taken as it is and the rest is rounded by passing
    words between documents. Documents are dealt to groups by the hash of their key, so a
    source of any size is spread; each group leaves at most one open document per source,
    and these meet in the next level of a tree until one group is left. A source's words
    miss its target by less than one document. Null sources form a source of their own;
    documents without words are never taken. The same rows, keys and seed give the same mix.
    """
    spark = docs.sparkSession
    sized = materialize(
        docs.select(
            F.col(key).alias("_key"),
            F.struct(*carry).alias("_carry") if carry else F.lit(None).cast("int").alias("_carry"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "mix_sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumn(
        "_expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    )
    joined = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    groups = max(1, -(-sized.count() // GROUP_ROWS))
    part = F.when(F.col("size") > 0, F.col("_expected") - F.floor("_expected")).otherwise(F.lit(0.0))
    level_rows = joined.select(
        "_key", "_carry", "d.source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.floor("_expected")).otherwise(F.lit(0)).cast("int").alias("_whole"),
        part.alias("_part"),
        F.xxhash64("_key", F.lit(seed)).alias("_row"),
        F.pmod(F.xxhash64("_key"), F.lit(groups)).alias("_group"),
    )
    decided, level = [], 0
    while True:
        last = groups == 1
        schema = level_rows.withColumn("_done", F.lit(True)).schema
        rounded = materialize(level_rows.groupBy("_group").applyInPandas(_rounder(level, seed, last), schema), "mix_level")
        decided.append(rounded.where("_done"))
        if last:
            break
        groups, level = -(-groups // FAN_IN), level + 1
        level_rows = rounded.where("NOT _done").drop("_done").withColumn("_group", F.floor(F.col("_group") / FAN_IN))
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out.select(
        F.col("_key").alias(key),
        *[F.col("_carry")[c].alias(c) for c in carry],
        "source", "size", "source_size", "target",
        (F.col("_whole") + F.round("_part").cast("int")).alias("copies"),
    )
