"""Shards of nearly equal bytes that keep equal texts together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbeam.llm.numbering import gapless_slots
from reelbeam.session import materialize

#: Bytes that every record takes besides its text.
RECORD_OVERHEAD = 8
#: log2 of the number of runs into which the ordered groups are summed before cutting.
RUN_BITS = 16
#: Runs near a possible cut are split by this many further bits of the hash at a time.
SPLIT_BITS = 6
#: Runs on either side of a possible cut that are split with it.
NEAR_RUNS = 16


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where to cut ``sizes`` into ``shards`` contiguous parts so that the largest sum is least.

    The smallest feasible capacity is found by binary search; a capacity is feasible if
    filling parts greedily from the left uses no more than ``shards`` of them. Returns the
    first index of parts 1 to shards - 1. Greedy filling leaves the last parts short, so
    each cut goes as near to its even share as the capacity allows.
    """
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    last = len(ends) - 1

    def reach(start: int, capacity: int) -> int:
        return int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1

    def feasible(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == last

    low, high = int(max(sizes, default=0)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)

    earliest, at = [], last  # the least cut from which the rest still fits
    for _ in range(shards - 1):
        at = int(np.searchsorted(ends, ends[at] - low, side="left"))
        earliest.append(at)
    cuts, at = [], 0
    for k, least in enumerate(reversed(earliest), start=1):
        even = ends[-1] * k / shards
        near = int(np.searchsorted(ends, even))
        near -= near > 0 and even - ends[near - 1] < ends[near] - even
        at = min(max(near, least, at), reach(at, low))
        cuts.append(at)
    return np.array(cuts, dtype=np.int64)


def runs_to_split(sizes: np.ndarray, divisible: np.ndarray, shards: int) -> np.ndarray:
    """The ``divisible`` runs on which the least capacity of ``shards`` parts still depends.

    If these runs could be cut at any byte, the least capacity would be a lower bound for
    that of their groups. Where cuts between runs reach that bound, none needs splitting.
    """
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    total = int(ends[-1])

    def filled(capacity: int, anywhere: bool) -> list[int]:
        """The bytes before the end of each part, filled greedily from the left."""
        at, out = 0, []
        for _ in range(shards):
            at = min(at + capacity, total)
            run = int(np.searchsorted(ends, at, side="right")) - 1
            if at < total and not (anywhere and divisible[run]):
                at = int(ends[run])
            out.append(at)
        return out

    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if filled(middle, True)[-1] == total else (middle + 1, high)
    if filled(low, False)[-1] == total:
        return np.array([], dtype=np.int64)
    cut = np.searchsorted(ends, [at for at in filled(low, True) if at < total], side="right") - 1
    near = np.unique(np.clip(cut[:, None] + np.arange(-NEAR_RUNS, NEAR_RUNS + 1), 0, len(sizes) - 1))
    return near[divisible[near]]


def shard_by_bytes(
    docs: DataFrame, shards: int, text_col: str = "text", carry: Sequence[str] = ("doc_id",), run_bits: int = RUN_BITS
) -> DataFrame:
    """The columns in ``carry`` with ``size``, ``shard`` and ``slot`` (gapless from 0 in its shard).

    A record's size is the UTF-8 bytes of its text (null: none) plus 8. Equal texts form an
    atomic group and share a shard; groups are ordered by the hash of their text, and the
    largest shard is as small as cuts between them allow. Their sizes are summed into at most
    2 ** ``run_bits`` contiguous runs, of which only those near a cut are split further, so
    that what the driver cuts has a fixed bound at any table size. A group larger than an even
    share makes its shard that much larger. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = materialize(
        docs.select(
            F.struct(*carry).alias("_carry"),
            (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("bigint").alias("size"),
            F.xxhash64(text).alias("_hash"),
        ),
        "shard_sizes",
    )

    def summed(rows: DataFrame, bits: int) -> pd.DataFrame:
        run = F.shiftright("_hash", 64 - bits).alias("run")
        sums = rows.groupBy(run).agg(F.sum("size").alias("bytes"), F.min("_hash").alias("first"), F.max("_hash").alias("last"))
        return sums.toPandas().assign(bits=bits)

    runs = summed(sized, run_bits).sort_values("first", ignore_index=True)
    while len(split := runs_to_split(runs["bytes"].to_numpy(), (runs["first"] < runs["last"]).to_numpy(), shards)):
        parts = [runs.drop(index=split)]
        for bits, own in runs.loc[split].groupby("bits"):
            inside = F.shiftright("_hash", 64 - int(bits)).isin(own["run"].tolist())
            parts.append(summed(sized.where(inside), min(int(bits) + SPLIT_BITS, 64)))
        runs = pd.concat(parts).sort_values("first", ignore_index=True)
    cuts = minimax_cuts(runs["bytes"].to_numpy(), shards)
    bounds = [int(runs["first"].iloc[c]) for c in cuts if c < len(runs)]
    shard = sum(((F.col("_hash") >= F.lit(b)).cast("int") for b in bounds), F.lit(0))
    placed = gapless_slots(sized.select("_carry", "size", shard.alias("shard")), "shard", "slot")
    return placed.select(*[F.col("_carry")[c].alias(c) for c in carry], "size", "shard", "slot")
