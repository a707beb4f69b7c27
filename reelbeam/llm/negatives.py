"""Hard negatives: close vectors of another label, found exactly by shared candidate lists.

Anchors that point the same way form a cluster. For each cluster, candidates are sorted once by
an upper bound on their inner product with any member: a vector of length ``r`` at the angle
``a`` to the cluster's centre can't be nearer to a member than ``a`` less the cluster's widest
angle. Every member walks this list and stops for good where the bound proves that no later
candidate can enter its result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbeam.session import materialize

#: A task compares at most about this many anchors with at most about this many candidates.
ANCHOR_BLOCK = 50_000
CANDIDATE_BLOCK = 200_000
#: Anchors of a cluster, on average, and candidates read from a list at a time.
CLUSTER_SIZE = 64
STEP = 2048
#: Rounding can't lift an inner product over its bound by more than this share.
MARGIN = 1e-6
_FOUND = "anchor bigint, want int, id bigint, score bigint"
_LEAST = np.iinfo(np.int64).min


def quantised(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, v) with whole-numbered components; rows that can't take part are left out."""
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("bigint"))
    one = F.min(F.struct(F.col(label_col).cast("bigint").alias("label"), whole.alias("v")))
    return rows.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(one.alias("r")).select("id", "r.label", "r.v")


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, filled up with zeros to ``width``."""
    lists = table.column("v").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _clusters(vectors: np.ndarray) -> np.ndarray:
    """A cluster number for each vector: a few rounds of k-means over directions."""
    rng = np.random.default_rng(5)
    centres = vectors[rng.permutation(len(vectors))[: max(1, len(vectors) // CLUSTER_SIZE)]]
    for _ in range(4):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return np.argmax(vectors @ centres.T, axis=1)


def _angles(unit: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit @ centre, -1, 1))


class Candidates:
    """A block of candidates in order of id, so that position breaks ties between scores."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by("id")
        self.ids = table.column("id").to_numpy()
        self.labels = table.column("label").to_numpy()
        self.vectors = _matrix(table, width)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.units = self.vectors / np.where(self.norms > 0, self.norms, 1)[:, None]


def _walk(members: np.ndarray, norms: np.ndarray, anchors: pa.Table, pool: Candidates, bounds: np.ndarray, order: np.ndarray, same_label: bool, k: int):
    """For each member and each of its score ranges, the ``k`` best candidates of the pool.

    Returns (member, range, candidate, score) arrays.
    """
    ids, labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    lows, highs = (np.stack(anchors.column(c).combine_chunks().to_numpy(zero_copy_only=False)) for c in ("lows", "highs"))
    n, ranges = lows.shape
    best = np.full((n, ranges, k), _LEAST)  # score and position in one number, worst first
    size = len(pool.ids)
    active = np.arange(n)
    for at in range(0, len(order), STEP):
        # The least score that could still enter one of a member's ranges.
        worst = best[active, :, 0]
        needed = np.maximum(lows[active], np.where(worst == _LEAST, _LEAST, worst // size))
        reach = bounds[order[at]] * norms[active] * (1 + MARGIN) + MARGIN
        active = active[reach >= np.where(lows[active] > highs[active], np.iinfo(np.int64).max, needed).min(axis=1)]
        if not len(active):
            break
        part = order[at : at + STEP]
        scores = np.rint(members[active] @ pool.vectors[part].T).astype(np.int64)
        allowed = (labels[active][:, None] == pool.labels[part]) == same_label
        allowed &= ids[active][:, None] != pool.ids[part]
        keys = scores * size + (size - 1 - part)
        for r in range(ranges):
            inside = allowed & (scores >= lows[active, r, None]) & (scores <= highs[active, r, None])
            some = np.flatnonzero(inside.any(axis=1))
            if len(some):
                merged = np.concatenate([best[active[some], r], np.where(inside[some], keys[some], _LEAST)], axis=1)
                best[active[some], r] = np.sort(np.partition(merged, -k, axis=1)[:, -k:], axis=1)
    member, which, slot = np.nonzero(best != _LEAST)
    keys = best[member, which, slot]
    return member, which, size - 1 - keys % size, keys // size


def nearest_in_ranges(anchors: DataFrame, candidates: DataFrame, same_label: bool, k: int, width: int) -> DataFrame:
    """For every anchor and each of its score ranges, the ``k`` best candidates by inner product.

    ``anchors`` (id, label, v, lows, highs) names the ranges, ends included; ``candidates``
    (id, label, v) must have ``same_label`` or not. Returns (anchor, want, id, score, rank) with
    ``want`` the range's position. Blocks of anchors meet blocks of candidates, each pair in a
    task of its own, and pass on at most ``k`` rows per range.
    """
    spark = anchors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_anchors, n_candidates = anchors.count(), candidates.count()
    a, c = -(-n_anchors // ANCHOR_BLOCK) or 1, max(-(-n_candidates // CANDIDATE_BLOCK), min(tasks, -(-n_candidates // STEP))) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", F.pmod(F.xxhash64("id"), F.lit(a)).cast("int").alias("a")).select("*", every(c).alias("c"))
    right = candidates.select("*", F.pmod(F.xxhash64("id"), F.lit(c)).cast("int").alias("c")).select("*", every(a).alias("a"))

    def compare(near: pa.Table, others: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[], [], [], []]
        if near.num_rows and others.num_rows:
            pool, vectors = Candidates(others, width), _matrix(near, width)
            norms = np.linalg.norm(vectors, axis=1)
            units = vectors / np.where(norms > 0, norms, 1)[:, None]
            cluster = _clusters(units)
            for number in np.unique(cluster):
                rows = np.flatnonzero(cluster == number)
                centre = units[rows].sum(axis=0)
                centre /= np.linalg.norm(centre) or 1
                widest = _angles(units[rows], centre).max() + MARGIN
                bounds = pool.norms * np.cos(np.maximum(0, _angles(pool.units, centre) - widest))
                order = np.argsort(-bounds, kind="stable")
                member, want, found, score = _walk(vectors[rows], norms[rows], near.take(rows), pool, bounds, order, same_label, k)
                for column, values in zip(columns, (near.column("id").to_numpy()[rows[member]], want, pool.ids[found], score), strict=True):
                    column.append(values)
        anchor, want, found, score = (np.concatenate([*x, np.zeros(0, dtype=np.int64)]).astype(np.int64) for x in columns)
        return pa.table({"anchor": anchor, "want": want.astype(np.int32), "id": found, "score": score})

    pairs = left.groupBy("a", "c").cogroup(right.groupBy("a", "c")).applyInArrow(compare, _FOUND)
    best = Window.partitionBy("anchor", "want").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives for every pair of an anchor and one of its nearest positives.

    Components become whole numbers (``scale`` times the value, rounded down) and a score is
    their inner product, so results are exact and equal on every run. An anchor (``is_anchor``,
    over the input's columns) has as positives its ``positives`` best other rows of the same
    label. Each pair gets the ``negatives`` best rows of other labels whose score lies between
    the two ``percent`` of the positive's: near enough to be hard, not so near that the label
    is in doubt. Equal scores go by the smaller id. Returns anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part.
    Rows that share an id count once, with the least label and vector; shorter vectors are filled
    up with zeros. An empty table gives an empty result; other columns are ignored. Inner
    products must stay below 2 ** 45, which holds for components up to a thousand.
    """
    rows = materialize(quantised(vectors, id_col, label_col, vector_col, scale), "vectors")
    chosen = vectors.where(is_anchor & F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id")).distinct()
    anchors = materialize(rows.join(chosen, "id", "left_semi"), "anchors")
    width = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    any_score = anchors.withColumns({"lows": F.array(F.lit(_LEAST)), "highs": F.array(F.lit(np.iinfo(np.int64).max))})
    near = materialize(nearest_in_ranges(any_score, rows, True, positives, width), "positives")
    least, most = percent
    of_positive = F.struct("rank", F.ceil(F.col("score") * least / 100).alias("low"), F.floor(F.col("score") * most / 100).alias("high"))
    ranges = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(of_positive)).alias("r"))
    # Anchors with fewer positives get ranges that hold no score.
    filled = lambda values, empty: F.slice(F.concat(values, F.array_repeat(F.lit(empty).cast("bigint"), positives)), 1, positives)
    bounded = anchors.join(ranges, "id").select("id", "label", "v", filled(F.col("r.low"), 1).alias("lows"), filled(F.col("r.high"), 0).alias("highs"))
    far = nearest_in_ranges(bounded, rows, False, negatives, width)
    pair = near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.withColumn("place", F.col("want") + 1).join(pair, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
