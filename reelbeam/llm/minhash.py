"""Near-duplicate documents by circulant MinHash, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelbeam.llm.components import connected_components
from reelbeam.llm.text import addressed
from reelbeam.llm.wordhash import shingle_sets, text_slices
from reelbeam.session import materialize

#: Shingles fall into this many places, which two permutations put in order.
PLACES = 1 << 20
#: 32 bands of 4 coordinates miss a pair of similarity 0.8 once in 20 million.
BANDS, ROWS = 32, 4
#: The last bits of 512 coordinates tell unlike members of a band apart. At a similarity of
#: 0.8 about 51 of them differ, and more than 92 in one of 70 million pairs.
COORDINATES, MOST_DIFFERENT = 512, 92
SKETCH = [f"sketch_{k}" for k in range(COORDINATES // 64)]
#: Every shingle flips one of 1024 bits. Sets with more unlike bits differ in more shingles,
#: which rules out links between short texts for certain.
FLIPPED_BITS = 1024
FLIPPED = [f"flipped_{k}" for k in range(FLIPPED_BITS // 64)]
#: Stands for a null id, so that null ids come last.
NO_ID = (1 << 63) - 1


class CirculantMinHash:
    """All coordinates of a signature from two permutations.

    The first permutation scatters a set's places; coordinate k is the least value that the
    second gives them after being shifted circularly by k.
    """

    def __init__(self, coordinates: int = COORDINATES, places: int = PLACES, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(places).astype(np.uint32)
        second = rng.permutation(places).astype(np.uint32)
        # Shifted values of a place lie side by side.
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([second, second[: coordinates - 1]]), coordinates)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        places = self.scatter[(hashes % np.uint64(len(self.scatter))).astype(np.int64)]
        parts = [self.shifted[places[k : k + 512]].min(axis=0) for k in range(0, len(places), 512)]
        return np.minimum.reduce(parts)


_SIGNED = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_a", T.LongType()),
        T.StructField("set_b", T.LongType()),
        *[T.StructField(name, T.LongType()) for name in SKETCH + FLIPPED],
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)


def _signer(width: int):
    """Arrow batches of texts to their set's size, digest, sketch and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash()
        band_seed = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        multiplier = np.random.default_rng(5).integers(1 << 62, size=ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            n = len(batch)
            longs, bands = np.zeros((3 + len(SKETCH + FLIPPED), n), dtype=np.uint64), np.zeros((n, BANDS), dtype=np.uint64)
            for row, data, offsets in text_slices(batch.column("_text")):
                hashes, bounds = shingle_sets(data, offsets, width)
                for k in range(len(offsets) - 1):
                    own = hashes[bounds[k] : bounds[k + 1]]
                    if not len(own):
                        continue
                    signature = minhash.signature(own)
                    bits = np.packbits((signature & 1).astype(np.uint8)).view(np.uint64)
                    flipped = np.bincount((own >> np.uint64(40)).astype(np.int64) % FLIPPED_BITS, minlength=FLIPPED_BITS)
                    flipped = np.packbits((flipped & 1).astype(np.uint8)).view(np.uint64)
                    digest = own.sum(), np.bitwise_xor.reduce(own * (own >> np.uint64(32) | np.uint64(1)))
                    longs[:, row + k] = len(own), *digest, *bits, *flipped
                    keys = (signature[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * multiplier
                    keys = np.bitwise_xor.reduce(keys ^ (keys >> np.uint64(29)), axis=1) + band_seed
                    bands[row + k] = keys * np.uint64(0xBF58476D1CE4E5B9)
            filled = longs[0] > 0
            ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].ravel().view(np.int64)))
            others = [batch.column(c) for c in batch.schema.names if c != "_text"]
            names = [c for c in batch.schema.names if c != "_text"]
            columns = [pa.array(x.view(np.int64)) for x in longs]
            yield pa.RecordBatch.from_arrays([*others, *columns, lists], names=[*names, *_SIGNED.names])

    return run


def _common_shingles(width: int):
    """How many shingles the full sets of two texts share."""

    def sets(column: pd.Series) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(pa.array(column, type=pa.large_string())):
            hashes, bounds = shingle_sets(data, offsets, width)
            yield from (hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))

    @F.pandas_udf("bigint")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(sets(a), sets(b), strict=True)], dtype="int64")

    return common


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    width: int = 5,
    percent: int = 80,
    most_different: int | None = MOST_DIFFERENT,
) -> DataFrame:
    """Groups of documents linked by the similarity of their word shingles.

    A document's set holds its distinct ``width``-word shingles after lower-casing A-Z (its
    whole word sequence if it is shorter). Documents are linked when the sets' intersection
    is at least ``percent`` % of their union. Returns one row per document: the id, the
    columns in ``carry``, ``n_shingles``, ``component_id`` (least id that links reach) and
    ``kept``, true for one document of each group. Null and empty texts have no shingles and
    stay alone; rows with the same id are separate documents, one of which is kept; null ids
    come last. An empty table gives an empty result.

    Documents with equal sets are one node from the start. Members of a band are first
    compared with the most central one, which gives a row per member, not per pair. Where
    that leaves a band in several groups, members of different groups are compared too,
    unless their sizes, their distances from the central member or their sketches rule a link
    out. Similarity is always decided on the full sets of both texts. Candidates whose sketches
    differ in more than ``most_different`` bits are passed over; with None, none is, whatever
    it costs.
    """
    needed = docs.select(
        F.col(id_col).alias("_id"),
        F.struct(*carry).alias("_carry") if carry else F.lit(None).cast("int").alias("_carry"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
    )
    rows = addressed(needed, "_address")
    numbered = rows.select("_address", F.monotonically_increasing_id().alias("_uid"), "_id", "_carry", "_text")
    schema = T.StructType([f for f in numbered.schema if f.name != "_text"] + _SIGNED.fields)
    signed = materialize(numbered.mapInArrow(_signer(width), schema), "minhash_signatures")

    first = F.struct(F.coalesce(F.col("_id"), F.lit(NO_ID)).alias("id"), F.col("_uid").alias("uid"), F.col("_address").alias("row"))
    same_set = ["n_shingles", "set_a", "set_b"]
    groups = signed.where("n_shingles > 0").groupBy(same_set).agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("_n"))
    nodes = materialize(groups.withColumn("node", F.col("_first.uid")), "minhash_nodes")
    sketches = signed.select(F.col("_uid").alias("node"), "n_shingles", *SKETCH, *FLIPPED)

    members = signed.join(nodes.select(F.col("node").alias("_uid")), "_uid").select(F.col("_uid").alias("node"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("_m")).where("_m > 1")
    banded = materialize(members.join(shared, "band"), "minhash_bands")
    # The member that shares most bands with others is nearest to the middle of its group.
    middle = banded.groupBy("node").agg(F.sum("_m").alias("_company"))
    hubs = banded.join(middle, "node").groupBy("band").agg(F.max(F.struct("_company", "node")).alias("_hub")).select("band", F.col("_hub.node").alias("hub"))

    texts = rows.select("_address", "_text")
    common = _common_shingles(width)

    def compared(pairs: DataFrame) -> DataFrame:
        """``pairs`` (a, b) with ``apart``, the shingles that only one of the two has, and ``linked``."""
        ids = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = nodes.join(ids, "node").select("node", "n_shingles", F.col("_first.row").alias("_address"))
        needed = materialize(texts.join(wanted, "_address").select("node", "n_shingles", "_text"), "minhash_texts")
        a = needed.select(F.col("node").alias("a"), F.col("n_shingles").alias("_na"), F.col("_text").alias("_ta"))
        b = needed.select(F.col("node").alias("b"), F.col("n_shingles").alias("_nb"), F.col("_text").alias("_tb"))
        both = pairs.join(a, "a").join(b, "b").select("a", "b", (F.col("_na") + F.col("_nb")).alias("_n"), common("_ta", "_tb").alias("_common"))
        linked = 100 * F.col("_common") >= percent * (F.col("_n") - F.col("_common"))
        return materialize(both.select("a", "b", (F.col("_n") - 2 * F.col("_common")).alias("apart"), linked.alias("linked")), "minhash_compared")

    def others(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({name: f"o_{name}" for name in df.columns})

    def unlike(names: Sequence[str]):
        return sum(F.bit_count(F.col(name).bitwiseXOR(F.col(f"o_{name}"))) for name in names)

    # Linked sets differ in at most this share of their sizes' sum, and so do their distances from a third.
    most_apart = (F.col("n_shingles") + F.col("o_n_shingles")) * (100 - percent) / (100 + percent) + 0.5
    smaller, larger = F.least("n_shingles", "o_n_shingles"), F.greatest("n_shingles", "o_n_shingles")
    near = (100 * smaller >= percent * larger) & (unlike(FLIPPED) <= most_apart)
    if most_different is not None:
        near = near & (unlike(SKETCH) <= most_different)
    to_hubs = banded.join(hubs, "band").where("node <> hub").select("node", F.col("hub").alias("o_node")).distinct()
    close = to_hubs.join(sketches, "node").join(others(sketches), "o_node").where(near)
    tried = compared(materialize(close.select(F.col("node").alias("a"), F.col("o_node").alias("b")), "minhash_pairs"))
    links = tried.where("linked").select("a", "b")
    labels = materialize(connected_components(links), "minhash_labels")

    # Bands whose members are still in several groups: compare across the groups.
    labelled = banded.select("band", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_bands = labelled.groupBy("band").agg(F.min("component").alias("_x"), F.max("component").alias("_y")).where("_x <> _y").select("band")
    from_hub = tried.select(F.col("a").alias("node"), F.col("b").alias("hub"), "apart")
    mixed = materialize(
        labelled.join(open_bands, "band", "left_semi").join(hubs, "band").join(from_hub, ["node", "hub"], "left").join(sketches, "node"),
        "minhash_mixed",
    )
    possible = F.coalesce(F.abs(F.col("apart") - F.col("o_apart")) <= most_apart, F.lit(True))
    across = mixed.join(others(mixed), (F.col("band") == F.col("o_band")) & (F.col("component") < F.col("o_component")) & possible & near)
    pairs = across.select(F.col("node").alias("a"), F.col("o_node").alias("b")).distinct()
    known = tried.select("a", "b").unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
    more = compared(materialize(pairs.join(known, ["a", "b"], "left_anti"), "minhash_pairs"))
    components = connected_components(links.unionByName(more.where("linked").select("a", "b")))

    # Only sets that more than one document has, or that are linked, need their group's first document.
    grouped = nodes.join(components, "node", "left").where("_n > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "node"))
    firsts = grouped.groupBy("component").agg(F.min("_first").alias("_least"))
    resolved = grouped.join(firsts, "component").select(*same_set, "_least")
    return signed.join(resolved, same_set, "left").select(
        F.col("_id").alias(id_col),
        *[F.col("_carry")[c].alias(c) for c in carry],
        "n_shingles",
        F.coalesce(F.when(F.col("_least.id") < NO_ID, F.col("_least.id")), F.col("_id")).alias("component_id"),
        F.coalesce(F.col("_least.uid") == F.col("_uid"), F.lit(True)).alias("kept"),
    )
