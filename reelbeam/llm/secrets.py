"""Secrets in documents, told apart from copied examples by who owns them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeam.session import materialize


@dataclass(frozen=True)
class SecretKind:
    """A pattern; ``value`` is the group that holds the secret, of ``least`` characters or more."""

    name: str
    pattern: str
    value: int
    least: int


BASE_KINDS = (
    SecretKind(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    SecretKind("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Long tokens that are secrets only if they look random and belong to few owners.
OPAQUE = SecretKind("owned", r"[A-Za-z0-9_-]{20,}", 0, 20)
LOOKS_RANDOM = r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]).*$"
#: A value found with more owners than this is a copied example.
MAX_OWNERS = 2


def secret_spans(
    docs: DataFrame,
    text_col: str = "text",
    owner_col: str = "source",
    repository_cols: Sequence[str] = ("source", "lang"),
    carry: Sequence[str] = ("doc_id",),
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """Every document's secrets, with how widely each value is copied.

    Returns the columns in ``carry`` and ``secrets``, an array of (start, rank, end, kind,
    owners, repositories, live) in text order; positions are code points, the end exclusive.
    Matches of a base kind are always reported, left to right without overlap per kind;
    ``live`` says whether at most ``max_owners`` owners have the value. Opaque tokens are
    reported, as kind ``owned``, only if they are live. Null and empty texts have no
    secrets; null owners count as one owner; repeated rows are reported each.

    Values are counted by hash over the whole corpus: distinct (value, repository, owner)
    rows are formed before the shuffle, so an example in a third of all documents costs one
    row per repository and task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [*BASE_KINDS, OPAQUE]

    def found(rank: int, kind: SecretKind):
        whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value)) if kind.value else whole
        gaps = F.transform(F.split(text, kind.pattern, -1), lambda x: F.char_length(x))
        hits = F.arrays_zip(F.transform(whole, lambda x: F.char_length(x)).alias("length"), value.alias("value"), gaps.alias("gap"))
        return F.when(text.rlike(kind.pattern), F.struct(F.lit(rank).alias("rank"), hits.alias("hits")))

    scanned = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("_uid"),
            F.struct(*carry).alias("_carry"),
            F.col(owner_col).alias("_owner"),
            F.struct(*repository_cols).alias("_repository"),
            F.array_compact(F.array(*[found(k, kind) for k, kind in enumerate(kinds)])).alias("_kinds"),
        ),
        "secret_scan",
    )
    # What lies between matches and the matches before add up to a match's position.
    until = Window.partitionBy("_uid", "rank").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    hits = (
        scanned.where(F.size("_kinds") > 0)
        .select("_uid", "_owner", "_repository", F.explode("_kinds").alias("_k"))
        .select("_uid", "_owner", "_repository", F.col("_k.rank").alias("rank"), F.posexplode("_k.hits").alias("pos", "_h"))
        .where(F.col("_h.length").isNotNull())
        .withColumn("end", F.sum(F.col("_h.gap") + F.col("_h.length")).over(until))
    )
    least = F.element_at(F.array(*[F.lit(k.least) for k in kinds]), F.col("rank") + 1)
    candidates = hits.where(
        (F.char_length("_h.value") >= least) & ((F.col("rank") < len(BASE_KINDS)) | F.col("_h.value").rlike(LOOKS_RANDOM))
    ).select(
        "_uid", "_owner", "_repository", "rank", "end", (F.col("end") - F.col("_h.length")).alias("start"),
        F.sha2("_h.value", 256).alias("_value"),
    )
    copies = (
        candidates.select("_value", "_owner", "_repository")
        .distinct()
        .groupBy("_value", "_owner")
        .agg(F.count(F.lit(1)).alias("_r"))
        .groupBy("_value")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("_r").alias("repositories"))
    )
    live = F.col("owners") <= F.lit(max_owners)
    kind_name = F.element_at(F.array(*[F.lit(k.name) for k in kinds]), F.col("rank") + 1)
    per_document = (
        candidates.join(copies, "_value")
        .where((F.col("rank") < len(BASE_KINDS)) | live)
        .groupBy("_uid")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "rank", "end", kind_name.alias("kind"), "owners", "repositories", live.alias("live")))
            ).alias("secrets")
        )
    )
    none = F.array().cast(per_document.schema["secrets"].dataType)
    return scanned.join(per_document, "_uid", "left").select(
        *[F.col("_carry")[c].alias(c) for c in carry], F.coalesce("secrets", none).alias("secrets")
    )
