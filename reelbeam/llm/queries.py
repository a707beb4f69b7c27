"""The training-data operators applied to whole tables with production parameters.

Functions of ``(spark, tables_dir)`` read the tables in that folder and return one row per
document, page or piece; digests let a reader compare results without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeam.llm import chat, exact, lexical, licenses, minhash, mixing, packing, passages, quality, secrets, sharding, warc
from reelbeam.session import run_folder
from reelbeam.sources.tables import read_table

SHARDS = 24
#: The byte-level BPE that sequences are packed for, by the name of its file of ranks.
TOKENIZER = "byte_bpe_50k.tiktoken"
#: Equal payloads of at least this many bytes are archived once.
LEAST_REVISIT_BYTES = 1000


def tokenizer_file() -> str:
    """The ranks file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 80 % or more."""
    return minhash.near_duplicates(documents(spark, tables_dir), width=4)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return exact.exact_duplicates(documents(spark, tables_dir))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the current policy."""
    ledger = quality.quality_ledger(documents(spark, tables_dir).select("doc_id", "text")).drop("text")
    return ledger.select(
        "doc_id",
        *quality.MEASURES,
        quality.rejected(quality.POLICIES["base"]).alias("base_failed"),
        (~quality.rejected(quality.POLICIES["v1"])).alias("kept"),
        "failed_rules",
    )


def formatted_conversations(events: DataFrame) -> DataFrame:
    """What the rendered conversations of an event log hold, read back from the output."""
    rendered = chat.render(chat.fold_events(events)).select(
        "conv_id", "formatted", "segments", chat.parse(F.col("formatted")).alias("_turns")
    )
    turns = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"]))
    return rendered.withColumn("_loss", F.array_join(trained, "")).select(
        "conv_id",
        F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal bytes."""
    sharded = sharding.shard_by_bytes(
        documents(spark, tables_dir).select(
            "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
        ),
        SHARDS,
        carry=("doc_id", "text_crc32"),
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: base kinds by count and digest, and all spans."""
    found = secrets.secret_spans(documents(spark, tables_dir))
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.BASE_KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    # A second parameter of the function would be an element's place in the array, even with a default.
    of_rank = lambda k: F.filter("secrets", lambda s: s["rank"] == k)
    counts = [F.size(of_rank(k)).cast("bigint").alias(f"n_{kind.name}") for k, kind in enumerate(secrets.BASE_KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mixing.mix_sources(documents(spark, tables_dir), key="doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in token sequences of 1024 or a smaller power of two."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step"
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Archive records of ``pages`` (page_id, url, html; null html counts as empty).

    Of equal payloads of 1000 bytes or more, the page with the largest id is a response and
    the others revisit it; pages that share that id are all responses. Only the largest ids
    of payloads that occur repeatedly are joined to the pages.
    """
    urn = lambda page: F.concat(F.lit("urn:page:"), page.cast("string"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("bigint").alias("payload_bytes"))
    copies = (
        rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    revisit = F.coalesce(F.col("page_id") < F.col("_kept"), F.col("page_id").isNull() & F.col("_kept").isNotNull())
    return rows.join(copies, "payload_digest", "left").select(
        urn(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, urn(F.col("_kept"))).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    folder = run_folder(spark, "archives")
    warc.write_warc(page_records(read_table(spark, tables_dir, "pages")), folder)
    page = lambda urn: F.substring_index(urn, ":", -1).cast("bigint")
    full = F.col("record_type") == "response"
    return warc.read_warc(spark, folder).select(
        page(F.col("record_id")).alias("page_id"),
        F.when(full, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(full, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    cut = passages.remove_repeated_passages(documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence labels, with the places of the base phrases."""
    found = licenses.licence_detections(documents(spark, tables_dir))
    base = F.filter("detections", lambda d: d["base"])
    labels = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda d: d["label"]))), ",")
    starts = F.transform(base, lambda d: d["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"),
    )


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    return lexical.ranked_search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
