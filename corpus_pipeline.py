"""From raw documents to packed token sequences.

``run`` applies the stages in order: quality rules, exact deduplication, near-duplicate
removal, mixing of sources and packing. Each stage reads what the one before wrote, so a
lost executor repeats a stage at most. A stage takes any table with the columns doc_id, text
and source. All but the last return the input's columns, whatever their names and order.

Null texts count as empty: they fail the quality rules, and where a stage gets them all the same,
they are copies of each other, near no text, of no size for the mix and one end mark when packed.
Rows are told apart by their place in the table, so repeated rows and ids are decided one by one,
and a null source is a source of its own. An empty table stays empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeam.llm import exact, minhash, mixing, packing, quality, queries
from reelbeam.llm.text import addressed
from reelbeam.session import materialize


def _rows(docs: DataFrame) -> DataFrame:
    """What the operators read, with the row's address and the whole document in one column, so
    that no other column's name can clash."""
    return addressed(docs.select("doc_id", "text", "source", F.struct("*").alias("_document")))


def _without(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents of ``rows`` without those that ``decisions`` doesn't keep."""
    return rows.join(decisions.where(~F.col("kept")).select("_row"), "_row", "left_anti").select("_document.*")


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that fail a rule of the current policy."""
    # Stored before it is filtered: a filter would make Spark repeat the measurements.
    ledger = materialize(quality.quality_ledger(docs.select(F.struct("*").alias("_document"), "text")).drop("text"), "quality_ledger")
    return ledger.where(~quality.rejected(quality.POLICIES["v1"])).select("_document.*")


def exact_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of equal texts."""
    rows = _rows(docs)
    return _without(rows, exact.exact_duplicates(rows, carry=["_row"]))


def near_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    rows = _rows(docs)
    return _without(rows, minhash.near_duplicates(rows, carry=["_row"]))


def mix_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    rows = _rows(docs)
    copies = mixing.mix_sources(rows, key="_row").where("copies > 0").select("_row", "copies")
    repeated = rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("_document.*")


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of token sequences, with their token ids."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality rules", quality_stage),
    ("exact deduplication", exact_stage),
    ("near deduplication", near_stage),
    ("source mixing", mix_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``tables_dir``."""
    docs = queries.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
