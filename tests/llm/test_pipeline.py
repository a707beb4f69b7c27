"""Each stage of the corpus pipeline decides about whole rows, whatever else the table holds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelbeam.llm.quality import POLICIES, quality_ledger, rejected
from tests.llm import models

#: Names that the stages or their operators use themselves.
CLASHING = ["copies", "_row", "_text", "_address", "_copy", "_document", "kept", "size", "failed_rules", "n_words", "_id", "band"]


@pytest.fixture(scope="module")
def crowded(odd_docs):
    """The odd documents, some of them twice, with columns of clashing names."""
    _, docs = odd_docs
    return docs.unionByName(docs.where("doc_id % 10 = 3")).withColumns({name: F.col("doc_id") * 2 for name in CLASHING})


def stage(name, spark, docs):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, None)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_quality_stage_keeps_what_passes(spark, crowded):
    kept = stage("quality rules", spark, crowded)
    assert kept.columns == crowded.columns
    good = {r.doc_id for r in quality_ledger(crowded.select("doc_id", "text")).where(~rejected(POLICIES["v1"])).collect()}
    assert rows(kept) == rows(crowded.where(F.col("doc_id").isin(*good)))


def test_exact_stage_keeps_one_of_equal_texts(spark, crowded):
    kept = stage("exact deduplication", spark, crowded)
    assert kept.columns == crowded.columns and not rows(kept) - rows(crowded)
    assert Counter(models.lower(r.text) for r in kept.collect()) == Counter({models.lower(r.text) for r in crowded.collect()})


def test_near_stage_keeps_one_of_each_group(spark, crowded):
    kept = stage("near deduplication", spark, crowded)
    assert kept.columns == crowded.columns and not rows(kept) - rows(crowded)
    texts = {r.doc_id: r.text for r in crowded.collect()}
    groups = {i: g for i, (n, g) in models.near_groups(list(texts.items()), 5).items() if n}
    assert Counter(groups[r.doc_id] for r in kept.collect() if r.doc_id in groups) == Counter(set(groups.values()))


def test_mix_stage_repeats_whole_rows(spark, crowded):
    mixed = stage("source mixing", spark, crowded)
    assert mixed.columns == crowded.columns
    have = rows(crowded)
    assert all(n <= 3 * have[r] for r, n in rows(mixed).items())


def test_packing_stage_packs_every_row(spark, crowded):
    packed = stage("packing", spark, crowded).groupBy("doc_id").agg(F.count_if(F.col("start") == 0).alias("n")).collect()
    assert {r.doc_id: r.n for r in packed} == Counter(r.doc_id for r in crowded.collect())


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_of_an_empty_table(spark, crowded, name):
    assert stage(name, spark, crowded.limit(0)).collect() == []
