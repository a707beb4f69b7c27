from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelbeam.llm import lexical, negatives, queries
from reelbeam.llm.licenses import LicenceScanner, licence_detections, normalised_words
from reelbeam.llm.license_rules import signature_rules
from tests.llm import models


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_base_licences(spark, tables):
    got = {r.doc_id: r for r in queries.document_licences(spark, tables).collect()}
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    assert len(got) == len(docs)
    for r in docs:
        n_words, places, labels = models.base_licences(r.text)
        x = got[r.doc_id]
        assert (x.n_words, x.n_base, x.base_labels) == (n_words, len(places), ",".join(labels))
        assert (x.first_word, x.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert set(labels) <= set(x.labels.split(",")) and 0 <= x.score <= 1
        assert (x.score > 0) == bool(x.labels)


def labels(text):
    found = LicenceScanner(signature_rules()).detections(normalised_words(text))
    return [d["label"] for d in found if not d["base"]]


def test_outer_match_wins():
    assert labels("This file is licensed under the Apache License, Version 2.0.") == ["apache-2.0"]
    assert labels("SPDX-License-Identifier: GPL-2.0-or-later") == ["gpl-2.0"]
    assert labels("GNU GPL v3; images CC BY-NC-SA 4.0") == ["gpl-3.0", "cc-by-nc-sa-4.0"]
    assert labels("The committee submits permits") == []


def test_every_rule_matches_only_with_its_keyword():
    for rule in signature_rules():
        assert b" " not in rule.keyword and rule.keyword in rule.pattern.pattern


def test_licences_of_odd_rows(spark, odd_docs):
    rows, docs = odd_docs
    clash = docs.withColumns({"carried": F.lit(1), "n_words": F.lit(2), "label": F.lit("x")})
    assert licence_detections(clash).count() == len(rows)
    assert licence_detections(clash.limit(0)).collect() == []


def found(df):
    out = defaultdict(list)
    for r in df.orderBy("item_id", "rank").collect():
        out[r.item_id].append((r.doc_id, r.score))
        assert r.rank == len(out[r.item_id])
    return dict(out)


def test_best_matches(spark, tables):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns[name]).collect()]
    columns = {"documents": ["doc_id", "text"], "benchmark": ["item_id", "text"]}
    expected = models.best_matches(read("documents"), read("benchmark"))
    assert found(queries.benchmark_neighbours(spark, tables)) == {i: x for i, x in expected.items() if x}


def test_search_with_ties_long_items_and_several_blocks(spark, odd_docs, monkeypatch):
    rows, docs = odd_docs
    texts = [t for _, t, *_ in rows if t]
    items = [(1, texts[12]), (2, " ".join(texts[:20])), (3, None), (4, ""), (5, "one"), (6, "unknownterm"), (7, max(texts, key=len))]
    table = spark.createDataFrame(items, "item_id int, text string").withColumn("doc_id", F.lit(0))
    expected = {i: x for i, x in models.best_matches([r[:2] for r in rows], items).items() if x}
    monkeypatch.setattr(lexical, "ITEM_BLOCK_BYTES", 100_000)
    monkeypatch.setattr(lexical, "PORTION", 3)
    assert found(lexical.ranked_search(docs, table)) == expected
    assert lexical.ranked_search(docs.limit(0), table).collect() == []
    assert lexical.ranked_search(docs, table.limit(0)).collect() == []


def test_hard_negatives(spark, tables):
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", shifted.alias("label"))
    got = negatives.hard_negatives(table, F.col("vec_id") % 50 == 0)
    expected = models.hard_negatives([tuple(r) for r in table.collect()], lambda i: i % 50 == 0)
    assert expected and {tuple(r) for r in got.collect()} == expected


def test_hard_negatives_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "STEP", 7)
    monkeypatch.setattr(negatives, "CLUSTER_SIZE", 5)
    rng = np.random.default_rng(1)
    rows = [(k, [float(x) for x in rng.integers(-3, 4, 3) / 2], int(k % 3)) for k in range(300)]
    rows += [(300, None, 1), (301, [0.5, None, 0.0], 1), (302, [0.5, float("nan"), 0.0], 1), (303, [1.0, float("inf"), 0.0], 2), (304, [1.0, 1.0, 1.0], None), (305, [0.0, 0.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit(1))
    got = negatives.hard_negatives(table.unionByName(table.limit(40)), F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in got.collect()} == models.hard_negatives(rows, lambda i: i % 5 == 0)
    assert got.count() == len(set(got.collect()))
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []
