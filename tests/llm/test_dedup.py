from collections import defaultdict

from reelbeam.llm.components import connected_components
from reelbeam.llm.exact import exact_duplicates
from reelbeam.llm.minhash import near_duplicates
from tests.llm import models


def test_near_duplicates_equal_all_pairs(odd_docs):
    rows, docs = odd_docs
    for width, options in ((4, {}), (5, {}), (5, {"most_different": None})):
        expected = models.near_groups([(i, t) for i, t, *_ in rows], width)
        got = near_duplicates(docs, width=width, **options).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_on_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = models.near_groups([(r.doc_id, r.text) for r in docs.collect()], 4)
    got = near_duplicates(docs, width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_near_duplicates_of_repeated_and_null_ids(spark):
    text = "these are words of one text that is here more than once"
    rows = [(1, text, 0), (1, text, 1), (None, text, 2), (None, "other words here", 3), (1, "a text of its own", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_shingles int")
    got = near_duplicates(docs).collect()
    assert len(got) == 5 and sum(r.kept for r in got) == 3
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_chains(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, 101), (103, 101), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == [(k, 0) for k in range(41)] + [(100, 100), (101, 100), (103, 100)]


def test_exact_duplicates(odd_docs):
    rows, docs = odd_docs
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[models.lower(t)].append(i)
    expected = {
        i: (max(ids), len(ids), i == max(ids), models.sha256(text)) for text, ids in groups.items() for i in ids
    }
    for share in (1 / 1024, 1 / 4):
        got = exact_duplicates(docs, frequent_share=share).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "A"), (1, "a"), (None, "b"), (None, None), (None, "")], "doc_id bigint, text string")
    got = exact_duplicates(docs).collect()
    assert len(got) == 5 and sum(r.kept for r in got) == 3
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_similar_texts_with_unusually_different_sketches_are_linked(spark):
    # Invented words, for which 81 and 83 of 512 sketch bits differ where 51 are usual.
    rows = []
    for first in (103217, 108189):
        words = [f"w{first + k}" for k in range(13)]
        rows += [(first, " ".join(words)), (first + 1, " ".join([*words[:-1], "other"]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {103217: 103217, 103218: 103217, 108189: 108189, 108190: 108189}
