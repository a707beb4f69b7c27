import random

import numpy as np

from reelbeam.llm.passages import _pairs_of_strings, remove_repeated_passages
from reelbeam.llm.suffixes import least_owners
from tests.llm import models


def check(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = remove_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == models.repeated_bytes(rows)


def test_least_owners():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(1, 12))) for _ in range(80)]
    length = np.array([len(t) for t in texts])
    begin, lead = np.cumsum(length) - length, np.array([rng.randrange(n) for n in length])
    owners = np.array([rng.randrange(30) for _ in texts])
    got = least_owners(np.frombuffer(b"".join(texts), np.uint8), begin, length, lead, owners, 4)
    expected = np.full(len(got), np.iinfo(np.int64).max)
    strings = [(t[k : k + 4], k - lead[i], begin[i] + k, owners[i]) for i, t in enumerate(texts) for k in range(len(t) - 3)]
    for string, column, at, _ in strings:
        expected[at] = min(o for s, c, _, o in strings if (s, c) == (string, column))
    assert got.tolist() == expected.tolist()


def test_repeated_passages(odd_docs, spark, sf001):
    check(odd_docs[1])
    check(spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300"))


def test_passages_at_edges(spark):
    rng = random.Random(2)
    prose = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared, line = prose(60), "-" * 120
    texts = [shared, prose(30) + shared, shared[:49], shared[:50] + prose(20), line, line + shared[5:], prose(10) + line[:70], None, ""]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_passages_that_many_documents_share(spark, monkeypatch):
    """Common seeds are compared in pairs of strings, with the same result."""
    monkeypatch.setattr("reelbeam.llm.passages.COMMON_TEXTS", 20)
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    notice, ends = prose(200), [prose(9) for _ in range(3)]
    texts = [prose(rng.randrange(80)) + rng.choice(ends) + notice + rng.choice(ends) + prose(rng.randrange(80)) for _ in range(150)]
    texts += texts[:3] * 30 + [prose(150) for _ in range(50)] + [notice[:120]] * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    check(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4))
    check(spark.createDataFrame(rows[::-1], "doc_id bigint, text string").coalesce(1))


def test_pairs_of_strings():
    start, count, lead = np.array([100, 200]), np.array([5, 1]), np.array([7, 26])
    run, first, size, high, core = _pairs_of_strings(start, count, lead)
    assert run.tolist() == [0, 0, 0, 1]
    assert [(int(s), int(n), int(h)) for s, n, h in zip(first, size, high)] == [(100, 2, 7), (102, 2, 5), (104, 1, 3), (200, 1, 26)]
    assert all(f + n - 1 <= c <= f + 1 + (n == 1) for f, n, c in zip(first, size, core)) and core.tolist() == [101, 103, 105, 200]
