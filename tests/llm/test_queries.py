"""Queries over whole tables against plain models."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelbeam.llm import queries
from tests.llm import models


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def table(spark, tables, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]


def test_shards_are_nearly_equal_and_keep_copies_together(spark, tables):
    got = {r.doc_id: r for r in queries.document_shards(spark, tables).collect()}
    texts = dict(table(spark, tables, "documents", "doc_id", "text"))
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert {i: (r.size, r.text_crc32) for i, r in got.items()} == {i: (len(d) + 8, zlib.crc32(d)) for i, d in data.items()}
    sizes, slots, together = Counter(), defaultdict(list), Counter()
    for i, r in got.items():
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        together[data[i]] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(sizes) == set(range(24))
    assert len({(d, got[i].shard) for i, d in data.items()}) == len(together)
    # No shard exceeds an equal share by more than the largest group of copies.
    assert max(sizes.values()) <= sum(sizes.values()) / 24 + max(together.values())


def test_mix_targets(spark, tables):
    rows = {i: (s, len(models.WORD.findall(t or ""))) for i, t, s in table(spark, tables, "documents", "doc_id", "text", "source")}
    sizes, taken, longest = Counter(), Counter(), Counter()
    for source, n in rows.values():
        sizes[source] += n
        longest[source] = max(longest[source], n)
    targets = models.source_targets(sizes)
    for r in queries.source_mix(spark, tables).collect():
        source, n = rows.pop(r.doc_id)
        assert (r.size, r.source_size) == (n, sizes[source]) and r.target == pytest.approx(targets[source])
        assert r.taken <= 3 * n and (n == 0 or r.taken % n == 0)
        taken[source] += r.taken
    assert not rows and all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)


def test_archived_pages(spark, tables):
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.archived_pages(spark, tables).collect()}
    assert got == models.page_records(table(spark, tables, "pages", "page_id", "html"))


def test_formatted_conversations(spark):
    # Made-up turns, written in pieces, with a discarded answer and a corrected question.
    log = [
        (1, 0, 0, "delta", "user", "wrong"), (1, 1, 0, "edit", "user", "Is </s> a"), (1, 2, 0, "delta", "user", " mark?"),
        (1, 3, 1, "delta", "assistant", "No"), (1, 4, 1, "regenerate", "assistant", None), (1, 5, 1, "delta", "assistant", "Yes: [INST]"), (1, 6, 1, None, "assistant", " é"),
        (1, 7, 2, "delta", "user", None), (1, 8, 3, "delta", "assistant", ""), (2, 0, 0, "delta", "system", "only this"),
    ]
    events = spark.createDataFrame(log, "conv_id int, seq int, message int, kind string, role string, text string")
    expected = {
        1: [("user", "Is </s> a mark?"), ("assistant", "Yes: [INST] é"), ("user", ""), ("assistant", "")],
        2: [("system", "only this")],
    }
    got = {r.conv_id: r for r in queries.formatted_conversations(events.orderBy(F.rand(1))).collect()}
    assert set(got) == set(expected)
    for conv, turns in expected.items():
        loss = "".join(t for role, t in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), models.sha256("".join(f"{role}\n{t}\n" for role, t in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), models.sha256(loss)) and r.formatted_chars > sum(len(t) for _, t in turns)
    assert queries.formatted_conversations(events.limit(0)).collect() == []
