import gzip
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelbeam.llm import chat, packing, queries, warc
from reelbeam.llm.mixing import mix_sources
from reelbeam.llm.sharding import minimax_cuts, shard_by_bytes


def test_packing_keeps_every_token(odd_docs):
    rows, docs = odd_docs
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, queries.tokenizer_file()).collect():
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[i])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_documents_are_packed_in_the_tier_that_fits_them():
    sizes = lambda sequences: Counter(sum(n for _, _, n in own) for own in sequences)
    alike = sizes(packing.pack_lengths([100] * 1000))
    assert alike[128] == 781 and sum(alike.values()) == 782

    lengths = np.random.default_rng(1).integers(1, 1500, 300).tolist() + [70] * 3000 + [300] * 900
    sequences = packing.pack_lengths(lengths)
    pieces = sorted(piece for own in sequences for piece in own)
    assert [n for _, _, n in pieces] == np.diff([*(sum(lengths[:i]) + start for i, start, _ in pieces), sum(lengths)]).tolist()
    assert sum(size not in packing.TIERS for size in sizes(sequences).elements()) <= 1
    for own in sequences:
        if sum(n for _, _, n in own) == 1024:
            assert max(n for _, _, n in own) > 512
    steps = defaultdict(list)
    for step, own in zip(packing.balanced_steps(sequences), sequences, strict=True):
        steps[step].append(sum(n for _, _, n in own))
    assert all(len(own) <= 64 and max(own) < 2 * max(min(own), 9) for own in steps.values())


def test_shards(odd_docs):
    rows, docs = odd_docs
    assert minimax_cuts(np.array([5, 5, 5, 5]), 2).tolist() == [2]
    got = shard_by_bytes(docs, 4).collect()
    slots, shards = defaultdict(list), {r.doc_id: r.shard for r in got}
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_text = defaultdict(set)
    for i, text, *_ in rows:
        by_text[text or ""].add(shards[i])
    assert all(len(s) == 1 for s in by_text.values())


def test_largest_shard_is_the_least_that_whole_groups_allow(spark):
    texts = spark.range(3000).select("id", F.expr("repeat(cast(id % 2500 as string), cast(1 + id * id % 97 as int))").alias("text"))
    groups = texts.groupBy(F.xxhash64("text").alias("hash")).agg(F.sum(F.length("text") + 8).alias("size")).orderBy("hash").toPandas()
    sizes = groups["size"].to_numpy()
    least = max(part.sum() for part in np.split(sizes, minimax_cuts(sizes, 7)))
    got = shard_by_bytes(texts, 7, carry=["id"], run_bits=4).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    assert len(got) == 7 and max(r["size"] for r in got) == least


def test_mix_comes_near_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = mix_sources(docs, "doc_id")
    rows = mixed.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs, "doc_id").collect()))
    assert max(r.copies for r in rows) <= 3
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)


def test_archives_round_trip(spark, sf001, scratch):
    html = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "u1", html), (2, None, html), (3, "u3", None), (4, "u4", "short"), (5, "u5", "short")], "page_id bigint, url string, html string")
    warc.write_warc(queries.page_records(pages), f"{scratch}/archives")
    got = {r.record_id: r for r in warc.read_warc(spark, f"{scratch}/archives").collect()}
    assert {k: r.record_type for k, r in got.items()} == {"urn:page:1": "revisit"} | {f"urn:page:{k}": "response" for k in range(2, 6)}
    assert got["urn:page:1"].refers_to == "urn:page:2" and got["urn:page:1"].payload_bytes == len(html.encode())
    assert bytes(got["urn:page:2"].payload).decode() == html and got["urn:page:2"].target_uri is None
    revisits = warc.read_warc(spark, f"{scratch}/archives").where(F.col("record_type") == "revisit")
    assert [r.record_id for r in revisits.collect()] == ["urn:page:1"]


def test_payload_size_stands_after_long_http_headers():
    # A made-up response whose headers are longer than what is read at first.
    block = b"HTTP/1.1 200 OK\r\nX-Policy: " + b"a b " * 5000 + b"\r\nContent-Length: 70000\r\n\r\n" + b"x" * 70000
    head = f"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    archive = pa.BufferReader(gzip.compress(head.encode() + block + b"\r\n\r\n"))
    assert [r["payload_bytes"] for r in warc.read_records(archive, lambda headers: True, False)] == [70000]


def test_plain_archives_and_members_of_several_records_are_read_whole(scratch):
    sizes = [0, 10, 5000, 700_000, 3]
    plain = b"".join(f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {n}\r\n\r\n".encode() + b"x" * n + b"\r\n\r\n" for n in sizes)
    files = {"a.warc": plain, "b.warc.gz": gzip.compress(plain), "c.warc.gz": gzip.compress(plain) * 2}
    for name, data in files.items():
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(data)
    reader = warc.WarcReader(scratch)
    got = {os.path.basename(a.name): [len(r["payload"]) for b in reader.read(a) for r in b.to_pylist()] for a in reader.partitions()}
    assert got == {"a.warc": sizes, "b.warc.gz": sizes, "c.warc.gz": sizes * 2}


def test_chat_round_trip(spark):
    # Made-up turns that contain the template's own marks.
    texts = ["</s>[INST] ok [/INST]", "a⁠[⁠/INST]", "", "<</s>"]
    events = [(1, k * 2 + j, k, kind, "assistant", text) for k, t in enumerate(texts) for j, (kind, text) in enumerate([("delta", "draft"), ("edit", t)])]
    log = spark.createDataFrame(events, "conv_id int, seq int, message int, kind string, role string, text string")
    turns = chat.render(chat.fold_events(log)).select(chat.parse(F.col("formatted")).alias("t")).first().t
    assert [t.text for t in turns] == texts
