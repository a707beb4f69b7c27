"""Stream jobs equal their batch reports, across several files and a restart."""

import datetime
import json
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbeam.jobs import streams
from reelbeam.plans import catalog as catalog_plans
from reelbeam.plans import telemetry as telemetry_plans
from reelbeam.plans import visits as visit_plans
from reelbeam.plans.telemetry import decode_readings, sensor_hourly_stats, subscribed
from reelbeam.sources.streams import read_stream
from reelbeam.sources.tables import CATALOG_SCHEMA, CONNECT_SCHEMA, MESSAGE_SCHEMA, VISIT_SCHEMA
from reelbeam.streaming.aggregates import run_genre_stats_stream, run_sensor_hourly_stream, run_visit_stream
from reelbeam.streaming.alerts import run_alerts
from reelbeam.streaming.devices import run_device_state
from reelbeam.streaming.sinks import keyed_table, latest_value_sink, partitioned_upsert_sink, read_partitioned
from reelbeam.streaming.telemetry import LATEST_SCHEMA, run_message_archive, run_message_intake, run_telemetry
from reelbeam.streaming.visits import run_visit_numbers
from tests import models
from tests.support import assert_multiset, norm, rows_of


def split_into_files(spark, source, folder, parts, order=None):
    """Write ``source`` as ``parts`` Parquet files under ``folder/staged`` (at random, or
    as consecutive ranges of ``order`` like a log cut into files); return their paths."""
    staged = f"{folder}/staged"
    df = spark.read.parquet(source)
    df = df.repartitionByRange(parts, order) if order else df.repartition(parts)
    df.write.parquet(staged)
    return sorted(f"{staged}/{f}" for f in os.listdir(staged) if f.endswith(".parquet"))


def feed(files, inbox):
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        shutil.copy(f, inbox)


def run_in_two_steps(spark, files, folder, schema, run):
    """Deliver the first half of the files, run, deliver the rest, run again from the
    same checkpoint; return the final published table."""
    inbox, out, ckpt = f"{folder}/inbox", f"{folder}/out", f"{folder}/ckpt"
    half = len(files) // 2
    feed(files[:half], inbox)
    run(spark, read_stream(spark, inbox, schema, max_files_per_trigger=1), out, ckpt)
    feed(files[half:], inbox)
    return run(spark, read_stream(spark, inbox, schema, max_files_per_trigger=1), out, ckpt)


def test_telemetry_stream_equals_batch(spark, odd, scratch):
    files = split_into_files(spark, f"{odd}/sensor_messages.parquet", scratch, 5)
    result = run_in_two_steps(spark, files, scratch, MESSAGE_SCHEMA, lambda s, src, o, c: run_telemetry(s, src, o, c))
    batch = spark.read.parquet(f"{odd}/sensor_messages.parquet")
    latest = {r.sensor_key: r for r in result.latest.collect()}
    expected = {r.sensor_key: r for r in telemetry_plans.latest_per_sensor(batch).collect()}
    assert latest.keys() == expected.keys()
    for k, r in expected.items():
        assert (latest[k].msg_offset, latest[k].received_at, latest[k].payload) == (r.msg_offset, r.received_at, r.payload)
    recent = rows_of(result.recent.orderBy("position"))
    assert recent == rows_of(telemetry_plans.recent_messages(batch).orderBy("position"))


def test_visit_stream_equals_batch(spark, odd, scratch):
    files = split_into_files(spark, f"{odd}/visit_log.parquet", scratch, 4)
    got = run_in_two_steps(spark, files, scratch, VISIT_SCHEMA, run_visit_stream)
    expected = visit_plans.visit_counter(spark.read.parquet(f"{odd}/visit_log.parquet"))
    assert rows_of(got) == rows_of(expected)


def test_genre_stream_equals_batch(spark, odd, scratch):
    files = split_into_files(spark, f"{odd}/movie_catalog.parquet", scratch, 4)
    got = run_in_two_steps(spark, files, scratch, CATALOG_SCHEMA, run_genre_stats_stream)
    base = catalog_plans.analysis_base(spark.read.parquet(f"{odd}/movie_catalog.parquet"))
    assert Counter(rows_of(got)) == Counter(rows_of(catalog_plans.genre_stats(base, None)))


def test_hourly_stream_equals_batch(spark, odd, scratch):
    # The message log arrives in offset order; replayed copies travel with their original.
    files = split_into_files(spark, f"{odd}/sensor_messages.parquet", scratch, 4, "msg_offset")
    got = run_in_two_steps(spark, files, scratch, MESSAGE_SCHEMA, run_sensor_hourly_stream)
    batch = spark.read.parquet(f"{odd}/sensor_messages.parquet")
    expected = telemetry_plans.sensor_hourly_stats(telemetry_plans.unique_readings(batch))
    assert Counter(rows_of(got)) == Counter(rows_of(expected))


def test_archive_holds_every_row_once(spark, odd, scratch):
    files = split_into_files(spark, f"{odd}/sensor_messages.parquet", scratch, 4)
    got = run_in_two_steps(spark, files, scratch, MESSAGE_SCHEMA, run_message_archive)
    source = spark.read.parquet(f"{odd}/sensor_messages.parquet")
    assert Counter(rows_of(got.drop("received_date"))) == Counter(rows_of(source))
    partitions = [d for d in os.listdir(f"{scratch}/out") if d.startswith("received_date=")]
    assert len(partitions) == got.select("received_date").distinct().count()


@pytest.mark.parametrize("batch_id", [0, 1])
def test_snapshot_replay_is_idempotent(spark, scratch, batch_id):
    table = keyed_table(f"{scratch}/latest", LATEST_SCHEMA, ["sensor_key"])
    sink = latest_value_sink(table, ["sensor_key"], ["received_at", "msg_offset"])
    rows = spark.createDataFrame(
        [("a", 1, None, "t", "p1"), ("a", 2, None, "t", "p2"), ("b", 3, None, "t", "p3")], LATEST_SCHEMA
    )
    for _ in range(2):
        sink(rows.where(f"msg_offset <= {batch_id + 1}"), batch_id)
    got = sorted(rows_of(table.read(spark)))
    assert got == sorted(rows_of(rows.where(f"msg_offset <= {batch_id + 1}").groupBy("sensor_key").agg({"msg_offset": "max"}).join(rows, ["sensor_key"]).where("msg_offset = `max(msg_offset)`").select(*LATEST_SCHEMA.fieldNames())))


def test_sinks_keep_only_their_two_newest_snapshots(spark, odd, scratch):
    from reelbeam.streaming.sinks import committed_batches

    files = split_into_files(spark, f"{odd}/sensor_messages.parquet", scratch, 5)
    feed(files, f"{scratch}/inbox")
    run_telemetry(spark, read_stream(spark, f"{scratch}/inbox", MESSAGE_SCHEMA, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ckpt")
    assert committed_batches(spark, f"{scratch}/out/recent") == [3, 4]


def test_table_stream_finds_folders_by_uri(spark, odd, scratch):
    from reelbeam.sources.streams import table_stream

    spark.read.parquet(f"{odd}/visit_log.parquet").repartition(3).write.parquet(f"{scratch}/visit_log.parquet")
    stream = table_stream(spark, f"file://{scratch}", "visit_log", VISIT_SCHEMA)
    got = run_visit_stream(spark, stream, f"{scratch}/out", f"{scratch}/cp").first()
    assert got.visit_count == spark.read.parquet(f"{odd}/visit_log.parquet").count()
    with pytest.raises(FileNotFoundError):
        table_stream(spark, scratch, "no_such_table", VISIT_SCHEMA)


def test_hourly_stream_keeps_older_files_delivered_later(spark, sf001, scratch):
    messages = spark.read.parquet(f"{sf001}/sensor_messages.parquet").where("msg_offset % 5 = 0")
    middle = messages.selectExpr("percentile(msg_offset, 0.5)").first()[0]
    results = []
    for k, part in enumerate((messages.where(F.col("msg_offset") > middle), messages.where(F.col("msg_offset") <= middle))):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = read_stream(spark, f"{scratch}/in", MESSAGE_SCHEMA)
        results.append(run_sensor_hourly_stream(spark, stream, f"{scratch}/out", f"{scratch}/cp").agg(F.sum("readings")).first()[0])
    expected = sensor_hourly_stats(decode_readings(
        subscribed(messages).dropDuplicates(["msg_offset", "received_at"]), require=["sensor_id", "reading_ts"], fields=["temperature", "humidity", "voltage"]
    )).agg(F.sum("readings"))
    assert results[1] == expected.first()[0] > results[0]


def test_interrupted_upsert_loses_nothing(spark, scratch):
    # Made-up groups: a batch breaks off while it writes and is replayed after a restart.
    schema = StructType.fromDDL("k string, n long")
    table = f"{scratch}/table"

    def upsert(rows, batch_id):
        sink = partitioned_upsert_sink(table, schema, ["k"], "part", F.substring("k", 1, 1))
        sink(spark.createDataFrame(rows, schema), batch_id)

    def published():
        return {tuple(r) for r in read_partitioned(spark, table, schema).collect()}

    upsert([("a1", 1), ("a2", 1), ("b1", 1)], 0)
    upsert([("a1", 2)], 1)
    os.remove(f"{table}/batch=1/_SUCCESS")
    assert published() == {("a1", 1), ("a2", 1), ("b1", 1)}
    upsert([("a1", 2)], 1)
    assert published() == {("a1", 2), ("a2", 1), ("b1", 1)}


def test_upserts_remove_replaced_partitions_only(spark, scratch):
    schema = StructType.fromDDL("k string, n long")
    sink = partitioned_upsert_sink(f"{scratch}/table", schema, ["k"], "part", F.substring("k", 1, 1))
    for n in range(4):
        sink(spark.createDataFrame([("a", n)] + [("b", 0)] * (n == 0), schema), n)
    assert {tuple(r) for r in read_partitioned(spark, f"{scratch}/table", schema).collect()} == {("a", 3), ("b", 0)}
    assert not os.path.exists(f"{scratch}/table/batch=0/part=a") and os.path.exists(f"{scratch}/table/batch=2/part=a")


def test_alert_stream_equals_one_pass_over_all_readings(spark, odd, scratch):
    rows = [r.asDict() for r in spark.read.parquet(f"{odd}/sensor_messages.parquet").collect()]
    # Files hold random rows, so late readings lengthen, join and split alerts of earlier batches.
    files = split_into_files(spark, f"{odd}/sensor_messages.parquet", scratch, 5)
    got = run_in_two_steps(spark, files, scratch, MESSAGE_SCHEMA, run_alerts)
    assert_multiset(got.collect(), models.alerts(rows))


def test_alerts_rewrite_only_changed_dates(spark, scratch):
    # Made-up readings of one sensor that is too hot on two days.
    def deliver(rows):
        bodies = [
            (k, None, "edge/sensor/a", bytearray(json.dumps({"sensor_id": "a", "temperature": t, "timestamp": f"2026-03-{at}:00+00:00"}).encode()))
            for k, at, t in rows
        ]
        spark.createDataFrame(bodies, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        table = run_alerts(spark, read_stream(spark, f"{scratch}/in", MESSAGE_SCHEMA), f"{scratch}/out", f"{scratch}/cp")
        return sorted((r.first_msg_offset, r.readings) for r in table.collect())

    def written(batch):
        return sorted(d for d in os.listdir(f"{scratch}/out/alerts/batch={batch}") if "=" in d)

    assert deliver([(1, "02T10:00", 40.0), (2, "02T23:59", 41.0), (3, "03T00:01", 42.0), (4, "04T08:00", 20.0), (5, "04T09:00", 19.0)]) == [(1, 3), (5, 1)]
    assert deliver([(6, "02T12:00", 30.0), (2, "02T23:59", 41.0)]) == [(1, 1), (2, 2), (5, 1)]
    assert written(1) == ["start_date=2026-03-02"]
    assert deliver([(7, "04T08:30", 36.0)]) == [(1, 1), (2, 2), (7, 2)]
    assert written(2) == ["start_date=2026-03-04"]
    assert deliver([(8, "05T08:30", 30.0)]) == [(1, 1), (2, 2), (7, 2)]
    assert not os.path.exists(f"{scratch}/out/alerts/batch=3")


def test_latest_values_rewrite_only_the_parts_of_a_batch(spark, scratch):
    table = keyed_table(f"{scratch}/latest", LATEST_SCHEMA, ["sensor_key"])
    sink = latest_value_sink(table, ["sensor_key"], ["msg_offset"])
    sink(spark.createDataFrame([(f"s{k}", k, None, "t", "old") for k in range(200)], LATEST_SCHEMA), 0)
    sink(spark.createDataFrame([("s7", 500, None, "t", "new"), ("s7", 400, None, "t", "older")], LATEST_SCHEMA), 1)
    parts = lambda batch: [d for d in os.listdir(f"{scratch}/latest/batch={batch}") if "=" in d]
    assert len(parts(0)) == 32 and len(parts(1)) == 1
    assert {r.sensor_key: r.payload for r in table.read(spark).collect()} == {f"s{k}": "new" if k == 7 else "old" for k in range(200)}


def forget_last_commit(checkpoint):
    """Make the last batch run again, as after a stop between its writes and its commit."""
    commits = [f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()]
    last = max(commits, key=int)
    for f in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{f}"):
            os.remove(f"{checkpoint}/commits/{f}")


def test_arrival_stamps_stay_across_restarts(spark, odd, scratch):
    files = split_into_files(spark, f"{odd}/sensor_messages.parquet", scratch, 4)

    def run():
        stream = read_stream(spark, f"{scratch}/in", MESSAGE_SCHEMA, max_files_per_trigger=1).select("msg_offset", "topic", "payload")
        start = datetime.datetime.now(datetime.timezone.utc)
        rows = rows_of(run_message_intake(spark, stream, f"{scratch}/out", f"{scratch}/cp"))
        return rows, norm(start - datetime.timedelta(milliseconds=1)), norm(datetime.datetime.now(datetime.timezone.utc))

    feed(files[:2], f"{scratch}/in")
    first, start, end = run()
    assert first and all(start <= r[1] <= end for r in first)
    forget_last_commit(f"{scratch}/cp")
    feed(files[2:], f"{scratch}/in")
    both, start, end = run()
    new = Counter(both) - Counter(first)
    assert not Counter(first) - Counter(both) and all(start <= r[1] <= end for r in new)
    expected = [(m["msg_offset"], m["topic"], models.text_of(m["payload"])) for m in models.load(f"{odd}/sensor_messages.parquet") if models.subscribed(m["topic"])]
    assert_multiset([(r[0], r[2], r[3]) for r in both], expected)


def test_visit_numbers_never_change(spark, odd, scratch):
    files = split_into_files(spark, f"{odd}/visit_log.parquet", scratch, 5)
    run = lambda: {r.request_id: r for r in run_visit_numbers(spark, read_stream(spark, f"{scratch}/in", VISIT_SCHEMA, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/cp").collect()}
    feed(files[:3], f"{scratch}/in")
    first = run()
    forget_last_commit(f"{scratch}/cp")
    feed(files[3:], f"{scratch}/in")
    both = run()
    source = {r.request_id: r for r in spark.read.parquet(f"{odd}/visit_log.parquet").collect()}
    assert {k: both[k] for k in first} == first
    assert sorted(r.visit_number for r in both.values()) == list(range(1, len(source) + 1))
    assert all(r.client_ip == (source[k].remote_addr if source[k].x_forwarded_for is None else source[k].x_forwarded_for) for k, r in both.items())


def test_visits_taken_in_together_are_numbered_in_order(spark, odd):
    together = streams.stream_visit_numbers(spark, odd)
    assert Counter(rows_of(together)) == Counter(rows_of(visit_plans.visit_sequence(spark.read.parquet(f"{odd}/visit_log.parquet"))))


@pytest.mark.parametrize("ahead", ["messages", "connects"])
def test_device_state_whatever_comes_first(spark, odd, scratch, ahead):
    sources = {"messages": (f"{odd}/sensor_messages.parquet", MESSAGE_SCHEMA), "connects": (f"{odd}/device_connects.parquet", CONNECT_SCHEMA)}
    files = {name: split_into_files(spark, path, f"{scratch}/{name}", 4) for name, (path, _) in sources.items()}

    def run():
        streams = [read_stream(spark, f"{scratch}/in_{name}", schema, max_files_per_trigger=1) for name, (_, schema) in sources.items()]
        return run_device_state(spark, *streams, f"{scratch}/out", f"{scratch}/cp")

    for name in sources:
        feed(files[name][: 3 if name == ahead else 0], f"{scratch}/in_{name}")
    run()
    forget_last_commit(f"{scratch}/cp")
    for name in sources:
        feed(files[name][3 if name == ahead else 0 :], f"{scratch}/in_{name}")
        shutil.copy(files[name][0], f"{scratch}/in_{name}/again.parquet")  # everything in it is delivered twice
    expected = models.device_state(models.load(sources["messages"][0]), models.load(sources["connects"][0]))
    assert_multiset(run().collect(), expected)
