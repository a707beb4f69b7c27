"""Telemetry reports against plain-Python models over the odd-rows message table."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelbeam.jobs import telemetry as jobs
from reelbeam.plans import telemetry as plans
from tests import models
from tests.support import assert_multiset, assert_same, rows_of


@pytest.fixture(scope="module")
def messages(odd):
    return models.load(f"{odd}/sensor_messages.parquet")


def test_sensor_key(spark, odd, messages):
    expected = [(m["msg_offset"], models.key_of(models.text_of(m["payload"]))) for m in messages if models.subscribed(m["topic"])]
    assert_multiset(jobs.sensor_key(spark, odd).collect(), expected)


def test_decode_readings(spark, odd, messages):
    cols = ["msg_offset", "received_at", "sensor_id", "seq", "temperature", "humidity", "voltage", "edge_node", "reading_ts"]
    expected = [tuple(r[c] for c in cols) for r in models.decoded_readings(messages)]
    df = jobs.decode_readings(spark, odd)
    assert df.columns == cols
    assert_multiset(df.collect(), expected)


def test_latest_per_sensor(spark, odd, messages):
    assert_multiset(jobs.latest_per_sensor(spark, odd).collect(), models.latest_per_sensor(messages))


def test_recent_per_sensor(spark, odd, messages):
    assert_multiset(jobs.recent_per_sensor(spark, odd).collect(), models.recent_per_sensor(messages))


def test_latest_by_reading_time(spark, odd, messages):
    assert_multiset(jobs.latest_by_reading_time(spark, odd).collect(), models.latest_by_reading_time(messages))


def test_late_readings(spark, odd, messages):
    assert_multiset(jobs.late_readings(spark, odd).collect(), models.late_readings(messages))


def test_seq_gaps(spark, odd, messages):
    assert_multiset(jobs.seq_gaps(spark, odd).collect(), models.seq_gaps(messages))


def test_sensor_reading_stats(spark, odd, messages):
    assert_multiset(jobs.sensor_reading_stats(spark, odd).collect(), models.sensor_reading_stats(messages))


def test_sensor_hourly_stats(spark, odd, messages):
    assert_multiset(jobs.sensor_hourly_stats(spark, odd).collect(), models.sensor_hourly_stats(messages))


def test_edge_node_stats(spark, odd, messages):
    assert_multiset(jobs.edge_node_stats(spark, odd).collect(), models.edge_node_stats(messages))


def test_message_quarantine(spark, odd, messages):
    expected = [
        (m["msg_offset"], m["received_at"], m["topic"], m["payload"], models.message_reasons(m))
        for m in messages
        if models.message_reasons(m)
    ]
    got = jobs.message_quarantine(spark, odd)
    assert got.columns == ["msg_offset", "received_at", "topic", "payload", "reasons"]
    assert_multiset(got.collect(), expected)


def test_message_quarantine_splits_input(spark, odd, scratch):
    from reelbeam.sources.tables import read_messages

    result = jobs.run_message_quarantine(spark, read_messages(spark, odd), f"{scratch}/q")
    total = read_messages(spark, odd).count()
    assert result.passed_count + result.quarantined_count == total
    assert result.readings.where(F.col("sensor_id").isNull()).count() == 0


def test_message_envelope(spark, odd, messages):
    got = jobs.message_envelope(spark, odd).collect()
    by_offset = {}
    for m in messages:
        if models.subscribed(m["topic"]):
            by_offset[m["msg_offset"]] = m
    assert len(got) == sum(1 for m in messages if models.subscribed(m["topic"]))
    for r in got:
        m = by_offset[r.msg_offset]
        text = models.text_of(m["payload"])
        key = models.key_of(text)
        assert r.sensor_key == key and r.store_key == f"mqtt:last:{key}"
        envelope = json.loads(r.envelope)
        assert envelope == {"received_at": m["received_at"].isoformat(), "topic": m["topic"], "payload": text}


def test_active_sensors_within_five_percent(spark, odd, messages):
    exact = defaultdict(set)
    counts = Counter()
    for m in messages:
        if models.subscribed(m["topic"]):
            day = models.naive(m["received_at"]).date()
            exact[day].add(models.key_of(models.text_of(m["payload"])))
            counts[day] += 1
    for r in jobs.active_sensors_approx(spark, odd).collect():
        assert r.messages == counts[r.day]
        assert abs(r.active_sensors - len(exact[r.day])) <= 0.05 * len(exact[r.day])


def test_reading_quantiles_rank_bounds(spark, odd, messages):
    per = defaultdict(list)
    for r in models.unique_by_offset(models.decoded_readings(messages)):
        if r["sensor_id"] is not None:
            per[r["sensor_id"]].append(r)
    for row in jobs.reading_quantiles_approx(spark, odd).collect():
        rows = per[row.sensor_id]
        assert row.readings == len(rows)
        for m, q, got in [("temperature", 0.5, row.p50_temperature), ("temperature", 0.95, row.p95_temperature),
                          ("voltage", 0.5, row.p50_voltage), ("voltage", 0.95, row.p95_voltage)]:
            values = sorted(models.finite_values([r[m] for r in rows]))
            if not values:
                assert got is None
                continue
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


@pytest.mark.parametrize("name", ["topic_filter", "payload_decode", "recent_messages", "duplicate_deliveries"])
def test_reports_equal_expected_sql(spark, odd, sf001, name):
    sql = {
        "topic_filter": plans.TOPIC_FILTER_SQL,
        "payload_decode": plans.PAYLOAD_DECODE_SQL,
        "recent_messages": plans.RECENT_MESSAGES_SQL,
        "duplicate_deliveries": plans.DUPLICATE_DELIVERIES_SQL,
    }[name]
    for tables in (odd, sf001):
        assert_same(getattr(jobs, name)(spark, tables), tables, sql)


def test_recent_messages_keeps_identical_copies(spark):
    # Made-up deliveries: 101 messages where the oldest two are identical copies.
    rows = [(i, f"2026-03-02 00:00:{i % 60:02d}", "edge/sensor/a", b"{}") for i in range(101)]
    rows.append(rows[-1])
    df = spark.createDataFrame(rows, "msg_offset bigint, received_at string, topic string, payload binary").withColumn(
        "received_at", F.to_timestamp("received_at")
    )
    df = df.withColumn("received_at", F.timestamp_seconds(F.col("msg_offset")))
    got = plans.recent_messages(df, 100).collect()
    assert [r.position for r in got] == list(range(1, 101))
    offsets = Counter(r.msg_offset for r in got)
    assert offsets[100] == 2 and 1 not in offsets and 0 not in offsets


def test_latest_value_is_last_arrival_even_if_older_reading(spark):
    # Made-up readings: the second arrival carries an older reading time.
    rows = [
        (1, 10, "edge/sensor/a", b'{"sensor_id": "a", "timestamp": "2026-03-02T10:00:00+00:00"}'),
        (2, 20, "edge/sensor/a", b'{"sensor_id": "a", "timestamp": "2026-03-02T09:00:00+00:00"}'),
    ]
    df = spark.createDataFrame(rows, "msg_offset bigint, secs long, topic string, payload binary").select(
        "msg_offset", F.timestamp_seconds("secs").alias("received_at"), "topic", "payload"
    )
    latest = plans.latest_per_sensor(df).collect()
    assert [(r.sensor_key, r.msg_offset) for r in latest] == [("a", 2)]
    by_time = plans.latest_by_reading_time(df).collect()
    assert [(r.sensor_id, r.msg_offset) for r in by_time] == [("a", 1)]
    late = plans.late_readings(df).collect()
    assert [(r.msg_offset, r.lateness_seconds) for r in late] == [(2, 3600.0)]


def test_hot_sensor_spans_chunks(spark):
    # Made-up hot sensor whose readings span many hours, with resets and repeats.
    seqs = [1, 2, 4, 4, 1, 2, 3, 9]
    rows = [(i, i * 5000, "edge/sensor/h", json.dumps({"sensor_id": "h", "seq": s}).encode()) for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "msg_offset bigint, secs long, topic string, payload binary").select(
        "msg_offset", F.timestamp_seconds("secs").alias("received_at"), "topic", "payload"
    )
    got = rows_of(plans.seq_gaps(df))
    assert got == [("h", 8, 1, 1 + 5, 1)]


def test_sensor_silence(spark, odd, messages):
    assert_multiset(jobs.sensor_silence(spark, odd).collect(), models.sensor_silence(messages))


def test_sensor_daily_uptime(spark, odd, messages):
    assert_multiset(jobs.sensor_daily_uptime(spark, odd).collect(), models.sensor_daily_uptime(messages))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_message_loss(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    starts = defaultdict(list)
    for c in spark.read.parquet(f"{tables}/device_connects.parquet").where("session = 'new' and sensor_id is not null").collect():
        starts[c.sensor_id].append(models.naive(c.connected_at))
    runs = defaultdict(list)
    for r in models.decoded_readings(models.load(f"{tables}/sensor_messages.parquet")):
        if r["sensor_id"] is not None and r["seq"] is not None and r["reading_ts"]:
            begun = [s for s in starts[r["sensor_id"]] if s <= r["reading_ts"]]
            runs[r["sensor_id"], max(begun, default=None)].append((r["received_at"], r["msg_offset"], r["seq"]))
    expected = []
    for (sensor, start), rows in runs.items():
        first, last = 1 if start else min(rows)[2], max(r[2] for r in rows)
        received = len({r[2] for r in rows if first <= r[2]})
        expected.append((sensor, start, first, last, received, max(0, last - first + 1 - received)))
    assert len(runs) > len(starts) > 0
    assert_multiset([(*r[:5], int(r[5])) for r in jobs.message_loss(spark, tables).collect()], expected)


def test_repeated_keys_inside_a_value_null_only_that_value(spark):
    # Made-up bodies; a device should never send them.
    bodies = [
        '{"sensor_id":"a","seq":1,"temperature":{"x":1,"x":2}}',
        '{"sensor_id":"a","seq":1,"humidity":40.5,"diag":{"x":1,"x":2}}',
        '{"sensor_id":"a","seq":1,"diag":[{"x":1,"x":2}]} more',
        '{"sensor_id":{"x":1,"x":2},"seq":1}',
    ]
    rows = spark.createDataFrame([(k, None, "edge/sensor/a", bytearray(b.encode())) for k, b in enumerate(bodies)], "msg_offset long, received_at timestamp, topic string, payload binary")
    got = {r.msg_offset: (r.sensor_id, r.seq, r.temperature, r.humidity) for r in plans.decode_readings(rows).collect()}
    assert got == {0: ("a", 1, None, None), 1: ("a", 1, None, 40.5), 2: (None, None, None, None), 3: (None, 1, None, None)}
    assert {r.msg_offset: r.reasons for r in plans.message_quarantine(rows).collect()} == {2: ["json"], 3: ["sensor_id"]}
