"""Edge-sensor message reports.

Messages are the subscriber's envelopes (offset, arrival time, topic, raw body).
Arrival order is (received_at, msg_offset). The subscription 'edge/sensor/#' selects
the messages the ingest sees; bodies are decoded leniently and parsed as strict JSON
objects entirely with Spark built-ins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbeam.functions.payload import (
    READING_FIELDS,
    UTF8_SEQUENCE_HEX,
    decode_utf8_lenient,
    parse_json_object,
    reading_fields,
    sensor_key,
)
from reelbeam.functions.timeparts import iso_utc_text, utc_date, utc_hour_start
from reelbeam.functions.topics import topic_matches
from reelbeam.operators.latest import last_n, last_n_per_key, latest_by_key
from reelbeam.operators.quality import reasons
from reelbeam.operators.sequences import max_before, previous_value
from reelbeam.operators.skew import lookup
from reelbeam.session import materialize

SUBSCRIPTION = "edge/sensor/#"
ARRIVAL = ["received_at", "msg_offset"]
MEASURES = ["temperature", "humidity", "voltage"]


def subscribed(messages: DataFrame, subscription: str = SUBSCRIPTION) -> DataFrame:
    """Messages delivered to ``subscription``, unchanged."""
    return messages.where(topic_matches("topic", subscription))


def decoded(messages: DataFrame) -> DataFrame:
    """Adds ``payload_text``: the body as UTF-8 with invalid bytes dropped."""
    return messages.withColumn("payload_text", decode_utf8_lenient("payload"))


def payload_decode(messages: DataFrame) -> DataFrame:
    return messages.select("msg_offset", decode_utf8_lenient("payload").alias("payload_text"))


def keyed(messages: DataFrame, subscription: str = SUBSCRIPTION) -> DataFrame:
    """Subscribed messages with decoded text and their store key (``sensor_key``)."""
    return decoded(subscribed(messages, subscription)).withColumn("sensor_key", sensor_key("payload_text"))


def sensor_keys(messages: DataFrame) -> DataFrame:
    return keyed(messages).select("msg_offset", "sensor_key")


def message_envelope(messages: DataFrame) -> DataFrame:
    """Store key 'mqtt:last:<key>' and the JSON envelope of arrival time, topic, text."""
    k = keyed(messages)
    envelope = F.to_json(
        F.struct(
            iso_utc_text("received_at").alias("received_at"),
            F.col("topic").alias("topic"),
            F.col("payload_text").alias("payload"),
        )
    )
    return k.select(
        "msg_offset", "sensor_key", F.concat(F.lit("mqtt:last:"), F.col("sensor_key")).alias("store_key"), envelope.alias("envelope")
    )


READING_COLUMNS = ["sensor_id", "seq", "temperature", "humidity", "voltage", "edge_node", "reading_ts"]


def decode_readings(
    messages: DataFrame,
    keep: list[str] | None = None,
    require: list[str] | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    """One typed reading per subscribed message; nulls where absent or unreadable.

    ``keep`` names extra input columns to carry along; ``fields`` limits the reading
    columns to those a report uses (type checks on parsed values are the main cost
    after tokenising). ``require`` names reading fields that must be non-null; those
    rows are dropped inside the projection that extracts the fields (a generator over
    a filtered one-element array), because a separate filter would be pushed below
    that projection and repeat the JSON parse.
    """
    keep = keep or []
    wanted = list(READING_COLUMNS) if fields is None else [c for c in READING_COLUMNS if c in set(fields) | set(require or [])]
    # Decoding in its own projection lets the parse read the text three times (two
    # wrappers and a check) without decoding three times.
    texts = subscribed(messages).select("msg_offset", "received_at", decode_utf8_lenient("payload").alias("_text"), *keep)
    parsed = texts.select("msg_offset", "received_at", parse_json_object(F.col("_text"), READING_FIELDS).alias("_obj"), *keep)
    by_name = dict(zip(READING_COLUMNS, reading_fields(F.col("_obj"))))
    extracted = parsed.select("msg_offset", "received_at", *[by_name[c] for c in wanted], *keep)
    if not require:
        return extracted
    # The generator only sees already extracted columns, so the extraction above stays
    # in a code-generated projection.
    row = F.struct(*[F.col(c) for c in extracted.columns])

    def complete(r):
        cond = F.lit(True)
        for name in require:
            cond = cond & r[name].isNotNull()
        return cond

    return extracted.select(F.inline(F.filter(F.array(row), complete)))


def latest_per_sensor(messages: DataFrame) -> DataFrame:
    """Per store key, the message last in arrival order (what the latest-value store holds)."""
    k = keyed(messages).withColumn("payload", F.col("payload_text"))
    return latest_by_key(k, ["sensor_key"], ARRIVAL, ["msg_offset", "received_at", "topic", "payload"])


def recent_messages(messages: DataFrame, n: int = 100) -> DataFrame:
    """The last ``n`` subscribed messages in arrival order, position 1 the newest."""
    rows = subscribed(messages).select("msg_offset", "received_at", "topic", "payload")
    newest = last_n(rows, ARRIVAL, n)
    return newest.select("position", "msg_offset", "received_at", "topic", decode_utf8_lenient("payload").alias("payload"))


def recent_per_sensor(messages: DataFrame, n: int = 10) -> DataFrame:
    """Per store key, the last ``n`` messages, position 1 the newest."""
    k = keyed(messages)
    ranked = last_n_per_key(k, ["sensor_key"], ARRIVAL, n)
    return ranked.select("sensor_key", "position", "msg_offset", "received_at", "topic", F.col("payload_text").alias("payload"))


def unique_readings(messages: DataFrame, require: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Decoded readings with each msg_offset once (replayed copies are identical).

    The raw subscribed messages are de-duplicated first, so bodies are parsed after
    the shuffle, spread over all shuffle partitions, and each copy is parsed once.
    """
    return decode_readings(subscribed(messages).dropDuplicates(["msg_offset"]), require=require, fields=fields)


def sensor_reading_stats(messages: DataFrame) -> DataFrame:
    """Per sensor: readings and mean / min / max of each measure (NaN and null skipped)."""
    r = unique_readings(messages, require=["sensor_id"], fields=MEASURES)
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in MEASURES:
        v = F.when(~F.isnan(m), F.col(m))
        aggs += [F.avg(v).alias(f"avg_{m}"), F.min(v).alias(f"min_{m}"), F.max(v).alias(f"max_{m}")]
    return r.groupBy("sensor_id").agg(*aggs)


def sensor_hourly_stats(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC hour of the reading's own time: readings and measure means.

    Takes unique readings (see :func:`unique_readings`), so the stream job can reuse it;
    decode them with ``require=["sensor_id", "reading_ts"]`` so that the filter below
    finds nothing to drop and the payload is parsed once.
    """
    r = readings.where(F.col("sensor_id").isNotNull() & F.col("reading_ts").isNotNull())
    return r.groupBy("sensor_id", utc_hour_start("reading_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(F.when(~F.isnan(m), F.col(m))).alias(f"avg_{m}") for m in MEASURES],
    )


def edge_node_stats(messages: DataFrame) -> DataFrame:
    """Per edge node: readings relayed, distinct sensors, first and last arrival."""
    r = unique_readings(messages, require=["edge_node"], fields=["sensor_id"])
    return r.groupBy("edge_node").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def reading_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sensor: readings and approximate median / 95th percentile of temperature and voltage."""
    r = unique_readings(messages, require=["sensor_id"], fields=["temperature", "voltage"])
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in ["temperature", "voltage"]:
        aggs.append(F.percentile_approx(F.when(~F.isnan(m), F.col(m)), [0.5, 0.95], accuracy).alias(f"_q_{m}"))
    q = r.groupBy("sensor_id").agg(*aggs)
    return q.select(
        "sensor_id",
        "readings",
        F.col("_q_temperature")[0].alias("p50_temperature"),
        F.col("_q_temperature")[1].alias("p95_temperature"),
        F.col("_q_voltage")[0].alias("p50_voltage"),
        F.col("_q_voltage")[1].alias("p95_voltage"),
    )


def active_sensors(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: subscribed messages and the estimated number of distinct store keys."""
    k = keyed(messages)
    return k.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("sensor_key", rsd).cast("double").alias("active_sensors"),
    )


def latest_by_reading_time(messages: DataFrame) -> DataFrame:
    """Per sensor, the reading with the newest own timestamp (arrival order breaks ties)."""
    r = decode_readings(messages, require=["sensor_id", "reading_ts"])
    values = ["msg_offset", "reading_ts", "seq", "temperature", "humidity", "voltage", "edge_node"]
    rec = F.struct(*[F.col(c) for c in values])
    agg = r.groupBy("sensor_id").agg(
        F.max_by(rec, F.struct(F.col("reading_ts"), F.col("received_at"), F.col("msg_offset"))).alias("_r")
    )
    return agg.select("sensor_id", *[F.col("_r")[c].alias(c) for c in values])


def late_readings(messages: DataFrame) -> DataFrame:
    """Readings that arrived after a reading of the same sensor with a later own time,
    with how many seconds older they are than the newest reading seen before them.

    Replayed copies (same offset) are evaluated once and repeated in the output.
    """
    copies = subscribed(messages).groupBy("msg_offset", "received_at", "topic", "payload").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    r = decode_readings(copies, keep=["_copies"], require=["sensor_id", "reading_ts"], fields=[])
    distinct = r.select("msg_offset", "received_at", "sensor_id", "reading_ts", "_copies")
    flagged = max_before(distinct, "sensor_id", ARRIVAL, "reading_ts", "_newest_before")
    late = flagged.where(F.col("_newest_before") > F.col("reading_ts"))
    lateness = (F.unix_micros("_newest_before") - F.unix_micros("reading_ts")) / F.lit(1_000_000.0)
    out = late.select(
        "msg_offset", "sensor_id", "reading_ts", "received_at", lateness.alias("lateness_seconds"), "_copies"
    )
    return out.select(
        "msg_offset", "sensor_id", "reading_ts", "received_at", "lateness_seconds",
        F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def seq_gaps(messages: DataFrame) -> DataFrame:
    """Per sensor, how seq runs in arrival order: drops, missing numbers and repeats."""
    r = unique_readings(messages, require=["sensor_id", "seq"], fields=[])
    r = r.select("sensor_id", "received_at", "msg_offset", "seq")
    with_prev = previous_value(r, "sensor_id", ARRIVAL, "seq", "_prev")
    step = F.col("seq").cast("decimal(20,0)") - F.col("_prev").cast("decimal(20,0)")  # any two numbers
    return with_prev.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(step < 0).cast("bigint").alias("seq_drops"),
        F.coalesce(F.sum(F.when(step > 1, step - 1)), F.lit(0)).try_cast("bigint").alias("missing_seq"),
        F.count_if(step == 0).cast("bigint").alias("repeated_seq"),
    )


def sensor_silence(messages: DataFrame) -> DataFrame:
    """Per sensor: readings, the longest silence between two consecutive arrivals (in
    seconds) and the arrival that ended it, each msg_offset taken once.

    Long silences point at devices or relays that dropped out. The previous arrival of
    every reading comes from the sliced arrival-order operator, so a sensor that
    sends a large share of all messages is still spread over many tasks.
    """
    r = unique_readings(messages, require=["sensor_id"], fields=[]).select("sensor_id", "received_at", "msg_offset")
    with_prev = previous_value(r, "sensor_id", ARRIVAL, "received_at", "_prev_at")
    gap = (F.unix_micros("received_at") - F.unix_micros("_prev_at")) / F.lit(1_000_000.0)
    g = with_prev.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max_by(
            F.struct(gap.alias("gap"), F.col("received_at").alias("at")),
            F.when(gap.isNotNull(), F.struct(gap, F.col("received_at"), F.col("msg_offset"))),
        ).alias("_longest"),
    )
    return g.select(
        "sensor_id", "readings", F.col("_longest.gap").alias("longest_silence_seconds"), F.col("_longest.at").alias("silence_ended_at")
    )


def sensor_daily_uptime(messages: DataFrame) -> DataFrame:
    """Per sensor and UTC day of arrival: readings, first and last arrival, and the
    longest silence between two consecutive arrivals within that day (null for a day
    with one reading), each msg_offset taken once."""
    r = unique_readings(messages, require=["sensor_id"], fields=[]).select("sensor_id", "received_at", "msg_offset")
    with_prev = previous_value(r, "sensor_id", ARRIVAL, "received_at", "_prev_at")
    same_day = utc_date("_prev_at") == utc_date("received_at")
    gap = F.when(same_day, (F.unix_micros("received_at") - F.unix_micros("_prev_at")) / F.lit(1_000_000.0))
    return with_prev.groupBy("sensor_id", utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max(gap).alias("longest_silence_seconds"),
    )


def reading_runs(readings: DataFrame, connects: DataFrame) -> DataFrame:
    """Adds ``run_start``: the latest start of the reading's device at or before its own time.

    ``readings`` needs sensor_id, reading_ts and msg_offset. Starts and readings are put in one
    order of time and the last start is carried forward in slices, so neither a sensor with a
    large share of all readings nor one that restarts all the time meets in one task.
    """
    no_start = F.lit(None).cast("timestamp")
    starts = connects.where((F.col("session") == "new") & F.col("sensor_id").isNotNull()).select(
        "sensor_id", F.col("connected_at").alias("_at"), F.lit(0).alias("_kind"), F.col("connect_id").alias("_id"), F.col("connected_at").alias("_start")
    )
    events = readings.withColumns({"_at": F.col("reading_ts"), "_kind": F.lit(1), "_id": F.col("msg_offset"), "_start": no_start})
    together = events.unionByName(starts, allowMissingColumns=True)
    placed = max_before(together, "sensor_id", ["_at", "_kind", "_id"], "_start", "run_start").where(F.col("_kind") == 1)
    return placed.drop("_at", "_kind", "_id", "_start")


def message_loss(messages: DataFrame, connects: DataFrame) -> DataFrame:
    """Per sensor and device run, how many sequence numbers never arrived in a readable reading.

    A device counts from 1 whenever it starts, so its run is known from the connection log and a
    late reading is never taken for a restart. Readings before any known start form a run with a
    null ``run_start``, counted from its first reading in arrival order.
    """
    readings = decode_readings(messages, require=["sensor_id", "seq", "reading_ts"], fields=[])
    # Repeated deliveries and numbers are merged before anything is counted.
    numbers = materialize(
        reading_runs(readings, connects).groupBy("sensor_id", "run_start", "seq").agg(F.min(F.struct(*ARRIVAL)).alias("_arrival")), "run_numbers"
    )
    open_run = F.when(F.col("run_start").isNull(), F.col("_arrival"))
    first = materialize(numbers.groupBy("sensor_id").agg(F.min_by("seq", open_run).alias("_first"), F.count(F.lit(1)).alias("_n")), "first_numbers")
    counted = lookup(numbers, first, "sensor_id", "_n").withColumn("first_seq", F.when(F.col("run_start").isNull(), F.col("_first")).otherwise(1))
    runs = counted.groupBy("sensor_id", "run_start", "first_seq").agg(
        F.max("seq").alias("last_seq"), F.count_if(F.col("seq") >= F.col("first_seq")).alias("received_seq")
    )
    whole = lambda c: F.col(c).cast("decimal(20,0)")
    missing = F.when(F.col("last_seq") < F.col("first_seq"), 0).otherwise(whole("last_seq") - whole("first_seq") + 1 - whole("received_seq"))
    return runs.select("sensor_id", "run_start", "first_seq", "last_seq", "received_seq", missing.cast("decimal(20,0)").alias("missing_seq"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Topic and body pairs received on two or more rows."""
    g = messages.groupBy("topic", "payload").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return g.where(F.col("deliveries") >= 2)


def message_checks(messages: DataFrame) -> DataFrame:
    """All messages with ``reasons``: topic, encoding, json, sensor_id (in that order)."""
    texts = messages.withColumn("_text", decode_utf8_lenient("payload"))
    parsed = texts.withColumn("_obj", parse_json_object(F.col("_text"), READING_FIELDS)).drop("_text")
    obj = F.col("_obj")
    sid = obj["sensor_id"]
    good_id = sid.isNotNull() & (F.schema_of_variant(sid) == F.lit("STRING")) & (
        F.coalesce(F.variant_get(sid, "$", "string"), F.lit("")) != F.lit("")
    )
    checks = [
        ("topic", ~topic_matches("topic", SUBSCRIPTION)),
        ("encoding", ~F.is_valid_utf8(F.col("payload").cast("string"))),
        ("json", obj.isNull()),
        ("sensor_id", obj.isNotNull() & ~F.coalesce(good_id, F.lit(False))),
    ]
    return parsed.withColumn("reasons", reasons(checks))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot yield a sensor reading, with the reasons."""
    return message_checks(messages).where(F.size("reasons") > 0).drop("_obj")


# ------------------------------------------------------ expected-result SQL
# DuckDB statements over ``sensor_messages`` for the reports that do not parse JSON.

_SUBSCRIBED_SQL = "(topic = 'edge/sensor' OR starts_with(topic, 'edge/sensor/'))"
_DECODE_SQL = f"decode(unhex(regexp_replace(hex(payload), '({UTF8_SEQUENCE_HEX})|[0-9A-F]{{2}}', '\\1', 'g')))"

TOPIC_FILTER_SQL = f"SELECT * FROM sensor_messages WHERE {_SUBSCRIBED_SQL}"
PAYLOAD_DECODE_SQL = f"SELECT msg_offset, {_DECODE_SQL} AS payload_text FROM sensor_messages"
RECENT_MESSAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY received_at DESC, msg_offset DESC) AS INTEGER) AS position,
       msg_offset, received_at, topic, {_DECODE_SQL} AS payload
FROM (SELECT * FROM sensor_messages WHERE {_SUBSCRIBED_SQL} ORDER BY received_at DESC, msg_offset DESC LIMIT 100)
"""
DUPLICATE_DELIVERIES_SQL = """
SELECT topic, payload, count(*) AS deliveries, count(DISTINCT msg_offset) AS distinct_offsets,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM sensor_messages GROUP BY topic, payload HAVING count(*) >= 2
"""
MESSAGE_ARCHIVE_SQL = (
    "SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS received_date "
    "FROM sensor_messages"
)
