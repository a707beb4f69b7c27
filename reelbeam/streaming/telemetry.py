"""Telemetry ingest as a stream: latest message per sensor key and the newest-N log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from reelbeam.functions.payload import decode_utf8_lenient, sensor_key
from reelbeam.functions.timeparts import stamp_arrival, utc_date
from reelbeam.plans.telemetry import ARRIVAL, SUBSCRIPTION, subscribed
from reelbeam.sources.tables import spread
from reelbeam.streaming.sinks import keyed_table, latest_value_sink, newest_log_sink, read_snapshot, run_to_end

LATEST_SCHEMA = StructType(
    [
        StructField("sensor_key", StringType()),
        StructField("msg_offset", LongType()),
        StructField("received_at", TimestampType()),
        StructField("topic", StringType()),
        StructField("payload", StringType()),
    ]
)
RECENT_SCHEMA = StructType([StructField("position", IntegerType())] + LATEST_SCHEMA.fields[1:])


def keyed_messages(messages: DataFrame, subscription: str = SUBSCRIPTION) -> DataFrame:
    """Subscribed messages as the store sees them: key, offset, arrival, topic, text."""
    text = decode_utf8_lenient("payload")
    rows = subscribed(messages, subscription).select("msg_offset", "received_at", "topic", text.alias("payload"))
    return rows.select(sensor_key("payload").alias("sensor_key"), "msg_offset", "received_at", "topic", "payload")


@dataclass
class TelemetryResult:
    latest: DataFrame
    recent: DataFrame


def run_telemetry(
    spark: SparkSession,
    messages: DataFrame,
    output: str,
    checkpoint: str,
    n: int = 100,
    available_now: bool = True,
) -> TelemetryResult:
    """Consume a message stream, keeping ``output``/latest (one record per sensor key,
    last arrival wins, nothing expires) and ``output``/recent (the ``n`` newest
    messages). One query feeds both tables, so each body is decoded once; both
    are written per batch id and a restart resumes from ``checkpoint``. The latest values
    lie in parts by key, of which a batch rewrites those that its messages fall in."""
    latest_path, recent_path = f"{output}/latest", f"{output}/recent"
    latest = keyed_table(latest_path, LATEST_SCHEMA, ["sensor_key"])
    to_latest = latest_value_sink(latest, ["sensor_key"], ARRIVAL)
    to_recent = newest_log_sink(recent_path, RECENT_SCHEMA, ARRIVAL, n)

    def both(batch: DataFrame, batch_id: int) -> None:
        # Bodies are parsed per micro-batch, and the keyed rows are cached for the two sinks.
        keyed = keyed_messages(spread(batch)).persist()
        try:
            to_latest(keyed, batch_id)
            to_recent(keyed, batch_id)
        finally:
            keyed.unpersist()

    run_to_end(messages.writeStream.foreachBatch(both), checkpoint, available_now)
    return TelemetryResult(
        latest=latest.read(spark),
        recent=read_snapshot(spark, recent_path, RECENT_SCHEMA),
    )


ARCHIVE_COLUMNS = ["msg_offset", "received_at", "topic", "payload", "received_date"]


def run_message_archive(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Append every received message, as received, to Parquet files under ``output``
    partitioned by UTC arrival date. The file sink's commit log makes each row land
    exactly once across restarts; earlier partitions are never rewritten."""
    rows = messages.withColumn("received_date", utc_date("received_at"))
    builder = rows.writeStream.format("parquet").option("path", output).partitionBy("received_date").outputMode("append")
    run_to_end(builder, checkpoint, available_now)
    return read_archive(spark, output)


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    schema = "msg_offset bigint, received_at timestamp, topic string, payload binary, received_date date"
    return spark.read.schema(schema).parquet(output).select(*ARCHIVE_COLUMNS)


INTAKE_SCHEMA = StructType(
    [StructField("msg_offset", LongType()), StructField("received_at", TimestampType()), StructField("topic", StringType()), StructField("payload", StringType())]
)


def run_message_intake(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Stamp each subscribed message with the time it is taken in and keep it in a log.

    ``messages`` needs msg_offset, topic and payload, as a broker delivers them. A micro-batch has
    one stamp, which the checkpoint holds before any row is written; a batch that is replayed
    after a failure gets the same stamp. The file sink's commit log makes every message land as
    often as it was delivered, whatever the restarts. The log is partitioned by UTC date.
    """
    rows = subscribed(messages).select(
        "msg_offset", stamp_arrival(F.lit(None).cast("timestamp")).alias("received_at"), "topic", decode_utf8_lenient("payload").alias("payload")
    )
    dated = rows.withColumn("received_date", utc_date("received_at"))
    builder = dated.writeStream.format("parquet").option("path", output).partitionBy("received_date").outputMode("append")
    run_to_end(builder, checkpoint, available_now)
    return spark.read.schema(INTAKE_SCHEMA).parquet(output).select(*INTAKE_SCHEMA.fieldNames())
