"""Sensor-message reports and jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeam.functions.payload import reading_fields
from reelbeam.plans import telemetry as plans
from reelbeam.session import run_folder
from reelbeam.sources.tables import CONNECTS, read_messages, read_table

READING_NAMES = ["sensor_id", "seq", "temperature", "humidity", "voltage", "edge_node", "reading_ts"]


def topic_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.subscribed(read_messages(spark, tables_dir))


def payload_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.payload_decode(read_messages(spark, tables_dir))


def sensor_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.sensor_keys(read_messages(spark, tables_dir))


def message_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.message_envelope(read_messages(spark, tables_dir))


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.decode_readings(read_messages(spark, tables_dir))


def latest_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.latest_per_sensor(read_messages(spark, tables_dir))


def recent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.recent_messages(read_messages(spark, tables_dir), 100)


def recent_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.recent_per_sensor(read_messages(spark, tables_dir), 10)


def sensor_reading_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.sensor_reading_stats(read_messages(spark, tables_dir))


def sensor_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = plans.unique_readings(read_messages(spark, tables_dir), require=["sensor_id", "reading_ts"], fields=plans.MEASURES)
    return plans.sensor_hourly_stats(readings)


def edge_node_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.edge_node_stats(read_messages(spark, tables_dir))


def reading_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.reading_quantiles(read_messages(spark, tables_dir))


def active_sensors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.active_sensors(read_messages(spark, tables_dir))


def latest_by_reading_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.latest_by_reading_time(read_messages(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.late_readings(read_messages(spark, tables_dir))


def seq_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.seq_gaps(read_messages(spark, tables_dir))


def sensor_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.sensor_silence(read_messages(spark, tables_dir))


def sensor_daily_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.sensor_daily_uptime(read_messages(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.duplicate_deliveries(read_messages(spark, tables_dir))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the message quarantine job into a fresh folder; returns the quarantined messages."""
    return run_message_quarantine(spark, read_messages(spark, tables_dir), run_folder(spark, "message_quarantine")).quarantined


@dataclass
class MessageQuarantineResult:
    readings: DataFrame
    quarantined: DataFrame
    passed_count: int
    quarantined_count: int


def run_message_quarantine(spark: SparkSession, messages: DataFrame, output: str) -> MessageQuarantineResult:
    """Check every message once and write, as two partitions of ``output``, the decoded
    readings of passing messages and the untouched failing messages with reasons."""
    checked = plans.message_checks(messages)
    failed = F.size("reasons") > 0
    layout = checked.select(
        "msg_offset", "received_at", "topic", F.when(failed, F.col("payload")).alias("payload"), "reasons",
        *[F.when(~failed, c).alias(n) for c, n in zip(reading_fields(F.col("_obj")), READING_NAMES)],
    )
    outcome = F.when(failed, F.lit("quarantined")).otherwise(F.lit("passed"))
    layout = layout.withColumn("outcome", outcome)
    layout.write.partitionBy("outcome").parquet(output)
    stored = spark.read.schema(layout.schema).parquet(output)
    readings = stored.where(F.col("outcome") == "passed").select(
        "msg_offset", "received_at", "sensor_id", "seq", "temperature", "humidity", "voltage", "edge_node", "reading_ts"
    )
    quarantined = stored.where(F.col("outcome") == "quarantined").select("msg_offset", "received_at", "topic", "payload", "reasons")
    counts = {r["outcome"]: r["n"] for r in stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    return MessageQuarantineResult(readings, quarantined, counts.get("passed", 0), counts.get("quarantined", 0))


def message_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and device run, sequence numbers that never arrived."""
    return plans.message_loss(read_messages(spark, tables_dir), read_table(spark, tables_dir, CONNECTS))
