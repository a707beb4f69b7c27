"""Stream jobs over a tables folder: each call runs the stream over the files present
(``availableNow``) into a fresh folder under the shared checkpoint root and returns
the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbeam.session import run_folder
from reelbeam.sources.streams import table_stream
from reelbeam.sources.tables import CATALOG, CATALOG_SCHEMA, CONNECT_SCHEMA, CONNECTS, MESSAGE_SCHEMA, MESSAGES, VISIT_SCHEMA, VISITS
from reelbeam.streaming.aggregates import run_genre_stats_stream, run_sensor_hourly_stream, run_visit_stream
from reelbeam.streaming.alerts import run_alerts
from reelbeam.streaming.devices import run_device_state
from reelbeam.streaming.telemetry import run_message_archive, run_message_intake, run_telemetry
from reelbeam.streaming.visits import run_visit_numbers


def _folder(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_folder(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def stream_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folder(spark, "stream_telemetry")
    return run_telemetry(spark, table_stream(spark, tables_dir, MESSAGES, MESSAGE_SCHEMA), out, ckpt).latest


def stream_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folder(spark, "stream_recent")
    return run_telemetry(spark, table_stream(spark, tables_dir, MESSAGES, MESSAGE_SCHEMA), out, ckpt).recent


def message_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folder(spark, "message_archive")
    return run_message_archive(spark, table_stream(spark, tables_dir, MESSAGES, MESSAGE_SCHEMA), out, ckpt)


def stream_sensor_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folder(spark, "stream_sensor_hourly")
    return run_sensor_hourly_stream(spark, table_stream(spark, tables_dir, MESSAGES, MESSAGE_SCHEMA), out, ckpt)


def stream_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folder(spark, "stream_visits")
    return run_visit_stream(spark, table_stream(spark, tables_dir, VISITS, VISIT_SCHEMA), out, ckpt)


def genre_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _folder(spark, "genre_stats_stream")
    return run_genre_stats_stream(spark, table_stream(spark, tables_dir, CATALOG, CATALOG_SCHEMA), out, ckpt)


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of readings outside the normal range of temperature, humidity or voltage."""
    out, ckpt = _folder(spark, "stream_alerts")
    return run_alerts(spark, table_stream(spark, tables_dir, MESSAGES, MESSAGE_SCHEMA), out, ckpt)


def stream_device_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per device: its last known values, last start and last sign of life."""
    out, ckpt = _folder(spark, "stream_device_state")
    messages = table_stream(spark, tables_dir, MESSAGES, MESSAGE_SCHEMA)
    return run_device_state(spark, messages, table_stream(spark, tables_dir, CONNECTS, CONNECT_SCHEMA), out, ckpt)


def message_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribed messages with the time at which this run took them in."""
    out, ckpt = _folder(spark, "message_intake")
    messages = table_stream(spark, tables_dir, MESSAGES, MESSAGE_SCHEMA).select("msg_offset", "topic", "payload")
    return run_message_intake(spark, messages, out, ckpt)


def stream_visit_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the counter value it got on arrival."""
    out, ckpt = _folder(spark, "stream_visit_numbers")
    return run_visit_numbers(spark, table_stream(spark, tables_dir, VISITS, VISIT_SCHEMA), out, ckpt)
