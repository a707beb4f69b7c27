"""Aggregates kept current from streams: per-genre statistics and the visit counter in Spark's
state store, hourly sensor statistics in a table by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from reelbeam.functions.web import client_ip
from reelbeam.plans.catalog import analysis_base, genre_pieces
from reelbeam.plans.telemetry import MEASURES, decode_readings, sensor_hourly_stats
from reelbeam.sources.tables import spread
from reelbeam.functions.timeparts import utc_date
from reelbeam.streaming.sinks import PartitionedTable, read_snapshot, replace_sink, run_to_end

GENRE_SCHEMA = StructType(
    [
        StructField("genre", StringType()),
        StructField("movie_count", LongType()),
        StructField("avg_rating", DoubleType()),
        StructField("avg_collect_count", DoubleType()),
    ]
)
HOURLY_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("hour_start", TimestampType()),
        StructField("readings", LongType()),
        StructField("avg_temperature", DoubleType()),
        StructField("avg_humidity", DoubleType()),
        StructField("avg_voltage", DoubleType()),
    ]
)
READING_SCHEMA = StructType(
    [StructField("msg_offset", LongType()), StructField("sensor_id", StringType()), StructField("reading_ts", TimestampType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
)
VISIT_SCHEMA = StructType([StructField("visit_count", LongType()), StructField("last_client_ip", StringType())])


def run_genre_stats_stream(spark: SparkSession, catalog: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Per-genre counts and means over every catalogue file that has arrived.

    The aggregate lives in the state store, so a restart continues from the checkpoint
    without re-reading or double-counting a file; each batch publishes the full table
    (one row per genre) as a snapshot.
    """
    pieces = genre_pieces(analysis_base(catalog), ["rating_score_num", "collect_count_num"])
    stats = pieces.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg("rating_score_num").alias("avg_rating"),
        F.avg(F.col("collect_count_num").cast("double")).alias("avg_collect_count"),
    )
    builder = stats.writeStream.outputMode("complete").foreachBatch(replace_sink(output, GENRE_SCHEMA))
    run_to_end(builder, checkpoint, available_now)
    return read_snapshot(spark, output, GENRE_SCHEMA)


def run_sensor_hourly_stream(
    spark: SparkSession,
    messages: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> DataFrame:
    """Hourly per-sensor statistics by reading time, kept current from the stream.

    Readings are kept, without their message bodies, in a table by reading date, so nothing is
    held in memory between batches and a reading may be late by any time. A batch adds the
    readings whose offset isn't there yet, which takes replayed copies once, and computes anew
    only the dates that they fall in.
    """
    readings = PartitionedTable(f"{output}/readings", READING_SCHEMA, "reading_date", utc_date("reading_ts"))
    hours = PartitionedTable(f"{output}/hours", HOURLY_SCHEMA, "reading_date", utc_date("hour_start"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        decoded = decode_readings(spread(batch), require=["sensor_id", "reading_ts"], fields=MEASURES)
        new = decoded.select(*READING_SCHEMA.fieldNames()).dropDuplicates(["msg_offset"]).persist()
        try:
            dates = readings.partitions(new)
            known = readings.read(session, batch_id, dates)
            readings.replace(known.unionByName(new.join(known.select("msg_offset"), "msg_offset", "left_anti")), batch_id, dates)
            hours.replace(sensor_hourly_stats(readings.read(session, batch_id + 1, dates)), batch_id, dates)
        finally:
            new.unpersist()

    run_to_end(messages.writeStream.foreachBatch(sink), checkpoint, available_now)
    return hours.read(spark)


def run_visit_stream(spark: SparkSession, visits: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Running visit total and last client address (by ts, then request_id), published
    after every batch; the one-row aggregate is kept in the state store."""
    agg = visits.agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.max_by(client_ip(), F.struct(F.col("ts"), F.col("request_id"))).alias("last_client_ip"),
    )
    builder = agg.writeStream.outputMode("complete").foreachBatch(replace_sink(output, VISIT_SCHEMA))
    run_to_end(builder, checkpoint, available_now)
    # Without any file there is no batch and no snapshot; the log is empty then.
    return read_snapshot(spark, output, VISIT_SCHEMA).agg(
        F.coalesce(F.max("visit_count"), F.lit(0)).alias("visit_count"), F.first("last_client_ip").alias("last_client_ip")
    )
