"""One current record per device, kept up to date from its messages and its connections.

Two tables are kept: ``devices``, in parts by sensor, with every value beside the place of its
reading, so that a late reading can't replace a newer value; and ``starts``, by date, which tells a
start that was delivered before from a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from reelbeam.functions.timeparts import utc_date
from reelbeam.plans.telemetry import MEASURES, decode_readings
from reelbeam.sources.tables import spread
from reelbeam.streaming.sinks import PartitionedTable, keyed_table, run_to_end

VALUES = [*MEASURES, "edge_node"]


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in columns.items()])


def _placed(value: DataType) -> StructType:
    return _table(reading_ts=TimestampType(), received_at=TimestampType(), msg_offset=LongType(), value=value)


DEVICES = _table(
    sensor_id=StringType(), **{m: _placed(DoubleType()) for m in MEASURES}, edge_node=_placed(StringType()), last_reading_at=TimestampType(),
    last_connected_at=TimestampType(), last_started_at=TimestampType(), starts=LongType(),
)
STARTS = _table(connect_id=LongType(), sensor_id=StringType(), connected_at=TimestampType())


def _merged(records: DataFrame) -> DataFrame:
    """One record per device: the latest of everything, and all starts."""
    latest = [F.max(c).alias(c) for c in DEVICES.fieldNames()[1:-1]]
    return records.groupBy("sensor_id").agg(*latest, F.coalesce(F.sum("starts"), F.lit(0)).alias("starts"))


def _from_readings(messages: DataFrame) -> DataFrame:
    readings = decode_readings(messages, require=["sensor_id", "reading_ts"], fields=VALUES)
    known = {c: F.col(c).isNotNull() for c in VALUES} | {m: ~F.isnan(m) & F.col(m).isNotNull() for m in MEASURES}
    values = [F.when(known[c], F.struct("reading_ts", "received_at", "msg_offset", F.col(c).alias("value"))).alias(c) for c in VALUES]
    return readings.select("sensor_id", *values, F.col("reading_ts").alias("last_reading_at"))


def devices_table(output: str) -> PartitionedTable:
    return keyed_table(f"{output}/devices", DEVICES, ["sensor_id"])


def run_device_state(
    spark: SparkSession, messages: DataFrame, connects: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Keep the devices' records at ``output`` current from both streams and return them.

    Each value is the newest that a reading has, by the readings' own time; null and NaN are no
    values. Rows without a sensor are left out. The result doesn't depend on batch sizes, on the
    order of files, on restarts, on repeated deliveries or on which stream is ahead.
    """
    devices = devices_table(output)
    starts = PartitionedTable(f"{output}/starts", STARTS, "start_date", utc_date("connected_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        connected = batch.where("connect_id is not null and sensor_id is not null")
        started = connected.where("session = 'new'").select(*STARTS.fieldNames()).dropDuplicates(["connect_id"]).persist()
        dates = starts.partitions(started)
        before = starts.read(session, batch_id, dates)
        new = started.join(before, "connect_id", "left_anti")
        starts.replace(before.unionByName(new), batch_id, dates)
        readings = _from_readings(spread(batch.where("msg_offset is not null").select(*messages.columns)))
        records = readings.unionByName(connected.select("sensor_id", F.col("connected_at").alias("last_connected_at")), True)
        records = records.unionByName(new.select("sensor_id", F.col("connected_at").alias("last_started_at"), F.lit(1).cast("bigint").alias("starts")), True)
        changed = _merged(records).persist()
        try:
            touched = devices.partitions(changed)
            devices.replace(_merged(devices.read(session, batch_id, touched).unionByName(changed)), batch_id, touched)
        finally:
            changed.unpersist()
            started.unpersist()

    both = messages.unionByName(connects, allowMissingColumns=True)
    run_to_end(both.writeStream.foreachBatch(sink), checkpoint, available_now)
    values = [F.col(f"{c}.value").alias(c) for c in VALUES]
    return devices_table(output).read(spark).select("sensor_id", *values, "last_reading_at", "last_connected_at", "last_started_at", "starts")
