"""Alerts on sensors whose readings leave their normal range, kept up to date from the stream.

An alert is an unbroken run of readings outside the range, in order of the readings' own time. A
late reading can lengthen, join or split runs that were reported long ago, so three tables are kept:

* ``readings``: for every reading, only its place in the order and which measures were outside;
* ``hours``: per sensor, measure and hour, the number of normal readings and the runs between
  them. A batch reads and rewrites the dates that its readings fall in;
* ``alerts``: runs put together across hours. Two runs belong together if equally many normal
  readings come before them. Only dates on which an alert changed are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StringType, StructField, StructType, TimestampType

from reelbeam.functions.timeparts import utc_date, utc_hour_start
from reelbeam.plans.telemetry import MEASURES, decode_readings
from reelbeam.sources.tables import spread
from reelbeam.streaming.sinks import PartitionedTable, run_to_end

#: The range in which each measure is normal, ends included. NaN is never normal.
NORMAL_RANGES = {"temperature": (20.0, 35.0), "humidity": (35.0, 80.0), "voltage": (3.1, 4.2)}
ORDER = ["reading_ts", "received_at", "msg_offset"]


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in columns.items()])


_PLACE = _table(reading_ts=TimestampType(), received_at=TimestampType(), msg_offset=LongType())
_RUN = _table(normal_before=LongType(), first=_PLACE, last=_PLACE, readings=LongType())
READINGS = _table(
    sensor_id=StringType(), reading_ts=TimestampType(), received_at=TimestampType(), msg_offset=LongType(), **{m: BooleanType() for m in MEASURES}
)
HOURS = _table(sensor_id=StringType(), measure=StringType(), hour_start=TimestampType(), normal=LongType(), runs=ArrayType(_RUN))
ALERTS = _table(
    sensor_id=StringType(), measure=StringType(), first_msg_offset=LongType(), started_at=TimestampType(), ended_at=TimestampType(), readings=LongType()
)


def outside_readings(messages: DataFrame) -> DataFrame:
    """Each reading with a sensor and time once: per measure, whether it is outside the normal range."""
    readings = decode_readings(messages, require=["sensor_id", "reading_ts"], fields=MEASURES).dropDuplicates(["msg_offset"])
    outside = {m: F.isnan(m) | ~F.col(m).between(*NORMAL_RANGES[m]) for m in MEASURES}
    return readings.withColumns({m: F.when(F.col(m).isNotNull(), x) for m, x in outside.items()}).select(*READINGS.fieldNames())


def hourly_runs(readings: DataFrame) -> DataFrame:
    """Per sensor, measure and hour of reading time: normal readings, and runs between them."""
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("outside")) for m in MEASURES]))
    rows = (
        readings.select("sensor_id", utc_hour_start("reading_ts").alias("hour_start"), F.struct(*ORDER).alias("place"), measures.alias("m"))
        .select("sensor_id", "hour_start", "place", "m.*")
        .where(F.col("outside").isNotNull())
    )
    hour = ["sensor_id", "measure", "hour_start"]
    before = F.count_if(~F.col("outside")).over(Window.partitionBy(*hour).orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    place = F.when(F.col("outside"), F.col("place"))
    runs = rows.withColumn("normal_before", before).groupBy(*hour, "normal_before").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count_if("outside").alias("readings"), F.count_if(~F.col("outside")).alias("n")
    )
    run = F.struct("normal_before", "first", "last", "readings")
    return runs.groupBy(*hour).agg(F.sum("n").alias("normal"), F.collect_list(F.when(F.col("readings") > 0, run)).alias("runs"))


def join_runs(hours: DataFrame) -> DataFrame:
    """Alerts from the runs of all hours of a sensor."""
    earlier = Window.partitionBy("sensor_id", "measure").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    runs = hours.withColumn("_before", F.coalesce(F.sum("normal").over(earlier), F.lit(0))).select("sensor_id", "measure", "_before", F.inline("runs"))
    alerts = runs.groupBy("sensor_id", "measure", (F.col("_before") + F.col("normal_before")).alias("_run")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings")
    )
    return alerts.select(
        "sensor_id", "measure", F.col("first.msg_offset").alias("first_msg_offset"),
        F.col("first.reading_ts").alias("started_at"), F.col("last.reading_ts").alias("ended_at"), "readings",
    )


def alerts_table(output: str) -> PartitionedTable:
    return PartitionedTable(f"{output}/alerts", ALERTS, "start_date", utc_date("started_at"))


def run_alerts(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Keep ``output``/alerts current from a stream of messages and return it.

    Replayed copies share their offset and count once, in whichever batch they come. The result
    doesn't depend on batch sizes, on the order of files or on restarts.
    """
    readings = PartitionedTable(f"{output}/readings", READINGS, "reading_date", utc_date("reading_ts"))
    hours = PartitionedTable(f"{output}/hours", HOURS, "reading_date", utc_date("hour_start"))
    alerts = alerts_table(output)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = outside_readings(spread(batch)).persist()
        try:
            dates = readings.partitions(new)
            if not dates:
                return
            known = readings.read(session, batch_id, dates)
            readings.replace(known.unionByName(new.join(known, "msg_offset", "left_anti").select(*known.columns)), batch_id, dates)
            sensors = new.select("sensor_id").distinct()
            day = readings.read(session, batch_id + 1, dates)
            hours.replace(hourly_runs(day), batch_id, dates)
            changed = join_runs(hours.read(session, batch_id + 1).join(sensors, "sensor_id", "left_semi")).persist()
            published = alerts.read(session, batch_id)
            before = published.join(sensors, "sensor_id", "left_semi")
            touched = alerts.partitions(changed.exceptAll(before).unionByName(before.exceptAll(changed)))
            kept = alerts.read(session, batch_id, touched).join(sensors, "sensor_id", "left_anti").unionByName(changed)
            in_touched = F.concat(F.lit("start_date="), utc_date("started_at").cast("string")).isin(*touched)
            alerts.replace(kept.where(in_touched), batch_id, touched)
            changed.unpersist()
        finally:
            new.unpersist()

    run_to_end(messages.writeStream.foreachBatch(sink), checkpoint, available_now)
    return alerts_table(output).read(spark)
