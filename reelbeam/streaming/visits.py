"""Visit numbers given on arrival: each request gets the counter's next value for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from reelbeam.functions.web import client_ip
from reelbeam.operators.numbering import running_number
from reelbeam.plans.visits import ARRIVAL
from reelbeam.session import temporary_tables
from reelbeam.streaming.sinks import SnapshotLog, committed_batches, read_snapshot, run_to_end, write_snapshot

NUMBERED = StructType(
    [StructField("request_id", LongType()), StructField("ts", TimestampType()), StructField("client_ip", StringType()), StructField("visit_number", LongType())]
)
COUNTER = StructType([StructField("visits", LongType())])


def read_visit_numbers(spark: SparkSession, output: str) -> DataFrame:
    """All numbered visits so far (empty when there are none)."""
    if not committed_batches(spark, f"{output}/visits"):
        return spark.createDataFrame([], NUMBERED)
    return spark.read.schema(NUMBERED).parquet(f"{output}/visits").select(*NUMBERED.fieldNames())


def run_visit_numbers(spark: SparkSession, visits: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Number every request when it is taken in, and return the numbered log.

    Requests taken in together are numbered by time, then request id, after all earlier ones;
    a request that comes late gets the next free number. The counter's value after each batch is
    stored with the batch's number. A batch that is replayed after a failure starts from the value
    before it and holds the same requests, so it gives the same numbers again: there are neither
    gaps nor repeats, and no number ever changes.
    """
    counters = SnapshotLog(f"{output}/counter")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = read_snapshot(session, counters.path, COUNTER, before=batch_id).agg(F.coalesce(F.max("visits"), F.lit(0))).first()[0]
        rows = batch.select("request_id", "ts", client_ip().alias("client_ip"))
        with temporary_tables(session):
            numbered = running_number(rows, ARRIVAL, "visit_number").withColumn("visit_number", F.col("visit_number") + before)
            write_snapshot(numbered.select(*NUMBERED.fieldNames()), f"{output}/visits", batch_id)
        taken = session.read.schema(NUMBERED).parquet(f"{output}/visits/batch={batch_id}").count()
        write_snapshot(session.createDataFrame([(before + taken,)], COUNTER), counters.path, batch_id)
        counters.committed(session, batch_id)

    run_to_end(visits.writeStream.foreachBatch(sink), checkpoint, available_now)
    return read_visit_numbers(spark, output)
