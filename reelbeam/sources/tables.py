"""The raw tables, by name under a tables folder, and their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

CATALOG = "movie_catalog"
MESSAGES = "sensor_messages"
VISITS = "visit_log"
CRAWLS = "catalog_crawls"
CONNECTS = "device_connects"

CATALOG_COLUMNS = [
    "movie_id", "title", "original_title", "directors", "actors", "genres", "countries",
    "year", "rating_score", "rating_count", "collect_count", "summary",
]
CATALOG_SCHEMA = StructType([StructField(c, StringType(), True) for c in CATALOG_COLUMNS])

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("topic", StringType(), True),
        StructField("payload", BinaryType(), True),
    ]
)

VISIT_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("ts", TimestampType(), True),
        StructField("x_forwarded_for", StringType(), True),
        StructField("remote_addr", StringType(), True),
        StructField("served_by", StringType(), True),
    ]
)

CONNECT_SCHEMA = StructType(
    [
        StructField("connect_id", LongType(), True),
        StructField("connected_at", TimestampType(), True),
        StructField("sensor_id", StringType(), True),
        StructField("session", StringType(), True),
    ]
)

SCHEMAS = {CATALOG: CATALOG_SCHEMA, MESSAGES: MESSAGE_SCHEMA, VISITS: VISIT_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder ``<name>.parquet``) under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Session setting with the number of partitions that text-heavy inputs are dealt over.
INPUT_PARTITIONS = "spark.reelbeam.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many partitions as the session's ``INPUT_PARTITIONS`` says.

    A table stored as one file with one row group is read by a single task, which leaves
    every other core idle during text and JSON work. Set the number for such inputs; unset,
    as for tables of many files, the scan stays as it is and nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    # Round-robin deals out exact copies evenly too, and later filters still reach the scan.
    return df.repartition(int(partitions)) if partitions else df


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw catalogue, spread for text work if the session asks for it."""
    return spread(read_table(spark, tables_dir, CATALOG))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log, spread for parsing if the session asks for it."""
    return spread(read_table(spark, tables_dir, MESSAGES))


def read_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VISITS)
