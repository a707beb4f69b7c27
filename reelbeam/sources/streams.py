"""File streams over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of folder ``path`` (optionally only names matching ``glob``)
    with a fixed schema. New files are picked up as they arrive; progress lives in
    the query's checkpoint."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.options(header="true", multiLine="true", quote='"', escape='"')
    return reader.load(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name``: the files ``<name>.parquet`` or ``<name>.parquet/*`` of a tables folder.

    The folder may lie on any file system that Spark reads; a missing table is an error.
    """
    folder = f"{tables_dir.rstrip('/')}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(folder)
    if files.getFileStatus(path).isDirectory():
        return read_stream(spark, folder, schema, max_files_per_trigger=max_files_per_trigger)
    return read_stream(spark, tables_dir, schema, glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)
