"""Snapshot sinks for ``foreachBatch``: one Parquet snapshot per micro-batch id.

Batch ``N`` is derived only from the newest committed snapshot older than ``N`` and the
rows of batch ``N``, and it is written to ``<path>/batch=N`` with overwrite, so a batch
that is replayed after a failure produces the same snapshot again. Readers take the
newest committed snapshot. Each sink removes the older snapshots it wrote itself in
the same run, keeping the two newest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbeam.operators.latest import last_n, latest_by_key


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the snapshots under ``path`` whose write completed."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len("batch="):]))
    return sorted(ids)


def read_snapshot(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest committed snapshot (older than batch ``before`` when given), or an
    empty table with ``schema`` when there is none."""
    ids = [i for i in committed_batches(spark, path) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={ids[-1]}")


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the content of the table at ``path`` and return it read back.

    Readers see the old content until the new one is complete, and never both.
    """
    spark = df.sparkSession
    write_snapshot(df, path, max(committed_batches(spark, path), default=-1) + 1)
    return read_snapshot(spark, path, df.schema)


class SnapshotLog:
    """Snapshots one sink has written in this run.

    Replaying batch N needs only the snapshot before N, so once N is committed the
    sink's own snapshots older than N-1 are removed. Snapshots left by earlier runs are
    never touched.
    """

    def __init__(self, path: str):
        self.path = path
        self.written: list[int] = []

    def committed(self, spark: SparkSession, batch_id: int) -> None:
        if batch_id not in self.written:
            self.written.append(batch_id)
        fs, _, jvm = _fs(spark, self.path)
        for old in [b for b in self.written if b < batch_id - 1]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch={old}"), True)
            self.written.remove(old)


def newest_log_sink(path: str, schema: StructType, order: Sequence[str], n: int, position: str = "position") -> Callable[[DataFrame, int], None]:
    """Capped log: the ``n`` newest records in ``order`` across snapshot and batch."""
    fields = [c for c in schema.fieldNames() if c != position]

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        rows = previous.select(*fields).unionByName(batch.select(*fields))
        return last_n(rows, order, n, position).select(*schema.fieldNames())

    log = SnapshotLog(path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_snapshot(spark, path, schema, before=batch_id)
        write_snapshot(merge(previous, batch), path, batch_id)
        log.committed(spark, batch_id)

    return sink


def _versions(spark: SparkSession, path: str, before: int | None = None) -> dict[str, int]:
    """For every partition folder under ``path``, the newest committed batch that wrote it
    (older than batch ``before`` when given)."""
    fs, _, jvm = _fs(spark, path)
    newest = {}
    for batch in committed_batches(spark, path):
        if before is None or batch < before:
            names = [s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/batch={batch}"))]
            newest |= {name: batch for name in names if "=" in name}
    return newest


def _read_versions(spark: SparkSession, path: str, schema: StructType, versions: dict[str, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch={batch}/{name}" for name, batch in versions.items()]).select(*schema.fieldNames())


class PartitionedTable:
    """A table in partitions by ``column``, computed from the row by ``expr``, for streams that
    change a part of it with every batch.

    A batch writes the partitions it touches whole, to its own folder; readers take each
    partition from the newest committed batch. Nothing published is overwritten, so a batch that
    breaks off loses no row and its replay starts from the same state. Partitions written in
    this run are removed once a committed batch older than the current one replaces them.
    """

    def __init__(self, path: str, schema: StructType, column: str, expr: Column):
        self.path, self.schema, self.column, self.expr = path, schema, column, expr
        self.written: set[tuple[int, str]] = set()

    def partitions(self, rows: DataFrame) -> set[str]:
        """The partitions that ``rows`` fall in."""
        return {f"{self.column}={r[0]}" for r in rows.select(self.expr.alias("p")).distinct().collect()}

    def read(self, spark: SparkSession, before: int | None = None, only: set[str] | None = None) -> DataFrame:
        """The published rows, as of the batches older than ``before`` and only from the named partitions."""
        versions = _versions(spark, self.path, before)
        return _read_versions(spark, self.path, self.schema, {n: b for n, b in versions.items() if only is None or n in only})

    def replace(self, rows: DataFrame, batch_id: int, touched: set[str]) -> None:
        """Publish ``rows`` as the whole content of the ``touched`` partitions."""
        if not touched:
            return
        spark, folder = rows.sparkSession, f"{self.path}/batch={batch_id}"
        placed = rows.select(*self.schema.fieldNames(), self.expr.alias(self.column))
        # Few files per partition, but large partitions are split over tasks.
        placed.hint("rebalance", self.column).write.mode("overwrite").partitionBy(self.column).parquet(folder)
        fs, _, jvm = _fs(spark, self.path)
        for name in touched:
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"))  # also where no row is left
        published = _versions(spark, self.path, before=batch_id)
        for old, name in [(b, n) for b, n in self.written if b < published.get(n, b)]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch={old}/{name}"), True)
            self.written.remove((old, name))
        self.written.update((batch_id, name) for name in touched)


#: Latest values are kept in this many parts.
KEY_PARTS = 32


def keyed_table(path: str, schema: StructType, keys: Sequence[str], parts: int = KEY_PARTS) -> PartitionedTable:
    """A table in ``parts`` by the hash of its keys; the number must stay the same for its lifetime."""
    return PartitionedTable(path, schema, "part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))


def latest_value_sink(table: PartitionedTable, keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """Keyed upsert: per key, the record greatest in ``order`` across table and batch.

    A batch is reduced to one record per key first; it reads and rewrites only their parts.
    """
    names = table.schema.fieldNames()
    values = [c for c in names if c not in keys]

    def sink(batch: DataFrame, batch_id: int) -> None:
        newest = latest_by_key(batch.select(*names), keys, order, values).persist()
        try:
            touched = table.partitions(newest)
            known = table.read(batch.sparkSession, batch_id, touched)
            table.replace(latest_by_key(known.unionByName(newest), keys, order, values), batch_id, touched)
        finally:
            newest.unpersist()

    return sink


def partitioned_upsert_sink(
    path: str, schema: StructType, keys: Sequence[str], partition_col: str, partition_expr: Column
) -> Callable[[DataFrame, int], None]:
    """Upsert the changed groups of an update-mode aggregate into a :class:`PartitionedTable`.

    A batch reads only the partitions it touches and replaces the rows of its keys.
    """
    table = PartitionedTable(path, schema, partition_col, partition_expr)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*schema.fieldNames()).persist()
        try:
            touched = table.partitions(changed)
            kept = table.read(batch.sparkSession, batch_id, touched).join(changed.select(*keys), list(keys), "left_anti")
            table.replace(kept.select(*schema.fieldNames()).unionByName(changed), batch_id, touched)
        finally:
            changed.unpersist()

    return sink


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table written by :func:`partitioned_upsert_sink` (empty when none yet)."""
    return _read_versions(spark, path, schema, _versions(spark, path))


def replace_sink(path: str, schema: StructType) -> Callable[[DataFrame, int], None]:
    """Publish the batch as the whole table (for complete-mode aggregates)."""

    log = SnapshotLog(path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch.select(*schema.fieldNames()), path, batch_id)
        log.committed(batch.sparkSession, batch_id)

    return sink


def run_to_end(query_builder, checkpoint: str, available_now: bool = True, timeout: float | None = None):
    """Start a writeStream builder with its checkpoint and wait until the available
    input is processed (``available_now``) or the timeout passes."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query
