"""Session helpers: building a session for command-line runs and locating the shared
work folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "reelbeam", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off (for command-line runs)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local-mode session without one gets a fresh folder of its own; a cluster session
    must name a shared folder, since task-local folders do not survive lost executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        root = current if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="reelbeam-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/reelbeam/{job}/{uuid.uuid4().hex}"


_tables = threading.local()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes within this block when it ends.

    For jobs that run for as long as data arrives; others keep theirs until the application ends.
    """
    outer, _tables.written = getattr(_tables, "written", None), []
    try:
        yield
    finally:
        for path in _tables.written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _tables.written = outer


def materialize(df, job: str):
    """Write ``df`` once as Parquet to a fresh folder under the shared checkpoint root
    and return the table read back.

    Used where a plan would otherwise run twice (two branches reading the same input)
    or where row numbering must be fixed before it is counted; the written table also
    cuts lineage, so a lost executor does not recompute the whole input. The table is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    if getattr(_tables, "written", None) is not None:
        _tables.written.append(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
