"""reelbeam: Spark-native jobs for a movie catalogue, edge-sensor messages and a visit log.

The package is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions built from Spark SQL built-ins:

* ``reelbeam.functions``  column expressions (blank tests, lenient number readings,
  word rules, payload decoding, topic matching, UTC date parts)
* ``reelbeam.operators``  reusable table operators (cleaning, profiling, exploding
  list columns, top-k, latest-by-key, running numbers, sketches, quality checks)
* ``reelbeam.sources``    readers and writers (Parquet tables, multi-line CSV, streams)
* ``reelbeam.plans``      the catalogue, word, telemetry and visit reports
* ``reelbeam.streaming``  restartable Structured Streaming jobs and their sinks
* ``reelbeam.jobs``       entry points taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
