"""Catalogue CSV files: header row, quoted values spanning lines, doubled quotes.

A multi-line CSV file cannot be split, so Spark reads it with one task per file;
write and ingest catalogues as many files (or convert them once to Parquet with
``reelbeam.plans.catalog.write_typed_store``) to keep scans parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, infer: bool = False) -> DataFrame:
    """Read header CSV files whose quoted values may span lines.

    Every column is a nullable string named from the header unless ``schema`` is given
    or ``infer`` asks Spark to infer types (an extra pass over the data). An empty
    field reads as null; short rows are padded with nulls and extra fields dropped.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV files, quoting values that hold commas, quotes or line breaks
    and doubling embedded quotes; null and empty values become empty fields."""
    (
        df.write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def preview(df: DataFrame, n: int = 10, truncate: int | bool = 60) -> None:
    """Print the first ``n`` rows with cells cut to ``truncate`` characters (``False``
    keeps them whole); only ``n`` rows reach the driver."""
    df.show(n, truncate=truncate)
