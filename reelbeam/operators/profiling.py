"""Profiles computed in a single pass: missing values, readability, summaries, schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from reelbeam.functions.text import is_blank, named


def _rows_from_struct_list(agg: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one aggregated row into one row per struct (a lazy unpivot)."""
    return agg.select(F.inline(F.array(*structs)))


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None, only_missing: bool = False) -> DataFrame:
    """Per column: how many values are blank (null or only U+0020 spaces) and what
    percentage of rows that is, rounded half-to-even to 4 places.

    All columns are counted in one aggregate, so the table is scanned once. An empty
    table gives zero counts and null percentages.
    """
    cols = list(df.columns) if cols is None else list(cols)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_blank(named(c))).alias(f"_m{i}") for i, c in enumerate(cols)
    ]
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("field"),
            F.col(f"_m{i}").cast("bigint").alias("missing_count"),
            F.bround(F.try_divide(F.col(f"_m{i}"), F.col("_rows")) * F.lit(100.0), 4).alias("missing_ratio_percent"),
        )
        for i, c in enumerate(cols)
    ]
    out = _rows_from_struct_list(agg, structs)
    return out.where(F.col("missing_count") > 0) if only_missing else out


def row_audit(df: DataFrame, keep: Column) -> DataFrame:
    """Row counts before and after a row filter, computed in one pass."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("before_rows"),
        F.count_if(keep).cast("bigint").alias("after_rows"),
    ).withColumn("removed_rows", F.col("before_rows") - F.col("after_rows"))


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Four rows (mean, stddev, min, max) with one double column per input column.

    NULLs are skipped; the deviation is the sample one (n-1); a NaN is a value, so it
    makes mean and stddev NaN and is the largest value for min and max.
    """
    stats = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    aggs = [fn(F.col(c)).cast("double").alias(f"{name}__{c}") for name, fn in stats.items() for c in cols]
    agg = df.agg(*aggs)
    structs = [
        F.struct(F.lit(name).alias("summary"), *[F.col(f"{name}__{c}").alias(c) for c in cols])
        for name in stats
    ]
    return _rows_from_struct_list(agg, structs)


def reading_profile(df: DataFrame, readings: Mapping[str, Column]) -> DataFrame:
    """Per source column: blank values, non-blank values whose reading is null, and
    readable values. ``readings`` maps a source column to its reading expression."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, reading) in enumerate(readings.items()):
        blank = is_blank(F.col(c))
        aggs += [
            F.count_if(blank).alias(f"_b{i}"),
            F.count_if(~blank & reading.isNull()).alias(f"_u{i}"),
            F.count_if(reading.isNotNull()).alias(f"_r{i}"),
        ]
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("field"),
            F.col(f"_b{i}").cast("bigint").alias("blank_count"),
            F.col(f"_u{i}").cast("bigint").alias("unreadable_count"),
            F.col(f"_r{i}").cast("bigint").alias("readable_count"),
        )
        for i, c in enumerate(readings)
    ]
    return _rows_from_struct_list(agg, structs)


SCHEMA_REPORT_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("field", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` in order: position, name, simple type name, nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)
