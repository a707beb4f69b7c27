"""Repair operators: blanks to null, row drops, fills and typed readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelbeam.functions.numbers import double_reading, int_reading
from reelbeam.functions.text import named, null_if_blank


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def blank_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null every blank value (null, empty or only U+0020 spaces) in the given string
    columns, by default all of them. Other text is kept exactly, untrimmed."""
    cols = string_columns(df) if cols is None else list(cols)
    return df.withColumns({c: null_if_blank(named(c)) for c in cols})


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``cols`` is null."""
    return df.na.drop(how="any", subset=list(cols))


def fill_from(df: DataFrame, target: str, source: str) -> DataFrame:
    """Replace a null ``target`` with ``source`` (stays null when both are)."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(source)))


def fill_constants(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Replace nulls of each column in ``mapping`` by its constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in mapping.items()})


def add_readings(
    df: DataFrame,
    int_cols: Mapping[str, str] | None = None,
    double_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add lenient numeric readings: ``{source: target}`` for integer and double readings."""
    new = {}
    for src, dst in (int_cols or {}).items():
        new[dst] = int_reading(F.col(src))
    for src, dst in (double_cols or {}).items():
        new[dst] = double_reading(F.col(src))
    return df.withColumns(new)
