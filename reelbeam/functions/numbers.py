"""Lenient readings of numeric text.

Catalogue numbers arrive as text with dirt ('n/a', '1,234', '(1999)', padded values).
These readings never fail a job: malformed text reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer reading: optional surrounding white space, optional sign, digits,
# optionally '.' and digits; the value is the integer part (truncated toward zero).
INT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# Double reading: decimal or exponent notation with optional sign and white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Special double spellings accepted as well (case-insensitive).
SPECIAL_DOUBLE_TEXT = r"^\s*[+-]?(?i)(nan|infinity)\s*$"
# Texts a pandas CSV reader treats as missing, besides the empty string.
NA_TEXTS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_reading(c: str | Column) -> Column:
    """32-bit integer reading; null when blank, malformed or out of range.

    ' 12 ' -> 12, '+7' -> 7, '1994.7' -> 1994, '-3.9' -> -3, '.5' -> 0;
    'n/a', '1e3', '1,000', '(1999)', '3000000000' -> null.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^\s*([+-]?[0-9]*)", 1)
    digits = F.when(whole.rlike("[0-9]"), whole).otherwise(F.lit("0"))
    return F.when(c.rlike(INT_TEXT), digits.try_cast("int"))


def double_reading(c: str | Column) -> Column:
    """Double reading: decimal or exponent notation, NaN or Infinity; else null."""
    c = _col(c)
    core = F.regexp_extract(c, r"^\s*(\S+)", 1)
    special = F.lower(core)
    special_value = (
        F.when(special.endswith("nan"), F.lit(float("nan")))
        .when(special.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return F.when(c.rlike(DECIMAL_TEXT), core.try_cast("double")).when(
        c.rlike(SPECIAL_DOUBLE_TEXT), special_value
    )


def is_na_text(c: str | Column) -> Column:
    """Missing in the pandas sense: null, empty, or one of the NA spellings.

    Values of only spaces are not missing under this rule.
    """
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | c.isin(NA_TEXTS)


def decimal_reading(c: str | Column) -> Column:
    """Double reading restricted to decimal or exponent notation (no NaN or Infinity)."""
    c = _col(c)
    core = F.regexp_extract(c, r"^\s*(\S+)", 1)
    return F.when(c.rlike(DECIMAL_TEXT), core.try_cast("double"))
