"""Text predicates and word rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII word rule: every run of characters outside U+0030..U+005C and a-z separates
# words, so Chinese text and accented letters vanish while ':;<=>?@[\' stay inside words.
ASCII_WORD_BREAK = r"[^\x{30}-\x{5C}a-z]+"
# CJK word rule: Latin letters, digits and CJK runs U+4E00..U+9FA5 form words.
CJK_WORD_BREAK = r"[^0-9a-zA-Z\x{4E00}-\x{9FA5}]+"

WORD_BREAKS = {"ascii": ASCII_WORD_BREAK, "cjk": CJK_WORD_BREAK}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the value is null, empty or only U+0020 spaces.

    Tabs, U+3000 and placeholder text such as 'n/a' are not blank.
    """
    c = _col(c)
    return c.isNull() | (F.btrim(c, F.lit(" ")) == F.lit(""))


def null_if_blank(c: str | Column) -> Column:
    """The value unchanged, or null when it is blank (see :func:`is_blank`)."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def concat_text(*cols: str | Column) -> Column:
    """Join the columns with single spaces, skipping nulls ('' when all are null)."""
    return F.concat_ws(" ", *[_col(c) for c in cols])


def word_array(text: str | Column, charset: str = "ascii") -> Column:
    """Array of words of ``text`` under the given word rule.

    Runs of characters outside the rule become one space, the text is then
    lower-cased and split on spaces; empty pieces are dropped.
    """
    try:
        pattern = WORD_BREAKS[charset]
    except KeyError:
        raise ValueError(f"unknown charset {charset!r}; expected one of {sorted(WORD_BREAKS)}")
    normalized = F.lower(F.regexp_replace(_col(text), pattern, " "))
    return F.filter(F.split(normalized, " "), lambda w: w != F.lit(""))


def split_pieces(c: str | Column, sep: str = "/") -> Column:
    """Split at every occurrence of ``sep`` (a literal), keeping empty pieces untrimmed."""
    return F.split(_col(c), _regex_literal(sep), -1)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def trimmed_names(c: str | Column, sep: str = "/") -> Column:
    """Split a name list at ``sep``, strip U+0020 around each name, drop empty names
    and keep each name once per row."""
    pieces = F.transform(split_pieces(c, sep), lambda p: F.btrim(p, F.lit(" ")))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def named(column: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + column.replace("`", "``") + "`")
