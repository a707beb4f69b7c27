"""Column expressions and row addressing shared by the text operators."""

from __future__ import annotations

import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbeam.session import materialize

#: Words are maximal runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != F.lit(""))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter untouched; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def addressed(docs: DataFrame, name: str = "_row") -> DataFrame:
    """``docs`` with a 16-byte address of every row, the same whenever the table is read.

    Ids may repeat or be null, so decisions about single rows are joined back by address.
    Rows of a Parquet scan are addressed by file and position; anything else is written
    to the shared checkpoint folder first.
    """
    address = F.unhex(F.md5(F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")))
    try:
        return docs.select("*", address.alias(name))
    except AnalysisException:
        return materialize(docs, "addressed").select("*", address.alias(name))
