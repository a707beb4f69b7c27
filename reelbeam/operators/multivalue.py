"""Multi-valued text attributes ('a/b/c') as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbeam.functions.text import split_pieces


def explode_multivalue(
    df: DataFrame,
    col: str,
    alias: str,
    sep: str = "/",
    keep: Sequence[str] | None = None,
    pos: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """One row per piece of ``col`` split at every ``sep``.

    Pieces are not trimmed and empty pieces are kept ('a / b//a/' gives 'a ', ' b', '',
    'a', ''); duplicates stay unless ``distinct``; a null list gives no rows. ``pos``
    names an optional 1-based piece position column. ``keep`` lists the columns carried
    along (default: all other columns).
    """
    keep = [c for c in df.columns if c != col] if keep is None else list(keep)
    pieces = split_pieces(F.col(col), sep)
    if distinct:
        pieces = F.array_distinct(pieces)
    if pos is None:
        return df.select(*keep, F.explode(pieces).alias(alias))
    return df.select(*keep, F.posexplode(pieces).alias("_pos", alias)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(pos), alias
    )
