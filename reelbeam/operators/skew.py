"""Joins with a lookup table that stay balanced when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows finds its entry by broadcast.
HOT_SHARE = 1 / 1024


def lookup(rows: DataFrame, table: DataFrame, key: str, weight: str, how: str = "inner", hot_share: float = HOT_SHARE) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per ``key`` and in ``weight`` the
    number of ``rows`` with that key. Rows without an entry are left out, or kept if ``how`` is "left".

    At most ``1 / hot_share`` keys can hold more than that share of all rows. Their entries are
    sent to all tasks, so their rows stay where they are; only the rest is shuffled by key.
    Both inputs are read more than once: pass written tables.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    is_hot = F.col(weight) > total * hot_share
    hot = F.broadcast(table.where(is_hot))
    spread_out = rows.join(hot, key)
    rest = rows.join(F.broadcast(table.where(is_hot).select(key)), key, "left_anti").join(table.where(~is_hot), key, how)
    return spread_out.unionByName(rest)
