"""Suffixes of many short texts, sorted column by column."""

from __future__ import annotations

import numpy as np


def least_owners(
    data: np.ndarray, begin: np.ndarray, length: np.ndarray, lead: np.ndarray, owners: np.ndarray, window: int
) -> np.ndarray:
    """For every position of ``data``, the least owner of a text that has the ``window`` bytes
    starting there, ``lead`` being where texts are aligned.

    Text k has ``length[k]`` bytes from ``begin[k]``; its byte ``lead[k]`` stands in column 0.
    Only strings that begin in the same column are compared. Positions too near to their
    text's end get the largest value.

    From the last column to the first, every round puts one more symbol in front of every
    text. The symbols in the order of the suffixes behind them are the column's part of the
    collection's Burrows-Wheeler transform; sorting them stably gives the next order. Two
    neighbours with the same symbol share it and what all suffixes between them shared.
    """
    out = np.full(len(data), np.iinfo(np.int64).max)
    if not len(begin):
        return out
    first, end = -lead.astype(np.int64), length - lead
    columns = -np.arange(end.max(), first.min() + 1, -1)
    entering = np.split(np.argsort(-end, kind="stable"), np.searchsorted(np.sort(-end), columns, side="right"))
    order, shared = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    for column, new in zip(range(int(end.max()) - 1, int(first.min()) - 1, -1), entering, strict=True):
        # Texts that end here have an empty suffix, which comes before all others.
        order, shared = np.concatenate([new, order]), np.concatenate([np.zeros(len(new), dtype=np.uint8), shared])
        alive = np.flatnonzero(first[order] <= column)
        if not len(alive):
            continue
        transform = data[begin[order[alive]] + column - first[order[alive]]]
        by_symbol = np.argsort(transform, kind="stable")
        moved, symbols = alive[by_symbol], transform[by_symbol]
        between = np.empty(2 * len(moved), dtype=np.int64)
        between[0::2], between[1::2] = np.concatenate([[0], moved[:-1] + 1]), moved + 1
        common = np.minimum.reduceat(np.append(shared, np.uint8(0)), between)[0::2]
        same = np.concatenate([[False], symbols[1:] == symbols[:-1]])
        order, shared = order[moved], np.where(same, np.minimum(common, window - 1) + 1, 0).astype(np.uint8)
        whole = np.flatnonzero(end[order] >= column + window)
        if len(whole):
            texts = order[whole]
            heads = np.flatnonzero(np.concatenate([[True], shared[whole][1:] < window]))
            least = np.minimum.reduceat(owners[texts], heads)
            out[begin[texts] + column - first[texts]] = np.repeat(least, np.diff(np.append(heads, len(texts))))
    return out
