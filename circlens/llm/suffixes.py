"""Suffix arrays over numbered words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Marks the end of a text among its words; UTF-8 has no such byte.
END = b"\xff"


def in_batches(texts: list[bytes], size: int) -> Iterator[list[bytes]]:
    """``texts`` in lists of at most ``size`` bytes; a longer text is alone."""
    at = total = 0
    for k, text in enumerate(texts):
        total += len(text)
        if total > size and k > at:
            yield texts[at:k]
            at, total = k, len(text)
    if at < len(texts):
        yield texts[at:]


def suffix_array(values: np.ndarray, enough: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The places of ``values`` ordered by what begins there, and ranks of dyadic stretches.

    Suffixes are compared over their first ``enough`` values at least.  In the list, entry ``k`` holds for each place
    the rank of the ``2**k`` values that begin there: equal stretches share a rank, which is where they begin in the
    suffix array.  The list ends early once no two stretches are equal.

    Each step doubles the width by sorting on pairs of ranks, and only sorts suffixes that still have an equal.
    """
    order = np.argsort(values, kind="stable").astype(np.int32)
    slots = np.arange(len(values), dtype=np.int32)
    keys = values[order]
    ranks: list[np.ndarray] = []
    rank = np.zeros(len(values) + 1, np.int32)
    rank[-1] = -1  # what follows the end
    width = 1
    while True:
        first = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
        rank = rank.copy()
        rank[order[slots]] = slots[first][np.cumsum(first) - 1]
        ranks.append(rank[:-1])
        slots = slots[~(first & np.r_[first[1:], True][:len(first)])]
        if width >= enough or not len(slots):
            return order, ranks
        places = order[slots]
        after = rank[np.minimum(places.astype(np.int64) + width, len(values))]
        keys = (rank[places].astype(np.int64) << 32) + after + 1
        sorting = np.argsort(keys)
        keys = keys[sorting]
        order[slots] = places[sorting]
        width *= 2
