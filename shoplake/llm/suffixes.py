"""Maximal repeats of a set of texts, from an enhanced suffix array.

The suffix array is built by doubling: suffixes are ordered by their first 8 bytes, then 16, 32 and so
on, and only those that still tie are sorted again. Texts are followed by a mark that equals nothing,
so no repeat runs across two of them.
"""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, left: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and for each but the first the bytes it shares with the one before.

    `left` has the number of bytes from each position to the end of its text, 0 for the marks between.
    Shared lengths under 64 are given as 0.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64)  # in the order of its bytes
    short = left < 8  # what ends within the block equals nothing, and comes before what goes on
    bits = np.uint64(64) - 8 * np.maximum(left[short], 1).astype(np.uint64)
    block[short] = np.where(left[short] > 0, block[short] >> bits << bits, 0)
    order = np.lexsort((~short, block))
    new = np.ones(n, bool)
    new[1:] = (block[order[1:]] != block[order[:-1]]) | short[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    width, at_64 = 8, rank
    while width < longest:
        count = np.bincount(rank, minlength=n)
        tied = np.flatnonzero(count[rank] > 1)
        if not len(tied):
            break
        key = rank[tied] * n + rank[np.minimum(tied + width, n - 1)]
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        place = np.arange(len(tied))
        group = np.ones(len(tied), bool)
        group[1:] = rank[tied[1:]] != rank[tied[:-1]]
        fresh = np.ones(len(tied), bool)
        fresh[1:] = key[1:] != key[:-1]
        moved = np.maximum.accumulate(np.where(fresh, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        rank = rank.copy()
        rank[tied] += moved
        width *= 2
        if width <= 64:
            at_64 = rank
    order = np.argsort(rank, kind="stable")
    shared = np.zeros(n, np.int64)
    if width >= 64:
        pair = np.flatnonzero(at_64[order[1:]] == at_64[order[:-1]]) + 1
        a, b = order[pair], order[pair - 1]
        most = np.minimum(left[a], left[b])
        length, open_ = np.full(len(pair), 64), np.arange(len(pair))
        for step, values in ((8, block), (1, data)):
            live = open_
            while len(live):
                k = length[live]
                live = live[k + step <= most[live]]
                k = length[live]
                live = live[values[a[live] + k] == values[b[live] + k]]
                length[live] += step
        shared[pair] = length
    return order, shared


def maximal_repeats(data: np.ndarray, left: np.ndarray, least: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """All strings of at least `least` (64 or more) bytes that occur twice or more and can't be extended.

    Returns the suffix array and for each string its length and the range of the array that holds all
    its occurrences. The ranges are nodes of the tree of common-prefix intervals, found with a stack;
    one whose occurrences all follow the same byte belongs to a longer string and is left out.
    """
    order, shared = suffix_array(data, left, int(left.max(initial=0)))
    before = np.where((order > 0) & (left[order - 1] > 0), data[order - 1], -1 - order)  # a text's first byte follows nothing
    long = np.flatnonzero(shared >= least)
    if not len(long):
        return order, []
    breaks = np.flatnonzero(np.diff(long) > 1)
    firsts, lasts = long[np.concatenate([[0], breaks + 1])] - 1, long[np.concatenate([breaks, [len(long) - 1]])]
    change = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    found = []
    diverse = change[firsts] != change[lasts]
    for first, last in zip(firsts[diverse].tolist(), lasts[diverse].tolist(), strict=True):
        stack: list[tuple[int, int]] = []  # length and begin of the intervals that are still open
        for k, length in enumerate([*shared[first + 1 : last + 1].tolist(), 0], first + 1):
            begin = k - 1
            while stack and stack[-1][0] > length:
                size, begin = stack.pop()
                if change[begin] != change[k - 1]:
                    found.append((size, begin, k))
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, begin))
    return order, found
