"""Classes of equal substrings from a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


PACKED = 1 << 21  # up to this length, two ranks and a position fit into one sortable number


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Start positions sorted by the next ``length`` bytes at least; the text wraps around."""
    n = len(text)
    packed = n <= PACKED
    known = 5 if packed else 8
    wide = np.zeros(n, np.uint64)
    for k in range(known):
        wide = (wide << np.uint64(8)) | np.roll(text, -k)
    while True:
        if packed:  # sorting numbers is several times faster than sorting positions by them
            both = np.sort((wide << np.uint64(21)) | np.arange(n, dtype=np.uint64))
            order, ordered = (both & np.uint64(PACKED - 1)).astype(np.int64), both >> np.uint64(21)
        else:
            order = np.argsort(wide)
            ordered = wide[order]
        if known >= length:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]])).astype(np.uint64)
        wide = (rank << np.uint64(21 if packed else 32)) | np.roll(rank, -known)
        known *= 2


def equal_substrings(text: np.ndarray, length: int) -> np.ndarray:
    """A class number for each position: equal if the next ``length`` bytes are.

    Intervals of the suffix order hold all suffixes with a common prefix.  Starting with the
    empty prefix, each round puts every possible byte in front (one backward step on the
    transform), so common prefixes come out by increasing length: an interval that ends at a
    border not seen before settles the length there and lives on.  After ``length`` rounds, the
    borders not yet seen separate suffixes that agree in at least that many bytes.
    """
    n = len(text)
    order = suffix_order(text, length)
    before = text[order - 1]
    step = np.empty(n, np.int64)  # row of the suffix that is one byte longer
    step[np.argsort(before, kind="stable")] = np.arange(n)
    first_byte = text[order]
    border = np.zeros(n + 1, dtype=bool)
    border[[0, n]] = True
    begins, ends = np.array([0]), np.array([n])
    owner = np.full(n, -1, np.int32)
    for _ in range(length):
        sizes = ends - begins
        if not len(sizes):
            break
        offset = np.cumsum(sizes) - sizes
        rows = np.arange(int(sizes.sum())) + np.repeat(begins - offset, sizes)
        reached = step[rows]
        owner[reached] = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        at = np.flatnonzero(owner >= 0) if len(reached) * 8 > n else np.sort(reached)
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]]) | (first_byte[at[1:]] != first_byte[at[:-1]])
        heads = np.flatnonzero(new)
        begins, ends = at[heads], at[np.append(heads[1:], len(at)) - 1] + 1
        owner[at] = -1
        fresh = ~border[ends]
        begins, ends = begins[fresh], ends[fresh]
        border[ends] = True
    classes = np.empty(n, np.int64)
    classes[order] = np.cumsum(border[:-1])
    return classes
