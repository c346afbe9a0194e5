"""Suffix array of an integer string in linear steps, by grouping suffixes on their Lyndon prefix.

The first phase starts from groups of suffixes with an equal first symbol and takes the groups from
the highest to the lowest. When a group's turn comes, its common prefix is a whole Lyndon word. Each
of its suffixes has a previous smaller one, the nearest to its left in a lower group, whose own
prefix ends where the suffix begins; it therefore moves to a new group just above its old one. The
second phase walks the suffixes in ascending order and puts each one's left neighbour, and that
one's previous smaller ones, at the next free place of their groups. Nothing is renamed or
sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in ascending order; a prefix comes first."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    order = np.argsort(text, kind="stable")
    symbols, starts = np.unique(text[order], return_index=True)
    members = [m.tolist() for m in np.split(order, starts[1:])]
    # Neighbours in the groups' order; the lowest group has none below.
    lower, upper = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    home = np.searchsorted(symbols, text).tolist()
    previous, done = [-1] * n, bytearray(n)

    descending, group = [], len(members) - 1
    while group >= 0:
        # Members that moved to a higher group since are not here any more.
        here = [i for i in members[group] if home[i] == group]
        descending.append((group, len(here)))
        for i in here:
            done[i] = 1
        times: dict[int, int] = {}
        for i in here:
            p = i - 1
            while p >= 0 and done[p]:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, k in times.items():
            moved.setdefault((home[p], k), []).append(p)
        # The more often the higher word follows, the higher the group; each goes just above its old one.
        for old, k in sorted(moved, reverse=True):
            new, above = len(members), upper[old]
            members.append(moved[old, k])
            lower.append(old)
            upper.append(above)
            upper[old] = lower[above] = new
            for p in members[new]:
                home[p] = new
        group = lower[group]

    free, at = [0] * len(members), 0
    for group, size in reversed(descending):
        free[group] = at
        at += size
    result, placed = [0] * n, bytearray(n)
    i, turn = n - 1, 0
    while True:
        while i >= 0 and not placed[i]:
            result[free[home[i]]] = i
            free[home[i]] += 1
            placed[i] = 1
            i = previous[i]
        if turn == n:
            return np.array(result)
        i, turn = result[turn] - 1, turn + 1
