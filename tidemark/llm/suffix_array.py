"""Suffix arrays by grouping suffixes on their Lyndon prefixes, in linear time.

A suffix's Lyndon prefix is its longest prefix that is smaller than all of that prefix's own suffixes; it ends where the
next smaller suffix begins. Suffixes with the same Lyndon prefix form a group, and groups are ordered like their prefixes.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (bytes) in ascending order; a suffix stands before its extensions.

    Groups start as the suffixes with the same first byte and are processed from the highest down. All suffixes in higher
    groups have left the list of neighbours by then, so the left neighbour is the previous smaller suffix: its prefix grows
    by the group's one, which moves it behind the rest of its own group. Afterwards every suffix, taken in ascending order,
    gives the next place in its group to each suffix whose Lyndon prefix ends where it begins.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    ordered = np.argsort(text, kind="stable")
    counts = np.bincount(text, minlength=256)
    begins = np.cumsum(counts) - counts
    members, place = ordered.tolist(), np.empty(n, np.int64)
    place[ordered] = np.arange(n)
    place = place.tolist()
    group = [*begins[text].tolist(), -1]  # the last entry, also read as -1, stands for both ends of the text
    size = np.zeros(n + 1, np.int64)
    size[begins[counts > 0]] = counts[counts > 0]
    size = size.tolist()
    left, right = list(range(-1, n)), list(range(1, n + 2))
    smaller = [0] * n  # where the next smaller suffix begins

    end = n
    while end:
        first = group[members[end - 1]]
        same = members[first:end]
        length = right[same[0]] - same[0]
        end = first
        repeats, longer = {}, {}
        for i in same:
            smaller[i] = i + length
            before, after = left[i], right[i]
            right[before], left[after] = after, before
            times = repeats.pop(i, 1) if repeats else 1
            if group[before] == first:
                repeats[before] = repeats.get(before, 1) + times
            elif before >= 0 and size[group[before]] > 1:
                longer[before] = longer.get(before, 0) + times
        for times in sorted(set(longer.values()), reverse=True):
            moved = [i for i, k in longer.items() if k == times]
            for i in moved:
                old = group[i]
                size[old] -= 1
                last, here = old + size[old], place[i]
                other = members[last]
                members[here], place[other] = other, here
                members[last], place[i] = i, last
            for i, start in zip(moved, [group[i] + size[group[i]] for i in moved]):
                group[i] = start
                size[start] += 1

    waiting = np.argsort(smaller, kind="stable").tolist()
    bounds = np.searchsorted(np.sort(smaller), np.arange(n + 2)).tolist()
    free, result = list(range(n)), [0] * n
    for i in waiting[bounds[n]:]:
        result[free[group[i]]] = i
        free[group[i]] += 1
    for start in result:
        for i in waiting[bounds[start]:bounds[start + 1]]:
            own = group[i]
            result[free[own]] = i
            free[own] += 1
    return np.array(result)
