"""Suffix arrays of many small texts at once, by linear grouping.

Suffixes are gathered into groups that share their Lyndon prefix, the longest
prefix that is smaller than all its own proper suffixes. Groups start out by first
symbol and are taken from the highest down. A member points to the nearest smaller
suffix before it; those suffixes extend their own Lyndon prefix by the group's, and
move to new groups right above their old one. Once every group is final, going up
through them orders each one by the suffix that follows its members' prefix, whose
rank is known by then. No suffix is renamed or compared symbol by symbol.

All texts take their next group in the same step, so numpy works on long arrays.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def suffix_order(symbols: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Positions of each text's suffixes in ascending order, one text after another.

    ``text_ends`` holds the end of each text in ``symbols``; no text is empty.
    """
    n = len(symbols)
    text_starts = np.append(0, text_ends[:-1])
    text = np.repeat(np.arange(len(text_ends)), text_ends - text_starts)
    member = np.lexsort((symbols, text))
    place = np.empty(n, np.int64)
    place[member] = np.arange(n)
    # A group is an interval of ``member``; it is named by its first place.
    first = np.flatnonzero(np.append(True, (np.diff(symbols[member]) != 0) | (np.diff(text[member]) != 0)))
    group, group_end = np.empty(n, np.int64), np.zeros(n + 1, np.int64)
    group_end[first] = np.append(first[1:], n)
    group[member] = np.repeat(first, group_end[first] - first)
    # Neighbours among the suffixes not yet taken; position n stands for "none".
    before, after = np.arange(-1, n), np.arange(1, n + 2)
    before[text_starts], after[text_ends - 1] = n, n
    follower, repeats = np.empty(n, np.int64), np.empty(n, np.int64)
    moved = np.zeros(n, bool)
    steps, top, bottom = [], text_ends.copy(), text_starts
    while len(top):
        start = group[member[top - 1]]
        steps.append((start, top))
        taken = np.sort(member[ranges(start, top)])
        top, bottom = start[start > bottom], bottom[start > bottom]
        # Neighbouring members form a run: all but its first are repeats of one Lyndon word.
        head = np.flatnonzero(np.append(True, before[taken[1:]] != taken[:-1]))
        tail = np.append(head[1:], len(taken)) - 1
        size = tail - head + 1
        smaller, beyond = before[taken[head]], after[taken[tail]]
        after[smaller], before[beyond] = beyond, smaller
        follower[taken] = np.repeat(beyond, size)
        repeats[taken] = np.repeat(tail, size) - np.arange(len(taken))
        extended = smaller < n
        smaller, size = smaller[extended], size[extended]
        if not len(smaller):
            continue
        order = np.lexsort((size, group[smaller]))
        smaller, size = smaller[order], size[order]
        old = group[smaller]
        edge = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
        count = np.diff(np.append(edge, len(old)))
        end = group_end[old[edge]]
        slots, low = ranges(end - count, end), np.repeat(end - count, count)
        # Whoever sits in the upper places of the old group swaps with those that rise.
        moved[smaller] = True
        sitting, free = member[slots], place[smaller]
        sitting, free = sitting[~moved[sitting]], free[free < low]
        moved[smaller] = False
        member[free], place[sitting] = sitting, free
        member[slots], place[smaller] = smaller, slots
        group_end[old[edge]] = end - count
        first = np.flatnonzero(np.append(True, (old[1:] != old[:-1]) | (size[1:] != size[:-1])))
        last = np.append(first[1:], len(old)) - 1
        group[smaller] = np.repeat(slots[first], last - first + 1)
        group_end[slots[first]] = slots[last] + 1
    rank = np.full(n + 1, -1)
    # Texts differ in their number of groups; each one's lowest group is in its own last step.
    for start, end in reversed(steps):
        slots = ranges(start, end)
        members = member[slots]
        if len(members) > len(start):
            members = members[np.lexsort((rank[follower[members]], repeats[members], np.repeat(start, end - start)))]
            member[slots] = members
        rank[members] = slots
    return member
