"""Suffix sorting by Lyndon prefixes, in linear time and without renaming recursion.

The Lyndon prefix of a suffix is its longest prefix that is smaller than all of
its own proper endings. Suffixes are first grouped by these prefixes: groups are
processed from the largest down, and each suffix of a group lengthens the prefix
of the nearest earlier suffix in a smaller group, which moves up accordingly. The
finished groups are then filled from the smallest suffix on, each placed suffix
deciding the place of those right before it.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order.

    ``text`` holds small non-negative integers; a suffix that is a prefix of
    another comes first.
    """
    text = [*(c + 1 for c in text), 0]  # ends with a symbol below all others
    group, smaller = _group_by_lyndon_prefix(text)
    order, free, placed = [0] * len(text), {}, bytearray(len(text))
    order[0], placed[-1] = len(text) - 1, 1
    for position in range(len(text)):
        at = order[position] - 1
        while at >= 0 and not placed[at]:
            name = group[at]
            slot = free.get(name, name)
            order[slot], free[name], placed[at] = at, slot + 1, 1
            at = smaller[at]
    return order[1:]


def _group_by_lyndon_prefix(text: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix, where its group starts in sorted order, and the nearest earlier suffix of a smaller group."""
    members: dict[int, list[int]] = {}
    for at, symbol in enumerate(text):
        members.setdefault(symbol, []).append(at)
    group, smaller, size, begins, start = [0] * len(text), [-1] * len(text), {}, {}, 0
    by_start = {}
    for symbol in sorted(members):
        held = members[symbol]
        for at in held:
            group[at] = start
        by_start[start], size[start] = held, len(held)
        begins[start + len(held)] = start
        start += len(held)
    end = len(text)
    while end:
        start = begins[end]
        held = [at for at in by_start.pop(start) if group[at] == start]
        held.sort()
        hits: dict[int, int] = {}
        for at in held:
            before = at - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[at] = before
            if before >= 0:
                hits[before] = hits.get(before, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for at, times in hits.items():
            moving.setdefault((-times, group[at]), []).append(at)
        for key in sorted(moving) if len(moving) > 1 else moving:
            old, moved = key[1], moving[key]
            if len(moved) < size[old]:  # the longer prefixes become the group right above the old one
                top = old + size[old]
                new = top - len(moved)
                for at in moved:
                    group[at] = new
                by_start[new], size[new], begins[top], begins[new] = moved, len(moved), new, old
                size[old] -= len(moved)
        end = start
    return group, smaller
