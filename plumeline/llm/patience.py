"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

import bisect
from collections.abc import Hashable, Sequence


def align(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the matching index pairs of `source` and `target`, ascending in both.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of items unique on
    both sides is matched, and the gaps between those anchors are aligned in the same way.
    """
    matches = []
    gaps = [(0, len(source), 0, len(target))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and source[a] == target[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and source[a_end - 1] == target[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        positions = _index_unique_items(source, a, a_end)
        common = [
            (positions[item], index)
            for item, index in _index_unique_items(target, b, b_end).items()
            if item in positions
        ]
        for anchor_a, anchor_b in _longest_increasing_subsequence(common):
            matches.append((anchor_a, anchor_b))
            gaps.append((a, anchor_a, b, anchor_b))
            a, b = anchor_a + 1, anchor_b + 1
        if common:
            gaps.append((a, a_end, b, b_end))
    return sorted(matches)


def find_common_blocks(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[range]:
    """Return the `target` index range of each maximal run of matches contiguous on both sides, including moves."""
    target_to_source = {b: a for a, b in align(source, target)}
    _match_moved_blocks(source, target, target_to_source)
    blocks: list[range] = []
    for b, a in sorted(target_to_source.items()):
        blocks.append(
            range(
                blocks.pop().start if target_to_source.get(b - 1) == a - 1 else b, b + 1
            )
        )
    return blocks


def _match_moved_blocks(
    source: Sequence[Hashable],
    target: Sequence[Hashable],
    target_to_source: dict[int, int],
) -> None:
    """Update `target_to_source` with blocks moved or repeated in `target`, which a monotonic alignment cannot match.

    Each block extends in both directions from an anchor: an item unique in `source`, or else a first occurrence.
    """
    source_items = set(source)
    unmatched = [
        b
        for b, item in enumerate(target)
        if item in source_items and b not in target_to_source
    ]
    if not unmatched:
        return
    first_positions = {source[a]: a for a in reversed(range(len(source)))}
    for positions in (_index_unique_items(source, 0, len(source)), first_positions):
        for anchor in unmatched:
            if anchor in target_to_source or target[anchor] not in positions:
                continue
            source_index = positions[target[anchor]]
            for a, b, step in (
                (source_index, anchor, 1),
                (source_index - 1, anchor - 1, -1),
            ):
                while (
                    0 <= a < len(source)
                    and 0 <= b < len(target)
                    and b not in target_to_source
                    and source[a] == target[b]
                ):
                    target_to_source[b] = a
                    a, b = a + step, b + step


def _index_unique_items(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for index in range(start, end):
        positions[items[index]] = -1 if items[index] in positions else index
    return {item: index for item, index in positions.items() if index >= 0}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of `pairs` with increasing first elements, using patience sorting."""
    pile_tops: list[tuple[int, int]] = []
    predecessors: dict[tuple[int, int], tuple[int, int] | None] = {}
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair)
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and (previous := predecessors[subsequence[-1]]):
        subsequence.append(previous)
    return subsequence[::-1]
