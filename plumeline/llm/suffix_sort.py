"""Sort one bucket of suffixes with multikey quicksort and find its duplicate windows from the sort order."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from plumeline.llm.arrays import (
    LOW_BYTE_MASKS,
    RaggedArray,
    sliding_uint64_view,
    lengths_to_offsets,
    ragged_ranges,
    run_start_mask,
)


def to_uint64_digits(strings: RaggedArray, n_bytes: int) -> np.ndarray:
    """Encode the strings, zero-padded to `n_bytes`, as rows of 64-bit digits that preserve lexicographic order."""
    digit_offsets = np.arange(0, n_bytes, 8)
    positions = np.minimum(
        strings.offsets[:-1, None] + digit_offsets, len(strings.values)
    )
    return (
        sliding_uint64_view(strings.values)[positions]
        & LOW_BYTE_MASKS[np.clip(strings.lengths[:, None] - digit_offsets, 0, 8)]
    ).byteswap()


def multikey_quicksort(digits: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically.

    Each range is partitioned three ways around a pivot digit, and only the equal partition advances to the next digit.
    Each step is vectorized across all unsorted ranges. See Bentley and Sedgewick, "Fast Algorithms for Sorting and
    Searching Strings", 1997.
    """
    (n_rows, width), flat_digits = digits.shape, digits.ravel()
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < width)).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = ragged_ranges(starts, sizes)
        rows = order[positions.values]
        keys = flat_digits[rows * width + np.repeat(depths, sizes)]
        pivots = np.repeat(keys[positions.offsets[:-1] + rng.integers(sizes)], sizes)
        partitions = [
            positions.holding(rows).where(mask)
            for mask in (keys < pivots, keys == pivots, keys > pivots)
        ]
        n_less, n_equal, n_greater = (partition.lengths for partition in partitions)
        starts = np.concatenate((starts, starts + n_less, starts + n_less + n_equal))
        sizes = np.concatenate((n_less, n_equal, n_greater))
        depths = np.concatenate((depths, depths + 1, depths))
        order[ragged_ranges(starts, sizes).values] = np.concatenate(
            [partition.values for partition in partitions]
        )
    return order


@dataclass(frozen=True)
class SuffixArray:
    """Each string's sort rank (`places`) and the longest common prefix (LCP) lengths of adjacent ranks (`common`)."""

    places: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, digits: np.ndarray) -> SuffixArray:
        order = multikey_quicksort(digits)
        sorted_bytes = digits[order].byteswap().view(np.uint8)
        mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
        lcp = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), sorted_bytes.shape[1]
        )
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return cls(ranks, lcp.astype(np.int32))

    def classes(self, n_bytes: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's equivalence class by its first `n_bytes`, and whether that class sorts first or last."""
        class_ids = lengths_to_offsets(self.common < n_bytes)
        row_classes = class_ids[self.places[rows]]
        return row_classes, (row_classes == 0) | (row_classes == class_ids[-1])


@dataclass(frozen=True)
class WindowFlags:
    """Boolean masks indexed by `[lookback, anchor]`, where lookback is how far a window starts before its anchor."""

    is_later: np.ndarray
    has_later: np.ndarray
    at_ahead_edge: np.ndarray
    at_behind_edge: np.ndarray


def compare_windows(
    ahead: RaggedArray, behind: RaggedArray, length: int, prefix_length: int
) -> WindowFlags:
    """Find duplicate windows, given the bytes `ahead` of and `behind` each anchor. Anchors must be in corpus order.

    Two windows with the same lookback are equal if their anchors share enough bytes in both directions. The first
    occurrence is flagged `has_later` if it has duplicates, and as at an edge if an adjacent bucket might contain more.
    """
    lookback_limit = length - prefix_length
    forward_digits = to_uint64_digits(ahead, length)
    forward = SuffixArray.of(forward_digits)
    backward = SuffixArray.of(
        np.hstack(
            (
                forward_digits[:, : prefix_length // 8],
                to_uint64_digits(behind, lookback_limit),
            )
        )
    )
    min_lookback = length - ahead.lengths
    max_lookback = behind.lengths
    flags = WindowFlags(*np.zeros((4, lookback_limit + 1, len(ahead)), bool))
    class_bits = len(ahead).bit_length()
    for lookback in range(min_lookback.min(), max_lookback.max() + 1):
        rows = np.flatnonzero((min_lookback <= lookback) & (lookback <= max_lookback))
        if not len(rows):
            continue
        ahead_classes, at_ahead_edge = forward.classes(length - lookback, rows)
        behind_classes, at_behind_edge = backward.classes(
            prefix_length + lookback, rows
        )
        keys = ahead_classes << class_bits | behind_classes
        order = np.argsort(keys)
        group_starts = np.flatnonzero(run_start_mask(keys[order]))
        first_indices = np.minimum.reduceat(order, group_starts)
        flags.is_later[lookback][rows] = True
        flags.is_later[lookback][rows[first_indices]] = False
        flags.has_later[lookback][rows[first_indices]] = (
            np.diff(group_starts, append=len(rows)) > 1
        )
        flags.at_ahead_edge[lookback][rows[first_indices]] = at_ahead_edge[
            first_indices
        ]
        flags.at_behind_edge[lookback][rows[first_indices]] = at_behind_edge[
            first_indices
        ]
    return flags
