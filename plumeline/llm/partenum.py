"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes, so each set is assigned to its own size band and, if a match can be that large, to the
next. Within a band, similar sets have a Hamming distance of at most k. The hash space is split into more than k / 2
parts, so in some part they differ in at most one element. Each part is split into three cells, and each pair of cells
yields a signature. One of these excludes the differing element and is therefore equal for both sets.

Empty signatures are skipped because unrelated sets would share them. This causes no false negatives as long as a set
is *covered*: changing all its remaining signatures takes more differences than a match can have. The few uncovered
sets fall back to prefix filtering, emitting enough of their smallest elements as single-element signatures that any
two similar sets share one.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

from plumeline.llm.arrays import (
    RaggedArray,
    hash_windows,
    mix64,
    lengths_to_offsets,
    ragged_ranges,
    salt_hashes,
)
from plumeline.llm.words import WordSpans

CELLS_PER_PART = 3

_HALF_WORD_BITS = np.uint64(32)
_MAX_SET_SIZE = 1 << 31


def build_shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, with A-Z lowercased.

    A text with at least one but fewer than `width` words yields a single shingle.
    """
    words = WordSpans.of(
        texts.holding(np.frombuffer(texts.values.tobytes().lower(), np.uint8))
    ).hashes()
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    shingle_counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = ragged_ranges(
        words.offsets[:-1] + (width - 1) * np.arange(len(words)), shingle_counts
    )
    return starts.holding(hash_windows(padded, width)[starts.values]).as_sets()


def min_hamming_distance(n_mismatches: np.ndarray) -> np.ndarray:
    """Return the minimum number of differing elements needed to change `n_mismatches` signatures of one part."""
    return (n_mismatches > 0).astype(np.int8) + (n_mismatches == CELLS_PER_PART)


@dataclass(frozen=True)
class Signatures:
    """PartEnum signatures for a batch of sets. An *entry* is a (set, band) pair; `parts` holds its part indices."""

    sets: RaggedArray
    percent: int
    entries: RaggedArray
    allowed: np.ndarray
    parts: RaggedArray
    keys: np.ndarray
    exists: np.ndarray

    @classmethod
    def of(cls, sets: RaggedArray, percent: int) -> Signatures:
        upper_bounds = _band_upper_bounds(percent)
        sizes = sets.lengths
        band = np.searchsorted(upper_bounds, sizes)
        max_match_size = sizes * 100 // percent
        entries = ragged_ranges(
            band, (sizes > 0) * (1 + (max_match_size > upper_bounds[band]))
        )
        entry_bounds = upper_bounds[entries.values]
        set_indices = entries.owners()
        max_distance = _max_hamming_distance(
            sizes[set_indices] + np.minimum(entry_bounds, max_match_size[set_indices]),
            percent,
        )
        # Using 10% more parts than required keeps nearly all sets covered, even without their most common signatures.
        parts = ragged_ranges(
            0, _max_hamming_distance(2 * entry_bounds, percent) * 11 // 20 + 2
        )

        elements = sets.take(set_indices)
        n_cells = np.repeat(CELLS_PER_PART * parts.lengths, elements.lengths).view(
            np.uint64
        )
        cells = (
            (elements.values >> _HALF_WORD_BITS) * n_cells >> _HALF_WORD_BITS
        ).view(np.int64)
        sums = np.zeros(CELLS_PER_PART * len(parts.values), np.uint64)
        np.add.at(
            sums,
            cells + np.repeat(CELLS_PER_PART * parts.offsets[:-1], elements.lengths),
            elements.values,
        )
        sums_by_cell = np.ascontiguousarray(sums.reshape(-1, CELLS_PER_PART).T)
        leave_one_out_sums = sums_by_cell.sum(axis=0) - sums_by_cell
        salts = (
            np.repeat(entries.values << 32, parts.lengths)
            + CELLS_PER_PART * parts.values
        ) + np.arange(CELLS_PER_PART)[:, None]
        return cls(
            sets,
            percent,
            entries,
            max_distance,
            parts,
            salt_hashes(leave_one_out_sums, salts),
            leave_one_out_sums != 0,
        )

    @functools.cached_property
    def surplus(self) -> np.ndarray:
        """Per entry, how far the distance needed to change all its signatures can drop with the set still covered."""
        return self._needed(self.exists) - self.allowed - 1

    def _needed(self, mismatch_mask: np.ndarray) -> np.ndarray:
        return self.parts.holding(
            min_hamming_distance(mismatch_mask.sum(axis=0, dtype=np.int8))
        ).sums()

    def enumerated(self) -> RaggedArray:
        """Return the non-empty signatures of each set, ordered by part."""
        keys_by_set = RaggedArray(
            self.keys.T.ravel(),
            CELLS_PER_PART * self.parts.offsets[self.entries.offsets],
        )
        return keys_by_set.where(self.exists.T.ravel())

    def singles(self) -> RaggedArray:
        """Return the single-element prefix signatures of each uncovered set."""
        is_uncovered = self.entries.holding(self.surplus < 0).sums() > 0
        sizes = self.sets.lengths
        prefix_indices = ragged_ranges(
            self.sets.offsets[:-1],
            is_uncovered * (sizes * (100 - self.percent) // 100 + 1),
        )
        return prefix_indices.holding(mix64(self.sets.values[prefix_indices.values]))

    def all_keys(self) -> RaggedArray:
        part_keys = self.enumerated()
        prefix_keys = self.singles()
        keys = np.insert(
            part_keys.values,
            np.repeat(part_keys.offsets[1:], prefix_keys.lengths),
            prefix_keys.values,
        )
        return RaggedArray(
            keys, lengths_to_offsets(part_keys.lengths + prefix_keys.lengths)
        )

    def may_have_partner(self, is_shared: np.ndarray) -> np.ndarray:
        """Return, per set, whether a similar set could differ on all of its unshared `enumerated` signatures."""
        is_unique = self.exists.copy()
        is_unique.T[self.exists.T] = ~is_shared
        return self.entries.holding(self._needed(is_unique) <= self.allowed).sums() > 0


def signatures_per_element(percent: int) -> float:
    return 2 * CELLS_PER_PART * 1.1 * (100 - percent) / (100 + percent) * 100 / percent


def _max_hamming_distance(sum_of_sizes: np.ndarray, percent: int) -> np.ndarray:
    return sum_of_sizes * (100 - percent) // (100 + percent)


@functools.cache
def _band_upper_bounds(percent: int) -> np.ndarray:
    """Return the maximum set size of each band. Similar sets are always in the same or adjacent bands."""
    upper_bounds = [0]
    while upper_bounds[-1] < _MAX_SET_SIZE:
        upper_bounds.append((upper_bounds[-1] + 1) * 100 // min(percent, 95))
    return np.array(upper_bounds)
