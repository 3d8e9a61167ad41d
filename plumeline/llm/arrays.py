"""Ragged NumPy arrays and 64-bit hashing for vectorized processing of text batches within a task."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences stored in a flat array: sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Build from an Arrow string or binary array, viewing its bytes as `dtype`. Nulls become empty sequences."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.ListArray) -> RaggedArray:
        """Build from an Arrow array of numeric lists. Nulls become empty sequences."""
        return cls(
            array.flatten().to_numpy(),
            lengths_to_offsets(array.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.of_bytes(self.to_binary().take(indices), self.values.dtype)

    def spell(self, indices: RaggedArray) -> RaggedArray:
        """For each sequence of `indices`, gather the referenced sequences of this array and concatenate them."""
        gathered = self.take(indices.values)
        return RaggedArray(gathered.values, gathered.offsets[indices.offsets])

    def as_sets(self) -> RaggedArray:
        """Sort and deduplicate the values within each sequence."""
        sorted_values = self.values.copy()
        for start, end in itertools.pairwise(self.offsets.tolist()):
            sorted_values[start:end].sort()
        is_run_start = np.append(run_start_mask(sorted_values), True)
        is_run_start[self.offsets] = True
        return self.holding(sorted_values).where(is_run_start[:-1])

    def found_in(self, sets: RaggedArray) -> np.ndarray:
        """Return a mask of the values that occur in the corresponding sorted sequence of `sets`."""
        mask = self.holding(np.zeros(len(self.values), bool))
        for index in np.flatnonzero(sets.lengths):
            values, sorted_set = self[index], sets[index]
            mask[index][:] = (
                sorted_set.take(sorted_set.searchsorted(values), mode="clip") == values
            )
        return mask.values

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Sum each sequence independently, so that adjacent sequences do not affect floating-point rounding."""
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        nonempty_indices = np.flatnonzero(self.lengths)
        totals[nonempty_indices] = np.add.reduceat(
            self.values, self.offsets[nonempty_indices], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned integers."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ragged_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> RaggedArray:
    """Return `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def gather_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    indices = ragged_ranges(starts, ends - starts)
    return indices.holding(values[indices.values])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def has_equal_neighbor(values: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer salt. Barring collisions, results match only if both inputs do."""
    return mix64(hashes + salts.astype(np.uint64) * HASH_MULTIPLIER)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each byte offset as a little-endian uint64."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = salt_hashes(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)], ~lengths
    )
    long_span_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_span_indices] - 1) // 8
    block_numbers = ragged_ranges(1, tail_block_counts)
    tail_blocks = blocks[
        np.repeat(ends[long_span_indices], tail_block_counts) - 8 * block_numbers.values
    ]
    hashes[long_span_indices] += block_numbers.holding(
        salt_hashes(tail_blocks, block_numbers.values)
    ).sums(np.uint64)
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive hashes. The result is indexed by window start."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
