"""Split a batch of UTF-8 texts into words and lines."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumeline.llm.arrays import (
    RaggedArray,
    hash_spans,
    hash_windows,
    ragged_ranges,
    run_start_mask,
)

WHITESPACE = b" \t\n\v\f\r"


def build_byte_classes(separators: bytes, punctuation: bytes = b"") -> bytes:
    """Build a lookup table that maps separators to 0, punctuation to 2 and every other byte to 1."""
    return bytes(
        0 if byte in separators else 2 if byte in punctuation else 1
        for byte in range(256)
    )


WHITESPACE_DELIMITERS = build_byte_classes(WHITESPACE)
WHITESPACE_AND_PUNCTUATION_DELIMITERS = build_byte_classes(
    WHITESPACE, string.punctuation.encode()
)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


@dataclass(frozen=True)
class WordSpans:
    """Sorted byte spans of the words in `data`. Spans `offsets[i]` to `offsets[i + 1]` belong to text `i`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: RaggedArray, class_table: bytes = WHITESPACE_DELIMITERS
    ) -> WordSpans:
        """Split texts into maximal runs of bytes of the same class, dropping separators."""
        byte_classes = translate(texts.values, class_table)
        is_boundary = np.append(run_start_mask(byte_classes), True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        return cls(
            texts.values,
            starts,
            boundaries[1:][word_runs],
            np.searchsorted(starts, texts.offsets),
        )

    def hashes(self) -> RaggedArray:
        return RaggedArray(hash_spans(self.data, self.starts, self.ends), self.offsets)

    def distinct(self) -> tuple[pa.LargeBinaryArray, RaggedArray]:
        """Return the distinct words and each text as indices into them, so that each word is processed only once."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        words_and_gaps = RaggedArray(self.data, boundaries).to_binary()
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), self.offsets)


def ngram_starts(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Return the start index of every n-gram that lies within a single text."""
    return ragged_ranges(
        words.offsets[:-1], np.maximum(words.lengths - ngram_size + 1, 0)
    )


def hash_ngrams(hashes: RaggedArray, ngram_size: int) -> RaggedArray:
    starts = ngram_starts(hashes, ngram_size)
    return starts.holding(hash_windows(hashes.values, ngram_size)[starts.values])


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch: their hashes grouped by text, sizes in bytes, and zero-based line numbers."""

    hashes: RaggedArray
    sizes: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, trimmed: bool) -> Lines:
        lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
        line_numbers = ragged_ranges(0, lines_by_text.value_lengths().to_numpy())
        trimmed_lines = RaggedArray.of_bytes(
            pc.ascii_trim_whitespace(lines_by_text.flatten())
        )
        lines = (
            trimmed_lines if trimmed else RaggedArray.of_bytes(lines_by_text.flatten())
        )
        hashes = hash_spans(lines.values, lines.offsets[:-1], lines.offsets[1:])
        non_blank = trimmed_lines.lengths > 0
        return cls(
            line_numbers.holding(hashes).where(non_blank),
            lines.lengths[non_blank],
            line_numbers.values[non_blank],
        )
