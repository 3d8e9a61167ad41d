"""Document fingerprinting with content-defined chunking.

A rolling gear hash over the last few bytes determines chunk boundaries, so an edit only shifts nearby boundaries. The
boundary condition is stricter below the target chunk size than above it, which normalises chunk sizes (Xia et al.,
"FastCDC", 2016). A fingerprint is the sorted set of a text's chunks, each a 48-bit digest plus a 16-bit length.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumeline.llm.arrays import RaggedArray, hash_spans, mix64
from plumeline.llm.corpus import text_as_string
from plumeline.llm.tasks import Columns, with_arrow_columns

_GEAR_BITS = 16
_GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)
_LENGTH_MASK = np.uint64(0xFFFF)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. The target is `2 ** bits`; the boundary conditions are `level` bits stricter or looser."""

    least: int = 16
    bits: int = 5
    most: int = 128
    level: int = 1

    def __post_init__(self) -> None:
        if not _GEAR_BITS <= self.least <= 1 << self.bits <= self.most <= _LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must ascend from at least {_GEAR_BITS} to at most {_LENGTH_MASK}"
            )
        if not 0 <= self.level <= min(self.bits - 1, _GEAR_BITS - self.bits):
            raise ValueError("the level of normalisation does not fit the normal size")


def fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    config: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add a binary fingerprint of each full text, without a shuffle.

    It depends only on the text, so duplicate texts have equal fingerprints. Null or empty text gets an empty one.
    """
    return with_arrow_columns(
        docs,
        [text_as_string(text_col)],
        lambda texts: [_compute_fingerprints(texts, config)],
        f"`{output_col}` binary",
    )


def with_containment(
    df: DataFrame, query_col: str, reference_col: str, output_col: str
) -> DataFrame:
    """Add the fraction of the `query_col` fingerprint contained in `reference_col`, weighting chunks by length.

    A null fingerprint is treated as empty. An empty fingerprint is contained only in another empty one.
    """
    inputs = [col(query_col).cast("binary"), col(reference_col).cast("binary")]
    return with_arrow_columns(
        df,
        inputs,
        lambda *fingerprints: [_compute_containment(*fingerprints)],
        f"`{output_col}` double",
    )


def compare_texts(
    df: DataFrame, other_names: Sequence[str], config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Run `fingerprint` and `with_containment` in one pass over `text` and `<other>_text` for each of `other_names`.

    Adds `fingerprint`, each `<other>_fingerprint`, and `near_<other>`, the containment of the former in the latter.
    """

    def compare_batch(*texts: pa.Array) -> Columns:
        query, *references = (_compute_fingerprints(column, config) for column in texts)
        return (
            query,
            *references,
            *(_compute_containment(query, reference) for reference in references),
        )

    prefixes = ["", *(f"{other}_" for other in other_names)]
    output_fields = [f"`{prefix}fingerprint` binary" for prefix in prefixes] + [
        f"`near_{other}` double" for other in other_names
    ]
    return with_arrow_columns(
        df,
        [text_as_string(f"{prefix}text") for prefix in prefixes],
        compare_batch,
        ", ".join(output_fields),
    )


def find_chunk_boundaries(texts: RaggedArray, config: ChunkingConfig) -> np.ndarray:
    """Return the chunk end offsets in `texts.values`. No tested hash window extends before the start of its chunk."""
    gear_hashes = _GEAR_TABLE.take(texts.values)
    for shift in (1, 2, 4, 8):
        gear_hashes[shift:] += gear_hashes[:-shift] << shift
    mask_bits = (config.bits + config.level, config.bits - config.level)
    find_strict, find_loose = (
        (gear_hashes < 1 << _GEAR_BITS - bits).tobytes().find for bits in mask_bits
    )
    min_offset = config.least - 1
    target_size = 1 << config.bits
    max_size = config.most
    boundaries = []
    for pos, end in itertools.pairwise(texts.offsets.tolist()):
        while pos < end:
            pos = (
                find_strict(1, pos + min_offset, pos + target_size) + 1
                or find_loose(1, pos + target_size, pos + max_size) + 1
                or pos + max_size
            )
            boundaries.append(pos if pos < end else end)
    return np.array(boundaries, np.int64)


def _compute_fingerprints(strings: pa.Array, config: ChunkingConfig) -> pa.Array:
    texts = RaggedArray.of_bytes(strings)
    boundaries = np.append(0, find_chunk_boundaries(texts, config))
    chunks = hash_spans(
        texts.values, boundaries[:-1], boundaries[1:]
    ) & ~_LENGTH_MASK | np.diff(boundaries).view(np.uint64)
    return (
        RaggedArray(chunks, np.searchsorted(boundaries, texts.offsets))
        .as_sets()
        .to_binary()
    )


def _compute_containment(*fingerprints: pa.Array) -> np.ndarray:
    queries, references = (
        RaggedArray.of_bytes(column, np.uint64) for column in fingerprints
    )
    chunk_lengths = (queries.values & _LENGTH_MASK).view(np.int64)
    shared_bytes = queries.holding(chunk_lengths * queries.found_in(references)).sums()
    total_bytes = queries.holding(chunk_lengths).sums()
    return np.where(
        total_bytes > 0,
        shared_bytes / np.maximum(total_bytes, 1),
        references.lengths == 0,
    )
