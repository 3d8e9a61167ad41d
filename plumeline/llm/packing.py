"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

Let N(g) be the number of open sequences with room for exactly g more tokens. Each chunk is placed to minimize the sum
of N(g)^2 (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps gaps of every size
available, so later chunks fit exactly. Chunks are hash-partitioned into shards of bounded size, which gives every
shard the same length distribution, and each shard is packed by one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from plumeline.llm.arrays import RaggedArray, ragged_ranges
from plumeline.llm.corpus import valid_utf8_text
from plumeline.llm.tasks import (
    LARGE_BATCH_BYTES,
    Columns,
    map_groups,
    map_batches,
    share,
    unique_column_name,
)
from plumeline.llm.token_counts import WordTokenizer
from plumeline.scratch import materialize

SEQUENCE_LENGTH = 2048

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_GAP_SENTINEL = 1 << 40
# After each pass, sequences with at most this much free space are closed, and the remaining chunks are repacked.
_GAP_TOLERANCES = (0, 1, 2, 3, 4, 6, 8, 12, 16, 32, 64)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of `capacity` tokens plus a remainder.

    Returns `doc_id`, `piece` (the zero-based chunk index), `start` within the document, `length`, and `ids` as
    little-endian 32-bit integers. A null or empty text yields one chunk containing only `end_id`. Rows with null or
    duplicate ids are processed like any other, and other columns are ignored.
    """
    tokenizer = share(docs.sparkSession, WordTokenizer(tokenizer_path))

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        tokens = tokenizer.value.encode(texts)
        doc_lengths = tokens.lengths + 1
        chunk_indices = ragged_ranges(0, -(-doc_lengths // capacity))
        starts = chunk_indices.values * capacity
        doc_indices = chunk_indices.owners()
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        ids = RaggedArray(
            np.insert(tokens.values, tokens.offsets[1:], end_id),
            np.append(0, lengths.cumsum()),
        )
        return (
            doc_ids.take(doc_indices),
            chunk_indices.values,
            starts,
            lengths,
            ids.to_binary(),
        )

    return map_batches(
        docs.select(col("doc_id").cast("long"), valid_utf8_text()),
        chunk_batch,
        _CHUNK_SCHEMA,
        LARGE_BATCH_BYTES,
    )


def pack(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_size: int = 32_768
) -> DataFrame:
    """Bin-pack rows by `length` into sequences of `capacity` tokens, adding `sequence_id` and `offset`.

    Offsets are contiguous from 0, and sequence ids are unique but not consecutive. Duplicate rows are placed
    separately, a null length is treated as 0, and a length below 0 or above `capacity` is an error. Only lengths are
    sent to the packing tasks, about `shard_size` per task. On typical text, each shard wastes about one sequence.
    """
    row_id_col = unique_column_name(chunks, "_row")
    indexed_df = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    n_shards = max(-(-indexed_df.count() // shard_size), 1)

    def pack_group(
        shard_ids: pa.Array, row_ids: pa.Array, lengths: pa.Array
    ) -> Columns:
        order = np.lexsort((row_ids.to_numpy(), -lengths.to_numpy()))
        sequence_ids, offsets = pack_shard(lengths.to_numpy()[order], capacity)
        return (
            row_ids.take(order),
            sequence_ids * n_shards + shard_ids[0].as_py(),
            offsets,
        )

    shard_id = pmod(xxhash64(row_id_col), lit(n_shards))
    lengths_df = indexed_df.select(
        shard_id.alias("group"),
        shard_id,
        row_id_col,
        coalesce(col("length").cast("long"), lit(0)),
    )
    assignments_df = map_groups(
        lengths_df,
        ["group"],
        pack_group,
        f"{row_id_col} long, sequence_id long, offset long",
    )
    return indexed_df.join(assignments_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus the ordered `doc_ids` and `lengths` for an attention mask."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def pack_shard(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and offset from the best of several sum-of-squares passes.

    `lengths` must be sorted in descending order.
    """
    if len(lengths) and not 0 <= lengths[-1] <= lengths[0] <= capacity:
        raise ValueError(f"lengths must be between 0 and {capacity}")
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    remaining = np.arange(len(lengths))
    n_closed = 0
    min_sequences = np.inf
    best_packing = (sequence_ids, offsets)
    for gap_tolerance in _GAP_TOLERANCES:
        bins, offsets[remaining] = pack_sum_of_squares(
            lengths[remaining], capacity, gap_tolerance
        )
        is_closed = np.bincount(bins, lengths[remaining]) >= capacity - gap_tolerance
        closed_first_rank = np.argsort(np.argsort(~is_closed, kind="stable"))
        sequence_ids[remaining] = n_closed + closed_first_rank[bins]
        if n_closed + len(is_closed) < min_sequences:
            min_sequences = n_closed + len(is_closed)
            best_packing = (sequence_ids.copy(), offsets.copy())
        remaining = remaining[~is_closed[bins]]
        n_closed = n_closed + is_closed.sum()
    return best_packing


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, gap_tolerance: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in order and return the bin and offset of each, breaking ties by tightest fit.

    A bin with a gap of at most `gap_tolerance` counts as full.
    """
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares when a bin is removed from or added to each gap size. Excludes empty and full bins.
    removal_cost = np.append(np.full(capacity, _GAP_SENTINEL), 0)
    insertion_cost = (np.arange(capacity + 1) > gap_tolerance).astype(np.int64)
    assignments = np.zeros((2, len(lengths)), np.int64)
    n_bins = 0
    for index, length in enumerate(lengths.tolist()):
        if not length:
            continue
        new_gap = int((removal_cost[length:] + insertion_cost[:-length]).argmin())
        gap = new_gap + length
        bin_id, n_bins = (
            (n_bins, n_bins + 1)
            if gap == capacity
            else (bins_by_gap[gap].pop(), n_bins)
        )
        bins_by_gap[new_gap].append(bin_id)
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(bins_by_gap[changed_gap])
            removal_cost[changed_gap] = 1 - 2 * count if count else _GAP_SENTINEL
            insertion_cost[changed_gap] = (
                1 + 2 * count if changed_gap > gap_tolerance else 0
            )
        assignments[:, index] = bin_id, capacity - gap
    return assignments[0], assignments[1]
