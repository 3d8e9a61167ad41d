"""Find which hashed keys of each text occur more than once in the corpus, shuffling only eight bytes per key.

Nearly all signatures and suffixes in a corpus are unique. This prefilter lets an operator identify the duplicates
before shuffling large payloads. Each key is encoded as a 32-bit tag plus a 32-bit hash of its text, and sent in a block
to the partition selected by its remaining bits. The short hashes allow a few false positives but no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    octet_length,
    shiftright,
    size,
    xxhash64,
)

from plumeline.llm.arrays import RaggedArray, has_equal_neighbor, mix64, run_start_mask
from plumeline.llm.joins import join_annotations, get_shuffle_partitions
from plumeline.llm.tasks import Columns, map_groups, map_partitions
from plumeline.scratch import Workspace

_HALF_WORD_BITS = np.uint64(32)
_KEYS_PER_PARTITION = 1 << 20
_KEYS_PER_BATCH = 1 << 20


def with_duplicate_key_tags(
    docs: DataFrame,
    extract_keys: Callable[[RaggedArray], RaggedArray],
    keys_per_byte: float,
    workspace: Workspace,
) -> DataFrame:
    """Return `doc_id`, `text` and `tags` (see `has_tag`). `keys_per_byte` is an estimate used to size partitions."""
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        int(n_bytes * keys_per_byte / _KEYS_PER_PARTITION) + 1,
        4 * get_shuffle_partitions(docs),
    )

    def partition_keys(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        keys, text_hashes = [], []
        for batch_hashes, texts in batches:
            batch_keys = extract_keys(RaggedArray.of_bytes(texts))
            keys.append(batch_keys.values)
            text_hashes.append(
                np.repeat(batch_hashes.to_numpy().view(np.uint32), batch_keys.lengths)
            )
            if sum(map(len, keys)) >= _KEYS_PER_BATCH:
                yield from _partition_key_batch(
                    np.concatenate(keys), np.concatenate(text_hashes), n_partitions
                )
                keys, text_hashes = [], []
        if keys:
            yield from _partition_key_batch(
                np.concatenate(keys), np.concatenate(text_hashes), n_partitions
            )

    # A key batch's output depends on which texts it contains, so sort the input to keep task retries deterministic.
    sorted_df = docs.select(_text_hash().alias("owner"), "text").sortWithinPartitions(
        "owner", "text"
    )
    blocks_df = map_partitions(
        sorted_df, partition_keys, "lane int, settled boolean, records binary"
    )
    duplicates_df = map_groups(
        blocks_df, ["lane"], _find_duplicates_in_partition, "owner int, tag int"
    )
    tags_df = workspace.store(
        duplicates_df.repartition("owner")
        .groupBy("owner")
        .agg(collect_set("tag").alias("tags"))
    )
    tagged_df, annotation_col = join_annotations(
        docs, tags_df, {"owner": _text_hash()}, 4 * size("tags")
    )
    return tagged_df.select("doc_id", "text", col(annotation_col)["tags"].alias("tags"))


def has_tag(keys: RaggedArray, tags: pa.ListArray) -> np.ndarray:
    """Return whether each key of each text may occur more than once in the corpus, given the texts' `tags`."""
    return keys.holding(keys.values.astype(np.int32)).found_in(
        RaggedArray.of_lists(tags).as_sets()
    )


def _text_hash() -> Column:
    return shiftright(xxhash64("text"), 32).cast("int")


def _partition_key_batch(
    keys: np.ndarray, text_hashes: np.ndarray, n_partitions: int
) -> Iterator[Columns]:
    """Emit each distinct key to its partition once, so hot keys do not cause skew.

    Keys that repeat within the batch are already known duplicates, and are also emitted in `settled` blocks.
    """
    order = np.argsort(keys)
    keys = keys[order]
    records = keys << _HALF_WORD_BITS | text_hashes[order]
    is_first = run_start_mask(keys)
    yield _build_partition_blocks(
        keys[is_first], records[is_first], n_partitions, settled=False
    )
    duplicates = _sorted_unique(records[has_equal_neighbor(keys)])
    duplicates = duplicates[np.argsort(mix64(duplicates))]
    yield _build_partition_blocks(
        mix64(duplicates), duplicates, n_partitions, settled=True
    )


def _build_partition_blocks(
    sorted_keys: np.ndarray, records: np.ndarray, n_partitions: int, settled: bool
) -> Columns:
    partition_ids = (sorted_keys >> _HALF_WORD_BITS) * np.uint64(
        n_partitions
    ) >> _HALF_WORD_BITS
    starts = np.flatnonzero(run_start_mask(partition_ids))
    return (
        partition_ids[starts],
        np.full(len(starts), settled),
        RaggedArray(records, np.append(starts, len(partition_ids))).to_binary(),
    )


def _find_duplicates_in_partition(settled: pa.Array, blocks: pa.Array) -> Columns:
    is_settled = settled.to_numpy(zero_copy_only=False)
    records = np.sort(
        RaggedArray.of_bytes(blocks.filter(~is_settled), np.uint64).values
    )
    known_duplicates = RaggedArray.of_bytes(blocks.filter(is_settled), np.uint64).values
    duplicates = _sorted_unique(
        np.concatenate(
            (records[has_equal_neighbor(records >> _HALF_WORD_BITS)], known_duplicates)
        )
    )
    return duplicates.astype(np.int32), (duplicates >> _HALF_WORD_BITS).astype(np.int32)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
