"""Exact substring deduplication using a range-partitioned sparse suffix array.

A *window* is `length` bytes of one text. Its *anchor* is its minimizer: the position with the lowest hash in the first
part of the window. Equal windows have their anchors at the same offset, so it is enough to sort the suffixes that start
at anchors (roughly one per 70 bytes), and only those whose prefix is not unique. Each suffix stores the bytes that its
windows cover: `ahead` of the anchor and, reversed, `behind` it.

Sampled splitters range-partition the suffixes into buckets by prefix, and each bucket is sorted with multikey
quicksort. Splitters can fall inside runs of equal suffixes, so frequent passages do not cause skew. Windows that may
have duplicates across a bucket boundary are compared through one representative per bucket: in a second pass
partitioned by the bytes behind the anchors and, if they hit a boundary again, in a third partitioned by the whole
window. Every removal is verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    shiftleft,
    size,
    substring,
    when,
    xxhash64,
)

from plumeline.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    sliding_uint64_view,
    hash_spans,
    lengths_to_offsets,
    run_start_mask,
    gather_slices,
)
from plumeline.llm.corpus import document_key_columns, text_as_string
from plumeline.llm.joins import join_annotations
from plumeline.llm.sieve import has_tag, with_duplicate_key_tags
from plumeline.llm.suffix_sort import compare_windows
from plumeline.llm.tasks import (
    Columns,
    with_arrow_columns,
    map_groups,
    map_partitions,
    share,
    unique_column_name,
)
from plumeline.scratch import Workspace, materialize

# A row is a suffix at byte offset `at` of a document or, if `end` is set, a span to remove from `at` to `end`.
_SUFFIX_SCHEMA = "doc long, digest long, at int, end int, ahead binary, behind binary"
_WINDOW_BATCH_SIZE = 1 << 15
_SUFFIX_BATCH_SIZE = 1 << 14
_SAMPLES_PER_BUCKET = 32
_MAX_BUCKETS = 1 << 19


class _SortOrder(Enum):
    """The key by which a pass range-partitions the suffixes."""

    AHEAD = auto()
    BEHIND = auto()
    WINDOW = auto()


@dataclass(frozen=True)
class _SearchConfig:
    length: int
    keep_first: bool

    @property
    def lead(self) -> int:
        """Prefix length that every window covers from its anchor: about a third of `length`, in 8-byte sort digits."""
        return max(self.length // 24, 1) * 8

    @property
    def choices(self) -> int:
        return self.length - self.lead + 1


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    keep_first: bool = False,
    whole_characters: bool = False,
    bucket_size: int = 32_768,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    Substrings never cross documents, may overlap, and are matched against the original input. With `keep_first`, the
    first occurrence by `doc_id` (nulls last) and position is kept. With `whole_characters`, spans are widened so that
    the remaining text is valid UTF-8. Adds `spans`, the maximal removed ranges as `start` and `end`, and `kept`, the
    remaining bytes.

    Null text is treated as empty. Duplicate rows match each other, but with `keep_first` they all count as the first
    occurrence. A task sorts about `bucket_size` suffixes at a time; buckets grow only when there would otherwise be
    more than 2^19 splitters.
    """
    if not 16 <= length <= _WINDOW_BATCH_SIZE:
        raise ValueError(f"length must be between 16 and {_WINDOW_BATCH_SIZE}")
    search = _SearchConfig(length, keep_first)
    with Workspace() as workspace:
        texts = docs.select("doc_id", text_as_string().alias("text")).where(
            octet_length("text") >= length
        )
        tagged = with_duplicate_key_tags(
            texts,
            lambda batch: _Anchors.of(batch, search).leads,
            2 / search.choices,
            workspace,
        )
        candidates = tagged.where(col("tags").isNotNull()).select(
            *document_key_columns().values(), "text", "tags"
        )
        pass_outputs = [
            workspace.store(
                map_partitions(
                    candidates, partial(_extract_suffixes, search), _SUFFIX_SCHEMA
                )
            )
        ]
        for order in _SortOrder:
            suffixes = pass_outputs[-1].where(col("end").isNull()).drop("end")
            if n_suffixes := suffixes.count():
                pass_outputs.append(
                    workspace.store(
                        _sort_in_buckets(
                            suffixes, n_suffixes, bucket_size, order, search
                        )
                    )
                )
        spans = reduce(DataFrame.unionByName, pass_outputs).where(
            col("end").isNotNull()
        )
        packed = shiftleft(col("at").cast("long"), 32) + col("end")
        spans_by_doc = materialize(
            spans.groupBy("doc", "digest").agg(collect_set(packed).alias("spans"))
        )

    annotated, annotation_col = join_annotations(
        docs, spans_by_doc, document_key_columns(), 8 * size("spans")
    )
    spans, kept = (unique_column_name(annotated, name) for name in ("_spans", "_kept"))
    text_bytes = coalesce(text_as_string(), lit("")).cast("binary")
    inputs = [
        when(col(annotation_col).isNotNull(), text_bytes),
        col(annotation_col)["spans"],
    ]
    output_ddl = f"{spans} array<struct<start: long, end: long>>, {kept} binary"
    deduplicated = with_arrow_columns(
        annotated, inputs, partial(_remove_spans, whole_characters), output_ddl
    )
    kept_bytes = when(col(annotation_col).isNull(), text_bytes).otherwise(col(kept))
    return deduplicated.withColumns({"spans": col(spans), "kept": kept_bytes}).drop(
        annotation_col, spans, kept
    )


@dataclass(frozen=True)
class _Anchors:
    """Each anchor's prefix hash (grouped by text), its position, and the byte range that its windows cover."""

    leads: RaggedArray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, search: _SearchConfig) -> _Anchors:
        first_windows, positions = _find_minimizers(texts.values, search.choices)
        text_ids = np.searchsorted(texts.offsets, positions, "right") - 1
        last_windows = (
            np.append(first_windows[1:], len(texts.values))[: len(positions)] - 1
        )
        start = np.maximum(first_windows, texts.offsets[text_ids])
        end = np.minimum(last_windows + search.length, texts.offsets[text_ids + 1])
        has_window = end - start >= search.length
        positions = positions[has_window]
        prefix_hashes = RaggedArray(
            hash_spans(texts.values, positions, positions + search.lead),
            np.searchsorted(positions, texts.offsets),
        )
        return cls(prefix_hashes, positions, start[has_window], end[has_window])


def _find_minimizers(
    data: np.ndarray, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of the first window that selects each minimizer, and the minimizer's position.

    A minimizer is the position with the lowest hash among `n_candidates` consecutive ones. Ties go to the leftmost.
    """
    uint64_view = sliding_uint64_view(data)
    results = [np.zeros((2, 0), np.int64)]
    local_positions = np.arange(_WINDOW_BATCH_SIZE + n_candidates, dtype=np.uint16)
    for base in range(0, len(data) - n_candidates + 1, _WINDOW_BATCH_SIZE):
        min_hashes = (
            uint64_view[
                base : min(base + _WINDOW_BATCH_SIZE + n_candidates - 1, len(data))
            ]
            * HASH_MULTIPLIER
        ).view(np.int64)
        min_hashes.view(np.uint16)[::4] = local_positions[: len(min_hashes)]
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        results.append(np.stack((run_starts, min_hashes[run_starts] & 0xFFFF)) + base)
    first_windows, positions = np.concatenate(results, axis=1)
    return (
        first_windows[run_start_mask(positions)],
        positions[run_start_mask(positions)],
    )


def _extract_suffixes(
    search: _SearchConfig, task: Iterator[list[pa.Array]]
) -> Iterator[Columns]:
    """Yield the suffixes whose prefix may be duplicated. Exact duplicates within a batch become spans immediately."""
    for docs, digests, strings, tags in task:
        texts = RaggedArray.of_bytes(strings)
        anchors = _Anchors.of(texts, search)
        anchor_text_ids = anchors.leads.owners()
        candidates = np.flatnonzero(has_tag(anchors.leads, tags))
        for batch_start in range(0, len(candidates), _SUFFIX_BATCH_SIZE):
            indices = candidates[batch_start : batch_start + _SUFFIX_BATCH_SIZE]
            text_ids = anchor_text_ids[indices]
            positions = anchors.at[indices]
            start = anchors.start[indices]
            ahead = gather_slices(
                texts.values, positions, anchors.end[indices]
            ).to_binary()
            behind = pc.binary_reverse(
                gather_slices(texts.values, start, positions).to_binary()
            )
            positions_in_text = positions - texts.offsets[text_ids]
            suffixes = _Suffixes(
                docs.to_numpy()[text_ids],
                digests.to_numpy()[text_ids],
                positions_in_text,
                ahead,
                behind,
            )
            yield from suffixes.in_corpus_order(search).without_copies(search)


@dataclass(frozen=True)
class _Suffixes:
    docs: np.ndarray
    digests: np.ndarray
    at: np.ndarray
    ahead: pa.Array
    behind: pa.Array

    def take(self, rows: np.ndarray) -> _Suffixes:
        return _Suffixes(
            self.docs[rows],
            self.digests[rows],
            self.at[rows],
            self.ahead.take(rows),
            self.behind.take(rows),
        )

    def in_corpus_order(self, search: _SearchConfig) -> _Suffixes:
        """Sort by document and position. With `keep_first`, also deduplicate suffixes from duplicate rows."""
        order = np.lexsort((self.at, self.digests, self.docs))
        if search.keep_first:
            order = order[
                run_start_mask(self.docs[order])
                | run_start_mask(self.digests[order])
                | run_start_mask(self.at[order])
            ]
        return self.take(order)

    def without_copies(self, search: _SearchConfig) -> Iterator[Columns]:
        ahead_codes, behind_codes = (
            side.dictionary_encode().indices.to_numpy()
            for side in (self.ahead, self.behind)
        )
        keys = ahead_codes.astype(np.int64) << 32 | behind_codes
        _, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        removed = np.delete(
            np.arange(len(keys)),
            first_indices if search.keep_first else first_indices[counts == 1],
        )
        ahead_lengths, behind_lengths = (
            pc.binary_length(side).to_numpy()[removed]
            for side in (self.ahead, self.behind)
        )
        yield self.spans(
            removed, self.at[removed] - behind_lengths, self.at[removed] + ahead_lengths
        )
        yield self.take(first_indices).rows()

    def rows(self) -> Columns:
        return (
            self.docs,
            self.digests,
            self.at,
            pa.nulls(len(self.at)),
            self.ahead,
            self.behind,
        )

    def spans(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Columns:
        """Return the merged spans for the documents of `rows`. The suffixes must be in corpus order."""
        is_doc_start = run_start_mask(self.docs) | run_start_mask(self.digests)
        doc_indices, starts, ends = _merged(
            np.cumsum(is_doc_start)[rows] - 1, starts, ends
        )
        rows = np.flatnonzero(is_doc_start)[doc_indices]
        nulls = pa.nulls(len(starts))
        return self.docs[rows], self.digests[rows], starts, ends, nulls, nulls


def _sort_in_buckets(
    suffixes: DataFrame,
    n_suffixes: int,
    bucket_size: int,
    order: _SortOrder,
    search: _SearchConfig,
) -> DataFrame:
    """Run one sort pass, returning the duplicate spans and the suffixes still to compare across bucket boundaries."""
    n_buckets = min(-(-n_suffixes // bucket_size), _MAX_BUCKETS)
    key = _bucket_key(order, search).alias("key")
    key_dtype = f"S{search.length + 16}"
    splitters = []
    if n_buckets > 1:
        step = min(_SAMPLES_PER_BUCKET, bucket_size)
        sample = (
            suffixes.sample(min(step * n_buckets / n_suffixes, 1.0), seed=0)
            .select(key)
            .orderBy("key")
        )
        numbered = sample.withColumn("place", monotonically_increasing_id())
        splitters = (
            numbered.where((col("place") % step == 0) & (col("place") > 0))
            .toArrow()["key"]
            .to_pylist()
        )
    bounds = share(suffixes.sparkSession, np.unique(np.array(splitters, key_dtype)))

    def assign_buckets(keys: pa.Array) -> Columns:
        return [
            np.searchsorted(
                bounds.value, RaggedArray.of_bytes(keys).values.view(key_dtype), "right"
            )
        ]

    bucketed = with_arrow_columns(
        suffixes, [key], assign_buckets, "bucket int"
    ).repartitionById(len(splitters) + 1, "bucket")
    return map_groups(
        bucketed,
        ["bucket"],
        partial(_sort_bucket, search, order if splitters else _SortOrder.WINDOW),
        _SUFFIX_SCHEMA,
    )


def _bucket_key(order: _SortOrder, search: _SearchConfig) -> Column:
    """Build the fixed-width partition key, salted except in the last pass, where equal windows must share a bucket."""
    prefix = (
        concat(substring("ahead", 1, search.lead), "behind")
        if order is _SortOrder.BEHIND
        else col("ahead")
    )
    salt = (
        lit("")
        if order is _SortOrder.WINDOW
        else F.hex(xxhash64("doc", "digest", "at"))
    )
    return concat(
        rpad(prefix, search.length, lit(b"\0")), rpad(salt, 16, "0").cast("binary")
    )


def _sort_bucket(
    search: _SearchConfig, order: _SortOrder, *columns: pa.Array
) -> Columns:
    suffixes = _Suffixes(
        *(column.to_numpy() for column in columns[:3]), *columns[3:]
    ).in_corpus_order(search)
    ahead = RaggedArray.of_bytes(suffixes.ahead)
    behind = RaggedArray.of_bytes(suffixes.behind)
    flags = compare_windows(ahead, behind, search.length, search.lead)
    rows, min_lookback, max_lookback = _flagged_lookback_bounds(
        flags.is_later if search.keep_first else flags.is_later | flags.has_later
    )
    spans = suffixes.spans(
        rows,
        suffixes.at[rows] - max_lookback,
        suffixes.at[rows] - min_lookback + search.length,
    )
    if order is _SortOrder.WINDOW:
        return spans
    if order is _SortOrder.AHEAD:
        rows, min_lookback, max_lookback = _flagged_lookback_bounds(flags.at_ahead_edge)
    else:
        min_lookback, rows = np.nonzero(flags.at_behind_edge)
        max_lookback = min_lookback
    next_ahead = gather_slices(
        ahead.values,
        ahead.offsets[rows],
        ahead.offsets[rows] + search.length - min_lookback,
    ).to_binary()
    next_behind = gather_slices(
        behind.values, behind.offsets[rows], behind.offsets[rows] + max_lookback
    ).to_binary()
    positions = suffixes.at[rows]
    if order is _SortOrder.BEHIND:
        empty = pa.scalar(b"", next_ahead.type)
        next_ahead = pc.binary_join_element_wise(
            pc.binary_reverse(next_behind), next_ahead, empty
        )
        next_behind = pa.repeat(empty, len(rows))
        positions = positions - max_lookback
    next_suffixes = _Suffixes(
        suffixes.docs[rows], suffixes.digests[rows], positions, next_ahead, next_behind
    ).rows()
    return [
        _concat_arrays(span_column, suffix_column)
        for span_column, suffix_column in zip(spans, next_suffixes)
    ]


def _concat_arrays(*arrays: pa.Array | np.ndarray) -> pa.Array:
    tables = [pa.table({"column": array}) for array in arrays]
    return pa.concat_tables(tables, promote_options="permissive")[
        "column"
    ].combine_chunks()


def _flagged_lookback_bounds(
    flags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors that have a flagged window, and the minimum and maximum lookback of those windows."""
    rows = np.flatnonzero(flags.any(axis=0))
    row_flags = flags.T[rows]
    return (
        rows,
        row_flags.argmax(axis=1),
        len(flags) - 1 - row_flags[:, ::-1].argmax(axis=1),
    )


def _merged(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the spans of each text and merge those that are adjacent or overlap."""
    starts = np.sort((text_ids << 32) + starts)
    ends = np.sort((text_ids << 32) + ends)
    is_new_span = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    return (
        starts[is_new_span] >> 32,
        starts[is_new_span] & 0xFFFFFFFF,
        ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )


def _remove_spans(
    whole_characters: bool, strings: pa.Array, packed: pa.Array
) -> Columns:
    texts = RaggedArray.of_bytes(strings)
    spans = RaggedArray.of_lists(packed)
    text_ids = spans.owners()
    starts = spans.values >> 32
    ends = spans.values & 0xFFFFFFFF
    if whole_characters:
        padded = np.append(texts.values, np.uint8(0))
        for _ in range(3):
            starts -= (padded[texts.offsets[text_ids] + starts] & 0xC0 == 0x80) & (
                starts > 0
            )
            ends += (padded[texts.offsets[text_ids] + ends] & 0xC0 == 0x80) & (
                ends < texts.lengths[text_ids]
            )
    text_ids, starts, ends = _merged(text_ids, starts, ends)
    boundaries = np.column_stack((starts, ends)) + texts.offsets[text_ids, None]
    run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(texts.values))
    span_lengths = RaggedArray(
        ends - starts, np.searchsorted(text_ids, np.arange(len(texts) + 1))
    )
    kept_bytes = texts.values[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    span_structs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    span_lists = pa.ListArray.from_arrays(
        span_lengths.offsets.astype(np.int32), span_structs
    )
    return (
        span_lists,
        RaggedArray(
            kept_bytes, lengths_to_offsets(texts.lengths - span_lengths.sums())
        ).to_binary(),
    )
