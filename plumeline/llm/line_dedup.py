"""Line-level deduplication: remove blocks of lines shared with an earlier document, using pairwise alignment.

Documents that share a rare line are candidates. Each is paired only with the earliest document containing that line,
so the number of pairs is linear in the number of lines. Each pair is aligned with patience diff, and common blocks are
removed from the later document, even if moved or repeated there. Only line hashes are shuffled, in bounded-size pages.

A frequent line is not evidence of overlap by itself, and the earliest document containing a short line may lack the
surrounding block. A second pass therefore treats both kinds as the starts and ends of passages long enough to be
removed. These passages cover every line of a common block, and each is paired with the earliest document containing
it, so no block is missed.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from plumeline.llm.arrays import (
    RaggedArray,
    hash_spans,
    lengths_to_offsets,
    ragged_ranges,
)
from plumeline.llm.corpus import document_key_columns, text_as_string
from plumeline.llm.joins import join_annotations, salted_join
from plumeline.llm.patience import find_common_blocks
from plumeline.llm.tasks import Columns, with_arrow_columns, map_batches
from plumeline.llm.words import Lines
from plumeline.scratch import Workspace, materialize

_PAGE_SCHEMA = """doc long, digest long, page int, own_from int,
    numbers array<int>, hashes array<long>, sizes array<int>, starting array<long>, ending array<long>"""
_NO_PASSAGE = 0


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for detecting overlap between documents and removing common blocks.

    A line is rare if it occurs at most `rare_count` times in the corpus. A passage is a whole text, or the shortest run
    of lines with at least `passage_bytes` that starts or ends at a given line. A common block is removed if it has at
    least `block_bytes`, or is the whole text of both documents. Increase `passage_bytes` to preserve stock phrases: a
    smaller block is removed only if a rare line or a passage pairs its documents. Long documents are aligned in
    overlapping pages of `page_lines` lines.
    """

    rare_count: int = 100
    passage_bytes: int = 32
    block_bytes: int = 32
    page_lines: int = 512

    @property
    def pairing_bytes(self) -> int:
        """The effective passage size. A passage too small to remove could match a document that lacks the block."""
        return max(self.passage_bytes, self.block_bytes)


def remove_common_blocks(
    docs: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove blocks of `text` that match a document with a lower `doc_id`. The earliest document with a line keeps it.

    Adds `removed_lines` (zero-based line numbers) and `source_ids` (the documents they were aligned with). Lines are
    trimmed before comparison. Blank lines are ignored and kept, as are repeats found only within the same document.
    Null text stays null, and null ids sort last. Rows with the same id are not aligned with each other, and duplicate
    rows all get the same result.
    """
    with Workspace() as workspace:
        keyed = docs.select(*document_key_columns().values(), text_as_string())
        raw_pages = map_batches(
            keyed, partial(_split_into_pages, overlap), _PAGE_SCHEMA
        )
        pages = workspace.store(
            raw_pages.withColumn("page", struct("doc", "digest", "page")).drop(
                "doc", "digest"
            )
        )
        pairs = workspace.store(_find_candidate_pairs(pages, overlap, workspace))
        removals = materialize(_find_duplicate_lines(pairs, pages, overlap))
    annotated, annotation_col = join_annotations(
        docs,
        removals,
        document_key_columns(),
        4 * size("removed_lines") + 8 * size("source_ids"),
    )
    removal = col(annotation_col)
    output_columns = {
        "text": when(removal.isNull(), text_as_string()).otherwise(
            _remove_lines(text_as_string(), removal["removed_lines"])
        ),
        "removed_lines": coalesce(removal["removed_lines"], array()),
        "source_ids": coalesce(removal["source_ids"], array()),
    }
    return annotated.withColumns(output_columns).drop(annotation_col)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at `line_numbers`, which must be in ascending order, from the text.

    Lambdas must not reference the lines array: a downstream filter would inline it and re-split the text for each line.
    """

    def build_keep_flags(line_number: Column, index: Column) -> Column:
        n_kept = line_number - coalesce(get(line_numbers, index - 1) + 1, lit(0))
        return array_append(array_repeat(lit(True), n_kept), False)

    keep_flags = flatten(transform(line_numbers, build_keep_flags))
    lines = zip_with(
        split(text, "\n"),
        keep_flags,
        lambda line, keep: when(keep.isNull() | keep, line),
    )
    return array_join(lines, "\n")


def _split_into_pages(
    overlap: OverlapConfig, docs: pa.Array, digests: pa.Array, texts: pa.Array
) -> Columns:
    """Return each page's lines with margins on both sides, and hashes of the passages its core lines start and end."""
    lines = Lines.of(texts, trimmed=True)
    hashes, sizes = lines.hashes, lines.sizes + 1
    passage_hashes = _passage_hashes(hashes, sizes, overlap.pairing_bytes)

    pages = ragged_ranges(0, -(-hashes.lengths // overlap.page_lines))
    doc_indices = pages.owners()
    margin = overlap.pairing_bytes // 2
    doc_start = hashes.offsets[doc_indices]
    doc_end = hashes.offsets[doc_indices + 1]
    start = doc_start + pages.values * overlap.page_lines
    end = np.minimum(start + overlap.page_lines, doc_end)
    window_start = np.maximum(start - margin, doc_start)
    core = ragged_ranges(start, end - start)
    window = ragged_ranges(
        window_start, np.minimum(end + margin, doc_end) - window_start
    )
    return [
        docs.take(doc_indices),
        digests.take(doc_indices),
        pages.values,
        start - window_start,
        *(
            window.holding(column[window.values]).to_lists()
            for column in (lines.numbers, hashes.values, sizes)
        ),
        *(core.holding(column[core.values]).to_lists() for column in passage_hashes),
    ]


def _passage_hashes(
    hashes: RaggedArray, sizes: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the passages that start and end at each line, omitting ending passages that duplicate a starting one."""
    line_indices = np.arange(len(sizes))
    text_indices = hashes.owners()
    hash_bytes = hashes.values.view(np.uint8)
    text_start = hashes.offsets[text_indices]
    text_end = hashes.offsets[text_indices + 1]
    start, end = _passage_bounds(sizes, min_bytes)
    clipped_start = np.clip(start, text_start, line_indices)
    starting_hashes = hash_spans(
        hash_bytes, 8 * line_indices, 8 * np.minimum(end, text_end)
    )
    ending_hashes = hash_spans(hash_bytes, 8 * clipped_start, 8 * (line_indices + 1))
    starting_hashes[(end > text_end) & (line_indices > text_start)] = _NO_PASSAGE
    ending_hashes[(start < text_start) | (end[clipped_start] == line_indices + 1)] = (
        _NO_PASSAGE
    )
    return starting_hashes, ending_hashes


def _passage_bounds(
    sizes: np.ndarray | list[int], min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of the shortest run of `min_bytes` ending at each line, and the end of the one starting there.

    A bound is out of range if there are too few lines.
    """
    offsets = lengths_to_offsets(sizes)
    return np.searchsorted(
        offsets, offsets[1:] - min_bytes, "right"
    ) - 1, np.searchsorted(offsets, offsets[:-1] + min_bytes)


def _find_candidate_pairs(
    pages: DataFrame, overlap: OverlapConfig, workspace: Workspace
) -> DataFrame:
    """Pair each `page` with every `earlier` page containing the first occurrence of one of its rare lines or passages."""
    slice_core = partial(F.slice, start=col("own_from") + 1, length=size("starting"))
    zipped = arrays_zip(
        slice_core("hashes").alias("line"),
        slice_core("sizes").alias("size"),
        "starting",
        "ending",
    )
    duplicate_lines = workspace.store(
        _duplicates_with_first_page(pages.select("page", inline(zipped)), "line")
    )
    is_rare = col("n") <= overlap.rare_count
    is_short = col("size") < overlap.pairing_bytes
    # Skip long rare lines: each is a passage by itself and is already paired by its line hash.
    passages = duplicate_lines.where(~is_rare | is_short).select(
        "page", explode(array("starting", "ending")).alias("hash")
    )
    duplicate_passages = _duplicates_with_first_page(
        passages.where(col("hash") != _NO_PASSAGE), "hash"
    )
    candidates = duplicate_lines.where(is_rare).unionByName(
        duplicate_passages, allowMissingColumns=True
    )
    return (
        candidates.where(col("earlier.doc") < col("page.doc"))
        .select("page", "earlier")
        .distinct()
    )


def _duplicates_with_first_page(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once, with its count (`n`) and first page (`earlier`)."""
    first_pages = (
        df.groupBy(key)
        .agg(count("*").alias("n"), F.min("page").alias("earlier"))
        .where(col("n") > 1)
    )
    return salted_join(df, first_pages, [key], "page")


def _find_duplicate_lines(
    pairs: DataFrame, pages: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return, per document, the line numbers in its common blocks and the ids of their source documents."""

    def find_lines_to_remove(*columns: pa.Array) -> Columns:
        removed = []
        for earlier, later, sizes, line_numbers in zip(
            *(column.to_pylist() for column in columns)
        ):
            removed.append(
                [
                    line_numbers[i]
                    for i in _find_copied_indices(
                        earlier, later, sizes, overlap.block_bytes
                    )
                ]
            )
        return [removed]

    earlier_pages = pages.select(
        col("page").alias("earlier"), col("hashes").alias("earlier_hashes")
    )
    pairs_with_hashes = salted_join(pairs, earlier_pages, ["earlier"], "page").join(
        pages, "page"
    )
    aligned = with_arrow_columns(
        pairs_with_hashes,
        ["earlier_hashes", "hashes", "sizes", "numbers"],
        find_lines_to_remove,
        "removed array<int>",
    )
    return (
        aligned.select(
            "page.doc",
            "page.digest",
            col("earlier.doc").alias("source"),
            explode("removed"),
        )
        .groupBy("doc", "digest")
        .agg(
            sort_array(collect_set("col")).alias("removed_lines"),
            sort_array(collect_set("source")).alias("source_ids"),
        )
    )


def _find_copied_indices(
    earlier: list[int], later: list[int], sizes: list[int], block_bytes: int
) -> set[int]:
    """Return the indices of `later` in runs of at least `block_bytes` shared with `earlier`, or all for an exact copy."""
    # A line plus a full margin exceeds `block_bytes`, so identical pages below that size must be whole texts.
    if earlier == later:
        return set(range(len(later)))
    blocks = find_common_blocks(earlier, later)
    copied = {
        i
        for block in blocks
        if sum(sizes[block.start : block.stop]) >= block_bytes
        for i in block
    }
    # Alignment matches each line only once, so it can split a run with repeated lines into blocks that are too small.
    if any(
        a.stop == b.start and not {a.start, b.start} <= copied
        for a, b in itertools.pairwise(blocks)
    ):
        size_by_hash = dict(zip(later, sizes))
        earlier_sizes = [
            size_by_hash.get(line_hash, block_bytes) for line_hash in earlier
        ]
        earlier_runs = {
            tuple(earlier[start:end])
            for start, end in _minimal_run_bounds(earlier_sizes, block_bytes)
        }
        for start, end in _minimal_run_bounds(sizes, block_bytes):
            if tuple(later[start:end]) in earlier_runs:
                copied.update(range(start, end))
    return copied


def _minimal_run_bounds(sizes: list[int], min_bytes: int) -> set[tuple[int, int]]:
    """Return the bounds of the shortest runs of at least `min_bytes` that end or start at each line."""
    starts, ends = (bounds.tolist() for bounds in _passage_bounds(sizes, min_bytes))
    ending_runs = {(start, end) for end, start in enumerate(starts, 1) if start >= 0}
    return ending_runs | {
        (start, end) for start, end in enumerate(ends) if end <= len(sizes)
    }
