"""Near-duplicate grouping with an exact Jaccard similarity join on PartEnum signatures of word shingle sets.

1. Prefilter documents by signature. A set with too many signatures that no other set shares cannot have a match.
2. Deduplicate the remaining sets into graph nodes. Each node prunes its most frequent signatures, as long as enough
   remain to find all of its matches, so that boilerplate does not create buckets.
3. In each bucket, compare one pivot with the other nodes. This connects a group of near duplicates in linear time.
4. Resolve buckets whose non-pivot nodes still span several components exactly, in tiles of bounded size. Nodes in
   the largest component are not compared with each other, and only edges that merge two components are emitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from plumeline.llm.arrays import RaggedArray, has_equal_neighbor, mix64, run_start_mask
from plumeline.llm.corpus import NULL_ID_SENTINEL, document_key_columns, text_as_string
from plumeline.llm.joins import join_annotations, salted_join
from plumeline.llm.partenum import (
    CELLS_PER_PART,
    Signatures,
    build_shingle_sets,
    signatures_per_element,
)
from plumeline.llm.sieve import has_tag, with_duplicate_key_tags
from plumeline.llm.tasks import (
    LARGE_BATCH_BYTES,
    Columns,
    map_groups,
    map_batches,
    map_partitions,
)
from plumeline.operators.graph import with_connected_component
from plumeline.scratch import Workspace, materialize

_PROFILES = "doc long, digest long, n_shingles long, set_digest binary, shingles binary"
_SIGNATURES = "node long, key long, band int, part int, in_part int, surplus int"
_TILE_SETS = 1024
_TILE_SHINGLES = 1 << 19
_COLUMNS_AT_ONCE = 2048
_LINKS_PER_TASK = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent` %."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be between 1 and 100 %"
            )

    def holds(
        self, intersection_size: np.ndarray, sum_of_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * (
            sum_of_sizes - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the lowest id in the row's connected component) for each row.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width forms a single
    shingle. A text that is null or has no words matches nothing. Rows are matched on text only, so ids may be
    duplicated or null; `component_id` is null only if every id in the component is. Other columns are ignored.
    """
    doc_sizes, groups = _compute_sizes_and_groups(docs, similarity)
    grouped = doc_sizes.join(groups, ["doc", "digest"], "left")
    component_id = coalesce("first.doc", "doc")
    return grouped.select(
        _sentinel_to_null(col("doc")).alias("doc_id"),
        "n_shingles",
        _sentinel_to_null(component_id).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all its columns, choosing the lowest id (nulls last)."""
    _, groups = _compute_sizes_and_groups(docs, similarity)
    keep_flags = groups.select(
        "doc",
        "digest",
        "n_rows",
        (struct("doc", "digest") == col("first")).alias("stays"),
    )
    annotated, annotation_col = join_annotations(
        docs,
        keep_flags.where(~col("stays") | (col("n_rows") > 1)),
        document_key_columns(),
        lit(0),
    )
    unique_docs = annotated.where(col(annotation_col).isNull()).drop(annotation_col)
    if keep_flags.where(col("stays") & (col("n_rows") > 1)).isEmpty():
        return unique_docs
    return unique_docs.union(
        annotated.where(col(annotation_col)["stays"])
        .drop(annotation_col)
        .dropDuplicates(["doc_id", "text"])
    )


def _sentinel_to_null(doc: Column) -> Column:
    return nullif(doc, lit(NULL_ID_SENTINEL))


def _compute_sizes_and_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle count, and each candidate document's row count and group representative (`first`)."""

    def compute_signature_keys(texts: RaggedArray) -> RaggedArray:
        return Signatures.of(
            build_shingle_sets(texts, similarity.width), similarity.percent
        ).all_keys()

    with Workspace() as workspace:
        texts = docs.select("doc_id", text_as_string().alias("text"))
        tagged = with_duplicate_key_tags(
            texts,
            compute_signature_keys,
            signatures_per_element(similarity.percent) / 6,
            workspace,
        )
        keyed = tagged.select(*document_key_columns().values(), "text", "tags")
        profiles = workspace.store(
            map_batches(
                keyed, partial(_compute_shingle_profiles, similarity), _PROFILES
            )
        )
        candidates = profiles.where(col("set_digest").isNotNull())
        nodes = workspace.store(
            candidates.groupBy("set_digest", col("n_shingles").alias("size"))
            .agg(
                F.min(struct("doc", "digest")).alias("first"),
                any_value("shingles").alias("shingles"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        components = _find_components(nodes, similarity, workspace)
        representatives = components.groupBy("component").agg(
            F.min("first").alias("first")
        )
        representative_by_set = salted_join(
            components.drop("first"), representatives, ["component"], "node"
        ).select("set_digest", "first")
        members = candidates.select("set_digest", "doc", "digest")
        grouped = salted_join(members, representative_by_set, ["set_digest"], "doc")
        groups = materialize(
            grouped.groupBy("doc", "digest", "first").agg(count("*").alias("n_rows"))
        )
        return materialize(profiles.select("doc", "digest", "n_shingles")), groups


def _compute_shingle_profiles(
    similarity: SimilarityConfig,
    docs: pa.Array,
    digests: pa.Array,
    texts: pa.Array,
    tags: pa.Array,
) -> Columns:
    """Return the size of each shingle set, plus the set and its 128-bit digest if it may have a match."""
    shingle_sets = build_shingle_sets(RaggedArray.of_bytes(texts), similarity.width)
    tagged_indices = np.flatnonzero(tags.is_valid().to_numpy(zero_copy_only=False))
    signatures = Signatures.of(shingle_sets.take(tagged_indices), similarity.percent)
    candidate_indices = tagged_indices[
        signatures.may_have_partner(
            has_tag(signatures.enumerated(), tags.take(tagged_indices))
        )
    ]
    candidate_sets = shingle_sets.take(candidate_indices)
    digest_halves = [
        candidate_sets.holding(values).sums(np.uint64)
        for values in (candidate_sets.values, mix64(candidate_sets.values))
    ]
    set_digests = RaggedArray(
        np.column_stack(digest_halves).ravel(), 2 * np.arange(len(candidate_sets) + 1)
    )
    is_candidate = np.bincount(candidate_indices, minlength=len(shingle_sets)) > 0
    take_indices = pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate)
    return (
        docs,
        digests,
        shingle_sets.lengths,
        set_digests.to_binary().take(take_indices),
        candidate_sets.to_binary().take(take_indices),
    )


def _find_components(
    nodes: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Label each node with its connected `component`, dropping the shingle sets."""
    shingle_sets = nodes.select("node", "shingles")
    node_metadata = nodes.drop("shingles")
    buckets = _build_signature_buckets(shingle_sets, similarity, workspace)
    pairs = workspace.store(buckets.select("pivot", "node").distinct())
    pairs_with_shingles = salted_join(
        pairs, shingle_sets.toDF("pivot", "pivot_shingles"), ["pivot"], "node"
    ).join(shingle_sets, "node")
    comparisons = pairs_with_shingles.select(
        "pivot", "node", "pivot_shingles", "shingles"
    )
    pivot_edges = workspace.store(
        map_batches(
            comparisons,
            partial(_find_pivot_edges, similarity),
            "a long, b long",
            LARGE_BATCH_BYTES,
        )
    )
    components = workspace.store(
        with_connected_component(
            node_metadata, "node", _contract_edges(pivot_edges), "component"
        )
    )

    labelled_buckets = buckets.join(
        components.select("node", "component", "size"), "node"
    )
    mixed_buckets = (
        labelled_buckets.groupBy("key")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    unresolved = (
        salted_join(buckets, mixed_buckets, ["key"], "node")
        .select("pivot", "node")
        .distinct()
    )
    unresolved = workspace.store(
        unresolved.join(components.select("node", "component", "size"), "node")
    )
    if unresolved.isEmpty():
        return components
    tiles = (
        _assign_tiles(unresolved)
        .join(shingle_sets, "node")
        .select("pivot", "tile", "block", "component", "shingles")
    )
    tile_edges = workspace.store(
        map_groups(
            tiles,
            ["pivot", "tile"],
            partial(_find_tile_edges, similarity),
            "a long, b long",
        )
    )
    component_edges = components.select(
        col("node").alias("a"), col("component").alias("b")
    )
    return workspace.store(
        with_connected_component(
            node_metadata,
            "node",
            _contract_edges(component_edges.union(tile_edges)),
            "component",
        )
    )


def _build_signature_buckets(
    shingle_sets: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return rows of signature `key`, `node` and the bucket's `pivot`, excluding the pivot's own row.

    The pivot is the node with the highest total frequency of shared signatures. All nodes rank signatures in the same
    order, so the rarest signature shared by two similar sets is pruned by neither.
    """
    signatures = workspace.store(
        map_batches(
            shingle_sets, partial(_build_signature_rows, similarity), _SIGNATURES
        )
    )
    key_counts = signatures.groupBy("key").count().where(col("count") > 1)
    frequency_window = Window.orderBy(desc("count"), "key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_in_part = col("in_part") - row_number().over(
        frequency_window.partitionBy("node", "band", "part")
    )
    members = workspace.store(
        salted_join(signatures, key_counts, ["key"], "node")
        .repartition("node")
        .withColumn("loss", remaining_in_part.isin(0, CELLS_PER_PART - 1).cast("int"))
        .withColumn(
            "lost", F.sum("loss").over(frequency_window.partitionBy("node", "band"))
        )
        .withColumn("typical", F.sum("count").over(Window.partitionBy("node")))
        .where(col("lost") > col("surplus"))
        .select("key", "node", "typical")
    )
    pivots = members.groupBy("key").agg(
        F.max(struct("typical", "node"))["node"].alias("pivot")
    )
    buckets = salted_join(members.drop("typical"), pivots, ["key"], "node")
    return workspace.store(buckets.where(col("node") != col("pivot")))


def _build_signature_rows(
    similarity: SimilarityConfig, nodes: pa.Array, shingles: pa.Array
) -> Columns:
    """Emit one row per signature. Singletons get -1 in inapplicable fields; a surplus of -1 prevents their pruning."""
    signatures = Signatures.of(
        RaggedArray.of_bytes(shingles, np.uint64), similarity.percent
    )
    enumerated = signatures.enumerated()
    singletons = signatures.singles()
    counts_per_part = signatures.exists.sum(axis=0)
    part_indices = np.repeat(np.arange(len(counts_per_part)), counts_per_part)
    entry_indices = signatures.parts.owners()[part_indices]
    fields = (
        signatures.entries.values[entry_indices],
        signatures.parts.values[part_indices],
        counts_per_part[part_indices],
        signatures.surplus[entry_indices],
    )
    return [
        nodes.take(np.concatenate((enumerated.owners(), singletons.owners()))),
        np.concatenate((enumerated.values, singletons.values)).view(np.int64),
        *(np.append(field, np.full(len(singletons.values), -1)) for field in fields),
    ]


def _find_pivot_edges(
    similarity: SimilarityConfig, pivots: pa.Array, nodes: pa.Array, *shingles: pa.Array
) -> Columns:
    left, right = (RaggedArray.of_bytes(column, np.uint64) for column in shingles)
    intersection_sizes = np.array(
        [
            len(np.intersect1d(left[row], right[row], assume_unique=True))
            for row in range(len(left))
        ]
    )
    is_match = similarity.holds(intersection_sizes, left.lengths + right.lengths)
    return pivots.filter(is_match), nodes.filter(is_match)


def _assign_tiles(unresolved: DataFrame) -> DataFrame:
    """Hash-partition each pivot's nodes into blocks, and replicate each block to one tile per block it is paired with.

    Blocks of the largest component (inner) are numbered last and paired only with the remaining (outer) blocks. Outer
    blocks are also paired with each other and with themselves.
    """
    load = greatest(lit(1 / _TILE_SETS), col("size") / _TILE_SHINGLES)
    block_counts = (
        unresolved.groupBy("pivot", "component")
        .agg(F.sum(load).alias("load"))
        .groupBy("pivot")
        .agg(
            F.max(struct("load", "component")).alias("largest"),
            F.sum("load").alias("total"),
        )
        .select(
            "pivot",
            col("largest.component").alias("largest"),
            ceil("largest.load").alias("n_inner"),
            ceil(col("total") - col("largest.load")).alias("n_outer"),
        )
    )
    is_inner = col("component") == col("largest")
    block = col("block")
    n_outer = col("n_outer")
    inner_block = n_outer + pmod(xxhash64("node"), "n_inner")
    outer_block = pmod(xxhash64("node"), n_outer)
    return (
        salted_join(unresolved, block_counts, ["pivot"], "node")
        .withColumn("block", when(is_inner, inner_block).otherwise(outer_block))
        .withColumn(
            "met",
            explode(
                sequence(
                    lit(0), n_outer + when(is_inner, 0).otherwise(col("n_inner")) - 1
                )
            ),
        )
        .withColumn("tile", shiftleft(least(block, "met"), 32) + greatest(block, "met"))
    )


def _find_tile_edges(
    similarity: SimilarityConfig,
    blocks: pa.Array,
    components: pa.Array,
    shingles: pa.Array,
) -> Columns:
    """Return edges that merge the components of similar sets, across a tile's two blocks or within its only block."""
    shingle_sets = RaggedArray.of_bytes(shingles, np.uint64)
    block_ids = blocks.to_numpy()
    component_ids = components.to_numpy()
    left = np.flatnonzero(block_ids == block_ids.min())
    right = np.flatnonzero(block_ids == block_ids.max())
    is_match = similarity.holds(
        _intersection_sizes(shingle_sets, left, right),
        np.add.outer(shingle_sets.lengths[left], shingle_sets.lengths[right]),
    )
    labels = component_ids.copy()
    while True:
        previous_labels = labels.copy()
        labels[left] = np.minimum(
            labels[left],
            np.where(is_match, labels[right], NULL_ID_SENTINEL).min(axis=1),
        )
        labels[right] = np.minimum(
            labels[right],
            np.where(is_match, labels[left, None], NULL_ID_SENTINEL).min(axis=0),
        )
        if (labels == previous_labels).all():
            return np.unique(
                np.stack((component_ids, labels))[:, component_ids != labels], axis=1
            )


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left and right set pair by multiplying incidence matrices."""
    order = np.argsort(sets.values)
    order = order[has_equal_neighbor(sets.values[order])]
    rows = sets.owners()[order]
    columns = np.cumsum(run_start_mask(sets.values[order])) - 1
    sizes = np.zeros((len(left), len(right)), np.int64)
    for batch in np.split(
        np.arange(len(rows)),
        np.flatnonzero(run_start_mask(columns // _COLUMNS_AT_ONCE)),
    )[1:]:
        incidence = np.zeros(
            (len(sets), columns[batch[-1]] % _COLUMNS_AT_ONCE + 1), np.float32
        )
        incidence[rows[batch], columns[batch] % _COLUMNS_AT_ONCE] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each bounded-size partition of edges into star graphs, preserving the connected components."""

    def contract_partition(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        roots = _find_component_roots(
            edge
            for batch in batches
            for edge in zip(*(column.to_pylist() for column in batch))
        )
        yield list(roots), list(roots.values())

    return map_partitions(
        edges.repartition(edges.count() // _LINKS_PER_TASK + 1),
        contract_partition,
        "a long, b long",
    )


def _find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
