import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plumeline.llm import jaccard_join, queries
from plumeline.llm.arrays import RaggedArray
from plumeline.llm.corpus import read_documents
from plumeline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from plumeline.llm.joins import MAX_BROADCAST_BYTES_KEY
from plumeline.llm.partenum import Signatures
from tests.compare import assert_same_rows
from tests.llm.documents import (
    run_duckdb_sql,
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.rows import configured


def brute_force_jaccard_join(rows, similarity):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - similarity.width + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + similarity.width]) for start in starts}
        )
    labels = list(range(len(rows)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and a
            and b
            and 100 * len(a & b) >= similarity.percent * (len(a) + len(b) - len(a & b))
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            doc_id
            for (doc_id, _), label in zip(rows, labels)
            if label == component and doc_id is not None
        ]
        for component in labels
    ]
    return Counter(
        (doc_id, len(shingles), min(ids, default=None))
        for (doc_id, _), shingles, ids in zip(rows, shingle_sets, member_ids)
    )


def crowded(seed):
    """Generate near-duplicate clusters around the threshold, a chain of revisions, shared boilerplate and tiny texts."""
    rng, texts = random.Random(seed), []

    def apply_random_edits(base, n_edits):
        tokens = list(base)
        for _ in range(n_edits):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
        return tokens

    for size, copies in ((110, 200), (40, 30), (400, 10)):
        base = words(rng, size)
        texts += [
            apply_random_edits(base, rng.randint(0, size // 25 + 1))
            for _ in range(copies)
        ]
    texts += itertools.accumulate([1] * 40, apply_random_edits, initial=words(rng, 90))
    boilerplate = words(rng, 40)
    texts += [boilerplate + words(rng, rng.randint(0, 25)) for _ in range(80)]
    texts += [rng.choices("aAb", k=rng.randint(0, 12)) for _ in range(120)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sets_at_threshold_always_share_a_signature(percent):
    rng, sets = np.random.default_rng(percent), []
    for union_size in [*rng.integers(1, 40, 3000), *rng.integers(40, 900, 300)]:
        elements = rng.integers(1, 2**64, union_size, np.uint64)
        n_different = union_size * (100 - percent) // 100
        n_left_only = rng.integers(n_different + 1)
        sets += [
            np.sort(elements[: union_size - n_different + n_left_only]),
            np.sort(elements[n_left_only:]),
        ]
    keys = Signatures.of(
        RaggedArray.of_bytes(
            pa.array([values.tobytes() for values in sets]), np.uint64
        ),
        percent,
    ).all_keys()
    assert all(
        np.isin(keys[row], keys[row + 1]).any() for row in range(0, len(sets), 2)
    )
    assert np.unique(keys.values, return_counts=True)[1].max() == 2


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80), SimilarityConfig(2, 55)],
    ids=str,
)
def test_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 25)
    monkeypatch.setattr(jaccard_join, "_LINKS_PER_TASK", 150)
    rows = crowded(similarity.percent)
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows), similarity)
    ) == brute_force_jaccard_join(rows, similarity)


def test_components_match_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_duckdb_sql(
        queries.JACCARD_COMPONENTS_SQL, read_documents(spark, sample_dir)
    )
    assert_same_rows(queries.jaccard_components(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    tokens = [f"w{i}" for i in range(12)]
    rows = [
        *make_edge_case_documents(),
        *((200 + size, " ".join(tokens[:size])) for size in (12, 11, 9)),
        (None, "TWO\twords"),
    ]
    docs = documents(spark, rows, ["component_id", "tags", "node"])
    with configured(spark, MAX_BROADCAST_BYTES_KEY, "0"):
        actual = to_multiset(find_near_duplicate_groups(docs, SimilarityConfig(3, 90)))
    assert actual == brute_force_jaccard_join(rows, SimilarityConfig(3, 90))
    assert {(212, 10, 211), (209, 7, 209), (None, 1, 5)} <= set(actual)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(0), 200)
    other = generate_text(random.Random(1), 200)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (9, other),
        (1, None),
        (2, None),
    ]
    deduplicated = to_multiset(
        drop_near_duplicates(documents(spark, rows, ["first", "_note"]))
    )
    assert deduplicated == Counter(
        (*row, "extra", "extra")
        for row in [(3, f"{text} more"), (9, other), (1, None), (2, None)]
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []
