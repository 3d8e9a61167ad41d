import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plumeline.llm.arrays import RaggedArray, mix64
from plumeline.llm.fingerprints import (
    ChunkingConfig,
    find_chunk_boundaries,
    with_containment,
    fingerprint,
)
from tests.llm.documents import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

GEAR_TABLE = mix64(np.arange(1, 257)).tolist()


def reference_chunks(text, chunking=ChunkingConfig()):
    data = (text or "").encode()
    chunks = []
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        size = end - start
        bits = chunking.bits + (
            chunking.level if size <= 2**chunking.bits else -chunking.level
        )
        if (
            size >= chunking.least
            and rolling_hash >> 16 - bits == 0
            or size == chunking.most
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def compute_containment(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    fingerprinted = fingerprint(fingerprint(df, "a", "of_a"), "b", "of_b")
    return [
        row.share
        for row in with_containment(fingerprinted, "of_a", "of_b", "share").collect()
    ]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(least=40, bits=7, most=150, level=1)]
)
def test_batch_chunking_matches_bytewise_reference(chunking):
    texts = [text for _, text in make_edge_case_documents()]
    batch = RaggedArray.of_bytes(pa.array(texts))
    actual = [
        chunk.tobytes()
        for chunk in np.split(batch.values, find_chunk_boundaries(batch, chunking))[:-1]
    ]
    assert actual == [
        chunk for text in texts for chunk in reference_chunks(text, chunking)
    ]


def test_normalisation_reduces_chunk_size_variance():
    text = RaggedArray.of_bytes(pa.array([generate_text(random.Random(0), 20_000)]))
    baseline_std, normalised_std = (
        np.diff(find_chunk_boundaries(text, ChunkingConfig(level=level))).std()
        for level in (0, 2)
    )
    assert normalised_std < baseline_std / 2


def test_containment_matches_chunk_overlap_and_is_shift_resistant(spark):
    rng = random.Random(0)
    text = generate_text(rng, 600)
    other = generate_text(rng, 600)
    pairs = [
        (text, f"x{text}"),
        (text, f"{other} {text} {other}"),
        (text, text[: len(text) // 2]),
        (text, other),
    ]
    chunks = set(reference_chunks(text))
    expected = [
        sum(map(len, chunks & set(reference_chunks(target)))) / sum(map(len, chunks))
        for _, target in pairs
    ]
    assert compute_containment(spark, pairs) == pytest.approx(expected)
    assert expected == pytest.approx([1, 1, 0.5, 0], abs=0.06)


def test_empty_text_matches_only_empty_text(spark):
    assert compute_containment(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_fingerprints_are_unique_per_text_and_independent_of_batching(spark):
    rows = make_edge_case_documents()
    actual = to_multiset(
        fingerprint(documents(spark, rows, ["fingerprint"])), "text", "fingerprint"
    )
    assert actual == to_multiset(
        fingerprint(documents(spark, rows[::-1]).repartition(5)), "text", "fingerprint"
    )
    assert len(Counter(digest for _, digest in actual)) == len(
        {text or "" for _, text in rows}
    )
    assert fingerprint(documents(spark, [])).collect() == []
