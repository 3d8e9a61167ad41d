import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from plumeline.llm import queries
from plumeline.llm.arrays import RaggedArray
from plumeline.llm.corpus import read_documents
from plumeline.llm.joins import MAX_BROADCAST_BYTES_KEY
from plumeline.llm.suffix_dedup import remove_repeated_substrings
from plumeline.llm.suffix_sort import to_uint64_digits, multikey_quicksort
from tests.llm.documents import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import configured


def brute_force_suffix_dedup(rows, length, keep_first=False):
    """Yield (doc_id, removed spans, retained bytes) per row by indexing every window. `rows` must be sorted by ID."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_index = defaultdict(list)
    for row, text in enumerate(encoded_texts):
        for start in range(len(text) - length + 1):
            window_index[text[start : start + length]].append((row, start))
    removal_masks = [np.zeros(len(text), bool) for text in encoded_texts]
    for row, start in itertools.chain.from_iterable(
        matches[keep_first:] for matches in window_index.values() if len(matches) > 1
    ):
        removal_masks[row][start : start + length] = True
    for (doc_id, _), text, mask in zip(rows, encoded_texts, removal_masks):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~mask].tobytes()


def make_overlapping_texts(seed):
    """Build texts from a few shared fragments, covering all combinations of window matches before and after an anchor."""
    rng = random.Random(seed)
    fragments = [
        "".join(rng.choices("ab\0é", k=rng.randint(3, 30))) for _ in range(7)
    ] + ["a" * 45, "ab" * 25]
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 9))))
        for doc_id in range(150)
    ]


def test_multikey_quicksort_matches_builtin_sort():
    rng = random.Random(0)
    strings = [
        bytes(rng.choices(b"\x01a\xff", weights=[1, 30, 1], k=rng.randint(0, 40)))
        for _ in range(3000)
    ]
    order = multikey_quicksort(
        to_uint64_digits(RaggedArray.of_bytes(pa.array(strings)), 40)
    )
    assert [strings[row] for row in order] == sorted(strings)


@pytest.mark.parametrize(
    ("length", "keep_first", "bucket_size"),
    [(40, False, 10**6), (40, False, 4), (57, True, 4), (16, True, 40)],
)
def test_matches_brute_force_regardless_of_bucket_boundaries(
    spark, length, keep_first, bucket_size
):
    rows = make_overlapping_texts(length)
    deduped_df = remove_repeated_substrings(
        documents(spark, rows), length, keep_first, bucket_size=bucket_size
    )
    assert to_multiset(deduped_df, "doc_id", "spans", "kept") == Counter(
        brute_force_suffix_dedup(rows, length, keep_first)
    )


def test_repeats_require_min_length_and_do_not_cross_document_boundaries(spark):
    rng = random.Random(1)
    long = generate_text(rng, 60)[:200]
    short = generate_text(rng, 60)[:199]
    split = generate_text(rng, 80)[:300]
    texts = [
        f"1{long}2",
        f"3{long}",
        f"4{short}5",
        f"6{short}7",
        "8" * 99 + split[:150],
        split[150:] + "9" * 99,
        split,
    ]
    with configured(spark, MAX_BROADCAST_BYTES_KEY, "0"):
        actual = to_multiset(
            remove_repeated_substrings(documents(spark, enumerate(texts)).coalesce(1)),
            "doc_id",
            "spans",
        )
    assert set(actual) == {
        (0, ((1, 201),)),
        (1, ((1, 201),)),
        *((doc_id, ()) for doc_id in range(2, 7)),
    }


def test_whole_characters_option_preserves_valid_utf8(spark):
    passage = generate_text(random.Random(2), 50)
    docs = documents(spark, enumerate([f"aé{passage}éb", f"cĩ{passage}èd"]))
    actual = to_multiset(
        remove_repeated_substrings(docs, whole_characters=True), "kept"
    )
    assert set(actual) == {(b"ab",), (b"cd",)}


def test_matches_brute_force_on_sample_corpus(spark, small_dir):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained) in zip(
            rows, brute_force_suffix_dedup(rows, 200)
        )
    )
    assert to_multiset(queries.repeated_substrings(spark, small_dir)) == expected


def test_handles_edge_case_documents_and_long_character_runs(spark):
    rows = [
        *make_edge_case_documents(),
        (200, "z" * 70_000),
        (201, "y" * 200),
        (202, "w" * 201),
    ]
    deduped_df = remove_repeated_substrings(
        documents(spark, rows, ["kept", "spans", "tags", "_spans", "at"])
    )
    assert to_multiset(deduped_df, "doc_id", "spans", "kept") == Counter(
        brute_force_suffix_dedup(rows, 200)
    )
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_keep_first_retains_tied_rows_and_orders_null_ids_last(spark):
    text = generate_text(random.Random(3), 70)
    deduped_df = remove_repeated_substrings(
        documents(spark, [(None, text), (5, text), (5, text), (6, text)]),
        keep_first=True,
    )
    assert to_multiset(deduped_df, "doc_id", "kept") == {
        (5, text.encode()): 2,
        (6, b""): 1,
        (None, b""): 1,
    }
