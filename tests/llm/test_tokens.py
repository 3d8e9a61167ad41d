"""Tests that both tokenizers produce the same token IDs as their reference libraries, tokenizers and tiktoken."""

import base64
import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from plumeline.llm import queries
from plumeline.llm.byte_bpe import (
    PRE_TOKEN_PATTERN,
    apply_edits,
    decode_ids,
    encode_texts,
    load_codec,
)
from plumeline.llm.corpus import read_documents, resolve_tokenizer_path
from plumeline.llm.token_counts import WordTokenizer, count_tokens
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "a",
    "e",
    "th",
    "A",
    "1",
    "!",
    "é",
    "é",
    "Σ",
    " ",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)
FUZZ_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def word_file():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def word_tokenizers(word_file):
    hf_tokenizer = Tokenizer.from_file(word_file)
    return (
        WordTokenizer(word_file),
        lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module")
def ranks():
    return resolve_tokenizer_path(queries.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def by_tiktoken(ranks):
    lines = map(bytes.split, Path(ranks).read_bytes().splitlines())
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@FUZZ_SETTINGS
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_word_tokenizer_matches_hugging_face(word_tokenizers, texts):
    tokenizer, reference_encode = word_tokenizers
    ids = tokenizer.encode(pa.array(texts))
    assert [ids[row].tolist() for row in range(len(texts))] == [
        reference_encode(text) for text in texts
    ]


def test_counts_tokens_in_edge_case_documents(spark, word_file, word_tokenizers):
    rows = make_edge_case_documents()
    reference_encode = word_tokenizers[1]
    counts_df = count_tokens(documents(spark, rows, ["n_tokens", "_found"]), word_file)
    assert to_multiset(counts_df, "doc_id", "n_tokens", "_found") == Counter(
        (i, len(reference_encode(t)), "extra") for i, t in rows
    )


def test_counts_tokens_in_sample_corpus(spark, small_dir, word_tokenizers):
    texts = dict(read_documents(spark, small_dir).select("doc_id", "text").collect())
    token_counts = {
        doc_id: len(word_tokenizers[1](text)) for doc_id, text in texts.items()
    }
    expected = Counter(
        (i, len(texts[i].encode()), count, count > 2048)
        for i, count in token_counts.items()
    )
    assert to_multiset(queries.token_counts(spark, small_dir)) == expected


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))


@FUZZ_SETTINGS
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_byte_bpe_matches_tiktoken(ranks, by_tiktoken, texts):
    assert load_codec(ranks).encode(pa.array(texts)).to_pylist() == [
        by_tiktoken(text) for text in texts
    ]


def test_prefix_table_is_append_only(ranks, by_tiktoken):
    codec = load_codec(ranks)
    word = "internationalisationaaaaaaaaabababthethe"
    prefix_table = []
    for prefix_length in range(1, len(word) + 1):
        previous_table = list(prefix_table)
        codec.extend(prefix_table, word[:prefix_length].encode())
        assert prefix_table[:-1] == previous_table
        assert codec.read_off(prefix_table) == by_tiktoken(word[:prefix_length])


@FUZZ_SETTINGS
@given(
    before=TEXT_STRATEGY,
    removed=TEXT_STRATEGY,
    inserted=TEXT_STRATEGY,
    after=TEXT_STRATEGY,
)
def test_incremental_edit_matches_full_retokenization(
    ranks, by_tiktoken, before, removed, inserted, after
):
    ids = np.frombuffer(by_tiktoken(before + removed + after), np.uint32)
    edited_ids = load_codec(ranks).edit(
        ids, len(before.encode()), len(removed.encode()), inserted.encode()
    )
    assert edited_ids.tobytes() == by_tiktoken(before + inserted + after)


def test_edits_handle_nulls_and_out_of_bounds_ranges(spark, ranks, by_tiktoken):
    text = generate_text(random.Random(1), 40)
    edits = [
        (text, 30, 7, "new"),
        (text, None, None, "s"),
        (text, 10, 10**6, None),
        (None, -5, 2, "a b"),
    ]
    edits_df = spark.createDataFrame(
        edits, "text string, edit_start long, edit_length long, edit_text string"
    )
    actual = [
        row.ids for row in apply_edits(encode_texts(edits_df, ranks), ranks).collect()
    ]
    assert actual == [
        by_tiktoken(edited)
        for edited in (f"{text[:30]}new{text[37:]}", f"{text}s", text[:10], "a b")
    ]


def test_round_trips_edge_case_documents(spark, ranks, by_tiktoken):
    rows = make_edge_case_documents()
    decoded_df = decode_ids(
        encode_texts(documents(spark, rows, ["ids", "decoded"]), ranks), ranks
    )
    expected = Counter(
        (doc_id, by_tiktoken(text), (text or "").encode()) for doc_id, text in rows
    )
    assert to_multiset(decoded_df, "doc_id", "ids", "decoded") == expected


def test_round_trips_sample_corpus(spark, small_dir, by_tiktoken):
    def compute_count_and_hashes(text):
        ids = by_tiktoken(text)
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = Counter(
        (row.doc_id, *compute_count_and_hashes(row.text))
        for row in read_documents(spark, small_dir).collect()
    )
    assert to_multiset(queries.byte_bpe_round_trip(spark, small_dir)) == expected


@pytest.mark.parametrize("text", EDGE_CASE_TEXTS)
def test_encodes_edge_case_text_in_single_row_batch(
    word_tokenizers, ranks, by_tiktoken, text
):
    batch = pa.array([text], pa.string())
    assert word_tokenizers[0].encode(batch)[0].tolist() == word_tokenizers[1](text)
    assert load_codec(ranks).encode(batch).to_pylist() == [by_tiktoken(text)]


def test_invalid_utf8_is_treated_as_replacement_characters(spark, ranks, word_file):
    # Synthetic input containing an invalid UTF-8 byte.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    row = (
        count_tokens(decode_ids(encode_texts(invalid_df, ranks), ranks), word_file)
        .select("decoded", "n_tokens")
        .first()
    )
    assert tuple(row) == ("a�b".encode(), 3)


def test_empty_input_returns_no_rows(spark, ranks, word_file):
    assert (
        count_tokens(
            decode_ids(encode_texts(documents(spark, []), ranks), ranks), word_file
        ).collect()
        == []
    )
