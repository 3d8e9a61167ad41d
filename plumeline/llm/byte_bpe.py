"""Byte-level byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes. Each
prefix of a pre-token therefore has exactly one valid last token: the one that ends there and forms a valid pair with
the last token of the preceding prefix. Last tokens are computed left to right and never revised, so incremental appends
are exact, and the encoding is recovered by backtracking. Running time is linear in the length of the pre-token.
"""

from __future__ import annotations

import base64
import functools
import itertools
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Regex, pre_tokenizers

from plumeline.llm.arrays import RaggedArray, lengths_to_offsets
from plumeline.llm.corpus import text_as_string, valid_utf8_text
from plumeline.llm.tasks import LARGE_BATCH_BYTES, Columns, with_arrow_columns, share
from plumeline.llm.words import WHITESPACE, WordSpans, build_byte_classes, translate

# The pre-tokenization pattern that the public rank files were built with.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRE_TOKEN_REGEX = regex.compile(PRE_TOKEN_PATTERN)
_PRE_TOKENIZER = pre_tokenizers.Split(Regex(PRE_TOKEN_PATTERN), "isolated")
# Lookup table that maps the possible lead bytes of a UTF-8 whitespace character to 0.
_NON_SPACE_LEAD_BYTES = build_byte_classes(WHITESPACE + b"\xc2\xe1\xe2\xe3")
_NO_MERGE_RANK = 1 << 32
_CACHE_SIZE = 400_000


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add an `ids` column with the `tiktoken`-compatible token ids of `text`, packed as little-endian 32-bit integers.

    Each row is encoded independently, with no truncation or shuffle. Null text is treated as empty and produces no
    ids. Special tokens are not supported.
    """
    codec = share(docs.sparkSession, load_codec(ranks_path))
    return with_arrow_columns(
        docs,
        [valid_utf8_text()],
        lambda texts: [codec.value.encode(texts)],
        "ids binary",
        LARGE_BATCH_BYTES,
    )


def decode_ids(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the packed `ids` into a binary `decoded` column. Null is treated as empty; unknown ids raise an error."""
    vocab = share(docs.sparkSession, load_codec(ranks_path).tokens)
    return with_arrow_columns(
        docs,
        [col("ids").cast("binary")],
        lambda ids: [_decode_packed_ids(vocab.value, ids)],
        "decoded binary",
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply the equivalent of `encode_texts` then `decode_ids`, using one Python worker per task instead of two."""
    codec = share(docs.sparkSession, load_codec(ranks_path))

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = codec.value.encode(texts)
        return ids, _decode_packed_ids(codec.value.tokens, ids)

    return with_arrow_columns(
        docs,
        [valid_utf8_text()],
        encode_and_decode,
        "ids binary, decoded binary",
        LARGE_BATCH_BYTES,
    )


def apply_edits(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Incrementally update `ids` for an edit that replaces `edit_length` bytes at offset `edit_start` with `edit_text`.

    The result matches a full encoding of the edited text, but only the words around the edit are re-encoded. A null
    start appends, a null length deletes nothing, and a null text inserts nothing. The range is clamped to the text,
    and any partial UTF-8 character it leaves behind is replaced with U+FFFD.
    """
    codec = share(docs.sparkSession, load_codec(ranks_path))

    def edit_batch(packed_ids: pa.Array, *edit_columns: pa.Array) -> Columns:
        ids = RaggedArray.of_bytes(packed_ids, np.uint32)
        rows = zip(*(column.to_pylist() for column in edit_columns))
        return [
            [
                codec.value.edit(ids[index], *row).tobytes()
                for index, row in enumerate(rows)
            ]
        ]

    input_columns = [
        col("ids").cast("binary"),
        col("edit_start").cast("long"),
        coalesce(col("edit_length").cast("long"), lit(0)),
        coalesce(text_as_string("edit_text"), lit("")).cast("binary"),
    ]
    return with_arrow_columns(docs, input_columns, edit_batch, "ids binary")


@functools.cache
def load_codec(path: str) -> PrefixCodec:
    """Load a codec from a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
    ranked_tokens = sorted(
        (int(rank), token)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    )
    if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    return PrefixCodec([base64.b64decode(token) for _, token in ranked_tokens])


class PrefixCodec:
    """BPE codec for a rank-ordered vocabulary: all single bytes, then tokens that each merge two earlier tokens."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = RaggedArray.of_bytes(pa.array(tokens, pa.binary()))
        self._sizes = [len(token) for token in tokens]
        self._parts: list[tuple[int, int] | None] = []
        self._joined: dict[tuple[int, int], int] = {}
        self._ending_here = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        byte_to_rank = {
            token[0]: rank for rank, token in enumerate(tokens) if len(token) == 1
        }
        for rank, token in enumerate(tokens):
            self._ending_here.add_word(token.decode("latin-1"), rank)
            self._parts.append(
                self._last_merge([byte_to_rank[byte] for byte in token])
                if len(token) > 1
                else None
            )
            if self._parts[rank]:
                self._joined[self._parts[rank]] = rank
        self._ending_here.make_automaton()
        self._valid_pairs: dict[int, bool] = {}
        self._encoded: dict[str, bytes] = {}

    def _last_merge(self, symbols: list[int]) -> tuple[int, int]:
        while len(symbols) > 2:
            rank, index = min(
                (self._joined.get(pair, _NO_MERGE_RANK), index)
                for index, pair in enumerate(itertools.pairwise(symbols))
            )
            if rank == _NO_MERGE_RANK:
                raise ValueError(
                    "the vocabulary has a token that merging its earlier tokens does not give"
                )
            symbols[index : index + 2] = [rank]
        return symbols[0], symbols[1]

    def extend(self, last_tokens: list[int], pre_token: bytes) -> list[int]:
        """Extend `last_tokens` in place with the last token of each prefix of `pre_token` that it does not yet cover."""
        token_lengths = self._sizes
        pair_cache = self._valid_pairs
        num_computed = len(last_tokens)
        for end, token in self._ending_here.iter(pre_token.decode("latin-1")):
            if end < num_computed:
                continue
            prev_end = end - token_lengths[token]
            if prev_end >= 0:
                pair_key = last_tokens[prev_end] << 32 | token
                is_valid_pair = pair_cache.get(pair_key)
                if is_valid_pair is None:
                    is_valid_pair = pair_cache[pair_key] = self._may_follow(
                        last_tokens[prev_end], token
                    )
                if not is_valid_pair:
                    continue
            last_tokens.append(token)
            num_computed += 1
        return last_tokens

    def _may_follow(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order, checking that no merge across their boundary takes priority."""
        rank_limit = _NO_MERGE_RANK
        while self._joined.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            merge_pair = self._parts[max(left, right)]
            if merge_pair is None:
                return True
            if left > right:
                rank_limit, left = left, merge_pair[1]
            else:
                rank_limit, right = right + 1, merge_pair[0]
        return False

    def read_off(self, last_tokens: list[int]) -> bytes:
        """Backtrack through `last_tokens` and return the packed token ids of the longest prefix."""
        ids, end = [], len(last_tokens)
        while end:
            token = last_tokens[end - 1]
            ids.append(token.to_bytes(4, "little"))
            end -= self._sizes[token]
        return b"".join(reversed(ids))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, encoding each distinct word only once."""
        for cache in (self._encoded, self._valid_pairs):
            if len(cache) > _CACHE_SIZE:
                cache.clear()
        data = RaggedArray.of_bytes(texts)
        split_points = _find_safe_split_points(data)
        distinct_words, word_indices = WordSpans(
            data.values,
            split_points[:-1],
            split_points[1:],
            np.searchsorted(split_points, data.offsets),
        ).distinct()
        get_cached = self._encoded.get
        ids = [
            get_cached(word) or self._encode_word(word)
            for word in distinct_words.cast(pa.large_string()).to_numpy(False)
        ]
        return (
            RaggedArray.of_bytes(pa.array(ids, pa.large_binary()))
            .spell(word_indices)
            .to_binary()
        )

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for pre_token in _pre_tokenize(word):
            if pre_token not in self._encoded:
                self._encoded[pre_token] = self.read_off(
                    self.extend([], pre_token.encode())
                )
            ids.append(self._encoded[pre_token])
        return b"".join(ids)

    def edit(
        self, ids: np.ndarray, start: int | None, length: int, replacement: bytes
    ) -> np.ndarray:
        """Return the token ids after an edit, re-encoding only the span between the nearest unaffected split points."""
        token_bytes = self.tokens.take(ids)
        data = token_bytes.values.tobytes()
        size = len(token_bytes.values)
        start = size if start is None else min(max(start, 0), size)
        end = min(start + max(length, 0), size)
        split_points = _find_safe_split_points(
            RaggedArray(token_bytes.values, lengths_to_offsets([size]))
        )
        span_start = split_points[split_points + 2 <= start].max(initial=0)
        span_end = split_points[split_points >= end].min(initial=size)
        edited_span = (
            data[span_start:start] + replacement + data[end:span_end]
        ).decode(errors="replace")
        token_start, token_end = np.searchsorted(
            token_bytes.offsets, (span_start, span_end)
        )
        reencoded_ids = b"".join(
            self.read_off(self.extend([], pre_token.encode()))
            for pre_token in _pre_tokenize(edited_span)
        )
        return np.concatenate(
            (
                ids[:token_start],
                np.frombuffer(reencoded_ids, np.uint32),
                ids[token_end:],
            )
        )


def _decode_packed_ids(vocab: RaggedArray, ids: pa.Array) -> pa.Array:
    return vocab.spell(RaggedArray.of_bytes(ids, np.uint32)).to_binary()


def _pre_tokenize(text: str) -> list[str]:
    """Split text into pre-tokens. `regex` is faster, but from U+0500 up it matches letters that tokenizers do not."""
    if text.isascii() or max(text) < "\u0500":
        return _PRE_TOKEN_REGEX.findall(text)
    return [pre_token for pre_token, _ in _PRE_TOKENIZER.pre_tokenize_str(text)]


def _find_safe_split_points(texts: RaggedArray) -> np.ndarray:
    """Return offsets where the pattern splits in any context: text boundaries, and spaces before non-whitespace."""
    is_split_point = np.zeros(len(texts.values) + 1, bool)
    is_split_point[:-2] = (texts.values[:-1] == ord(" ")) & (
        translate(texts.values[1:], _NON_SPACE_LEAD_BYTES) != 0
    )
    is_split_point[texts.offsets[1:] - 1] = False
    is_split_point[texts.offsets] = True
    return np.flatnonzero(is_split_point)
