"""Token counting with vectorized byte-pair encoding (BPE).

The distinct pre-tokens in a batch of texts form one ragged array of symbols. Each step merges the lowest-ranked pair
of every sequence in parallel, until no mergeable pair is left. The remaining symbols are the tokens.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, pre_tokenizers

from plumeline.llm.arrays import RaggedArray, lengths_to_offsets, run_start_mask
from plumeline.llm.corpus import valid_utf8_text
from plumeline.llm.tasks import LARGE_BATCH_BYTES, with_arrow_columns, share
from plumeline.llm.words import WordSpans

_NO_RANK = np.iinfo(np.int32).max
# Latin, Cyrillic and common punctuation: already NFC, with the same case mapping and category in every Unicode version.
_STABLE_WORD_PATTERN = r"^[\x21-\x7e\xa1-\x{24f}\x{400}-\x{482}\x{2010}-\x{2027}]*$"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the number of ids the `tokenizers` library produces for `text` without adding special tokens.

    Rows are counted independently, without truncation or a shuffle. Null or empty text has 0 tokens, and a special
    token that appears literally in the text counts as one token. No other column is read.
    """
    tokenizer = share(docs.sparkSession, WordTokenizer(tokenizer_path))
    return with_arrow_columns(
        docs,
        [valid_utf8_text()],
        lambda texts: [tokenizer.value.count(texts)],
        "n_tokens long",
        LARGE_BATCH_BYTES,
    )


class WordTokenizer:
    """A lowercasing BPE tokenizer with an end-of-word suffix, loaded from a `tokenizers` file.

    Pre-tokens must not contain whitespace.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        vocab = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix")
        normalizer_types = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        if not word_suffix or normalizer_types != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} is not a lower-casing tokenizer with word ends")
        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._normalizer = Tokenizer.from_str(config_json).normalizer
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._pre_token_or_newline = regex.compile(f"{pattern}|\n")
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = "|".join(map(regex.escape, self._specials)) or r"[^\s\S]"

        alphabet = _byte_alphabet()
        self._inner_bytes = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_bytes = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        tokens, word_ids = self._by_word(texts)
        return word_ids.holding(tokens.lengths[word_ids.values]).sums()

    def encode(self, texts: pa.Array) -> RaggedArray:
        tokens, word_ids = self._by_word(texts)
        return tokens.spell(word_ids)

    def _by_word(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the tokens of each distinct word, and each text as indices into those words."""
        distinct_words, word_ids = WordSpans.of(RaggedArray.of_bytes(texts)).distinct()
        pre_tokens, pre_token_ids = self._pre_tokenize(
            distinct_words.cast(pa.large_string())
        )
        tokens = self._merge(self._symbols(pre_tokens))
        return tokens.spell(pre_token_ids), word_ids

    def _pre_tokenize(self, words: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return the distinct pre-tokens, and each word as indices into them."""
        is_stable = pc.and_not(
            *(
                pc.match_substring_regex(words, pattern)
                for pattern in (_STABLE_WORD_PATTERN, self._special)
            )
        )
        pre_tokens = self._pre_token_or_newline.findall(
            _join_as_lines(words.filter(is_stable)).lower()
        )
        for word in words.filter(pc.invert(is_stable)).to_pylist():
            pre_tokens += [*self._pre_tokens_of(word), "\n"]
        pre_token_array = pa.array(pre_tokens, pa.large_string())
        encoded = pre_token_array.dictionary_encode()
        is_word_end = pc.equal(pre_token_array, "\n").to_numpy(zero_copy_only=False)
        pre_token_ids = RaggedArray(
            encoded.indices.to_numpy(), np.append(0, np.flatnonzero(is_word_end) + 1)
        ).where(~is_word_end)
        stable_first_order = np.argsort(
            ~is_stable.to_numpy(zero_copy_only=False), kind="stable"
        )
        return encoded.dictionary, pre_token_ids.take(
            np.argsort(stable_first_order, kind="stable")
        )

    def _pre_tokens_of(self, word: str) -> list[str]:
        """Pre-tokenize an arbitrary word using the `tokenizers` library's own Unicode tables."""
        pre_tokens = []
        for part in regex.split(f"({self._special})", word):
            if part in self._specials:
                pre_tokens.append(part)
            else:
                pre_tokens += [
                    text
                    for text, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return pre_tokens

    def _symbols(self, pre_tokens: pa.Array) -> RaggedArray:
        """Map each byte to a symbol, using the end-of-word variant for the last. A special token is a single symbol."""
        data = RaggedArray.of_bytes(pre_tokens)
        symbols = self._inner_bytes[data.values]
        last_positions = data.offsets[1:] - 1
        symbols[last_positions] = self._last_bytes[data.values[last_positions]]
        keep_mask = np.ones(len(symbols), bool)
        for special_token, token_id in self._specials.items():
            if (index := pre_tokens.index(special_token).as_py()) >= 0:
                keep_mask[data.offsets[index] : last_positions[index]] = False
                symbols[last_positions[index]] = token_id
        return data.holding(symbols).where(keep_mask)

    def _merge(self, sequences: RaggedArray) -> RaggedArray:
        """Apply BPE merges until no mergeable pair is left. Finished sequences are excluded from later steps."""
        symbols = sequences.values.copy()
        lengths = sequences.lengths
        output_mask = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            unfinished = min_ranks != _NO_RANK
            active_mask = np.repeat(unfinished, lengths)
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(active_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[positions[pair_starts]] = self._merged[ranks[pair_starts]]
            output_mask[positions[pair_starts + 1]] = active_mask[pair_starts + 1] = (
                False
            )
            lengths = (lengths - np.diff(np.searchsorted(pair_starts, offsets)))[
                unfinished
            ]
            positions = positions[active_mask]
            ranks = ranks[active_mask]
            merged_indices = np.cumsum(active_mask)[pair_starts] - 1
            changed = np.concatenate((merged_indices - 1, merged_indices))
            ranks[changed] = self._ranks(
                symbols[positions[changed]],
                symbols[positions.take(changed + 1, mode="wrap")],
            )
        return sequences.holding(symbols).where(output_mask)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = pc.index_in(left.astype(np.int64) << 32 | right, value_set=self._pairs)
        return ranks.fill_null(_NO_RANK).to_numpy().copy()


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the leftmost."""
    indices = np.arange(len(pair_starts))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(pair_starts - indices), indices, 0)
    )
    return pair_starts[(indices - run_starts) & 1 == 0]


def _join_as_lines(words: pa.Array) -> str:
    data = RaggedArray.of_bytes(words)
    return np.insert(data.values, data.offsets[1:], ord("\n")).tobytes().decode()


def _byte_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
