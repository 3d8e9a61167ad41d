"""Quality filtering with count-based heuristics followed by a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed unigrams and bigrams are estimated: one from trusted documents, one from the whole raw
corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A document's score is the
mean log ratio of its n-grams. Unlike the paper, this module applies a fixed threshold instead of resampling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plumeline.llm.arrays import (
    RaggedArray,
    has_equal_neighbor,
    run_start_mask,
    salt_hashes,
)
from plumeline.llm.corpus import text_as_string
from plumeline.llm.joins import join_annotations
from plumeline.llm.tasks import Columns, with_arrow_columns, aggregate_to_array, share
from plumeline.llm.words import (
    WHITESPACE_AND_PUNCTUATION_DELIMITERS,
    Lines,
    WordSpans,
    build_byte_classes,
    ngram_starts,
    hash_ngrams,
    translate,
)

_SYMBOL_BYTE_CLASSES = build_byte_classes(b"", b"#*$%&|<>")
_REPEAT_NGRAM_SIZE = 3
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, plus the size and smoothing of the n-gram model.

    Text similar to the trusted documents scores 0 or slightly above. The default threshold rejects a text whose
    n-grams are on average more than a quarter rarer in the trusted documents than in the corpus.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    min_log_ratio: float = -0.3
    bucket_bits: int = 17
    pseudo_count: float = 4.0


def evaluate_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for every document and flag those that pass `rules`.

    Documents with a `doc_id` in `trusted_ids` form the target distribution; all documents form the raw corpus. Words
    are separated by ASCII whitespace. These columns are added:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters among `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in a trigram that occurs more than once in the text;
    - `log_ratio`; `base_failed`: too short or too repetitive; `kept`: neither `base_failed` nor below `min_log_ratio`.

    A null text is treated as empty: all its metrics are 0, and it fails as too short. Duplicate rows are each counted
    and get the same result. A null id is never trusted, and with no trusted text every `log_ratio` is 0.
    """
    broadcast_log_ratios = share(
        docs.sparkSession, fit_log_ratios(docs, trusted_ids, rules)
    )

    def compute_metrics(texts: pa.Array) -> Columns:
        unigrams, bigrams = _hash_ngrams_to_buckets(RaggedArray.of_bytes(texts), rules)
        total = sum(
            ngrams.holding(broadcast_log_ratios.value[ngrams.values]).sums(np.float64)
            for ngrams in (unigrams, bigrams)
        )
        return [
            *_compute_text_stats(texts),
            total / np.maximum(unigrams.lengths + bigrams.lengths, 1),
        ]

    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    return (
        with_arrow_columns(docs, [text_as_string()], compute_metrics, _METRICS_SCHEMA)
        .withColumn("base_failed", (n_words < rules.min_words) | too_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= rules.min_log_ratio)
        )
    )


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the trusted documents to that in all documents."""
    trusted_df = trusted_ids.select(
        col("doc_id").cast("long"), lit(True).alias("trusted")
    ).distinct()
    annotated_df, annotation_col = join_annotations(
        docs.select("doc_id", "text"),
        trusted_df,
        {"doc_id": col("doc_id").cast("long")},
        lit(0),
    )

    def accumulate_counts(
        counts: np.ndarray, texts: pa.Array, is_trusted: pa.Array
    ) -> None:
        row_offsets = is_trusted.to_numpy() << rules.bucket_bits
        for ngrams in _hash_ngrams_to_buckets(RaggedArray.of_bytes(texts), rules):
            np.add.at(
                counts.ravel(),
                ngrams.values + np.repeat(row_offsets, ngrams.lengths),
                1,
            )

    labelled_df = annotated_df.select(
        text_as_string(), col(annotation_col).isNotNull().cast("long")
    )
    untrusted_counts, trusted_counts = aggregate_to_array(
        labelled_df, accumulate_counts, (2, 1 << rules.bucket_bits), np.int64
    )
    corpus_counts = untrusted_counts + trusted_counts
    # Scale corpus counts to the trusted total so both are smoothed equally and buckets rare in both stay neutral.
    # Leave out the occurrence being scored; otherwise every novel n-gram would penalize its document.
    expected_counts = np.maximum(corpus_counts - 1, 0) * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return np.log(
        (trusted_counts + rules.pseudo_count) / (expected_counts + rules.pseudo_count)
    )


def _hash_ngrams_to_buckets(
    texts: RaggedArray, rules: QualityRules
) -> list[RaggedArray]:
    """Return the hash buckets of each text's unigrams and bigrams. A run of punctuation is a separate token."""
    tokens = WordSpans.of(texts, WHITESPACE_AND_PUNCTUATION_DELIMITERS).hashes()
    shift = np.uint64(64 - rules.bucket_bits)
    return [
        ngrams.holding((ngrams.values >> shift).view(np.int64))
        for ngrams in (tokens, hash_ngrams(tokens, 2))
    ]


def _compute_text_stats(strings: pa.Array) -> list[np.ndarray]:
    texts = RaggedArray.of_bytes(strings)
    words = WordSpans.of(texts)
    word_hashes = words.hashes()
    line_hashes = Lines.of(strings, trimmed=False).hashes
    continuation_bytes = texts.where(texts.values & 0xC0 == 0x80).lengths
    word_chars = (
        word_hashes.holding(words.ends - words.starts).sums() - continuation_bytes
    )
    n_symbols = texts.where(translate(texts.values, _SYMBOL_BYTE_CLASSES) == 2).lengths

    order, keys = _sort_hashes_by_text(line_hashes)
    n_dup_lines = np.bincount(
        line_hashes.owners()[order[~run_start_mask(keys)]], minlength=len(texts)
    )

    order, keys = _sort_hashes_by_text(hash_ngrams(word_hashes, _REPEAT_NGRAM_SIZE))
    repeat_starts = ngram_starts(word_hashes, _REPEAT_NGRAM_SIZE).values[
        order[has_equal_neighbor(keys)]
    ]
    repeat_mask = np.zeros(len(word_hashes.values), bool)
    repeat_mask[np.add.outer(np.arange(_REPEAT_NGRAM_SIZE), repeat_starts)] = True
    return [
        word_hashes.lengths,
        word_chars,
        n_symbols,
        n_dup_lines,
        word_hashes.where(repeat_mask).lengths,
    ]


def _sort_hashes_by_text(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes of the same text, and sorted keys that identify those groups."""
    keys = salt_hashes(hashes.values, hashes.owners())
    order = np.argsort(keys)
    return order, keys[order]
