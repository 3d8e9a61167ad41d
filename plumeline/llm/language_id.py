"""Language identification with a bit-sliced Bloom filter of byte n-grams.

Each language has a Bloom filter of its common n-grams. The filters share their hash functions and are interleaved,
one bit per language in every slot, so a few reads return all languages that contain an n-gram. The prediction is the
language with the most hits after subtracting its filter's expected false positives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from plumeline.llm.arrays import LOW_BYTE_MASKS, RaggedArray, sliding_uint64_view, mix64
from plumeline.llm.corpus import valid_utf8_text
from plumeline.llm.tasks import (
    LARGE_BATCH_BYTES,
    Columns,
    with_arrow_columns,
    aggregate_to_array,
    map_partitions,
    share,
)
from plumeline.llm.words import WordSpans, build_byte_classes, ngram_starts
from plumeline.scratch import Workspace

UNDETERMINED = "und"

_NGRAM_ORDERS = (3, 5)
_NUM_HASH_FUNCTIONS = 3
_SLOTS_PER_NGRAM = 10
_NON_LETTER_DELIMITERS = build_byte_classes(
    bytes(set(range(128)) - set(string.ascii_letters.encode()))
)


@dataclass(frozen=True)
class LanguageFilter:
    """Bit `l % 8` of `slots[l // 8]` is the filter of `languages[l]`. Languages with more training text come first."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's number of n-gram hits in every language's filter, and its total n-gram count."""
        ngrams_by_order, words = _extract_word_ngrams(texts)
        hits = np.zeros((len(words), len(self.languages)))
        for group, slots in enumerate(self.slots):
            masks = [
                np.bitwise_and.reduce(slots[_bloom_indices(grams.values, len(slots))])
                for grams in ngrams_by_order
            ]
            for lang_index in range(8 * group, min(8 * group + 8, len(self.languages))):
                hits_per_word = sum(
                    grams.holding(mask >> lang_index % 8 & 1).sums()
                    for grams, mask in zip(ngrams_by_order, masks)
                )
                hits[:, lang_index] = words.holding(
                    hits_per_word.take(words.values)
                ).sums()
        return (
            hits,
            words.holding(
                sum(grams.lengths for grams in ngrams_by_order).take(words.values)
            ).sums(),
        )

    def identify(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        hits, ngram_counts = self.hits(texts)
        expected_false_positives = np.outer(ngram_counts, self.false_positive_rates)
        # Round so that floating-point error in the correction cannot break ties between languages matching every n-gram.
        corrected_hits = np.maximum(
            (hits - expected_false_positives) / (1 - self.false_positive_rates), 0
        ).round(6)
        scores = corrected_hits.max(axis=1) / np.maximum(corrected_hits.sum(axis=1), 1)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predicted_indices = np.where(
            has_letter, corrected_hits.argmax(axis=1), len(self.languages)
        )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(predicted_indices),
            scores * has_letter,
        ]


def fit_language_filter(
    examples: DataFrame,
    min_frequency: float = 2e-6,
    min_ratio: float = 0.2,
    max_languages: int = 1024,
) -> LanguageFilter:
    """Count the n-grams in every `text` with a non-null `lang`, and build the Bloom filters.

    A language's filter includes an n-gram if its relative frequency in that language is at least `min_frequency`, and
    at least `min_ratio` times its highest frequency in any language. The first threshold bounds the filter size; the
    second stops quotations and mislabelled texts from adding every n-gram to every language. Raises ValueError if
    there are more than `max_languages` languages.
    """
    labelled = examples.where(col("lang").isNotNull()).select(
        valid_utf8_text(), col("lang").cast("string")
    )
    partial_counts = map_partitions(
        labelled, _count_ngrams, "lang string, gram long, n long", LARGE_BATCH_BYTES
    )
    with Workspace() as workspace:
        counts = workspace.store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        ranked_languages = (
            totals.orderBy(desc("total"), "lang").limit(max_languages + 1).toArrow()
        )
        languages = ranked_languages["lang"].to_pylist()
        if len(languages) > max_languages:
            raise ValueError(f"the examples have more than {max_languages} languages")
        indexed_languages = ranked_languages.append_column(
            "number", pa.array(range(len(languages)), pa.int64())
        )
        selected_ngrams = workspace.store(
            counts.join(
                broadcast(examples.sparkSession.createDataFrame(indexed_languages)),
                "lang",
            )
            .select("number", "gram", (col("n") / col("total")).alias("share"))
            .where(col("share") >= min_frequency)
            .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
            .where(col("share") >= min_ratio * col("highest"))
            .select("number", "gram")
        )
        max_ngram_count = (
            selected_ngrams.groupBy("number").count().agg(F.max("count")).first()[0]
            or 1
        )
        shape = (
            -(-len(languages) // 8),
            1 << (max_ngram_count * _SLOTS_PER_NGRAM).bit_length(),
        )
        slots = aggregate_to_array(
            selected_ngrams, _bloom_insert, shape, np.uint8, np.bitwise_or
        )
    fill_ratios = [
        np.mean(slots[lang_index // 8] >> lang_index % 8 & 1)
        for lang_index in range(len(languages))
    ]
    return LanguageFilter(
        languages, slots, np.array(fill_ratios) ** _NUM_HASH_FUNCTIONS
    )


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add `lang_pred` and `score`, its share of the corrected hits across all languages. Uses only the full `text`.

    A text that is null or has no letters gets `und` and 0, as does every text if the model has no languages. Ties go
    to the language with more training text. Requires no shuffle.
    """
    shared_model = share(docs.sparkSession, model)
    output_schema = "lang_pred string, score double"
    return with_arrow_columns(
        docs,
        [valid_utf8_text()],
        lambda texts: shared_model.value.identify(texts),
        output_schema,
        LARGE_BATCH_BYTES,
    )


def _extract_word_ngrams(texts: pa.Array) -> tuple[list[RaggedArray], RaggedArray]:
    """Return the n-grams of each distinct word (lowercased, space-padded) by order, and each text's word indices."""
    vocabulary, words = WordSpans.of(
        RaggedArray.of_bytes(texts), _NON_LETTER_DELIMITERS
    ).distinct()
    lowercased = RaggedArray.of_bytes(pc.utf8_lower(vocabulary.cast(pa.large_string())))
    padded = RaggedArray(
        np.insert(lowercased.values, np.repeat(lowercased.offsets, 2)[1:-1], ord(" ")),
        lowercased.offsets + 2 * np.arange(len(lowercased) + 1),
    )
    packed = sliding_uint64_view(padded.values)
    ngrams_by_order = []
    for order in _NGRAM_ORDERS:
        starts = ngram_starts(padded, order)
        ngrams_by_order.append(
            starts.holding(packed[starts.values] & LOW_BYTE_MASKS[order])
        )
    return ngrams_by_order, words.holding(words.values.astype(np.intp))


def _count_ngrams(task: Iterator[list[pa.Array]]) -> Iterator[Columns]:
    for texts, languages in task:
        for language in languages.unique():
            ngrams_by_order, words = _extract_word_ngrams(
                texts.filter(pc.equal(languages, language))
            )
            word_counts = np.bincount(words.values)
            for grams in ngrams_by_order:
                encoded = pa.array(grams.values.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), np.repeat(word_counts, grams.lengths)
                )
                yield pa.repeat(
                    language, len(counts)
                ), encoded.dictionary, counts.astype(np.int64)


def _bloom_indices(grams: np.ndarray, n_slots: int) -> np.ndarray:
    """Compute each n-gram's slot indices by double hashing, with one row per hash function."""
    base_hashes = mix64(grams).view(np.int64)
    return (
        base_hashes + np.arange(_NUM_HASH_FUNCTIONS)[:, None] * (base_hashes >> 32 | 1)
        & n_slots - 1
    )


def _bloom_insert(slots: np.ndarray, numbers: pa.Array, grams: pa.Array) -> None:
    group, bit = np.divmod(numbers.to_numpy(), 8)
    np.bitwise_or.at(
        slots,
        (group, _bloom_indices(grams.to_numpy(), slots.shape[1])),
        (1 << bit).astype(np.uint8),
    )
