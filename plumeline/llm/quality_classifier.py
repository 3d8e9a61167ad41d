"""Quality classifier: random-indexing word vectors, pooled per document and fed to a small neural network.

Every word has a fixed, sparse, random index vector. A word's vector is the sum of the index vectors in its context
windows across the corpus, rotated by relative position (Sahlgren et al., "Permutations as a Means to Encode Order in
Word Space", 2008). This takes one unsupervised pass. Only the network is trained on labels, using a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from plumeline.llm.arrays import RaggedArray
from plumeline.llm.corpus import text_as_string
from plumeline.llm.network import NeuralNetwork
from plumeline.llm.tasks import with_arrow_columns, aggregate_to_array, share
from plumeline.llm.words import (
    WHITESPACE_AND_PUNCTUATION_DELIMITERS,
    WordSpans,
    ngram_starts,
)

_POOLING_BATCH_SIZE = 2048
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Words are hashed into `2 ** row_bits` vectors of dimension `2 ** width_bits`, regardless of vocabulary size."""

    row_bits: int = 15
    width_bits: int = 5

    def rows(self, word_hashes: np.ndarray) -> np.ndarray:
        return (word_hashes >> np.uint64(64 - self.row_bits)).view(np.int64)

    def add_contexts(self, sums: np.ndarray, texts: pa.Array) -> None:
        """Add the index vectors of each word and its two neighbors to its row of `sums`. Each has one +1 and one -1."""
        words = _hash_words(texts)
        row_offsets = self.rows(words.values) << self.width_bits
        hashes = words.values.view(np.int64)
        bigram_starts = ngram_starts(words, 2).values
        contexts = {
            0: (row_offsets, hashes),
            1: (row_offsets[bigram_starts], hashes[bigram_starts + 1]),
        }
        contexts[-1] = (row_offsets[bigram_starts + 1], hashes[bigram_starts])
        dim_mask = (1 << self.width_bits) - 1
        for distance, (offsets, context_hashes) in contexts.items():
            np.add.at(sums.ravel(), offsets + (context_hashes + distance & dim_mask), 1)
            np.add.at(
                sums.ravel(),
                offsets + ((context_hashes >> 16) + distance & dim_mask),
                -1,
            )


@dataclass(frozen=True)
class WordVectors:
    indexing: RandomIndexingConfig
    vectors: np.ndarray

    @property
    def n_features(self) -> int:
        return 2 * self.vectors.shape[1] + 1

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, mean elementwise product of adjacent vectors, and log word count."""
        words = _hash_words(texts)
        dim = self.vectors.shape[1]
        rows = words.holding(self.indexing.rows(words.values))
        sums = np.zeros((len(rows), 2 * dim))
        for text_index in range(len(rows)):
            text_rows = rows[text_index]
            for start in range(0, len(text_rows), _POOLING_BATCH_SIZE):
                batch = self.vectors.take(
                    text_rows[start : start + _POOLING_BATCH_SIZE + 1], axis=0
                )
                sums[text_index, :dim] += np.einsum(
                    "ij->j", batch[:_POOLING_BATCH_SIZE]
                )
                sums[text_index, dim:] += np.einsum("ij,ij->j", batch[:-1], batch[1:])
        return np.column_stack(
            (sums / np.maximum(rows.lengths, 1)[:, None], np.log1p(rows.lengths))
        )


@dataclass(frozen=True)
class QualityModel:
    words: WordVectors
    network: NeuralNetwork


def fit_word_vectors(
    docs: DataFrame, indexing: RandomIndexingConfig = RandomIndexingConfig()
) -> WordVectors:
    """Fit L2-normalized word vectors on the full corpus."""
    shape = (1 << indexing.row_bits, 1 << indexing.width_bits)
    sums = aggregate_to_array(
        docs.select(text_as_string()), indexing.add_contexts, shape, np.int64
    ).astype(np.float32)
    return WordVectors(
        indexing, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    indexing: RandomIndexingConfig = RandomIndexingConfig(),
) -> QualityModel:
    """Fit word vectors on all `docs`, and train the network on `labels` (`doc_id` and a `quality` of 0 or 1).

    At most `max_examples` labelled documents are sampled by id hash. A fifth of them, selected by text hash, is used
    for temperature calibration. Rows with a null id or quality are skipped, and multiple labels for a document are
    averaged. With no labels, every score is 0.5.
    """
    word_vectors = fit_word_vectors(docs, indexing)
    texts_df = docs.select(col("doc_id").cast("long"), text_as_string().alias("text"))
    sampled_labels_df = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg(col("quality").cast("double")).alias("target"))
        .dropna()
        .join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    broadcast_vectors = share(docs.sparkSession, word_vectors)
    features_df = with_arrow_columns(
        texts_df.join(broadcast(sampled_labels_df), "doc_id"),
        ["text"],
        lambda batch: [[row.tobytes() for row in broadcast_vectors.value.pool(batch)]],
        "features binary",
    )
    examples_df = features_df.select(
        xxhash64("text").alias("digest"), "target", "features"
    )
    examples = examples_df.orderBy("digest", "target").limit(max_examples).toArrow()
    features = RaggedArray.of_bytes(
        examples["features"].combine_chunks(), np.float64
    ).values.reshape(-1, word_vectors.n_features)
    calibration_mask = examples["digest"].to_numpy() % _CALIBRATION_FOLDS == 0
    return QualityModel(
        word_vectors,
        NeuralNetwork.fit(features, examples["target"].to_numpy(), calibration_mask),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the full text has quality 1, and `predicted`, which is 1 if `score` >= 0.5.

    Reads only `text` and requires no shuffle. Identical texts get identical scores, and null is scored as empty text.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            broadcast_model.value.network.probabilities(
                broadcast_model.value.words.pool(texts)
            )
        ]

    scored_df = with_arrow_columns(
        docs, [text_as_string()], score_batch, "score double"
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _hash_words(texts: pa.Array) -> RaggedArray:
    return WordSpans.of(
        RaggedArray.of_bytes(texts), WHITESPACE_AND_PUNCTUATION_DELIMITERS
    ).hashes()
