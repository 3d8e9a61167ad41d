"""Predefined jobs over a directory containing `documents` and `labels`. Each takes a SparkSession and that directory.

Jobs with large outputs return digests instead, so results can be compared across runs or engines. Where a result can
be expressed in SQL, a constant next to the query holds the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from plumeline.llm.byte_bpe import round_trip
from plumeline.llm.corpus import (
    in_fold,
    read_documents,
    read_labels,
    text_as_string,
    resolve_tokenizer_path,
)
from plumeline.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from plumeline.llm.language_id import fit_language_filter, identify_languages
from plumeline.llm.line_dedup import remove_common_blocks
from plumeline.llm.packing import SEQUENCE_LENGTH, tokenize_and_chunk, pack
from plumeline.llm.quality_classifier import fit_quality_model, score_quality
from plumeline.llm.quality_rules import evaluate_quality
from plumeline.llm.suffix_dedup import remove_repeated_substrings
from plumeline.llm.token_counts import count_tokens

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return read_labels(spark, data_dir).where(col("quality") == 1).select("doc_id")


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines duplicated from earlier documents, and report their source document ids."""
    deduplicated_df = remove_common_blocks(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
        "source_ids",
    )


def sum_of_squares_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences, returning each chunk's position and token id checksum."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row, place, word, lead(word) OVER w AS middle, lead(word, 2) OVER w AS final
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW w AS (PARTITION BY row ORDER BY place)
), repeated AS (
    SELECT row, place FROM windows WHERE final IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row, word, middle, final) > 1
), covered AS (
    SELECT row, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY row
), measured AS (
    SELECT doc_id, text, words, coalesce(n, 0) AS n_repeat_words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts LEFT JOIN covered USING (row)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed
FROM measured
"""


def likelihood_ratio_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using high-quality documents as the target."""
    evaluated_df = evaluate_quality(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    return round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_RANKS_FILE)
    ).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document. A third of the labels are held out for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_quality_model(docs, read_labels(spark, data_dir).where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter of the documents are held out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = fit_language_filter(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )
    return counts_df.select(
        "doc_id",
        _text_byte_length(),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row, concat_ws(' ', words[place], words[place + 1], words[place + 2]) AS shingle
    FROM (SELECT row, words, unnest(range(1, greatest(len(words) - 1, 2))) AS place FROM texts WHERE len(words) > 0)
), sizes AS (
    SELECT row, doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (row) GROUP BY ALL
), common AS (
    SELECT a.row AS a, b.row AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.row = a JOIN sizes y ON y.row = b
    WHERE 100 * common.n >= 90 * (x.n + y.n - common.n)
), reached AS (
    SELECT row, doc_id AS id FROM sizes
    UNION
    SELECT b, id FROM reached JOIN links ON a = row
)
SELECT doc_id, n AS n_shingles, min(id) AS component_id FROM sizes JOIN reached USING (row) GROUP BY row, doc_id, n
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 90% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(width=3, percent=90)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and return a digest of the remainder."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir), length=200
    ).select(
        "doc_id",
        _text_byte_length(),
        (_text_byte_length() - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _text_byte_length() -> Column:
    return (
        coalesce(octet_length(text_as_string()), lit(0)).cast("long").alias("n_bytes")
    )
