"""Turn raw documents into packed training sequences: filter, deduplicate (lines, documents, substrings), and pack.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All stages except the last
preserve the input columns. Run with `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from plumeline.llm.corpus import (
    read_documents,
    resolve_tokenizer_path,
    apply_preserving_schema,
)
from plumeline.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from plumeline.llm.line_dedup import remove_common_blocks
from plumeline.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from plumeline.llm.quality_rules import evaluate_quality
from plumeline.llm.queries import WORD_TOKENIZER_FILE, read_trusted_ids
from plumeline.llm.suffix_dedup import remove_repeated_substrings
from plumeline.scratch import IterationState
from plumeline.session import get_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or dissimilar to the trusted documents."""
    return apply_preserving_schema(
        docs,
        lambda df: evaluate_quality(df, read_trusted_ids(spark, sf_dir)).where("kept"),
    )


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents left blank as a result."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        return remove_common_blocks(df).where(
            _is_unchanged_or_nonblank(size("removed_lines") > 0)
        )

    return _recompute_n_chars(apply_preserving_schema(docs, deduplicate_lines))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% Jaccard similarity on five-word shingles), keeping the lowest id."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 200-byte substring, and drop documents left blank as a result."""

    def deduplicate_substrings(df: DataFrame) -> DataFrame:
        is_modified = size("spans") > 0
        deduplicated_df = remove_repeated_substrings(
            df, length=200, keep_first=True, whole_characters=True
        )
        text = when(is_modified, col("kept").cast("string")).otherwise(col("text"))
        return deduplicated_df.withColumn("text", text).where(
            _is_unchanged_or_nonblank(is_modified)
        )

    return _recompute_n_chars(apply_preserving_schema(docs, deduplicate_substrings))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack chunks of up to 2048 tokens into sequences. Null text is treated as empty."""
    chunks_df = tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    ).withColumn("ids_crc32", crc32("ids"))
    return pack(chunks_df).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_copied_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs


def _is_unchanged_or_nonblank(is_modified: Column) -> Column:
    return ~is_modified | col("text").rlike(r"\S")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(
        run(get_session("corpus-pipeline"), options.data_dir)
    ).write.parquet(options.output_dir)
