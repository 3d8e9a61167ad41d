"""Corpus table readers, document keys and shared column helpers."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, xxhash64

from plumeline.sources.tables import table_path

NULL_ID_SENTINEL = (1 << 63) - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`.

    Processing text costs far more than shuffling it, so input with too few partitions for the cores is repartitioned.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores, "doc_id")
        if 2 * docs.rdd.getNumPartitions() <= num_cores
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, which covers a subset of the documents: `doc_id`, `quality` and `toxic`."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def text_as_string(column: str = "text") -> Column:
    """Cast the text column to string, since an all-null column may have NullType."""
    return col(column).cast("string")


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_as_string())


def document_key_columns() -> dict[str, Column]:
    """Return the columns that identify and order documents: the id (nulls last), then a text hash to break ties."""
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        "digest": xxhash64(text_as_string()),
    }


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo `num_folds`, equals `fold`. A null id is in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def apply_preserving_schema(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or modifies `text`, and return only the original columns of `docs`.

    Columns other than `doc_id` and `text` are temporarily renamed so the transform's output cannot overwrite them.
    """
    temp_names = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
