"""Skew-resistant joins that keep partitions balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from plumeline.llm.tasks import unique_column_name

MAX_BROADCAST_BYTES_KEY = "spark.plumeline.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64
_SAMPLES_PER_SALT = 32
_MIN_ROWS_PER_SALT = 128


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, salting hot keys with a hash of the `salt_by` column.

    Keys that would fill more than half a partition are detected by sampling, so `df` should be cheap to rescan. The
    sample only affects load balancing, and yields at most about twice as many hot keys as there are shuffle partitions.
    """
    rows_per_salt = max(
        df.count() / (2 * get_shuffle_partitions(df)), _MIN_ROWS_PER_SALT
    )
    salt_col = unique_column_name(df, "_lane")
    num_salts_col = f"{salt_col}s"
    sample = (
        df.select(*keys)
        .sample(_SAMPLES_PER_SALT / rows_per_salt, seed=0)
        .repartition(1)
    )
    salt_counts = sample.groupBy(*keys).agg(
        ceil(count("*") / _SAMPLES_PER_SALT).alias(num_salts_col)
    )
    hot_keys = salt_counts.where(col(num_salts_col) > 1).toArrow()
    if not hot_keys.num_rows:
        return df.join(lookup, list(keys), how)
    hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))
    num_salts = coalesce(num_salts_col, lit(1))
    salted = df.join(hot_keys_df, list(keys), "left").withColumn(
        salt_col, pmod(xxhash64(salt_by), num_salts)
    )
    replicated = lookup.join(hot_keys_df, list(keys), "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop(num_salts_col)
        .join(replicated.drop(num_salts_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    keys: Mapping[str, Column],
    annotation_bytes: Column,
) -> tuple[DataFrame, str]:
    """Left-join materialized `annotations` to `docs` as a nullable struct column. Return the result and column name.

    `keys` derives the join keys of `annotations` from a document, and `annotation_bytes` gives one annotation's size.
    If the total fits within `spark.plumeline.maxBroadcastBytes` (default 32 MB), the annotations are broadcast to
    avoid shuffling the text. Otherwise a salted join is used.
    """
    max_broadcast_bytes = int(
        docs.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    estimated_bytes = (
        annotations.agg(F.sum(annotation_bytes.cast("long") + _ROW_BYTES)).first()[0]
        or 0
    )
    annotation_col = unique_column_name(docs, "_note")
    join_keys = [f"{annotation_col}_{key}" for key in keys]
    keyed = docs.withColumns(dict(zip(join_keys, keys.values())))
    lookup = annotations.select(*keys, struct(*annotations.drop(*keys).columns)).toDF(
        *join_keys, annotation_col
    )
    if estimated_bytes <= max_broadcast_bytes:
        return (
            keyed.join(broadcast(lookup), join_keys, "left").drop(*join_keys),
            annotation_col,
        )
    return (
        salted_join(keyed, lookup, join_keys, "doc_id", "left").drop(*join_keys),
        annotation_col,
    )
