"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate grouped by the join keys, while still allowing skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Without the
    repartition, the join would reuse the aggregate's partitioning and one task would get all rows of a hot key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(aggregate_df.repartition(xxhash64(*join_keys)), join_keys, how)
