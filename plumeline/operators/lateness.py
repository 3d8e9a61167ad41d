"""Metrics for out-of-order and late-arriving readings.

A row's *delay* is how far its `event_ts` lags the maximum `event_ts` that arrived before it in the same feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    when,
)

from plumeline.functions.clock import seconds_between
from plumeline.operators.ordered import BY_ARRIVAL, seq_block, with_preceding_max
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import MEASUREMENTS

FEED_COLUMNS = (
    "feed",
    "seq",
    "station_id",
    "group_id",
    "event_ts",
    "latitude",
    "longitude",
    "measurement",
)

# With this many `seq` blocks per section, a 64-bit `seq` yields at most the same number of sections.
_BLOCKS_PER_SECTION = 1 << 20


def to_feed_schema(readings: DataFrame, feed: str) -> DataFrame:
    """Project methane or temperature readings onto the shared schema, adding `feed` and `measurement`."""
    return readings.withColumns(
        {"feed": lit(feed), "measurement": col(MEASUREMENTS[feed])}
    ).select(*FEED_COLUMNS)


def union_feeds(methane: DataFrame, temperature: DataFrame) -> DataFrame:
    """Union both feeds into one batch or streaming DataFrame."""
    return to_feed_schema(methane, "methane").unionByName(
        to_feed_schema(temperature, "temperature")
    )


def max_event_ts_by_block(df: DataFrame) -> DataFrame:
    """Return one row per `feed` and `seq` block, with its maximum `seq` and `event_ts`."""
    max_exprs = [F.max(name).alias(name) for name in ("seq", "event_ts")]
    return df.groupBy("feed", seq_block().alias("block")).agg(*max_exprs).drop("block")


def with_progress(df: DataFrame, block_maxima: DataFrame | None = None) -> DataFrame:
    """Add `progress`: the maximum `event_ts` that arrived earlier in the same `feed`, or null for the first row.

    This running maximum spans a whole feed, so it is computed in three levels to bound the size of every window
    partition. Pass the output of `max_event_ts_by_block` as `block_maxima` to scan `df` only once.
    """
    blocks = [floor(seq_block() / _BLOCKS_PER_SECTION), seq_block()]
    return with_preceding_max(
        df, "progress", col("event_ts"), "feed", blocks, BY_ARRIVAL, block_maxima
    )


def delay_s() -> Column:
    """Return a row's delay in seconds, never negative or null. Requires the `progress` column."""
    return greatest(seconds_between("event_ts", "progress"), lit(0))


def drop_late_rows(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop the rows of a single feed that are delayed by `rules.disorder_s` or more."""
    progress_df = with_progress(readings.withColumn("feed", lit("readings")))
    return progress_df.where(delay_s() < rules.disorder_s).select(*readings.columns)


def lateness_audit(feeds: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report out-of-order and late row counts and the maximum delay per feed and station."""
    return (
        with_progress(feeds)
        .groupBy("feed", "station_id")
        .agg(
            count("*").alias("readings"),
            count_if(delay_s() > 0).alias("out_of_order"),
            count_if(delay_s() >= rules.disorder_s).alias("late"),
            F.max(delay_s()).alias("max_delay_s"),
        )
    )


def sweep_watermark_delays(
    feeds: DataFrame, bounds_s: Sequence[int] = (2, 5, 10, 20, 30, 60, 300)
) -> DataFrame:
    """Count the dropped rows and affected stations for each feed and candidate watermark delay."""
    delay_counts = (
        with_progress(feeds)
        .groupBy("feed", "station_id", delay_s().alias("delay_s"))
        .count()
    )
    is_dropped = col("delay_s") >= col("bound_s")
    total_count = F.sum("count")
    dropped_count = F.sum(when(is_dropped, col("count")).otherwise(0))
    return (
        delay_counts.withColumn("bound_s", explode(lit(list(bounds_s))))
        .groupBy("feed", "bound_s")
        .agg(
            total_count.alias("readings"),
            dropped_count.alias("dropped"),
            (dropped_count / total_count).alias("dropped_share"),
            count_distinct(when(is_dropped, col("station_id"))).alias("stations_hit"),
        )
    )
