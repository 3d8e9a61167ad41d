"""Track event-time progress on live feeds to determine which seconds are complete.

A *heartbeat* is a row with a timestamp but no reading. It signals that all feeds have reached that time, so progress
advances while they are idle. An *end* row marks the end of input and completes every second, regardless of date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, when

from plumeline.functions.clock import DAY_S
from plumeline.rules import Rules

HEARTBEAT, END = "heartbeat", "end"

_INFINITY_S = 1 << 62
# Spark's watermark starts at 1970 and drops older rows, so the watermark column is shifted 10,000 years ahead.
_WATERMARK_SHIFT_S = 3_652_425 * DAY_S


def create_heartbeats(df: DataFrame, epoch_s: Column) -> DataFrame:
    """Return one heartbeat per input row, or an end-of-input marker where `epoch_s` is null."""
    feed = when(epoch_s.isNull(), END).otherwise(HEARTBEAT)
    return df.select(feed.alias("feed"), timestamp_seconds(epoch_s).alias("event_ts"))


def wall_clock_heartbeats(spark: SparkSession, lag_s: int) -> DataFrame:
    """Stream heartbeats `lag_s` behind the wall clock, so an idle feed delays results by at most that long."""
    ticks = spark.readStream.format("rate").option("numPartitions", 1).load()
    return create_heartbeats(ticks, unix_seconds("timestamp") - lag_s)


def with_heartbeats(df: DataFrame, heartbeats: DataFrame | None) -> DataFrame:
    return (
        df
        if heartbeats is None
        else df.unionByName(heartbeats, allowMissingColumns=True)
    )


def advance(
    progress: dict[str, int], batch_df: DataFrame, time_col: Column | str = "event_ts"
) -> None:
    """Update `progress`, the maximum epoch second per `feed`, in place from a micro-batch."""
    for feed, max_epoch_s in (
        batch_df.groupBy("feed").agg(F.max(unix_seconds(time_col))).collect()
    ):
        if feed == END:
            progress[END] = _INFINITY_S
        elif max_epoch_s is not None:
            progress[feed] = max(max_epoch_s, progress.get(feed, max_epoch_s))


def get_last_complete_second(
    progress: Mapping[str, int], feeds: Sequence[str], rules: Rules
) -> int:
    """Return the last second that the slowest of `feeds` has passed by the allowed lateness (`rules.disorder_s`)."""
    slowest = min(progress.get(feed, -_INFINITY_S) for feed in feeds)
    return (
        max(
            slowest,
            *(progress.get(signal, -_INFINITY_S) for signal in (HEARTBEAT, END)),
        )
        - rules.disorder_s
    )


def with_watermark(
    readings: DataFrame, rules: Rules, heartbeats: DataFrame | None = None
) -> DataFrame:
    """Set the watermark for Spark's stateful operators on `clock`, the shifted end of each row's event second."""
    df = with_heartbeats(readings.withColumn("feed", lit("readings")), heartbeats)
    second_end = when(col("feed") == END, 2 * _WATERMARK_SHIFT_S).otherwise(
        unix_seconds("event_ts") + 1
    )
    shifted_ts = timestamp_seconds(second_end + _WATERMARK_SHIFT_S)
    return df.withColumn("clock", shifted_ts).withWatermark(
        "clock", f"{rules.disorder_s} seconds"
    )
