"""Deduplication and silent station detection on the live methane feed, using Spark's built-in stateful operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, session_window, struct

from plumeline.functions.clock import add_seconds
from plumeline.functions.numbers import is_finite
from plumeline.operators.redeliveries import DEDUP_KEYS
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.streaming.event_time import with_watermark


def drop_redeliveries(
    methane: DataFrame,
    rules: Rules = DEFAULT_RULES,
    heartbeats: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate finite readings, emitting the first copy and evicting its state once the watermark passes it.

    Unlike `dropDuplicates`, an aggregation collapses bursts of duplicates before the shuffle, and it picks the
    surviving copy deterministically.
    """
    return (
        with_watermark(methane.where(is_finite("concentration")), rules, heartbeats)
        .groupBy("clock", *DEDUP_KEYS)
        .agg(F.min("seq").alias("seq"), min_by("group_id", "seq").alias("group_id"))
        .where(col("seq").isNotNull())
        .drop("clock")
    )


def detect_silent_stations(
    methane: DataFrame,
    rules: Rules = DEFAULT_RULES,
    heartbeats: DataFrame | None = None,
) -> DataFrame:
    """Emit a row for each station that has sent no finite reading for more than `silence_s`.

    A silence is the end of a session window, so it is emitted when the watermark passes it, whether or not the
    station ever reports again.
    """
    last_seen = col("last.event_ts")
    return (
        with_watermark(methane.where(is_finite("concentration")), rules, heartbeats)
        .groupBy("station_id", session_window("clock", f"{rules.silence_s} seconds"))
        .agg(F.max(struct("event_ts", "seq", "group_id")).alias("last"))
        .where(col("last.seq").isNotNull())
        .select(
            "station_id",
            last_seen.alias("last_seen"),
            "last.group_id",
            add_seconds(last_seen, rules.silence_s).alias("silent_at"),
        )
    )
