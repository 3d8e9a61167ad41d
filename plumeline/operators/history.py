"""Prepare the rolling-average history for charts and maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from plumeline.functions.clock import HOUR_S, period_start, to_utc_date
from plumeline.functions.geo import has_valid_position
from plumeline.functions.numbers import is_finite
from plumeline.operators.ordered import with_earlier_sum
from plumeline.schemas import STATION_AVERAGE

SERIES_ORDER = ("update_timestamp", "concentration", "group_id")

# Duplicate rows are numbered in chunks of this size, to keep array sizes bounded.
_MAX_COPIES_PER_ARRAY = 10_000


def to_history_rows(averages: DataFrame) -> DataFrame:
    """Convert rolling averages to the history table schema, using the window end as the timestamp."""
    renamed = averages.withColumnsRenamed(
        {"average": "concentration", "window_end": "update_timestamp"}
    )
    return renamed.select(*STATION_AVERAGE.names)


def station_timeseries(history: DataFrame, station_id: int | None = None) -> DataFrame:
    """Return the history of one or all stations, with each station's points numbered in time order.

    Duplicate rows are collapsed into one row with a count, then expanded with consecutive numbers at the end.
    """
    if station_id is not None:
        history = history.where(col("station_id") == station_id)
    point_counts = history.groupBy("station_id", *SERIES_ORDER).count()
    blocks = [unix_seconds("update_timestamp")]
    last_point_no = col("before") + col("count")
    chunk_starts = sequence(
        col("before") + 1, last_point_no, lit(_MAX_COPIES_PER_ARRAY)
    )
    point_numbers = sequence(
        "start", least(col("start") + (_MAX_COPIES_PER_ARRAY - 1), last_point_no)
    )
    return (
        with_earlier_sum(
            point_counts, "before", col("count"), "station_id", blocks, SERIES_ORDER
        )
        .withColumn("start", explode(chunk_starts))
        .withColumn("point_no", explode(point_numbers))
        .select(
            "station_id", "point_no", "group_id", "concentration", "update_timestamp"
        )
    )


def summarize_daily_history(history: DataFrame) -> DataFrame:
    """Return the total and distinct row counts, mean concentration and time range per station and UTC day."""
    weight = when(is_finite("concentration"), col("count"))
    return (
        history.groupBy(*STATION_AVERAGE.names)
        .count()
        .groupBy("station_id", to_utc_date("update_timestamp").alias("day"))
        .agg(
            F.sum("count").alias("points"),
            count("*").alias("distinct_points"),
            (F.sum(weight * col("concentration")) / F.sum(weight)).alias("mean"),
            F.min("update_timestamp").alias("first_ts"),
            F.max("update_timestamp").alias("last_ts"),
        )
    )


def hourly_rollup(history: DataFrame) -> DataFrame:
    """Aggregate the history per station and UTC hour, deduplicating rows that were loaded more than once."""
    point = struct("update_timestamp", "concentration")
    return (
        history.where(is_finite("concentration"))
        .distinct()
        .groupBy(
            "station_id", period_start("update_timestamp", HOUR_S).alias("hour_start")
        )
        .agg(
            count("*").alias("points"),
            F.min("concentration").alias("low"),
            F.max("concentration").alias("high"),
            avg("concentration").alias("mean"),
            F.min(point)["concentration"].alias("opening"),
            F.max(point)["concentration"].alias("closing"),
        )
    )


def build_heatmap_cells(
    history: DataFrame, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Build a daily heat map at several zoom levels, pre-aggregating per station before exploding by level."""
    station_totals = (
        history.where(is_finite("concentration") & has_valid_position())
        .groupBy(
            to_utc_date("update_timestamp").alias("day"),
            "station_id",
            "latitude",
            "longitude",
        )
        .agg(
            count("*").alias("points"),
            F.sum("concentration").alias("total"),
            F.max("concentration").alias("peak"),
        )
    )
    zoom = col("cells_per_degree")
    return (
        station_totals.withColumn(
            "cells_per_degree", explode(lit(list(cells_per_degree)))
        )
        .groupBy(
            "day",
            zoom,
            floor(col("latitude") * zoom).cast("int").alias("cell_y"),
            floor(col("longitude") * zoom).cast("int").alias("cell_x"),
        )
        .agg(
            F.sum("points").alias("points"),
            count_distinct("station_id").alias("stations"),
            (F.sum("total") / F.sum("points")).alias("mean"),
            F.max("peak").alias("peak"),
        )
    )
