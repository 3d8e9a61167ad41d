"""Monitor the sensor fleet: positions, site changes, reporting gaps and stuck values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from plumeline.functions.clock import DAY_S, period_of, seconds_between, to_utc_date
from plumeline.functions.geo import distance_m, has_valid_position, position
from plumeline.functions.numbers import is_finite
from plumeline.operators.joins import join_aggregate
from plumeline.operators.ordered import (
    aggregate_runs,
    with_preceding_max,
    with_earlier_sum,
    with_lead,
    with_row_number,
)
from plumeline.operators.peers import with_slot
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize


def build_station_directory(feeds: DataFrame) -> DataFrame:
    """Return each station's latest site, latest valid position, first and last seen times, and row counts.

    `feeds` is the output of `union_feeds`. Within the same second, methane rows sort after temperature rows.
    """
    is_methane = col("feed") == "methane"
    order_by = ["event_ts", is_methane, "seq"]
    latest_position = F.max(
        when(has_valid_position(), struct(*order_by, "latitude", "longitude"))
    )
    return feeds.groupBy("station_id").agg(
        F.max(struct(*order_by, "group_id"))["group_id"].alias("group_id"),
        latest_position["latitude"].alias("latitude"),
        latest_position["longitude"].alias("longitude"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        count_if(is_methane).alias("methane_rows"),
        count_if(~is_methane).alias("temperature_rows"),
    )


def audit_positions(feeds: DataFrame, tolerance_m: float = 1000.0) -> DataFrame:
    """Count each station's rows in the output of `union_feeds` by position quality category.

    A position counts as `swapped` if it is in range, or within `tolerance_m` of the station's most frequent valid
    position, only after swapping its latitude and longitude.
    """
    position_counts = feeds.groupBy("station_id", "latitude", "longitude").count()
    most_frequent = F.max(struct("count", "latitude", "longitude")).alias("usual")
    usual_positions = (
        position_counts.where(has_valid_position())
        .groupBy("station_id")
        .agg(most_frequent)
    )
    latitude = col("latitude")
    longitude = col("longitude")
    swapped = struct(longitude.alias("latitude"), latitude.alias("longitude"))
    looks_swapped = (distance_m(swapped, col("usual")) <= tolerance_m) & (
        distance_m(position(), col("usual")) > tolerance_m
    )
    conditions = {
        "usable": has_valid_position() & ~(looks_swapped & longitude.between(-90, 90)),
        "missing": latitude.isNull() | longitude.isNull(),
        "no_fix": (latitude == 0) & (longitude == 0),
        "swapped": latitude.between(-180, 180) & longitude.between(-90, 90),
        "impossible": lit(True),
    }
    category = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    counts = [
        F.sum(when(col("finding") == name, col("count")).otherwise(0)).alias(name)
        for name in conditions
    ]
    classified = join_aggregate(
        position_counts, usual_positions, "station_id", "left"
    ).withColumn("finding", category)
    return classified.groupBy("station_id").agg(
        F.sum("count").alias("readings"), *counts
    )


def station_moves(methane: DataFrame) -> DataFrame:
    """Return each station's site history as SCD Type 2 rows. `valid_to` is null for the current site."""
    site_runs = aggregate_runs(methane, "station_id", "group_id").select(
        "station_id",
        "group_id",
        "length",
        col("started_at").alias("event_ts"),
        col("first_seq").alias("seq"),
    )
    numbered_runs = with_row_number(materialize(site_runs), "stay_no", "station_id")
    return with_lead(numbered_runs, ["station_id"], ["event_ts"]).select(
        "station_id",
        "stay_no",
        "group_id",
        col("event_ts").alias("valid_from"),
        col("following.event_ts").alias("valid_to"),
        col("length").alias("readings"),
    )


def stuck_sensors(methane: DataFrame, min_seconds: int = 10) -> DataFrame:
    """Return runs of a constant raw value, requiring `min_seconds` distinct seconds to rule out redeliveries."""
    return (
        aggregate_runs(
            methane.where(is_finite("concentration")),
            "station_id",
            "concentration",
            min_times=min_seconds,
        )
        .withColumnRenamed("length", "readings")
        .select(
            "first_seq",
            "station_id",
            "concentration",
            "started_at",
            "ended_at",
            "readings",
            "distinct_times",
        )
    )


def reporting_gaps(methane: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each station's reporting gaps, with the number of seconds in each in which a peer at its site reported.

    A station has no readings during its own gap, so any reading from the site in that interval comes from a peer.
    The number of seconds is the difference between two values of a running count, which avoids a range join. Both
    scans are partitioned by day, with one row per day carried forward to later days.
    """
    readings = methane.where(is_finite("concentration"))
    day_blocks = [period_of("event_ts", DAY_S)]
    station_seconds = readings.groupBy("station_id", "event_ts").agg(
        max_by("group_id", "seq").alias("group_id")
    )
    last_seen = struct(col("event_ts").alias("gap_start"), "group_id")
    gaps = materialize(
        with_preceding_max(
            station_seconds, "last", last_seen, "station_id", day_blocks, ["event_ts"]
        )
        .select("station_id", "last.*", col("event_ts").alias("gap_end"))
        .withColumn("gap_s", seconds_between("gap_start", "gap_end"))
        .where(col("gap_s") > rules.silence_s)
    )
    gap_bounds = gaps.withColumn("event_ts", explode(array("gap_start", "gap_end")))

    join_keys = ["group_id", "event_ts"]
    running_counts = (
        readings.select(*join_keys, lit(True).alias("reported"))
        .unionByName(gap_bounds.select(*join_keys, lit(False).alias("reported")))
        .groupBy(*join_keys)
        .agg(
            bool_or("reported").alias("reported"),
            bool_or(~col("reported")).alias("is_bound"),
        )
        .transform(
            with_earlier_sum,
            "before",
            col("reported").cast("int"),
            "group_id",
            day_blocks,
            ["event_ts"],
        )
        .where("is_bound")
    )
    return (
        gap_bounds.join(running_counts, join_keys)
        .groupBy("station_id", "gap_start", "gap_end", "gap_s", "group_id")
        .agg((F.max("before") - F.min("before") - 1).alias("peer_seconds"))
    )


def compute_site_coverage(
    methane: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count, per site and day, the slots with at least two working stations, the minimum to confirm a leak."""
    working_station_id = when(
        is_finite("concentration") & (col("concentration") >= 0), col("station_id")
    )
    slots = (
        with_slot(methane, rules)
        .groupBy("group_id", to_utc_date("event_ts").alias("day"), "slot")
        .agg(
            (F.min(working_station_id) != F.max(working_station_id)).alias("is_paired")
        )
    )
    is_paired = col("is_paired")
    return slots.groupBy("group_id", "day").agg(
        count("*").alias("slots"),
        count_if(is_paired).alias("paired_slots"),
        count_if(~is_paired).alias("single_slots"),
        count_if(is_paired.isNull()).alias("blind_slots"),
        (count_if(is_paired) / count("*")).alias("paired_share"),
    )
