"""Leak detection: one station raises a *warning*, and a second at the same site escalates it to an *alert*."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    least,
    lit,
    unix_seconds,
    when,
)

from plumeline.functions.clock import period_of, seconds_between
from plumeline.functions.text import parse_id_list
from plumeline.operators.joins import join_aggregate
from plumeline.operators.ordered import (
    STRETCH,
    in_stretches,
    is_original_row,
    aggregate_runs,
    with_lag,
)
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import READING_COLUMNS


def exceedances(calibrated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the readings strictly above the leak threshold."""
    return calibrated.where(col("calibrated") > rules.leak_threshold)


def with_previous_reading(calibrated: DataFrame, rules: Rules) -> DataFrame:
    """Add the station's previous reading as the `previous` struct required by `is_warning`."""
    return with_lag(
        calibrated,
        ["station_id"],
        ["event_ts", "calibrated"],
        within_s=rules.leak_within_s,
    )


def is_warning(threshold: Column | float, within_s: Column | int) -> Column:
    """Check whether a reading and the previous one both exceed `threshold` and are less than `within_s` apart."""
    return (least("calibrated", "previous.calibrated") > threshold) & _follows_within(
        within_s
    )


def with_previous_warning(
    warnings: DataFrame, rules: Rules, *scenario_keys: str
) -> DataFrame:
    """Add the site's previous warning in the same scenario as the `previous` struct required by `is_alert`."""
    return with_lag(
        warnings,
        [*scenario_keys, "group_id"],
        ["event_ts", "station_id"],
        within_s=rules.leak_within_s,
    )


def is_alert(within_s: Column | int) -> Column:
    """Check whether a warning and the previous one come from different stations less than `within_s` apart."""
    return (col("station_id") != col("previous.station_id")) & _follows_within(within_s)


def _follows_within(within_s: Column | int) -> Column:
    return seconds_between("previous.event_ts", "event_ts") < within_s


def leak_warnings(calibrated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the second of each pair of consecutive exceedances at a station. Pairs may overlap."""
    warning_condition = is_warning(rules.leak_threshold, rules.leak_within_s)
    return (
        with_previous_reading(calibrated, rules)
        .where(warning_condition)
        .drop("previous")
    )


def leak_alerts(warnings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the second of each pair of consecutive warnings from different stations at a site."""
    return (
        with_previous_warning(warnings, rules)
        .where(is_alert(rules.leak_within_s))
        .select(
            *READING_COLUMNS, col("previous.station_id").alias("previous_station_id")
        )
    )


def exceedance_runs(calibrated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each station's runs of consecutive exceedances, with their reading count, peak and mean."""
    value = col("calibrated")
    runs = aggregate_runs(
        calibrated.withColumn("is_high", value > rules.leak_threshold),
        "station_id",
        "is_high",
        within_s=rules.leak_within_s,
        measures={"peak": (F.max, value), "total": (F.sum, value)},
    )
    return runs.where("is_high").select(
        "first_seq",
        "station_id",
        "started_at",
        "ended_at",
        col("length").alias("readings"),
        "peak",
        (col("total") / col("length")).alias("mean"),
    )


def corroborate_warnings(
    warnings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag whether another station at the same site raised a warning shortly before or after each warning.

    The window around a warning always includes its own station, so it includes another exactly when the minimum
    and maximum station ids differ. This needs only one row per site and second and avoids a pairwise self-join.
    Scans `warnings` twice.
    """
    range_s = rules.leak_within_s - 1
    epoch_s = unix_seconds("event_ts")
    site_window = (
        Window.partitionBy("group_id", STRETCH)
        .orderBy(epoch_s)
        .rangeBetween(-range_s, range_s)
    )
    has_multiple_stations = F.min("lowest").over(site_window) != F.max("highest").over(
        site_window
    )
    corroboration_flags = (
        warnings.groupBy("group_id", "event_ts")
        .agg(F.min("station_id").alias("lowest"), F.max("station_id").alias("highest"))
        .transform(in_stretches, epoch_s, range_s, range_s)
        .withColumn("corroborated", has_multiple_stations)
        .where(is_original_row(epoch_s))
    )
    return warnings.join(corroboration_flags, ["group_id", "event_ts"]).select(
        "seq", "station_id", "group_id", "event_ts", "calibrated", "corroborated"
    )


def neighbor_support(warnings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each warning's listed neighbors, and how many of them raised a warning within the time limit.

    Time is bucketed into periods of `rules.leak_within_s`. A neighbor's warning covers all of its own period,
    the start of the next and the end of the previous one. Coverage is aggregated to one row per neighbor and
    period, so each listed id needs a single lookup. Scans `warnings` twice.
    """
    within_s = rules.leak_within_s
    epoch_s = unix_seconds("event_ts")
    period = period_of("event_ts", within_s)
    offset = col("offset")
    coverage = (
        warnings.withColumn("offset", explode(lit([-within_s, 0, within_s])))
        .groupBy(
            col("station_id").alias("neighbor_id"), (period + offset).alias("period")
        )
        .agg(
            F.max(when(offset >= 0, epoch_s + within_s)).alias("covered_before"),
            F.min(when(offset < 0, epoch_s - within_s)).alias("covered_after"),
        )
    )
    neighbor_ids = array_except(parse_id_list("nearest_sensors"), array("station_id"))
    is_supporting = (epoch_s < col("covered_before")) | (epoch_s > col("covered_after"))
    warning_neighbors = warnings.select(
        "*", period.alias("period"), explode_outer(neighbor_ids).alias("neighbor_id")
    )
    return (
        join_aggregate(warning_neighbors, coverage, ["neighbor_id", "period"], "left")
        .groupBy("seq", "station_id", "group_id", "event_ts")
        .agg(
            count("neighbor_id").alias("listed"),
            count_if(is_supporting).alias("supporting"),
        )
    )
