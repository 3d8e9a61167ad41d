"""Detect faulty sensors that repeatedly report implausible values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from plumeline.functions.clock import MINUTE_S, period_of, seconds_between
from plumeline.operators.averages import (
    compute_station_baselines,
    compute_peer_baselines,
    aggregate_to_panes,
    with_baseline,
)
from plumeline.operators.ordered import with_session_bounds, with_lag
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import READING_COLUMNS

FAULT_COLUMNS = (*READING_COLUMNS, "detected_ts", "detected_seq")


def is_implausible(min_column: str, max_column: str, rules: Rules) -> Column:
    """Return whether `min_column` is negative or `max_column` exceeds `fault_factor` times the row's `baseline`."""
    return (col(min_column) < 0) | (
        col(max_column) > rules.fault_factor * col("baseline")
    )


def suspicious_panes(baselines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter `baselines` to the panes that contain a suspect reading."""
    return baselines.where(
        col("baseline").isNotNull() & is_implausible("low", "high", rules)
    )


def find_suspect_readings(
    calibrated: DataFrame, baselines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return readings that are negative or far above their baseline. Readings without a baseline are never suspect.

    A pane's min and max show whether it contains a suspect reading, so only those few panes are joined back.
    """
    reason = when(col("calibrated") < 0, "negative").otherwise("high")
    return (
        with_baseline(calibrated, suspicious_panes(baselines, rules), rules)
        .where(is_implausible("calibrated", "calibrated", rules))
        .select(*READING_COLUMNS, "baseline", reason.alias("reason"))
    )


def confirm_sensor_faults(
    suspects: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first reading of each sequence of `fault_count` suspects from a station within `fault_within_s`.

    Sequences can overlap, and plausible readings in between do not reset them. `detected_ts` and
    `detected_seq` come from the suspect reading that completed the sequence.
    """
    return (
        with_lag(
            suspects,
            ["station_id"],
            suspects.columns,
            rules.fault_count - 1,
            rules.fault_within_s,
        )
        .where(seconds_between("previous.event_ts", "event_ts") < rules.fault_within_s)
        .select(
            "previous.*",
            col("event_ts").alias("detected_ts"),
            col("seq").alias("detected_seq"),
        )
    )


def detect_faults(calibrated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Detect faults using each station's own rolling average as the baseline."""
    suspects = find_suspect_readings(
        calibrated,
        compute_station_baselines(aggregate_to_panes(calibrated, rules), rules),
        rules,
    )
    return confirm_sensor_faults(suspects.select(*READING_COLUMNS), rules)


def detect_peer_faults(
    calibrated: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect faults using the peer average, so that a persistently high sensor cannot inflate its own baseline."""
    suspects = find_suspect_readings(
        calibrated,
        compute_peer_baselines(aggregate_to_panes(calibrated, rules), rules),
        rules,
    )
    return confirm_sensor_faults(
        suspects.drop("reason").withColumnRenamed("baseline", "peer_baseline"), rules
    )


def merge_fault_episodes(faults: DataFrame) -> DataFrame:
    """Merge a station's faults into episodes where their closed intervals `[event_ts, detected_ts]` overlap."""
    spans = faults.groupBy("station_id", col("event_ts").alias("since")).agg(
        F.min("detected_ts").alias("first_detected_at"),
        F.max("detected_ts").alias("until"),
        count("*").alias("faults"),
    )
    return (
        with_session_bounds(spans, "station_id", max_gap_s=0)
        .groupBy("station_id", "started_at")
        .agg(
            F.min("first_detected_at").alias("first_detected_at"),
            F.max("until").alias("ended_at"),
            F.sum("faults").alias("faults"),
        )
    )


def alerts_during_faults(alerts: DataFrame, episodes: DataFrame) -> DataFrame:
    """Flag whether each of an alert's two stations was in a fault episode at the time of the alert.

    Episodes are exploded into one-minute bins, which turns the range join into an equi-join. A station's
    episodes never overlap, so at most one matches. Reads `episodes` twice.
    """
    minute_bins = sequence(
        period_of("started_at", MINUTE_S),
        period_of("ended_at", MINUTE_S),
        lit(MINUTE_S),
    )
    flagged_alerts = alerts.withColumn("minute", period_of("event_ts", MINUTE_S))
    for station_column, flag_column in (
        ("station_id", "station_faulty"),
        ("previous_station_id", "previous_faulty"),
    ):
        binned_episodes = episodes.select(
            col("station_id").alias("faulty_id"),
            explode(minute_bins).alias("at"),
            "started_at",
            "ended_at",
        )
        join_condition = (
            (col(station_column) == col("faulty_id"))
            & (col("minute") == col("at"))
            & col("event_ts").between(col("started_at"), col("ended_at"))
        )
        is_faulty = col("faulty_id").isNotNull()
        flagged_alerts = flagged_alerts.join(
            binned_episodes, join_condition, "left"
        ).select(*flagged_alerts.columns, is_faulty.alias(flag_column))
    return flagged_alerts.select(
        "seq",
        "station_id",
        "previous_station_id",
        "group_id",
        "event_ts",
        "station_faulty",
        "previous_faulty",
    )
