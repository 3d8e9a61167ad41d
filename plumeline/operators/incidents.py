"""Aggregate overlapping warnings and alerts into leak incidents and daily site reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    lit,
    min_by,
    row_number,
    sequence,
    when,
)

from plumeline.functions.clock import (
    MINUTE_S,
    period_of,
    add_seconds,
    seconds_between,
    to_utc_date,
)
from plumeline.functions.numbers import is_finite
from plumeline.operators.leaks import is_alert, with_previous_warning
from plumeline.operators.ordered import cumulative_window, with_session_bounds
from plumeline.rules import DEFAULT_RULES, Rules


def alerts_to_spans(alerts: DataFrame) -> DataFrame:
    """Convert each alert to a zero-length span, using the input and output schema of `merge_spans`."""
    return alerts.select(
        "group_id",
        col("event_ts").alias("since"),
        col("event_ts").alias("until"),
        "station_id",
        lit(1).cast("bigint").alias("alerts"),
        col("calibrated").alias("peak"),
    )


def merge_spans(spans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge a site's spans into incidents, returning one row per incident and station. Reads `spans` twice.

    The result can be merged again with later spans, which is how a streaming job maintains open incidents.
    """
    spans_by_start = spans.groupBy("group_id", "since").agg(
        F.max("until").alias("until")
    )
    sessions = with_session_bounds(
        spans_by_start, "group_id", rules.incident_gap_s
    ).drop("until")
    return (
        spans.join(sessions, ["group_id", "since"])
        .groupBy("group_id", "started_at", "ended_at", "station_id")
        .agg(F.sum("alerts").alias("alerts"), F.max("peak").alias("peak"))
        .withColumnsRenamed({"started_at": "since", "ended_at": "until"})
    )


def summarize_incidents(merged_spans: DataFrame) -> DataFrame:
    """Aggregate the output of `merge_spans` to one row per incident."""
    return merged_spans.groupBy(
        "group_id", col("since").alias("started_at"), col("until").alias("ended_at")
    ).agg(
        F.sum("alerts").alias("alerts"),
        count("*").alias("stations"),
        F.max("peak").alias("peak"),
    )


def build_leak_incidents(alerts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessionize each site's alerts into incidents, starting a new one after a gap longer than `incident_gap_s`."""
    return summarize_incidents(merge_spans(alerts_to_spans(alerts), rules))


def join_surveys_to_incidents(
    surveys: DataFrame, incidents: DataFrame, margin_s: int = 60
) -> DataFrame:
    """Left join each survey with a valid rate to the incidents at its site within `margin_s` of the observation.

    Incidents, padded by the margin, are exploded into one-minute bins, which turns the range join into an equi-join.
    """
    padded_start = add_seconds("started_at", -margin_s)
    padded_end = add_seconds("ended_at", margin_s)
    minute_bins = sequence(
        period_of(padded_start, MINUTE_S),
        period_of(padded_end, MINUTE_S),
        lit(MINUTE_S),
    )
    binned_incidents = incidents.withColumn(
        "minute", explode(minute_bins)
    ).withColumnRenamed("group_id", "site")
    join_condition = (
        (col("group_id") == col("site"))
        & (period_of("observed_at", MINUTE_S) == col("minute"))
        & col("observed_at").between(padded_start, padded_end)
    )
    valid_surveys = surveys.where(is_finite("rate_kg_h") & (col("rate_kg_h") >= 0))
    return valid_surveys.join(binned_incidents, join_condition, "left").drop(
        "site", "minute"
    )


def compare_alerts_to_surveys(surveys: DataFrame, incidents: DataFrame) -> DataFrame:
    """Summarize each drone survey's incidents and classify it as `detected`, `missed`, `unconfirmed` or `clear`."""
    has_plume = col("rate_kg_h") > 0
    has_incident = col("incidents") > 0
    outcome = (
        when(has_plume & has_incident, "detected")
        .when(has_plume, "missed")
        .when(has_incident, "unconfirmed")
    )
    return (
        join_surveys_to_incidents(surveys, incidents)
        .groupBy("survey_id", "group_id", "observed_at")
        .agg(
            F.max("rate_kg_h").alias("rate_kg_h"),
            count("started_at").alias("incidents"),
            F.min("started_at").alias("first_alert_ts"),
            F.max("peak").alias("peak"),
        )
        .withColumn("outcome", outcome.otherwise("clear"))
    )


def compute_confirmation_delays(
    warnings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the delay until a second station confirms each session of warnings at a site, or null if none does."""
    per_second = warnings.groupBy("group_id", col("event_ts").alias("since")).agg(
        F.max("event_ts").alias("until"),
        count("*").alias("warnings"),
        min_by("station_id", "seq").alias("opener"),
        (F.min("station_id") != F.max("station_id")).alias("has_two_stations"),
    )
    session_keys = ["group_id", "started_at"]
    is_confirmation = col("has_two_stations") | (
        col("opener") != col("first_station_id")
    )
    return (
        with_session_bounds(per_second, "group_id", rules.leak_within_s - 1)
        .withColumn(
            "first_station_id",
            first("opener").over(cumulative_window(session_keys, ["since"])),
        )
        .groupBy(*session_keys)
        .agg(
            F.max("until").alias("ended_at"),
            F.sum("warnings").alias("warnings"),
            F.min("first_station_id").alias("first_station_id"),
            F.min(when(is_confirmation, col("since"))).alias("confirmed_at"),
        )
        .withColumn("delay_s", seconds_between("started_at", "confirmed_at"))
    )


def daily_site_report(
    calibrated: DataFrame, warnings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reading statistics and counts of exceedances, warnings and alerts per site and UTC day."""
    day = to_utc_date("event_ts").alias("day")
    reading_stats = calibrated.groupBy("group_id", day).agg(
        count_distinct("station_id").alias("stations"),
        count("*").alias("readings"),
        avg("calibrated").alias("mean"),
        F.max("calibrated").alias("peak"),
        count_if(col("calibrated") > rules.leak_threshold).alias("exceedances"),
    )
    warning_stats = (
        with_previous_warning(warnings, rules)
        .groupBy("group_id", day)
        .agg(
            count("*").alias("warnings"),
            count_if(is_alert(rules.leak_within_s)).alias("alerts"),
        )
    )
    return reading_stats.join(warning_stats, ["group_id", "day"], "left").fillna(
        0, ["warnings", "alerts"]
    )


def top_leaking_sites(
    alerts: DataFrame, rules: Rules = DEFAULT_RULES, top_n: int = 20
) -> DataFrame:
    """Return each day's `top_n` sites by slots with an alert. Counting slots avoids bias toward high-rate sensors."""
    rank_window = Window.partitionBy("day").orderBy(
        desc("alert_slots"), desc("peak"), "group_id"
    )
    return (
        alerts.groupBy(to_utc_date("event_ts").alias("day"), "group_id")
        .agg(
            count_distinct(period_of("event_ts", rules.slot_s)).alias("alert_slots"),
            F.max("calibrated").alias("peak"),
        )
        .select(
            "day",
            row_number().over(rank_window).alias("place"),
            "group_id",
            "alert_slots",
            "peak",
        )
        .where(col("place") <= top_n)
    )
