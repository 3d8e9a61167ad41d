"""Station status operators and the dashboard views derived from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from plumeline.functions.clock import add_seconds
from plumeline.functions.numbers import finite_or_null
from plumeline.operators.faults import FAULT_COLUMNS
from plumeline.operators.history import SERIES_ORDER
from plumeline.operators.joins import join_aggregate
from plumeline.operators.ordered import BY_ARRIVAL, last_rows, aggregate_runs, with_lead
from plumeline.schemas import FLAG_COLUMNS, STATION_STATUS

# Sort key for detection order. When one reading triggers both an alert and a fault, the fault sorts last.
DETECTION_ORDER = ("detected_ts", "detected_seq", "device_status")


def status_events(alerts: DataFrame, faults: DataFrame) -> DataFrame:
    """Union alerts and faults into one event log with status flags. A reading that is both yields two events."""
    alerts = alerts.withColumns(
        {"detected_ts": col("event_ts"), "detected_seq": col("seq")}
    )
    events = alerts.select(*FAULT_COLUMNS, lit(0).alias("device_status")).unionByName(
        faults.select(*FAULT_COLUMNS, lit(1).alias("device_status"))
    )
    return events.select(
        "seq",
        "device_status",
        "station_id",
        "group_id",
        "event_ts",
        col("calibrated").alias("concentration"),
        "latitude",
        "longitude",
        lit(0).alias("warning_status"),
        (1 - col("device_status")).alias("alert_status"),
        "detected_ts",
        "detected_seq",
    )


def event_kind() -> Column:
    """Return a column that labels a status event as `alert` or `fault`."""
    return when(col("device_status") == 1, "fault").otherwise("alert")


def latest_status(events: DataFrame) -> DataFrame:
    """Return each station's last detected event in the status table schema. A status is never reset."""
    latest_events = last_rows(events, "station_id", order=DETECTION_ORDER)
    return latest_events.withColumnRenamed("detected_ts", "update_timestamp").select(
        *STATION_STATUS.names
    )


def upsert_status(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates by station. An update replaces the entire stored row unless the stored row is newer."""
    combined = stored.select(
        *STATION_STATUS.names, lit(False).alias("is_update")
    ).unionByName(updates.select(*STATION_STATUS.names, lit(True).alias("is_update")))
    return last_rows(
        combined, "station_id", order=["update_timestamp", "is_update"]
    ).drop("is_update")


def apply_status_messages(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert each station's message with the highest `seq`, using its arrival time as the update timestamp.

    A row stored before any message was applied takes precedence if it is newer than the message's arrival time.
    Two state columns make the result idempotent and independent of message batching and order:
    `applied_seq` is the highest `seq` seen so far, and `initial` is the row before any message was applied.
    """
    status_struct = struct(*STATION_STATUS.names[1:])
    if "applied_seq" not in stored.columns:
        stored = stored.withColumns(
            {"applied_seq": lit(None).cast("bigint"), "initial": status_struct}
        )
    current_state = stored.select(
        "station_id", status_struct.alias("current"), "applied_seq", "initial"
    )
    latest_messages = (
        last_rows(messages, "station_id", order=BY_ARRIVAL)
        .withColumnRenamed("received_at", "update_timestamp")
        .select("station_id", status_struct.alias("message"), "seq")
    )
    resolved_status = (
        when(col("seq").isNull() | (col("seq") <= col("applied_seq")), col("current"))
        .when(
            col("initial.update_timestamp") > col("message.update_timestamp"),
            col("initial"),
        )
        .otherwise(col("message"))
    )
    return (
        current_state.join(latest_messages, "station_id", "full")
        .withColumn("outcome", resolved_status)
        .select(
            "station_id",
            "outcome.*",
            greatest("seq", "applied_seq").alias("applied_seq"),
            "initial",
        )
    )


def status_periods(messages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history: one row per run of a station's consecutive messages with equal flags."""
    periods = aggregate_runs(
        messages.withColumn("flags", struct(*FLAG_COLUMNS)),
        "station_id",
        "flags",
        order=BY_ARRIVAL,
        measures={"first": (F.min, struct("seq", "received_at"))},
    ).select("station_id", "flags", "first.*", "length")
    return with_lead(periods, ["station_id"], ["received_at"], order=BY_ARRIVAL).select(
        "station_id",
        col("seq").alias("first_seq"),
        "flags.*",
        col("received_at").alias("valid_from"),
        col("following.received_at").alias("valid_to"),
        col("length").alias("messages"),
    )


def dashboard_rows(status: DataFrame) -> DataFrame:
    """Select the dashboard columns. NaN and infinite values become null because JSON cannot represent them."""
    numeric_cols = (
        finite_or_null(col(name)).alias(name)
        for name in ("concentration", "latitude", "longitude")
    )
    return status.select("group_id", *numeric_cols, *FLAG_COLUMNS)


def fresh_status(
    status: DataFrame, as_of: datetime | None = None, max_age_s: int = 10
) -> DataFrame:
    """Return rows updated less than `max_age_s` before `as_of`, which defaults to the table's latest update."""
    reference_ts = (
        status.select(F.max("update_timestamp")).scalar()
        if as_of is None
        else lit(as_of)
    )
    return status.where(col("update_timestamp") > add_seconds(reference_ts, -max_age_s))


def map_markers(status: DataFrame) -> DataFrame:
    """Return one map marker with coordinates per active flag: `leak` for an alert and `faulty` for a fault."""
    kinds = array(
        when(col("alert_status") == 1, "leak"),
        when(col("device_status") == 1, "faulty"),
    )
    kind = explode(array_compact(kinds)).alias("kind")
    return status.select(
        "station_id", kind, "group_id", "latitude", "longitude", "concentration"
    )


def site_status(status: DataFrame) -> DataFrame:
    """Aggregate station status by site. A leak takes precedence over a faulty sensor."""
    is_alerting = col("alert_status") == 1
    alerting_count = count_if(is_alerting)
    faulty_count = count_if(col("device_status") == 1)
    return status.groupBy("group_id").agg(
        count("*").alias("stations"),
        alerting_count.alias("alerting"),
        faulty_count.alias("faulty"),
        when(alerting_count > 0, "leak")
        .when(faulty_count > 0, "faulty")
        .otherwise("clear")
        .alias("state"),
        F.max(when(is_alerting, finite_or_null(col("concentration")))).alias("peak"),
        F.max("update_timestamp").alias("last_update"),
    )


def station_overview(
    status: DataFrame,
    history: DataFrame,
    as_of: datetime | None = None,
    max_age_s: int = 10,
) -> DataFrame:
    """Summarize each station in either table: site state, markers, freshness, point count and latest average."""
    site_states = site_status(status).select(
        "group_id", col("state").alias("site_state")
    )
    marker_kinds = (
        map_markers(status)
        .groupBy("station_id")
        .agg(collect_set("kind").alias("kinds"))
    )
    fresh_stations = fresh_status(status, as_of, max_age_s).select(
        "station_id", lit(True).alias("fresh")
    )
    series_stats = history.groupBy("station_id").agg(
        count("*").alias("points"),
        F.max(struct(*SERIES_ORDER))["concentration"].alias("last_average"),
    )
    markers = [array_contains("kinds", kind).alias(kind) for kind in ("leak", "faulty")]
    return (
        join_aggregate(status, site_states, "group_id")
        .join(marker_kinds, "station_id", "left")
        .join(fresh_stations, "station_id", "left")
        .join(series_stats, "station_id", "full")
        .select(
            "station_id",
            "group_id",
            "update_timestamp",
            "site_state",
            *markers,
            "fresh",
            "points",
            "last_average",
        )
        .fillna({"leak": False, "faulty": False, "fresh": False, "points": 0})
    )
