"""Export jobs that compute a single result and write it to a table or publish it to a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from plumeline.functions.clock import to_utc_date
from plumeline.operators.history import hourly_rollup
from plumeline.operators.messages import average_message, status_message
from plumeline.operators.peers import collocated_agreement
from plumeline.operators.status import DETECTION_ORDER, dashboard_rows
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.sinks.feeds import publish
from plumeline.sinks.tables import DailyTable, Table, split_into_tables
from plumeline.sources.feeds import Feed


def publish_status(events: DataFrame, feed: Feed, entry: str) -> DataFrame:
    """Publish alerts and faults to one feed in detection order, and return them with a `message` column."""
    publish(events, feed, entry, DETECTION_ORDER, status_message())
    return events.withColumn("message", status_message())


def publish_averages(averages: DataFrame, feed: Feed, entry: str) -> DataFrame:
    """Publish rolling averages ordered by window end, and return them with a `message` column."""
    publish(averages, feed, entry, ["window_end"], average_message())
    return averages.withColumn("message", average_message())


def export_snapshot(status: DataFrame, path: str) -> DataFrame:
    """Overwrite the dashboard export (JSON Lines, one record per station) and read it back."""
    return Table(status.sparkSession, path, "json").replace(dashboard_rows(status))


def write_hourly_rollup(history: DataFrame, path: str) -> DataFrame:
    """Roll up average history by hour, overwrite the matching day partitions and return the full table.

    `history` must contain complete days.
    """
    table = DailyTable(history.sparkSession, path)
    table.replace_days(
        hourly_rollup(history).withColumn("day", to_utc_date("hour_start"))
    )
    return table.read().drop("day")


def write_agreement(
    calibrated: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Write readings that disagree with collocated stations to `discarded`, and all others to `kept`."""
    agreement = collocated_agreement(calibrated, rules)
    target_table = when(col("verdict") == "discarded", "discarded").otherwise("kept")
    table_columns = {"kept": agreement.columns, "discarded": agreement.columns}
    kept_readings, discarded_readings = split_into_tables(
        agreement, target_table, output_dir, table_columns
    )
    return kept_readings, discarded_readings
