"""Backfill job that rebuilds the serving tables from the archive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, timestamp_seconds

from plumeline.concurrency import run_concurrently
from plumeline.functions.clock import to_utc_date
from plumeline.operators.averages import sliding_average
from plumeline.operators.calibration import calibrate_minutes, aggregate_station_minutes
from plumeline.operators.screening import ArchiveDetections
from plumeline.operators.status import latest_status
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import CALIBRATED_COLUMNS
from plumeline.scratch import materialize
from plumeline.sinks.tables import DailyTable, Table
from plumeline.sizing import MOST_FILES_PER_TASK
from plumeline.sources.tables import validate_table_schema, read_archive


@dataclass(frozen=True)
class ServingTables:
    """The output tables of a backfill. All except `status` are partitioned by `day`."""

    readings: DataFrame
    averages: DataFrame
    events: DataFrame
    status: DataFrame


def rebuild_serving_tables(
    spark: SparkSession, archive_dir: str, output_dir: str, rules: Rules = DEFAULT_RULES
) -> ServingTables:
    """Recompute calibrated readings, averages, status events and current status, and overwrite their tables.

    Each table is replaced atomically, so the job is safe to rerun after an interruption.
    """
    for name in ("methane_readings", "temperature_readings"):
        validate_table_schema(spark, archive_dir, name)
    methane, temperature = read_archive(spark, archive_dir)
    minutes = materialize(aggregate_station_minutes(methane, temperature, rules))
    has_few_days = (
        minutes.select(to_utc_date(timestamp_seconds("minute"))).distinct().count()
        <= MOST_FILES_PER_TASK
    )

    def write_by_day(
        name: str, df: DataFrame, ts_col: str, keep_layout: bool = False
    ) -> DataFrame:
        return DailyTable(spark, f"{output_dir}/{name}").replace(
            df.withColumn("day", to_utc_date(ts_col)), keep_layout
        )

    def write_readings_and_averages() -> tuple[DataFrame, DataFrame]:
        calibrated = calibrate_minutes(methane, minutes, rules).select(
            *CALIBRATED_COLUMNS
        )
        readings = write_by_day("readings", calibrated, "event_ts", has_few_days)
        return readings, write_by_day(
            "averages", sliding_average(readings, rules), "window_end", has_few_days
        )

    def write_events_and_status() -> tuple[DataFrame, DataFrame]:
        events = write_by_day(
            "events",
            ArchiveDetections(methane, temperature, rules, minutes).events(),
            "detected_ts",
        )
        return events, Table(spark, f"{output_dir}/status").replace(
            latest_status(events)
        )

    reading_tables, event_tables = run_concurrently(
        spark, [write_readings_and_averages, write_events_and_status]
    )
    return ServingTables(*reading_tables, *event_tables)


def daily_totals(tables: ServingTables) -> DataFrame:
    """Summarize the serving tables per station and day, as a sanity check on a backfill."""

    def select_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.select(
            "station_id", "day", *(expr.alias(name) for name, expr in metrics.items())
        )

    metric_dfs = [
        select_metrics(tables.readings, reading=lit(1)),
        select_metrics(tables.averages, average=col("average")),
        select_metrics(tables.events, is_fault=col("device_status") == 1),
        select_metrics(
            tables.status.withColumn("day", to_utc_date("update_timestamp")),
            status=lit(1),
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("station_id", "day")
        .agg(
            count("reading").alias("readings"),
            count("average").alias("averages"),
            count_if(~col("is_fault")).alias("alerts"),
            count_if("is_fault").alias("faults"),
            F.max("average").alias("peak_average"),
            (count("status") > 0).alias("holds_status"),
        )
    )
