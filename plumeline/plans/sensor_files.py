"""Jobs that ingest and monitor sensor files uploaded by data loggers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when

from plumeline.operators.ingest import is_valid, parse_files
from plumeline.operators.messages import status_message
from plumeline.operators.screening import ArchiveDetections
from plumeline.operators.status import DETECTION_ORDER, event_kind
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.sinks.tables import Table, split_into_tables
from plumeline.sources.sensor_files import read_sensor_files

_TYPED_COLUMNS = (
    "file_id",
    "line_no",
    "kind",
    "station_id",
    "group_id",
    "event_ts",
    "measurement",
    "latitude",
    "longitude",
    "nearest_sensors",
)
_REJECTED_COLUMNS = ("file_id", "file_name", "line_no", "line", "reason")

# Exclusive upper bound on the number of lines in a file. A line's global sequence number is
# `file_id * _LINES_PER_FILE + line_no`, stored as a decimal because it would overflow a 64-bit integer.
_LINES_PER_FILE = 1 << 32


@dataclass(frozen=True)
class ScannedFiles:
    """The output tables of a scan. `methane` and `temperature` share a schema, with the value in `measurement`."""

    methane: DataFrame
    temperature: DataFrame
    quarantine: DataFrame


def scan_sensor_files(
    spark: SparkSession, source: str, output_dir: str
) -> ScannedFiles:
    """Parse the files at `source` into one table per kind, and quarantine invalid lines with their source location."""
    parsed = parse_files(read_sensor_files(spark, source))
    lines = parsed.withColumn("line", when(~is_valid(), col("line")))
    target_table = when(is_valid(), col("kind")).otherwise("quarantine")
    table_columns = {
        "methane": _TYPED_COLUMNS,
        "temperature": _TYPED_COLUMNS,
        "quarantine": _REJECTED_COLUMNS,
    }
    return ScannedFiles(
        *split_into_tables(lines, target_table, output_dir, table_columns)
    )


def monitor_sensor_files(
    spark: SparkSession, source: str, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect alerts and faults in sensor files, and write them as an events table and as status messages.

    Readings in the same second are ordered by file and line number. A rerun overwrites all output.
    """
    scanned = scan_sensor_files(spark, source, output_dir)
    seq = (
        col("file_id").cast("decimal(19, 0)") * _LINES_PER_FILE + col("line_no")
    ).cast("decimal(29, 0)")
    methane = scanned.methane.withColumn("seq", seq).withColumnRenamed(
        "measurement", "concentration"
    )
    temperature = scanned.temperature.withColumn("seq", seq).withColumnRenamed(
        "measurement", "temperature"
    )
    events = Table(spark, f"{output_dir}/events").replace(
        ArchiveDetections(methane, temperature, rules).events()
    )

    messages = events.orderBy(*DETECTION_ORDER).select(status_message().alias("value"))
    Table(spark, f"{output_dir}/status_messages", "text").replace(messages)

    line_no = pmod("seq", lit(_LINES_PER_FILE))
    return events.select(
        event_kind().alias("kind"),
        ((col("seq") - line_no) / _LINES_PER_FILE).cast("bigint").alias("file_id"),
        line_no.cast("bigint").alias("line_no"),
        "station_id",
        "group_id",
        "event_ts",
        col("concentration").alias("calibrated"),
        "latitude",
        "longitude",
        "detected_ts",
    )
