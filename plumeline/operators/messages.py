"""Serialization and parsing of the comma-separated messages in the two output feeds.

Status:  station, group, concentration, epoch milliseconds, latitude, longitude, warning, alert, device flag
Average: station, group, mean, latitude, longitude
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, get, size, unix_millis

from plumeline.functions.text import (
    format_decimal,
    split_fields,
    to_flag,
    to_integer,
    to_number,
    to_timestamp,
)
from plumeline.operators.ingest import with_columns_evaluated_once
from plumeline.schemas import FLAG_COLUMNS

_COORDINATES = ("latitude", "longitude")


def status_message() -> Column:
    """Serialize a status event. Null coordinates become empty fields."""
    return concat_ws(
        ",",
        "station_id",
        "group_id",
        format_string("%.6f", "concentration"),
        unix_millis("event_ts"),
        *(format_decimal(col(name)) for name in _COORDINATES),
        *FLAG_COLUMNS,
    )


def average_message() -> Column:
    """Serialize a rolling average. Null coordinates become empty fields."""
    coordinates = (format_decimal(col(name)) for name in _COORDINATES)
    return concat_ws(",", "station_id", "group_id", "average", *coordinates)


def parse_status_messages(lines: DataFrame) -> DataFrame:
    """Parse status messages into typed columns, dropping malformed ones. Supports batch and streaming input."""
    return _parse_messages(
        lines,
        station_id=to_integer(_field(0)),
        group_id=to_integer(_field(1)),
        concentration=to_number(_field(2)),
        event_ts=to_timestamp(_field(3), ticks_per_second=1000),
        latitude=to_number(_field(4)),
        longitude=to_number(_field(5)),
        warning_status=to_flag(_field(6)),
        alert_status=to_flag(_field(7)),
        device_status=to_flag(_field(8)),
    )


def parse_average_messages(lines: DataFrame) -> DataFrame:
    """Parse average messages into typed columns, dropping malformed ones. Supports batch and streaming input."""
    return _parse_messages(
        lines,
        station_id=to_integer(_field(0)),
        group_id=to_integer(_field(1)),
        concentration=to_number(_field(2)),
        latitude=to_number(_field(3)),
        longitude=to_number(_field(4)),
    )


def _field(index: int) -> Column:
    return get("fields", index)


def _parse_messages(lines: DataFrame, **columns: Column) -> DataFrame:
    """Parse lines into `columns`, dropping those with the wrong field count or an invalid non-coordinate field."""
    fields_df = with_columns_evaluated_once(
        lines, fields=split_fields("line", ",")
    ).where(size("fields") == len(columns))
    required = [name for name in columns if name not in _COORDINATES]
    return (
        with_columns_evaluated_once(fields_df, **columns)
        .dropna(subset=required)
        .select("seq", *columns, "received_at")
    )
