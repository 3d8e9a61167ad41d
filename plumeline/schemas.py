"""Explicit schemas for the stored tables and feeds. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


METHANE = _columns(
    seq=_BIGINT,
    station_id=_BIGINT,
    group_id=_BIGINT,
    event_ts=_TIMESTAMP,
    concentration=_DOUBLE,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    nearest_sensors=_STRING,
    received_at=_TIMESTAMP,
)
TEMPERATURE = _columns(
    seq=_BIGINT,
    station_id=_BIGINT,
    group_id=_BIGINT,
    event_ts=_TIMESTAMP,
    temperature=_DOUBLE,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    received_at=_TIMESTAMP,
)
FEED = _columns(seq=_BIGINT, received_at=_TIMESTAMP, line=_STRING)
SENSOR_FILES = _columns(file_id=_BIGINT, file_name=_STRING, kind=_STRING, body=_STRING)
STATION_STATUS = _columns(
    station_id=_BIGINT,
    group_id=_BIGINT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    concentration=_DOUBLE,
    warning_status=_INT,
    alert_status=_INT,
    device_status=_INT,
    update_timestamp=_TIMESTAMP,
)
STATION_AVERAGE = _columns(
    station_id=_BIGINT,
    group_id=_BIGINT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    concentration=_DOUBLE,
    update_timestamp=_TIMESTAMP,
)
INSPECTIONS = _columns(
    inspection_id=_BIGINT,
    station_id=_BIGINT,
    inspected_at=_TIMESTAMP,
    faulty=BooleanType(),
)
WIND = _columns(
    seq=_BIGINT,
    group_id=_BIGINT,
    event_ts=_TIMESTAMP,
    speed=_DOUBLE,
    direction=_DOUBLE,
    received_at=_TIMESTAMP,
)
LEAK_SURVEYS = _columns(
    survey_id=_BIGINT,
    group_id=_BIGINT,
    observed_at=_TIMESTAMP,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    rate_kg_h=_DOUBLE,
)

TABLES = {
    "methane_readings": METHANE,
    "temperature_readings": TEMPERATURE,
    "methane_lines": FEED,
    "temperature_lines": FEED,
    "status_messages": FEED,
    "average_messages": FEED,
    "sensor_files": SENSOR_FILES,
    "station_status": STATION_STATUS,
    "station_average": STATION_AVERAGE,
    "inspections": INSPECTIONS,
    "wind_readings": WIND,
    "leak_surveys": LEAK_SURVEYS,
}

# Maps each kind of reading to its measurement column.
MEASUREMENTS = {"methane": "concentration", "temperature": "temperature"}
KINDS = tuple(MEASUREMENTS)

# Columns of a calibrated reading that are included in warnings, alerts and faults.
READING_COLUMNS = (
    "seq",
    "station_id",
    "group_id",
    "event_ts",
    "calibrated",
    "latitude",
    "longitude",
)
CALIBRATED_COLUMNS = (*READING_COLUMNS, "concentration", "nearest_sensors")
FLAG_COLUMNS = ("warning_status", "alert_status", "device_status")
