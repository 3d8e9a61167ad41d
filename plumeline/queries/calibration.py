"""Queries for temperature calibration of methane readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import calibration
from plumeline.plans import repairs
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import CALIBRATED_COLUMNS
from plumeline.scratch import create_scratch_folder
from plumeline.sinks.tables import DailyTable
from plumeline.sources.tables import read_archive

CALIBRATED_READINGS_SQL = """
SELECT m.*, epoch(m.event_ts)::BIGINT AS s, t.temperature, t.event_ts AS temperature_ts,
       if(t.temperature IS NULL, m.concentration, 1.2::DOUBLE * m.concentration + 2 * t.temperature) AS calibrated
FROM (SELECT * FROM methane_readings WHERE isfinite(concentration)) m
ASOF LEFT JOIN (SELECT station_id, event_ts, arg_max(temperature, seq) AS temperature
                FROM temperature_readings WHERE isfinite(temperature) GROUP BY ALL) t
  ON m.station_id = t.station_id AND m.event_ts >= t.event_ts
"""


def asof_temperature(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """As-of join each methane reading to its station's latest temperature."""
    joined = calibration.calibrate(*read_archive(spark, data_dir), rules)
    return joined.select(
        "seq",
        "station_id",
        "event_ts",
        "concentration",
        "temperature",
        "temperature_ts",
    )


ASOF_TEMPERATURE_SQL = f"""
SELECT seq, station_id, event_ts, concentration, temperature, temperature_ts FROM ({CALIBRATED_READINGS_SQL})
"""


def calibrate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Calibrate each methane reading with its station's latest temperature as of the event time."""
    return calibration.calibrate(*read_archive(spark, data_dir), rules).select(
        *CALIBRATED_COLUMNS
    )


CALIBRATE_SQL = f"""
SELECT seq, station_id, group_id, event_ts, calibrated, latitude, longitude, concentration, nearest_sensors
FROM ({CALIBRATED_READINGS_SQL})
"""


def calibration_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count, per station, readings with a missing or stale temperature and those calibrated across the threshold."""
    return calibration.audit_calibration(
        calibration.calibrate(*read_archive(spark, data_dir), rules), rules
    )


CALIBRATION_AUDIT_SQL = f"""
SELECT station_id, count(*) AS readings, count(*) - count(temperature) AS uncalibrated,
       count(*) FILTER (s - epoch(temperature_ts) > 60) AS stale,
       max(s - epoch(temperature_ts))::BIGINT AS max_age_s,
       count(*) FILTER (concentration <= 5000 AND calibrated > 5000) AS raised,
       count(*) FILTER (concentration > 5000 AND calibrated <= 5000) AS lowered
FROM ({CALIBRATED_READINGS_SQL}) GROUP BY ALL
"""


def recalibrate_late_temperature(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write readings as calibrated at arrival time, then upsert and return the event-time corrections."""
    methane, temperature = read_archive(spark, data_dir)
    table = DailyTable(spark, create_scratch_folder(spark, "calibrated").path)
    repairs.write_live_calibration(methane, temperature, table, rules)
    return repairs.repair_calibration(table, temperature, rules)


RECALIBRATE_LATE_TEMPERATURE_SQL = f"""
SELECT c.seq, c.station_id, c.event_ts, t.live AS live_temperature, c.temperature AS final_temperature,
       if(t.live IS NULL, concentration, 1.2::DOUBLE * concentration + 2 * t.live) AS live_calibrated, calibrated
FROM ({CALIBRATED_READINGS_SQL}) c
ASOF LEFT JOIN (SELECT station_id, received_at, arg_max(temperature, seq) AS live
                FROM temperature_readings WHERE isfinite(temperature) GROUP BY ALL) t
  ON c.station_id = t.station_id AND c.received_at >= t.received_at
WHERE coalesce(t.live <> c.temperature, (t.live IS NULL) <> (c.temperature IS NULL))
"""
