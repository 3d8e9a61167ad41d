"""Queries that compute status events and serving tables from archived data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import status
from plumeline.operators.screening import ArchiveDetections
from plumeline.plans import backfill, exports, sensor_files
from plumeline.queries.averages import WINDOWS_SQL
from plumeline.queries.calibration import CALIBRATED_READINGS_SQL
from plumeline.queries.faults import FAULTY_SENSORS_SQL
from plumeline.queries.ingestion import (
    LOAD_STATUS_MESSAGES_SQL,
    SCAN_SENSOR_FILES_SQL,
    load_status_messages,
)
from plumeline.queries.leaks import LEAK_ALERTS_SQL
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize, create_scratch_folder
from plumeline.sinks.tables import Table
from plumeline.sources.feeds import Feed
from plumeline.sources.tables import read_archive, table_path


def status_events(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the union of all leak alerts and sensor faults, with their status flags."""
    return ArchiveDetections(*read_archive(spark, data_dir), rules).events()


STATUS_EVENTS_SQL = f"""
SELECT seq, device_status, station_id, group_id, event_ts, calibrated AS concentration, latitude, longitude,
       0 AS warning_status, 1 - device_status AS alert_status, detected_ts, detected_seq
FROM (SELECT *, event_ts AS detected_ts, seq AS detected_seq, 0 AS device_status FROM ({LEAK_ALERTS_SQL})
      UNION ALL BY NAME SELECT *, 1 AS device_status FROM ({FAULTY_SENSORS_SQL}))
"""


def latest_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the most recently detected alert or fault for each station."""
    return status.latest_status(status_events(spark, data_dir, rules))


LATEST_STATUS_SQL = f"""
SELECT station_id, group_id, latitude, longitude, concentration, warning_status, alert_status, device_status,
       detected_ts AS update_timestamp
FROM ({STATUS_EVENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY detected_ts DESC, detected_seq DESC, device_status DESC) = 1
"""


def status_sink(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish alerts and faults as text messages to a single status feed and return the messages."""
    feed = Feed(create_scratch_folder(spark, "status-feed").path, "text")
    published_df = exports.publish_status(
        materialize(status_events(spark, data_dir, rules)), feed, "archive"
    )
    return published_df.select(status.event_kind().alias("kind"), "seq", "message")


STATUS_SINK_SQL = f"""
SELECT if(device_status = 1, 'fault', 'alert') AS kind, seq,
       printf('%d,%d,%.6f,%d,%s,%s,0,%d,%d', station_id, group_id, concentration, epoch_ms(event_ts),
              if(isfinite(latitude), latitude::VARCHAR, ''), if(isfinite(longitude), longitude::VARCHAR, ''),
              alert_status, device_status) AS message
FROM ({STATUS_EVENTS_SQL})
"""


def status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history table with the validity interval of each station status."""
    table = Table(spark, create_scratch_folder(spark, "status-periods").path)
    return table.replace(status.status_periods(load_status_messages(spark, data_dir)))


STATUS_PERIODS_SQL = f"""
SELECT station_id, min(seq) AS first_seq, warning_status, alert_status, device_status,
       arg_min(received_at, seq) AS valid_from,
       lead(arg_min(received_at, seq)) OVER (PARTITION BY station_id ORDER BY min(seq)) AS valid_to,
       count(*) AS messages
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY seq) - row_number() OVER (
                    PARTITION BY station_id, warning_status, alert_status, device_status ORDER BY seq) AS run
      FROM ({LOAD_STATUS_MESSAGES_SQL}))
GROUP BY station_id, warning_status, alert_status, device_status, run
"""


def rebuild_serving_tables(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill the serving tables from the archive and return their totals per station and day."""
    output_dir = create_scratch_folder(spark, "serving").path
    return backfill.daily_totals(
        backfill.rebuild_serving_tables(spark, data_dir, output_dir, rules)
    )


REBUILD_SERVING_TABLES_SQL = f"""
SELECT station_id, make_timestamp(epoch_us(ts))::DATE AS day, count(seq) AS readings, count(average) AS averages,
       count(*) FILTER (device_status = 0) AS alerts, count(*) FILTER (device_status = 1) AS faults,
       max(average) AS peak_average, count(warning_status) > 0 AS holds_status
FROM (SELECT station_id, event_ts AS ts, seq FROM ({CALIBRATED_READINGS_SQL})
      UNION ALL BY NAME SELECT station_id, window_end AS ts, average FROM ({WINDOWS_SQL})
      UNION ALL BY NAME SELECT station_id, detected_ts AS ts, device_status FROM ({STATUS_EVENTS_SQL})
      UNION ALL BY NAME SELECT station_id, update_timestamp AS ts, warning_status FROM ({LATEST_STATUS_SQL}))
GROUP BY ALL
"""


def monitor_sensor_files(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect leak alerts and sensor faults in the data logger files and write them as status messages."""
    output_dir = create_scratch_folder(spark, "file-monitor").path
    return sensor_files.monitor_sensor_files(
        spark, table_path(data_dir, "sensor_files"), output_dir, rules
    )


MONITOR_SENSOR_FILES_SQL = f"""
WITH scanned AS (SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS seq FROM ({SCAN_SENSOR_FILES_SQL})),
methane_readings AS (SELECT *, measurement AS concentration FROM scanned WHERE kind = 'methane'),
temperature_readings AS (SELECT *, measurement AS temperature FROM scanned WHERE kind = 'temperature')
SELECT if(device_status = 1, 'fault', 'alert') AS kind, file_id, line_no, e.station_id, e.group_id, e.event_ts,
       e.concentration AS calibrated, e.latitude, e.longitude, detected_ts
FROM ({STATUS_EVENTS_SQL}) e JOIN scanned USING (seq)
"""
