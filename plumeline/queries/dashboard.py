"""Dashboard queries over the `station_status` and `station_average` serving tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import history, status
from plumeline.plans import exports
from plumeline.scratch import create_scratch_folder
from plumeline.sources.tables import read_table

USABLE_POSITION_SQL = "(abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0))"


def status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every station's current status as JSON, and read the export back."""
    path = create_scratch_folder(spark, "snapshot").path
    return exports.export_snapshot(read_table(spark, data_dir, "station_status"), path)


STATUS_SNAPSHOT_SQL = """
SELECT group_id, if(isfinite(concentration), concentration, NULL) AS concentration,
       if(isfinite(latitude), latitude, NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude,
       warning_status, alert_status, device_status
FROM station_status
"""


def fresh_status(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    max_age_s: int = 10,
) -> DataFrame:
    """Return stations updated less than `max_age_s` before `as_of`, which defaults to the table's latest update."""
    return status.fresh_status(
        read_table(spark, data_dir, "station_status"), as_of, max_age_s
    )


FRESH_STATUS_SQL = """
SELECT * FROM station_status QUALIFY epoch_us(update_timestamp) > epoch_us(max(update_timestamp) OVER ()) - 10000000
"""


def flagged_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labeled map marker with coordinates for each leak alert and each faulty sensor."""
    return status.map_markers(read_table(spark, data_dir, "station_status"))


def build_markers_sql(table: str) -> str:
    return f"""
SELECT station_id, 'leak' AS kind, group_id, latitude, longitude, concentration FROM {table} WHERE alert_status = 1
UNION ALL
SELECT station_id, 'faulty', group_id, latitude, longitude, concentration FROM {table} WHERE device_status = 1
"""


FLAGGED_STATIONS_SQL = build_markers_sql("station_status")


def site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each site."""
    return status.site_status(read_table(spark, data_dir, "station_status"))


SITE_STATUS_SQL = """
SELECT group_id, count(*) AS stations, count(*) FILTER (alert_status = 1) AS alerting,
       count(*) FILTER (device_status = 1) AS faulty,
       CASE WHEN alerting > 0 THEN 'leak' WHEN faulty > 0 THEN 'faulty' ELSE 'clear' END AS state,
       max(concentration) FILTER (alert_status = 1 AND isfinite(concentration)) AS peak,
       max(update_timestamp) AS last_update
FROM station_status GROUP BY group_id
"""


def station_timeseries(
    spark: SparkSession, data_dir: str, station_id: int | None = None
) -> DataFrame:
    """Return the average history as an ordered time series per station, optionally filtered to `station_id`."""
    return history.station_timeseries(
        read_table(spark, data_dir, "station_average"), station_id
    )


STATION_TIMESERIES_SQL = """
SELECT station_id, row_number() OVER (PARTITION BY station_id
                                      ORDER BY update_timestamp, concentration NULLS FIRST, group_id) AS point_no,
       group_id, concentration, update_timestamp
FROM station_average
"""


def hourly_average_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the average history by hour and write it to a table partitioned by day."""
    path = create_scratch_folder(spark, "hourly").path
    return exports.write_hourly_rollup(
        read_table(spark, data_dir, "station_average"), path
    )


HOURLY_AVERAGE_ROLLUP_SQL = """
SELECT station_id, to_timestamp(floor(epoch(update_timestamp) / 3600) * 3600) AS hour_start, count(*) AS points,
       min(concentration) AS low, max(concentration) AS high, avg(concentration) AS mean,
       first(concentration ORDER BY update_timestamp, concentration) AS opening,
       last(concentration ORDER BY update_timestamp, concentration) AS closing
FROM (SELECT DISTINCT * FROM station_average WHERE isfinite(concentration)) GROUP BY ALL
"""


def concentration_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily heatmap of average methane concentration at three zoom levels."""
    return history.build_heatmap_cells(read_table(spark, data_dir, "station_average"))


CONCENTRATION_MAP_CELLS_SQL = f"""
SELECT make_timestamp(epoch_us(update_timestamp))::DATE AS day, cells_per_degree,
       floor(latitude * cells_per_degree)::INT AS cell_y, floor(longitude * cells_per_degree)::INT AS cell_x,
       count(*) AS points, count(DISTINCT station_id) AS stations, avg(concentration) AS mean,
       max(concentration) AS peak
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM station_average)
WHERE isfinite(concentration) AND {USABLE_POSITION_SQL} GROUP BY ALL
"""
