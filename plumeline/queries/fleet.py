"""Queries on the sensor fleet: locations, network topology and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import clusters, fleet, nearest, network
from plumeline.operators.lateness import union_feeds
from plumeline.queries.dashboard import USABLE_POSITION_SQL
from plumeline.queries.delivery import BOTH_FEEDS_SQL
from plumeline.queries.leaks import LISTED_IDS_SQL
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import create_scratch_folder
from plumeline.sinks.tables import Table
from plumeline.sources.tables import read_archive, read_table

_DISTANCE_SQL = """
2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))
"""
_NETWORK_SQL = f"""
stations AS (SELECT DISTINCT station_id FROM methane_readings),
listed AS (SELECT DISTINCT station_id AS a, unnest({LISTED_IDS_SQL}) AS b FROM methane_readings),
links AS (SELECT * FROM (FROM listed UNION SELECT b, a FROM listed)
          WHERE a <> b AND a IN (FROM stations) AND b IN (FROM stations))
"""


def _build_runs_sql(source_sql: str, value_column: str) -> str:
    return f"""
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_ts, seq)
          - row_number() OVER (PARTITION BY station_id, {value_column} ORDER BY event_ts, seq) AS run
FROM {source_sql}
"""


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station directory from both feeds and write it to a table."""
    table = Table(spark, create_scratch_folder(spark, "directory").path)
    return table.replace(
        fleet.build_station_directory(union_feeds(*read_archive(spark, data_dir)))
    )


STATION_DIRECTORY_SQL = f"""
SELECT station_id, last(group_id ORDER BY event_ts, feed DESC, seq) AS group_id,
       last(latitude ORDER BY event_ts, feed DESC, seq) FILTER {USABLE_POSITION_SQL} AS latitude,
       last(longitude ORDER BY event_ts, feed DESC, seq) FILTER {USABLE_POSITION_SQL} AS longitude,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(*) FILTER (feed = 'methane') AS methane_rows,
       count(*) FILTER (feed = 'temperature') AS temperature_rows
FROM ({BOTH_FEEDS_SQL}) GROUP BY station_id
"""


def position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, (0, 0), swapped and out-of-range coordinates per station."""
    return fleet.audit_positions(union_feeds(*read_archive(spark, data_dir)))


def _build_distance_from_usual_sql(latitude: str, longitude: str) -> str:
    return f"""2 * 6371000 * asin(sqrt(least(1, sin(radians({latitude} - usual_lat) / 2) ^ 2
        + cos(radians({latitude})) * cos(radians(usual_lat)) * sin(radians({longitude} - usual_lng) / 2) ^ 2)))"""


POSITION_AUDIT_SQL = f"""
WITH usual AS (
    SELECT station_id, latitude AS usual_lat, longitude AS usual_lng FROM ({BOTH_FEEDS_SQL})
    WHERE {USABLE_POSITION_SQL} GROUP BY station_id, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, latitude DESC, longitude DESC) = 1
), judged AS (
    SELECT *, CASE WHEN {USABLE_POSITION_SQL} AND abs(longitude) <= 90
                   THEN {_build_distance_from_usual_sql("longitude", "latitude")} <= 1000
                        AND {_build_distance_from_usual_sql("latitude", "longitude")} > 1000
                   ELSE abs(latitude) > 90 AND abs(latitude) <= 180 AND abs(longitude) <= 90 END AS is_swapped
    FROM ({BOTH_FEEDS_SQL}) LEFT JOIN usual USING (station_id)
)
SELECT station_id, count(*) AS readings, count(*) FILTER ({USABLE_POSITION_SQL} AND NOT is_swapped) AS usable,
       count(*) - count(latitude + longitude) AS missing, count(*) FILTER (latitude = 0 AND longitude = 0) AS no_fix,
       count(*) FILTER (is_swapped) AS swapped, readings - usable - missing - no_fix - swapped AS impossible
FROM judged GROUP BY station_id
"""


def station_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's site history as validity intervals (SCD type 2)."""
    return fleet.station_moves(read_table(spark, data_dir, "methane_readings"))


STATION_MOVES_SQL = f"""
SELECT station_id, row_number() OVER w AS stay_no, group_id, min(event_ts) AS valid_from,
       lead(min(event_ts)) OVER w AS valid_to, count(*) AS readings
FROM ({_build_runs_sql("methane_readings", "group_id")}) GROUP BY station_id, group_id, run
WINDOW w AS (PARTITION BY station_id ORDER BY min((event_ts, seq)))
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a sensor is stuck on one value."""
    return fleet.stuck_sensors(read_table(spark, data_dir, "methane_readings"))


STUCK_SENSORS_SQL = f"""
SELECT first(seq ORDER BY event_ts, seq) AS first_seq, station_id, concentration, min(event_ts) AS started_at,
       max(event_ts) AS ended_at, count(*) AS readings, count(DISTINCT event_ts) AS distinct_times
FROM ({_build_runs_sql("methane_readings WHERE isfinite(concentration)", "concentration")})
GROUP BY station_id, concentration, run HAVING distinct_times >= 10
"""


def reporting_gaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each sensor's outages and how many seconds of each were covered by collocated sensors."""
    return fleet.reporting_gaps(read_table(spark, data_dir, "methane_readings"), rules)


REPORTING_GAPS_SQL = """
WITH readings AS (SELECT * FROM methane_readings WHERE isfinite(concentration)),
gaps AS (SELECT station_id, event_ts AS gap_start,
                lead(event_ts) OVER (PARTITION BY station_id ORDER BY event_ts, seq) AS gap_end,
                (epoch(gap_end) - epoch(gap_start))::BIGINT AS gap_s, group_id
         FROM readings QUALIFY gap_s > 60)
SELECT *, (SELECT count(DISTINCT r.event_ts) FROM readings r
           WHERE r.group_id = g.group_id AND r.station_id <> g.station_id
             AND r.event_ts > g.gap_start AND r.event_ts < g.gap_end) AS peer_seconds
FROM gaps g
"""


def site_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute, per site and day, the share of time slots with the two working sensors needed to confirm a leak."""
    return fleet.compute_site_coverage(
        read_table(spark, data_dir, "methane_readings"), rules
    )


SITE_COVERAGE_SQL = """
SELECT group_id, day, count(*) AS slots, count(*) FILTER (working >= 2) AS paired_slots,
       count(*) FILTER (working = 1) AS single_slots, count(*) FILTER (working = 0) AS blind_slots,
       paired_slots / slots AS paired_share
FROM (SELECT group_id, make_timestamp(epoch_us(event_ts))::DATE AS day, floor(epoch(event_ts) / 20) AS slot,
             count(DISTINCT station_id) FILTER (isfinite(concentration) AND concentration >= 0) AS working
      FROM methane_readings GROUP BY ALL)
GROUP BY group_id, day
"""


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's three nearest neighbors at other sites within 2 km."""
    return nearest.nearest_stations(read_table(spark, data_dir, "methane_readings"))


NEAREST_STATIONS_SQL = f"""
WITH stations AS (SELECT * FROM methane_readings WHERE {USABLE_POSITION_SQL}
                  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY event_ts DESC, seq DESC) = 1)
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbor_id))::INT AS place,
       neighbor_id, distance_m
FROM (SELECT a.station_id, b.station_id AS neighbor_id, {_DISTANCE_SQL} AS distance_m
      FROM stations a JOIN stations b ON a.group_id <> b.group_id)
WHERE distance_m <= 2000 QUALIFY place <= 3
"""


def sensor_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the undirected graph defined by the `nearest_sensors` lists."""
    return network.network_components(read_table(spark, data_dir, "methane_readings"))


SENSOR_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE {_NETWORK_SQL},
reach(origin, node) AS (SELECT station_id, station_id FROM stations
                        UNION SELECT origin, b FROM reach JOIN links ON node = a)
SELECT origin AS station_id, min(node) AS component_id, count(*) AS component_size,
       (SELECT count(*) FROM links WHERE a = origin) AS links
FROM reach GROUP BY origin
"""


def hops_from_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's hop count to the nearest alerting sensor in the neighbor graph."""
    methane = read_table(spark, data_dir, "methane_readings")
    return network.hops_from_alert(
        methane, read_table(spark, data_dir, "station_status")
    )


HOPS_FROM_ALERT_SQL = f"""
WITH RECURSIVE {_NETWORK_SQL},
reach(station_id, hops, source_id) USING KEY (station_id) AS (
    SELECT station_id, 0, station_id FROM stations JOIN station_status USING (station_id) WHERE alert_status = 1
    UNION ALL
    SELECT b, min(hops) + 1, min(source_id) FROM reach JOIN links ON station_id = a
    WHERE b NOT IN (SELECT station_id FROM recurring.reach) GROUP BY b)
SELECT * FROM stations LEFT JOIN reach USING (station_id)
"""


def leak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerting stations by single-linkage clustering with a maximum link distance of 500 m."""
    return clusters.find_leak_clusters(read_table(spark, data_dir, "station_status"))


LEAK_CLUSTERS_SQL = f"""
WITH RECURSIVE alerting AS (SELECT * FROM station_status WHERE alert_status = 1 AND {USABLE_POSITION_SQL}),
links AS (SELECT a.station_id AS here, b.station_id AS there
          FROM alerting a JOIN alerting b ON {_DISTANCE_SQL} <= 500),
reach(origin, node) AS (SELECT station_id, station_id FROM alerting
                        UNION SELECT origin, there FROM reach JOIN links ON node = here)
SELECT a.station_id, a.group_id, min(node) AS cluster_id, count(*) AS stations, count(DISTINCT b.group_id) AS sites
FROM reach JOIN alerting a ON origin = a.station_id JOIN alerting b ON node = b.station_id GROUP BY ALL
"""
