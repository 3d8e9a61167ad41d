"""Queries that parse raw lines, messages and files into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import ingest, messages, traffic
from plumeline.plans import sensor_files
from plumeline.scratch import materialize, create_scratch_folder
from plumeline.sinks.tables import Table
from plumeline.sources.tables import read_sensor_lines, read_table, table_path


def _build_parse_integer_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS BIGINT) END"


def _build_parse_number_sql(field: str) -> str:
    value = f"try_cast(trim({field}) AS DOUBLE)"
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') AND isfinite({value}) THEN {value} END"


def _build_split_sql(table: str, separator: str) -> str:
    return f"SELECT *, string_split(rtrim(line, chr(13) || chr(10)), {separator}) AS f FROM {table}"


def _build_parse_lines_sql(split_sql: str) -> str:
    """Build SQL that adds typed fields and a rejection `reason` to sensor lines with `feed` and a field array `f`."""
    return f"""
SELECT *, CASE WHEN line IS NULL OR f = [''] THEN 'empty'
               WHEN len(f) < if(feed = 'methane', 6, 5) THEN 'field_count'
               WHEN station_id IS NULL THEN 'station_id' WHEN group_id IS NULL THEN 'group_id'
               WHEN event_ts IS NULL THEN 'time' WHEN measurement IS NULL THEN 'value' END AS reason,
       if(len(place) = 2 AND lng IS NOT NULL, lat, NULL) AS latitude,
       if(len(place) = 2 AND lat IS NOT NULL, lng, NULL) AS longitude,
       if(feed = 'methane', f[6], NULL) AS nearest_sensors
FROM (SELECT *, {_build_parse_integer_sql("f[1]")} AS station_id, {_build_parse_integer_sql("f[2]")} AS group_id,
             {_build_parse_integer_sql("f[3]")} AS s, to_timestamp(if(s BETWEEN 0 AND 4102444799, s, NULL)) AS event_ts,
             {_build_parse_number_sql("f[4]")} AS measurement, string_split(f[5], ',') AS place,
             {_build_parse_number_sql("place[1]")} AS lat, {_build_parse_number_sql("place[2]")} AS lng
      FROM ({split_sql}))
"""


_BOTH_FEEDS_SQL = """
(SELECT 'methane' AS feed, * FROM methane_lines UNION ALL SELECT 'temperature', * FROM temperature_lines)
"""
PARSED_LINES_SQL = _build_parse_lines_sql(_build_split_sql(_BOTH_FEEDS_SQL, "chr(9)"))


def ingest_methane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid methane lines into typed readings."""
    return ingest.ingest_methane(read_table(spark, data_dir, "methane_lines"))


INGEST_METHANE_SQL = f"""
SELECT seq, station_id, group_id, event_ts, measurement AS concentration, latitude, longitude,
       nearest_sensors, received_at
FROM ({PARSED_LINES_SQL}) WHERE feed = 'methane' AND reason IS NULL
"""


def ingest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid temperature lines into typed readings."""
    return ingest.ingest_temperature(read_table(spark, data_dir, "temperature_lines"))


INGEST_TEMPERATURE_SQL = f"""
SELECT seq, station_id, group_id, event_ts, measurement AS temperature, latitude, longitude, received_at
FROM ({PARSED_LINES_SQL}) WHERE feed = 'temperature' AND reason IS NULL
"""


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed sensor lines to a quarantine table, each with its rejection reason."""
    table = Table(spark, create_scratch_folder(spark, "quarantine").path)
    return table.replace(
        ingest.get_rejected_lines(
            ingest.parse_feeds(*read_sensor_lines(spark, data_dir))
        )
    )


QUARANTINE_MALFORMED_SQL = (
    f"SELECT feed, seq, line, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL"
)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, reject, duplicate and station counts and the maximum latency per raw feed and minute."""
    parsed = ingest.parse_feeds(*read_sensor_lines(spark, data_dir))
    return traffic.feed_health(
        materialize(parsed.drop("line", "latitude", "longitude", "nearest_sensors"))
    )


FEED_HEALTH_SQL = f"""
SELECT feed, to_timestamp(floor(epoch(received_at) / 60) * 60) AS minute_start, count(*) AS lines,
       count(reason) AS invalid, count(*) FILTER (reason IS NULL AND copy_no > 1) AS resent,
       count(DISTINCT station_id) FILTER (reason IS NULL) AS stations,
       max((epoch_us(received_at) - epoch_us(event_ts)) / 1e6) FILTER (reason IS NULL) AS max_transit_s
FROM (SELECT *, row_number() OVER (PARTITION BY feed, reason, station_id, event_ts, measurement
                                   ORDER BY seq) AS copy_no
      FROM ({PARSED_LINES_SQL}))
GROUP BY ALL
"""


def load_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid alert and fault messages into typed status events."""
    return messages.parse_status_messages(
        read_table(spark, data_dir, "status_messages")
    )


LOAD_STATUS_MESSAGES_SQL = f"""
SELECT seq, station_id, group_id, concentration, make_timestamptz(ms * 1000) AS event_ts, latitude, longitude,
       f[7]::INT AS warning_status, f[8]::INT AS alert_status, f[9]::INT AS device_status, received_at
FROM (SELECT *, {_build_parse_integer_sql("f[1]")} AS station_id, {_build_parse_integer_sql("f[2]")} AS group_id,
             {_build_parse_number_sql("f[3]")} AS concentration, {_build_parse_integer_sql("f[4]")} AS ms,
             {_build_parse_number_sql("f[5]")} AS latitude, {_build_parse_number_sql("f[6]")} AS longitude
      FROM ({_build_split_sql("status_messages", "','")}))
WHERE len(f) = 9 AND station_id IS NOT NULL AND group_id IS NOT NULL AND concentration IS NOT NULL
  AND ms BETWEEN 0 AND 4102444799999 AND list_has_all(['0', '1'], f[7:9])
"""


def load_average_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid rolling-average messages into typed rows."""
    return messages.parse_average_messages(
        read_table(spark, data_dir, "average_messages")
    )


LOAD_AVERAGE_MESSAGES_SQL = f"""
SELECT seq, {_build_parse_integer_sql("f[1]")} AS station_id, {_build_parse_integer_sql("f[2]")} AS group_id,
       {_build_parse_number_sql("f[3]")} AS concentration, {_build_parse_number_sql("f[4]")} AS latitude,
       {_build_parse_number_sql("f[5]")} AS longitude, received_at
FROM ({_build_split_sql("average_messages", "','")})
WHERE len(f) = 5 AND station_id IS NOT NULL AND group_id IS NOT NULL AND concentration IS NOT NULL
"""


def scan_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data logger files into methane and temperature tables, and return their union."""
    output_dir = create_scratch_folder(spark, "sensor-files").path
    scanned = sensor_files.scan_sensor_files(
        spark, table_path(data_dir, "sensor_files"), output_dir
    )
    return scanned.methane.unionByName(scanned.temperature)


_FILE_LINES_SQL = """
(SELECT file_id, kind AS feed, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
 FROM (SELECT *, string_split(body, chr(10)) AS lines FROM sensor_files)
 WHERE kind IN ('methane', 'temperature'))
"""
_FILE_FIELDS_SQL = f"""
SELECT * REPLACE ([trim(f[1], ' '), trim(f[2], ' ')] || f[3:] AS f) FROM ({_build_split_sql(_FILE_LINES_SQL, "chr(9)")})
"""
SCAN_SENSOR_FILES_SQL = f"""
SELECT file_id, line_no, feed AS kind, station_id, group_id, event_ts, measurement, latitude, longitude,
       nearest_sensors
FROM ({_build_parse_lines_sql(_FILE_FIELDS_SQL)}) WHERE line_no > 1 AND reason IS NULL
"""
