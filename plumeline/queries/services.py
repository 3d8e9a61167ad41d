"""Queries that run the streaming services over stored feeds until all available data is processed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from plumeline.concurrency import run_concurrently
from plumeline.folders import Folder
from plumeline.operators.history import summarize_daily_history
from plumeline.operators.status import station_overview
from plumeline.operators.traffic import archive_volume
from plumeline.queries.averages import WINDOWS_SQL
from plumeline.queries.dashboard import (
    SITE_STATUS_SQL,
    STATION_TIMESERIES_SQL,
    build_markers_sql,
)
from plumeline.queries.ingestion import (
    INGEST_METHANE_SQL,
    INGEST_TEMPERATURE_SQL,
    LOAD_AVERAGE_MESSAGES_SQL,
    LOAD_STATUS_MESSAGES_SQL,
)
from plumeline.queries.status import LATEST_STATUS_SQL, STATUS_EVENTS_SQL
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import create_scratch_folder
from plumeline.sinks.history import compact_history, stored_averages
from plumeline.sinks.tables import DailyTable, Table
from plumeline.sources.feeds import Feed
from plumeline.sources.tables import read_sensor_lines, read_table, table_path
from plumeline.streaming import loaders
from plumeline.streaming.jobs import RunOptions
from plumeline.streaming.monitor import MonitorOutputs, monitor_backlog
from plumeline.streaming.replay import Replay

_FEED_TABLES = {
    "methane": "methane_lines",
    "temperature": "temperature_lines",
    "status": "status_messages",
    "average": "average_messages",
}
_READINGS_FROM_LINES_SQL = f"""
methane_readings AS ({INGEST_METHANE_SQL}), temperature_readings AS ({INGEST_TEMPERATURE_SQL})
"""


def _get_table_feed(data_dir: str, table_name: str) -> Feed:
    # A streaming file source rejects a path to a single file, but accepts a glob that matches only that path.
    return Feed(table_path(data_dir, "{" + table_name + "}"))


def _copy_status(folder: Folder, data_dir: str) -> str:
    path = table_path(folder.path, "station_status")
    Table(folder.spark, path).replace(
        read_table(folder.spark, data_dir, "station_status")
    )
    return path


def _copy_history(folder: Folder, data_dir: str) -> str:
    path = table_path(folder.path, "station_average")
    history_df = stored_averages(read_table(folder.spark, data_dir, "station_average"))
    DailyTable(folder.spark, path).append(history_df, "initial")
    return path


def _copy_serving_tables(folder: Folder, data_dir: str) -> list[str]:
    return run_concurrently(
        folder.spark,
        [partial(copy, folder, data_dir) for copy in (_copy_status, _copy_history)],
    )


def _available_now_options(folder: Folder) -> RunOptions:
    return RunOptions((folder / "checkpoint").path, available_now=True)


def _build_upsert_sql(updates_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (is_new)
FROM (SELECT *, false AS is_new FROM station_status UNION ALL BY NAME SELECT *, true AS is_new FROM ({updates_sql}))
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY update_timestamp DESC, is_new DESC) = 1
"""


def monitor_feeds_to_topics(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Process the raw feeds and publish alerts, faults and averages. Returns one row per message."""
    folder = create_scratch_folder(spark, "monitor")
    outputs = MonitorOutputs(
        quarantine=(folder / "quarantine").path,
        status_feed=Feed((folder / "status-feed").path, "text"),
        average_feed=Feed((folder / "average-feed").path, "text"),
        journal=(folder / "journal").path,
    )
    monitor_backlog(
        *read_sensor_lines(spark, data_dir),
        outputs,
        (folder / "checkpoint").path,
        rules,
    )
    return Table(spark, outputs.journal).read()


MONITOR_FEEDS_TO_TOPICS_SQL = f"""
WITH {_READINGS_FROM_LINES_SQL}
SELECT if(device_status = 1, 'fault', 'alert') AS kind, seq, event_ts AS ts, station_id, group_id,
       concentration, latitude, longitude
FROM ({STATUS_EVENTS_SQL})
UNION ALL
SELECT 'average', seq, window_end, station_id, group_id, average, latitude, longitude FROM ({WINDOWS_SQL})
"""


def monitor_feeds_to_tables(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update copies of both serving tables from the raw feeds. Returns a summary row per station."""
    folder = create_scratch_folder(spark, "monitor")
    status_table, history_table = _copy_serving_tables(folder, data_dir)
    outputs = MonitorOutputs(
        (folder / "quarantine").path,
        status_table=status_table,
        history_table=history_table,
    )
    monitor_backlog(
        *read_sensor_lines(spark, data_dir),
        outputs,
        (folder / "checkpoint").path,
        rules,
    )
    history_stats_df = (
        read_table(spark, folder.path, "station_average")
        .groupBy("station_id")
        .agg(
            count("*").alias("average_rows"),
            F.max("update_timestamp").alias("last_average_ts"),
        )
    )
    status_df = read_table(spark, folder.path, "station_status")
    return status_df.join(history_stats_df, "station_id", "full").fillna(
        0, "average_rows"
    )


MONITOR_FEEDS_TO_TABLES_SQL = f"""
WITH {_READINGS_FROM_LINES_SQL},
history AS (SELECT station_id, count(*) AS average_rows, max(ts) AS last_average_ts
            FROM (SELECT station_id, update_timestamp AS ts FROM station_average
                  UNION ALL SELECT station_id, window_end FROM ({WINDOWS_SQL}))
            GROUP BY ALL)
SELECT * REPLACE (coalesce(average_rows, 0) AS average_rows)
FROM ({_build_upsert_sql(LATEST_STATUS_SQL)}) FULL JOIN history USING (station_id)
"""


def upsert_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the status message stream into a copy of the status table and return the updated table."""
    folder = create_scratch_folder(spark, "status-loader")
    feed = _get_table_feed(data_dir, "status_messages")
    path = _copy_status(folder, data_dir)
    loaders.start_status_loader(
        spark, feed, loaders.StatusStore(spark, path), _available_now_options(folder)
    ).wait()
    return read_table(spark, folder.path, "station_status")


_LAST_MESSAGES_SQL = f"""
SELECT * EXCLUDE (seq, event_ts) RENAME (received_at AS update_timestamp) FROM ({LOAD_STATUS_MESSAGES_SQL})
QUALIFY seq = max(seq) OVER (PARTITION BY station_id)
"""
UPSERT_STATION_STATUS_SQL = _build_upsert_sql(_LAST_MESSAGES_SQL)


def live_leak_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the map markers from the status message stream and return the latest published markers."""
    folder = create_scratch_folder(spark, "leak-map")
    feed = _get_table_feed(data_dir, "status_messages")
    status_path = _copy_status(folder, data_dir)
    markers_path = (folder / "markers").path
    loaders.start_status_loader(
        spark,
        feed,
        loaders.StatusStore(spark, status_path, markers_path),
        _available_now_options(folder),
    ).wait()
    return Table(spark, markers_path, "json").read()


LIVE_LEAK_MAP_SQL = build_markers_sql(f"({UPSERT_STATION_STATUS_SQL})")


def append_station_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the average message stream to a copy of the history table and return the updated table."""
    folder = create_scratch_folder(spark, "average-loader")
    feed = _get_table_feed(data_dir, "average_messages")
    table = DailyTable(spark, _copy_history(folder, data_dir))
    loaders.start_average_loader(
        spark, feed, table, _available_now_options(folder)
    ).wait()
    return read_table(spark, folder.path, "station_average")


APPEND_STATION_AVERAGE_SQL = f"""
SELECT * FROM station_average
UNION ALL
SELECT station_id, group_id, latitude, longitude, concentration, received_at FROM ({LOAD_AVERAGE_MESSAGES_SQL})
"""


def compact_average_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the average messages in micro-batches and compact the history. Returns a summary per station and day."""
    folder = create_scratch_folder(spark, "compaction")
    table = DailyTable(spark, _copy_history(folder, data_dir))
    replay = Replay(
        folder / "feed",
        {"average": read_table(spark, data_dir, "average_messages")},
        col("seq"),
    )
    replay.play(
        loaders.append_averages(
            replay.stream("average"), table, RunOptions((folder / "checkpoint").path)
        )
    )
    compact_history(table)
    return summarize_daily_history(read_table(spark, folder.path, "station_average"))


COMPACT_AVERAGE_HISTORY_SQL = f"""
SELECT station_id, make_timestamp(epoch_us(update_timestamp))::DATE AS day, count(*) AS points,
       count(DISTINCT (group_id, latitude, longitude, concentration, update_timestamp)) AS distinct_points,
       avg(concentration) FILTER (isfinite(concentration)) AS mean,
       min(update_timestamp) AS first_ts, max(update_timestamp) AS last_ts
FROM ({APPEND_STATION_AVERAGE_SQL}) GROUP BY ALL
"""


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    max_age_s: int = 10,
) -> DataFrame:
    """Stream the status and average feeds into copies of the serving tables and return the station overview."""
    folder = create_scratch_folder(spark, "dashboard")
    _copy_serving_tables(folder, data_dir)
    feeds = [
        _get_table_feed(data_dir, table)
        for table in ("status_messages", "average_messages")
    ]
    with loaders.start_dashboard_loaders(
        spark, *feeds, folder.path, _available_now_options(folder)
    ) as job:
        job.wait()
    serving_dfs = [
        read_table(spark, folder.path, name)
        for name in ("station_status", "station_average")
    ]
    return station_overview(*serving_dfs, as_of, max_age_s)


SERVE_DASHBOARD_SQL = f"""
WITH status AS ({UPSERT_STATION_STATUS_SQL}), history AS ({APPEND_STATION_AVERAGE_SQL}),
sites AS (WITH station_status AS (FROM status) {SITE_STATUS_SQL}),
series AS (WITH station_average AS (FROM history)
           SELECT station_id, count(*) AS points, last(concentration ORDER BY point_no) AS last_average
           FROM ({STATION_TIMESERIES_SQL}) GROUP BY ALL)
SELECT station_id, group_id, update_timestamp, state AS site_state,
       coalesce(alert_status = 1, false) AS leak, coalesce(device_status = 1, false) AS faulty,
       coalesce(epoch_us(update_timestamp) > epoch_us(max(update_timestamp) OVER ()) - 10000000, false) AS fresh,
       coalesce(points, 0) AS points, last_average
FROM status JOIN sites USING (group_id) FULL JOIN series USING (station_id)
"""


def archive_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw messages of all four feeds. Returns the archived volume per feed and minute."""
    folder = create_scratch_folder(spark, "archiver")
    feeds = {
        name: _get_table_feed(data_dir, table) for name, table in _FEED_TABLES.items()
    }
    archive_path = (folder / "messages").path
    loaders.start_archiver(
        spark, feeds, archive_path, _available_now_options(folder)
    ).wait()
    return archive_volume(loaders.read_message_archive(spark, archive_path))


_ALL_MESSAGES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, * FROM {table}" for feed, table in _FEED_TABLES.items()
)
ARCHIVE_RAW_FEEDS_SQL = f"""
SELECT feed, to_timestamp(floor(epoch(received_at) / 60) * 60) AS minute_start, count(*) AS messages,
       count(*) - count(line) AS null_lines, coalesce(sum(strlen(line)), 0)::BIGINT AS line_bytes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM ({_ALL_MESSAGES_SQL}) GROUP BY ALL
"""
