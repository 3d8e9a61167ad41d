"""Queries for rolling averages and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import averages
from plumeline.operators.calibration import calibrate, calibrate_and_materialize
from plumeline.plans import exports, repairs
from plumeline.queries.calibration import CALIBRATED_READINGS_SQL
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize, create_scratch_folder
from plumeline.sinks.tables import DailyTable
from plumeline.sources.feeds import Feed
from plumeline.sources.tables import read_archive

_WINDOW_MEMBERS_SQL = f"""
SELECT *, to_timestamp(floor(s / 5) * 5 + unnest(range(5, 65, 5))) AS window_end FROM ({CALIBRATED_READINGS_SQL})
"""
WINDOWS_SQL = f"""
SELECT station_id, window_end, count(*) AS n, sum(calibrated) AS total, avg(calibrated) AS average,
       unnest(max(struct_pack(event_ts, seq, group_id, latitude, longitude)))
FROM ({_WINDOW_MEMBERS_SQL}) GROUP BY station_id, window_end
"""


def sliding_average(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each station's mean calibrated value over a 60 s window that slides every 5 s."""
    return averages.sliding_average(
        calibrate(*read_archive(spark, data_dir), rules), rules
    )


SLIDING_AVERAGE_SQL = f"""
SELECT station_id, window_end, to_timestamp(epoch(window_end) - 60) AS window_start, group_id, latitude,
       longitude, n, total, average
FROM ({WINDOWS_SQL})
"""


def latest_baselines(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest rolling average for each station in each group."""
    return averages.latest_baselines(sliding_average(spark, data_dir, rules))


LATEST_BASELINES_SQL = f"""
SELECT group_id, station_id, window_end, n, average AS baseline FROM ({WINDOWS_SQL})
QUALIFY window_end = max(window_end) OVER (PARTITION BY group_id, station_id)
"""


def asof_baseline(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """As-of join each calibrated reading to its station's latest completed rolling average."""
    calibrated = calibrate_and_materialize(*read_archive(spark, data_dir), rules)
    baselines = averages.compute_station_baselines(
        averages.aggregate_to_panes(calibrated, rules), rules
    )
    joined = averages.with_baseline(calibrated, baselines, rules)
    return joined.select(
        "seq", "station_id", "event_ts", "calibrated", "baseline", "baseline_end"
    )


OWN_BASELINES_SQL = f"""
SELECT c.*, w.average AS baseline, w.window_end AS baseline_end
FROM ({CALIBRATED_READINGS_SQL}) c
ASOF LEFT JOIN ({WINDOWS_SQL}) w ON c.station_id = w.station_id AND c.event_ts >= w.window_end
"""
ASOF_BASELINE_SQL = f"""
SELECT seq, station_id, event_ts, calibrated, baseline, baseline_end FROM ({OWN_BASELINES_SQL})
"""


def peer_baseline(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """As-of join each calibrated reading to the latest rolling average of the other stations at its site."""
    calibrated = calibrate_and_materialize(*read_archive(spark, data_dir), rules)
    baselines = averages.compute_peer_baselines(
        averages.aggregate_to_panes(calibrated, rules), rules
    )
    joined = averages.with_baseline(calibrated, baselines, rules)
    return joined.withColumnRenamed("baseline", "peer_baseline").select(
        "seq", "station_id", "event_ts", "calibrated", "peer_baseline", "baseline_end"
    )


PEER_BASELINES_SQL = f"""
WITH windows AS ({WINDOWS_SQL}),
shared AS (SELECT own.station_id, own.window_end, sum(peer.total) / sum(peer.n) AS baseline
           FROM windows own JOIN windows peer USING (group_id, window_end)
           WHERE own.station_id <> peer.station_id GROUP BY ALL)
SELECT c.*, w.baseline, w.window_end AS baseline_end
FROM ({CALIBRATED_READINGS_SQL}) c
ASOF LEFT JOIN shared w ON c.station_id = w.station_id AND c.event_ts >= w.window_end
"""
PEER_BASELINE_SQL = f"""
SELECT seq, station_id, event_ts, calibrated, baseline AS peer_baseline, baseline_end
FROM ({PEER_BASELINES_SQL})
"""


def merge_late_averages(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the averages of on-time readings, then merge in late readings and return the affected windows."""
    calibrated = calibrate_and_materialize(
        *read_archive(spark, data_dir), rules, "received_at"
    )
    table = DailyTable(spark, create_scratch_folder(spark, "averages").path)
    repairs.write_on_time_averages(calibrated, table, rules)
    return repairs.repair_averages(calibrated, table, rules)


MERGE_LATE_AVERAGES_SQL = f"""
SELECT station_id, window_end, count(timely) AS n_before, avg(timely) AS average_before,
       count(*) AS n, avg(calibrated) AS average
FROM (SELECT *, if(epoch_us(received_at) - epoch_us(event_ts) < 10000000, calibrated, NULL) AS timely
      FROM ({_WINDOW_MEMBERS_SQL}))
GROUP BY station_id, window_end HAVING n > n_before
"""


def average_sink(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the rolling averages as text messages, and return each with its message."""
    feed = Feed(create_scratch_folder(spark, "average-feed").path, "text")
    rolling_averages = materialize(
        sliding_average(spark, data_dir, rules).drop("window_start", "n", "total")
    )
    published = exports.publish_averages(rolling_averages, feed, "archive")
    return published.select(
        "station_id", "window_end", "group_id", "average", "message"
    )
