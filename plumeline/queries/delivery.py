"""Queries on out-of-order and duplicate readings, and on how they and the rule settings affect detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import lateness, redeliveries, what_if
from plumeline.queries.calibration import CALIBRATED_READINGS_SQL
from plumeline.queries.leaks import LEAK_ALERTS_SQL, MARKED_WARNINGS_SQL
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.sources.tables import read_archive, read_table

BOTH_FEEDS_SQL = """
SELECT 'methane' AS feed, * FROM methane_readings
UNION ALL BY NAME SELECT 'temperature' AS feed, * FROM temperature_readings
"""
DELAYS_SQL = f"""
SELECT *, max(epoch(event_ts)) OVER (PARTITION BY feed ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest,
       greatest(highest - epoch(event_ts), 0)::BIGINT AS delay
FROM ({BOTH_FEEDS_SQL})
"""


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the methane readings, keeping the first delivery of each."""
    return redeliveries.drop_redeliveries(
        read_table(spark, data_dir, "methane_readings")
    )


DROP_REDELIVERIES_SQL = """
SELECT *, count(*) OVER w AS copies FROM methane_readings
WINDOW w AS (PARTITION BY station_id, event_ts, concentration) QUALIFY seq = min(seq) OVER w
"""


def lateness_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return out-of-order and late (10 s or more) reading counts and the maximum delay per feed and station."""
    return lateness.lateness_audit(
        lateness.union_feeds(*read_archive(spark, data_dir)), rules
    )


LATENESS_AUDIT_SQL = f"""
SELECT feed, station_id, count(*) AS readings, count(*) FILTER (delay > 0) AS out_of_order,
       count(*) FILTER (delay >= 10) AS late, max(delay) AS max_delay_s
FROM ({DELAYS_SQL}) GROUP BY ALL
"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each candidate watermark delay would drop."""
    return lateness.sweep_watermark_delays(
        lateness.union_feeds(*read_archive(spark, data_dir))
    )


WATERMARK_DELAY_SWEEP_SQL = f"""
SELECT feed, bound_s, count(*) AS readings, count(*) FILTER (delay >= bound_s) AS dropped,
       dropped / readings AS dropped_share, count(DISTINCT station_id) FILTER (delay >= bound_s) AS stations_hit
FROM (SELECT *, unnest([2, 5, 10, 20, 30, 60, 300]) AS bound_s FROM ({DELAYS_SQL})) GROUP BY feed, bound_s
"""


def threshold_backtest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest warning and alert counts on the archive over a grid of thresholds and time windows."""
    return what_if.threshold_backtest(*read_archive(spark, data_dir), rules)


THRESHOLD_BACKTEST_SQL = f"""
WITH settings AS (SELECT threshold, unnest([10, 20, 40]) AS within_s
                  FROM (SELECT unnest([3000, 4000, 5000, 7500, 10000]) AS threshold)),
pairs AS (SELECT *, lag(calibrated) OVER w AS before, s - lag(s) OVER w AS gap FROM ({CALIBRATED_READINGS_SQL})
          WINDOW w AS (PARTITION BY station_id ORDER BY s, seq)),
warnings AS (SELECT *, lag(station_id) OVER w <> station_id AND s - lag(s) OVER w < within_s AS is_alert
             FROM settings LEFT JOIN pairs ON calibrated > threshold AND before > threshold AND gap < within_s
             WINDOW w AS (PARTITION BY threshold, within_s, group_id ORDER BY s, seq))
SELECT threshold, within_s, count(seq) AS warnings, count(*) FILTER (is_alert) AS alerts,
       count(DISTINCT group_id) FILTER (is_alert) AS alerted_groups
FROM warnings GROUP BY ALL
"""


def redelivery_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare warning and alert counts per site before and after deduplication."""
    return what_if.redelivery_impact(*read_archive(spark, data_dir), rules)


REDELIVERY_IMPACT_SQL = f"""
WITH originals AS ({DROP_REDELIVERIES_SQL})
SELECT group_id, count(*) FILTER (NOT deduped) AS warnings, count(*) FILTER (NOT deduped AND is_alert) AS alerts,
       count(*) FILTER (deduped) AS warnings_deduped, count(*) FILTER (deduped AND is_alert) AS alerts_deduped
FROM (SELECT group_id, is_alert, false AS deduped FROM ({MARKED_WARNINGS_SQL})
      UNION ALL
      (WITH methane_readings AS (FROM originals) SELECT group_id, is_alert, true FROM ({MARKED_WARNINGS_SQL})))
GROUP BY ALL
"""


def late_data_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the missed and spurious alerts per site when late rows are dropped."""
    return what_if.late_data_impact(*read_archive(spark, data_dir), rules)


LATE_DATA_IMPACT_SQL = f"""
WITH timely AS (SELECT * FROM ({DELAYS_SQL}) WHERE delay < 10),
live AS (WITH methane_readings AS (FROM timely WHERE feed = 'methane'),
              temperature_readings AS (FROM timely WHERE feed = 'temperature')
         {LEAK_ALERTS_SQL})
SELECT coalesce(a.group_id, b.group_id) AS group_id, count(a.seq) AS full_alerts, count(b.seq) AS live_alerts,
       count(*) FILTER (b.seq IS NULL) AS missed, count(*) FILTER (a.seq IS NULL) AS spurious
FROM ({LEAK_ALERTS_SQL}) a FULL JOIN live b ON a.seq = b.seq GROUP BY ALL
"""
