"""Batch queries for sensor fault detection and agreement between collocated sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.operators import faults, peers
from plumeline.operators.calibration import calibrate, calibrate_and_materialize
from plumeline.operators.screening import ArchiveDetections
from plumeline.plans import exports
from plumeline.queries.averages import OWN_BASELINES_SQL, PEER_BASELINES_SQL
from plumeline.queries.calibration import CALIBRATED_READINGS_SQL
from plumeline.queries.leaks import LEAK_ALERTS_SQL
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize, create_scratch_folder
from plumeline.sources.tables import read_archive

_IS_SUSPECT_SQL = (
    "baseline IS NOT NULL AND (calibrated < 0 OR calibrated > 5 * baseline)"
)


def _build_faults_sql(baselines_sql: str) -> str:
    return f"""
SELECT *, lead(event_ts, 9) OVER w AS detected_ts, lead(seq, 9) OVER w AS detected_seq
FROM ({baselines_sql}) WHERE {_IS_SUSPECT_SQL} WINDOW w AS (PARTITION BY station_id ORDER BY event_ts, seq)
QUALIFY lead(s, 9) OVER w - s < 60
"""


def suspect_readings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the readings that are negative or above five times their station's rolling average."""
    return (
        ArchiveDetections(*read_archive(spark, data_dir), rules)
        .suspects()
        .drop("latitude", "longitude")
    )


SUSPECT_READINGS_SQL = f"""
SELECT seq, station_id, group_id, event_ts, calibrated, baseline, if(calibrated < 0, 'negative', 'high') AS reason
FROM ({OWN_BASELINES_SQL}) WHERE {_IS_SUSPECT_SQL}
"""


def faulty_sensors(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect sensor faults, defined as ten suspect readings from one station within 60 s."""
    return ArchiveDetections(*read_archive(spark, data_dir), rules).faults()


FAULTY_SENSORS_SQL = f"""
SELECT seq, station_id, group_id, event_ts, calibrated, latitude, longitude, detected_ts, detected_seq
FROM ({_build_faults_sql(OWN_BASELINES_SQL)})
"""


def peer_faulty_sensors(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect sensor faults using the average of the collocated stations as the baseline."""
    calibrated = calibrate_and_materialize(*read_archive(spark, data_dir), rules)
    return faults.detect_peer_faults(calibrated, rules).drop("latitude", "longitude")


PEER_FAULTY_SENSORS_SQL = f"""
SELECT seq, station_id, group_id, event_ts, calibrated, baseline AS peer_baseline, detected_ts, detected_seq
FROM ({_build_faults_sql(PEER_BASELINES_SQL)})
"""


def fault_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge each station's overlapping faults into one maintenance record per episode."""
    return faults.merge_fault_episodes(faulty_sensors(spark, data_dir, rules))


FAULT_EPISODES_SQL = f"""
WITH faults AS ({FAULTY_SENSORS_SQL}),
starts AS (SELECT DISTINCT station_id, event_ts AS started_at FROM faults f
           WHERE NOT EXISTS (FROM faults o WHERE o.station_id = f.station_id
                             AND o.event_ts < f.event_ts AND o.detected_ts >= f.event_ts))
SELECT f.station_id, started_at, min(detected_ts) AS first_detected_at, max(detected_ts) AS ended_at,
       count(*) AS faults
FROM faults f ASOF JOIN starts e ON f.station_id = e.station_id AND f.event_ts >= e.started_at GROUP BY ALL
"""


def alerts_during_faults(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each leak alert with flags for whether its two sensors were faulty at the time."""
    detections = ArchiveDetections(*read_archive(spark, data_dir), rules)
    return faults.alerts_during_faults(
        detections.alerts(),
        materialize(faults.merge_fault_episodes(detections.faults())),
    )


ALERTS_DURING_FAULTS_SQL = f"""
WITH faults AS ({FAULTY_SENSORS_SQL})
SELECT seq, station_id, previous_station_id, group_id, event_ts,
       EXISTS (FROM faults f WHERE f.station_id = a.station_id
               AND a.event_ts BETWEEN f.event_ts AND f.detected_ts) AS station_faulty,
       EXISTS (FROM faults f WHERE f.station_id = a.previous_station_id
               AND a.event_ts BETWEEN f.event_ts AND f.detected_ts) AS previous_faulty
FROM ({LEAK_ALERTS_SQL}) a
"""


def collocated_agreement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write readings that disagree with collocated sensors separately from the rest, and return the union."""
    calibrated = calibrate_and_materialize(*read_archive(spark, data_dir), rules)
    accepted, discarded = exports.write_agreement(
        calibrated, create_scratch_folder(spark, "agreement").path, rules
    )
    return accepted.unionByName(discarded)


def build_peer_means_sql(condition: str) -> str:
    """Build SQL that filters calibrated readings by `condition`, then adds each row's `peer_mean` for its time slot."""
    return f"""
WITH readings AS (SELECT *, floor(s / 20) AS slot FROM ({CALIBRATED_READINGS_SQL}) WHERE {condition})
SELECT *, (SELECT avg(o.calibrated) FROM readings o
           WHERE o.group_id = r.group_id AND o.slot = r.slot AND o.station_id <> r.station_id) AS peer_mean
FROM readings r
"""


COLLOCATED_AGREEMENT_SQL = f"""
SELECT seq, station_id, group_id, event_ts, calibrated, peer_mean,
       CASE WHEN peer_mean IS NULL THEN 'alone'
            WHEN abs(calibrated - peer_mean) <= 0.25 * abs(peer_mean) THEN 'agreed'
            ELSE 'discarded' END AS verdict
FROM ({build_peer_means_sql("true")})
"""


def pair_agreement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the bias, RMSE and correlation for each pair of collocated sensors."""
    return peers.pair_agreement(calibrate(*read_archive(spark, data_dir), rules), rules)


PAIR_AGREEMENT_SQL = f"""
WITH means AS (SELECT group_id, station_id, floor(s / 20) AS slot, avg(calibrated) AS mean
               FROM ({CALIBRATED_READINGS_SQL}) GROUP BY ALL)
SELECT group_id, a.station_id AS station_a, b.station_id AS station_b, count(*) AS slots,
       avg(a.mean - b.mean) AS bias, sqrt(avg((a.mean - b.mean) ** 2)) AS rmse,
       if(count(*) >= 3 AND stddev_pop(a.mean) > 1e-9 AND stddev_pop(b.mean) > 1e-9,
          corr(a.mean, b.mean), NULL) AS correlation
FROM means a JOIN means b USING (group_id, slot) WHERE a.station_id < b.station_id GROUP BY ALL
"""
