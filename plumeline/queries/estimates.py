"""Queries based on approximate aggregations and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.models import (
    background,
    forecast,
    leak_rates,
    leak_sources,
    profiles,
    sensor_fits,
)
from plumeline.operators import incidents, leaks, screening, traffic
from plumeline.operators.calibration import calibrate
from plumeline.operators.lateness import union_feeds
from plumeline.plans.fault_scores import write_fault_scores
from plumeline.queries.calibration import CALIBRATED_READINGS_SQL
from plumeline.queries.faults import build_peer_means_sql
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize, create_scratch_folder
from plumeline.sources.tables import read_archive, read_table

_CLEAN_AIR_SQL = build_peer_means_sql("calibrated BETWEEN 0 AND 5000")


def approx_site_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and upper percentiles of calibrated methane per site and day."""
    return traffic.estimate_site_quantiles(
        calibrate(*read_archive(spark, data_dir), rules)
    )


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of reporting sensors and sites per minute, hour and day."""
    return traffic.estimate_active_stations(union_feeds(*read_archive(spark, data_dir)))


def approx_chatty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter sensors in the methane feed, with approximate counts per hour."""
    return traffic.find_heavy_hitter_stations(
        read_table(spark, data_dir, "methane_readings")
    )


def clipped_background(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each station's background methane level and noise by iterative sigma clipping."""
    return background.sigma_clipped_background(
        calibrate(*read_archive(spark, data_dir), rules)
    )


CLIPPED_BACKGROUND_SQL = f"""
WITH RECURSIVE passes(station_id, readings, kept) AS (
    SELECT station_id, count(*), list(calibrated) FROM ({CALIBRATED_READINGS_SQL}) GROUP BY station_id
    UNION
    SELECT station_id, readings, [v FOR v IN kept IF abs(v - mean) <= 3 * spread + 1e-9]
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS spread FROM passes))
SELECT station_id, readings, len(kept) AS kept, list_avg(kept) AS background, list_stddev_pop(kept) AS spread
FROM passes QUALIFY len(passes.kept) = min(len(passes.kept)) OVER (PARTITION BY station_id)
"""


def fit_temperature_response(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit a linear regression of raw methane concentration on temperature for each sensor."""
    return sensor_fits.temperature_response(
        calibrate(*read_archive(spark, data_dir), rules), rules
    )


FIT_TEMPERATURE_RESPONSE_SQL = f"""
SELECT station_id, count(*) AS n,
       if(n >= 10 AND count(DISTINCT temperature) > 1, regr_slope(concentration, temperature), NULL) AS slope,
       if(slope IS NOT NULL, regr_intercept(concentration, temperature), NULL) AS intercept,
       if(slope IS NOT NULL AND count(DISTINCT concentration) > 1,
          regr_r2(concentration, temperature), NULL) AS r2
FROM ({CALIBRATED_READINGS_SQL}) WHERE s - epoch(temperature_ts) <= 60 AND concentration BETWEEN 0 AND 5000
GROUP BY station_id
"""


def fit_peer_calibration(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit each sensor's gain and temperature coefficient against the mean of its collocated peers."""
    return sensor_fits.peer_calibration(
        calibrate(*read_archive(spark, data_dir), rules), rules
    )


FIT_PEER_CALIBRATION_SQL = f"""
WITH samples AS (SELECT station_id, concentration AS c, temperature AS t, peer_mean AS y FROM ({_CLEAN_AIR_SQL})
                 WHERE temperature IS NOT NULL AND peer_mean IS NOT NULL),
sums AS (SELECT station_id, count(*) AS n, sum(c * c) AS cc, sum(t * t) AS tt, sum(c * t) AS ct,
                sum(c * y) AS cy, sum(t * y) AS ty
         FROM samples GROUP BY ALL),
fits AS (SELECT *, if(n >= 10 AND cc * tt > 0 AND ct * ct <= 0.999999 * cc * tt, cc * tt - ct * ct, NULL) AS d,
                (cy * tt - ty * ct) / d AS gain, (ty * cc - cy * ct) / d AS temp_coeff
         FROM sums)
SELECT station_id, n, gain, temp_coeff, sqrt(avg((gain * c + temp_coeff * t - y) ** 2)) AS rmse
FROM samples JOIN fits USING (station_id) GROUP BY ALL
"""


def fit_sensor_drift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each sensor's drift rate relative to its collocated peers."""
    return sensor_fits.sensor_drift(
        calibrate(*read_archive(spark, data_dir), rules), rules
    )


FIT_SENSOR_DRIFT_SQL = f"""
SELECT station_id, count(*) AS n, avg(calibrated - peer_mean) AS mean_offset,
       if(max(s) - min(s) >= 3600, regr_slope(calibrated - peer_mean, s) * 86400, NULL) AS drift_per_day
FROM ({_CLEAN_AIR_SQL}) WHERE peer_mean IS NOT NULL GROUP BY station_id
"""


def forecast_station_level(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast each station's level for the next 20 s throughout the last day, training on earlier days."""
    return forecast.forecast_last_day(
        calibrate(*read_archive(spark, data_dir), rules), rules
    )


def cluster_station_profiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster the stations into five groups with similar behavior."""
    calibrated = calibrate(*read_archive(spark, data_dir), rules)
    return profiles.cluster_profiles(profiles.build_station_profiles(calibrated, rules))


def classify_faulty_stations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train a classifier on inspections, and write each station's fault probability and the test-set metrics."""
    return write_fault_scores(
        spark, data_dir, create_scratch_folder(spark, "fault-scores").path, rules
    )


def _load_readings_and_incidents(
    spark: SparkSession, data_dir: str, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    calibrated, warnings = screening.calibrate_and_detect_warnings(
        *read_archive(spark, data_dir), rules
    )
    return calibrated, incidents.build_leak_incidents(
        materialize(leaks.leak_alerts(warnings, rules)), rules
    )


def locate_leak_sources(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each leak's location and emission strength from nearby sensor readings."""
    return leak_sources.locate_leak_sources(
        *_load_readings_and_incidents(spark, data_dir, rules), rules=rules
    )


def quantify_leaks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each leak's source and emission rate in kg/h, using wind data and a model fitted to drone surveys."""
    wind, surveys = (
        read_table(spark, data_dir, name) for name in ("wind_readings", "leak_surveys")
    )
    features = leak_rates.build_leak_features(
        *_load_readings_and_incidents(spark, data_dir, rules), wind, rules=rules
    )
    return leak_rates.quantify_leaks(
        features, leak_rates.fit_rate_model(features, surveys)
    )
