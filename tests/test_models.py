import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, unix_seconds, when

from plumeline.functions.geo import EARTH_RADIUS_M
from plumeline.models import (
    fault_classifier,
    forecast,
    leak_sources,
    profiles,
    sensor_fits,
)
from plumeline.models.background import sigma_clipped_background
from plumeline.operators import incidents, leaks
from plumeline.operators.calibration import calibrate
from plumeline.queries import estimates
from plumeline.queries.calibration import CALIBRATED_READINGS_SQL
from plumeline.queries.delivery import BOTH_FEEDS_SQL
from plumeline.schemas import INSPECTIONS
from plumeline.sources.tables import read_archive, read_table
from tests.compare import run_sql
from tests.rows import at, calibrated, create_df, methane, reading, temperature, values


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def test_approx_quantiles_are_within_rank_error_tolerance(spark, sample_dir):
    exact = run_sql(
        f"SELECT *, make_timestamp(s * 1000000)::DATE AS day FROM ({CALIBRATED_READINGS_SQL})",
        sample_dir,
    )
    values_by_site_day = {
        key: np.sort(rows["calibrated"])
        for key, rows in exact.to_pandas().groupby(["group_id", "day"])
    }
    for row in estimates.approx_site_quantiles(spark, sample_dir).collect():
        sorted_values = values_by_site_day.pop((row.group_id, row.day))
        assert row.n == len(sorted_values)
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.005 * row.n + 1
    assert not values_by_site_day


def test_approx_active_stations_are_close_to_exact_counts(spark, sample_dir):
    exact = run_sql(
        f"""SELECT grain, epoch(date_trunc(grain, make_timestamp(epoch_us(event_ts))))::BIGINT AS start,
                   count(*) AS n, count(DISTINCT station_id) AS stations, count(DISTINCT group_id) AS sites
            FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM ({BOTH_FEEDS_SQL}))
            GROUP BY ALL ORDER BY ALL""",
        sample_dir,
    ).to_pylist()
    result = estimates.approx_active_stations(spark, sample_dir).withColumn(
        "start", unix_seconds("period_start")
    )
    assert values(result, "grain", "start", "readings", "stations", "sites") == [
        (
            row["grain"],
            row["start"],
            row["n"],
            *(pytest.approx(row[c], rel=0.05, abs=2) for c in ("stations", "sites")),
        )
        for row in exact
    ]


def test_finds_heavy_hitters_when_station_count_exceeds_sketch_capacity(
    spark, tmp_path
):
    station_id = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") % 250 == 1, -2)
        .otherwise(col("id") % 30_011)
    )
    readings = spark.range(200_000).select(
        station_id.alias("station_id"), lit(at(0)).alias("received_at")
    )
    readings.write.parquet(str(tmp_path / "methane_readings.parquet"))
    result = values(
        estimates.approx_chatty_stations(spark, str(tmp_path)),
        "station_id",
        "total",
        "readings",
    )
    assert result == [(-1, 200_000, pytest.approx(2000, abs=200))]


def test_sigma_clipping_matches_numpy_reference(spark):
    rng = random.Random(5)
    noisy = [(0, 0, rng.gauss(2000, 10)) for _ in range(300)] + [
        (0, 0, spike) for spike in (2100, 4000, -1e6)
    ]
    single_outlier = [(1, 0, 0.1)] * 30 + [(1, 0, 50)]
    exactly_three_sigma = [(2, 0, 0.1)] * 9 + [(2, 0, 0.7)]
    readings = calibrated(
        spark, noisy + single_outlier + exactly_three_sigma + [(3, 0, 7)]
    )
    clipped = sigma_clipped_background(readings)
    assert values(clipped, "station_id", "readings", "kept")[1:] == [
        (1, 31, 30),
        (2, 10, 10),
        (3, 1, 1),
    ]
    inliers = np.array([value for *_, value in noisy])
    while not (inlier_mask := abs(inliers - inliers.mean()) <= 3 * inliers.std()).all():
        inliers = inliers[inlier_mask]
    assert values(clipped, *clipped.columns)[0] == pytest.approx(
        (0, 303, len(inliers), inliers.mean(), inliers.std())
    )


def test_temperature_response_recovers_coefficients_and_requires_varying_temperatures(
    spark,
):
    temperature_rows = [
        (station, 10 * step, 20 + step * (station == 0))
        for station in (0, 2)
        for step in range(12)
    ]
    readings = methane(
        spark,
        [
            (station, second, 1700 - 3 * value)
            for station, second, value in temperature_rows
        ],
    )
    fits = sensor_fits.temperature_response(
        calibrate(readings, temperature(spark, temperature_rows))
    )
    assert values(fits, *fits.columns) == [
        pytest.approx((0, 12, -3, 1700, 1)),
        (2, 12, None, None, None),
    ]


def test_peer_calibration_recovers_gain_and_temperature_coefficient(spark):
    rng = random.Random(4)
    samples = [
        (20 * slot, rng.uniform(1500, 1900), rng.uniform(0, 40)) for slot in range(15)
    ]
    station_rows = [(0, second, raw) for second, raw, _ in samples]
    peer_rows = [(1, second, 1.1 * raw + 3 * temp) for second, raw, temp in samples]
    readings = calibrate(
        methane(spark, station_rows + peer_rows),
        temperature(spark, [(0, s, temp) for s, _, temp in samples]),
    )
    fits = sensor_fits.peer_calibration(readings)
    assert values(fits, *fits.columns) == [pytest.approx((0, 15, 1.1, 3, 0), abs=1e-8)]


def test_sensor_drift_recovers_slope_and_requires_one_hour_of_readings(spark):
    seconds = [0, 7, 3600, 3611, 86_400]
    drifting = [(0, second, 2000 + 48 * second / 86_400) for second in seconds] + [
        (1, s, 2000) for s in seconds
    ]
    short_history = [
        (station, second, 2000) for station in (2, 3) for second in (0, 3599)
    ]
    drifts = values(
        sensor_fits.sensor_drift(calibrated(spark, drifting + short_history)),
        "station_id",
        "drift_per_day",
    )
    assert drifts == [
        (0, pytest.approx(48)),
        (1, pytest.approx(-48)),
        (2, None),
        (3, None),
    ]


def test_forecast_beats_naive_baseline_on_held_out_day(spark, sample_dir):
    result = estimates.forecast_station_level(spark, sample_dir).toArrow().to_pandas()
    assert len(result) > 1000 and np.isfinite(result.forecast).all()
    assert (result.forecast - result.actual).abs().median() <= 0.95 * (
        result.previous - result.actual
    ).abs().median()


def test_forecast_requires_three_consecutive_slots_and_works_without_training_data(
    spark,
):
    rows = [
        (0, 20 * slot, level)
        for slot, level in {0: 10, 1: 20, 2: 60, 3: 5, 5: 1, 6: 1, 7: 1}.items()
    ]
    result = forecast.forecast_last_day(calibrated(spark, rows))
    assert values(result, "slot_start", "actual", "previous", "forecast") == [
        (60, 5, 60, pytest.approx(30))
    ]


def test_clusters_are_compact_and_assign_stations_to_nearest_centroid(
    spark, sample_dir
):
    stations = (
        estimates.cluster_station_profiles(spark, sample_dir).toArrow().to_pandas()
    )
    features = stations[["mean", "spread", "negative_share", "high_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(stations.cluster).mean()
    sq_dist_to_all = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    sq_dist_to_assigned = (
        (scaled.to_numpy() - centroids.loc[stations.cluster].to_numpy()) ** 2
    ).sum(axis=1)
    assert set(stations.cluster) == set(range(5))
    assert np.mean(sq_dist_to_assigned <= sq_dist_to_all.min(axis=1) + 1e-9) >= 0.98
    assert sq_dist_to_assigned.sum() <= (scaled.to_numpy() ** 2).sum() / 3


def test_clustering_separates_extreme_values_of_different_magnitudes(spark):
    readings = calibrated(
        spark,
        [
            (station, 0, value)
            for station, value in enumerate([1, 2, 5e200, 5.1e200, 1e201])
        ],
    )
    result = values(
        profiles.cluster_profiles(
            profiles.build_station_profiles(readings), clusters=3
        ),
        "station_id",
        "cluster",
    )
    clusters = [cluster for _, cluster in result]
    assert (
        clusters[0] == clusters[1]
        and clusters[2] == clusters[3]
        and len(set(clusters)) == 3
    )


def test_fault_classifier_ranks_faulty_stations_higher_on_test_split(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = fault_classifier.score_stations(
        *read_archive(spark, data_dir), read_table(spark, data_dir, "inspections")
    )
    stations = scores.stations.toArrow().to_pandas()
    held_out = stations[stations.split == "test"]
    faulty, healthy = (
        held_out.fault_score[held_out.label == label].to_numpy()
        for label in (True, False)
    )
    assert stations.fault_score.between(0, 1).all()
    assert scores.test_auc == pytest.approx(
        (np.sign(faulty[:, None] - healthy).mean() + 1) / 2
    )
    assert scores.test_auc >= 0.75


def test_labels_use_latest_non_null_inspection_result_for_known_stations(spark):
    day_s = 86_400
    outcomes = [
        (0, 0, True),
        (0, 5, False),
        (0, day_s, None),
        (1, day_s, False),
        (1, day_s, True),
        (99, 2 * day_s, True),
    ]
    inspections = [
        {
            "inspection_id": inspection_id,
            "station_id": station,
            "inspected_at": at(second),
            "faulty": faulty,
        }
        for inspection_id, (station, second, faulty) in enumerate(outcomes)
    ]
    readings = methane(spark, [(0, 0, 1800), (1, 0, 1800), (2, 0, None)])
    scores = fault_classifier.score_stations(
        readings, temperature(spark), create_df(spark, INSPECTIONS, inspections)
    )
    expected = [
        (0, False, "train", 0.5),
        (1, True, "test", 0.5),
        (2, None, "unlabeled", 0.5),
    ]
    assert values(scores.stations, *scores.stations.columns) == expected
    assert scores.test_auc is None


def offset_to_lat_lon(east_m, north_m):
    parallel_radius_m = EARTH_RADIUS_M * math.cos(math.radians(34.8))
    return 34.8 + math.degrees(north_m / EARTH_RADIUS_M), math.degrees(
        east_m / parallel_radius_m
    )


def test_locates_single_leak_source_from_alerts_at_multiple_sites(spark):
    rng = random.Random(2)
    east_m, north_m, strength = 80.0, -45.0, 15_000.0
    rows = []
    for site, (east, north) in enumerate(
        (x, y) for x in range(-600, 601, 300) for y in range(-600, 601, 300)
    ):
        excess = strength / (
            1 + (math.dist((east, north), (east_m, north_m)) / 150) ** 2
        )
        position = dict(zip(("latitude", "longitude"), offset_to_lat_lon(east, north)))
        rows += [
            reading(
                station,
                second,
                rng.gauss(2000, 20) + excess * (120 <= second < 180),
                **position,
            )
            for station in (2 * site, 2 * site + 1)
            for second in range(0, 300, 5)
        ]
    readings = calibrate(methane(spark, rows), temperature(spark))
    incidents_df = incidents.build_leak_incidents(
        leaks.leak_alerts(leaks.leak_warnings(readings))
    )
    assert incidents_df.count() > 1
    [source] = leak_sources.locate_leak_sources(readings, incidents_df).collect()
    assert (source.latitude, source.longitude) == pytest.approx(
        offset_to_lat_lon(east_m, north_m), abs=2e-4
    )
    assert source.strength == pytest.approx(strength, rel=0.05)
    assert source.explained > 0.99
