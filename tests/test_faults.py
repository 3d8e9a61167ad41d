import pytest
from pyspark.sql.functions import col

from plumeline.functions.clock import add_seconds
from plumeline.operators import faults
from tests.rows import HIGH_CONCENTRATION, calibrated, values

CLEAN_START = [(0, 1800)]


def negative_readings_at(*seconds):
    return [(second, -1) for second in seconds]


def step_change_readings(level):
    return [(second, 100 if second < 60 else level) for second in range(70)]


CASES = {
    "overlapping": (
        CLEAN_START + negative_readings_at(*range(5, 16)),
        [(5, 14), (6, 15)],
    ),
    "not-adjacent": (
        CLEAN_START + [(s, -1 if s % 2 else 1800) for s in range(5, 24)],
        [(5, 23)],
    ),
    "span-of-59": (CLEAN_START + negative_readings_at(*range(5, 14), 64), [(5, 64)]),
    "span-of-60": (CLEAN_START + negative_readings_at(*range(5, 14), 65), []),
    "no-baseline-yet": (negative_readings_at(*range(5), *range(5)), []),
    "tenfold-step": (step_change_readings(1000), [(60, 69)]),
    "step-absorbed-by-the-baseline": (step_change_readings(600), []),
}


@pytest.mark.parametrize("case", CASES)
def test_detects_fault_after_ten_suspect_readings_within_a_minute(spark, case):
    series, expected = CASES[case]
    faults_df = faults.detect_faults(
        calibrated(spark, [(0, *point) for point in series])
    )
    assert values(faults_df, "event_ts", "detected_ts") == expected


def test_constant_high_bias_is_detected_only_by_peer_comparison(spark):
    readings = calibrated(
        spark,
        [
            (station, s, level)
            for s in range(15)
            for station, level in ((0, 20000), (1, 2000))
        ],
    )
    assert faults.detect_faults(readings).isEmpty()
    assert values(
        faults.detect_peer_faults(readings), "station_id", "event_ts", "peer_baseline"
    ) == [(0, 5, 2000)]


def make_faults_with_70s_delay(spark, start_seconds):
    faults_df = calibrated(spark, [(0, start, -1) for start in start_seconds])
    return faults_df.withColumn("detected_ts", add_seconds("event_ts", 70))


def test_merges_overlapping_or_touching_faults_into_one_episode(spark):
    episodes = faults.merge_fault_episodes(
        make_faults_with_70s_delay(spark, [0, 0, 70, 141])
    )
    assert values(episodes, *episodes.columns) == [
        (0, 0, 70, 140, 3),
        (0, 141, 211, 211, 1),
    ]


def test_flags_alerts_within_inclusive_fault_episode_bounds(spark):
    episodes = faults.merge_fault_episodes(make_faults_with_70s_delay(spark, [55, 56]))
    alerts = calibrated(
        spark,
        [
            (0, 54, HIGH_CONCENTRATION),
            (0, 55, HIGH_CONCENTRATION),
            (1, 90, HIGH_CONCENTRATION),
            (0, 126, HIGH_CONCENTRATION),
            (1, 127, HIGH_CONCENTRATION),
        ],
    )
    flagged_df = faults.alerts_during_faults(
        alerts.withColumn("previous_station_id", 1 - col("station_id")), episodes
    )
    assert values(flagged_df, "event_ts", "station_faulty", "previous_faulty") == [
        (54, False, False),
        (55, True, False),
        (90, False, True),
        (126, True, False),
        (127, False, False),
    ]
