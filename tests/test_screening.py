"""Tests that pre-filtering minutes with no candidate readings reduces work without changing results."""

import pytest

from plumeline import Rules
from plumeline.operators import faults, leaks, screening, status
from plumeline.operators.calibration import calibrate
from plumeline.sources.tables import read_archive
from tests.compare import assert_same_rows
from tests.rows import methane, temperature, values

RULE_CONFIGS = [
    Rules(),
    Rules(
        leak_within_s=60,
        window_s=20,
        slide_s=10,
        fault_count=2,
        fault_factor=1.5,
        temperature_coefficient=-30,
    ),
    Rules(
        leak_within_s=300, leak_threshold=8000, window_s=140, slide_s=7, fault_count=3
    ),
]


@pytest.mark.parametrize("rules", RULE_CONFIGS)
def test_screened_warnings_match_full_scan(spark, rough_dir, rules):
    archive = read_archive(spark, rough_dir)
    expected_df = leaks.leak_warnings(calibrate(*archive, rules), rules)
    assert_same_rows(screening.detect_warnings(*archive, rules), expected_df)


@pytest.mark.parametrize("rules", RULE_CONFIGS)
def test_screened_events_match_full_scan(spark, data_root, rules):
    archive = read_archive(spark, str(data_root / "sf0.01"))
    readings_df = calibrate(*archive, rules)
    alerts_df = leaks.leak_alerts(leaks.leak_warnings(readings_df, rules), rules)
    expected_df = status.status_events(
        alerts_df, faults.detect_faults(readings_df, rules)
    )
    assert_same_rows(screening.ArchiveDetections(*archive, rules).events(), expected_df)


def test_keeps_minutes_that_exceed_threshold_only_after_calibration(spark):
    methane_df = methane(
        spark, [(0, 10, 4100), (0, 70, 100), (0, 80, 4100), (0, 130, 100), (1, 0, 5001)]
    )
    temperature_df = temperature(spark, [(0, 0, 10), (0, 75, 85), (0, 81, 10)])
    assert values(
        screening.get_leak_candidate_readings(methane_df, temperature_df), "seq"
    ) == [1, 2, 4]


def test_gradual_rise_across_skipped_minutes_is_not_suspect(spark):
    levels = [100, -1, 10, 40, 160, 640, 2000, 20_000]
    methane_df = methane(
        spark, [(0, 60 * minute, level) for minute, level in enumerate(levels)]
    )
    assert values(
        screening.ArchiveDetections(methane_df, temperature(spark)).suspects(),
        "calibrated",
    ) == [-1, 10, 20_000]
