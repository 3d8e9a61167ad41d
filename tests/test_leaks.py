import pytest

from plumeline.operators import incidents, leaks
from plumeline.operators.what_if import redelivery_impact, threshold_backtest
from tests.rows import (
    HIGH_CONCENTRATION,
    calibrated,
    methane,
    reading,
    temperature,
    values,
)


def test_warnings_can_overlap_and_use_exclusive_value_and_time_bounds(spark):
    series = [
        (0, HIGH_CONCENTRATION),
        (1, HIGH_CONCENTRATION),
        (2, HIGH_CONCENTRATION),
        (3, 5000),
        (4, HIGH_CONCENTRATION),
        (23, HIGH_CONCENTRATION),
        (43, HIGH_CONCENTRATION),
    ]
    warnings = leaks.leak_warnings(calibrated(spark, [(0, *point) for point in series]))
    assert values(warnings, "event_ts") == [1, 2, 23]


def test_low_reading_in_same_second_breaks_run_of_high_readings(spark):
    readings = calibrated(
        spark,
        [
            (0, 0, HIGH_CONCENTRATION),
            (0, 0, 100),
            (0, 0, HIGH_CONCENTRATION),
            (0, 0, HIGH_CONCENTRATION),
        ],
    )
    assert values(leaks.leak_warnings(readings), "seq") == [3]


@pytest.mark.parametrize(
    ("warned", "alerted"),
    [
        ([(0, 0), (0, 1), (1, 2)], [(1, 2, 0)]),
        ([(0, 0), (1, 1), (0, 1)], [(0, 1, 1), (1, 1, 0)]),
        ([(0, 0), (1, 20)], []),
        ([(0, 0), (2, 1)], []),
    ],
    ids=["one-repeats", "alternating", "too-far-apart", "other-site"],
)
def test_alerts_require_consecutive_warnings_from_different_stations(
    spark, warned, alerted
):
    alerts = leaks.leak_alerts(
        calibrated(spark, [(*warning, HIGH_CONCENTRATION) for warning in warned])
    )
    assert values(alerts, "station_id", "event_ts", "previous_station_id") == alerted


def test_corroboration_includes_earlier_later_and_non_adjacent_warnings(spark):
    warnings = calibrated(
        spark,
        [
            (0, 0, HIGH_CONCENTRATION),
            (0, 1, HIGH_CONCENTRATION),
            (0, 10, HIGH_CONCENTRATION),
            (1, 20, HIGH_CONCENTRATION),
            (0, 40, HIGH_CONCENTRATION),
        ],
    )
    result = values(leaks.corroborate_warnings(warnings), "event_ts", "corroborated")
    assert result == [(0, False), (1, True), (10, True), (20, True), (40, False)]


def test_neighbor_support_counts_distinct_other_stations_with_warning_in_window(spark):
    row_with_neighbors = reading(
        0, 30, HIGH_CONCENTRATION, nearest_sensors=" 2,002, 4 ,6,8,0,n/a,+9,,77"
    )
    warnings = calibrated(
        spark,
        [
            row_with_neighbors,
            (2, 11, HIGH_CONCENTRATION),
            (2, 12, HIGH_CONCENTRATION),
            (4, 10, HIGH_CONCENTRATION),
            (6, 49, HIGH_CONCENTRATION),
            (8, 50, HIGH_CONCENTRATION),
        ],
    )
    assert values(leaks.neighbor_support(warnings), "seq", "listed", "supporting")[
        :2
    ] == [(0, 5, 2), (1, 0, 0)]


def test_incident_continues_when_gap_equals_limit(spark):
    alerts = calibrated(
        spark,
        [
            (0, -10, HIGH_CONCENTRATION),
            (1, 10, 9000),
            (1, 10, HIGH_CONCENTRATION),
            (0, 31, HIGH_CONCENTRATION),
        ],
    )
    result = incidents.build_leak_incidents(alerts)
    assert values(result, *result.columns) == [
        (0, -10, 10, 3, 2, 9000),
        (0, 31, 31, 1, 1, HIGH_CONCENTRATION),
    ]


def test_warning_session_ends_when_gap_equals_limit(spark):
    warnings = calibrated(
        spark,
        [
            (1, 0, HIGH_CONCENTRATION),
            (1, 3, HIGH_CONCENTRATION),
            (0, 3, HIGH_CONCENTRATION),
            (0, 23, HIGH_CONCENTRATION),
        ],
    )
    sessions = incidents.compute_confirmation_delays(warnings)
    assert values(sessions, "started_at", "first_station_id", "delay_s") == [
        (0, 1, 3),
        (23, 0, None),
    ]


def test_redelivered_reading_triggers_warning_only_without_deduplication(spark):
    impact = redelivery_impact(
        methane(spark, [(0, 0, HIGH_CONCENTRATION), (0, 0, HIGH_CONCENTRATION)]),
        temperature(spark),
    )
    assert values(impact, "warnings", "warnings_deduped") == [(1, 0)]


def test_backtest_includes_settings_with_no_warnings_or_alerts(spark):
    result = threshold_backtest(methane(spark), temperature(spark))
    assert values(result, "warnings", "alerts", "alerted_groups") == [(0, 0, 0)] * 15
