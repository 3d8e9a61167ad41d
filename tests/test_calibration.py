import math

import pytest

from plumeline import Rules
from plumeline.operators.calibration import (
    calibrate,
    audit_calibration,
    with_live_temperature,
)
from tests.rows import at, methane, reading, temperature, values


def test_uses_latest_temperature_of_same_station_regardless_of_age(spark):
    readings = methane(
        spark,
        [(0, 0, 1800), (0, 5, 1800), (0, 9, 1800), (0, 100_000, 1800), (1, 9, 1800)],
    )
    result = calibrate(readings, temperature(spark, [(0, 5, 20), (0, 10, 30)]))
    assert values(result, "seq", "calibrated") == [
        (0, 1800),
        (1, 2200),
        (2, 2200),
        (3, 2220),
        (4, 1800),
    ]


def test_matches_per_second_temperatures_across_minute_boundaries(spark):
    seconds = range(-1, 62)
    result = calibrate(
        methane(spark, [(0, s, 0) for s in seconds]),
        temperature(spark, [(0, s, s) for s in seconds]),
    )
    assert values(result, "event_ts", "temperature_ts", "temperature") == [
        (s, s, s) for s in seconds
    ]


def test_uses_last_finite_temperature_within_a_second(spark):
    temperatures = temperature(
        spark,
        [(0, 0, 30), (0, 0, 10), (0, 0, math.nan), (0, 1, None), (0, 2, math.inf)],
    )
    assert values(
        calibrate(methane(spark, [(0, 3, 100)]), temperatures), "temperature"
    ) == [10]


def test_drops_null_and_non_finite_readings(spark):
    readings = methane(
        spark, [(0, 0, None), (0, 1, math.nan), (0, 2, -math.inf), (0, 3, -5)]
    )
    assert values(calibrate(readings, temperature(spark)), "calibrated") == [-5]


def test_uses_calibration_constants_from_rules(spark):
    rules = Rules(gain=2, temperature_coefficient=-1)
    result = calibrate(
        methane(spark, [(0, 0, 100)]), temperature(spark, [(0, 0, 30)]), rules
    )
    assert values(result, "calibrated") == [170]


def test_live_temperature_uses_arrival_time_not_event_time(spark):
    temperatures = temperature(
        spark,
        [reading(0, 5, 20, received_at=at(5)), reading(0, 0, 10, received_at=at(40))],
    )
    readings = methane(spark, [(0, 4, 1), (0, 5, 1), (0, 39, 1), (0, 500, 1)])
    result = with_live_temperature(readings, temperatures)
    assert values(result, "seq", "live_temperature") == [
        (0, None),
        (1, 20),
        (2, 20),
        (3, 10),
    ]


def test_audit_counts_missing_and_stale_temperatures_and_threshold_crossings(spark):
    readings = methane(
        spark, [(0, 0, 100), (0, 61, 4500), (0, 62, 100), (0, 200, 5100)]
    )
    audit = audit_calibration(
        calibrate(readings, temperature(spark, [(0, 1, 20), (0, 200, -999)]))
    )
    assert values(audit, *audit.columns) == [(0, 4, 1, 1, 61, 1, 1)]


@pytest.mark.parametrize(
    "setting", [{"window_s": 62}, {"slide_s": 0}, {"fault_count": 1}, {"gain": 0}]
)
def test_rejects_invalid_rules(setting):
    with pytest.raises(ValueError):
        Rules(**setting)
