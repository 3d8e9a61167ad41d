"""Tests for report queries, using inputs small enough to compute the expected results by hand."""

import math
from datetime import date

import pytest

from plumeline.queries import catalog
from plumeline.schemas import TABLES
from tests.rows import (
    START_EPOCH_S,
    at,
    make_feed_rows,
    reading,
    values,
    write_parquet_atomically,
)

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables (all others empty) and returns its sorted rows."""

    def run_query(name, **tables):
        for table, schema in TABLES.items():
            rows = [
                row if isinstance(row, dict) else reading(*row)
                for row in tables.get(table, [])
            ]
            write_parquet_atomically(tmp_path / f"{table}.parquet", schema, rows)
        result_df = catalog()[name](spark, str(tmp_path))
        return values(result_df, *result_df.columns)

    return run_query


def stored(station, second, value, **overrides):
    return reading(station, second, value, update_timestamp=at(second), **overrides)


def leak(first_station, start, value=6000):
    """Return four high readings alternating between two stations, which raise two warnings and an alert at `start + 3`."""
    return [(first_station + offset % 2, start + offset, value) for offset in range(4)]


def test_latest_baselines_returns_one_row_per_site_for_relocated_station(report):
    readings = [(0, 0, 100), (0, 3, 200), reading(0, 12, 600, group_id=7)]
    assert report("latest_baselines", methane_readings=readings) == [
        (0, 0, 10, 2, 150),
        (7, 0, 70, 1, 600),
    ]


def test_late_row_can_cause_missed_or_false_alert(report):
    *on_time_rows, late_trigger_row = leak(0, 0)
    late_normal_row = (3, 2, 1800)
    readings = [
        *on_time_rows,
        *leak(2, 0),
        (8, 13, 1800),
        late_trigger_row,
        late_normal_row,
    ]
    assert report("late_data_impact", methane_readings=readings) == [
        (0, 1, 0, 1, 0),
        (1, 0, 1, 0, 1),
    ]


def test_feed_health_counts_redelivery_in_arrival_minute(report):
    # The malformed line is synthetic test data.
    first_minute_rows = make_feed_rows(
        [
            f"1\t0\t{START_EPOCH_S}\t5\t\t",
            "garbled",
            f"2\t1\t{START_EPOCH_S - 5}\t5\t\t",
        ]
    )
    result = report(
        "feed_health",
        methane_lines=first_minute_rows
        + make_feed_rows([f"+1\t0\t{START_EPOCH_S}\t5.0\t\t\n", None], 61),
    )
    assert result == [("methane", 0, 3, 1, 0, 2, 7), ("methane", 60, 2, 1, 1, 1, 61)]


def test_hourly_rollup_deduplicates_rows(report):
    history = [
        stored(0, *point)
        for point in [(0, 30), (0, 30), (9, 10), (3599, 20), (10, None), (3600, 7)]
    ]
    expected = [(0, 0, 3, 10, 30, 20, 30, 20), (0, 3600, 1, 7, 7, 7, 7, 7)]
    assert report("hourly_average_rollup", station_average=history) == expected


def test_map_cells_separate_nearby_stations_only_at_finest_resolution(report):
    history = [
        stored(0, 0, 10),
        stored(0, 5, 20),
        stored(2, 0, 60, latitude=34.85),
        stored(4, 0, 9, latitude=None),
    ]
    assert [
        cell[1:] for cell in report("concentration_map_cells", station_average=history)
    ] == [
        (1, 34, -119, 3, 2, 30, 60),
        (8, 278, -946, 3, 2, 30, 60),
        (64, 2227, -7565, 2, 1, 15, 20),
        (64, 2230, -7565, 1, 1, 60, 60),
    ]


def test_site_status_prioritizes_leak_over_fault(report):
    status_by_station = {
        0: (6000, 1, 0),
        1: (9000, 0, 1),
        2: (-5, None, 1),
        4: (math.inf, 1, 1),
        6: (1, 0, None),
    }
    status_rows = [
        stored(n, n, value, alert_status=alert, device_status=fault)
        for n, (value, alert, fault) in status_by_station.items()
    ]
    assert report("site_status", station_status=status_rows) == [
        (0, 2, 1, 1, "leak", 6000, 1),
        (1, 1, 0, 1, "faulty", None, 2),
        (2, 1, 1, 1, "leak", None, 4),
        (3, 1, 0, 0, "clear", None, 6),
    ]


def test_status_period_ends_when_flags_change(report):
    alert = "1,0,6000,0,,,0,1,0"
    fault = "1,0,-5,0,,,0,0,1"
    result = report(
        "status_periods",
        status_messages=make_feed_rows([alert, alert, None, fault, alert]),
    )
    assert result == [
        (1, 0, 0, 1, 0, 0, 3, 2),
        (1, 3, 0, 0, 1, 3, 4, 1),
        (1, 4, 0, 1, 0, 4, None, 1),
    ]
