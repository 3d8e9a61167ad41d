import math

from plumeline.operators import fleet
from plumeline.operators.lateness import union_feeds
from tests.rows import methane, reading, temperature, values


def test_station_directory_uses_latest_site_and_latest_valid_position(spark):
    readings = methane(
        spark,
        [
            reading(0, 0, 1, latitude=10.0),
            reading(0, 9, None, group_id=5, latitude=None),
        ],
    )
    temperatures = temperature(
        spark, [reading(0, 9, 1, seq=99, group_id=6, latitude=0.0, longitude=0.0)]
    )
    directory = fleet.build_station_directory(union_feeds(readings, temperatures))
    assert values(directory, *directory.columns) == [(0, 5, 10, -118.2, 0, 9, 2, 1)]


def test_position_audit_assigns_each_position_to_one_category(spark):
    positions = [
        (34.8, -118.2),
        (None, 1.0),
        (0.0, 0.0),
        (-118.2, 34.8),
        (100.0, 100.0),
        (math.nan, 1.0),
    ]
    readings = methane(
        spark, [reading(0, 0, 1, latitude=lat, longitude=lon) for lat, lon in positions]
    )
    audit = fleet.audit_positions(union_feeds(readings, temperature(spark)))
    assert values(
        audit, "readings", "usable", "missing", "no_fix", "swapped", "impossible"
    ) == [(6, 1, 1, 1, 1, 2)]


def test_detects_swapped_coordinates_when_both_orders_are_in_range(spark):
    positions = [(52.5, 13.4), (52.5, 13.4), (13.4, 52.5), (48.1, 11.6)]
    readings = methane(
        spark, [reading(0, 0, 1, latitude=lat, longitude=lon) for lat, lon in positions]
    )
    assert values(
        fleet.audit_positions(union_feeds(readings, temperature(spark))),
        "usable",
        "swapped",
    ) == [(3, 1)]


def test_returning_to_site_starts_new_interval_even_within_same_second(spark):
    site_history = [(0, 1), (900, 1), (900, 2), (900, 1), (901, 1)]
    moves = fleet.station_moves(
        methane(
            spark,
            [reading(0, second, None, group_id=site) for second, site in site_history],
        )
    )
    assert values(moves, *moves.columns[1:]) == [
        (1, 1, 0, 900, 2),
        (2, 2, 900, 900, 1),
        (3, 1, 900, None, 2),
    ]


def test_stuck_sensor_detection_ignores_duplicates_and_reporting_gaps(spark):
    duplicate_rows = [(0, second, 5) for second in range(9)] * 3
    stuck_rows = [(1, 1000 * step, 5) for step in range(10)] + [(1, 4500, math.nan)]
    assert values(
        fleet.stuck_sensors(methane(spark, duplicate_rows + stuck_rows)),
        "station_id",
        "distinct_times",
    ) == [(1, 10)]


def test_reporting_gap_counts_distinct_peer_timestamps_strictly_inside_gap(spark):
    rows_with_gap = [(0, 0, 1), (0, 60, 1), (0, 90, None), (0, 121, 1)]
    other_station_rows = [(1, second, 1) for second in (60, 61, 61, 120, 121)] + [
        (2, 100, 1)
    ]
    gaps = fleet.reporting_gaps(methane(spark, rows_with_gap + other_station_rows))
    assert values(gaps, *gaps.columns) == [(0, 60, 121, 61, 0, 2)]


def test_site_coverage_requires_two_stations_with_plausible_values(spark):
    paired = [(0, 0, 0), (1, 19, 5)]
    single = [(0, 20, 5), (0, 21, 5), (1, 20, -1)]
    uncovered = [(0, 40, math.inf)]
    coverage = fleet.compute_site_coverage(methane(spark, paired + single + uncovered))
    assert values(coverage, "slots", "paired_slots", "single_slots", "blind_slots") == [
        (3, 1, 1, 1)
    ]
