import math

from plumeline.operators import lateness
from plumeline.operators.redeliveries import drop_redeliveries
from tests.rows import methane, reading, temperature, values


def test_lateness_is_measured_against_all_earlier_rows_of_same_feed(spark):
    events_by_seq = {
        -(2**63): (0, 100),
        -1: (1, 91),
        0: (1, 90),
        2**50: (1, 100),
        2**63 - 1: (0, 70),
    }
    readings = methane(
        spark, [reading(*event, None, seq=seq) for seq, event in events_by_seq.items()]
    )
    audit = lateness.lateness_audit(
        lateness.union_feeds(readings, temperature(spark, [(0, 0, 1)]))
    )
    assert values(audit, *audit.columns) == [
        ("methane", 0, 2, 1, 1, 30),
        ("methane", 1, 3, 2, 1, 10),
        ("temperature", 0, 1, 0, 0, 0),
    ]


def test_longer_watermark_delay_drops_fewer_rows(spark):
    readings = methane(spark, [(0, 100, 1), (1, 98, 1), (2, 95, 1), (2, 95, 1)])
    sweep = lateness.sweep_watermark_delays(
        lateness.union_feeds(readings, temperature(spark)), bounds_s=[2, 5, 6]
    )
    assert values(sweep, "bound_s", "dropped_share", "stations_hit") == [
        (2, 0.75, 2),
        (5, 0.5, 1),
        (6, 0, 0),
    ]


def test_deduplicates_by_station_event_time_and_value_including_null_and_nan(spark):
    rows = [
        (0, 0, 5),
        (0, 0, 6),
        reading(0, 0, 5, group_id=9),
        *[(0, 0, None)] * 2,
        *[(0, 0, math.nan)] * 3,
    ]
    deduplicated_df = drop_redeliveries(methane(spark, rows))
    for result in (deduplicated_df, drop_redeliveries(deduplicated_df)):
        assert values(result, "seq", "group_id", "copies") == [
            (0, 0, 2),
            (1, 0, 1),
            (3, 0, 2),
            (5, 0, 3),
        ]
