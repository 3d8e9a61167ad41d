from plumeline import Rules
from plumeline.operators import averages, peers
from tests.rows import calibrated, reading, values


def test_sliding_average_assigns_reading_to_twelve_windows_and_omits_empty_windows(
    spark,
):
    averages_df = averages.sliding_average(
        calibrated(spark, [(6, 0, 10), (6, 1, 20), (6, 5, 60)])
    )
    assert values(averages_df, "window_end", "average") == [
        (5, 15),
        *((end, 30) for end in range(10, 65, 5)),
        (65, 60),
    ]


def test_window_uses_group_and_position_of_latest_reading_even_if_null(spark):
    readings = calibrated(
        spark, [(0, 1, 10), reading(0, 1, 20, group_id=9, latitude=None), (0, 0, 30)]
    )
    averages_df = averages.sliding_average(readings, Rules(window_s=10, slide_s=10))
    assert values(averages_df, "window_start", "group_id", "latitude", "n") == [
        (0, 9, None, 3)
    ]


def test_baseline_excludes_current_reading_and_never_expires(spark):
    readings = calibrated(
        spark,
        [(0, 0, 10), (0, 4, 20), (0, 5, 60), (0, 64, 2), (0, 65, 1), (0, 1000, 2)],
    )
    result = averages.with_baseline(
        readings,
        averages.compute_station_baselines(averages.aggregate_to_panes(readings)),
    )
    assert values(result, "event_ts", "baseline", "baseline_end") == [
        (0, None, None),
        (4, None, None),
        (5, 15, 5),
        (64, 30, 60),
        (65, 31, 65),
        (1000, 1, 125),
    ]


def test_peer_baseline_is_weighted_by_reading_count_and_requires_shared_window(spark):
    site_rows = [
        (0, 7, 1),
        (0, 12, 1),
        (0, 500, 1),
        (1, 0, 10),
        (1, 1, 20),
        reading(2, 2, 60, group_id=0),
    ]
    readings = calibrated(spark, site_rows)
    result = averages.with_baseline(
        readings, averages.compute_peer_baselines(averages.aggregate_to_panes(readings))
    )
    baselines = values(
        result.where("station_id = 0"), "event_ts", "baseline", "baseline_end"
    )
    assert baselines == [(7, None, None), (12, 30, 10), (500, 30, 60)]


def test_extreme_outlier_does_not_cause_precision_loss_in_peer_mean(spark):
    agreement_df = peers.collocated_agreement(
        calibrated(spark, [(0, 0, 1e30), (1, 0, 2000), (2, 0, 5)])
    )
    verdicts = values(agreement_df, "seq", "peer_mean", "verdict")
    assert verdicts == [
        (0, 2000, "discarded"),
        (1, 1e30, "discarded"),
        (2, None, "alone"),
    ]


def test_agreement_tolerance_is_inclusive(spark):
    agreement_df = peers.collocated_agreement(
        calibrated(spark, [(0, 0, -125), (0, 19, -126), (1, 0, -100)])
    )
    assert values(agreement_df.where("station_id = 0"), "seq", "verdict") == [
        (0, "agreed"),
        (1, "discarded"),
    ]


def test_correlation_is_null_for_stuck_sensor(spark):
    stuck_rows = [(0, 20 * slot, 0.1) for slot in range(4) for _ in range(1 + 2 * slot)]
    pairs = peers.pair_agreement(
        calibrated(spark, stuck_rows + [(1, 20 * slot, slot) for slot in range(4)])
    )
    assert values(pairs, "slots", "correlation") == [(4, None)]
