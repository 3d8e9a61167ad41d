"""Tests that block-partitioned operators match plain Python references, regardless of block boundaries."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plumeline.functions.clock import DAY_S
from plumeline.operators import ordered
from plumeline.operators.fleet import reporting_gaps
from tests.rows import START_EPOCH_S, methane, reading, values


@pytest.fixture(
    params=[1, ordered.BLOCK_SPAN // 7, ordered.BLOCK_SPAN * 3],
    ids=["dense", "mixed", "sparse"],
)
def rows(request):
    rng = random.Random(request.param)
    seconds = [0] * 6 + [1, 2, 30, 31, 90]
    return [
        reading(
            rng.choice([0, 0, 0, 1, 2]),
            rng.choice(seconds),
            rng.choice([1, 1, 1, 2]),
            seq=i * request.param,
        )
        for i in range(-100, 200)
    ]


def second(row):
    return int(row["event_ts"].timestamp()) - START_EPOCH_S


def group_by_station(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row["station_id"], row["event_ts"], row["seq"])
    )
    return [
        list(group)
        for _, group in itertools.groupby(
            sorted_rows, key=lambda row: row["station_id"]
        )
    ]


@pytest.mark.parametrize("steps", [1, 9])
def test_with_lag_matches_reference(spark, rows, steps):
    result_df = ordered.with_lag(methane(spark, rows), ["station_id"], ["seq"], steps)
    expected = [
        (row["seq"], series[i - steps]["seq"] if i >= steps else None)
        for series in group_by_station(rows)
        for i, row in enumerate(series)
    ]
    assert values(
        result_df.withColumn("other", col("previous.seq")), "seq", "other"
    ) == sorted(expected)


def test_with_lead_matches_reference(spark, rows):
    result_df = ordered.with_lead(methane(spark, rows), ["station_id"], ["seq"])
    expected = [
        (row["seq"], next_row and next_row["seq"])
        for series in group_by_station(rows)
        for row, next_row in itertools.zip_longest(series, series[1:])
    ]
    assert values(
        result_df.withColumn("other", col("following.seq")), "seq", "other"
    ) == sorted(expected)


def test_with_row_number_matches_reference(spark, rows):
    result_df = ordered.with_row_number(methane(spark, rows), "ordinal", "station_id")
    expected = [
        (row["seq"], row_num)
        for series in group_by_station(rows)
        for row_num, row in enumerate(series, 1)
    ]
    assert values(result_df, "seq", "ordinal") == sorted(expected)


def test_last_rows_matches_reference(spark, rows):
    expected = [row["seq"] for series in group_by_station(rows) for row in series[-4:]]
    assert values(
        ordered.last_rows(methane(spark, rows), "station_id", 4), "seq"
    ) == sorted(expected)


@pytest.mark.parametrize("within_s", [None, 28])
def test_aggregate_runs_matches_reference(spark, rows, within_s):
    assert_runs_match_reference(spark, rows, within_s)


@pytest.mark.parametrize("within_s", [None, 28])
def test_runs_span_midnight_and_days_without_data(spark, within_s):
    rng = random.Random(0)
    seconds = [
        day * DAY_S - START_EPOCH_S % DAY_S + offset
        for day in (1, 2, 3, 7)
        for offset in (-30, -1, 0, 1)
    ]
    levels = {0: [1], 1: [1, 2], 2: [1] * 12 + [2], 3: [1] * 30 + [2]}
    stations = rng.choices(list(levels), k=300)
    rows = [
        reading(station, rng.choice(seconds), rng.choice(levels[station]), seq=seq)
        for seq, station in enumerate(stations, 1)
    ]
    assert_runs_match_reference(spark, rows, within_s)


def assert_runs_match_reference(spark, rows, within_s):
    runs = []
    for series in group_by_station(rows):
        runs.append(series[:1])
        for prev_row, row in itertools.pairwise(series):
            has_gap = (
                within_s is not None and second(row) - second(prev_row) >= within_s
            )
            if has_gap or row["concentration"] != prev_row["concentration"]:
                runs.append([])
            runs[-1].append(row)
    expected = [
        (
            run[0]["seq"],
            len(run),
            second(run[0]),
            second(run[-1]),
            len({*map(second, run)}),
            max(r["seq"] for r in run),
        )
        for run in runs
    ]
    measures = {"top": (F.max, col("seq"))}
    result_df = ordered.aggregate_runs(
        methane(spark, rows),
        "station_id",
        "concentration",
        within_s=within_s,
        measures=measures,
    )
    assert values(
        result_df,
        "first_seq",
        "length",
        "started_at",
        "ended_at",
        "distinct_times",
        "top",
    ) == sorted(expected)


def test_reporting_gap_and_peer_seconds_span_multiple_days(spark):
    seconds_by_station = {
        1: [0, 5, 3 * DAY_S],
        2: [5, 6, DAY_S, DAY_S, 2 * DAY_S, 3 * DAY_S - 1, 3 * DAY_S],
    }
    events = [
        (station, offset_s)
        for station, seconds in seconds_by_station.items()
        for offset_s in seconds
    ]
    rows = [
        reading(station, offset_s, 1, seq=seq) | {"group_id": 7}
        for seq, (station, offset_s) in enumerate(events, 1)
    ]
    gaps_df = reporting_gaps(methane(spark, rows)).where("station_id = 1")
    assert values(gaps_df, "gap_start", "gap_end", "peer_seconds") == [
        (5, 3 * DAY_S, 4)
    ]
