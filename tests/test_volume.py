"""Tests that large inputs need few shuffles and that sort parallelism scales with input size."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit

from plumeline import sizing
from plumeline.functions.clock import DAY_S
from plumeline.operators import calibration, fleet, ordered
from plumeline.operators.ordered import aggregate_runs
from plumeline.plans import backfill
from plumeline.queries import catalog
from plumeline.schemas import METHANE, TEMPERATURE
from plumeline.sinks.feeds import publish
from plumeline.sinks.tables import DailyTable
from plumeline.sources.feeds import Feed
from plumeline.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.rows import (
    at,
    configured,
    methane,
    reading,
    temperature,
    values,
    write_parquet_atomically,
)


def get_shuffle_plan_lines(df):
    """Return the shuffle (Exchange) lines of the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if " Exchange " in line]


@pytest.mark.parametrize("lane_size", [3, 1000])
def test_live_temperature_lookup_avoids_joining_back_to_readings(
    spark, monkeypatch, lane_size
):
    monkeypatch.setattr(calibration, "_READINGS_PER_LANE", lane_size)
    rng = random.Random(0)
    seconds = [0, 0.5, 9, 10, 25, 90_000, 300_000]
    methane_arrivals, temperature_arrivals = (
        [(rng.randrange(3), rng.choice(seconds)) for _ in range(count)]
        for count in (200, 12)
    )
    methane_df = methane(
        spark,
        [
            reading(station, 0, 1, received_at=at(second))
            for station, second in methane_arrivals
        ],
    )
    temperature_rows = [
        reading(station, 0, seq, received_at=at(second))
        for seq, (station, second) in enumerate(temperature_arrivals)
    ]

    def get_latest_temperature(station, second):
        candidates = [
            (arrival_s, seq)
            for seq, (station_id, arrival_s) in enumerate(temperature_arrivals)
            if station_id == station
        ]
        return max(
            (pair for pair in candidates if pair[0] <= second), default=(None, None)
        )[1]

    result_df = calibration.with_live_temperature(
        methane_df, temperature(spark, temperature_rows)
    )
    assert not [
        line for line in get_shuffle_plan_lines(result_df) if "received_at" in line
    ]
    assert values(result_df, "seq", "live_temperature") == [
        (seq, get_latest_temperature(*row)) for seq, row in enumerate(methane_arrivals)
    ]


def test_merge_uses_one_shuffle_and_does_not_match_null_keys(
    spark, tmp_path, monkeypatch
):
    def make_df(value, *ids):
        df = spark.createDataFrame(
            [(key, value) for key in ids], "id int, value string"
        )
        return df.withColumn("day", date_from_unix_date(lit(1)))

    table = DailyTable(spark, str(tmp_path))
    shuffle_counts = []
    table.replace_days(make_df("old", None, 1, 2, 2))
    original_writing = table._writing
    monkeypatch.setattr(
        table,
        "_writing",
        lambda merged_df: shuffle_counts.append(len(get_shuffle_plan_lines(merged_df)))
        or original_writing(merged_df),
    )
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        table.merge(make_df("new", None, 2, 3, 3), ["id"])
    expected = [
        (None, "new"),
        (None, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
        (3, "new"),
    ]
    assert (shuffle_counts, values(table.read(), "id", "value")) == ([1], expected)


def get_fixed_shuffle_partition_counts(df):
    """Return the partition counts of shuffles that adaptive query execution does not coalesce."""
    return [
        int(match[1])
        for line in get_shuffle_plan_lines(df)
        if (match := re.search(r"(\d+)\), REPARTITION_BY_NUM", line))
    ]


@pytest.fixture
def as_if_large(spark, rough_dir, monkeypatch):
    """Run a query with a tiny task size to simulate large inputs, and assert that its results are unchanged."""

    def run_query(query_name):
        expected = catalog()[query_name](spark, rough_dir).toArrow()
        monkeypatch.setattr(sizing, "_FILE_BYTES_PER_TASK", 8192)
        result_df = catalog()[query_name](spark, rough_dir)
        partition_counts = get_fixed_shuffle_partition_counts(result_df)
        assert_same_rows(result_df, expected)
        return partition_counts

    return run_query


def test_sort_task_count_scales_with_input_size_regardless_of_path_name(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "100% of the rows"
    spark.range(1000, numPartitions=1).write.parquet(str(folder))
    monkeypatch.setattr(
        sizing, "_FILE_BYTES_PER_TASK", next(folder.glob("part-*")).stat().st_size / 8
    )
    assert sizing.estimate_sort_tasks(spark.read.parquet(str(folder))) == 8
    spark.range(1000, numPartitions=1).write.mode("append").parquet(str(folder))
    assert sizing.estimate_sort_tasks(spark.read.parquet(str(folder))) == 16
    assert sizing.estimate_sort_tasks(spark.range(1000)) is None


def test_station_moves_use_bounded_partitions(spark, rough_dir, as_if_large):
    as_if_large("station_moves")
    readings_df = read_table(spark, rough_dir, "methane_readings")
    assert (
        get_fixed_shuffle_partition_counts(
            aggregate_runs(readings_df, "station_id", "group_id")
        )
        == [sizing.estimate_sort_tasks(readings_df)] * 4
    )


@pytest.mark.parametrize(
    ("days", "expected"), [(2, ["events"]), (3, ["averages", "events", "readings"])]
)
def test_backfill_repartitions_large_tables_only_when_they_span_many_days(
    spark, tmp_path, monkeypatch, days, expected
):
    write_parquet_atomically(
        tmp_path / "methane_readings.parquet",
        METHANE,
        [reading(0, day * DAY_S, 1) for day in range(days)],
    )
    write_parquet_atomically(tmp_path / "temperature_readings.parquet", TEMPERATURE, [])
    repartitioned_tables = []
    original_gathered = DailyTable._gathered

    def spy_gathered(table, df):
        repartitioned_tables.append(table.folder.path.rpartition("/")[2])
        return original_gathered(table, df)

    monkeypatch.setattr(backfill, "MOST_FILES_PER_TASK", 2)
    monkeypatch.setattr(DailyTable, "_gathered", spy_gathered)
    tables = backfill.rebuild_serving_tables(
        spark, str(tmp_path), str(tmp_path / "serving")
    )
    assert (
        sorted(repartitioned_tables),
        tables.readings.count(),
        tables.averages.count(),
    ) == (expected, days, 12 * days)


def test_stuck_sensors_use_bounded_partitions(as_if_large):
    assert len(as_if_large("stuck_sensors")) == 4


def test_publish_sorts_large_input_in_parallel_and_writes_in_order(
    spark, tmp_path, monkeypatch
):
    df = spark.range(500).selectExpr(
        "id % 7 AS station_id", "499 - id AS place", "string(499 - id) AS message"
    )
    df.write.parquet(str(tmp_path / "messages"))
    messages_df = spark.read.parquet(str(tmp_path / "messages"))
    monkeypatch.setattr(sizing, "_FILE_BYTES_PER_TASK", 512)
    publish(messages_df, Feed(str(tmp_path / "feed"), "text"), "all", ["place"])
    files = sorted(tmp_path.glob("feed/entry=all/part-*"))
    assert len(files) == sizing.estimate_sort_tasks(messages_df)
    assert [int(line) for file in files for line in file.read_text().split()] == list(
        range(500)
    )


def test_peer_baselines_use_bounded_partitions(as_if_large):
    assert len(as_if_large("peer_faulty_sensors")) == 3


def test_sliding_windows_use_bounded_partitions(as_if_large):
    assert len(as_if_large("sliding_average")) == 2


def test_high_rate_station_with_sparse_seq_does_not_skew_one_task(spark, monkeypatch):
    levels = [
        -1 if 550 <= index < 650 else -2 if 1160 <= index < 1250 else index
        for index in range(6000)
    ]
    rows = [
        reading(0, index // 10, level, seq=index * ordered.BLOCK_SPAN)
        for index, level in enumerate(levels)
    ]
    max_group_sizes = []

    def record_max_group_size(df, _, *keys):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return df

    monkeypatch.setattr(ordered, "spread", record_max_group_size)
    result_df = fleet.stuck_sensors(methane(spark, rows))
    assert values(
        result_df, "started_at", "ended_at", "readings", "distinct_times"
    ) == [(55, 64, 100, 10)]
    assert max(max_group_sizes) == 600


def test_pane_aggregation_sorts_only_in_bounded_partitions(
    spark, rough_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "_FILE_BYTES_PER_TASK", 8192)
    plan = (
        catalog()["sliding_average"](spark, rough_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    post_calibration_plan = plan.partition("ShuffledHashJoin")[0]
    assert "ENSURE_REQUIREMENTS" not in post_calibration_plan
    assert "Sort" not in post_calibration_plan.rpartition("REPARTITION_BY_NUM")[2]
