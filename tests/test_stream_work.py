"""Tests for the cost of a micro-batch: state size, caching and sorting."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, unix_seconds

from plumeline import sizing
from plumeline.folders import Folder
from plumeline.queries import live
from plumeline.rules import Rules
from plumeline.schemas import KINDS, METHANE, TEMPERATURE
from plumeline.streaming import readings, replay
from plumeline.streaming.detection import STAGE, start_detection
from plumeline.streaming.jobs import RunOptions
from plumeline.streaming.steps import MicroBatch
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    START_EPOCH_S,
    methane,
    reading,
    temperature,
    values,
    write_parquet_atomically,
)


@pytest.fixture
def assert_light_replay(spark, tmp_path, monkeypatch):
    """Assert that a query processes a dense feed (many rows per core) correctly in two uncached micro-batches."""
    levels = {0: 6000, 1: 7000, 2: -5, 3: 1800}
    rows = [
        reading(station, second, level)
        for second in range(100)
        for station, level in levels.items()
    ]
    write_parquet_atomically(tmp_path / "methane_readings.parquet", METHANE, rows)
    write_parquet_atomically(
        tmp_path / "temperature_readings.parquet",
        TEMPERATURE,
        [reading(3, second, 20) for second in range(100)],
    )
    cached_counts = []
    original_release = MicroBatch.release
    monkeypatch.setattr(replay, "_ROWS_PER_CORE", 30)
    monkeypatch.setattr(
        MicroBatch,
        "release",
        lambda batch: (
            cached_counts.append(len(batch._cached)),
            original_release(batch),
        ),
    )

    def check_query(query_name):
        result_df = getattr(live, query_name)(spark, str(tmp_path))
        expected = run_sql(getattr(live, f"{query_name.upper()}_SQL"), str(tmp_path))
        assert expected.num_rows > 0
        assert_same_rows(result_df, expected)
        assert cached_counts == [0, 0]

    return check_query


def detect_in_micro_batches(spark, folder, rows, batch_boundaries, batch_handler):
    """Run detection on methane readings in micro-batches ending at the seconds in `batch_boundaries`.

    Station 99 adds a marker reading to both feeds at each boundary.
    """
    marker_rows = [
        (99, second, 0) for second in [*batch_boundaries, batch_boundaries[-1] + 1]
    ]
    tables = {
        "methane": methane(spark, rows + marker_rows),
        "temperature": temperature(spark, marker_rows),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(tables["methane"]),
            "approxQuantile",
            lambda *_: [START_EPOCH_S + boundary for boundary in batch_boundaries],
        )
        feed_replay = replay.Replay(
            Folder(spark, str(folder)), tables, unix_seconds("event_ts")
        )
    streams = map(feed_replay.stream, KINDS)
    options = RunOptions(str(folder / "checkpoint"))
    feed_replay.play(
        start_detection(
            *streams, batch_handler, options, heartbeats=feed_replay.heartbeats()
        )
    )


def test_peer_faults_on_dense_feed(assert_light_replay):
    assert_light_replay("stream_peer_faulty_sensors")


def test_silent_station_keeps_one_pane_in_state_and_temp_tables_are_removed(
    spark, tmp_path
):
    rows = (
        [(0, second, second) for second in range(0, 60, 5)]
        + [(0, 300, 5 * 55 + 1)] * 10
        + [(0, 301, 5 * 55)]
    )
    fault_seqs = []
    detect_in_micro_batches(
        spark,
        tmp_path,
        rows,
        [200],
        lambda _, detection: fault_seqs.extend(values(detection.faults, "seq")),
    )
    state_dir = tmp_path / "checkpoint" / STAGE / "carried"
    panes_df = (
        spark.read.parquet(str(state_dir / "batch=0" / "rows"))
        .select("panes.total")
        .dropna()
    )
    assert (fault_seqs, values(panes_df, "total")) == ([12], [55])
    assert not list(state_dir.glob("_draft*"))


def test_incidents_on_dense_feed(assert_light_replay):
    assert_light_replay("stream_leak_incidents")


def test_faults_on_dense_feed(assert_light_replay):
    assert_light_replay("stream_faulty_sensors")


def test_corroborated_warnings_on_dense_feed(assert_light_replay):
    assert_light_replay("stream_corroborated_warnings")


def test_warnings_on_dense_feed(assert_light_replay):
    assert_light_replay("stream_leak_warnings")


def test_low_reading_separates_high_readings_across_minutes_and_batches(
    spark, tmp_path
):
    low_in_separate_batch = [(0, 58, 6000), (0, 63, 1), (0, 66, 6000)]
    low_at_batch_end = [(1, 58, 6000), (1, 61, 1), (1, 63, 6000)]
    low_in_clean_minute = [(2, 112, 6000), (2, 117, 1), (2, 121, 6000)]
    consecutive_highs = [(3, 58, 6000), (3, 66, 6000)]
    rows = (
        low_in_separate_batch
        + low_at_batch_end
        + low_in_clean_minute
        + consecutive_highs
    )
    warnings = []

    def collect_batch(_, detection):
        warnings.extend(values(detection.warnings, "station_id", "event_ts"))

    detect_in_micro_batches(spark, tmp_path, rows, [72, 74, 125], collect_batch)
    assert warnings == [(3, 66)]


def test_agreement_on_dense_feed(assert_light_replay):
    assert_light_replay("stream_collocated_agreement")


def test_alerts_on_dense_feed(assert_light_replay):
    assert_light_replay("stream_leak_alerts")


def test_averages_on_dense_feed(assert_light_replay):
    assert_light_replay("stream_sliding_average")


def test_replay_with_few_slices_writes_without_shuffle(spark, tmp_path):
    df = spark.range(400, numPartitions=5)
    replay.Replay(
        Folder(spark, str(tmp_path)), {"methane": df}, col("id") % 80, slices=4
    )
    assert len(list(tmp_path.glob("waiting/slice=0/part-*"))) == 5
    assert values(
        spark.read.parquet(str(tmp_path / "waiting")).where("source = 'methane'"), "id"
    ) == list(range(400))


def test_deduplication_uses_one_state_store_per_core_and_preserves_session_config(
    spark, tmp_path
):
    write_parquet_atomically(
        tmp_path / "methane_readings.parquet",
        METHANE,
        [reading(0, second // 2, 5) for second in range(6)],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 17)
    deduplicated_df = live.stream_drop_redeliveries(session, str(tmp_path))
    folder = Path(urlparse(deduplicated_df.inputFiles()[0]).path).parent.parent
    assert (
        len(list(folder.glob("checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert (
        values(deduplicated_df, "seq"),
        session.conf.get("spark.sql.shuffle.partitions"),
    ) == ([0, 2, 4], "17")


@pytest.fixture
def prepared_minutes(monkeypatch):
    """Record the station and start second of each minute that a micro-batch prepares for calibration."""
    minutes, original_stored = [], MicroBatch.stored

    def spy_stored(batch, df):
        stored_df = original_stored(batch, df)
        if "steps" in stored_df.columns:
            minutes.extend(
                (station, minute - START_EPOCH_S)
                for station, minute in values(stored_df, "station_id", "minute")
            )
        return stored_df

    monkeypatch.setattr(MicroBatch, "stored", spy_stored)
    return minutes


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_steady_station_is_calibrated_only_for_later_baselines(
    spark, tmp_path, monkeypatch, prepared_minutes, broadcast_bytes
):
    monkeypatch.setattr(sizing, "_MOST_BROADCAST_BYTES", broadcast_bytes, raising=False)
    steady_rows = [(0, second, 100) for second in range(0, 400, 10)]
    rows_before_spike = [(1, second, 100) for second in range(0, 300, 10)]
    rows_before_gap = [(2, second, 100) for second in range(0, 100, 10)]
    rows = (
        [(1, 305, 501)] * 10
        + [(2, 305, 501)] * 10
        + steady_rows
        + rows_before_spike
        + rows_before_gap
    )
    fault_seqs = []
    detect_in_micro_batches(
        spark,
        tmp_path,
        rows,
        [310],
        lambda _, detection: fault_seqs.extend(values(detection.faults, "seq")),
    )
    assert fault_seqs == [0, 10]
    assert [minute for station, minute in prepared_minutes if station == 0] == [
        240,
        300,
    ]


def test_warnings_calibrate_only_stations_that_can_exceed_threshold(
    spark, tmp_path, prepared_minutes
):
    clean, high_by_heat, high_until_cooled = 0, 1, 2
    levels = {clean: 1800, high_by_heat: 4100, high_until_cooled: 5001}
    rows = [
        reading(station, second, level)
        for second in (0, 1, 400, 401)
        for station, level in levels.items()
    ]
    temperature_rows = [
        reading(clean, 0, 41),
        reading(high_by_heat, 0, 41),
        reading(high_until_cooled, 2, -900),
    ]
    write_parquet_atomically(tmp_path / "methane_readings.parquet", METHANE, rows)
    write_parquet_atomically(
        tmp_path / "temperature_readings.parquet", TEMPERATURE, temperature_rows
    )
    warnings = values(
        live.stream_leak_warnings(spark, str(tmp_path)), "station_id", "event_ts"
    )
    assert warnings == [(high_by_heat, 1), (high_by_heat, 401), (high_until_cooled, 1)]
    assert {station for station, _ in prepared_minutes} == {
        high_by_heat,
        high_until_cooled,
    }


def test_alerts_pair_across_batches_without_calibrating_clean_stations(
    spark, tmp_path, prepared_minutes
):
    clean_rows = [(2, second, 1800) for second in range(0, 120, 10)]
    rows = [(0, 57, 6000), (0, 58, 6000), (1, 59, 6000), (1, 62, 6000), *clean_rows]
    alerts = []

    def collect_batch(_, detection):
        alerts.extend(
            values(detection.alerts, "station_id", "previous_station_id", "event_ts")
        )

    detect_in_micro_batches(spark, tmp_path, rows, [70], collect_batch)
    assert alerts == [(1, 0, 62)]
    assert {station for station, _ in prepared_minutes} == {0, 1}


def test_alerts_calibrate_only_rows_around_high_readings(spark, tmp_path, monkeypatch):
    same_second_rows = [
        (0, 30, level)
        for level in [1800] * 50 + [6000] + [1800] * 50 + [6001, 6002] + [1800] * 50
    ]
    clean_rows = [
        (station, second, 1800)
        for station in (0, 1)
        for second in [*range(30), *range(55, 120)]
    ]
    rows = [*same_second_rows, (1, 31, 6003), (1, 32, 6004), *clean_rows]
    calibrated_seqs = []
    warning_levels = []
    alerts = []
    original_calibrate = readings.calibrate_minutes

    def spy_calibrate(methane_df, *args):
        calibrated_seqs.extend(values(methane_df, "seq"))
        return original_calibrate(methane_df, *args)

    def collect_batch(_, detection):
        alerts.extend(
            values(detection.alerts, "station_id", "previous_station_id", "event_ts")
        )
        warning_levels.extend(values(detection.warnings, "calibrated"))

    monkeypatch.setattr(readings, "calibrate_minutes", spy_calibrate)
    detect_in_micro_batches(spark, tmp_path, rows, [100], collect_batch)
    assert (warning_levels, alerts) == ([6002, 6004], [(1, 0, 32)])
    assert calibrated_seqs == [0, 50, 51, 101, 102, 103, 153, 154]


@pytest.mark.parametrize("sign", [1, -1])
def test_extreme_temperature_triggers_clean_air_warnings_in_current_and_later_batches(
    spark, tmp_path, sign
):
    rows = [
        reading(0, second, 1800)
        for second in (0, 1, 50, 50, 50, 100, 400, 401, 402, 403, 404, 405)
    ]
    write_parquet_atomically(tmp_path / "methane_readings.parquet", METHANE, rows)
    write_parquet_atomically(
        tmp_path / "temperature_readings.parquet",
        TEMPERATURE,
        [reading(0, 2, sign * 1500), reading(0, 402, 0)],
    )
    warnings_df = live.stream_leak_warnings(
        spark, str(tmp_path), Rules(temperature_coefficient=sign * 2.0)
    )
    assert values(warnings_df, "event_ts") == [50, 50, 401]


def test_low_reading_after_dropped_duplicate_still_separates_high_readings(
    spark, tmp_path
):
    rows = [reading(0, 0, level) for level in (1, 6000, 1, 2, 6001, 6002)]
    write_parquet_atomically(tmp_path / "methane_readings.parquet", METHANE, rows)
    write_parquet_atomically(
        tmp_path / "temperature_readings.parquet", TEMPERATURE, [reading(1, 0, 20)]
    )
    assert values(
        live.stream_leak_warnings(spark, str(tmp_path), Rules(drop_redeliveries=True)),
        "seq",
    ) == [5]


def test_first_slice_of_dense_feed_meets_minimum_span(spark, tmp_path):
    df = spark.range(1000)
    replay.Replay(
        Folder(spark, str(tmp_path)),
        {"methane": df},
        col("id"),
        slices=20,
        shortest_span=280,
    )
    slice_sizes = values(
        spark.read.parquet(str(tmp_path / "waiting"))
        .groupBy("slice")
        .agg(count("id").alias("n")),
        "n",
    )
    assert (len(slice_sizes), sum(slice_sizes)) == (4, 1000)
    assert spark.read.parquet(str(tmp_path / "waiting" / "slice=0")).count() >= 280


def test_slices_use_plain_numeric_encoding_and_preserve_session_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
    df = methane(session, [(0, second, 5) for second in range(50)])
    initial_config = session.conf.getAll
    configs_during_write = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: (
            configs_during_write.append(session.conf.getAll),
            original_write(*args),
        ),
    )
    replay.Replay(Folder(session, str(tmp_path)), {"methane": df}, col("seq"))
    row_group = (
        pq.read_metadata(next(tmp_path.glob("waiting/slice=0/part-*")))
        .row_group(0)
        .to_dict()
    )
    assert [
        column["path_in_schema"]
        for column in row_group["columns"]
        if column["has_dictionary_page"]
    ] == ["source"]
    assert "INT96" not in {column["physical_type"] for column in row_group["columns"]}
    assert (configs_during_write, session.conf.getAll) == (
        [initial_config],
        initial_config,
    )


def test_panes_are_aggregated_without_extra_shuffle_and_can_span_batches(
    spark, tmp_path, monkeypatch
):
    plans = {}
    original_stored = MicroBatch.stored
    averages = []

    def spy_stored(batch, df):
        plans["panes" if "pane" in df.columns else "minutes"] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_stored(batch, df)

    def collect_batch(_, detection):
        averages.extend(
            values(
                detection.averages.where("station_id = 0"),
                "window_end",
                "n",
                "total",
                "group_id",
            )
        )

    monkeypatch.setattr(MicroBatch, "stored", spy_stored)
    detect_in_micro_batches(
        spark,
        tmp_path,
        [(0, 0, 1), (0, 2, 2), reading(0, 4, 4, group_id=8)],
        [11, 13],
        collect_batch,
    )
    assert averages == [(end, 3, 7, 8) for end in range(5, 65, 5)]
    assert not [
        line
        for line in plans["panes"].splitlines()
        if " Exchange " in line and "pane#" in line
    ]


def test_baseline_keeps_all_partial_aggregates_of_old_pane_regardless_of_access_order(
    spark, tmp_path
):
    rows = [(0, 300, 101)] * 10 + [(0, 301, 100), (0, 0, 10), (0, 4, 30)]
    fault_seqs, counts = [], []

    def collect_batch(_, detection):
        fault_seqs.extend(values(detection.faults, "seq"))
        counts.extend(values(detection.averages.where("station_id = 0"), "n"))

    detect_in_micro_batches(spark, tmp_path, rows, [11, 200], collect_batch)
    assert (fault_seqs, counts) == ([0], [2] * 12 + [11] * 12)
