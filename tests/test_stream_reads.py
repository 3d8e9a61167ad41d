"""Tests for scan and shuffle counts per micro-batch, and for correct handling of edge-case rows."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, unix_seconds, when

from plumeline import sizing
from plumeline.folders import Folder
from plumeline.operators.averages import AVERAGE_COLUMNS
from plumeline.operators.lateness import (
    to_feed_schema,
    max_event_ts_by_block,
    with_progress,
)
from plumeline.operators.ordered import BLOCK_SPAN
from plumeline.plans.exports import publish_averages
from plumeline.queries import live
from plumeline.schemas import KINDS, METHANE, TEMPERATURE
from plumeline.scratch import materialize
from plumeline.sinks.tables import Table
from plumeline.sources.feeds import Feed
from plumeline.sources.tables import read_archive
from plumeline.streaming import arrival, readings
from plumeline.streaming.detection import STAGE, start_detection
from plumeline.streaming.jobs import RunOptions
from plumeline.streaming.replay import Replay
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
from tests.test_stream_work import detect_in_micro_batches
from tests.test_streaming import make_batched_replay_rows, replay_with_restarts


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def make_replay_from_batches(spark, folder, monkeypatch, closing_s=None, **batches):
    """Build a replay that emits exactly the given batches for each feed."""
    builders = {
        "methane": lambda rows: methane(spark, rows),
        "temperature": lambda rows: temperature(spark, rows),
    }
    tables = {
        feed: make_batched_replay_rows(builders[feed], *rows)
        for feed, rows in batches.items()
    }
    monkeypatch.setattr(
        type(tables["methane"]),
        "approxQuantile",
        lambda *_: range(len(batches["methane"]) - 1),
    )
    return Replay(Folder(spark, str(folder)), tables, col("batch"), closing_s=closing_s)


def test_averages_scan_each_batch_three_times_and_final_batch_twice(
    spark, tmp_path, monkeypatch
):
    write_parquet_atomically(
        tmp_path / "methane_readings.parquet",
        METHANE,
        [reading(0, second, 5) for second in range(100)],
    )
    write_parquet_atomically(
        tmp_path / "temperature_readings.parquet",
        TEMPERATURE,
        [reading(0, second, 1) for second in range(100)],
    )
    jobs, original_play = [], Replay.play
    monkeypatch.setattr(
        Replay,
        "play",
        lambda replay, job: (jobs.append(job), original_play(replay, job)),
    )
    monkeypatch.setattr(
        type(spark.range(1)), "approxQuantile", lambda *_: [START_EPOCH_S + 49]
    )
    result_df = live.stream_sliding_average(spark, str(tmp_path))
    assert_same_rows(result_df, run_sql(live.STREAM_SLIDING_AVERAGE_SQL, str(tmp_path)))
    rows_read = [
        batch.numInputRows
        for batch in jobs[0].queries[0].recentProgress
        if batch.numInputRows
    ]
    assert rows_read == [3 * 100, 2 * 101]


def test_averages_keep_no_pane_state_for_silent_station(spark, tmp_path):
    detect_in_micro_batches(
        spark,
        tmp_path,
        [(0, 0, 1), (1, 180, 2)],
        [200],
        lambda _, detection: detection.averages,
    )
    state_df = spark.read.parquet(
        str(tmp_path / "checkpoint" / STAGE / "carried" / "batch=0" / "rows")
    )
    assert values(state_df.select("panes.station_id").dropna(), "station_id") == [1]


def test_summary_averages_handle_out_of_order_rows_restarts_and_retries(
    spark, rough_dir, tmp_path
):
    tables = dict(zip(KINDS, read_archive(spark, rough_dir)))
    jittered_ts = unix_seconds("event_ts") + pmod(F.hash("seq"), lit(10))
    replay = Replay(Folder(spark, str(tmp_path)), tables, jittered_ts, slices=4)
    output = Table(spark, str(tmp_path / "output"))
    options = RunOptions(str(tmp_path / "checkpoint"))

    def write_batch(batch, detection):
        batch.output(
            output.append, detection.averages.select(*AVERAGE_COLUMNS), batch.name
        )

    args = (*map(replay.stream, KINDS), write_batch, options)
    replay_with_restarts(
        replay,
        lambda: start_detection(
            *args, heartbeats=replay.heartbeats(), calibrates_all=True
        ),
    )
    assert_same_rows(output.read(), run_sql(live.STREAM_SLIDING_AVERAGE_SQL, rough_dir))


def test_summary_preserves_batch_results_for_null_duplicate_late_and_buffered_rows(
    spark, tmp_path, monkeypatch
):
    null_key_rows = [reading(0, 1, 9, station_id=None), reading(0, 1, 9, event_ts=None)]
    duplicates = [(0, 5, 0), reading(0, 5, 0, seq=0)]
    late_row = (0, 19, 50)
    batches = {
        "methane": [
            [*duplicates, *null_key_rows, (0, 22, 0), (1, 30, None)],
            [late_row, (0, 26, 0)],
            [(0, 45, 0), (0, 55, 0)],
        ],
        "temperature": [
            [(0, 0, 1), *null_key_rows, (0, 25, 2), (1, 31, float("nan"))],
            [late_row],
            [(0, 46, 3)],
        ],
    }

    def collect_batch_results(calibrates_all):
        folder = tmp_path / str(calibrates_all)
        batch_results = []
        replay = make_replay_from_batches(
            spark, folder, monkeypatch, closing_s=START_EPOCH_S + 60, **batches
        )

        def collect_batch(batch, detection):
            batch_results.append(
                (values(detection.calibrated, "event_ts", "calibrated"), batch.values)
            )

        args = (
            *map(replay.stream, KINDS),
            collect_batch,
            RunOptions(str(folder / "checkpoint")),
        )
        replay.play(
            start_detection(
                *args, heartbeats=replay.heartbeats(), calibrates_all=calibrates_all
            )
        )
        return batch_results

    summary_results = collect_batch_results(True)
    assert [rows for rows, _ in summary_results] == [
        [(5, 2), (5, 2)],
        [],
        [(22, 2), (26, 4), (45, 4)],
    ]
    assert summary_results == collect_batch_results(False)


def test_empty_feeds_have_no_averages(spark, tmp_path):
    write_parquet_atomically(tmp_path / "methane_readings.parquet", METHANE, [])
    write_parquet_atomically(tmp_path / "temperature_readings.parquet", TEMPERATURE, [])
    assert live.stream_sliding_average(spark, str(tmp_path)).isEmpty()


def test_progress_aggregates_blocks_once_without_joins(spark, rough_dir):
    plan = get_final_plan(
        with_progress(to_feed_schema(read_archive(spark, rough_dir)[0], "methane"))
    )
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 0)


def test_progress_scans_input_once_with_precomputed_block_maxima(spark, rough_dir):
    feed_df = to_feed_schema(read_archive(spark, rough_dir)[0], "methane")
    result_df = with_progress(feed_df, materialize(max_event_ts_by_block(feed_df)))
    assert_same_rows(result_df, with_progress(feed_df))
    assert (
        len(
            [
                line
                for line in get_final_plan(result_df).splitlines()
                if "FileScan" in line and "feed#" not in line
            ]
        )
        == 1
    )


def test_reorder_uses_only_broadcast_joins_for_skewed_stations(
    spark, rough_dir, monkeypatch
):
    plans, original_append = [], Table.append

    def spy_append(table, df, entry):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_append(table, df, entry)

    monkeypatch.setattr(Table, "append", spy_append)
    assert_same_rows(
        live.stream_reorder(spark, rough_dir),
        run_sql(live.STREAM_REORDER_SQL, rough_dir),
    )
    joins = [line for plan in plans for line in plan.splitlines() if " Join " in line]
    assert joins and all("strategy=broadcast" in line for line in joins)


def test_null_seq_row_advances_progress_but_is_dropped(spark):
    rows = [
        reading(0, 7, 1, seq=None),
        (0, 9, 1),
        reading(0, 1, 1, event_ts=None),
        reading(0, 3, 1, seq=1 << 50),
    ]
    result_df = with_progress(to_feed_schema(methane(spark, rows), "methane"))
    assert values(result_df, "seq", "progress") == [(1, 7), (2, 9), (1 << 50, 9)]


@pytest.mark.parametrize("most_rows", [1, 100], ids=["crowded", "uncut"])
def test_ordinals_continue_across_batches_with_null_duplicate_and_late_rows(
    spark, tmp_path, monkeypatch, most_rows
):
    null_key_rows = [
        reading(0, 14, 1, station_id=None),
        reading(0, 0, 1, event_ts=None),
    ]
    first_rows = [
        reading(0, 2, 1),
        reading(0, 2, 1, seq=0),
        reading(0, 1, None),
        reading(1, 1, 1),
        reading(0, 9, 1),
    ]
    events_by_block = enumerate([(0, 4), (0, 9), (0, 8), (1, 30), (2, 30)], 1)
    later_rows = [
        reading(station, second, 1, seq=block * BLOCK_SPAN)
        for block, (station, second) in events_by_block
    ]
    write_parquet_atomically(
        tmp_path / "methane_readings.parquet",
        METHANE,
        first_rows + null_key_rows + later_rows,
    )
    monkeypatch.setattr(arrival, "_MOST_ROWS_UNCUT", most_rows, raising=False)
    monkeypatch.setattr(type(spark.range(1)), "approxQuantile", lambda *_: [100])
    assert values(
        live.stream_reorder(spark, str(tmp_path)), "station_id", "ordinal", "seq"
    ) == [
        *(
            (0, ordinal, seq)
            for ordinal, seq in enumerate(
                [2, 0, 0, 3 * BLOCK_SPAN, 4, 2 * BLOCK_SPAN], 1
            )
        ),
        (1, 1, 3),
        (1, 2, 4 * BLOCK_SPAN),
        (2, 1, 5 * BLOCK_SPAN),
    ]


def test_reorder_emits_no_rows_for_empty_feed(spark, tmp_path):
    write_parquet_atomically(tmp_path / "methane_readings.parquet", METHANE, [])
    assert live.stream_reorder(spark, str(tmp_path)).isEmpty()


def test_micro_batch_scans_only_requested_state_rows(spark, tmp_path):
    edge_case_df = spark.createDataFrame([(None,), (1,), (1,)], "id long")
    first_batch = MicroBatch(Folder(spark, str(tmp_path)), 0, None)
    for name, df in {
        "odd": edge_case_df,
        "none": edge_case_df.limit(0),
        "many": spark.range(1000),
    }.items():
        first_batch.hand_on(name, df)
    first_batch.store_carried()
    first_batch.commit()
    for name, ids in {"odd": [None, 1, 1], "none": []}.items():
        state_df = MicroBatch(Folder(spark, str(tmp_path)), 1, None).carried(
            name, like=edge_case_df
        )
        state_df.collect()
        scan = state_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            values(state_df, "id"),
            scan.metrics().apply("numOutputRows").value(),
        ) == (ids, len(ids))


def test_state_rows_without_name_column_are_still_readable(spark, tmp_path):
    state_columns = [
        when(col("id") % 2 == remainder, struct("id")).alias(name)
        for remainder, name in enumerate(["even", "odd"])
    ]
    spark.range(4).select(*state_columns).write.parquet(
        str(tmp_path / "batch=0" / "rows")
    )
    (tmp_path / "batch=0" / "values.json").write_text("{}")
    assert values(
        MicroBatch(Folder(spark, str(tmp_path)), 1, None).carried(
            "odd", like=spark.range(1)
        ),
        "id",
    ) == [1, 3]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_events_with_averages_do_not_recalibrate_clean_stations(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    duplicates = [(0, 57, 6000), reading(0, 57, 6000, seq=0)]
    low_in_separate_batch = [
        (1, 58, 6000),
        (1, 63, 2000),
        (1, 66, 6000),
        (1, 67, None),
        (1, 68, 6000),
    ]
    null_key_rows = [reading(0, second, 6000, station_id=None) for second in (58, 59)]
    rows = (
        duplicates
        + low_in_separate_batch
        + null_key_rows
        + [(2, second, 1800) for second in range(0, 120, 10)]
    )
    calibrated_stations = set()
    events = []
    original_calibrate = readings.Readings.calibrated_from

    def spy_calibrate(source, methane_df, *args):
        calibrated_stations.update(values(methane_df, "station_id"))
        return original_calibrate(source, methane_df, *args)

    def collect_batch(_, detection):
        assert "average" in detection.averages.columns
        events.extend(values(detection.events, "station_id", "event_ts"))

    monkeypatch.setattr(sizing, "_MOST_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(readings.Readings, "calibrated_from", spy_calibrate)
    detect_in_micro_batches(spark, tmp_path, rows, [72, 74], collect_batch)
    assert events == [(1, 68)]
    assert 2 not in calibrated_stations


def test_messages_are_formatted_after_the_sort(spark, tmp_path, monkeypatch):
    schema = "window_end long, station_id long, group_id long, average double, latitude double, longitude double"
    rows = [
        (10, 1, 7, 2.5, None, None),
        (5, 2, None, 1.5, 3.0, 4.0),
        (10, 1, 7, 2.5, None, None),
    ]
    plans, original_write = [], DataFrameWriter.text
    monkeypatch.setattr(
        DataFrameWriter,
        "text",
        lambda writer, path: (
            plans.append(get_final_plan(writer._df)),
            original_write(writer, path),
        ),
    )
    publish_averages(
        spark.createDataFrame(rows, schema), Feed(str(tmp_path), "text"), "all"
    )
    text = "".join(
        file.read_text() for file in sorted(tmp_path.glob("entry=all/part-*"))
    )
    assert text.splitlines() == ["2,1.5,3.0,4.0", "1,7,2.5,,", "1,7,2.5,,"]
    assert plans[0].rindex("concat_ws") < plans[0].index("Exchange")
