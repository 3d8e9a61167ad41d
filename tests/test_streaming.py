"""Tests that streaming matches batch results regardless of batch boundaries, arrival order, restarts and retries."""

from contextlib import ExitStack

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from plumeline.folders import Folder
from plumeline.queries import live
from plumeline.session import CLUSTER_CONFIG
from plumeline.sinks.tables import Table
from plumeline.sources.tables import read_archive
from plumeline.streaming import arrival, sensors
from plumeline.streaming.detection import start_detection
from plumeline.streaming.jobs import RunOptions, StreamingJob
from plumeline.streaming.replay import Replay
from plumeline.streaming.steps import MicroBatch
from tests.compare import assert_same_rows, run_sql
from tests.rows import configured, methane, temperature, values


def make_batched_replay_rows(build_df, *batches):
    """Build a DataFrame with a `batch` column that `Replay` can use to split it into exactly these batches."""
    batch_ids = [batch_id for batch_id, rows in enumerate(batches) for _ in rows]
    return build_df([row for rows in batches for row in rows]).withColumn(
        "batch", lit(batch_ids)[col("seq")]
    )


def inject_failure_before_commit(monkeypatch):
    """Make a micro-batch fail after completing all of its writes, so that Spark has to retry it."""
    original_commit = MicroBatch.commit

    def commit_and_fail(batch):
        if original_commit(batch):
            raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(MicroBatch, "commit", commit_and_fail)


def replay_with_restarts(replay, start):
    """Run the replay through a clean stop, a mid-batch failure, a run to completion and a final restart."""
    replay.play(start(), slices=1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        inject_failure_before_commit(patch)
        replay.play(start(), slices=1)
    replay.play(start())
    replay.play(start())


def test_lateness_flags_are_independent_of_batch_boundaries(spark, rough_dir, tmp_path):
    tables = dict(zip(("methane", "temperature"), read_archive(spark, rough_dir)))
    replay = Replay(Folder(spark, str(tmp_path)), tables, col("seq"), slices=5)
    output = Table(spark, str(tmp_path / "output"))
    options = RunOptions(str(tmp_path / "checkpoint"))
    streams = [replay.stream(name) for name in tables]
    replay_with_restarts(
        replay, lambda: arrival.start_lateness_marking(*streams, output, options)
    )
    assert_same_rows(output.read(), run_sql(live.STREAM_WATERMARK_SQL, rough_dir))


def test_reordering_is_independent_of_batch_boundaries(spark, rough_dir, tmp_path):
    tables = {"methane": read_archive(spark, rough_dir)[0]}
    replay = Replay(Folder(spark, str(tmp_path)), tables, col("seq"), slices=5)
    output = Table(spark, str(tmp_path / "output"))
    options = RunOptions(str(tmp_path / "checkpoint"))
    stream = replay.stream("methane")
    heartbeats = replay.heartbeats()
    replay_with_restarts(
        replay,
        lambda: arrival.start_reordering(
            stream, output, options, heartbeats=heartbeats
        ),
    )
    assert_same_rows(output.read(), run_sql(live.STREAM_REORDER_SQL, rough_dir))


def test_readings_are_buffered_for_slower_feed_and_late_rows_are_separated(
    spark, tmp_path
):
    tables = {
        "methane": make_batched_replay_rows(
            lambda rows: methane(spark, rows),
            [(0, 25, 0), (0, 100, 0)],
            [(0, 20, 0), (0, 21, 0)],
        ),
        "temperature": make_batched_replay_rows(
            lambda rows: temperature(spark, rows), [(1, 30, 1)], [(0, 25, 7)]
        ),
    }
    replay = Replay(Folder(spark, str(tmp_path)), tables, col("batch"), slices=2)
    output = Table(spark, str(tmp_path / "output"))
    options = RunOptions(str(tmp_path / "checkpoint"))
    late_timestamps = []

    def write_batch(batch, detection):
        batch.output(output.append, detection.calibrated, batch.name)
        late_timestamps.extend(values(detection.late, "event_ts"))

    streams = [replay.stream(name) for name in tables]
    replay.play(
        start_detection(*streams, write_batch, options, heartbeats=replay.heartbeats())
    )
    assert values(output.read(), "event_ts", "calibrated") == [
        (21, 0),
        (25, 14),
        (100, 14),
    ]
    assert late_timestamps == [20]


def start_parquet_sink(stream_df, tmp_path):
    writer = RunOptions(str(tmp_path)).writer(stream_df, "checkpoint")
    return StreamingJob(writer.format("parquet").start(str(tmp_path / "output")))


@pytest.fixture(params=[{}, CLUSTER_CONFIG], ids=["in memory", "RocksDB"])
def state_store(request, spark):
    with ExitStack() as stack:
        for key, value in request.param.items():
            stack.enter_context(configured(spark, key, value))
        yield


@pytest.mark.usefixtures("state_store")
def test_deduplicates_across_restart_and_evicts_state(spark, tmp_path):
    batches = [(0, 0, 5), (0, 0, 6), (0, 9, 5)], [(0, 0, 5), (0, 9, 5), (0, 9, None)]
    methane_df = make_batched_replay_rows(lambda rows: methane(spark, rows), *batches)
    replay = Replay(
        Folder(spark, str(tmp_path)), {"methane": methane_df}, col("batch"), slices=2
    )
    deduplicated_df = sensors.drop_redeliveries(
        replay.stream("methane"), heartbeats=replay.heartbeats()
    )
    for _ in batches:
        job = start_parquet_sink(deduplicated_df, tmp_path)
        replay.play(job, slices=1)
    assert values(spark.read.parquet(str(tmp_path / "output")), "seq") == [0, 1, 2]
    last_heartbeat_row_count = 1
    assert (
        job.queries[0].lastProgress.stateOperators[0].numRowsTotal
        <= last_heartbeat_row_count
    )


def test_replay_stopped_before_flush_flushes_on_resume(spark, tmp_path):
    replay = Replay(
        Folder(spark, str(tmp_path)),
        {"methane": methane(spark, [(0, 0, 5)])},
        col("seq"),
        slices=1,
    )
    deduplicated_df = sensors.drop_redeliveries(
        replay.stream("methane"), heartbeats=replay.heartbeats()
    )
    output_counts = []
    for no_data_batches_enabled in (False, True):
        with configured(
            spark,
            "spark.sql.streaming.noDataMicroBatches.enabled",
            no_data_batches_enabled,
        ):
            replay.play(start_parquet_sink(deduplicated_df, tmp_path))
        output_counts.append(
            spark.read.schema(deduplicated_df.schema)
            .parquet(str(tmp_path / "output"))
            .count()
        )
    assert output_counts == [0, 1]


def test_silent_station_is_reported_without_waiting_for_its_next_reading(
    spark, tmp_path
):
    batches = [(0, 0, 5), (1, 11, 5), (2, 0, 5), (2, 75, 5)], [
        (1, 71, 5),
        (0, 80, None),
        (2, 100, 5),
        (2, 131, 5),
    ]
    methane_df = make_batched_replay_rows(lambda rows: methane(spark, rows), *batches)
    replay = Replay(
        Folder(spark, str(tmp_path)),
        {"methane": methane_df},
        col("batch"),
        slices=2,
        closing_s=0,
    )
    for _ in batches:
        replay.play(
            start_parquet_sink(
                sensors.detect_silent_stations(replay.stream("methane")), tmp_path
            ),
            slices=1,
        )
        silent_stations_df = spark.read.parquet(str(tmp_path / "output"))
        assert values(silent_stations_df, "station_id", "last_seen", "silent_at") == [
            (0, 0, 60),
            (2, 0, 60),
        ]
