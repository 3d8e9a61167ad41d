"""End-to-end tests for the streaming services, run through the CLI with new input files added between runs."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from plumeline.cli import main
from plumeline.queries import dashboard
from plumeline.schemas import FEED
from plumeline.sinks.tables import Table
from plumeline.sources.feeds import Feed
from plumeline.streaming.jobs import RunOptions
from plumeline.streaming.loaders import read_message_archive
from plumeline.streaming.monitor import MonitorOutputs, start_monitor
from plumeline.streaming.steps import MicroBatch
from tests.rows import (
    START_EPOCH_S,
    make_feed_rows,
    delete_last_commit,
    values,
    write_parquet_atomically,
)


def run(command: str, checkpoint_root: Path, *extra_args: str, **paths: object) -> None:
    flags = [
        arg
        for name, path in paths.items()
        for arg in (f"--{name.replace('_', '-')}", str(path))
    ]
    main(
        [
            command,
            "--checkpoint",
            str(checkpoint_root / command),
            "--available-now",
            *flags,
            *extra_args,
        ]
    )


def send(feed_dir: Path, first_seq: int, *messages: str | None, name: str = "") -> None:
    """Append messages to a feed, with arrival times one second apart starting at second `first_seq`."""
    write_parquet_atomically(
        feed_dir / f"{first_seq}{name}.parquet",
        FEED,
        make_feed_rows(messages, first_seq),
    )


def sensor_line(station: int, second: int, value: float) -> str:
    return (
        f"{station}\t{station // 2}\t{START_EPOCH_S + second}\t{value}\t34.8,-118.2\t\n"
    )


def test_pipeline_converts_sensor_lines_to_map_markers_via_text_feeds(spark, tmp_path):
    methane = tmp_path / "methane"
    temperature = tmp_path / "temperature"
    status_feed = f"text:{tmp_path}/status"
    average_feed = f"text:{tmp_path}/averages"

    def run_pipeline():
        outputs = {
            "quarantine": tmp_path / "quarantine",
            "status_feed": status_feed,
            "average_feed": average_feed,
        }
        run("monitor", tmp_path, methane=methane, temperature=temperature, **outputs)
        run(
            "load-status",
            tmp_path,
            feed=status_feed,
            table=tmp_path / "current",
            markers=tmp_path / "map",
        )
        run("load-averages", tmp_path, feed=average_feed, table=tmp_path / "history")
        return values(spark.read.json(str(tmp_path / "map")), "station_id", "kind")

    # The malformed line is synthetic test data.
    send(
        methane,
        14,
        *(sensor_line(s % 2, s, 6000) for s in range(4)),
        "garbled",
        sensor_line(8, 14, 1800),
    )
    send(temperature, 14, sensor_line(8, 14, 20))
    assert run_pipeline() == [(1, "leak")]

    delete_last_commit(tmp_path / "monitor" / "detection")
    send(
        methane,
        200,
        *(sensor_line(1, s, -1) for s in range(14, 4, -1)),
        sensor_line(8, 200, 1800),
    )
    send(temperature, 200, sensor_line(8, 200, 20))
    assert run_pipeline() == [(1, "faulty")]

    assert spark.read.text(str(tmp_path / "status")).count() == 2
    assert values(
        spark.read.parquet(str(tmp_path / "quarantine")), "line", "reason"
    ) == [("garbled", "field_count")]
    window_counts_df = (
        Table(spark, str(tmp_path / "history")).read().groupBy("station_id").count()
    )
    assert values(window_counts_df, "station_id", "count") == [
        (0, 12),
        (1, 14),
        (8, 12),
    ]


def has_received_clock_rows(job) -> bool:
    return any(
        progress.sources[-1].numInputRows for progress in job.queries[0].recentProgress
    )


def test_idle_temperature_feed_does_not_block_alert(spark, tmp_path):
    send(tmp_path / "methane", 0, *(sensor_line(s % 2, s, 6000) for s in range(4)))
    (tmp_path / "temperature").mkdir()
    feeds = [Feed(str(tmp_path / name)) for name in ("methane", "temperature")]
    outputs = MonitorOutputs(
        str(tmp_path / "quarantine"), status_table=str(tmp_path / "status")
    )
    table = Table(spark, outputs.status_table)
    deadline = time.monotonic() + 300
    with start_monitor(
        spark, *feeds, outputs, RunOptions(str(tmp_path / "checkpoint")), idle_s=30
    ) as job:
        while (
            not (has_received_clock_rows(job) and table.exists())
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    assert values(table.read(), "station_id", "alert_status") == [(1, 1)]


def test_monitor_options_quarantine_future_timestamps_and_drop_redeliveries(
    spark, tmp_path
):
    methane = tmp_path / "methane"
    temperature = tmp_path / "temperature"
    journal = tmp_path / "journal"
    duplicate_lines = [sensor_line(station, 0, 6000) for station in (0, 0, 1, 1)]
    send(
        methane,
        11,
        *duplicate_lines,
        sensor_line(8, 15, 1800),
        sensor_line(9, 9999, 1800),
    )
    send(temperature, 15, sensor_line(8, 15, 20), sensor_line(9, 9999, 20))
    paths = {
        "methane": methane,
        "temperature": temperature,
        "quarantine": tmp_path / "quarantine",
        "journal": journal,
    }
    run("monitor", tmp_path, "--max-lead-s", "60", "--drop-redeliveries", **paths)
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "reason") == [
        "future",
        "future",
    ]
    assert values(Table(spark, str(journal)).read(), "kind", "ts") == [
        ("average", 5),
        ("average", 5),
    ]


def test_stale_or_replayed_message_does_not_overwrite_newer_status(spark, tmp_path):
    feed = tmp_path / "feed"
    table = tmp_path / "table"
    send(feed, 10, "1,0,-5,0,,,0,0,1", None)
    run("load-status", tmp_path, feed=feed, table=table)
    delete_last_commit(tmp_path / "load-status" / "status")
    send(feed, 0, "1,0,6000,9000,,,0,1,0", "2,1,7000,9000,,,0,1,0")
    run("load-status", tmp_path, feed=feed, table=table)
    rows = values(
        Table(spark, str(table)).read(),
        "station_id",
        "concentration",
        "update_timestamp",
    )
    assert rows == [(1, -5, 10), (2, 7000, 1)]


def test_load_averages_keeps_duplicate_messages_but_ignores_replayed_batch(
    spark, tmp_path
):
    feed = tmp_path / "feed"
    table = tmp_path / "table"
    send(feed, 0, "1,0,5.0,,", "1,0,5.0,,", "1,0,NaN,,")
    send(feed, 10, "2,1,6.0,,")
    run("load-averages", tmp_path, feed=f"{feed}?batch_limit=1", table=table)
    delete_last_commit(tmp_path / "load-averages" / "averages")
    run("load-averages", tmp_path, feed=feed, table=table)
    assert values(
        Table(spark, str(table)).read(), "station_id", "update_timestamp"
    ) == [(1, 0), (1, 1), (2, 10)]


def test_archive_can_start_from_latest_and_catches_up_after_restart(spark, tmp_path):
    feed_args = [
        "--feed",
        "all",
        str(tmp_path / "a"),
        "--feed",
        "new",
        f"{tmp_path / 'b'}?start=latest",
    ]
    for first_seq, text in ((0, "before\r\n"), (86_400, None)):
        send(tmp_path / "a", first_seq, text)
        send(tmp_path / "b", first_seq, text)
        run("archive", tmp_path, *feed_args, output=tmp_path / "messages")
    archived_rows = values(
        read_message_archive(spark, str(tmp_path / "messages")), "feed", "seq", "line"
    )
    assert archived_rows == [
        ("all", 0, "before\r\n"),
        ("all", 86_400, None),
        ("new", 86_400, None),
    ]
    assert (tmp_path / "messages" / "feed=new" / "day=2024-01-02").is_dir()


def test_monitor_defaults_detect_leak_despite_clock_skew_and_quarantine_late_lines(
    spark, tmp_path
):
    paths = {
        name: tmp_path / name
        for name in ("methane", "temperature", "quarantine", "status_table")
    }
    for feed in ("methane", "temperature"):
        send(
            paths[feed],
            20,
            sensor_line(8, 20, 20),
            sensor_line(6, 200, 20),
            sensor_line(9, 86_400, 20),
        )
    run("monitor", tmp_path, **paths)
    leak_lines = [sensor_line(second % 2, second, 6000) for second in range(30, 34)]
    send(
        paths["methane"],
        45,
        *leak_lines,
        sensor_line(8, 3, 1800),
        sensor_line(8, 50, 1800),
    )
    send(paths["temperature"], 50, sensor_line(8, 50, 20))
    run("monitor", tmp_path, **paths)
    assert values(
        spark.read.parquet(str(paths["status_table"])), "station_id", "alert_status"
    ) == [(1, 1)]
    quarantined_rows = values(
        spark.read.parquet(str(paths["quarantine"])), "reason", "line"
    )
    assert quarantined_rows == [("future", sensor_line(9, 86_400, 20))] * 2 + [
        ("late", sensor_line(8, 3, 1800))
    ]


def test_monitor_backlog_recovers_both_tables_after_failure_and_rejects_changed_input(
    spark, tmp_path
):
    methane = tmp_path / "methane_lines.parquet"
    send(methane, 0, *(sensor_line(second % 2, second, 6000) for second in range(60)))
    send(
        tmp_path / "temperature_lines.parquet",
        0,
        *(sensor_line(8, second, 20) for second in range(0, 60, 5)),
    )
    options = {
        "data": "",
        "checkpoint": "state",
        "quarantine": "bad",
        "status-table": "now",
        "history-table": "past",
    }
    command = [
        "monitor-backlog",
        *(f"--{option}={tmp_path / name}" for option, name in options.items()),
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(MicroBatch, "commit", lambda batch: 1 / 0)
        main(command)
    main(command)
    assert values(
        spark.read.parquet(str(tmp_path / "now")), "station_id", "update_timestamp"
    ) == [(0, 58), (1, 59)]
    history = values(
        spark.read.parquet(str(tmp_path / "past")), "station_id", "update_timestamp"
    )
    assert history == [
        (station, window_end) for station in (0, 1) for window_end in range(5, 120, 5)
    ]
    send(methane, 100, sensor_line(0, 100, 6000))
    with pytest.raises(ValueError, match="backlog has changed"):
        main(command)


def test_text_files_with_same_mtime_lose_no_status_updates(spark, tmp_path):
    feed = tmp_path / "feed"
    table = tmp_path / "table"
    feed.mkdir()
    batches = [
        {"b": "2,1,1,0,,,0,1,0\n1,0,-5,0,,,0,0,1", "c": "1,0,6000,0,,,0,1,0"},
        {"a": "2,1,7000,0,,,0,1,0"},
    ]
    for files in batches:
        for name, text in files.items():
            (feed / name).write_text(text)
            os.utime(feed / name, (START_EPOCH_S, START_EPOCH_S))
        run("load-status", tmp_path, feed=f"text:{feed}", table=table)
    assert values(spark.read.parquet(str(table)), "station_id", "concentration") == [
        (1, 6000),
        (2, 7000),
    ]


def test_archive_deduplicates_redelivered_files(spark, tmp_path):
    feed_args = [arg for name in "ab" for arg in ("--feed", name, str(tmp_path / name))]
    send(tmp_path / "a", 0, "x", "x")
    send(tmp_path / "b", 5, "y")
    run("archive", tmp_path, *feed_args, output=tmp_path / "messages")
    for suffix in ("-again", "-once-more"):
        send(tmp_path / "a", 0, "x", "x", "x", name=suffix)
    send(tmp_path / "b", 0, "z")
    run("archive", tmp_path, *feed_args, output=tmp_path / "messages")
    archived_rows = values(
        spark.read.parquet(str(tmp_path / "messages")), "feed", "seq"
    )
    assert archived_rows == [("a", 0), ("a", 1), ("a", 2), ("b", 0), ("b", 5)]


def test_compaction_preserves_rows_and_loader_resumes_afterwards(spark, tmp_path):
    feed = tmp_path / "feed"
    table = tmp_path / "table"

    def read_rows():
        return values(spark.read.parquet(str(table)), "seq", "concentration")

    for first_seq in (0, 10, 86_400):
        send(feed, first_seq, "1,0,5.0,,", "1,0,5.0,,")
    run("load-averages", tmp_path, feed=f"{feed}?batch_limit=1", table=table)
    original_rows = read_rows()
    second_day_files = list(table.glob("day=2024-01-02/part-*"))
    file_listings = []
    for _ in range(2):
        main(["compact", "--table", str(table)])
        file_listings.append(sorted(table.glob("day=*/part-*")))
    assert read_rows() == original_rows and len(original_rows) == 6
    assert (
        file_listings[0] == file_listings[1]
        and file_listings[0][1:] == second_day_files
    )
    single_day_plan = (
        spark.read.parquet(str(table))
        .where("day = '2024-01-02'")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "PartitionFilters: [isnotnull(day" in single_day_plan.toString()

    send(feed, 10, "1,0,5.0,,", "1,0,5.0,,", "1,0,7.0,,", name="-again")
    run("load-averages", tmp_path, feed=feed, table=table)
    assert read_rows() == sorted([*original_rows, (12, 7)])


def test_dashboard_shows_only_latest_status_from_serving_tables(spark, tmp_path):
    data_dir = tmp_path / "serving"
    feeds = {name: tmp_path / name for name in ("status", "averages")}
    for seq, message in enumerate(["1,0,6000,0,,,0,1,0", "1,0,-5,0,,,0,0,1"]):
        send(feeds["status"], seq, message)
        send(feeds["averages"], seq, f"1,0,{seq},,")
        run("serve", tmp_path, data=data_dir, **feeds)
    assert values(dashboard.flagged_stations(spark, str(data_dir)), "kind") == [
        "faulty"
    ]
    assert values(dashboard.site_status(spark, str(data_dir)), "stations", "state") == [
        (1, "faulty")
    ]
    assert values(
        dashboard.station_timeseries(spark, str(data_dir), 1),
        "point_no",
        "concentration",
    ) == [(1, 0), (2, 1)]
    assert values(spark.read.json(str(data_dir / "markers")), "kind") == ["faulty"]
    assert values(spark.read.json(str(data_dir / "snapshot")), "concentration") == [-5]
