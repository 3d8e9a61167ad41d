"""Tests that while one feed lags, the monitor only buffers the other feed's readings and evicts no state."""

from pyspark.sql.functions import timestamp_seconds

from plumeline.schemas import KINDS
from plumeline.sinks.tables import Table
from plumeline.sources.feeds import Feed
from plumeline.streaming.jobs import RunOptions
from plumeline.streaming.monitor import MonitorOutputs, start_monitor
from tests.rows import START_EPOCH_S, values


def send(spark, feed_dir, readings):
    """Append one file to the feed with a line per `(station, second, value)` tuple. All stations share a site."""
    rows = [
        (
            100 * second + station,
            START_EPOCH_S + second,
            f"{station}\t7\t{START_EPOCH_S + second}\t{value}\t34.8,-118.2\t",
        )
        for station, second, value in readings
    ]
    feed_df = spark.createDataFrame(
        rows, "seq long, received_at long, line string"
    ).coalesce(1)
    feed_df.withColumn("received_at", timestamp_seconds("received_at")).write.mode(
        "append"
    ).parquet(str(feed_dir))


def test_batch_that_does_not_advance_watermark_writes_no_output_and_retains_state(
    spark, tmp_path
):
    methane_dir, temperature_dir = (tmp_path / kind for kind in KINDS)
    outputs = MonitorOutputs(
        str(tmp_path / "rejected"), journal=str(tmp_path / "journal")
    )
    monitor_args = (
        spark,
        Feed(str(methane_dir)),
        Feed(str(temperature_dir)),
        outputs,
        RunOptions(str(tmp_path / "state")),
    )
    send(spark, methane_dir, [(1, 0, 6000), (2, 0, 6000), (9, 11, 1700)])
    send(spark, temperature_dir, [(9, 11, 20)])
    with start_monitor(*monitor_args) as job:
        job.catch_up()
        for readings in ([(1, 12, 8000)], [(2, 13, 8000), (9, 40, 1700)]):
            send(spark, methane_dir, readings)
            job.catch_up()
    send(spark, temperature_dir, [(9, 40, 20)])
    with start_monitor(*monitor_args) as job:
        job.catch_up()

    journal = Table(spark, outputs.journal)
    assert len(journal.notes()["entries"]) == 2
    assert values(journal.read().where("kind != 'average'"), "station_id", "ts") == [
        (2, 13)
    ]
    assert set(
        values(
            journal.read().where("kind = 'average' AND station_id = 1"), "concentration"
        )
    ) == {6000, 7000}
