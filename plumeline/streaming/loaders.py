"""Load feeds into the current status, average history and message archive tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from plumeline.functions.clock import to_utc_date
from plumeline.operators.messages import parse_average_messages, parse_status_messages
from plumeline.operators.status import (
    apply_status_messages,
    dashboard_rows,
    map_markers,
)
from plumeline.schemas import STATION_STATUS
from plumeline.sinks.database import ServingDatabase
from plumeline.sinks.history import stored_averages, filter_new_messages
from plumeline.sinks.tables import DailyTable, Table
from plumeline.sources.feeds import Feed, assign_seq, subscribe
from plumeline.sources.tables import table_path
from plumeline.streaming.jobs import RunOptions, StreamingJob
from plumeline.streaming.steps import MicroBatch, start_micro_batch_query


class StatusStore:
    """Maintains the status table and keeps the optional JSON exports (markers, snapshot) and database in sync."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        markers_path: str | None = None,
        database: ServingDatabase | None = None,
        snapshot_path: str | None = None,
    ):
        self._spark = spark
        self._table = Table(spark, path)
        self._table.recover()
        views = ((markers_path, map_markers), (snapshot_path, dashboard_rows))
        self._exports = [
            (Table(spark, export_path, "json"), view)
            for export_path, view in views
            if export_path
        ]
        self._database = database
        for export, view in self._exports:
            if not export.exists():
                export.replace(view(self._stored()))

    def update(
        self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the table with `merge(existing, changes)`, unless it exists and `changes` is empty.

        `changes` is evaluated more than once.
        """
        if self._table.exists() and changes.isEmpty():
            return
        updated = self._table.replace(merge(self._stored(), changes))
        for export, view in self._exports:
            export.replace(view(updated))
        if self._database:
            self._database.upsert_status(
                updated.join(changes.select("station_id").distinct(), "station_id")
            )

    def _stored(self) -> DataFrame:
        return (
            self._table.read()
            if self._table.exists()
            else self._spark.createDataFrame([], STATION_STATUS).limit(0)
        )


def start_status_loader(
    spark: SparkSession, feed: Feed, store: StatusStore, options: RunOptions
) -> StreamingJob:
    """Upsert valid messages from a status feed into the status table."""

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        store.update(
            parse_status_messages(assign_seq(batch_df, batch.values)),
            apply_status_messages,
        )

    return StreamingJob(
        start_micro_batch_query(
            subscribe(spark, {"status": feed}, options.checkpoint),
            process_batch,
            options,
            "status",
        )
    )


def start_average_loader(
    spark: SparkSession,
    feed: Feed,
    table: DailyTable,
    options: RunOptions,
    database: ServingDatabase | None = None,
) -> StreamingJob:
    """Append valid average messages to the history table, timestamped by arrival and deduplicated by `seq`."""
    return append_averages(
        subscribe(spark, {"average": feed}, options.checkpoint),
        table,
        options,
        database,
    )


def append_averages(
    messages: DataFrame,
    table: DailyTable,
    options: RunOptions,
    database: ServingDatabase | None = None,
) -> StreamingJob:
    """Like `start_average_loader`, but for an arbitrary stream of messages."""

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        valid_df = parse_average_messages(assign_seq(batch_df, batch.values))
        averages_df = batch.cached(
            stored_averages(
                valid_df.withColumnRenamed("received_at", "update_timestamp")
            )
        )
        new_df, seq_ranges = filter_new_messages(table, averages_df, "update_timestamp")
        # Write the table last, because deduplication uses it to determine which messages are new.
        if database:
            database.append_averages(new_df.drop("day"), batch.name)
        table.append(new_df, batch.name, seq_ranges=seq_ranges)

    return StreamingJob(
        start_micro_batch_query(messages, process_batch, options, "averages")
    )


def start_dashboard_loaders(
    spark: SparkSession,
    status_feed: Feed,
    average_feed: Feed,
    data_dir: str,
    options: RunOptions,
) -> StreamingJob:
    """Maintain both serving tables and the JSON exports in `data_dir`, where the dashboard reads them."""
    store = StatusStore(
        spark,
        table_path(data_dir, "station_status"),
        f"{data_dir}/markers",
        snapshot_path=f"{data_dir}/snapshot",
    )
    history = DailyTable(spark, table_path(data_dir, "station_average"))
    job = start_status_loader(spark, status_feed, store, options)
    try:
        job.queries += start_average_loader(
            spark, average_feed, history, options
        ).queries
    except Exception:
        job.stop()
        raise
    return job


def start_archiver(
    spark: SparkSession, feeds: Mapping[str, Feed], path: str, options: RunOptions
) -> StreamingJob:
    """Archive the feeds' raw messages as Parquet, deduplicated by `seq` and partitioned by `feed` and `day`."""
    table = DailyTable(spark, path, within=["feed"])

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        messages = assign_seq(batch_df, batch.values).withColumn(
            "day", to_utc_date("received_at")
        )
        new_df, seq_ranges = filter_new_messages(table, messages, "received_at")
        table.append(new_df, batch.name, seq_ranges=seq_ranges)

    return StreamingJob(
        start_micro_batch_query(
            subscribe(spark, feeds, options.checkpoint),
            process_batch,
            options,
            "archive",
        )
    )


def read_message_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages written by `start_archiver`."""
    return DailyTable(spark, path, within=["feed"]).read()
