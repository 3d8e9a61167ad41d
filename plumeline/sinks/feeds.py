"""Publish messages to Kafka and text feeds."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, to_json

from plumeline.folders import Folder
from plumeline.sizing import estimate_sort_tasks
from plumeline.sources.feeds import LINES_PER_TEXT_FILE, Feed


def publish(
    df: DataFrame,
    feed: Feed,
    entry_id: str,
    order_by: Sequence[str],
    message: Column | None = None,
) -> None:
    """Publish one message per row, so that consumers receive each station's messages sorted by `order_by`.

    Text feeds scan `df` twice (once to sample the range partition bounds), so materialize or cache it first. Passing
    `message` as an expression instead of using the default `message` column evaluates it only once, after the sort.

    Writes to a text feed are idempotent per `entry_id`. Kafka delivery is at-least-once: an interrupted batch
    is resent, and every record has an ID header that consumers can use to deduplicate.
    """
    message = col("message") if message is None else message
    if feed.transport == "kafka":
        writer = to_kafka_records(
            df.withColumn("message", message), order_by
        ).write.format("kafka")
        writer.option("kafka.bootstrap.servers", feed.servers).option(
            "topic", feed.location
        ).save()
    elif feed.transport == "text":
        target = Folder(df.sparkSession, feed.location) / f"entry={entry_id}"
        if not target.exists():
            messages_df = _sort_messages(df, [*order_by, "station_id"]).withColumn(
                "message", message
            )
            target.commit(lambda staging_dir: _write_lines(messages_df, staging_dir))
    else:
        raise ValueError("messages can be published to text and Kafka feeds only")


def to_kafka_records(messages_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build Kafka records keyed by station. Kafka only preserves order for a key sent by a single producer."""
    message_id = to_json(struct("station_id", *order_by)).cast("binary")
    return (
        messages_df.repartition("station_id")
        .sortWithinPartitions(*order_by)
        .select(
            col("station_id").cast("string").alias("key"),
            col("message").alias("value"),
            array(struct(lit("id").alias("key"), message_id.alias("value"))).alias(
                "headers"
            ),
        )
    )


def _sort_messages(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    num_tasks = estimate_sort_tasks(df)
    return (
        df.repartitionByRange(num_tasks, *order_by).sortWithinPartitions(*order_by)
        if num_tasks
        else df.sort(*order_by)
    )


def _write_lines(messages_df: DataFrame, folder: Folder) -> None:
    """Write sorted messages as text files with increasing modification times, which determine the feed order."""
    messages_df.select("message").write.option(
        "maxRecordsPerFile", LINES_PER_TEXT_FILE
    ).text(folder.path)
    file_names = folder.names("part-")
    base_mtime_ms = time.time_ns() // 1_000_000 - len(file_names)
    for index, name in enumerate(file_names):
        folder.set_modified(name, base_mtime_ms + index)
