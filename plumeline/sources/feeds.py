"""Read message feeds from any supported transport as streams with the `schemas.FEED` schema."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import parse_qsl, quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    posexplode,
    raise_error,
    unix_millis,
    when,
    zeroifnull,
)

from plumeline.folders import Folder
from plumeline.functions.text import split_lines
from plumeline.schemas import FEED

TRANSPORTS = ("parquet", "text", "kafka")

# `seq` encodes either a Kafka offset and partition, or a text file's modification time and the line index.
KAFKA_PARTITIONS = 1 << 12
LINES_PER_TEXT_FILE = 1 << 20

_FIRST_SEQS_SCHEMA = pa.schema(
    {"feed": pa.string(), "file": pa.string(), "first": pa.int64()}
)


@dataclass(frozen=True)
class Feed:
    """Source location and read options for a message feed.

    `location` is a directory or glob of Parquet or text files, or a Kafka topic on `servers`. With `only_new`,
    a job skips existing messages on its first run. `batch_limit` is the maximum number of files or Kafka
    records per micro-batch; the rest are deferred to later batches.
    """

    location: str
    transport: str = "parquet"
    servers: str | None = None
    only_new: bool = False
    batch_limit: int | None = None

    def __post_init__(self) -> None:
        if self.transport not in TRANSPORTS:
            raise ValueError(f"transport must be one of {', '.join(TRANSPORTS)}")
        if (self.transport == "kafka") != bool(self.servers):
            raise ValueError("a Kafka feed needs servers, and no other feed takes them")

    @classmethod
    def parse(cls, uri: str) -> Feed:
        """Read `kafka://SERVERS/TOPIC`, `text:FOLDER` or `FOLDER`, plus `?start=latest&batch_limit=N`."""
        location, _, query = uri.partition("?")
        options = dict(parse_qsl(query))
        start = options.pop("start", "earliest")
        limit = options.pop("batch_limit", None)
        if options or start not in ("earliest", "latest"):
            raise ValueError(f"unknown feed options in {uri}")
        read_options = {
            "only_new": start == "latest",
            "batch_limit": int(limit) if limit else None,
        }
        if location.startswith("kafka://"):
            servers, _, topic = location.removeprefix("kafka://").partition("/")
            return cls(topic, "kafka", servers, **read_options)
        if location.startswith("text:"):
            return cls(location.removeprefix("text:"), "text", **read_options)
        return cls(location, **read_options)


def subscribe(
    spark: SparkSession, feeds: Mapping[str, Feed], checkpoint: str
) -> DataFrame:
    """Read the named feeds as one stream for the job at `checkpoint`. Pass each micro-batch to `assign_seq`."""
    return union_named_feeds(
        {
            name: _read_feed_stream(spark, feed, checkpoint)
            for name, feed in feeds.items()
        }
    )


def union_named_feeds(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union the streams, adding a `feed` column with each stream's name."""
    tagged_streams = [
        stream.withColumn("feed", lit(name)) for name, stream in streams.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_streams
    )


def assign_seq(batch_df: DataFrame, state: dict[str, int]) -> DataFrame:
    """Assign each text file line a `seq` that is unique within its feed and increases across batches.

    Files are ordered by modification time, then name. A file's range starts from its modification time so that
    other subscribers assign the same values, unless earlier files have already used them. `state` tracks the next
    available `seq` for each feed.
    """
    if "file" not in batch_df.columns:
        return batch_df
    modified_ms = unix_millis("received_at")
    line_counts = (
        batch_df.where(col("file").isNotNull())
        .groupBy("feed", modified_ms, "file")
        .count()
        .collect()
    )
    offsets = []
    for feed, mtime_ms, file, n_lines in sorted(line_counts):
        first_seq = max(
            mtime_ms * LINES_PER_TEXT_FILE, state.get(f"next seq of {feed}", 0)
        )
        state[f"next seq of {feed}"] = first_seq + n_lines
        offsets.append({"feed": feed, "file": file, "first": first_seq})
    # Safe to broadcast: one row per file in the batch, and the stream has already listed those on the driver.
    offsets_df = broadcast(
        batch_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(offsets, _FIRST_SEQS_SCHEMA)
        )
    )
    df = batch_df.join(offsets_df, ["feed", "file"], "left").withColumn(
        "seq", col("seq") + zeroifnull("first")
    )
    return df.drop("file", "first")


def _read_feed_stream(spark: SparkSession, feed: Feed, checkpoint: str) -> DataFrame:
    if feed.transport == "kafka":
        return from_kafka_records(
            spark.readStream.format("kafka").options(**kafka_options(feed)).load()
        )

    reader = spark.readStream.option("recursiveFileLookup", True)
    if feed.batch_limit:
        reader = reader.option("maxFilesPerTrigger", feed.batch_limit)
    is_text = feed.transport == "text"
    files = (
        reader.text(feed.location, wholetext=True)
        if is_text
        else reader.schema(FEED).parquet(feed.location)
    )
    modified_at = col("_metadata.file_modification_time")
    if feed.only_new:
        files = files.where(
            unix_millis(modified_at)
            >= _get_subscription_start_ms(spark, feed, checkpoint)
        )
    if not is_text:
        return files
    lines = posexplode(split_lines("value")).alias("seq", "line")
    lines_df = files.select(
        col("_metadata.file_path").alias("file"),
        modified_at.alias("received_at"),
        lines,
    )
    return lines_df.select(col("seq").cast("bigint"), "received_at", "line", "file")


def kafka_options(feed: Feed) -> dict[str, str]:
    """Return the Spark Kafka source options for a feed."""
    options = {
        "kafka.bootstrap.servers": feed.servers,
        "subscribe": feed.location,
        "startingOffsets": "latest" if feed.only_new else "earliest",
    }
    return options | (
        {"maxOffsetsPerTrigger": str(feed.batch_limit)} if feed.batch_limit else {}
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to feed messages. `seq` is unique within the topic and increases within each partition."""
    limit_error = raise_error(
        f"a feed's topic can have at most {KAFKA_PARTITIONS} partitions"
    )
    partition = when(col("partition") < KAFKA_PARTITIONS, col("partition")).otherwise(
        limit_error
    )
    return records.select(
        (col("offset") * KAFKA_PARTITIONS + partition).alias("seq"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("line"),
    )


def _get_subscription_start_ms(spark: SparkSession, feed: Feed, checkpoint: str) -> int:
    """Return when the job first subscribed, persisted so a restart does not skip data that arrived during downtime."""
    subscription_dir = (
        Folder(spark, checkpoint)
        / "subscriptions"
        / f"feed={quote(feed.location, safe='')}"
    )
    if not subscription_dir.exists():
        subscription_dir.commit(
            lambda staging_dir: staging_dir.write_text(
                "since", str(time.time_ns() // 1_000_000)
            )
        )
    return int(subscription_dir.read_text("since"))
