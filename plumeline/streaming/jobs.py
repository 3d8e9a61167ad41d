"""Start and stop streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_INTERVAL_S = 1
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_PARTITIONS_LOCK = threading.Lock()


@contextmanager
def one_store_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the shuffle partition count to the number of cores, for starting a stateful query.

    A query keeps the partition count it starts with. Each partition has a state store that writes files in every
    micro-batch, and adaptive query execution cannot coalesce them.
    """
    with _SHUFFLE_PARTITIONS_LOCK:
        original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
            else:
                spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)


@dataclass(frozen=True)
class RunOptions:
    """Checkpoint and trigger settings for a streaming job.

    A job restarted with the same `checkpoint` resumes where it stopped. With `available_now`, it processes
    all available input and terminates; otherwise it triggers at most once every `every_s` seconds.
    """

    checkpoint: str
    every_s: int = 0
    available_now: bool = False

    def writer(self, stream: DataFrame, stage: str) -> DataStreamWriter:
        """Return a stream writer with the checkpoint location and trigger for one of the job's queries."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.checkpoint}/{stage}"
        )
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every_s} seconds")


class StreamingJob:
    """A group of streaming queries that run and stop together. As a context manager, it stops them on exit."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = list(queries)

    def catch_up(self) -> None:
        """Block until all currently available input has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate, raising as soon as any of them fails."""
        running = self.queries
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_S)
            ]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> StreamingJob:
        return self

    def __exit__(self, *_) -> None:
        self.stop()
