"""Per-row late data detection based on arrival order.

Spark's watermark advances once per micro-batch, so the rows it drops depend on batch boundaries. Here each
row is compared with all rows that arrived before it, using only each feed's maximum event time as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from plumeline.functions.clock import add_seconds
from plumeline.operators.lateness import (
    to_feed_schema,
    union_feeds,
    delay_s,
    max_event_ts_by_block,
    with_progress,
)
from plumeline.operators.ordered import with_row_number
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import KINDS
from plumeline.sinks.tables import Table
from plumeline.streaming.event_time import (
    END,
    advance,
    get_last_complete_second,
    with_heartbeats,
)
from plumeline.streaming.jobs import RunOptions, StreamingJob
from plumeline.streaming.steps import MicroBatch, start_micro_batch_query

# Skew threshold: stations that emit more rows per micro-batch are numbered across several tasks.
# This many rows fit in the window operator's in-memory buffer.
_MOST_ROWS_UNCUT = 4_000


def start_lateness_marking(
    methane: DataFrame,
    temperature: DataFrame,
    output: Table,
    options: RunOptions,
    rules: Rules = DEFAULT_RULES,
) -> StreamingJob:
    """Append every row of both feeds to `output` with the `watermark` at its arrival and a `late` flag."""

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        flagged = _track_progress(batch, batch_df).select(
            "feed",
            "seq",
            "station_id",
            "event_ts",
            add_seconds("progress", -rules.disorder_s).alias("watermark"),
            (delay_s() >= rules.disorder_s).alias("late"),
        )
        batch.output(output.append, flagged, batch.name)

    return StreamingJob(
        start_micro_batch_query(
            union_feeds(methane, temperature), process_batch, options, "lateness"
        )
    )


def start_reordering(
    methane: DataFrame,
    output: Table,
    options: RunOptions,
    rules: Rules = DEFAULT_RULES,
    heartbeats: DataFrame | None = None,
) -> StreamingJob:
    """Drop late readings and buffer the rest, emitting each with its `ordinal` once the watermark has passed it."""
    input_df = to_feed_schema(methane, "methane").withColumnRenamed(
        "measurement", "concentration"
    )
    columns = ["seq", "station_id", "group_id", "event_ts", "concentration"]

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        on_time = _track_progress(batch, batch_df).where(
            (col("feed") == "methane") & (delay_s() < rules.disorder_s)
        )
        is_ready = unix_seconds("event_ts") <= get_last_complete_second(
            batch.values, ["methane"], rules
        )
        batch.is_last = END in batch.values
        buffered = batch.carry(
            "waiting",
            batch.cached(on_time.select(*columns)),
            lambda df: df.where(~is_ready),
        )
        batch.output(
            output.append,
            _with_running_row_number(batch, buffered.where(is_ready)),
            batch.name,
        )

    stream = with_heartbeats(input_df, heartbeats).select("feed", *columns)
    return StreamingJob(
        start_micro_batch_query(stream, process_batch, options, "reordering")
    )


def _with_running_row_number(batch: MicroBatch, ready_df: DataFrame) -> DataFrame:
    """Apply `with_row_number` across micro-batches, keeping each station's emitted row count in state.

    Counting first populates the cache behind `ready_df`, which the output and state writes would otherwise
    both compute.
    """
    counts = batch.stored(ready_df.groupBy("station_id").count())
    prev_counts = batch.carried("counts", like=counts)
    batch.hand_on(
        "counts",
        counts.unionByName(prev_counts)
        .groupBy("station_id")
        .agg(F.sum("count").alias("count")),
    )
    flagged = ready_df.join(
        broadcast(counts.where(col("count") > _MOST_ROWS_UNCUT)), "station_id", "left"
    )
    offsets = prev_counts.withColumnRenamed("count", "ordinal")
    numbered = with_row_number(
        flagged,
        "ordinal",
        "station_id",
        is_crowded=col("count").isNotNull(),
        start=offsets,
    )
    return numbered.select(*ready_df.columns, "ordinal")


def _track_progress(batch: MicroBatch, batch_df: DataFrame) -> DataFrame:
    """Apply `with_progress` across micro-batches, keeping each feed's maximum epoch second in `batch.values`."""
    cached_df = batch.cached(batch_df)
    progress = col("progress")
    for feed in sorted(batch.values.keys() & KINDS):
        progress = greatest(
            progress,
            when(col("feed") == feed, timestamp_seconds(lit(batch.values[feed]))),
        )
    block_max_ts = batch.stored(max_event_ts_by_block(cached_df))
    advance(batch.values, block_max_ts)
    return with_progress(cached_df, block_max_ts).withColumn("progress", progress)
