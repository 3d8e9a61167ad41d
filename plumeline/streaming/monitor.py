"""End-to-end monitoring job: reads raw sensor feeds and writes alerts, faults and averages to feeds and tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, lit, unix_seconds, when

from plumeline.folders import Folder
from plumeline.functions.clock import seconds_between
from plumeline.operators.history import to_history_rows
from plumeline.operators.ingest import (
    is_valid,
    parse_lines,
    reject,
    get_rejected_lines,
    extract_epoch_second,
)
from plumeline.operators.status import event_kind, latest_status, upsert_status
from plumeline.plans.exports import publish_averages, publish_status
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import KINDS
from plumeline.sinks.history import stored_averages
from plumeline.sinks.tables import DailyTable, Table
from plumeline.sources.feeds import Feed, assign_seq, union_named_feeds, subscribe
from plumeline.streaming.detection import STAGE, DetectionBatch
from plumeline.streaming.event_time import (
    get_last_complete_second,
    wall_clock_heartbeats,
    with_heartbeats,
)
from plumeline.streaming.jobs import RunOptions, StreamingJob
from plumeline.streaming.loaders import StatusStore
from plumeline.streaming.replay import Replay
from plumeline.streaming.steps import MicroBatch, start_micro_batch_query

DEFAULT_MAX_LEAD_S = 300


@dataclass(frozen=True)
class MonitorOutputs:
    """Output sinks of the monitor. All except `quarantine` are optional.

    All tables are Parquet: `quarantine` holds the rejected lines, `history_table` is partitioned by day, and `journal`
    has a typed row for each alert, fault and average.
    """

    quarantine: str
    status_feed: Feed | None = None
    average_feed: Feed | None = None
    status_table: str | None = None
    history_table: str | None = None
    journal: str | None = None


def start_monitor(
    spark: SparkSession,
    methane: Feed,
    temperature: Feed,
    outputs: MonitorOutputs,
    options: RunOptions,
    rules: Rules = DEFAULT_RULES,
    *,
    idle_s: int | None = None,
    max_lead_s: int = DEFAULT_MAX_LEAD_S,
) -> StreamingJob:
    """Start all stages on two live feeds. Every line is either used for detection or quarantined.

    Results wait for the slower feed, for at most `idle_s` wall-clock seconds if set. A line that arrives after its
    event-time second is complete is quarantined as `late`. A line never advances its feed's progress past its own
    arrival time, so a sensor whose clock runs ahead cannot make other sensors late. Its lines are buffered until
    their event time, or quarantined as `future` if that is more than `max_lead_s` ahead.
    """
    lines = subscribe(
        spark, {"methane": methane, "temperature": temperature}, options.checkpoint
    )
    return _start_monitor_job(
        lines,
        None if idle_s is None else wall_clock_heartbeats(spark, idle_s),
        outputs,
        options,
        rules,
        max_lead_s,
    )


def monitor_backlog(
    methane_lines: DataFrame,
    temperature_lines: DataFrame,
    outputs: MonitorOutputs,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Replay stored lines through all stages in event-time order, so that none of them is late.

    An interrupted run resumes from its `checkpoint`, and fails if the input has changed since the run started.
    """
    tables = {"methane": methane_lines, "temperature": temperature_lines}
    order = coalesce(extract_epoch_second(), unix_seconds("received_at"))
    replay = Replay(
        Folder(methane_lines.sparkSession, checkpoint) / "backlog", tables, order
    )
    lines = union_named_feeds({name: replay.stream(name) for name in tables})
    replay.play(
        _start_monitor_job(
            lines,
            replay.heartbeats(),
            outputs,
            RunOptions(checkpoint),
            rules,
            max_lead_s=None,
        )
    )


def _start_monitor_job(
    lines: DataFrame,
    heartbeats: DataFrame | None,
    outputs: MonitorOutputs,
    options: RunOptions,
    rules: Rules,
    max_lead_s: int | None,
) -> StreamingJob:
    writer = _OutputWriter(lines.sparkSession, outputs)
    is_sensor_line = col("feed").isin(*KINDS)

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        parsed = parse_lines(assign_seq(batch_df, batch.values), col("feed"))
        event_time = col("event_ts")
        parsed = reject(
            parsed,
            "late",
            unix_seconds(event_time)
            <= get_last_complete_second(batch.values, KINDS, rules),
        )
        if max_lead_s is not None:
            parsed = reject(
                parsed,
                "future",
                seconds_between("received_at", event_time) > max_lead_s,
            )
            event_time = least(event_time, "received_at")
        parsed = batch.cached(
            parsed.withColumn(
                "reached", when(is_valid(), event_time).otherwise(col("beat"))
            )
            .withColumn("line", when(~is_valid(), col("line")))
            .drop("beat", "received_at", "nearest_sensors")
        )
        detection = DetectionBatch(
            batch, parsed.where(is_valid() | ~is_sensor_line), rules, reached="reached"
        )
        writer.send(batch, get_rejected_lines(parsed.where(is_sensor_line)), detection)

    padded_lines = lines.withColumn("beat", lit(None).cast("timestamp"))
    stream = with_heartbeats(
        padded_lines, heartbeats and heartbeats.withColumnRenamed("event_ts", "beat")
    )
    return StreamingJob(start_micro_batch_query(stream, process_batch, options, STAGE))


class _OutputWriter:
    """Writes the results of each micro-batch to the configured sinks."""

    def __init__(self, spark: SparkSession, outputs: MonitorOutputs):
        self._outputs = outputs
        self._quarantine = Table(spark, outputs.quarantine)
        self._status = outputs.status_table and StatusStore(spark, outputs.status_table)
        self._history = outputs.history_table and DailyTable(
            spark, outputs.history_table
        )
        self._journal = outputs.journal and Table(spark, outputs.journal)

    def send(
        self, batch: MicroBatch, rejected: DataFrame, detection: DetectionBatch
    ) -> None:
        outputs = self._outputs
        batch.output(self._set_aside, rejected, batch.name)
        if detection.is_waiting:
            batch.keep_others()
            return
        averages = (
            batch.cached(detection.averages)
            if outputs.average_feed or self._journal
            else detection.averages
        )
        if outputs.average_feed:
            batch.output(publish_averages, averages, outputs.average_feed, batch.name)
        if self._history:
            batch.output(
                self._history.append,
                stored_averages(to_history_rows(averages)),
                batch.name,
            )
        events = batch.cached(detection.events)
        if outputs.status_feed:
            batch.output(publish_status, events, outputs.status_feed, batch.name)
        if self._status:
            batch.output(
                self._status.update,
                events,
                lambda existing, _: upsert_status(existing, latest_status(events)),
            )
        if self._journal:
            batch.output(
                self._journal.append, _to_journal_rows(events, averages), batch.name
            )

    def _set_aside(self, rejected: DataFrame, batch_name: str) -> None:
        if not (self._quarantine.exists() and rejected.isEmpty()):
            self._quarantine.append(rejected, batch_name)


def _to_journal_rows(events: DataFrame, averages: DataFrame) -> DataFrame:
    columns = [
        "kind",
        "seq",
        "ts",
        "station_id",
        "group_id",
        "concentration",
        "latitude",
        "longitude",
    ]
    event_rows = events.withColumns({"kind": event_kind(), "ts": col("event_ts")})
    average_rows = averages.withColumnsRenamed(
        {"window_end": "ts", "average": "concentration"}
    )
    return event_rows.select(*columns).unionByName(
        average_rows.withColumn("kind", lit("average")).select(*columns)
    )
