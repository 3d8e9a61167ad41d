"""Streaming queries run on a replay of the archive. Most produce the same rows as their batch equivalents."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from plumeline.functions.numbers import is_finite
from plumeline.operators.averages import AVERAGE_COLUMNS
from plumeline.queries.averages import SLIDING_AVERAGE_SQL
from plumeline.queries.calibration import CALIBRATE_SQL
from plumeline.queries.delivery import DELAYS_SQL, DROP_REDELIVERIES_SQL
from plumeline.queries.faults import (
    COLLOCATED_AGREEMENT_SQL,
    FAULTY_SENSORS_SQL,
    PEER_FAULTY_SENSORS_SQL,
)
from plumeline.queries.leaks import (
    CORROBORATED_WARNINGS_SQL,
    LEAK_ALERTS_SQL,
    LEAK_INCIDENTS_SQL,
    LEAK_WARNINGS_SQL,
)
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import KINDS
from plumeline.scratch import create_scratch_folder, create_temp_folder
from plumeline.sinks.tables import Table
from plumeline.sources.tables import read_table
from plumeline.streaming import arrival, sensors
from plumeline.streaming.detection import DetectionBatch, start_detection
from plumeline.streaming.jobs import RunOptions, StreamingJob, one_store_per_core
from plumeline.streaming.replay import Replay
from plumeline.streaming.steps import MicroBatch


def _create_replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str],
    order: Column,
    **options: int,
) -> Replay:
    """Create a replay of the archived readings for `feeds`, dropping columns that no streaming operator reads."""
    tables = {
        feed: read_table(spark, data_dir, f"{feed}_readings").drop(
            "nearest_sensors", "received_at"
        )
        for feed in feeds
    }
    return Replay(create_temp_folder(spark, "replay"), tables, order, **options)


def _replay_to_log(
    spark: SparkSession,
    replay: Replay,
    start: Callable[[Table, RunOptions], StreamingJob],
) -> DataFrame:
    folder = create_scratch_folder(spark, "stream")
    output = Table(spark, (folder / "output").path)
    replay.play(start(output, RunOptions((folder / "checkpoint").path)))
    return output.read()


def _replay_to_files(
    spark: SparkSession, replay: Replay, stream: DataFrame
) -> DataFrame:
    folder = create_scratch_folder(spark, "stream")
    path = (folder / "output").path
    with one_store_per_core(spark):
        job = StreamingJob(
            RunOptions(folder.path)
            .writer(stream, "checkpoint")
            .format("parquet")
            .start(path)
        )
    replay.play(job)
    return spark.read.schema(stream.schema).parquet(path)


def _replay_detection(
    spark: SparkSession,
    data_dir: str,
    rules: Rules,
    result: Callable[[DetectionBatch], DataFrame],
    **settings: bool,
) -> DataFrame:
    """Replay both tables in event-time order through streaming detection, and return all rows selected by `result`.

    Each micro-batch spans at least four times the history carried into it, so the carry-over cost grows no faster
    than the input.
    """
    history_s = max(rules.window_s, rules.slot_s) + rules.disorder_s
    replay = _create_replay(
        spark, data_dir, KINDS, unix_seconds("event_ts"), shortest_span=4 * history_s
    )

    def start(output: Table, options: RunOptions) -> StreamingJob:
        def write_batch(micro_batch: MicroBatch, detections: DetectionBatch) -> None:
            micro_batch.output(output.append, result(detections), micro_batch.name)

        streams = map(replay.stream, KINDS)
        return start_detection(
            *streams,
            write_batch,
            options,
            rules,
            replay.heartbeats(),
            cache_input=False,
            **settings,
        )

    return _replay_to_log(spark, replay, start)


def stream_calibrate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Calibrate the methane stream using the temperature stream."""
    return _replay_detection(spark, data_dir, rules, lambda batch: batch.calibrated)


STREAM_CALIBRATE_SQL = (
    f"SELECT * EXCLUDE (concentration, nearest_sensors) FROM ({CALIBRATE_SQL})"
)


def stream_sliding_average(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Emit each station's rolling mean when its window closes."""
    return _replay_detection(
        spark,
        data_dir,
        rules,
        lambda batch: batch.averages.select(*AVERAGE_COLUMNS),
        calibrates_all=True,
    )


STREAM_SLIDING_AVERAGE_SQL = SLIDING_AVERAGE_SQL


def stream_leak_warnings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Emit leak warnings from the stream."""
    return _replay_detection(spark, data_dir, rules, lambda batch: batch.warnings)


STREAM_LEAK_WARNINGS_SQL = LEAK_WARNINGS_SQL


def stream_leak_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Emit leak alerts from the stream."""
    return _replay_detection(spark, data_dir, rules, lambda batch: batch.alerts)


STREAM_LEAK_ALERTS_SQL = LEAK_ALERTS_SQL


def stream_faulty_sensors(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect sensor faults in the stream."""
    return _replay_detection(spark, data_dir, rules, lambda batch: batch.faults)


STREAM_FAULTY_SENSORS_SQL = FAULTY_SENSORS_SQL


def stream_peer_faulty_sensors(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect sensor faults in the stream, using the average of collocated peers as the baseline."""
    return _replay_detection(
        spark,
        data_dir,
        rules,
        lambda batch: batch.peer_faults.drop("latitude", "longitude"),
    )


STREAM_PEER_FAULTY_SENSORS_SQL = PEER_FAULTY_SENSORS_SQL


def stream_collocated_agreement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag the readings that disagree with collocated sensors as each time slot closes."""
    return _replay_detection(spark, data_dir, rules, lambda batch: batch.agreement)


STREAM_COLLOCATED_AGREEMENT_SQL = COLLOCATED_AGREEMENT_SQL


def stream_corroborated_warnings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Emit each warning once, indicating whether a collocated sensor corroborates it."""
    return _replay_detection(
        spark, data_dir, rules, lambda batch: batch.corroborated_warnings
    )


STREAM_CORROBORATED_WARNINGS_SQL = CORROBORATED_WARNINGS_SQL


def stream_leak_incidents(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Emit one record per leak incident once the site's alerts have stopped."""
    return _replay_detection(spark, data_dir, rules, lambda batch: batch.incidents)


STREAM_LEAK_INCIDENTS_SQL = LEAK_INCIDENTS_SQL


def stream_watermark(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Track each feed's event-time watermark in arrival order, and flag late readings."""
    replay = _create_replay(spark, data_dir, KINDS, col("seq"))
    start = partial(
        arrival.start_lateness_marking, *map(replay.stream, KINDS), rules=rules
    )
    return _replay_to_log(spark, replay, start)


STREAM_WATERMARK_SQL = f"""
SELECT feed, seq, station_id, event_ts, to_timestamp(highest - 10) AS watermark, delay >= 10 AS late
FROM ({DELAYS_SQL})
"""


def stream_reorder(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Emit each station's readings in event-time order, dropping late arrivals."""
    replay = _create_replay(spark, data_dir, ["methane"], col("seq"))
    start = partial(
        arrival.start_reordering,
        replay.stream("methane"),
        rules=rules,
        heartbeats=replay.heartbeats(),
    )
    return _replay_to_log(spark, replay, start)


STREAM_REORDER_SQL = f"""
SELECT seq, station_id, group_id, event_ts, concentration,
       row_number() OVER (PARTITION BY station_id ORDER BY event_ts, seq) AS ordinal
FROM ({DELAYS_SQL}) WHERE feed = 'methane' AND delay < 10
"""


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate redelivered readings in the methane stream."""
    replay = _create_replay(spark, data_dir, ["methane"], unix_seconds("event_ts"))
    deduplicated = sensors.drop_redeliveries(
        replay.stream("methane"), rules, replay.heartbeats()
    )
    return _replay_to_files(spark, replay, deduplicated)


STREAM_DROP_REDELIVERIES_SQL = f"""
SELECT station_id, event_ts, concentration, seq, group_id FROM ({DROP_REDELIVERIES_SQL})
WHERE isfinite(concentration)
"""


def stream_silent_stations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Emit a notification when a sensor has sent no valid reading for more than a minute.

    The final watermark stays one second before the last reading, so the end of the archive is not reported
    as an outage.
    """
    readings = read_table(spark, data_dir, "methane_readings").where(
        is_finite("concentration")
    )
    max_event_s = readings.agg(F.max(unix_seconds("event_ts"))).first()[0] or 0
    closing_s = max_event_s - 1 + rules.disorder_s
    replay = _create_replay(
        spark, data_dir, ["methane"], unix_seconds("event_ts"), closing_s=closing_s
    )
    return _replay_to_files(
        spark,
        replay,
        sensors.detect_silent_stations(
            replay.stream("methane"), rules, replay.heartbeats()
        ),
    )


STREAM_SILENT_STATIONS_SQL = """
SELECT station_id, event_ts AS last_seen, group_id, to_timestamp(epoch(event_ts) + 60) AS silent_at
FROM methane_readings WHERE isfinite(concentration)
QUALIFY epoch(coalesce(lead(event_ts) OVER (PARTITION BY station_id ORDER BY event_ts, seq),
                       max(event_ts) OVER ())) - epoch(event_ts) > 60
"""
