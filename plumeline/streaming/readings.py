"""Readings of one micro-batch, and the bounds used to prune those that do not need calibration."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
)

from plumeline.functions.clock import MINUTE_S, period_of
from plumeline.operators.averages import merge_panes, to_partial_panes
from plumeline.operators.calibration import (
    calibrate_minutes,
    calibrated_concentration,
    has_methane,
    aggregate_mixed_station_minutes,
)
from plumeline.operators.ordered import seq_block
from plumeline.rules import Rules
from plumeline.schemas import KINDS, MEASUREMENTS, READING_COLUMNS
from plumeline.sizing import with_lookup_hint
from plumeline.streaming.event_time import END, HEARTBEAT
from plumeline.streaming.steps import MicroBatch

# Within +/- this many degrees, the raw value alone can show that a reading is low. Outside it, any reading may be high.
_ORDINARY_DEGREES = 100.0


def select_feed(df: DataFrame, feed: str) -> DataFrame:
    """Filter `union_feeds` output to one feed and rename `measurement` to that feed's column name."""
    return df.where(col("feed") == feed).withColumnRenamed(
        "measurement", MEASUREMENTS[feed]
    )


def is_leak_candidate_row(rules: Rules) -> Column:
    """Return whether a `union_feeds` row can produce a high calibrated value. Every high value involves such a row.

    A candidate is a methane reading that is high either uncalibrated or at a temperature in the normal range, or a
    temperature whose correction exceeds the maximum for that range.
    """
    value = col("measurement")
    max_correction = abs(rules.temperature_coefficient) * _ORDINARY_DEGREES
    may_be_high = (
        greatest(value, rules.gain * value + max_correction) > rules.leak_threshold
    )
    return when(col("feed") == "methane", may_be_high).otherwise(
        rules.temperature_coefficient * value > max_correction
    )


class MinuteSummary:
    """Materialized single-pass summary of `union_feeds` rows: minute aggregates, last temperatures and feed progress.

    It is computed before the micro-batch knows which seconds are complete. Including later seconds is safe: a
    temperature never affects earlier readings, and a methane reading can only widen the bounds of its minute. A row
    without a measurement contributes only its `reached` time.
    """

    def __init__(self, batch: MicroBatch, df: DataFrame, rules: Rules):
        self._feeds = {f"{feed}_reached_s": feed for feed in (*KINDS, HEARTBEAT, END)}
        # The end-of-input marker has no timestamp, so use a placeholder to record its arrival.
        reached_s = when(col("feed") == END, 0).otherwise(unix_seconds("reached"))
        progress_cols = {
            name: when(col("feed") == feed, reached_s)
            for name, feed in self._feeds.items()
        }
        self._stored = batch.stored(
            _aggregate_minutes(df.withColumns(progress_cols), rules, *progress_cols)
        )

    def progress(self, time: str) -> DataFrame:
        """Return each `feed` with the event time it reached in each station minute, in the column named `time`."""
        timestamp_cols = [
            timestamp_seconds(name).alias(feed) for name, feed in self._feeds.items()
        ]
        return self._stored.unpivot([], timestamp_cols, "feed", time).dropna()

    def minutes(self, until_s: int) -> DataFrame:
        """Return the `aggregate_station_minutes` rows for minutes that start at or before epoch second `until_s`."""
        return self._stored.where(has_methane() & (col("minute") <= until_s)).drop(
            *self._feeds
        )

    def temperatures(self, until_s: int) -> DataFrame:
        """Return each minute's last temperature up to `until_s`. Ties are already resolved, so `seq` is a constant."""
        complete_steps = F.filter(
            "steps", lambda step: unix_seconds(step["event_ts"]) <= until_s
        )
        last_step = try_element_at(complete_steps, lit(-1))
        return self._stored.where(last_step.isNotNull()).select(
            lit(0).cast("bigint").alias("seq"),
            "station_id",
            last_step["event_ts"].alias("event_ts"),
            last_step["value"].alias("temperature"),
        )


class Readings:
    """`union_feeds` rows with finite values, including every temperature needed to calibrate the methane readings.

    Pass `minutes` to reuse minute aggregates that are already materialized.
    """

    def __init__(
        self,
        batch: MicroBatch,
        df: DataFrame,
        rules: Rules,
        minutes: DataFrame | None = None,
    ):
        self._step = batch
        self._rows = df
        self._rules = rules
        self.methane = select_feed(df, "methane")
        if minutes is not None:
            self.minutes = minutes

    def stations(self, *extra_aggs: Column) -> DataFrame:
        """Return each station's bounds on its calibrated values (`floor`, `ceiling`), plus any `extra_aggs`."""
        raw_methane = _measurement("methane")
        temperature = _measurement("temperature")

        def candidate_bounds(value: Column) -> list[Column]:
            return [
                value,
                *(
                    calibrated_concentration(value, agg_fn(temperature), self._rules)
                    for agg_fn in (F.min, F.max)
                ),
            ]

        floor = least(*candidate_bounds(F.min(raw_methane)))
        ceiling = greatest(*candidate_bounds(F.max(raw_methane)))
        return self._rows.groupBy("station_id").agg(
            floor.alias("floor"), ceiling.alias("ceiling"), *extra_aggs
        )

    def of(self, stations: DataFrame, condition: Column | None = None) -> Readings:
        """Materialize the rows of `stations`, which must be distinct. `condition` filters on columns of either side."""
        joined = self._rows.join(
            with_lookup_hint(self._step.stored(stations)), "station_id"
        )
        filtered = joined if condition is None else joined.where(condition)
        return Readings(
            self._step,
            self._step.stored(filtered.select(*self._rows.columns)),
            self._rules,
        )

    def around(self, candidates: DataFrame) -> Readings:
        """Materialize the rows that can affect a warning, given the feed, station and time of all leak `candidates`.

        These range from a station's first `is_leak_candidate_row` match to `leak_within_s` after its last. Only the
        first of consecutive low readings within a second is kept, as it separates the same high readings as the whole
        run. That pruning is skipped when redeliveries are dropped, since deduplication might remove the first reading.
        """
        rules = self._rules
        event_s = unix_seconds("event_ts")
        is_methane = col("feed") == "methane"
        time_ranges = candidates.groupBy("station_id").agg(
            F.min(event_s).alias("first_s"),
            (F.max(event_s) + rules.leak_within_s).alias("last_s"),
            bool_or(~is_methane).alias("needs_all"),
        )
        in_range = (event_s <= col("last_s")) & (
            ~is_methane | (event_s >= col("first_s"))
        )
        df = self._rows.join(
            with_lookup_hint(self._step.stored(time_ranges)), "station_id"
        ).where(col("needs_all") | in_range)
        if not rules.drop_redeliveries:
            window = Window.partitionBy(
                "station_id", "event_ts", "feed", seq_block()
            ).orderBy("seq")
            is_low = is_methane & ~col("needs_all") & ~is_leak_candidate_row(rules)
            df = df.withColumn(
                "is_spare", is_low & lag(is_low, default=False).over(window)
            ).where("NOT is_spare")
        return Readings(
            self._step, self._step.stored(df.select(*self._rows.columns)), rules
        )

    @cached_property
    def minutes(self) -> DataFrame:
        """Materialized per-station minute aggregates, as in `aggregate_station_minutes`."""
        return self._step.stored(
            _aggregate_minutes(self._rows, self._rules).where(has_methane())
        )

    @property
    def has_minutes(self) -> bool:
        return "minutes" in vars(self)

    def calibrated(self) -> DataFrame:
        return calibrate_minutes(self.methane, self.minutes, self._rules).select(
            *READING_COLUMNS
        )

    def panes(self) -> DataFrame:
        """Return panes split at minute boundaries. Calibration already partitions by minute, so this adds no shuffle."""
        calibrated = calibrate_minutes(
            self.methane, self.minutes, self._rules, "minute"
        )
        return merge_panes(
            to_partial_panes(calibrated, self._rules, "minute"), "minute"
        )

    def calibrated_from(
        self, methane: DataFrame, starts: DataFrame, span_s: int
    ) -> DataFrame:
        """Calibrate `methane` in all minutes that overlap the `span_s` seconds from a station's `start_s`."""
        start_s = col("start_s")
        overlapping_minutes = sequence(
            start_s - pmod(start_s, lit(MINUTE_S)), start_s + span_s - 1, lit(MINUTE_S)
        )
        minute_keys = starts.select(
            "station_id", explode(overlapping_minutes).alias("minute")
        )
        minutes = self.minutes.join(minute_keys, ["station_id", "minute"], "left_semi")
        return calibrate_minutes(methane, minutes, self._rules).select(*READING_COLUMNS)


def _aggregate_minutes(df: DataFrame, rules: Rules, *max_cols: str) -> DataFrame:
    measurement_cols = {name: _measurement(feed) for feed, name in MEASUREMENTS.items()}
    mixed_df = df.withColumns(
        {"minute": period_of("event_ts", MINUTE_S)} | measurement_cols
    )
    return aggregate_mixed_station_minutes(mixed_df, rules, *max_cols)


def _measurement(feed: str) -> Column:
    return when(col("feed") == feed, col("measurement"))
