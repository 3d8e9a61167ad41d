"""Streaming calibration, averaging, and leak and fault detection, using the same operators as the batch jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    least,
    lit,
    max_by,
    rank,
    unix_seconds,
    when,
)

from plumeline.functions.clock import MINUTE_S, period_of
from plumeline.functions.numbers import is_finite
from plumeline.operators import averages, faults, incidents, leaks, peers, status
from plumeline.operators.lateness import FEED_COLUMNS, to_feed_schema, union_feeds
from plumeline.operators.ordered import last_rows
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import KINDS, READING_COLUMNS
from plumeline.sizing import with_lookup_hint
from plumeline.streaming.event_time import (
    END,
    advance,
    get_last_complete_second,
    with_heartbeats,
)
from plumeline.streaming.jobs import RunOptions, StreamingJob
from plumeline.streaming.readings import (
    MinuteSummary,
    Readings,
    is_leak_candidate_row,
    select_feed,
)
from plumeline.streaming.steps import MicroBatch, start_micro_batch_query

STAGE = "detection"

# Relative tolerance. Floating-point rounding can put a mean just below its minimum input, but by far less than this.
_ROUNDING_MARGIN = 1e-6


class DetectionBatch:
    """Detection results finalized in one micro-batch, computed from newly arrived `union_feeds` rows.

    Rows are buffered until the slower feed, measured by the `reached` column, has passed their second by the allowed
    lateness. Rows that arrive after their second is complete are `late`. Results are computed lazily, and state is
    kept only for those accessed. A job must therefore access the same results in every micro-batch, unless
    `is_waiting` is true: then no new second is complete, all results are empty, and the job may call `keep_others`
    on the micro-batch.

    With `calibrates_all`, per-minute aggregates of all readings are needed anyway. They are computed first and reused
    for feed progress and the latest temperatures, which saves two scans of the input.
    """

    def __init__(
        self,
        batch: MicroBatch,
        batch_df: DataFrame,
        rules: Rules,
        reached: str = "event_ts",
        *,
        calibrates_all: bool = False,
    ):
        self._step = batch
        self._rules = rules
        self._earlier_until_s = get_last_complete_second(batch.values, KINDS, rules)
        self._summary = self._summarize(batch_df, reached) if calibrates_all else None
        advance(
            batch.values,
            self._summary.progress(reached) if self._summary else batch_df,
            reached,
        )
        self._until_s = get_last_complete_second(batch.values, KINDS, rules)
        batch.is_last = END in batch.values
        self.is_waiting = batch.has_carried and self._until_s == self._earlier_until_s

        event_s = unix_seconds("event_ts")
        readings = batch_df.where(is_finite("measurement")).select(*FEED_COLUMNS)
        self.late = readings.where(event_s <= self._earlier_until_s)
        on_time = readings.where(event_s > self._earlier_until_s)
        self._must_wait = event_s > self._until_s
        self._known = batch.with_carried("waiting", on_time)
        self._readings = self._complete(self._known)
        self._first_recent_pane = (
            self._until_s - self._until_s % rules.slide_s - rules.window_s
        )
        self._has_handed_on_baselines = False

    @cached_property
    def calibrated(self) -> DataFrame:
        """Calibrated readings. Keeps each station's latest temperature in state."""
        return self._all.calibrated()

    @cached_property
    def warnings(self) -> DataFrame:
        """Leak warnings. Keeps each station's latest reading in state if it exceeds the threshold.

        That reading is kept without its predecessor, so it cannot trigger a duplicate warning.

        A low reading matters only when it separates two high ones, so only minutes that contain a high reading or
        follow one within the time limit are sorted. Readings ruled out by their raw values are pruned up front. If
        per-minute aggregates of all readings are already available, they are used to prune stations instead.
        """
        rules = self._rules
        prev_readings = self._step.carried("readings", like=self._like_calibrated)
        candidates = (
            self._all if self._all.has_minutes else self._near_leaks(prev_readings)
        )
        high_minutes = candidates.minutes.where(
            col("ceiling") > rules.leak_threshold
        ).select("station_id", "minute")
        starts = high_minutes.union(
            prev_readings.select("station_id", period_of("event_ts", MINUTE_S))
        ).toDF("station_id", "start_s")
        methane = candidates.methane
        if candidates is self._all:
            methane = _filter_by_stations(
                self._step.stored(starts.select("station_id").distinct()), methane
            )
        readings = self._to_carry(
            candidates.calibrated_from(methane, starts, MINUTE_S + rules.leak_within_s)
        )
        select_latest = self._last_within(rules.leak_within_s, "station_id")
        all_readings = self._step.carry(
            "readings", readings, lambda df: leaks.exceedances(select_latest(df), rules)
        )
        return leaks.leak_warnings(all_readings, rules)

    @cached_property
    def alerts(self) -> DataFrame:
        """Leak alerts. Keeps each site's latest warning in state."""
        select_latest = self._last_within(self._rules.leak_within_s, "group_id")
        return leaks.leak_alerts(
            self._step.carry("warnings", self._to_carry(self.warnings), select_latest),
            self._rules,
        )

    @cached_property
    def corroborated_warnings(self) -> DataFrame:
        """Warnings whose corroboration window has closed.

        Keeps pending warnings, and any that could corroborate them, in state.
        """
        max_gap_s = self._rules.leak_within_s - 1
        deadline_s = unix_seconds("event_ts") + max_gap_s
        warnings = self._step.carry(
            "recent_warnings",
            self._step.stored(self.warnings),
            lambda df: df.where(deadline_s + max_gap_s > self._until_s),
        )
        return leaks.corroborate_warnings(warnings, self._rules).where(
            self._completes_now(deadline_s)
        )

    @cached_property
    def incidents(self) -> DataFrame:
        """Closed incidents, which no later alert can extend. Keeps the totals of open incidents in state."""
        spans = self._step.with_carried(
            "incidents", incidents.alerts_to_spans(self.alerts)
        )
        merged = self._to_carry(
            incidents.merge_spans(self._step.stored(spans), self._rules)
        )
        is_open = unix_seconds("until") + self._rules.incident_gap_s > self._until_s
        self._step.hand_on("incidents", merged.where(is_open))
        return incidents.summarize_incidents(merged.where(~is_open))

    @cached_property
    def averages(self) -> DataFrame:
        """Rolling averages for the windows that closed in this micro-batch."""
        windows = averages.rolling_averages_from_panes(self._panes, self._rules)
        return windows.where(self._completes_now(unix_seconds("window_end") - 1))

    @cached_property
    def faults(self) -> DataFrame:
        """Sensor faults relative to each station's own average. Uses panes of all readings only if already computed."""
        if "_panes" in vars(self):
            readings, panes = self._all, self._panes
        else:
            readings = self._near_faults()
            panes = self._panes_of(readings)
        self._hand_on_baselines(panes)
        stations = self._questionable(panes.withColumn("baseline", col("low")))
        baselines = averages.compute_station_baselines(
            averages.merge_panes(_filter_by_stations(stations, panes)), self._rules
        )
        return self._faults_by(readings, stations, baselines, "suspects").drop(
            "baseline"
        )

    @cached_property
    def peer_faults(self) -> DataFrame:
        """Sensor faults relative to the peer average. Keeps each station's latest window with a peer mean in state."""
        new_means = self._step.stored(
            peers.with_peer_mean(self.averages, "window_end")
            .select(
                "station_id",
                col("window_end").alias("baseline_end"),
                col("peer_mean").alias("baseline"),
            )
            .where(col("baseline").isNotNull())
        )
        all_means = self._step.carry("peer_means", new_means, _latest_means)
        stations = self._questionable(
            self._panes.unionByName(all_means, allowMissingColumns=True)
        )
        baselines = averages.baselines_as_of(
            averages.merge_panes(_filter_by_stations(stations, self._panes)),
            _filter_by_stations(stations, all_means),
        )
        faults_df = self._faults_by(self._all, stations, baselines, "peer_suspects")
        return faults_df.withColumnRenamed("baseline", "peer_baseline")

    @cached_property
    def agreement(self) -> DataFrame:
        """Readings from closed slots with their peer agreement result. Keeps the open slot's readings in state."""
        slot_s = self._rules.slot_s
        is_open = period_of("event_ts", slot_s) + slot_s - 1 > self._until_s
        readings = self._step.carry(
            "open_slot",
            self._step.stored(self.calibrated),
            lambda df: df.where(is_open),
        )
        return peers.collocated_agreement(readings.where(~is_open), self._rules)

    @cached_property
    def events(self) -> DataFrame:
        """Alerts and faults as status events."""
        return status.status_events(self.alerts, self.faults)

    @cached_property
    def _all(self) -> Readings:
        minutes = self._summary and self._summary.minutes(self._until_s)
        return Readings(
            self._step,
            self._with_last_temperatures(self._readings),
            self._rules,
            minutes,
        )

    def _summarize(self, batch_df: DataFrame, reached: str) -> MinuteSummary:
        """Aggregate new rows and rows from state by minute. Late and invalid rows still advance feed progress."""
        is_valid = is_finite("measurement") & (
            unix_seconds("event_ts") > self._earlier_until_s
        )
        df = batch_df.withColumns(
            {"reached": col(reached), "measurement": when(is_valid, col("measurement"))}
        )
        buffered = self._step.carried("waiting", like=batch_df.select(*FEED_COLUMNS))
        temperature = self._step.carried(
            "temperature", like=select_feed(buffered, "temperature")
        )
        state_df = buffered.unionByName(to_feed_schema(temperature, "temperature"))
        return MinuteSummary(
            self._step, df.unionByName(state_df, allowMissingColumns=True), self._rules
        )

    def _complete(self, df: DataFrame) -> DataFrame:
        """Return the rows whose second is complete, and buffer the rest in state."""
        self._step.hand_on("waiting", df.where(self._must_wait))
        return df.where(~self._must_wait)

    def _with_last_temperatures(self, readings: DataFrame) -> DataFrame:
        """Add each station's previous temperature from state, and save its latest one for the next micro-batch."""
        temperature = select_feed(readings, "temperature")
        candidates = (
            self._summary.temperatures(self._until_s) if self._summary else temperature
        )
        self._step.carry(
            "temperature", candidates, partial(last_rows, key="station_id")
        )
        return readings.unionByName(
            to_feed_schema(
                self._step.carried("temperature", like=temperature), "temperature"
            )
        )

    @cached_property
    def _like_calibrated(self) -> DataFrame:
        """A schema template for `calibrated` that avoids running calibration."""
        return self._readings.withColumnRenamed("measurement", "calibrated").select(
            *READING_COLUMNS
        )

    @cached_property
    def _panes(self) -> DataFrame:
        return self._panes_of(self._all)

    def _panes_of(self, readings: Readings) -> DataFrame:
        """Return the panes of `readings` plus those from state. Keeps the last window of panes in state.

        A pane that spans micro-batches or minutes remains split into partial aggregates, at most one per second.
        """
        panes = self._step.with_carried("panes", self._step.stored(readings.panes()))
        if not self._has_handed_on_baselines:
            self._step.hand_on(
                "panes", panes.where(col("pane") >= self._first_recent_pane)
            )
        return panes

    def _hand_on_baselines(self, panes: DataFrame) -> None:
        """Also keep each station's latest pane before the last window in state, as its own baseline never expires."""
        is_recent = col("pane") >= self._first_recent_pane
        recency_rank = rank().over(
            Window.partitionBy("station_id").orderBy(desc("pane"))
        )
        prev_panes = (
            panes.where(~is_recent)
            .withColumn("from_end", recency_rank)
            .where("from_end = 1")
            .drop("from_end")
        )
        self._step.hand_on("panes", panes.where(is_recent).unionByName(prev_panes))
        self._has_handed_on_baselines = True

    def _near_leaks(self, prev_readings: DataFrame) -> Readings:
        """Return the readings around leak candidates and after the high readings restored from state.

        Each scan of a micro-batch reads all of its rows and columns, so a single scan materializes both the
        candidates and every row that the next micro-batch may need.
        """
        readings = self._all
        is_candidate = is_leak_candidate_row(self._rules)
        retained = self._to_carry(
            self._known.where(
                is_candidate | self._must_wait | (col("feed") == "temperature")
            )
        )
        candidates = self._with_last_temperatures(self._complete(retained)).where(
            is_candidate
        )
        prev_candidates = prev_readings.select(
            lit("methane").alias("feed"), "station_id", "event_ts"
        )
        return readings.around(
            candidates.select(*prev_candidates.columns).union(prev_candidates)
        )

    def _near_faults(self) -> Readings:
        """Return the readings that can affect a fault against a station's own average, in this or a later micro-batch.

        If a station's bounds rule out suspect readings, its data is needed only for future baselines. Those look back
        no further than the last window, unless that window contains no complete pane for the station.
        """
        rules = self._rules
        event_s = unix_seconds("event_ts")
        is_methane = col("feed") == "methane"
        is_recent = event_s >= self._first_recent_pane
        is_pane_complete = (
            period_of("event_ts", rules.slide_s) + rules.slide_s - 1 <= self._until_s
        )
        prev_panes = self._step.carried(
            "panes", like=averages.to_partial_panes(self._like_calibrated, rules)
        )
        stations = (
            self._all.stations(
                F.max(when(~is_methane & ~is_recent, event_s)).alias("opening_s"),
                bool_or(is_methane & is_recent & is_pane_complete).alias("is_active"),
            )
            .where(col("floor").isNotNull())
            .join(
                prev_panes.groupBy("station_id").agg(F.min("low").alias("low")),
                "station_id",
                "left",
            )
            .withColumn("baseline", least("floor", "low") * (1 - _ROUNDING_MARGIN))
        )
        is_candidate = faults.is_implausible("floor", "ceiling", rules)
        if self._step.is_last:
            return self._all.of(stations.where(is_candidate).select("station_id"))
        filters = stations.select(
            "station_id",
            "opening_s",
            (is_candidate | ~col("is_active")).alias("needs_all"),
        )
        return self._all.of(
            filters,
            col("needs_all")
            | is_recent
            | (~is_methane & (event_s == col("opening_s"))),
        )

    def _questionable(self, bounds: DataFrame) -> DataFrame:
        """Return the stations that may have suspect readings, given `low`, `high` and a lower bound on `baseline`."""
        min_baseline = F.min("baseline") * (1 - _ROUNDING_MARGIN)
        return self._step.stored(
            bounds.groupBy("station_id")
            .agg(
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                min_baseline.alias("baseline"),
            )
            .transform(faults.suspicious_panes, self._rules)
            .select("station_id")
        )

    def _faults_by(
        self,
        readings: Readings,
        stations: DataFrame,
        baselines: DataFrame,
        state_name: str,
    ) -> DataFrame:
        """Detect faults against `baselines`. Keeps each station's last `fault_count - 1` suspect readings in state."""
        suspect_panes = self._step.stored(
            faults.suspicious_panes(baselines, self._rules)
        )
        starts = suspect_panes.withColumnRenamed("pane", "start_s")
        calibrated = readings.calibrated_from(
            _filter_by_stations(stations, readings.methane), starts, self._rules.slide_s
        )
        suspects = faults.find_suspect_readings(
            calibrated, suspect_panes, self._rules
        ).drop("reason")
        select_latest = self._last_within(
            self._rules.fault_within_s, "station_id", self._rules.fault_count - 1
        )
        return faults.confirm_sensor_faults(
            self._step.carry(state_name, self._to_carry(suspects), select_latest),
            self._rules,
        )

    def _to_carry(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for reuse by both a result and the state write, unless this is the final micro-batch."""
        return df if self._step.is_last else self._step.stored(df)

    def _last_within(
        self, within_s: int, key: str, count: int = 1
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that selects the latest `count` rows per key, except any too old to match a future row."""
        is_recent = unix_seconds("event_ts") > self._until_s - within_s
        return lambda df: last_rows(df.where(is_recent), key, count)

    def _completes_now(self, epoch_s: Column) -> Column:
        return (epoch_s > self._earlier_until_s) & (epoch_s <= self._until_s)


def _filter_by_stations(stations: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(with_lookup_hint(stations), "station_id", "left_semi")


def _latest_means(means: DataFrame) -> DataFrame:
    agg_exprs = F.max("baseline_end").alias("baseline_end"), max_by(
        "baseline", "baseline_end"
    ).alias("baseline")
    return means.groupBy("station_id").agg(*agg_exprs)


def start_detection(
    methane: DataFrame,
    temperature: DataFrame,
    write_results: Callable[[MicroBatch, DetectionBatch], None],
    options: RunOptions,
    rules: Rules = DEFAULT_RULES,
    heartbeats: DataFrame | None = None,
    *,
    cache_input: bool = True,
    calibrates_all: bool = False,
) -> StreamingJob:
    """Start detection on both streams. For each micro-batch, `write_results` selects results and registers outputs.

    Each micro-batch scans its input several times. Disable `cache_input` for Parquet files, which are cheaper to
    re-read. Set `calibrates_all` if the job calibrates every reading, as averaging does, to save two of these scans.
    """

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        input_df = batch.cached(batch_df) if cache_input else batch_df
        write_results(
            batch, DetectionBatch(batch, input_df, rules, calibrates_all=calibrates_all)
        )

    stream = with_heartbeats(union_feeds(methane, temperature), heartbeats)
    return StreamingJob(start_micro_batch_query(stream, process_batch, options, STAGE))
