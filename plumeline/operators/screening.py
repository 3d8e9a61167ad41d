"""Batch detection over an archive, pruning minutes that cannot affect the result.

Most sensors report clean air most of the time. The per-minute bounds from `aggregate_station_minutes` rule out all
but a few candidate minutes, and only the readings in those minutes are sorted and compared. The results are
identical to running the detectors on every reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, least, lit

from plumeline.functions.clock import MINUTE_S
from plumeline.operators.averages import compute_station_baselines, aggregate_to_panes
from plumeline.operators.calibration import calibrate_minutes, aggregate_station_minutes
from plumeline.operators.faults import confirm_sensor_faults, find_suspect_readings
from plumeline.operators.leaks import leak_alerts, leak_warnings
from plumeline.operators.status import status_events
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import READING_COLUMNS
from plumeline.scratch import materialize


def _is_leak_candidate(rules: Rules) -> Column:
    """Check whether a minute can affect leak detection.

    A low reading matters only when it separates two exceedances. If a station stays low for a whole minute, the
    exceedances on either side are too far apart to pair anyway, unless the time limit is longer than a minute.
    """
    return (
        col("ceiling") > rules.leak_threshold
        if rules.leak_within_s <= MINUTE_S
        else lit(True)
    )


def _is_suspect_candidate(rules: Rules) -> Column:
    """Check whether a minute can contain a suspect reading.

    If the sliding windows fit within and align to minutes, a baseline averages only readings from this minute and the
    station's previous minute with data. It is then bounded below by the smaller `floor` of the two.
    """
    if rules.window_s > MINUTE_S or MINUTE_S % rules.slide_s:
        return lit(True)
    previous_floor = lag("floor").over(
        Window.partitionBy("station_id").orderBy("minute")
    )
    return (col("floor") < 0) | (
        col("ceiling") > rules.fault_factor * least("floor", previous_floor)
    )


def get_leak_candidate_readings(
    methane: DataFrame, temperature: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a subset of calibrated readings that gives the same leak detection results as the full set."""
    minutes = aggregate_station_minutes(methane, temperature, rules)
    return calibrate_minutes(methane, minutes.where(_is_leak_candidate(rules)), rules)


def detect_warnings(
    methane: DataFrame, temperature: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect leak warnings from raw readings."""
    return leak_warnings(
        get_leak_candidate_readings(methane, temperature, rules), rules
    )


def detect_alerts(
    methane: DataFrame, temperature: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect leak alerts from raw readings."""
    return leak_alerts(detect_warnings(methane, temperature, rules), rules)


def calibrate_and_detect_warnings(
    methane: DataFrame, temperature: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return all calibrated readings (materialized) and their leak warnings, calibrating the archive only once."""
    minutes = aggregate_station_minutes(methane, temperature, rules).withColumn(
        "may_leak", _is_leak_candidate(rules)
    )
    readings = materialize(
        calibrate_minutes(methane, minutes, rules, "may_leak").select(
            *READING_COLUMNS, "may_leak"
        )
    )
    return readings.drop("may_leak"), leak_warnings(
        readings.where("may_leak").drop("may_leak"), rules
    )


class ArchiveDetections:
    """Alerts and faults detected in an archive.

    The constructor eagerly scans the archive and materializes the readings in its candidate minutes. Pass `minutes`
    to reuse already materialized output of `aggregate_station_minutes`.
    """

    def __init__(
        self,
        methane: DataFrame,
        temperature: DataFrame,
        rules: Rules = DEFAULT_RULES,
        minutes: DataFrame | None = None,
    ):
        is_baseline_input = lead("may_be_suspect").over(
            Window.partitionBy("station_id").orderBy("minute")
        )
        candidate_minutes = (
            (
                aggregate_station_minutes(methane, temperature, rules)
                if minutes is None
                else minutes
            )
            .withColumn("may_be_suspect", _is_suspect_candidate(rules))
            .withColumn("feeds_baseline", is_baseline_input)
            .where(
                _is_leak_candidate(rules)
                | col("may_be_suspect")
                | col("feeds_baseline")
            )
        )
        readings = calibrate_minutes(
            methane, candidate_minutes, rules, "may_be_suspect"
        )
        self._readings = materialize(
            readings.select(*READING_COLUMNS, "may_be_suspect")
        )
        self._rules = rules

    def alerts(self) -> DataFrame:
        return leak_alerts(leak_warnings(self._readings, self._rules), self._rules)

    def suspects(self) -> DataFrame:
        """Return the suspect readings, using each station's own rolling average as the baseline."""
        baselines = compute_station_baselines(
            aggregate_to_panes(self._readings, self._rules), self._rules
        )
        return find_suspect_readings(
            self._readings.where("may_be_suspect"), baselines, self._rules
        )

    def faults(self) -> DataFrame:
        return confirm_sensor_faults(
            self.suspects().select(*READING_COLUMNS), self._rules
        )

    def events(self) -> DataFrame:
        """Return the alerts and faults as status events."""
        return status_events(self.alerts(), self.faults())
