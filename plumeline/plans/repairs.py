"""Jobs that correct stored results with late-arriving data.

Each repair is idempotent because the values it writes are derived from the archive alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, zeroifnull

from plumeline.functions.clock import add_seconds, to_utc_date
from plumeline.operators.averages import sliding_average
from plumeline.operators.calibration import (
    calibrate,
    calibrated_concentration,
    with_live_temperature,
)
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize
from plumeline.sinks.tables import DailyTable

_READING_COLUMNS = [
    "seq",
    "station_id",
    "group_id",
    "event_ts",
    "concentration",
    "live_temperature",
    "day",
]
_WINDOW_KEYS = ["station_id", "window_end"]


def write_live_calibration(
    methane: DataFrame,
    temperature: DataFrame,
    table: DailyTable,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write each reading calibrated with the last temperature received as of its arrival time."""
    readings = with_live_temperature(methane, temperature).withColumn(
        "day", to_utc_date("event_ts")
    )
    table.replace_days(
        readings.select(
            *_READING_COLUMNS, _live_calibrated_value(rules).alias("calibrated")
        )
    )


def repair_calibration(
    table: DailyTable, temperature: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recalibrate stored readings that used the wrong temperature, then upsert and return the corrections."""
    recalibrated = calibrate(table.read().select(*_READING_COLUMNS), temperature, rules)
    corrections = materialize(
        recalibrated.where(~col("temperature").eqNullSafe(col("live_temperature")))
    )
    table.merge(corrections.select(*_READING_COLUMNS, "calibrated"), ["seq"])
    return corrections.select(
        "seq",
        "station_id",
        "event_ts",
        "live_temperature",
        col("temperature").alias("final_temperature"),
        _live_calibrated_value(rules).alias("live_calibrated"),
        "calibrated",
    )


def _live_calibrated_value(rules: Rules) -> Column:
    return calibrated_concentration(
        col("concentration"), col("live_temperature"), rules
    )


def write_on_time_averages(
    calibrated: DataFrame, table: DailyTable, rules: Rules = DEFAULT_RULES
) -> None:
    """Write the rolling averages of readings that arrived within the allowed lateness (`rules.disorder_s`)."""
    on_time = sliding_average(calibrated.where(~_is_late(rules)), rules)
    table.replace_days(
        _to_average_rows(
            on_time.withColumns({"n_before": col("n"), "total_before": col("total")})
        )
    )


def repair_averages(
    calibrated: DataFrame, table: DailyTable, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge late readings into the stored averages and return the affected windows.

    Only late readings are aggregated. Their counts and sums are added to the on-time aggregates, which the
    table stores separately as `n_before` and `total_before`.
    """
    late_totals = sliding_average(calibrated.where(_is_late(rules)), rules)
    on_time_totals = table.read().select(*_WINDOW_KEYS, "n_before", "total_before")
    merged = (
        late_totals.join(on_time_totals, _WINDOW_KEYS, "left")
        .withColumns({name: zeroifnull(name) for name in ("n_before", "total_before")})
        .withColumns(
            {name: col(name) + col(f"{name}_before") for name in ("n", "total")}
        )
    )
    updates = materialize(_to_average_rows(merged))
    table.merge(updates, _WINDOW_KEYS)
    average_before = try_divide("total_before", "n_before").alias("average_before")
    return updates.select(*_WINDOW_KEYS, "n_before", average_before, "n", "average")


def _is_late(rules: Rules) -> Column:
    return col("received_at") >= add_seconds("event_ts", rules.disorder_s)


def _to_average_rows(windows: DataFrame) -> DataFrame:
    average = (col("total") / col("n")).alias("average")
    return windows.select(
        *_WINDOW_KEYS,
        "n",
        average,
        "n_before",
        "total_before",
        to_utc_date("window_end").alias("day"),
    )
