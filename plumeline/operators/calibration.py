"""Calibrate methane readings using their station's temperature.

Each reading gets its temperature from an as-of join, implemented as an equi-join against a table with one row
per station and minute, so the readings are shuffled once and never sorted. Including the minute in the join key
distributes high-volume stations, and adaptive query execution (AQE) splits any remaining skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from plumeline.functions.clock import DAY_S, MINUTE_S, period_of, seconds_between
from plumeline.functions.numbers import is_finite
from plumeline.operators.ordered import (
    preceding_rows_window,
    cumulative_window,
    with_preceding_max,
)
from plumeline.operators.redeliveries import drop_redeliveries
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import READING_COLUMNS
from plumeline.scratch import materialize
from plumeline.sizing import estimate_sort_tasks, spread

# A station's arrivals are sorted in one-minute blocks. Skewed blocks are salted into buckets (lanes) of this size.
_READINGS_PER_LANE = 1_000_000


def calibrated_concentration(
    concentration: Column, temperature: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return the calibrated value, or the raw value with no gain applied if the temperature is null."""
    return coalesce(
        rules.gain * concentration + rules.temperature_coefficient * temperature,
        concentration,
    )


def calibrate(
    methane: DataFrame, temperature: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the finite readings with their `calibrated` value and the `temperature` and `temperature_ts` used.

    Uses the station's latest finite temperature at or before the reading, regardless of age, or null if none exists.
    """
    return calibrate_minutes(
        methane, aggregate_station_minutes(methane, temperature, rules), rules
    )


def calibrate_and_materialize(
    methane: DataFrame, temperature: DataFrame, rules: Rules, *kept: str
) -> DataFrame:
    """Calibrate the readings and materialize them for reuse, including the extra columns named in `kept`."""
    return materialize(
        calibrate(methane, temperature, rules).select(*READING_COLUMNS, *kept)
    )


def aggregate_station_minutes(
    methane: DataFrame, temperature: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per station and `minute` that has methane readings.

    `steps` holds the temperature at the start of the minute followed by its updates, and `changes` is a bitmask of
    the seconds with an update. `floor` and `ceiling` bound all calibrated values in the minute.
    """
    finite_temperature = _finite_with_event_minute(temperature, "temperature")
    finite_methane = _finite_with_event_minute(methane, "concentration")
    readings = finite_temperature.select(
        "station_id", "minute", "event_ts", "seq", "temperature"
    ).unionByName(
        finite_methane.select("station_id", "minute", "concentration"),
        allowMissingColumns=True,
    )
    return aggregate_mixed_station_minutes(readings, rules).where(has_methane())


def has_methane() -> Column:
    """Return whether a row from `aggregate_mixed_station_minutes` has methane readings to calibrate."""
    return col("low").isNotNull()


def aggregate_mixed_station_minutes(
    readings: DataFrame, rules: Rules, *max_columns: str
) -> DataFrame:
    """Compute `aggregate_station_minutes` in a single pass over combined temperature and methane readings.

    Each input row needs a `minute` and either a temperature or a concentration. The result also includes minutes
    without methane readings, and the per-minute maximum of each column in `max_columns`.
    """
    max_aggs = [F.max(name).alias(name) for name in max_columns]
    temperature_ts = when(col("temperature").isNotNull(), col("event_ts"))
    per_second = readings.groupBy(
        "station_id", "minute", temperature_ts.alias("event_ts")
    ).agg(
        max_by("temperature", "seq").alias("value"),
        F.min("concentration").alias("low"),
        F.max("concentration").alias("high"),
        *max_aggs,
    )
    step = when(col("value").isNotNull(), struct("event_ts", "value"))
    last_step = try_element_at("steps", lit(-1))
    initial_step = last(last_step, ignorenulls=True).over(
        preceding_rows_window(["station_id"], ["minute"])
    )

    def calibrate_at_extremes(raw_column: str) -> list[Column]:
        """Calibrate at the min and max temperature, and at the initial one because only it can be null."""
        temperatures = (
            array_min("steps.value"),
            array_max("steps.value"),
            get("steps.value", 0),
        )
        return [
            calibrated_concentration(col(raw_column), value, rules)
            for value in temperatures
        ]

    return (
        per_second.repartition("station_id")
        .groupBy("station_id", "minute")
        .agg(
            sort_array(collect_list(step)).alias("steps"),
            zeroifnull(bit_or(_second_bitmask())).alias("changes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            *max_aggs,
        )
        .withColumn("steps", concat(array(initial_step), "steps"))
        .withColumns(
            {
                "floor": least(*calibrate_at_extremes("low")),
                "ceiling": greatest(*calibrate_at_extremes("high")),
            }
        )
    )


def calibrate_minutes(
    methane: DataFrame, minutes: DataFrame, rules: Rules, *kept: str
) -> DataFrame:
    """Calibrate the readings that fall in `minutes`, adding the `minutes` columns named in `kept`.

    `minutes` holds rows from `aggregate_station_minutes`. The number of temperature updates up to and including a
    reading's second is the index of its temperature in `steps`.
    """
    if rules.drop_redeliveries:
        methane = drop_redeliveries(methane).drop("copies")
    step = get("steps", bit_count(col("changes").bitwiseAND(2 * _second_bitmask() - 1)))
    return (
        _finite_with_event_minute(methane, "concentration")
        .join(minutes.hint("shuffle_hash"), ["station_id", "minute"])
        .select(
            *methane.columns,
            *kept,
            step["value"].alias("temperature"),
            step["event_ts"].alias("temperature_ts"),
        )
        .withColumn(
            "calibrated",
            calibrated_concentration(col("concentration"), col("temperature"), rules),
        )
    )


def _finite_with_event_minute(readings: DataFrame, measurement: str) -> DataFrame:
    return readings.where(is_finite(measurement)).withColumn(
        "minute", period_of("event_ts", MINUTE_S)
    )


def _second_bitmask() -> Column:
    """Return a 64-bit mask with one bit set, at the position of the row's second within its minute."""
    return expr("shiftleft(1L, int(unix_seconds(event_ts) - minute))")


def with_live_temperature(methane: DataFrame, temperature: DataFrame) -> DataFrame:
    """Add `live_temperature` to each finite reading: the latest temperature as of its *arrival* time.

    Readings are shuffled once, to colocate them with their arrival block's temperatures and its initial temperature.
    """
    block_keys = ["station_id", "_block"]
    salted_keys = ["station_id", "_block", "_lane"]
    readings = _finite_with_arrival_block(methane, "concentration")
    temperatures = _finite_with_arrival_block(temperature, "temperature").select(
        *block_keys, "received_at", "seq", col("temperature").alias("_value")
    )
    counts = readings.groupBy(*block_keys).agg(count("*").alias("n"))
    last_value = F.max(struct("received_at", "seq", "_value"))["_value"]
    blocks = materialize(
        counts.join(
            temperatures.groupBy(*block_keys).agg(last_value.alias("last")),
            block_keys,
            "full",
        )
    )
    arrivals = readings.unionByName(temperatures, allowMissingColumns=True)
    is_methane = col("_value").isNull()

    last_known = when(col("last").isNotNull(), struct("_block", "last"))
    initial_temperatures = (
        with_preceding_max(
            blocks,
            "before",
            last_known,
            "station_id",
            [floor(col("_block") / DAY_S)],
            ["_block"],
        )
        .where((col("n") > 0) & col("before").isNotNull())
        .select(*block_keys, col("before.last").alias("_value"))
    )
    skewed_blocks = blocks.select(
        *block_keys, ceil(col("n") / _READINGS_PER_LANE).alias("_lanes")
    ).where("_lanes > 1")
    num_salts = coalesce("_lanes", lit(1))
    salts = when(is_methane, array(pmod(xxhash64("seq"), num_salts))).otherwise(
        sequence(lit(0), num_salts - 1)
    )
    latest = last("_value", ignorenulls=True).over(
        cumulative_window(salted_keys, ["received_at", is_methane, "seq"])
    )
    return (
        arrivals.unionByName(initial_temperatures, allowMissingColumns=True)
        .join(broadcast(skewed_blocks), block_keys, "left")
        .withColumn("_lane", explode(salts))
        .transform(spread, estimate_sort_tasks(arrivals), *salted_keys)
        .withColumn("live_temperature", latest)
        .where(is_methane)
        .select(*methane.columns, "live_temperature")
    )


def _finite_with_arrival_block(readings: DataFrame, measurement: str) -> DataFrame:
    finite = readings.where(is_finite(measurement)).dropna(
        subset=["station_id", "received_at"]
    )
    return finite.withColumn("_block", period_of("received_at", MINUTE_S))


def audit_calibration(calibrated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count, per station, missing or stale temperatures and readings that calibration moved across the threshold."""
    age_s = seconds_between("temperature_ts", "event_ts")
    raw_exceeds = col("concentration") > rules.leak_threshold
    calibrated_exceeds = col("calibrated") > rules.leak_threshold
    return calibrated.groupBy("station_id").agg(
        count("*").alias("readings"),
        count_if(col("temperature").isNull()).alias("uncalibrated"),
        count_if(age_s > rules.stale_temperature_s).alias("stale"),
        F.max(age_s).alias("max_age_s"),
        count_if(calibrated_exceeds & ~raw_exceeds).alias("raised"),
        count_if(raw_exceeds & ~calibrated_exceeds).alias("lowered"),
    )
