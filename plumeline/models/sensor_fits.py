"""Least-squares fits per sensor, solved in closed form from sums that Spark aggregates in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    try_divide,
    unix_seconds,
    var_pop,
    when,
)

from plumeline.functions.clock import DAY_S, HOUR_S, seconds_between
from plumeline.operators.joins import join_aggregate
from plumeline.operators.peers import aggregate_station_slots
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize

_MIN_SAMPLES = 10
# Above this squared cosine similarity, two inputs are too collinear to separate their effects.
_COLLINEARITY_THRESHOLD = 0.999999


def temperature_response(
    paired_readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Regress raw concentration on temperature per station, using clean-air readings with fresh temperatures."""
    is_fresh = (
        seconds_between("temperature_ts", "event_ts") <= rules.stale_temperature_s
    )
    samples = paired_readings.where(
        is_fresh & col("concentration").between(0, rules.leak_threshold)
    )

    def has_variance(column: str) -> Column:
        return F.min(column) != F.max(column)

    covariance = covar_pop("concentration", "temperature")
    can_fit = (count("*") >= _MIN_SAMPLES) & has_variance("temperature")
    slope = when(can_fit, try_divide(covariance, var_pop("temperature")))
    r_squared = try_divide(slope * covariance, var_pop("concentration"))
    return samples.groupBy("station_id").agg(
        count("*").alias("n"),
        slope.alias("slope"),
        (avg("concentration") - slope * avg("temperature")).alias("intercept"),
        when(has_variance("concentration"), r_squared).alias("r2"),
    )


def _slot_moments_with_peers(
    calibrated: DataFrame, rules: Rules, **moments: Column
) -> DataFrame:
    """Aggregate the `moments` of each station's clean-air readings, for slots with at least one peer.

    The peer mean is constant within a slot, so these moments are sufficient statistics for a fit.
    """
    clean_air = calibrated.where(col("calibrated").between(0, rules.leak_threshold))
    slots = aggregate_station_slots(
        clean_air, rules, *(moment.alias(name) for name, moment in moments.items())
    )
    return slots.where(col("peer_mean").isNotNull())


def _with_station_means(
    slots: DataFrame, weight_col: str, **values: Column
) -> DataFrame:
    """Add the per-station weighted means of `values`, without shuffling all of a station's slots to one task."""
    materialized = materialize(slots)
    means = [
        (F.sum(col(weight_col) * value) / F.sum(weight_col)).alias(name)
        for name, value in values.items()
    ]
    return join_aggregate(
        materialized, materialized.groupBy("station_id").agg(*means), "station_id"
    )


def peer_calibration(calibrated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fit the gain and temperature coefficient that best match each station to its peer mean."""
    concentration = when(col("temperature").isNotNull(), col("concentration"))
    slots = _slot_moments_with_peers(
        calibrated,
        rules,
        samples=count("temperature"),
        c=avg(concentration),
        t=avg("temperature"),
        var_c=var_pop(concentration),
        var_t=var_pop("temperature"),
        cov=covar_pop("concentration", "temperature"),
    ).where(col("samples") > 0)

    c, t, target, var_c, var_t, cov = map(
        col, ("c", "t", "peer_mean", "var_c", "var_t", "cov")
    )
    products = {
        "cc": var_c + c * c,
        "tt": var_t + t * t,
        "ct": cov + c * t,
        "cy": c * target,
        "ty": t * target,
    }
    cc, tt, ct, cy, ty = map(col, products)
    determinant = when(
        try_divide(ct * ct, cc * tt) <= _COLLINEARITY_THRESHOLD, cc * tt - ct * ct
    )
    solution = {
        "gain": (cy * tt - ty * ct) / determinant,
        "temp_coeff": (ty * cc - cy * ct) / determinant,
    }

    gain, temp_coeff = map(col, solution)
    within_slot_variance = (
        gain * gain * var_c
        + 2 * gain * temp_coeff * cov
        + temp_coeff * temp_coeff * var_t
    )
    squared_error = F.pow(gain * c + temp_coeff * t - target, 2) + F.abs(
        within_slot_variance
    )
    n = F.sum("samples")
    return (
        _with_station_means(slots, "samples", **products)
        .withColumns(solution)
        .groupBy("station_id")
        .agg(
            n.alias("n"),
            *(when(n >= _MIN_SAMPLES, F.max(name)).alias(name) for name in solution),
            when(
                n >= _MIN_SAMPLES, sqrt(F.sum(col("samples") * squared_error) / n)
            ).alias("rmse"),
        )
    )


def sensor_drift(calibrated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each station's mean offset from its peers, and its daily drift if the readings span at least an hour."""
    epoch_s = unix_seconds("event_ts")
    slots = _slot_moments_with_peers(
        calibrated,
        rules,
        time=avg(epoch_s),
        var_time=var_pop(epoch_s - col("slot")),
        cov=covar_pop(epoch_s - col("slot"), "calibrated"),
        first=F.min(epoch_s),
        last=F.max(epoch_s),
    ).withColumn("offset", col("total") / col("n") - col("peer_mean"))

    n = col("n")
    d_time = col("time") - col("usual_time")
    d_offset = col("offset") - col("usual_offset")
    slope = F.sum(n * (col("cov") + d_time * d_offset)) / F.sum(
        n * (col("var_time") + d_time * d_time)
    )
    return (
        _with_station_means(
            slots, "n", usual_time=col("time"), usual_offset=col("offset")
        )
        .groupBy("station_id")
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n * col("offset")) / F.sum(n)).alias("mean_offset"),
            when(F.max("last") - F.min("first") >= HOUR_S, slope * DAY_S).alias(
                "drift_per_day"
            ),
        )
    )
