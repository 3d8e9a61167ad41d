"""Estimate each leak's mass flow rate and position from wind data, calibrated against drone surveys.

A site detects leaks upwind of it, and the same rise in concentration implies a higher rate in a stronger wind.
Both estimates are fitted on leaks measured by a drone: the rate as a power law of excess concentration and wind
speed, and the upwind distance as a median.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    degrees,
    exp,
    lit,
    log,
    percentile_approx,
    pmod,
    radians,
    sin,
    when,
    zeroifnull,
)

from plumeline.functions.clock import HOUR_S, seconds_between
from plumeline.functions.geo import (
    has_valid_position,
    translate_position,
    offset_m,
    position,
)
from plumeline.models.leak_sources import (
    DEFAULT_PLUME_CONFIG,
    PlumeConfig,
    compute_excess_field,
    group_incidents_into_leaks,
    explode_leak_slots,
)
from plumeline.operators.incidents import join_surveys_to_incidents
from plumeline.operators.peers import with_slot
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize

# Meters per second. Calm conditions are reported as 0 and have no direction.
_PLAUSIBLE_WIND_SPEED_RANGE = (0.01, 100.0)
# The prior assumes the rate is proportional to excess and wind speed. It has the weight of one survey.
_PRIOR_COEFFICIENTS = np.array([0.0, 1.0, 1.0])
_PRIOR_PRECISION = np.diag([1e-9, 1.0, 1.0])


@dataclass(frozen=True)
class RateModel:
    """Power-law weights (log scale and two exponents; None without surveys), upwind distance and default wind speed."""

    weights: list[float] | None
    upwind_m: float
    usual_speed: float


def build_leak_features(
    calibrated: DataFrame,
    incidents: DataFrame,
    wind: DataFrame,
    config: PlumeConfig = DEFAULT_PLUME_CONFIG,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group incidents into leaks and add the peak `excess` and mean `wind_speed` and `wind_from` at the strongest site.

    Calm readings and error values are ignored. The wind columns are null if the site has no other wind readings.
    """
    excess_field = materialize(compute_excess_field(calibrated, config, rules))
    angle = radians("direction")
    valid_wind = wind.where(
        col("speed").between(*_PLAUSIBLE_WIND_SPEED_RANGE)
        & col("direction").between(0, 360)
    )
    wind_by_slot = (
        with_slot(valid_wind, rules)
        .groupBy("group_id", "slot")
        .agg(
            avg("speed").alias("speed"),
            avg(sin(angle)).alias("east"),
            avg(cos(angle)).alias("north"),
        )
    )
    leaks = group_incidents_into_leaks(incidents, excess_field, config, rules)
    return materialize(
        leaks.withColumn("slot", explode_leak_slots(rules))
        .join(
            excess_field.groupBy("group_id", "slot").agg(
                F.max("excess").alias("excess")
            ),
            ["group_id", "slot"],
            "left",
        )
        .join(wind_by_slot, ["group_id", "slot"], "left")
        .groupBy(*leaks.columns)
        .agg(
            F.max("excess").alias("excess"),
            avg("speed").alias("wind_speed"),
            pmod(degrees(atan2(avg("east"), avg("north"))), lit(360.0)).alias(
                "wind_from"
            ),
        )
    )


def fit_rate_model(leaks: DataFrame, surveys: DataFrame) -> RateModel:
    """Fit the rate model on surveys that detected a plume at a leak's strongest site while the leak was active."""
    median_speed = leaks.agg(percentile_approx("wind_speed", 0.5)).first()[0] or 1.0
    matched = join_surveys_to_incidents(
        surveys.where(col("rate_kg_h") > 0), leaks
    ).where(col("excess") > 0)
    offset = offset_m(col("position"), position())
    angle = radians("wind_from")
    upwind = when(
        has_valid_position(), offset["east"] * sin(angle) + offset["north"] * cos(angle)
    )
    features = _feature_columns(median_speed)
    products = [
        F.sum(feature * other)
        for feature in features
        for other in (*features, log("rate_kg_h"))
    ]
    count, upwind_m, *sums = matched.agg(
        F.count("*"), percentile_approx(upwind, 0.5), *products
    ).first()
    if not count:
        return RateModel(None, 0.0, median_speed)
    equations = np.reshape(sums, (len(features), -1))
    weights = np.linalg.solve(
        equations[:, :-1] + _PRIOR_PRECISION,
        equations[:, -1] + _PRIOR_PRECISION @ _PRIOR_COEFFICIENTS,
    )
    return RateModel(weights.tolist(), upwind_m or 0.0, median_speed)


def quantify_leaks(leaks: DataFrame, model: RateModel) -> DataFrame:
    """Estimate each leak's source position, `rate_kg_h` and `emitted_kg`. Without wind, the site's position is used."""
    angle = radians("wind_from")
    rate = lit(None).cast("double")
    if model.weights:
        rate = exp(
            sum(
                weight * feature
                for weight, feature in zip(
                    model.weights, _feature_columns(model.usual_speed)
                )
            )
        )
    east, north = (
        zeroifnull(model.upwind_m * trig_fn(angle)) for trig_fn in (sin, cos)
    )
    return leaks.withColumn(
        "source", translate_position(col("position"), east, north)
    ).select(
        "group_id",
        "started_at",
        "ended_at",
        "incidents",
        "source.*",
        "wind_speed",
        "wind_from",
        rate.alias("rate_kg_h"),
        (rate * (seconds_between("started_at", "ended_at") + 1) / HOUR_S).alias(
            "emitted_kg"
        ),
    )


def _feature_columns(default_speed: float) -> list[Column]:
    return [lit(1.0), log("excess"), log(coalesce("wind_speed", lit(default_speed)))]
