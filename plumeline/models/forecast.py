"""Forecast a station's mean concentration in the next slot from the previous three slots.

The model is linear in the deviations of the three lags from their median. It minimizes absolute error using
iteratively reweighted least squares (IRLS), so leaks and spikes do not dominate forecasts for normal conditions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    least,
    lit,
    sort_array,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from plumeline.functions.clock import to_utc_date
from plumeline.functions.numbers import is_finite
from plumeline.operators.ordered import STRETCH, in_stretches, is_original_row
from plumeline.operators.peers import with_slot
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize

_LAG_COLUMNS = ("previous", "second_previous", "third_previous")
# The equal-weights prior counts as this many examples, which keeps the fit stable with little or no training data.
_PRIOR_STRENGTH = 10.0
_TOLERANCE = 2e-3
# Lower bound on the error, as a fraction of an example's lag range. Keeps the IRLS weights finite.
_SMALL_ERROR = 0.1


def build_forecast_examples(
    calibrated: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each station's slot mean (`actual`) and lags, for slots that directly follow three non-empty slots."""
    window = Window.partitionBy("station_id", STRETCH).orderBy("slot")
    is_contiguous = (
        col("slot") - F.lag("slot", len(_LAG_COLUMNS)).over(window)
        == len(_LAG_COLUMNS) * rules.slot_s
    )
    return (
        with_slot(calibrated, rules)
        .groupBy("station_id", "slot")
        .agg(avg("calibrated").alias("actual"))
        .transform(in_stretches, col("slot"), back_s=len(_LAG_COLUMNS) * rules.slot_s)
        .select(
            "station_id",
            timestamp_seconds("slot").alias("slot_start"),
            "actual",
            *(
                F.lag("actual", offset).over(window).alias(name)
                for offset, name in enumerate(_LAG_COLUMNS, 1)
            ),
            (is_contiguous & is_original_row(col("slot"))).alias("is_case"),
        )
        .where("is_case")
        .drop("is_case")
        .withColumn("median", sort_array(array(*_LAG_COLUMNS))[len(_LAG_COLUMNS) // 2])
    )


def predict(weights: Sequence[float]) -> Column:
    """Return the forecast expression for the given lag weights."""
    median = col("median")
    return median + sum(
        weight * (col(lag) - median) for lag, weight in zip(_LAG_COLUMNS, weights)
    )


def fit_weights(examples: DataFrame) -> list[float]:
    """Fit the lag weights, lightly regularized towards equal weights.

    Each iteration computes the normal equations in one aggregation and decreases a strictly convex loss, so the
    weights converge. Examples are scaled by their lag range, so stations contribute equally regardless of noise level.
    """
    lag_range = greatest(*_LAG_COLUMNS) - least(*_LAG_COLUMNS)
    scaled_cols = {
        name: try_divide(col(name) - col("median"), lag_range)
        for name in (*_LAG_COLUMNS, "actual")
    }
    scaled = examples.withColumns(scaled_cols | {"median": lit(0.0)}).where(
        is_finite(sum(map(col, scaled_cols)))
    )

    weights = prior_weights = np.full(len(_LAG_COLUMNS), 1 / len(_LAG_COLUMNS))
    products = [
        zeroifnull(F.sum(col(lag) * col(other) / col("error")))
        for lag in _LAG_COLUMNS
        for other in scaled_cols
    ]
    while True:
        error = greatest(
            F.abs(col("actual") - predict(weights.tolist())), lit(_SMALL_ERROR)
        )
        sums = np.reshape(
            list(scaled.withColumn("error", error).agg(*products).first()),
            (len(_LAG_COLUMNS), -1),
        )
        previous_weights = weights
        prior_precision = _PRIOR_STRENGTH * np.eye(len(_LAG_COLUMNS))
        weights = np.linalg.solve(
            sums[:, :-1] + prior_precision,
            sums[:, -1] + prior_precision @ prior_weights,
        )
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            return weights.tolist()


def forecast_last_day(calibrated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Train on all days except the last, then forecast every example in the last day."""
    examples = materialize(build_forecast_examples(calibrated, rules))
    day = to_utc_date("slot_start")
    last_day = lit(examples.agg(F.max(day)).first()[0])
    forecast = predict(fit_weights(examples.where(day < last_day)))
    forecast_with_fallback = when(is_finite(forecast), forecast).otherwise(
        col("previous")
    )
    return examples.where(day == last_day).select(
        "station_id",
        "slot_start",
        "actual",
        "previous",
        forecast_with_fallback.alias("forecast"),
    )
