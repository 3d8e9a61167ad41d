"""Estimate each station's background methane level and noise by iterative sigma clipping.

Each pass aggregates the remaining values of every unconverged station into a bounded number of narrow bins, so
high-frequency stations do not cause skew. Clipping then iterates on the bins alone, which is exact until a clipping
bound falls inside a bin. Only then does the station need another pass.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    struct,
    var_pop,
)

from plumeline.functions.numbers import steady_mean
from plumeline.scratch import IterationState, create_temp_folder

_SUMMARY_SCHEMA = "station_id bigint, readings bigint, kept bigint, background double, spread double, low double, high double"
_BINS_PER_STDDEV = 4096
# One value among nine equal ones is exactly 3 sigma from the mean. Floating-point error must not make it an outlier.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clipped_background(
    calibrated: DataFrame, deviations: float = 3.0
) -> DataFrame:
    """Return each station's mean and standard deviation, clipping until all values are within `deviations` sigma."""
    spark = calibrated.sparkSession
    value = col("calibrated")
    mean = col("background")
    threshold = deviations * _TOLERANCE_FACTOR * col("spread")
    has_outlier = greatest(col("high") - mean, mean - col("low")) > threshold
    is_inlier = value.between(col("low"), col("high")) & (
        F.abs(value - mean) <= threshold
    )
    bin_index = floor((value - mean) / col("spread") * _BINS_PER_STDDEV)

    summary_folder = create_temp_folder(spark, "clipping")
    state = IterationState()
    null_bigint = lit(None).cast("bigint")
    values = state.advance(
        calibrated.select(
            "station_id",
            value,
            null_bigint.alias("readings"),
            null_bigint.alias("cell"),
        )
    )
    for pass_number in itertools.count():
        path = (summary_folder / f"pass={pass_number}").path
        _sigma_clip_binned(values, deviations * _TOLERANCE_FACTOR).write.parquet(path)
        unconverged = (
            spark.read.schema(_SUMMARY_SCHEMA).parquet(path).where(has_outlier)
        )
        if unconverged.isEmpty():
            return (
                spark.read.schema(_SUMMARY_SCHEMA)
                .parquet(summary_folder.path)
                .where(~has_outlier)
                .drop("low", "high", "pass")
            )
        inliers = (
            values.drop("readings").join(unconverged, "station_id").where(is_inlier)
        )
        values = state.advance(
            inliers.select("station_id", value, "readings", bin_index.alias("cell"))
        )


def _sigma_clip_binned(values: DataFrame, n_sigma: float) -> DataFrame:
    """Summarize each station after clipping whole bins until no outlier is left or a clipping bound splits a bin."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            station_rows = np.repeat(
                np.arange(len(batch)), batch["cells"].value_lengths()
            )
            bins = np.array(batch["cells"].flatten().flatten(), float)
            summary = np.zeros((5, len(batch)))
            while len(station_rows):
                active_rows, starts, group_ids = np.unique(
                    station_rows, return_index=True, return_inverse=True
                )
                bin_count, bin_mean, bin_variance, bin_min, bin_max = bins
                n_kept = np.add.reduceat(bin_count, starts)
                station_min = np.minimum.reduceat(bin_min, starts)
                station_max = np.maximum.reduceat(bin_max, starts)
                mean = np.where(
                    station_min == station_max,
                    station_min,
                    np.add.reduceat(bin_count * bin_mean, starts) / n_kept,
                )
                stddev = np.sqrt(
                    np.add.reduceat(
                        bin_count * (bin_variance + (bin_mean - mean[group_ids]) ** 2),
                        starts,
                    )
                    / n_kept
                )
                summary[:, active_rows] = n_kept, mean, stddev, station_min, station_max
                is_outlier = (
                    np.maximum(bin_min - mean[group_ids], mean[group_ids] - bin_max)
                    > n_sigma * stddev[group_ids]
                )
                straddles_bound = ~is_outlier & (
                    np.maximum(bin_max - mean[group_ids], mean[group_ids] - bin_min)
                    > n_sigma * stddev[group_ids]
                )
                should_continue = np.logical_or.reduceat(
                    is_outlier, starts
                ) & ~np.logical_or.reduceat(straddles_bound, starts)
                station_rows = station_rows[should_continue[group_ids] & ~is_outlier]
                bins = bins[:, should_continue[group_ids] & ~is_outlier]
            columns = [
                batch["station_id"],
                batch["readings"],
                summary[0].astype(np.int64),
                *summary[1:],
            ]
            yield pa.record_batch(
                columns,
                [
                    "station_id",
                    "readings",
                    "kept",
                    "background",
                    "spread",
                    "low",
                    "high",
                ],
            )

    bin_stats = [
        agg_func("calibrated") for agg_func in (steady_mean, var_pop, F.min, F.max)
    ]
    return (
        values.groupBy("station_id", "readings", "cell")
        .agg(struct(count("*").alias("n"), *bin_stats).alias("sums"))
        .groupBy("station_id")
        .agg(
            coalesce(F.max("readings"), F.sum("sums.n")).alias("readings"),
            collect_list("sums").alias("cells"),
        )
        .mapInArrow(clip_batches, _SUMMARY_SCHEMA)
    )
