"""Comparison of a sensor with its peers: the other stations at the same site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    covar_pop,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from plumeline.functions.clock import period_of
from plumeline.functions.numbers import steady_mean
from plumeline.operators.ordered import preceding_rows_window
from plumeline.rules import DEFAULT_RULES, Rules

_STATION_SLOT_KEYS = ["group_id", "slot", "station_id"]
_STATIONS_PER_BUCKET = 32

# Relative tolerance below which differences between means are floating-point error from summation order.
_SUMMATION_TOLERANCE = 1e-13


def with_peer_mean(station_totals: DataFrame, period_col: str) -> DataFrame:
    """Add the leave-one-out `peer_mean`, given `n` and `total` per group, period and station. Null without peers.

    Sums the stations before and after each one. Subtracting a station's total from the site total would cause
    catastrophic cancellation when that sensor reports extreme values, which is when the peer mean matters most.
    """
    preceding_window = preceding_rows_window(["group_id", period_col], ["station_id"])
    following_window = preceding_rows_window(
        ["group_id", period_col], [desc("station_id")]
    )

    def sum_over_peers(column: str) -> Column:
        return zeroifnull(F.sum(column).over(preceding_window)) + zeroifnull(
            F.sum(column).over(following_window)
        )

    return station_totals.withColumn(
        "peer_mean", try_divide(sum_over_peers("total"), sum_over_peers("n"))
    )


def with_slot(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `slot`: the start, in epoch seconds, of the tumbling window in which readings are compared."""
    return readings.withColumn("slot", period_of("event_ts", rules.slot_s))


def aggregate_station_slots(
    calibrated: DataFrame, rules: Rules = DEFAULT_RULES, *extra_aggs: Column
) -> DataFrame:
    """Compute `n`, `total`, any `extra_aggs` and `peer_mean` per group, slot and station."""
    station_totals = (
        with_slot(calibrated, rules)
        .groupBy(*_STATION_SLOT_KEYS)
        .agg(count("*").alias("n"), F.sum("calibrated").alias("total"), *extra_aggs)
    )
    return with_peer_mean(station_totals, "slot")


def collocated_agreement(
    calibrated: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each reading as `agreed`, `discarded` or `alone` against the peer mean for its slot."""
    peer_means = aggregate_station_slots(calibrated, rules).select(
        *_STATION_SLOT_KEYS, "peer_mean"
    )
    peer_mean = col("peer_mean")
    verdict = (
        when(peer_mean.isNull(), "alone")
        .when(
            F.abs(col("calibrated") - peer_mean)
            <= rules.agreement_tolerance * F.abs(peer_mean),
            "agreed",
        )
        .otherwise("discarded")
    )
    return (
        with_slot(calibrated, rules)
        .join(peer_means.hint("shuffle_hash"), _STATION_SLOT_KEYS)
        .select(
            "seq",
            "station_id",
            "group_id",
            "event_ts",
            "calibrated",
            peer_mean,
            verdict.alias("verdict"),
        )
    )


def pair_agreement(calibrated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the bias, RMSE and correlation between the slot means of each pair of collocated stations.

    The self-join uses one mean per station and slot, never individual readings. It is salted (`lane`) so that the
    pairs of a large site are built across many tasks.
    """
    means = (
        with_slot(calibrated, rules)
        .groupBy(*_STATION_SLOT_KEYS)
        .agg(steady_mean("calibrated").alias("mean"))
    )
    site_slot_keys = ["group_id", "slot"]
    num_buckets = col("lanes")
    means = means.withColumn(
        "lanes",
        ceil(
            count("*").over(Window.partitionBy(*site_slot_keys)) / _STATIONS_PER_BUCKET
        ),
    )

    def build_join_side(name: str, salt: Column) -> DataFrame:
        return means.select(*site_slot_keys, salt, "station_id", "mean").toDF(
            *site_slot_keys, "lane", f"station_{name}", name
        )

    left = build_join_side("a", pmod(xxhash64("station_id"), num_buckets))
    right = build_join_side("b", explode(sequence(lit(0), num_buckets - 1)))

    def has_variance(column: str) -> Column:
        return F.max(column) - F.min(column) > _SUMMATION_TOLERANCE * F.max(
            F.abs(column)
        )

    difference = col("a") - col("b")
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        left.join(right.hint("merge"), [*site_slot_keys, "lane"])
        .where(col("station_a") < col("station_b"))
        .groupBy("group_id", "station_a", "station_b")
        .agg(
            count("*").alias("slots"),
            avg(difference).alias("bias"),
            sqrt(avg(difference * difference)).alias("rmse"),
            when(
                (count("*") >= 3) & has_variance("a") & has_variance("b"), correlation
            ).alias("correlation"),
        )
    )
