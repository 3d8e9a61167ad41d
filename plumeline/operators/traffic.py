"""Feed volume and health metrics, approximated with sketches where exact aggregation is too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    octet_length,
    percentile_approx,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from plumeline.functions.clock import DAY_S, HOUR_S, MINUTE_S, period_start, to_utc_date
from plumeline.operators.ingest import is_valid

_GRAINS_S = {"minute": MINUTE_S, "hour": HOUR_S, "day": DAY_S}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# With this many counters, the error in a station's count is below 0.1% of the total row count.
_TRACKED_STATIONS = 4096


def feed_health(parsed: DataFrame) -> DataFrame:
    """Compute line, invalid, redelivery and station counts and maximum latency per feed and arrival minute.

    A minute's redelivery count is its valid lines minus the readings first seen in that minute. Both counts
    are aggregates, which avoids ranking duplicates with a window function. Scans `parsed` twice.
    """
    lines = parsed.withColumn("minute_start", period_start("received_at", MINUTE_S))
    latency_s = (unix_micros("received_at") - unix_micros("event_ts")) / 1e6
    volume = lines.groupBy("feed", "minute_start").agg(
        count("*").alias("lines"),
        count_if(~is_valid()).alias("invalid"),
        count_distinct(when(is_valid(), col("station_id"))).alias("stations"),
        F.max(when(is_valid(), latency_s)).alias("max_transit_s"),
    )
    first_seen = (
        lines.where(is_valid())
        .groupBy("feed", "station_id", "event_ts", "measurement")
        .agg(min_by("minute_start", "seq").alias("minute_start"))
        .groupBy("feed", "minute_start")
        .agg(count("*").alias("first_seen"))
    )
    redelivery_count = col("lines") - col("invalid") - zeroifnull("first_seen")
    return volume.join(first_seen, ["feed", "minute_start"], "left").select(
        "feed",
        "minute_start",
        "lines",
        "invalid",
        redelivery_count.alias("resent"),
        "stations",
        "max_transit_s",
    )


def archive_volume(messages: DataFrame) -> DataFrame:
    """Compute archived volume per feed and arrival minute, for reconciliation against the feeds."""
    return messages.groupBy(
        "feed", period_start("received_at", MINUTE_S).alias("minute_start")
    ).agg(
        count("*").alias("messages"),
        count_if(col("line").isNull()).alias("null_lines"),
        zeroifnull(F.sum(octet_length("line"))).alias("line_bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def estimate_active_stations(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct reporting stations and sites per minute, hour and day.

    Scans the input once to build per-minute HyperLogLog sketches, then unions them into hours and days.
    """
    minute_sketches = readings.groupBy(
        period_start("event_ts", MINUTE_S).alias("minute")
    ).agg(
        count("*").alias("readings"),
        hll_sketch_agg("station_id", _DISTINCT_PRECISION).alias("stations"),
        hll_sketch_agg("group_id", _DISTINCT_PRECISION).alias("sites"),
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("minute", length_s).alias("period_start"),
        )
        for grain, length_s in _GRAINS_S.items()
    ]
    return (
        minute_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("stations"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("sites"),
        )
    )


def find_heavy_hitter_stations(
    methane: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find stations that send at least `min_share` of an hour's rows, using a frequent-items sketch.

    The cutoff is 75% of `min_share` so that sketch error cannot cause false negatives.
    """
    cutoff_share = 0.75 * min_share
    k = math.ceil(1 / cutoff_share)
    max_items_tracked = max(_TRACKED_STATIONS, 16 * k)
    top_k = call_function(
        "approx_top_k", col("station_id"), lit(k), lit(max_items_tracked)
    )
    return (
        methane.groupBy(period_start("received_at", HOUR_S).alias("hour_start"))
        .agg(count("*").alias("total"), top_k.alias("top"))
        .select("hour_start", "total", inline("top").alias("station_id", "readings"))
        .where(col("readings") >= cutoff_share * col("total"))
        .select("hour_start", "station_id", "total", "readings")
    )


def estimate_site_quantiles(calibrated: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 per site and day. Results are observed values, not interpolated ones."""
    quantiles = percentile_approx("calibrated", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return calibrated.groupBy("group_id", to_utc_date("event_ts").alias("day")).agg(
        count("*").alias("n"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p95", "p99"))
        ),
    )
