"""Rolling averages and the baselines derived from them.

Readings are pre-aggregated into *panes*, each one slide interval long. Windows are then built from panes, so a reading
is not duplicated into every window that contains it, and a high-frequency station has no more panes than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from plumeline.functions.clock import period_of
from plumeline.operators.ordered import (
    STRETCH,
    preceding_rows_window,
    in_stretches,
    is_original_row,
)
from plumeline.operators.peers import with_peer_mean
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.schemas import READING_COLUMNS
from plumeline.sizing import estimate_sort_tasks, spread

AVERAGE_COLUMNS = (
    "station_id",
    "window_end",
    "window_start",
    "group_id",
    "latitude",
    "longitude",
    "n",
    "total",
    "average",
)


def aggregate_to_panes(
    calibrated: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the count, sum, min, max and last reading per station and `pane` (its start in epoch seconds)."""
    return merge_panes(to_partial_panes(calibrated, rules))


def to_partial_panes(
    calibrated: DataFrame, rules: Rules = DEFAULT_RULES, *extra_columns: str
) -> DataFrame:
    """Convert each reading to a partial aggregate in the `merge_panes` schema, keeping any `extra_columns`."""
    return calibrated.select(
        "station_id",
        period_of("event_ts", rules.slide_s).alias("pane"),
        lit(1).cast("bigint").alias("n"),
        *(col("calibrated").alias(name) for name in ("total", "low", "high")),
        struct("event_ts", "seq", "group_id", "latitude", "longitude").alias("last"),
        *extra_columns,
    )


def merge_panes(partial_panes: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial aggregates by station, pane and any `extra_keys`, which are dropped from the result."""
    merged = partial_panes.groupBy("station_id", "pane", *extra_keys).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("last").alias("last"),
    )
    return merged.drop(*extra_keys)


def _expand_to_windows(panes: DataFrame, rules: Rules) -> DataFrame:
    """Explode each pane into the windows in which it is the last pane, and sum `n` and `total` over each window.

    `end` is the window's end in epoch seconds; `repeat` is 0 in the window that ends with the pane. A pane may arrive
    as a few partial aggregates: all are summed, and only the row with the last reading is kept.
    """
    by_station = Window.partitionBy("station_id", STRETCH)
    pane = col("pane")
    last_end = least(
        lead("pane").over(by_station.orderBy("pane", "last")), pane + rules.window_s
    )
    window_ends = sequence(
        pane + rules.slide_s,
        greatest("last_end", pane + rules.slide_s),
        lit(rules.slide_s),
    )
    rolling_window = by_station.orderBy("end").rangeBetween(
        rules.slide_s - rules.window_s, 0
    )
    sums = {
        name: F.sum(when(col("repeat") == 0, col(name))).over(rolling_window)
        for name in ("n", "total")
    }
    return (
        in_stretches(panes, col("pane"), rules.window_s, rules.window_s)
        .transform(spread, estimate_sort_tasks(panes), "station_id", STRETCH)
        .withColumn("last_end", last_end)
        .select("*", posexplode(window_ends).alias("repeat", "end"))
        .withColumns(sums)
        .where(is_original_row(pane) & (col("last_end") > pane))
        .drop(STRETCH)
    )


def rolling_averages_from_panes(
    panes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per station and non-empty window, with the `seq`, group and position of its last reading."""
    return _expand_to_windows(panes, rules).select(
        "station_id",
        timestamp_seconds("end").alias("window_end"),
        timestamp_seconds(col("end") - rules.window_s).alias("window_start"),
        "last.group_id",
        "last.latitude",
        "last.longitude",
        "n",
        "total",
        (col("total") / col("n")).alias("average"),
        "last.seq",
    )


def sliding_average(calibrated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each station's mean over every non-empty window `[window_start, window_end)`.

    Aggregating panes sorts the readings, so a large input is first repartitioned to bound the task size. The input
    partition ID (`lane`) salts the key, so a hot pane stays spread across partitions instead of causing skew.
    """
    num_tasks = estimate_sort_tasks(calibrated)
    if num_tasks:
        readings = calibrated.select(
            *READING_COLUMNS, spark_partition_id().alias("lane")
        )
        partial_panes = spread(
            to_partial_panes(readings, rules, "lane"),
            num_tasks,
            "station_id",
            "pane",
            "lane",
        )
        panes = merge_panes(partial_panes, "lane")
    else:
        panes = aggregate_to_panes(calibrated, rules)
    return rolling_averages_from_panes(panes, rules).select(*AVERAGE_COLUMNS)


def latest_baselines(averages: DataFrame) -> DataFrame:
    """Return the latest average for each station in each group it has belonged to."""
    return averages.groupBy("group_id", "station_id").agg(
        F.max("window_end").alias("window_end"),
        max_by("n", "window_end").alias("n"),
        max_by("average", "window_end").alias("baseline"),
    )


def compute_station_baselines(
    panes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each pane, compute the mean of the station's latest non-empty window that ended by the pane's start.

    After a long gap, that window contains only the last pane before the gap.
    """
    by_station = Window.partitionBy("station_id").orderBy("pane")
    trailing_window = by_station.rangeBetween(-rules.window_s, -rules.slide_s)
    trailing_mean = F.sum("total").over(trailing_window) / F.sum("n").over(
        trailing_window
    )
    previous_pane_mean = lag(col("total") / col("n")).over(by_station)
    last_window_end = lag("pane").over(by_station) + rules.window_s
    baseline_end = when(last_window_end > col("pane"), col("pane")).otherwise(
        last_window_end
    )
    return panes.select(
        "station_id",
        "pane",
        "low",
        "high",
        coalesce(trailing_mean, previous_pane_mean).alias("baseline"),
        timestamp_seconds(baseline_end).alias("baseline_end"),
    )


def compute_peer_baselines(panes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each pane, compute the mean of the site's other stations in the latest closed window shared with a peer."""
    num_tasks = estimate_sort_tasks(panes)
    windows = _expand_to_windows(panes, rules).withColumn(
        "group_id", col("last.group_id")
    )
    peer_baseline = when(col("peer_mean").isNotNull(), struct("end", "peer_mean"))
    return (
        with_peer_mean(spread(windows, num_tasks, "group_id", "end"), "end")
        .transform(spread, num_tasks, "station_id")
        .withColumn(
            "shared",
            last(peer_baseline, ignorenulls=True).over(
                preceding_rows_window(["station_id"], ["end"])
            ),
        )
        .where(col("repeat") == 0)
        .select(
            "station_id",
            "pane",
            "low",
            "high",
            col("shared.peer_mean").alias("baseline"),
            timestamp_seconds("shared.end").alias("baseline_end"),
        )
    )


def baselines_as_of(panes: DataFrame, baselines: DataFrame) -> DataFrame:
    """As-of join each pane to the station's latest `baseline` with a `baseline_end` at or before the pane's start."""
    baseline_rows = baselines.select(
        "station_id",
        unix_seconds("baseline_end").alias("pane"),
        struct("baseline_end", "baseline").alias("mean"),
    )
    latest_baseline = F.max("mean").over(
        Window.partitionBy("station_id").orderBy("pane")
    )
    return (
        panes.unionByName(baseline_rows, allowMissingColumns=True)
        .withColumn("mean", latest_baseline)
        .where(col("n").isNotNull())
        .select("station_id", "pane", "low", "high", "mean.*")
    )


def with_baseline(
    calibrated: DataFrame, baselines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each reading to its pane's `baseline` and `baseline_end`. Readings with no matching pane are dropped."""
    pane_baselines = baselines.select("station_id", "pane", "baseline", "baseline_end")
    return (
        calibrated.withColumn("pane", period_of("event_ts", rules.slide_s))
        .join(pane_baselines.hint("shuffle_hash"), ["station_id", "pane"])
        .drop("pane")
    )
