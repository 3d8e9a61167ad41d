"""Order-dependent operations that stay parallel under heavy key skew.

A plain window sends all rows of a key to one task. Here each key's rows are first split into *blocks*: contiguous
rows that share an event second and a `seq` range. Because `seq` is unique, a block has at most `BLOCK_SPAN` rows,
even if a station repeats the same reading indefinitely. Blocks are processed independently, and only their boundary
rows or totals are combined per key. The number of these grows with elapsed time, not with the data rate.

When a rule has a bounded lookback or lookahead, each key's history is also partitioned into daily buckets (`STRETCH`),
with rows near a boundary replicated into the adjacent bucket. Window size is then independent of archive length too.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from plumeline.functions.clock import DAY_S, MINUTE_S, period_of, seconds_between
from plumeline.sizing import estimate_sort_tasks, spread

BLOCK_SPAN = 1 << 24
STRETCH = "_stretch"

BY_TIME = ("event_ts", "seq")
BY_ARRIVAL = ("seq",)

Aggregate = Callable[[Column], Column]


def seq_block() -> Column:
    """Return the index of the `seq` range that a row belongs to."""
    return floor(col("seq") / BLOCK_SPAN)


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all rows of a key before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def cumulative_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    """Return a window over all rows of a key up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def in_stretches(
    rows: DataFrame, second: Column, back_s: int, ahead_s: int = 0
) -> DataFrame:
    """Add the daily bucket `STRETCH`, replicating each row into every bucket whose lookback or lookahead covers it."""
    first_bucket, last_bucket = (
        floor((second + shift_s) / DAY_S) for shift_s in (-ahead_s, back_s)
    )
    return rows.withColumn(STRETCH, explode(sequence(first_bucket, last_bucket)))


def is_original_row(second: Column) -> Column:
    """Check whether a row from `in_stretches` is the original rather than a replica."""
    return col(STRETCH) == floor(second / DAY_S)


def last_rows(
    rows: DataFrame, key: str, count: int = 1, order: Sequence[str] = BY_TIME
) -> DataFrame:
    """Return the last `count` rows per key. Spark applies the limit in each task before the shuffle."""
    reverse_rank = row_number().over(Window.partitionBy(key).orderBy(*map(desc, order)))
    return (
        rows.withColumn("_from_end", reverse_rank)
        .where(col("_from_end") <= count)
        .drop("_from_end")
    )


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    offset: int = 1,
    within_s: int | None = None,
) -> DataFrame:
    """Add `previous`: a struct of `columns` from `offset` rows earlier in event time for the same key, or null.

    If `within_s` is set, the key's history is partitioned by day, and `previous` may also be null when that row is
    more than `within_s` seconds older.
    """
    if within_s is None:
        return _with_offset_row(rows, "previous", keys, columns, -offset, BY_TIME)
    epoch_s = unix_seconds("event_ts")
    lagged = with_lag(
        in_stretches(rows, epoch_s, within_s), [*keys, STRETCH], columns, offset
    )
    return lagged.where(is_original_row(epoch_s)).drop(STRETCH)


def with_lead(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = BY_TIME,
) -> DataFrame:
    """Add `following`: a struct of `columns` from the key's next row, or null."""
    return _with_offset_row(rows, "following", keys, columns, 1, order)


def _with_offset_row(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    columns: Sequence[str],
    offset: int,
    order: Sequence[str],
) -> DataFrame:
    """Compute `lead` in two passes: within blocks, then across them.

    Only rows near a block boundary reference, or are referenced by, other blocks. The second pass collects these
    in one window partition per key, and salts each block's interior rows (`_lane`) into a separate partition.
    """
    block_keys = [*order[:-1], "_block"]
    offset_row = lead(struct(*columns), offset)
    block_window = Window.partitionBy(*keys, *block_keys).orderBy("seq")
    cross_block_window = Window.partitionBy(*keys, "_lane").orderBy(*order)
    is_interior = col(name).isNotNull() & col("_opposite").isNotNull()
    return (
        rows.withColumn("_block", seq_block())
        .withColumns(
            {
                name: offset_row.over(block_window),
                "_opposite": lead("seq", -offset).over(block_window),
            }
        )
        .withColumn("_lane", when(is_interior, xxhash64(*block_keys)))
        .withColumn(name, coalesce(name, offset_row.over(cross_block_window)))
        .drop("_block", "_opposite", "_lane")
    )


def aggregate_runs(
    rows: DataFrame,
    key: str,
    label: str,
    *,
    order: Sequence[str] = BY_TIME,
    within_s: int | None = None,
    measures: Mapping[str, tuple[Aggregate, Column]] | None = None,
    min_times: int = 1,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same non-null `label` (gaps and islands).

    Each run has its key, label, `first_seq`, `length` and `measures`. A measure pairs a value with an aggregate
    that can be reapplied to partial results: sum, min or max.

    Time-ordered runs also have `started_at`, `ended_at` and `distinct_times`, and end at a gap of `within_s` or more
    if it is set. They are merged per minute and then per day, so regardless of a key's block count, the daily merge
    task combines at most two partial runs per minute and the final one at most two per day. Runs with fewer than
    `min_times` distinct timestamps are dropped as soon as they are known to be complete.
    """
    measures, num_partitions = measures or {}, estimate_sort_tasks(rows)
    block_keys = [*order[:-1], "_block"]
    block_window = Window.partitionBy(key, *block_keys).orderBy("seq")
    label_changed = ~lag(label).over(block_window).eqNullSafe(col(label))
    partial_runs = (
        rows.withColumn("_block", seq_block())
        .transform(spread, num_partitions, key, *block_keys)
        .withColumns(
            {
                "_changed": label_changed,
                "_is_last": lead("seq").over(block_window).isNull(),
            }
        )
        .withColumn(
            "_piece",
            count_if("_changed").over(cumulative_window([key, *block_keys], ["seq"])),
        )
        .groupBy(key, *block_keys, "_piece", label)
        .agg(
            F.min("seq").alias("first_seq"),
            F.count("*").alias("length"),
            bool_or("_is_last").alias("_is_last"),
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()),
        )
        .withColumn("_is_first", col("_piece") == 1)
    )
    agg_fns = {"length": F.sum} | {
        name: agg_fn for name, (agg_fn, _) in measures.items()
    }
    meets_min_times = lit(True)
    if "event_ts" in order:
        event_ts = col("event_ts")
        meets_min_times = col("distinct_times") >= min_times
        partial_runs = partial_runs.withColumns(
            {"started_at": event_ts, "ended_at": event_ts, "distinct_times": lit(1)}
        )
        agg_fns |= {"started_at": F.min, "ended_at": F.max, "distinct_times": F.sum}
        for bucket_s in (MINUTE_S, DAY_S):
            candidate_runs = partial_runs.where(
                meets_min_times | col("_is_first") | col("_is_last")
            )
            bucketed_runs = candidate_runs.withColumn(
                STRETCH, period_of("started_at", bucket_s)
            )
            partial_runs = _merge_partial_runs(
                bucketed_runs, [key, STRETCH], label, agg_fns, within_s, num_partitions
            )
    return (
        _merge_partial_runs(
            partial_runs, [key], label, agg_fns, within_s, num_partitions
        )
        .where(meets_min_times)
        .drop("_is_first", "_is_last")
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    label: str,
    agg_fns: Mapping[str, Aggregate],
    within_s: int | None,
    num_partitions: int | None,
) -> DataFrame:
    """Merge partial runs across the blocks that share `keys`, combining those blocks into one larger block.

    A run in the interior of a block is already complete and gets its own window partition (`_lane`). Only a block's
    first partial run can continue an earlier one.
    """
    is_time_ordered = "started_at" in agg_fns
    partition_keys = [*keys, "_lane"]
    order = ["started_at", "first_seq"] if is_time_ordered else ["first_seq"]
    cross_block_window = Window.partitionBy(*partition_keys).orderBy(*order)
    is_boundary = col("_is_first") | col("_is_last")
    continues_run = col("_is_first") & (
        lag(label).over(cross_block_window) == col(label)
    )
    updates = {
        "_is_first": is_boundary & lag("first_seq").over(cross_block_window).isNull(),
        "_is_last": is_boundary & lead("first_seq").over(cross_block_window).isNull(),
    }
    if is_time_ordered:
        gap_s = seconds_between(lag("ended_at").over(cross_block_window), "started_at")
        if within_s is not None:
            continues_run &= gap_s < within_s
        updates["distinct_times"] = col("distinct_times") - when(
            continues_run & (gap_s == 0), 1
        ).otherwise(0)
    return (
        partial_runs.withColumn("_lane", when(~is_boundary, col("first_seq")))
        .transform(spread, num_partitions, *partition_keys)
        .withColumns(
            {"_opening": when(continues_run, None).otherwise(col("first_seq"))}
            | updates
        )
        .withColumn(
            "first_seq",
            last("_opening", True).over(cumulative_window(partition_keys, order)),
        )
        .groupBy(*partition_keys, "first_seq", label)
        .agg(
            *(agg_fn(col(name)).alias(name) for name, agg_fn in agg_fns.items()),
            *(bool_or(flag).alias(flag) for flag in ("_is_first", "_is_last")),
        )
        .drop("_lane")
    )


def with_preceding_max(
    rows: DataFrame,
    name: str,
    value: Column,
    key: str,
    blocks: Sequence[Column],
    order: Sequence[str],
    summary: DataFrame | None = None,
) -> DataFrame:
    """Add the maximum `value` over the key's preceding rows, or null if there is none.

    `blocks` split the sort order into ranges, from coarse to fine, and must each be non-decreasing in that order.
    To scan `rows` only once, pass a `summary`: a small DataFrame of similar rows with the same maximum per block.
    """
    return _with_prefix_scan(
        rows, name, value, key, blocks, order, F.max, summary=summary
    )


def with_earlier_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    key: str,
    blocks: Sequence[Column],
    order: Sequence[str],
    start: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of `value` over the key's preceding rows. See `with_preceding_max` for `blocks`.

    `start` provides each key's initial sum in its `name` column.
    """
    return _with_prefix_scan(
        rows, name, value, key, blocks, order, F.sum, start
    ).withColumn(name, zeroifnull(name))


def with_row_number(
    rows: DataFrame,
    name: str,
    key: str,
    is_crowded: Column | bool = True,
    start: DataFrame | None = None,
) -> DataFrame:
    """Number each key's rows in time order, starting at 1 or continuing from the `name` column of `start`.

    Only hot keys (`is_crowded`) are split into blocks, since a low-volume key would have about one block per row.
    """
    block = struct(
        *(when(lit(is_crowded), part) for part in (col("event_ts"), seq_block()))
    )
    preceding_counts = with_earlier_sum(
        rows, name, lit(1), key, [block], BY_TIME, start
    )
    return preceding_counts.withColumn(name, col(name) + 1)


def _with_prefix_scan(
    rows: DataFrame,
    name: str,
    value: Column,
    key: str,
    blocks: Sequence[Column],
    order: Sequence[str],
    agg_fn: Aggregate,
    start: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Run a parallel prefix scan: aggregate within the finest blocks, then scan the block totals recursively.

    Each block's carry-in (the aggregate of everything before it) is unioned in as the first row of its window, because
    a join would require another sort. Rows with a null key or block are dropped.
    """
    block_total = col("_total")
    carry_in = col("_before")

    def scan(
        df: DataFrame,
        value_col: Column,
        keys: list[str],
        order_by: Sequence[str],
        carry_ins: DataFrame | None,
    ) -> DataFrame:
        if carry_ins is None:
            return df.withColumn(
                name, agg_fn(value_col).over(preceding_rows_window(keys, order_by))
            )
        seed_rows = carry_ins.select(*keys, col(name).alias("_before")).where(
            carry_in.isNotNull()
        )
        prefix_agg = agg_fn(coalesce(carry_in, value_col)).over(
            preceding_rows_window(keys, [carry_in.desc_nulls_last(), *order_by])
        )
        seeded_df = df.unionByName(seed_rows, allowMissingColumns=True)
        return (
            seeded_df.withColumn(name, prefix_agg)
            .where(carry_in.isNull())
            .drop("_before")
        )

    def compute_carry_ins(
        df: DataFrame, value_col: Column, keys: list[str]
    ) -> DataFrame | None:
        if keys == [key]:
            return start
        totals = df.groupBy(*keys).agg(agg_fn(value_col).alias("_total"))
        return scan(
            totals,
            block_total,
            keys[:-1],
            keys[-1:],
            compute_carry_ins(totals, block_total, keys[:-1]),
        )

    levels = {f"_level{depth}": block for depth, block in enumerate(blocks)}
    partition_keys = [key, *levels]
    carry_ins = compute_carry_ins(
        (rows if summary is None else summary).withColumns(levels),
        value,
        partition_keys,
    )
    return scan(
        rows.withColumns(levels).dropna(subset=partition_keys),
        value,
        partition_keys,
        order,
        carry_ins,
    ).drop(*levels)


def with_session_bounds(spans: DataFrame, key: str, max_gap_s: int) -> DataFrame:
    """Sessionize each key's intervals (`since`, `until`) that overlap or are at most `max_gap_s` apart.

    Adds the `started_at` and `ended_at` of each interval's session. `spans` must be pre-aggregated to one row per
    key and start second, which bounds the rows per key regardless of its data rate.
    """
    max_preceding_end = F.max("until").over(preceding_rows_window([key], ["since"]))
    session_start = when(
        seconds_between(max_preceding_end, "since") <= max_gap_s, None
    ).otherwise(col("since"))
    return (
        spans.withColumn("started_at", session_start)
        .withColumn(
            "started_at", F.max("started_at").over(cumulative_window([key], ["since"]))
        )
        .withColumn(
            "ended_at", F.max("until").over(Window.partitionBy(key, "started_at"))
        )
    )
