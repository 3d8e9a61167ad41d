"""Deduplication and small-file compaction for message tables partitioned by day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, row_number

from plumeline.functions.clock import to_utc_date
from plumeline.schemas import STATION_AVERAGE
from plumeline.sinks.tables import DailyTable

DEFAULT_FILE_MB = 128.0


def stored_averages(df: DataFrame) -> DataFrame:
    """Project rows onto the history table schema, including the message `seq` (null if absent) and `day`."""
    seq = col("seq") if "seq" in df.columns else lit(None).cast("bigint")
    return df.select(
        *STATION_AVERAGE.names,
        seq.alias("seq"),
        to_utc_date("update_timestamp").alias("day"),
    )


def filter_new_messages(
    table: DailyTable, df: DataFrame, arrival_col: str
) -> tuple[DataFrame, list]:
    """Deduplicate messages by `seq`, keeping the earliest arrival and dropping those already in the table.

    Returns the new messages and the updated `seq_ranges` metadata to commit with them. This metadata holds the
    min and max `seq` of each partition, so only days that could contain a duplicate are scanned (usually none).
    """
    key_cols = [*table.within, "seq"]
    row_num = row_number().over(Window.partitionBy(*key_cols).orderBy(arrival_col))
    new_df = df.withColumn("_place", row_num).where(col("_place") == 1).drop("_place")
    by_partition = df.groupBy(concat_ws("/", *table.within), col("day").cast("string"))
    batch_ranges = by_partition.agg(
        F.min("seq").alias("low"), F.max("seq").alias("high")
    ).collect()
    stored_ranges = table.notes().get("seq_ranges", [])
    overlapping_days = {
        day
        for prefix, day, low, high in stored_ranges
        if any(
            prefix == row[0] and low <= row.high and row.low <= high
            for row in batch_ranges
        )
    }
    if overlapping_days:
        in_range = col("seq").between(
            min(row.low for row in batch_ranges), max(row.high for row in batch_ranges)
        )
        new_df = new_df.join(
            table.read_days(sorted(overlapping_days)).where(in_range),
            key_cols,
            "left_anti",
        ).select(*df.columns)

    bounds_by_partition: dict[tuple[str, str], list[int]] = {}
    for prefix, day, *bounds in [*stored_ranges, *batch_ranges]:
        bounds_by_partition.setdefault((prefix, day), []).extend(bounds)
    return new_df, [
        [*partition, min(bounds), max(bounds)]
        for partition, bounds in bounds_by_partition.items()
    ]


def compact_history(
    table: DailyTable, target_file_mb: float = DEFAULT_FILE_MB
) -> list[str]:
    """Compact day partitions with too many files for their size, sorting by station. Returns the rewritten days.

    Each day is committed separately, so an interrupted run loses little work. Do not run concurrently with the loader.
    """
    if target_file_mb <= 0:
        raise ValueError("the file size must be positive")
    compaction_state = table.notes().get("compacted", {})
    rewritten_days = []
    for day in (name.removeprefix("day=") for name in table.folder.names("day=")):
        folder = table.folder / f"day={day}"
        num_files, num_bytes = folder.size()
        target_files = math.ceil(num_bytes / (target_file_mb * 2**20))
        # Sorted files are smaller, so without the saved state a compacted day could qualify for compaction again.
        if num_files <= target_files or compaction_state.get(day) == [
            num_files,
            target_file_mb,
        ]:
            continue
        order_by = ["station_id", "update_timestamp", "seq"]
        df = (
            table.read_days([day])
            .repartitionByRange(target_files, *order_by)
            .sortWithinPartitions("day", *order_by)
        )
        table.replace_days(df, as_arranged=True)
        compaction_state[day] = [folder.size()[0], target_file_mb]
        rewritten_days.append(day)
    if rewritten_days:
        table.note(compacted=compaction_state)
    return rewritten_days
