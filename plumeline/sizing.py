"""Choose task counts and join strategies based on input size."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from plumeline.folders import Folder

# A reading takes about 15 bytes in Parquet, so this is roughly half a million readings.
_FILE_BYTES_PER_TASK = 8 << 20

# Enough for a few million station IDs.
_MOST_BROADCAST_BYTES = 16 << 20

# Maximum number of output partitions a task may write a file to. Above this, rows are repartitioned before writing.
MOST_FILES_PER_TASK = 64


def estimate_sort_tasks(rows: DataFrame) -> int | None:
    """Estimate the number of tasks for sorting `rows` from input file sizes. Return None if one per core is enough.

    Adaptive query execution sizes tasks by compressed bytes, but sensor data is many times larger when sorted in
    memory. It also never creates more tasks than the session's shuffle partition count.
    """
    spark = rows.sparkSession
    tasks = math.ceil(_get_input_bytes(rows) / _FILE_BYTES_PER_TASK)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys` if `tasks` is set (see `estimate_sort_tasks`).

    A window over the same `keys` then needs no additional shuffle.
    """
    return rows.repartition(tasks, *keys) if tasks else rows


def with_lookup_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint a file-backed table as the build side of a hash join, broadcasting it if small to avoid a shuffle."""
    return lookup_df.hint(
        "broadcast"
        if _get_input_bytes(lookup_df) <= _MOST_BROADCAST_BYTES
        else "shuffle_hash"
    )


def _get_input_bytes(rows: DataFrame) -> int:
    return sum(
        Folder(rows.sparkSession, unquote(file)).size()[1] for file in rows.inputFiles()
    )
