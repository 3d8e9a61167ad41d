"""Deduplication of readings that a feed delivers more than once.

Messages have no unique id, so duplicates are identified by station, event second and value. Detection keeps
duplicates unless its rules say otherwise, because a fast sensor can legitimately measure the same value twice in
one second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

DEDUP_KEYS = ["station_id", "event_ts", "concentration"]


def drop_redeliveries(methane: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the first arrival and recording the number of occurrences in `copies`.

    Uses an aggregation instead of a ranking window so that bursts of duplicates are reduced before the shuffle.
    An existing `copies` column is summed, so results can be unioned and deduplicated again.
    """
    columns = [column for column in methane.columns if column != "copies"]
    non_key_columns = [column for column in columns if column not in DEDUP_KEYS]
    copy_count = F.sum("copies") if "copies" in methane.columns else count("*")
    return (
        methane.groupBy(*DEDUP_KEYS)
        .agg(
            min_by(struct(*non_key_columns), "seq").alias("first"),
            copy_count.alias("copies"),
        )
        .select("*", "first.*")
        .select(*columns, "copies")
    )
