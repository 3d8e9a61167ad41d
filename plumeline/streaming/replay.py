"""Replay stored tables as streams, to process a backlog or test a streaming job on historical data."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from plumeline.folders import Folder
from plumeline.sizing import MOST_FILES_PER_TASK
from plumeline.streaming.event_time import create_heartbeats
from plumeline.streaming.jobs import StreamingJob

# Target rows per core in a slice: one micro-batch, which a job may hold in memory. `shortest_span` can force more.
_ROWS_PER_CORE = 500_000
_FEWEST_SLICES = 2
_CLOSING = "closing"
_INPUT_FILE = "_input"

# With one open writer per slice, a task need not sort its rows. Spark falls back to sorting beyond the writer limit.
_WRITING_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": 8,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Each open file buffers one row group. Ids, positions and values are too high-cardinality for dictionary encoding.
_SLICE_FORMAT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.enable.dictionary#source": True,
}


class Replay:
    """Range-partitions tables into slices by `order` and feeds them to a streaming job one at a time.

    The slices are written once, under `folder`, then moved one by one into the streams' input directory. A new
    replay on the same folder resumes with the remaining slices, and raises if the tables have changed. The last
    slice contains the end-of-input marker or, if `closing_s` is given, a heartbeat at that epoch second.

    Slice boundaries are at least `shortest_span` apart in `order`. Jobs that keep recent history as state need this,
    as a denser feed would otherwise increase both the number of slices and the state carried through each.
    """

    def __init__(
        self,
        folder: Folder,
        tables: Mapping[str, DataFrame],
        order: Column,
        *,
        slices: int | None = None,
        closing_s: int | None = None,
        shortest_span: int = 0,
    ):
        self._shortest_span = shortest_span
        self._columns = {name: table.columns for name, table in tables.items()}
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        self._closing = folder.spark.range(1, numPartitions=1).select(
            lit(_CLOSING).alias("source"), lit(closing_s).cast("bigint").alias("at_s")
        )
        rows = reduce(
            _union_by_name,
            [table.withColumn("source", lit(name)) for name, table in tables.items()],
        )
        n_rows = rows.count()
        input_files = "\n".join(sorted(rows.inputFiles()))
        self._input = f"{n_rows} rows in the files {hashlib.sha256(input_files.encode()).hexdigest()}"
        if not self._waiting.exists():
            rows_per_slice = (
                _ROWS_PER_CORE * folder.spark.sparkContext.defaultParallelism
            )
            slices = slices or max(_FEWEST_SLICES, math.ceil(n_rows / rows_per_slice))
            self._waiting.commit(
                partial(
                    self._write_slices,
                    rows.withColumn("place", order.cast("double")),
                    slices,
                )
            )
        if self._waiting.read_text(_INPUT_FILE) != self._input:
            raise ValueError(
                f"the backlog has changed since {folder.path} was begun; new input needs a new checkpoint"
            )
        self._inbox.create()
        reader = folder.spark.readStream.schema(
            _union_by_name(rows, self._closing).schema
        )
        self._stream = reader.option("recursiveFileLookup", True).parquet(
            self._inbox.path
        )

    def stream(self, table: str) -> DataFrame:
        """Return the named table as a streaming DataFrame."""
        return self._stream.where(col("source") == table).select(*self._columns[table])

    def heartbeats(self) -> DataFrame:
        return create_heartbeats(
            self._stream.where(col("source") == _CLOSING), col("at_s")
        )

    def play(self, job: StreamingJob, slices: int | None = None) -> None:
        """Feed the remaining slices (at most `slices`, if given) to a running job, then stop the job."""
        with job:
            remaining = self._waiting.numbers("slice")
            if not remaining:
                # A job that was stopped just before its final flush needs new input to trigger it.
                closing_dir = (
                    self._inbox / f"closing={len(self._inbox.numbers('closing'))}"
                )
                closing_dir.commit(
                    lambda staging_dir: self._closing.write.parquet(staging_dir.path)
                )
            job.catch_up()
            for slice_id in remaining[:slices]:
                (self._waiting / f"slice={slice_id}").move_to(
                    self._inbox / f"slice={slice_id}"
                )
                job.catch_up()

    def _write_slices(self, df: DataFrame, slices: int, folder: Folder) -> None:
        quantiles = [i / slices for i in range(1, slices)]
        boundaries = (
            _enforce_min_spacing(
                df.approxQuantile("place", quantiles, 0.1 / slices), self._shortest_span
            )
            if quantiles
            else []
        )
        closing = self._closing.withColumn("slice", lit(len(boundaries)))
        sliced = _union_by_name(
            df.withColumn("slice", _count_cuts_below(boundaries)).drop("place"), closing
        )
        # Without a rebalance, every task may write a file for every slice.
        output_df = (
            sliced.hint("rebalance", "slice")
            if len(boundaries) >= MOST_FILES_PER_TASK
            else sliced
        )
        with _in_isolated_session(output_df, _WRITING_SETTINGS) as rows:
            rows.write.options(**_SLICE_FORMAT).partitionBy("slice").parquet(
                folder.path
            )
        folder.write_text(_INPUT_FILE, self._input)


@contextmanager
def _in_isolated_session(
    rows: DataFrame, settings: Mapping[str, int | str]
) -> Iterator[DataFrame]:
    """Yield `rows` in a cloned session with `settings` applied, since they could break concurrent queries."""
    spark = rows.sparkSession
    isolated_session = rows.sparkSession.newSession()
    view = f"replay_{uuid.uuid4().hex}"
    for name, value in (
        spark.conf.getAll | dict(settings)
    ).items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    rows.createGlobalTempView(view)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _enforce_min_spacing(candidates: Sequence[float], min_gap: int) -> list[float]:
    """Sort and deduplicate candidate boundaries, dropping any less than `min_gap` after the last one kept.

    If the first two candidates are that close, the first slice would be too short as well, so the first boundary is
    dropped unless it is the only one left.
    """
    ascending = sorted(set(candidates))
    boundaries: list[float] = []
    for candidate in ascending:
        if not boundaries or candidate - boundaries[-1] >= min_gap:
            boundaries.append(candidate)
    return (
        boundaries[1:]
        if len(boundaries) > 1 and ascending[1] - ascending[0] < min_gap
        else boundaries
    )


def _count_cuts_below(boundaries: Sequence[float], before: int = 0) -> Column:
    """Build a binary search expression that counts the sorted `boundaries` below a row's `place`."""
    if not boundaries:
        return lit(before)
    mid = len(boundaries) // 2
    upper_branch = _count_cuts_below(boundaries[mid + 1 :], before + mid + 1)
    return when(col("place") > boundaries[mid], upper_branch).otherwise(
        _count_cuts_below(boundaries[:mid], before)
    )


def _union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.unionByName(second, allowMissingColumns=True)
