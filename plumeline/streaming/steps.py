"""Run batch operators on a stream, one micro-batch at a time.

A keyed stateful function would route all readings of a station through one task. The batch operators distribute
a high-volume station across the cluster, so streaming jobs reuse them via `foreachBatch`. The small amount of state
the rules need, such as each station's last temperature, is passed between micro-batches as a single table in
the job's checkpoint directory. A micro-batch that Spark retries after a restart reads the same state again.
"""

from __future__ import annotations

import itertools
import json
from collections import deque
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plumeline.concurrency import BackgroundActions
from plumeline.folders import Folder, OwnedFolder
from plumeline.streaming.jobs import RunOptions

_VALUES_FILE = "values.json"
_WILDCARD = "*"
# Tags each row with its state name so Parquet can skip other states' row groups. Older checkpoints lack this column.
_STATE_NAME_COLUMN = "carried_as"


class MicroBatch:
    """State and outputs of one micro-batch. Writes start immediately, while the rest is still being planned.

    `name` is stable across retries, so sinks can use it as an idempotency key. `values` holds numeric state that is
    checkpointed with the state rows. Setting `is_last` signals the end of input, so no state rows need to be saved.
    """

    def __init__(self, state_dir: Folder, batch_id: int, background: BackgroundActions):
        self.name = f"{state_dir.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:010d}"
        self.is_last = False
        self._background = background
        self._cached: list[DataFrame] = []
        self._handed_on: dict[str, DataFrame] = {}

        previous_ids = [
            committed_id
            for committed_id in state_dir.numbers("batch")
            if committed_id < batch_id
        ]
        previous_dir = state_dir / f"batch={previous_ids[-1]}" if previous_ids else None
        self._rows_before = (
            previous_dir / "rows"
            if previous_dir and (previous_dir / "rows").exists()
            else None
        )
        self._values_before = (
            json.loads(previous_dir.read_text(_VALUES_FILE)) if previous_dir else {}
        )
        self.values: dict[str, int] = dict(self._values_before)
        self._after = state_dir / f"batch={batch_id}"
        self._draft = self._after.draft()
        self._scratch = self._after.draft()
        self._table_numbers = itertools.count()

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache `df` from its first use until the micro-batch ends."""
        self._cached.append(df.persist())
        return df

    def stored(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize `df` as a temporary Parquet table that lasts until the micro-batch ends.

        Unlike caching, this uses no memory, truncates lineage, and lets later plans adapt to the table's actual size.
        """
        path = (self._scratch / f"table-{next(self._table_numbers)}").path
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def carried(self, name: str, like: DataFrame) -> DataFrame:
        """Read the state rows that the previous micro-batch saved as `name`, using the schema of `like`."""
        if self._rows_before is None:
            return like.limit(0)
        schema = StructType().add(name, like.schema).add(_STATE_NAME_COLUMN, "string")
        state_df = like.sparkSession.read.schema(schema).parquet(self._rows_before.path)
        may_match = (col(_STATE_NAME_COLUMN) == name) | col(_STATE_NAME_COLUMN).isNull()
        return state_df.where(may_match & col(name).isNotNull()).select(f"{name}.*")

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        """Union `df` with the state rows previously saved as `name`."""
        return (
            df
            if self._rows_before is None
            else df.unionByName(self.carried(name, like=df))
        )

    def hand_on(self, name: str, df: DataFrame) -> None:
        """Stage `df` as state `name` for the next micro-batch, replacing anything already staged under that name."""
        if not self.is_last:
            self._handed_on[name] = df.select(
                struct("*").alias(name), lit(name).alias(_STATE_NAME_COLUMN)
            )

    def carry(
        self, name: str, df: DataFrame, select_state: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return `with_carried(name, df)`, and stage `select_state` of that result as the next state."""
        combined = self.with_carried(name, df)
        if not self.is_last:
            self.hand_on(name, select_state(combined))
        return combined

    @property
    def has_carried(self) -> bool:
        return self._rows_before is not None

    def keep_others(self) -> None:
        """Carry forward, unchanged, every previous state that this micro-batch has not replaced."""
        unchanged_state = self._rows_before.spark.read.parquet(self._rows_before.path)
        for name in self._handed_on:
            unchanged_state = unchanged_state.where(col(name).isNull()).drop(name)
        self._handed_on[_WILDCARD] = unchanged_state

    def output(self, write: Callable[..., object], *args: object) -> None:
        """Call `write` in the background. It must be idempotent, as it runs again if the micro-batch is retried."""
        self._background.start(partial(write, *args))

    def store_carried(self) -> None:
        if self._handed_on:
            state_dfs = self._handed_on.values()
            state_df = reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                state_dfs,
            )
            state_df.write.parquet((self._draft / "rows").path)

    def commit(self) -> OwnedFolder | None:
        """Commit the staged state for the next micro-batch. Return its folder, or None if none had to be created."""
        has_changes = self._handed_on or self.values != self._values_before
        if not has_changes or self._after.exists():
            return None
        self._draft.write_text(_VALUES_FILE, json.dumps(self.values))
        return self._draft.commit_as(self._after)

    def release(self) -> None:
        self._draft.remove()
        self._scratch.remove()
        for df in reversed(self._cached):
            df.unpersist()


def start_micro_batch_query(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch, DataFrame], None],
    options: RunOptions,
    stage: str,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with a `MicroBatch` for each micro-batch of a stateless stream."""
    spark = stream.sparkSession
    state_dir = Folder(spark, options.checkpoint) / stage / "carried"
    committed_dirs: deque[OwnedFolder] = deque()

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        background = BackgroundActions(spark)
        batch = MicroBatch(state_dir, batch_id, background)
        try:
            with background:
                process_batch(batch, batch_df)
                batch.store_carried()
            if committed_dir := batch.commit():
                committed_dirs.append(committed_dir)
        finally:
            batch.release()
        # Retain the previous state too: this micro-batch may still be retried and would need it.
        if len(committed_dirs) > 2:
            committed_dirs.popleft().remove()

    return options.writer(stream, stage).foreachBatch(run_batch).start()
