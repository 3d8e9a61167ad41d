"""File-based tables stored in plain folders, where `spark.read` returns exactly the current rows.

A write is staged in a hidden folder and committed by renaming that folder to `_pending`. The replaced files are then
moved out and the new files moved in. If this is interrupted, the next write completes the remaining moves.
Tables support one writer at a time, and a read that overlaps the moves must be retried. Files written by earlier runs
are never deleted: once replaced, they end up in `_superseded`, which readers ignore.
"""

from __future__ import annotations

import json
import math
import operator
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from plumeline.folders import Folder, OwnedFolder
from plumeline.sizing import estimate_sort_tasks

_COMMIT_RECORD_FILE = "record.json"
# A stream only ever replays its last batch, so only a few recent entry IDs need to be tracked.
_MAX_TRACKED_ENTRIES = 32
# Buckets are assigned to tasks by hash, so several buckets per task are needed to balance the load.
_BUCKETS_PER_TASK = 8


class Table:
    """A table that supports full overwrites and appends. Small metadata (`notes`) can be committed with the data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.folder = Folder(spark, path)
        self._format = file_format
        self._partition_by = list(partition_by)
        self._pending, self._last = self.folder / "_pending", self.folder / "_last"
        self._own_files: set[str] = set()
        self._own_records: dict[str, OwnedFolder] = {}

    def exists(self) -> bool:
        return self._last.exists() or bool(_list_data_entries(self.folder))

    def read(self) -> DataFrame:
        return self._read([self.folder.path])

    def notes(self) -> dict:
        """Return the latest commit's metadata. Only the writer may call this, as it recovers interrupted commits."""
        self.recover()
        return _read_commit_record(self._last).get("notes", {})

    def replace(self, df: DataFrame, as_arranged: bool = False) -> DataFrame:
        """Overwrite the table with `df` and return the written rows. `as_arranged` skips the pre-write rebalance."""
        self._commit(
            self._writing(df if as_arranged else self._gathered(df)),
            df.schema,
            lambda name, _: True,
        )
        return self.read()

    def take_over(self, source_dir: Folder, schema: StructType) -> DataFrame:
        """Overwrite the table by moving in the already written files from `source_dir`."""
        source_dir.create()
        self._commit(source_dir.move_to, schema, lambda name, _: True)
        return self.read()

    def append(self, df: DataFrame, entry_id: str, **metadata: object) -> None:
        """Append `df`, using `entry_id` as an idempotency key to skip batches that were recently appended."""
        metadata = {"entries": []} | self.notes() | metadata
        if (
            self._partition_by
            and not self._last.exists()
            and self.folder.names("part-")
        ):
            raise ValueError(
                f"{self.folder.path} must be partitioned by {', '.join(self._partition_by)}"
            )
        if entry_id not in metadata["entries"]:
            metadata["entries"] = [*metadata["entries"], entry_id][
                -_MAX_TRACKED_ENTRIES:
            ]
            self._commit(self._writing(df), df.schema, None, metadata)

    def note(self, **metadata: object) -> None:
        self._commit(Folder.create, self.read().schema, None, self.notes() | metadata)

    def recover(self) -> None:
        """Complete the file moves of a pending commit, skipping any that are already done."""
        if not self._pending.exists():
            return
        for name in _read_commit_record(self._pending)["replaced"]:
            if not (self._pending / "old" / name).exists():
                (self.folder / name).move_to(self._pending / "old" / name)
        _move_content(self._pending / "new", self.folder)
        if owned_commit_dir := self._own_records.pop(
            _read_commit_record(self._last).get("id"), None
        ):
            owned_commit_dir.remove()
        elif self._last.exists():
            (self.folder / "_superseded").create()
            self._last.move_to(self.folder / "_superseded" / uuid.uuid4().hex)
        self._pending.move_to(self._last)

    def _commit(
        self,
        write_fn: Callable[[Folder], None],
        schema: StructType,
        should_replace: Callable[[str, list[str]], bool] | None,
        metadata: Mapping[str, object] | None = None,
    ) -> None:
        """Stage and commit a write. `should_replace(name, added)` selects existing files or partitions to replace."""
        self.recover()
        record = {
            "id": uuid.uuid4().hex,
            "schema": schema.jsonValue(),
            "notes": metadata or {},
        }
        added: list[str] = []

        def stage_commit(staging_dir: Folder) -> None:
            (staging_dir / "old").create()
            write_fn(staging_dir / "new")
            added.extend(
                _list_data_entries(staging_dir / "new") if should_replace else []
            )
            existing = _list_data_entries(self.folder) if should_replace else []
            record["replaced"] = [
                name for name in existing if should_replace(name, added)
            ]
            staging_dir.write_text(_COMMIT_RECORD_FILE, json.dumps(record))

        self._pending.commit(stage_commit)
        self.recover()
        if self._own_files.issuperset(record["replaced"]):
            self._own_records[record["id"]] = OwnedFolder(
                self.folder.spark, self._last.path
            )
        self._own_files = {name for name in added if name.startswith("part-")}

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.folder.path}")
        reader = self.folder.spark.read.format(self._format).option(
            "basePath", self.folder.path
        )
        schema = _read_commit_record(self._last).get("schema")
        return (reader.schema(StructType.fromJson(schema)) if schema else reader).load(
            list(paths)
        )

    def _writing(self, df: DataFrame) -> Callable[[Folder], None]:
        writer = (
            df.write.format(self._format)
            .option("ignoreNullFields", False)
            .partitionBy(*self._partition_by)
        )
        return lambda folder: writer.save(folder.path)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance with a salt so that each task writes few partitions, yet a single partition still uses all cores.

        Double columns are excluded from the salt to keep it deterministic. A floating-point sum can differ in its
        last digit when a task is retried, and the row must still go to the same shuffle partition.
        """
        if not self._partition_by:
            return df
        hash_cols = [name for name, dtype in df.dtypes if dtype != "double"]
        salt = pmod(
            F.hash(*hash_cols), lit(df.sparkSession.sparkContext.defaultParallelism)
        )
        return (
            df.withColumn("_lane", salt)
            .hint("rebalance", *self._partition_by, "_lane")
            .drop("_lane")
        )


class DailyTable(Table):
    """A Parquet table partitioned by the optional `within` columns and then by `day`."""

    def __init__(self, spark: SparkSession, path: str, within: Sequence[str] = ()):
        super().__init__(spark, path, "parquet", [*within, "day"])
        self.within = list(within)

    def read_days(self, days: Sequence[str]) -> DataFrame:
        """Read the existing partitions for `days`, without listing the files of other partitions."""
        patterns = (f"{'*=*/' * len(self.within)}day={day}" for day in days)
        return self._read(
            [
                f"{self.folder.path}/{pattern}"
                for pattern in patterns
                if self.folder.has_match(pattern)
            ]
        )

    def replace_days(self, df: DataFrame, as_arranged: bool = False) -> None:
        """Overwrite only the day partitions present in `df` (dynamic partition overwrite)."""
        if self.within:
            raise ValueError(
                "days can be replaced only in a table that has no other partitions"
            )
        write_fn = self._writing(df if as_arranged else self._gathered(df))
        self._commit(
            write_fn, df.schema, lambda name, added: name in added, self.notes()
        )

    def merge(self, updates_df: DataFrame, key: Sequence[str]) -> None:
        """Upsert `updates_df` on `day` and `key`, rewriting only the affected day partitions.

        A single shuffle both co-locates the versions of each row and clusters the rows by day for the write.
        """
        self.recover()
        days = [row.day for row in updates_df.select("day").distinct().collect()]
        existing_df = self.read().where(col("day").isin(days))
        versions_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
            updates_df.withColumn("_is_new", lit(True))
        )
        num_tasks = (
            estimate_sort_tasks(versions_df)
            or self.folder.spark.sparkContext.defaultParallelism
        )
        buckets_per_day = math.ceil(_BUCKETS_PER_TASK * num_tasks / max(len(days), 1))
        has_key = reduce(
            operator.and_, [col(name).isNotNull() for name in ("day", *key)]
        )
        is_replaced = (
            bool_or("_is_new").over(Window.partitionBy("day", "_lane", *key)) & has_key
        )
        merged_df = (
            versions_df.withColumn(
                "_lane", pmod(xxhash64("day", *key), lit(buckets_per_day))
            )
            .repartition(num_tasks, "day", "_lane")
            .withColumn("_stays", col("_is_new") | ~is_replaced)
            .where("_stays")
        )
        self.replace_days(merged_df.select(*existing_df.columns), as_arranged=True)


def split_into_tables(
    df: DataFrame,
    target_table: Column,
    output_dir: str,
    columns_by_table: Mapping[str, Sequence[str]],
) -> list[DataFrame]:
    """Overwrite several tables under `output_dir` in a single pass and return the written tables.

    Each row is routed to the table named by `target_table`. `columns_by_table` maps each table to its schema's columns.
    """
    spark = df.sparkSession
    staging_dir = (Folder(spark, output_dir) / "tables").draft()
    try:
        df.withColumn("table", target_table).write.partitionBy("table").parquet(
            staging_dir.path
        )
        return [
            Table(spark, f"{output_dir}/{name}").take_over(
                staging_dir / f"table={name}", df.select(*columns).schema
            )
            for name, columns in columns_by_table.items()
        ]
    finally:
        staging_dir.remove()


def _list_data_entries(folder: Folder) -> list[str]:
    """List Spark's part files and partition folders. Unrelated files in a table's folder are never modified."""
    return [
        name for name in folder.names("") if name.startswith("part-") or "=" in name
    ]


def _read_commit_record(commit_dir: Folder) -> dict:
    return (
        json.loads(commit_dir.read_text(_COMMIT_RECORD_FILE))
        if (commit_dir / _COMMIT_RECORD_FILE).exists()
        else {}
    )


def _move_content(source: Folder, target: Folder) -> None:
    for name in _list_data_entries(source):
        if "=" in name and (target / name).exists():
            _move_content(source / name, target / name)
        else:
            (source / name).move_to(target / name)
