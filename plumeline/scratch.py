"""Working space that outlives executors, in the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from plumeline.folders import OwnedFolder
from plumeline.session import is_local


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary folder."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plumeline-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a uniquely named folder under the shared root."""
    return OwnedFolder(
        spark,
        f"{get_shared_root(spark).rstrip('/')}/plumeline/{prefix}-{uuid.uuid4().hex}",
    )


def create_temp_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a scratch folder that is deleted on application exit, since lazy plans may read it until then."""
    folder = create_scratch_folder(spark, prefix)
    folder.create()
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back, so that a plan can reuse it without recomputation.

    This truncates the lineage and survives executor loss. Unlike `checkpoint()`, it also gives the
    optimizer the actual size of the result, so downstream joins are not planned from estimates.
    """
    return _stored(df, create_temp_folder(df.sparkSession, "table"))


class IterationState:
    """Materializes the state of an iterative algorithm. Storing a new state deletes the previous one."""

    def __init__(self) -> None:
        self._latest: OwnedFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        previous_folder, self._latest = self._latest, create_temp_folder(
            df.sparkSession, "iteration"
        )
        state_df = _stored(df, self._latest)
        if previous_folder:
            previous_folder.remove()
        return state_df


class Workspace:
    """Context manager that materializes a job's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[OwnedFolder] = []

    def store(self, df: DataFrame) -> DataFrame:
        self._folders.append(create_temp_folder(df.sparkSession, "step"))
        return _stored(df, self._folders[-1])

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.remove()


def _stored(df: DataFrame, folder: OwnedFolder) -> DataFrame:
    df.write.mode("append").parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
