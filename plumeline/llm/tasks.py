"""Helpers for running NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import itertools
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeline.llm.arrays import RaggedArray, lengths_to_offsets, run_start_mask
from plumeline.scratch import create_temp_folder

# Small batches fit in the CPU cache; large ones amortize work that is done once per distinct word.
SMALL_BATCH_BYTES = 1 << 19
LARGE_BATCH_BYTES = 1 << 22

Columns = Sequence[pa.Array | np.ndarray | list]

_BYTE_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())
_AGGREGATE_BLOCKS = 1024
_shipped_sessions: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is installed only on the driver."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_sessions or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = create_temp_folder(spark, "library")
        folder.write_bytes("plumeline-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/plumeline-tasks.zip")
        _shipped_sessions.add(spark.sparkContext)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model, whose size must be bounded by its parameters."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until no column of `df` starts with it."""
    while any(column.lower().startswith(name) for column in df.columns):
        name += "_"
    return name


def split_into_batches(
    arrays: Sequence[pa.Array], batch_bytes: int
) -> Iterator[list[pa.Array]]:
    """Split columns into batches of whole rows, each with about `batch_bytes` of string and binary data."""
    _release_unused_memory()
    row_sizes = np.full(len(arrays[0]), 16)
    for array in arrays:
        if array.type in _BYTE_TYPES:
            row_sizes += pc.binary_length(array).fill_null(0).to_numpy()
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(row_sizes)[:-1] // batch_bytes)
    )
    for start, end in itertools.pairwise([*batch_starts, len(row_sizes)]):
        yield [array[start:end] for array in arrays]


def _release_unused_memory() -> None:
    """Release unused memory from both pools. Workers are reused, so each pool would otherwise stay at its peak size."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )
        for column, arrow_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _parse_schemas(df: DataFrame, ddl: str) -> tuple[StructType, pa.Schema]:
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[str | Column],
    func: Callable[..., Columns],
    output_ddl: str,
    batch_bytes: int = SMALL_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `output_ddl` by applying `func` to each batch of `inputs`. Only `inputs` leave the JVM."""
    schema, arrow_schema = _parse_schemas(df, output_ddl)

    def compute_struct(*arrays: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(*columns), arrow_schema)
            for columns in split_into_batches(arrays, batch_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark as nondeterministic, or a filter on an output is pushed below the projection and the UDF runs twice.
    struct_udf = arrow_udf(compute_struct, schema).asNondeterministic()
    struct_col = unique_column_name(df, "_found")
    with_struct = df.withColumn(struct_col, struct_udf(*inputs))
    return with_struct.withColumns(
        {name: col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[list[pa.Array]]], Iterable[Columns]],
    output_ddl: str,
    batch_bytes: int = SMALL_BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of batches, and return the resulting rows."""
    schema, arrow_schema = _parse_schemas(df, output_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            sub_batch
            for batch in batches
            for sub_batch in split_into_batches(batch.columns, batch_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[..., Columns],
    output_ddl: str,
    batch_bytes: int = SMALL_BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to the columns of each batch and return the resulting rows."""
    return map_partitions(
        df, lambda batches: itertools.starmap(func, batches), output_ddl, batch_bytes
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[..., Columns], output_ddl: str
) -> DataFrame:
    """Apply `func` to the non-key columns of each group. The caller must keep group sizes bounded."""
    schema, arrow_schema = _parse_schemas(df, output_ddl)

    def process_group(group: pa.Table) -> pa.Table:
        columns = [
            column.combine_chunks() for column in group.drop_columns(list(keys)).columns
        ]
        return pa.Table.from_batches([_to_record_batch(func(*columns), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def aggregate_to_array(
    df: DataFrame,
    update: Callable[..., None],
    shape: tuple[int, ...],
    dtype: type,
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate all rows into a fixed-shape integer array; `update(array, *columns)` adds one batch in place.

    Each task builds a partial array. These are merged block by block in a shuffle, so the driver collects only one.
    """

    def aggregate_partition(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            update(acc, *batch)
        blocks = np.array_split(acc.ravel(), _AGGREGATE_BLOCKS)
        nonzero_ids = [block_id for block_id, block in enumerate(blocks) if block.any()]
        yield nonzero_ids, [blocks[block_id].tobytes() for block_id in nonzero_ids]

    def merge_blocks(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for block_ids, content in batches:
            blocks = RaggedArray.of_bytes(content, dtype)
            for row, block_id in enumerate(block_ids.to_pylist()):
                totals[block_id] = merge(totals.get(block_id, dtype(0)), blocks[row])
        yield list(totals), [block.tobytes() for block in totals.values()]

    block_ddl = "block int, content binary"
    result = np.zeros(shape, dtype)
    blocks = np.array_split(result.ravel(), _AGGREGATE_BLOCKS)
    for block_id, content in map_partitions(
        map_partitions(df, aggregate_partition, block_ddl).repartition("block"),
        merge_blocks,
        block_ddl,
    ).collect():
        blocks[block_id][:] = np.frombuffer(content, dtype)
    return result
