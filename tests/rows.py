"""Helpers for building small test inputs. Times are seconds after `START_EPOCH_S`; site n has stations 2n, 2n + 1."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeline.schemas import FEED, METHANE, TEMPERATURE

START_EPOCH_S = 1_704_067_200
HIGH_CONCENTRATION = 6000.0


@contextmanager
def configured(spark: SparkSession, setting: str, value: bool | str) -> Iterator[None]:
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def at(second: float) -> datetime:
    return datetime.fromtimestamp(START_EPOCH_S + second, timezone.utc)


def reading(station: int, second: int, value: float | None, **overrides) -> dict:
    """Build a methane or temperature row. Unless overridden, `seq` defaults to the row's index in the table."""
    measurement = None if value is None else float(value)
    return {
        "station_id": station,
        "group_id": station // 2,
        "event_ts": at(second),
        "concentration": measurement,
        "temperature": measurement,
        "latitude": 34.8,
        "longitude": -118.2,
        "received_at": at(second),
    } | overrides


def to_arrow(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        [{"seq": seq} | row for seq, row in enumerate(rows)], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows), schema)


def write_parquet_atomically(
    path: Path, schema: StructType, rows: Iterable[dict]
) -> None:
    """Write a Parquet file atomically, so a streaming source never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(to_arrow(schema, rows), temp_path)
    temp_path.rename(path)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash just before the last batch was committed."""
    last_batch_id = max(
        int(entry.name)
        for entry in (checkpoint / "commits").glob("[0-9]*")
        if entry.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def methane(spark: SparkSession, rows: Iterable[tuple | dict] = ()) -> DataFrame:
    """Create a DataFrame of methane readings from `(station, second, value)` tuples or `reading` dicts."""
    return create_df(
        spark,
        METHANE,
        (row if isinstance(row, dict) else reading(*row) for row in rows),
    )


def temperature(spark: SparkSession, rows: Iterable[tuple | dict] = ()) -> DataFrame:
    return create_df(
        spark,
        TEMPERATURE,
        (row if isinstance(row, dict) else reading(*row) for row in rows),
    )


def calibrated(spark: SparkSession, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame of methane readings with `calibrated` set to the raw concentration."""
    return methane(spark, rows).withColumn("calibrated", col("concentration"))


def make_feed_rows(messages: Sequence[str | None], first_seq: int = 0) -> list[dict]:
    """Build feed rows for messages that arrive one second apart."""
    return [
        {"seq": seq, "received_at": at(seq), "line": text}
        for seq, text in enumerate(messages, first_seq)
    ]


def lines(spark: SparkSession, messages: Sequence[str | None]) -> DataFrame:
    return create_df(spark, FEED, make_feed_rows(messages))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples for several. Timestamps become seconds after the start."""
    dtypes = dict(df.dtypes)
    projection = [
        unix_seconds(name) - START_EPOCH_S if dtypes[name] == "timestamp" else name
        for name in columns
    ]
    tuples = sorted(
        map(tuple, df.select(*projection).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in tuples] if len(columns) == 1 else tuples
