"""Read stored tables. Each table is a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, dropping any extra partition columns."""
    return (
        spark.read.schema(TABLES[name])
        .parquet(table_path(data_dir, name))
        .select(*TABLES[name].names)
    )


def read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the archived methane and temperature readings."""
    methane = read_table(spark, data_dir, "methane_readings")
    return methane, read_table(spark, data_dir, "temperature_readings")


def read_sensor_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored raw lines of the methane and temperature feeds."""
    return read_table(spark, data_dir, "methane_lines"), read_table(
        spark, data_dir, "temperature_lines"
    )


def validate_table_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ValueError if a declared column is missing from the stored table or has a different type.

    Reading with the declared schema alone would silently fill a missing column with nulls.
    """
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{column.name} is {actual_types.get(column.name, 'missing')}, expected {column.dataType.simpleString()}"
        for column in TABLES[name]
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{name} does not match its schema: {'; '.join(mismatches)}")
