"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from plumeline.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables present in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.from_arrow(pq.read_table(path)).create(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"{name} differs in its nulls"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-7, atol=1e-7, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"{name} differs"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = {
        f.name: pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
