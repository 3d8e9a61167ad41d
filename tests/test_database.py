"""Tests for the SQL that maintains the serving tables, run against DuckDB, which shares PostgreSQL's dialect."""

import duckdb
import pytest

from plumeline.schemas import FEED
from plumeline.sinks.database import ServingDatabase
from plumeline.sinks.tables import DailyTable
from plumeline.sources.feeds import Feed
from plumeline.streaming.jobs import RunOptions
from plumeline.streaming.loaders import (
    StatusStore,
    start_average_loader,
    start_status_loader,
)
from tests.rows import make_feed_rows, delete_last_commit, write_parquet_atomically


class InMemoryDatabase(ServingDatabase):
    """DuckDB-backed serving database that stages every row twice to simulate task retries."""

    def __init__(self, spark):
        self.connection = duckdb.connect()
        super().__init__(spark, "unused")

    def stage(self, df, table):
        self.connection.from_arrow(df.union(df).toArrow()).create(table)

    def execute(self, statements):
        self.connection.execute(f"BEGIN; {'; '.join(statements)}; COMMIT")

    def rows(self, sql):
        return sorted(self.connection.sql(sql).fetchall())


@pytest.fixture
def database(spark):
    database = InMemoryDatabase(spark)
    yield database
    assert database.rows("SHOW TABLES") == [
        ("station_average",),
        ("station_average_entries",),
        ("station_status",),
    ]


def test_status_loader_upserts_latest_status_into_database(spark, database, tmp_path):
    options = RunOptions(str(tmp_path / "checkpoint"), available_now=True)
    store = StatusStore(spark, str(tmp_path / "table"), database=database)
    batches = {
        10: ["1,0,6000,0,,,0,1,0", "2,1,7000,0,,,0,1,0"],
        20: ["1,0,-5,0,,,0,0,1"],
        0: ["2,1,1,0,,,0,0,1"],
    }
    for first_seq, messages in batches.items():
        write_parquet_atomically(
            tmp_path / "feed" / f"{first_seq}.parquet",
            FEED,
            make_feed_rows(messages, first_seq),
        )
        start_status_loader(spark, Feed(str(tmp_path / "feed")), store, options).wait()
    stored_rows = database.rows(
        "SELECT station_id, concentration, alert_status, device_status FROM station_status"
    )
    assert stored_rows == [(1, -5, 0, 1), (2, 7000, 1, 0)]


def test_average_loader_inserts_each_message_exactly_once_after_replay(
    spark, database, tmp_path
):
    options = RunOptions(str(tmp_path / "checkpoint"), available_now=True)
    feed = Feed(str(tmp_path / "feed"))
    table = DailyTable(spark, str(tmp_path / "table"))
    write_parquet_atomically(
        tmp_path / "feed" / "0.parquet",
        FEED,
        make_feed_rows(["1,0,5.0,,", "1,0,5.0,,"]),
    )
    start_average_loader(spark, feed, table, options, database).wait()
    delete_last_commit(tmp_path / "checkpoint" / "averages")
    start_average_loader(spark, feed, table, options, database).wait()
    assert database.rows("SELECT station_id, concentration FROM station_average") == [
        (1, 5),
        (1, 5),
    ]
