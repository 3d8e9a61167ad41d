"""PostgreSQL sink for the two serving tables, for dashboards that query a database.

Executors load each batch in parallel into a dedicated staging table. A single transaction then applies it to the
serving table, so batch writes are atomic and idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plumeline.schemas import STATION_AVERAGE, STATION_STATUS

_TABLES_SQL = (
    """CREATE TABLE IF NOT EXISTS station_status (
        station_id BIGINT PRIMARY KEY, group_id BIGINT, latitude FLOAT8, longitude FLOAT8, concentration FLOAT8,
        warning_status INTEGER, alert_status INTEGER, device_status INTEGER, update_timestamp TIMESTAMPTZ)""",
    """CREATE TABLE IF NOT EXISTS station_average (
        station_id BIGINT, group_id BIGINT, latitude FLOAT8, longitude FLOAT8, concentration FLOAT8,
        update_timestamp TIMESTAMPTZ)""",
    "CREATE TABLE IF NOT EXISTS station_average_entries (entry TEXT PRIMARY KEY)",
)


class ServingDatabase:
    """Writes to the `station_status` and `station_average` tables at a JDBC URL, creating them if needed."""

    def __init__(self, spark: SparkSession, url: str, max_connections: int = 8):
        self._spark = spark
        self._url = url
        self._connections = max_connections
        self.execute(_TABLES_SQL)

    def upsert_status(self, status_df: DataFrame) -> None:
        """Upsert status rows by `station_id`, overwriting all other columns on conflict."""
        columns = ", ".join(STATION_STATUS.names)
        set_clause = ", ".join(
            f"{name} = excluded.{name}" for name in STATION_STATUS.names[1:]
        )

        def build_statements(staging: str) -> list[str]:
            insert_sql = f"INSERT INTO station_status ({columns}) SELECT DISTINCT {columns} FROM {staging}"
            return [f"{insert_sql} ON CONFLICT (station_id) DO UPDATE SET {set_clause}"]

        self._apply(status_df.select(*STATION_STATUS.names), build_statements)

    def append_averages(self, history_df: DataFrame, entry_id: str) -> None:
        """Append history rows, using `entry_id` as an idempotency key to skip batches that were already appended.

        A retried task stages its rows twice, so the staged rows are deduplicated. Identical history rows
        that should all be kept must differ in an additional column, such as `seq`.
        """
        columns = ", ".join(STATION_AVERAGE.names)
        quoted_id = "'" + entry_id.replace("'", "''") + "'"

        def build_statements(staging: str) -> list[str]:
            return [
                f"INSERT INTO station_average ({columns}) SELECT {columns} FROM (SELECT DISTINCT * FROM {staging}) s "
                f"WHERE NOT EXISTS (SELECT 1 FROM station_average_entries WHERE entry = {quoted_id})",
                f"INSERT INTO station_average_entries VALUES ({quoted_id}) ON CONFLICT DO NOTHING",
            ]

        self._apply(history_df, build_statements)

    def _apply(
        self, df: DataFrame, build_statements: Callable[[str], list[str]]
    ) -> None:
        staging = f"staging_{uuid.uuid4().hex}"
        try:
            self.stage(df, staging)
            self.execute(build_statements(staging))
        finally:
            self.execute([f"DROP TABLE IF EXISTS {staging}"])

    def stage(self, df: DataFrame, table_name: str) -> None:
        """Write `df` to a new staging table."""
        df.write.option("numPartitions", self._connections).jdbc(self._url, table_name)

    def execute(self, statements: Sequence[str]) -> None:
        """Execute SQL statements in a single transaction."""
        connection = self._spark._jvm.java.sql.DriverManager.getConnection(self._url)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.close()
