"""Parse raw sensor lines into typed readings.

Each line has tab-separated fields: station, group, epoch seconds, measurement, `latitude,longitude` and, for
methane only, the nearest sensors. Extra fields are ignored. Malformed input never fails the job: every line is
either parsed into a reading or rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    trim,
    when,
)

from plumeline.functions.text import (
    split_fields,
    split_lines,
    to_integer,
    to_number,
    to_timestamp,
)
from plumeline.schemas import KINDS, MEASUREMENTS, TABLES


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression only once per row.

    Predicate pushdown inlines a projection's expressions into every downstream filter, which would repeat the
    split and regex matching for each field of a line. Spark does not inline expressions from a generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def parse_lines(
    lines: DataFrame, kind: Column, *, padded_ids: bool = False
) -> DataFrame:
    """Parse each `line` into typed columns and add a rejection `reason`, which is null for valid lines.

    If the location is not a pair of numbers, the position is null but the line is still valid.
    """
    fields = col("fields")
    coordinates = col("place")
    is_methane = kind == "methane"
    raw_station_id, raw_group_id = (
        trim(get(fields, index)) if padded_ids else get(fields, index)
        for index in (0, 1)
    )
    tokenized = with_columns_evaluated_once(lines, fields=split_fields("line", "\t"))
    typed = with_columns_evaluated_once(
        tokenized.withColumn("place", split(get(fields, 4), ",")),
        station_id=to_integer(raw_station_id),
        group_id=to_integer(raw_group_id),
        event_ts=to_timestamp(get(fields, 2)),
        measurement=to_number(get(fields, 3)),
        latitude=when(size(coordinates) == 2, to_number(get(coordinates, 0))),
        longitude=to_number(get(coordinates, 1)),
    )
    reason = (
        when(fields.isNull() | (fields == array(lit(""))), "empty")
        .when(size(fields) < when(is_methane, 6).otherwise(5), "field_count")
        .when(col("station_id").isNull(), "station_id")
        .when(col("group_id").isNull(), "group_id")
        .when(col("event_ts").isNull(), "time")
        .when(col("measurement").isNull(), "value")
    )
    return typed.withColumns(
        {
            "latitude": when(col("longitude").isNotNull(), col("latitude")),
            "longitude": when(col("latitude").isNotNull(), col("longitude")),
            "nearest_sensors": when(is_methane, get(fields, 5)),
            "reason": reason,
        }
    ).drop("fields", "place")


def extract_epoch_second() -> Column:
    """Extract the epoch second from a sensor `line`, if present, without parsing or validating the other fields."""
    return regexp_extract("line", r"\A[^\t]*+\t[^\t]*+\t([^\t]*+)", 1).try_cast(
        "bigint"
    )


def is_valid() -> Column:
    """Return whether `parse_lines` accepted a line."""
    return col("reason").isNull()


def reject(parsed: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Reject the valid lines matching `condition` with `reason`, preserving existing rejection reasons."""
    return parsed.withColumn("reason", coalesce("reason", when(condition, reason)))


def select_valid_readings(parsed: DataFrame, kind: str) -> DataFrame:
    """Filter parsed lines of a single `kind` to the valid ones and project them to that kind's archive schema."""
    valid = parsed.where(is_valid()).withColumnRenamed(
        "measurement", MEASUREMENTS[kind]
    )
    return valid.select(*TABLES[f"{kind}_readings"].names)


def ingest_methane(lines: DataFrame) -> DataFrame:
    """Parse a methane feed and return its valid readings. Supports batch and streaming DataFrames."""
    return select_valid_readings(parse_lines(lines, lit("methane")), "methane")


def ingest_temperature(lines: DataFrame) -> DataFrame:
    """Parse a temperature feed and return its valid readings. Supports batch and streaming DataFrames."""
    return select_valid_readings(parse_lines(lines, lit("temperature")), "temperature")


def parse_feeds(methane_lines: DataFrame, temperature_lines: DataFrame) -> DataFrame:
    """Union both feeds and apply `parse_lines`, tagging each line with its `feed`."""
    lines = methane_lines.withColumn("feed", lit("methane")).unionByName(
        temperature_lines.withColumn("feed", lit("temperature"))
    )
    return parse_lines(lines, col("feed"))


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines rejected by `parse_feeds`, each with its first matching rejection reason."""
    return parsed.where(~is_valid()).select("feed", "seq", "line", "reason")


def parse_files(files: DataFrame) -> DataFrame:
    """Split logger files into lines and apply `parse_lines`, skipping headers. `line_no` is 1-based.

    If there are too few input partitions to use all cores, the lines are repartitioned before parsing.
    """
    lines = (
        files.where(col("kind").isin(*KINDS))
        .select(
            "file_id",
            "file_name",
            "kind",
            posexplode(split_lines("body")).alias("line_no", "line"),
        )
        .withColumn("line_no", col("line_no").cast("bigint") + 1)
        .where(col("line_no") > 1)
    )
    if (
        files.rdd.getNumPartitions()
        < files.sparkSession.sparkContext.defaultParallelism
    ):
        lines = lines.repartition("file_id", "line_no")
    return parse_lines(lines, col("kind"), padded_ids=True)
