"""Tests for parsing and formatting. The malformed lines are synthetic test data."""

import math

import pytest
from pyspark.sql.functions import col, unix_millis

from plumeline.functions.text import format_decimal
from plumeline.operators import ingest, messages
from plumeline.queries.averages import average_sink, sliding_average
from tests.compare import assert_same_rows
from tests.rows import START_EPOCH_S, configured, lines, values


def line(
    station="1",
    group="2",
    time=str(START_EPOCH_S),
    value="1800.5",
    place="34.8,-118.2",
    rest=("3,4",),
):
    return "\t".join([station, group, time, value, place, *rest])


REJECTED_CASES = [
    (None, "empty"),
    ("\r\n\n", "empty"),
    (" ", "field_count"),
    (line(rest=()), "field_count"),
    ("\t" * 5, "station_id"),
    *(
        (line(station=text), "station_id")
        for text in (" 1", "1.0", "1\n", "１", str(2**63), "9" * 50_000)
    ),
    (line(group="", time="x"), "group_id"),
    *(
        (line(time=text), "time")
        for text in (
            "-1",
            "4102444800",
            f"{START_EPOCH_S}000",
            "2024-01-01",
            str(2**63 - 1),
        )
    ),
    *(
        (line(value=text), "value")
        for text in ("", ".", "NaN", "Infinity", "1e999", "1,5", "1.5d", "0x1p3", "1e")
    ),
]
ACCEPTED_CASES = [
    (line(station="+007", value=" -1.5E+2 ") + "\r\n", (7, -150.0, 34.8, "3,4")),
    (line(station=str(-(2**63)), value=".5", rest=("",)), (-(2**63), 0.5, 34.8, "")),
    (
        line(station="0" * 40 + "8", value="5.", rest=(" a ", "b")),
        (8, 5.0, 34.8, " a "),
    ),
    (line(time="0", place=" 999 , 1e3"), (1, 1800.5, 999.0, "3,4")),
    *(
        (line(time="4102444799", place=text), (1, 1800.5, None, "3,4"))
        for text in ("", "1", "1,", "1,2,3", "1,NaN")
    ),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_cast_mode(spark, request):
    with configured(spark, "spark.sql.ansi.enabled", request.param):
        yield


@pytest.mark.usefixtures("any_cast_mode")
def test_every_line_is_ingested_or_rejected_with_first_validation_error(spark):
    feed = lines(spark, [text for text, _ in REJECTED_CASES + ACCEPTED_CASES])
    rejected = values(
        ingest.get_rejected_lines(ingest.parse_feeds(feed, lines(spark, []))),
        "seq",
        "line",
        "reason",
    )
    assert [row[1:] for row in rejected] == REJECTED_CASES
    accepted = values(
        ingest.ingest_methane(feed),
        "seq",
        "station_id",
        "concentration",
        "latitude",
        "nearest_sensors",
    )
    assert [row[1:] for row in accepted] == [fields for _, fields in ACCEPTED_CASES]


def test_temperature_line_requires_one_fewer_field_than_methane(spark):
    parsed = ingest.ingest_temperature(
        lines(spark, [line(value="-3.5", rest=()), "1\t2\t3\t4"])
    )
    assert values(parsed, "event_ts", "temperature", "longitude") == [(0, -3.5, -118.2)]


@pytest.mark.usefixtures("any_cast_mode")
def test_status_messages_require_nine_fields_and_strict_flags(spark):
    suffixes = [
        "34.8,?,1,1,1\n",
        "34.8,-118.2,0,1",
        "34.8,-118.2,0,1,0,",
        "34.8,-118.2,0,01,0",
        "34.8,-118.2,0,true,0",
    ]
    parsed = messages.parse_status_messages(
        lines(
            spark,
            [f"1,0,6e3,{START_EPOCH_S}250,{suffix}" for suffix in suffixes] + [None],
        )
    )
    fields = values(
        parsed.withColumn("ms", unix_millis("event_ts")),
        "seq",
        "ms",
        "latitude",
        "longitude",
    )
    assert fields == [(0, START_EPOCH_S * 1000 + 250, 34.8, None)]


def test_coordinates_are_formatted_without_scientific_notation(spark):
    expected = {
        34.8: "34.8",
        0.0: "0.0",
        -100.0: "-100.0",
        1e-5: "0.00001",
        -1.25e-7: "-0.000000125",
    }
    expected |= {
        1e7: "10000000.0",
        12345678.25: "12345678.25",
        math.nan: "",
        -math.inf: "",
        None: "",
    }
    numbers_df = spark.createDataFrame(
        list(enumerate(expected)), "place int, number double"
    )
    formatted = values(
        numbers_df.withColumn("text", format_decimal(col("number"))), "place", "text"
    )
    assert formatted == list(enumerate(expected.values()))


def test_average_messages_round_trip(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    feed = average_sink(spark, data_dir).selectExpr(
        "0 AS seq", "window_end AS received_at", "message AS line"
    )
    parsed = messages.parse_average_messages(feed).drop("seq")
    columns = [
        "station_id",
        "group_id",
        "average",
        "latitude",
        "longitude",
        "window_end",
    ]
    assert_same_rows(
        parsed.toDF(*columns), sliding_average(spark, data_dir).select(*columns)
    )
