import itertools

from pyspark.sql.functions import lit

from plumeline.operators import history, status
from plumeline.schemas import STATION_AVERAGE, STATION_STATUS
from tests.rows import HIGH_CONCENTRATION, at, calibrated, create_df, reading, values


def status_row(station, second, value, alert_status=1, device_status=0):
    flags = {
        "warning_status": 0,
        "alert_status": alert_status,
        "device_status": device_status,
    }
    return reading(station, 0, value, update_timestamp=at(second), **flags)


def test_fault_takes_precedence_over_alert_triggered_by_same_reading(spark):
    alerts_df = calibrated(
        spark,
        [
            reading(0, 30, HIGH_CONCENTRATION, seq=5),
            reading(1, 30, HIGH_CONCENTRATION, seq=6),
        ],
    )
    detection_cols = {"detected_ts": lit(at(30)), "detected_seq": lit(5)}
    faults_df = calibrated(spark, [(0, 0, -1), (1, 0, -1)]).withColumns(detection_cols)
    latest_df = status.latest_status(status.status_events(alerts_df, faults_df))
    columns = (
        "station_id",
        "concentration",
        "alert_status",
        "device_status",
        "update_timestamp",
    )
    assert values(latest_df, *columns) == [
        (0, -1, 0, 1, 30),
        (1, HIGH_CONCENTRATION, 1, 0, 30),
    ]


def test_upsert_overwrites_existing_rows_unless_they_are_newer(spark):
    existing_df = create_df(
        spark, STATION_STATUS, [status_row(station, 10, 1) for station in range(4)]
    )
    updates_df = create_df(
        spark,
        STATION_STATUS,
        [status_row(station, 8 + station, 2) for station in range(1, 5)],
    )
    merged_df = status.upsert_status(existing_df, updates_df)
    assert values(merged_df, "station_id", "concentration") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_apply_status_messages_is_order_independent_and_idempotent(spark):
    def make_batch(seq, second):
        df = create_df(
            spark,
            STATION_STATUS,
            [status_row(station, second, seq) for station in (0, 1)],
        )
        return df.withColumnRenamed("update_timestamp", "received_at").withColumn(
            "seq", lit(seq)
        )

    # The highest-seq message arrived before station 0's existing row was written, so that row must be kept.
    for batches in itertools.permutations(
        [make_batch(seq=1, second=20), make_batch(seq=2, second=5)]
    ):
        status_df = create_df(spark, STATION_STATUS, [status_row(0, 10, 99)])
        for messages_df in (*batches, batches[0]):
            status_df = status.apply_status_messages(status_df, messages_df)
        assert values(status_df, "station_id", "concentration", "update_timestamp") == [
            (0, 99, 10),
            (1, 2, 5),
        ]


def test_fresh_status_cutoff_has_microsecond_precision(spark):
    status_df = create_df(
        spark,
        STATION_STATUS,
        [status_row(0, 0, 1), status_row(1, 0.000001, 1), status_row(2, 10, 1)],
    )
    assert values(status.fresh_status(status_df), "station_id") == [1, 2]
    assert values(status.fresh_status(status_df, as_of=at(15)), "station_id") == [2]


def test_map_markers_include_only_flags_equal_to_one(spark):
    status_df = create_df(
        spark,
        STATION_STATUS,
        [status_row(0, 0, None, 1, 1), status_row(1, 0, 1, None, 2)],
    )
    assert values(status.map_markers(status_df), "station_id", "kind") == [
        (0, "faulty"),
        (0, "leak"),
    ]


def test_station_timeseries_numbers_many_duplicate_rows_consecutively(spark):
    rows = [status_row(0, 5, 7)] * 25_000 + [
        status_row(0, 5, None),
        status_row(0, 6, 1),
        status_row(1, 0, 1),
    ]
    series_df = history.station_timeseries(
        create_df(spark, STATION_AVERAGE, rows), station_id=0
    )
    assert values(series_df, "point_no", "concentration") == list(
        enumerate([None, *[7] * 25_000, 1], 1)
    )
