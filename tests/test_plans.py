"""End-to-end tests for the batch jobs, mostly run through the CLI."""

import json
import math
from pathlib import Path

import pytest

from plumeline.cli import main
from plumeline.operators.averages import sliding_average
from plumeline.operators.calibration import calibrate
from plumeline.plans import repairs
from plumeline.schemas import METHANE, STATION_STATUS, TEMPERATURE
from plumeline.sinks.tables import DailyTable, Table
from plumeline.sources.tables import read_archive
from tests.compare import assert_same_rows
from tests.rows import (
    START_EPOCH_S,
    at,
    create_df,
    reading,
    values,
    write_parquet_atomically,
)


def read_current_lines(spark, table_path: Path) -> list[str]:
    return values(spark.read.text(str(table_path)), "value")


def test_monitor_files_converts_logger_files_to_status_messages(spark, tmp_path):
    source = tmp_path / "uploads"
    output = tmp_path / "output"
    (source / "site").mkdir(parents=True)
    readings = [
        f" 00{second % 2}\t0\t{START_EPOCH_S + second}\t4500\t34.8,-118.2\t"
        for second in range(4)
    ]
    # The malformed line is synthetic test data.
    (source / "methane_1.tsv").write_text(
        "\r\n".join(["\ufeffheader", *readings[:3], "broken", readings[3]])
    )
    (source / "site" / "temperature_1.tsv").write_text(
        f"header\n0\t0\t{START_EPOCH_S}\t20\t\n1\t0\t{START_EPOCH_S}\t25\t\n"
    )

    main(["monitor-files", "--source", str(source), "--output", str(output)])
    assert read_current_lines(spark, output / "status_messages") == [
        f"1,0,5450.000000,{START_EPOCH_S + 3}000,34.8,-118.2,0,1,0"
    ]
    quarantine_df = Table(spark, str(output / "quarantine")).read()
    assert values(quarantine_df, "file_name", "line_no", "line") == [
        ("methane_1.tsv", 5, "broken")
    ]

    main(
        [
            "monitor-files",
            "--source",
            str(source),
            "--output",
            str(output),
            "--leak-threshold",
            "6000",
        ]
    )
    assert read_current_lines(spark, output / "status_messages") == []


def test_backfill_is_idempotent_after_interrupted_run(spark, tmp_path):
    leak_rows = [reading(second % 2, second, 6000) for second in range(-2, 3)]
    write_parquet_atomically(tmp_path / "methane_readings.parquet", METHANE, leak_rows)
    write_parquet_atomically(tmp_path / "temperature_readings.parquet", TEMPERATURE, [])
    output = tmp_path / "serving"
    write_parquet_atomically(
        output / "readings" / "_draft-of-a-stopped-run" / "part-0.parquet",
        METHANE,
        leak_rows,
    )
    for _ in range(2):
        main(["backfill", "--data", str(tmp_path), "--output", str(output)])
    tables = [
        spark.read.parquet(str(output / name))
        for name in ("readings", "averages", "events", "status")
    ]
    assert [table.count() for table in tables] == [5, 26, 2, 2]
    assert sorted(partition.name for partition in output.glob("readings/day=*")) == [
        "day=2023-12-31",
        "day=2024-01-01",
    ]


@pytest.mark.usefixtures("spark")
def test_backfill_rejects_archive_with_wrong_schema(tmp_path):
    write_parquet_atomically(
        tmp_path / "methane_readings.parquet", TEMPERATURE, [reading(0, 0, 1)]
    )
    with pytest.raises(ValueError, match="concentration is missing"):
        main(
            ["backfill", "--data", str(tmp_path), "--output", str(tmp_path / "serving")]
        )


def test_snapshot_overwrites_previous_export_as_strict_json_with_all_keys(
    spark, tmp_path
):
    for value in (1.0, math.nan):
        row = reading(4, 0, value, latitude=None, alert_status=1)
        Table(spark, str(tmp_path / "status")).replace(
            create_df(spark, STATION_STATUS, [row])
        )
        main(
            [
                "snapshot",
                "--table",
                str(tmp_path / "status"),
                "--output",
                str(tmp_path / "export"),
            ]
        )
    null_fields = dict.fromkeys(
        ["concentration", "latitude", "warning_status", "device_status"]
    )
    exported = [
        json.loads(line) for line in read_current_lines(spark, tmp_path / "export")
    ]
    assert exported == [
        {"group_id": 2, "longitude": -118.2, "alert_status": 1} | null_fields
    ]


def test_query_command_runs_query_by_name(spark, rough_dir, tmp_path):
    main(
        [
            "query",
            "site_status",
            "--data",
            rough_dir,
            "--output",
            str(tmp_path / "sites"),
        ]
    )
    assert "state" in spark.read.parquet(str(tmp_path / "sites")).columns


def test_score_faults_writes_scores_and_quality_metrics(spark, data_root, tmp_path):
    main(
        ["score-faults", "--data", str(data_root / "sf0.01"), "--output", str(tmp_path)]
    )
    [metrics] = map(json.loads, read_current_lines(spark, tmp_path / "quality"))
    assert (
        metrics["test_stations"]
        == spark.read.parquet(str(tmp_path / "scores")).where("split = 'test'").count()
    )
    assert metrics["test_auc"] > 0.5


def test_repair_calibration_is_idempotent_and_matches_archive(
    spark, rough_dir, tmp_path
):
    methane_df, temperature_df = read_archive(spark, rough_dir)
    table = DailyTable(spark, str(tmp_path))
    repairs.write_live_calibration(methane_df, temperature_df, table)
    expected = (
        calibrate(methane_df, temperature_df).select("seq", "calibrated").toArrow()
    )
    for _ in range(2):
        repairs.repair_calibration(table, temperature_df)
        assert_same_rows(table.read().select("seq", "calibrated"), expected)


def test_repair_averages_is_idempotent_and_matches_archive(spark, rough_dir, tmp_path):
    calibrated_df = calibrate(*read_archive(spark, rough_dir))
    table = DailyTable(spark, str(tmp_path))
    repairs.write_on_time_averages(calibrated_df, table)
    expected = (
        sliding_average(calibrated_df)
        .select("station_id", "window_end", "n", "average")
        .toArrow()
    )
    for _ in range(2):
        repairs.repair_averages(calibrated_df, table)
        assert_same_rows(table.read().select(*expected.column_names), expected)
