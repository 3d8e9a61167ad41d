"""A small sensor network that is made up for the tests, damaged lines included.

Its pauses sit on and beside every time limit, its values on and beside the threshold, and one station sends
a storm of copies. `seq` is dense in places and sparse in others, and is not in step with the arrival times.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

from plumeline.schemas import TABLES
from tests.rows import START_EPOCH_S, at, reading, write_parquet_atomically

STATION_IDS = (-3, 0, 1, 2, 3, 4, 5, 6, 8, 2**63 - 1)
READING_GAPS_S = (
    (0,) * 10 + (1,) * 30 + (2, 3, 4, 5) * 3 + (9, 10, 19, 20, 21, 59, 60, 61)
)
EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, 5000.0, 65535.0, -999.9)
EDGE_CASE_POSITIONS = (
    (None, None),
    (0.0, 0.0),
    (-118.2, 34.8),
    (34.8, None),
    (math.nan, 1.0),
)
NEIGHBOR_LISTS = (
    None,
    "",
    "n/a",
    "0,1",
    " 2 ,003,2",
    "4,99,+5,-3",
    "6,",
    "99999999999999999999,1",
    f"{2**63 - 1}",
)
EDGE_CASE_FIELDS = (
    "",
    " 7",
    "+7",
    "007",
    "NaN",
    "1e999",
    "1,5",
    "1.5f",
    "0x10",
    "٣",
    "1e3",
    " 2. ",
    "-1",
    "9" * 20,
)


def write_noisy_dataset(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    methane = _simulate_arrivals(
        rng,
        [
            row
            for station in STATION_IDS
            for row in _generate_methane_readings(rng, station)
        ],
    )
    temperature = _simulate_arrivals(
        rng,
        [
            row
            for station in STATION_IDS[:-2]
            for row in _generate_temperature_readings(rng, station)
        ],
    )
    messages_by_kind = {
        "methane": [
            _build_message(
                rng, row, "\t", *_get_sensor_fields(row), row["nearest_sensors"]
            )
            for row in methane
        ],
        "temperature": [
            _build_message(rng, row, "\t", *_get_sensor_fields(row))
            for row in temperature
        ],
    }
    status_rows = [
        row | _generate_status_flags(rng) | {"update_timestamp": row["received_at"]}
        for row in rng.sample(methane, 300)
    ]
    tables = {
        "methane_readings": methane,
        "temperature_readings": temperature,
        "methane_lines": messages_by_kind["methane"],
        "temperature_lines": messages_by_kind["temperature"],
        "status_messages": [
            _build_status_message(rng, row) for row in status_rows[:150]
        ],
        "average_messages": [_build_average_message(rng, row) for row in status_rows],
        "sensor_files": _files(rng, messages_by_kind),
        "station_status": list(
            {row["station_id"]: row for row in status_rows}.values()
        )[1:],
        "station_average": status_rows + status_rows[:20] + status_rows[:5],
        "inspections": [
            {
                "inspection_id": i,
                "station_id": station,
                "inspected_at": at(i),
                "faulty": i % 2 == 0,
            }
            for i, station in enumerate(STATION_IDS)
        ],
        "leak_surveys": [_generate_survey(rng, survey_id) for survey_id in range(400)],
    }
    for name, rows in tables.items():
        write_parquet_atomically(
            output_dir / f"{name}.parquet", TABLES[name], rng.sample(rows, len(rows))
        )


def _generate_methane_readings(rng: random.Random, station: int) -> list[dict]:
    """Generate two sessions of readings, the first spanning midnight, with baseline, leak and sensor fault periods."""
    rows = (
        [reading(station, -START_EPOCH_S, 1800.0, nearest_sensors="")]
        if station == 2
        else []
    )
    group_id = station // 2
    for offset_s in (-150, 86_000):
        end_s = offset_s + 330
        while offset_s < end_s:
            mean, stddev = rng.choice(
                [
                    (1700, 50),
                    (1700, 0),
                    (4150, 60),
                    (7000, 900),
                    (7000, 900),
                    (-300, 90),
                ]
            )
            group_id = rng.choice([0, 1, 2]) if rng.random() < 0.1 else group_id
            for _ in range(rng.randint(3, 25)):
                offset_s += rng.choice(READING_GAPS_S)
                value = (
                    rng.choice(EDGE_CASE_VALUES)
                    if rng.random() < 0.04
                    else round(rng.gauss(mean, stddev), 1)
                )
                position = (
                    rng.choice(EDGE_CASE_POSITIONS)
                    if rng.random() < 0.1
                    else (34.8 + group_id % 7 / 256, -118.2)
                )
                neighbors = rng.choice(NEIGHBOR_LISTS) if 0 <= station < 6 else None
                metadata = {
                    "group_id": group_id,
                    "latitude": position[0],
                    "longitude": position[1],
                    "nearest_sensors": neighbors,
                }
                rows.append(reading(station, offset_s, value, **metadata))
    duplicate_burst = (
        [reading(station, 3, 7100.0, nearest_sensors="1")] * 500 if station == 0 else []
    )
    return rows + rng.sample(rows, 8) + duplicate_burst


def _generate_temperature_readings(rng: random.Random, station: int) -> list[dict]:
    offsets_s = [
        start + rng.randrange(300) for start in (-120, 86_100) for _ in range(14)
    ]
    return [
        reading(
            station,
            offset_s,
            (
                rng.choice(EDGE_CASE_VALUES[:5])
                if rng.random() < 0.1
                else rng.randint(-50, 400) / 10
            ),
        )
        for offset_s in offsets_s + offsets_s[::3]
    ]


def _simulate_arrivals(rng: random.Random, rows: list[dict]) -> list[dict]:
    latencies_s = (0, 0.25, 0.5, 1, 2) * 4 + (9.999, 10, 11, 400, -3)
    rows = [
        row
        | {
            "received_at": at(
                row["event_ts"].timestamp() - START_EPOCH_S + rng.choice(latencies_s)
            )
        }
        for row in rows
    ]
    rows.sort(key=lambda row: row["received_at"].timestamp() + 3 * rng.random())
    seq = -(2**26)
    for row in rows:
        seq += rng.choices([1, 2**22, 2**44], weights=[70, 29, 1])[0]
        row["seq"] = seq
    return rows


def _generate_survey(rng: random.Random, survey_id: int) -> dict:
    offset_s = rng.choice([-260, 85_900]) + rng.randrange(600)
    rate = rng.choice([0.0, 0.0, 2.5, 40.0, *EDGE_CASE_VALUES])
    return {
        "survey_id": survey_id,
        "group_id": rng.choice([0, 1, 2, 99]),
        "observed_at": at(offset_s),
        "rate_kg_h": rate,
    }


def _generate_status_flags(rng: random.Random) -> dict:
    alert, device = rng.choice(
        [(1, 0)] * 6 + [(0, 1)] * 2 + [(1, 1), (0, 0), (None, 2)]
    )
    return {"warning_status": 0, "alert_status": alert, "device_status": device}


def _get_sensor_fields(row: dict) -> tuple:
    position = f"{row['latitude']},{row['longitude']}"
    return (
        row["station_id"],
        row["group_id"],
        int(row["event_ts"].timestamp()),
        row["concentration"],
        position,
    )


def _build_status_message(rng: random.Random, row: dict) -> dict:
    leading_fields = (row[name] for name in ("station_id", "group_id", "concentration"))
    trailing_fields = (
        row[name]
        for name in (
            "latitude",
            "longitude",
            "warning_status",
            "alert_status",
            "device_status",
        )
    )
    return _build_message(
        rng,
        row,
        ",",
        *leading_fields,
        int(row["event_ts"].timestamp()) * 1000 + 250,
        *trailing_fields,
    )


def _build_average_message(rng: random.Random, row: dict) -> dict:
    field_names = ("station_id", "group_id", "concentration", "latitude", "longitude")
    return _build_message(rng, row, ",", *(row[name] for name in field_names))


def _build_message(
    rng: random.Random, row: dict, separator: str, *values: object
) -> dict:
    fields = ["" if value is None else str(value) for value in values]
    if rng.random() < 0.08:
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    if rng.random() < 0.03:
        fields = (fields + ["extra"])[: rng.randint(0, len(fields) + 1)]
    line = (
        None
        if rng.random() < 0.01
        else separator.join(fields) + rng.choice(["", "\n", "\r\n"])
    )
    return {"seq": row["seq"], "received_at": row["received_at"], "line": line}


def _files(rng: random.Random, messages_by_kind: dict[str, list[dict]]) -> list[dict]:
    bodies = [
        ("methane", None),
        ("methane", ""),
        ("temperature", "header"),
        ("wind", "header\n1\t1\t1\t1\t1\t1"),
    ]
    for kind, messages in messages_by_kind.items():
        lines = [(message["line"] or "").rstrip("\r\n") for message in messages]
        for part, line_ending in enumerate(("\n", "\r\n", "\n")):
            bodies.append(
                (
                    kind,
                    line_ending.join(["\ufeffheader", *lines[part::3]])
                    + line_ending * part,
                )
            )
    file_ids = rng.sample([-(2**63), 2**63 - 1, *range(-4, 5)], len(bodies) + 1)
    return [
        {
            "file_id": file_id,
            "file_name": f"{kind}_{file_id}.tsv",
            "kind": kind,
            "body": body,
        }
        for file_id, (kind, body) in zip(file_ids, [*bodies, bodies[4]])
    ]
