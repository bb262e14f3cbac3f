"""Generate dirty copies of the sample tables with extra nulls, duplicates and boundary values for every plan."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from skyledger.plans.inputs import FIRST_RUN_CUTOFF, NOW, SCHEMAS
from tests.support import make_arrow_table, utc

NULL_FRACTION = 0.01
# Non-nullable columns by table. Tables with no nullable columns are omitted.
REQUIRED_COLUMNS = {
    "bronze_air": {"load_timestamp"},
    "bronze_solar": {"load_timestamp"},
    "bronze_weather": {"load_timestamp"},
    "provider_responses": {"response_id", "cycle_id", "place_name", "fetched_at"},
    "topic_messages": {"kafka_offset", "kafka_partition", "appended_at"},
    "weather_readings": {"reading_id", "governorate", "event_time", "processed_at"},
}
EDGE_CASE_NAMES = (
    "",
    " ",
    "\t",
    "null",
    "O'Dune",
    'The "Old", Port',
    "a/b=c%",
    "Écluse",
    "Aber\nEast",
    "￮",
    "\U0001f30d",
)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Write a dirty copy of every input table and return the output directory."""
    rng = random.Random(7)
    extra_rows = (
        _edge_case_bronze_rows()
        | _edge_case_landing_files()
        | {
            "weather_readings": _edge_case_readings(),
            "topic_messages": _edge_case_messages(),
        }
    )
    for name, schema in SCHEMAS.items():
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        if name.startswith("bronze"):
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
        for row in rows if name in REQUIRED_COLUMNS else ():
            row.update(
                {
                    column: None
                    for column in row
                    if column not in REQUIRED_COLUMNS[name]
                    and rng.random() < NULL_FRACTION
                }
            )
        rows += extra_rows.get(name, [])
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), target_dir / f"{name}.parquet")
    return str(target_dir)


def _edge_case_bronze_rows() -> dict[str, list[dict]]:
    obs_times = [
        datetime(1969, 12, 31, 23),
        datetime(1981, 1, 1),
        datetime(2030, 12, 31, 23),
        datetime(2031, 1, 1),
    ]
    obs_times += [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 12, 31, 23, 59, 59),
        datetime(2026, 1, 1),
    ]
    load_times = (FIRST_RUN_CUTOFF - MICROSECOND, FIRST_RUN_CUTOFF)
    base_rows = [
        ({"city": name, "load_timestamp": load_times[i % 2]}, ts)
        for i, name in enumerate(EDGE_CASE_NAMES)
        for ts in obs_times
    ]
    return {
        "bronze_air": [
            row | {"obs_time": ts, "aqi": 5.01, "pm2_5": 0.0} for row, ts in base_rows
        ],
        "bronze_solar": [
            row | {"yr": ts.year, "mo": ts.month, "dy": ts.day, "hr": ts.hour - 1}
            for row, ts in base_rows
        ],
        "bronze_weather": [
            row | {"obs_date": ts.date(), "t2m": 30.0, "prectotcorr": -0.5}
            for row, ts in base_rows
        ]
        + [
            {
                "city": "Ancient",
                "obs_date": date(1500, 3, 1),
                "load_timestamp": load_times[0],
            }
        ],
    }


def _edge_case_readings() -> list[dict]:
    boundaries = [NOW - hours * HOUR for hours in (-1, 0, 0.5, 1, 2, 3, 6, 36, 60, 84)]
    boundaries += [utc("2025-08-17"), utc("1970-01-01")]
    event_times = [
        boundary + offset * MICROSECOND
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    delays = (
        timedelta(),
        timedelta(seconds=-1),
        timedelta(seconds=5),
        3 * HOUR,
        72 * HOUR,
    )
    return [
        {
            "reading_id": -(name_idx * len(event_times) + time_idx),
            "governorate": name,
            "kafka_partition": (None, 2, 10)[name_idx % 3],
            "event_time": event_time,
            "recorded_at": event_time,
            "processed_at": event_time + delays[name_idx % len(delays)],
            "main_temp": (None, 21.25, 40.0, 150.0, -0.05)[name_idx % 5],
            "wind_speed": (None, 15.0, 1.005)[time_idx % 3],
        }
        for name_idx, name in enumerate(EDGE_CASE_NAMES)
        for time_idx, event_time in enumerate(event_times)
    ]


def _edge_case_messages() -> list[dict]:
    # Synthetic edge-case and malformed messages.
    epoch_seconds = int(NOW.timestamp())
    payloads = (
        {"main_temp": 40.004},
        {"main_temp": 40.005},
        {"weather_main": 7, "wind_speed": 16},
        None,
        "none",
        [1],
    )
    messages = [
        json.dumps(
            {"governorate": name, "timestamp": epoch_seconds + i // 2, "data": payload}
        )
        for name in EDGE_CASE_NAMES
        for i, payload in enumerate(payloads)
    ]
    messages += [" ", "null", "{}", messages[0] + "}"]
    messages += [
        '{"governorate": 1, "timestamp": 1}',
        '{"governorate": "A", "timestamp": 1.0}',
    ]
    messages += [
        '{"x":1}],"elements":[' + messages[0],
        messages[0] + ',{"end_of_text":true}',
    ]
    return [
        {
            "kafka_offset": -i,
            "kafka_partition": i % 3,
            "msg_value": message,
            "appended_at": NOW + 3 * HOUR + (i % 5 - 2) * MICROSECOND,
        }
        for i, message in enumerate(messages, 1)
    ]


def _edge_case_landing_files() -> dict[str, list[tuple]]:
    # Synthetic edge-case and malformed CSV lines.
    measures = ",1" * 14
    keys = ('"The ""Old"", Port",2031-01-01', '"",2024-02-29', "A,2023-02-29")
    lines = [
        "header",
        *(key + measures for key in keys),
        " ",
        'x"' + "," * 21_000 + '"y',
    ]
    return {
        "landing_files": [
            (-1, "inbox", "weather Écluse 100%.csv", NOW),
            (-2, "lake", "air_pollution_weather.csv", NOW),
        ],
        "landing_lines": [
            (file_id, line_number, line)
            for file_id in (-1, -2)
            for line_number, line in enumerate(lines, 1)
        ],
    }
