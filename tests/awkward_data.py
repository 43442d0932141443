"""Generate a small synthetic dataset with a high proportion of edge cases.

It covers nulls, NaN and infinities, boundary values, long decimals, both daylight-saving
transitions, year boundaries, pre-1970 timestamps, a stuck clock, heavy duplication, misspelt
names, locations at the poles and on the date line, and locations sharing a name or coordinates.
"""

import math
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stratolake.sources import schemas
from tests.support import INF, NAN, make_arrow_table

PLACES = [
    ("Sydney", "AU"),
    ("Adelaide", "AU"),
    ("Perth", "AU"),
    ("Perth", "GB"),
    ("Kérbo", "NZ"),
    ("Dry|Creek", None),
]
EDGE_CASE_CITIES = [
    None,
    "",
    " ",
    "sydney",
    "Sydney ",
    "Kérbo",
    "Ｐerth",
    "\U0001f327",
]
EDGE_CASE_VALUES = {
    "temperature": [
        -999.0,
        -50.0,
        -20.01,
        -20.0,
        -0.0,
        1.005,
        0.1 + 0.2,
        50.0,
        55.0,
        60.0,
        293.15,
    ],
    "feels_like": [-60.0, 65.0, 65.5, 2.675, -0.125, 1e-7],
    "humidity": [-1.0, 0.0, 100.0, 100.01],
    "wind_speed": [-0.01, 0.0, 0.49, 0.5, 60.0, 61.0],
    "wind_direction": [-1.0, 0.0, 22.5, math.nextafter(22.5, 0), 337.5, 360.0, 360.5],
    "pressure": [849.9, 850.0, 1090.0, 101300.0, 1013.125],
    "visibility": [-1.0, 99999.0],
}
EDGE_CASE_CATEGORIES = [None, "", " ", " RAIN\n", "clear ", "\u0085Fog", "dust storm"]
PERIOD_STARTS = [
    datetime(1969, 12, 31, 12),
    datetime(2024, 1, 1),
    datetime(2024, 4, 6),
    datetime(2024, 9, 30, 6),
    datetime(2024, 10, 5, 6),
    datetime(2024, 12, 30, 18),
]
DRIFTED_SCHEMA = pa.schema(
    {
        "id": "int64",
        "timestamp": "timestamp[us]",
        "country": "string",
        "city": "string",
        "weather_category": "string",
        "description": "string",
        "feels_like": "double",
        "temperature": "double",
        "humidity": "int32",
        "pressure": "string",
        "wind_direction": "int32",
        "wind_speed": "double",
        "visibility": "int32",
        "wind_gust": "double",
        "collector": "string",
    }
)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    ids = count(2**32 - 500)
    first_export = _generate_first_export(rng, ids)
    second_export = _generate_later_export(rng, ids, first_export)
    backlog = [
        {**row, "run_date": date(2025, 1, day)}
        for day in (8, 11)
        for row in _generate_later_export(rng, ids, first_export[::3] + second_export)
    ]
    tables = {
        "raw_readings": make_arrow_table(first_export, schemas.READINGS_SCHEMA),
        "next_readings": make_arrow_table(second_export, schemas.READINGS_SCHEMA),
        "backlog_readings": make_arrow_table(backlog, schemas.DATED_READINGS_SCHEMA),
        "reshaped_readings": pa.Table.from_pylist(
            [_apply_schema_drift(row) for row in second_export], DRIFTED_SCHEMA
        ),
        "daily_archive": make_arrow_table(
            _generate_archive(rng), schemas.DAILY_ARCHIVE_SCHEMA
        ),
        "city_register": make_arrow_table(
            _generate_register(rng), schemas.CITY_REGISTER_SCHEMA
        ),
        "quality_limits": make_arrow_table(
            _build_quality_limits(), schemas.QUALITY_LIMITS_SCHEMA
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_reading(
    rng: random.Random, row_id: int, city, country, timestamp
) -> dict:
    temperature = round(rng.gauss(18, 6), 2)
    row = {
        "id": row_id,
        "city": city,
        "country": country,
        "temperature": temperature,
        "feels_like": round(temperature + rng.gauss(-1, 1), 2),
        "humidity": float(rng.randrange(10, 100)),
        "description": rng.choice(
            [None, " ", "open sky", "Open sky", f"note {row_id}"]
        ),
        "wind_speed": round(rng.expovariate(0.3), 1),
        "wind_direction": float(rng.randrange(360)),
        "pressure": round(rng.gauss(1013, 6), 1),
        "visibility": 10000.0,
        "weather_category": rng.choice(
            ["Clear"] * 20 + ["Rain"] * 4 + EDGE_CASE_CATEGORIES
        ),
        "timestamp": timestamp,
    }
    for measure, values in EDGE_CASE_VALUES.items():
        if rng.random() < 0.15:
            row[measure] = rng.choice(
                [*values, *values, None, None, None, NAN, INF, -INF]
            )
    return row


def _generate_first_export(rng: random.Random, ids) -> list[dict]:
    intervals = [
        timedelta(minutes=minutes) for minutes in (0, 5, 15, 15, 30, 30, 30, 60)
    ] * 6
    intervals += [timedelta(hours=hours) for hours in (2, 3, 4, 6)]
    intervals += [timedelta(microseconds=1), timedelta(seconds=0.5), timedelta(hours=7)]
    rows = []
    for location in PLACES:
        for start in PERIOD_STARTS:
            timestamp, stuck_remaining = start, 0
            while timestamp < start + timedelta(hours=40):
                rows.append(_generate_reading(rng, next(ids), *location, timestamp))
                stuck_remaining = 12 if rng.random() < 0.02 else stuck_remaining - 1
                if stuck_remaining > 0:
                    rows[-1]["temperature"] = 17.25
                timestamp += rng.choice(intervals)
    for row in rng.sample(rows, 150):
        column, values = rng.choice(
            [
                ("city", EDGE_CASE_CITIES),
                ("country", [None, "au"]),
                ("timestamp", [None]),
            ]
        )
        row[column] = rng.choice(values)
    stuck_timestamp = datetime(2024, 10, 6, 2, 30)
    rows += [
        _generate_reading(rng, next(ids), "Sydney", "AU", stuck_timestamp)
        for _ in range(150)
    ]
    rows += rng.choices(rows, k=100) + [rows[40]] * 300
    return rng.sample(rows, len(rows))


def _generate_later_export(
    rng: random.Random, ids, previous_rows: list[dict]
) -> list[dict]:
    rows_by_id = {}
    for old_row in rng.sample(previous_rows, 320):
        location = (old_row["city"], old_row["country"])
        timestamp = old_row["timestamp"]
        offset = timedelta(minutes=rng.choice([-50, -20, -1, 0, 3000]))
        new_row = rng.choice(
            [
                old_row,
                {**old_row, "humidity": rng.choice([None, NAN, 42.0])},
                {**old_row, "country": "NZ"},
                _generate_reading(rng, old_row["id"], *location, timestamp),
                _generate_reading(
                    rng, next(ids), *location, timestamp and timestamp + offset
                ),
                _generate_reading(
                    rng, next(ids), *location, timestamp and timestamp + offset
                ),
            ]
        )
        rows_by_id[new_row["id"]] = new_row
    for old_row in previous_rows:
        if old_row["city"] in ("sydney", "Ｐerth"):
            rows_by_id[old_row["id"]] = {**old_row, "temperature": -999.0}
    return [*rows_by_id.values(), *rng.choices(list(rows_by_id.values()), k=25)]


def _apply_schema_drift(row: dict) -> dict:
    pressures = [
        None,
        "",
        "  ",
        " 1013.2 ",
        "+990",
        "-0.5",
        "007",
        "n/a",
        "nan",
        "1,013",
        "1013 hPa",
    ]
    pressures += ["1013.", ".5", "1e3", "1013\n", "\t1013", "١٠", "10d"]
    overrides = {
        "pressure": pressures[row["id"] % len(pressures)],
        "humidity": row["id"] % 101 or None,
        "wind_direction": row["id"] % 360,
        "visibility": 9000,
        "wind_gust": 7.5,
        "collector": "unit-1",
    }
    return row | overrides


def _generate_archive(rng: random.Random) -> list[dict]:
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(1461)]
    days = [day for day in days if day.month in (12, 1, 2, 3, 7)]
    shared_anomalies = {day: rng.gauss(0, 4) for day in days}
    locations = [
        *PLACES,
        ("West Isle", "FJ"),
        ("East Isle", "FJ"),
        ("Mid Isle", "FJ"),
        (None, "AU"),
    ]
    locations += [
        ("Flatline", "AU"),
        ("Twin", "AU"),
        ("Harbour", "AU"),
        ("Newcomer", "AU"),
    ]
    rows = []
    for index, (city, country) in enumerate(locations):
        for day in [None, *(days[-20:] if city == "Newcomer" else days)]:
            if rng.random() < 0.08:
                continue
            variation = (
                6 * math.cos(day.month / 12 * math.tau) + shared_anomalies[day]
                if day
                else 0
            )
            mean = round(16 + index / 2 + variation + rng.gauss(0, 2), 2)
            metrics = {
                "avg_temperature": 21.1 if city == "Flatline" else mean,
                "max_temperature": float(round(mean + 6)),
                "min_temperature": round(mean - rng.uniform(3, 8), 1),
                "avg_feels_like": mean,
                "avg_humidity": rng.choice(
                    [30.0, 60.0, 80.0, round(rng.uniform(5, 99), 2)]
                ),
                "avg_wind_speed": round(rng.expovariate(0.3), 3),
                "avg_pressure": round(rng.gauss(1013, 5), 2),
            }
            if rng.random() < 0.1:
                metrics[rng.choice(list(metrics))] = rng.choice(
                    [None, None, NAN, INF, -INF]
                )
            reading_count = rng.choice([0, 1, 12, 24, 24, 24])
            rows.append(
                {"city": city, "country": country, "reporting_day": day, **metrics}
                | {"total_readings": reading_count, "valid_readings": reading_count}
                | {"aggregated_at": datetime(2024, 1, 1)}
            )
    return rows


def _generate_register(rng: random.Random) -> list[dict]:
    entries = [
        ("Sydney", "AU", "Australia/Lord_Howe", -33.87, 151.21),
        ("Sydney", "AU", "Australia/Sydney", -20.0, 130.0),
        ("Twin", "AU", None, -33.87, 151.21),
        ("Harbour", "AU", "UTC", -34.0, 150.0),
        ("Flatline", "AU", "+10:00", -32.5, 152.0),
        ("Newcomer", "AU", "", -33.0, 149.5),
        ("Adelaide", "AU", "australia/adelaide", 138.6, -34.93),
        ("Adelaide", "AU", "Australia/Adelaide", -34.93, 138.6),
        ("Perth", "AU", "Pacific/Kiritimati", NAN, 115.86),
        ("Perth", "GB", "America/Winnipeg", 56.4, -3.43),
        ("Dry|Creek", None, "Australia/Darwin", -33.5, 151.0),
        ("West Isle", "FJ", "Pacific/Fiji", -16.5, 179.5),
        ("Mid Isle", "FJ", None, -17.5, 180.0),
        ("East Isle", "FJ", None, -18.2, -178.4),
    ]
    entries += [("Pole", "AQ", None, -90.0, 40.0 * step - 180) for step in range(9)]
    entries += [
        ("Base", "AQ", "Antarctica/Troll", -89.5, 20.0),
        ("Void", "AU", None, None, None),
    ]
    entries += [("Outpost", "CA", "America/Winnipeg", 40.0, -100.0)]
    entries += [
        ("Outpost", "CA", None, 40.0 + 3 * step, -100.0) for step in range(1, 5)
    ]
    time_zones = [
        None,
        None,
        None,
        "Australia/Sidney",
        "Australia/Perth",
        "Australia/Eucla",
    ]
    for stddev in [0, 1e-6, 1e-5, 1e-3, 0.1, 4] * 25:
        coordinates = (rng.gauss(-25, stddev), rng.gauss(125, stddev))
        entries.append(
            (
                "Camp",
                rng.choice(["AU", "AU", None]),
                rng.choice(time_zones),
                *coordinates,
            )
        )
    columns = schemas.CITY_REGISTER_SCHEMA.names
    return [
        dict(zip(columns, (3 * index, *entry))) for index, entry in enumerate(entries)
    ]


def _build_quality_limits() -> list[dict]:
    rules = [
        (30, None, "temperature", -50.0, 60.0, "invalid", "Impossible"),
        (10, "AU", "temperature", 5.0, 30.0, "suspect", "Unusual for AU"),
        (20, "au", "humidity", 40.0, None, "suspect", "It's dry"),
        (40, None, "wind_speed", None, 60.0, "suspect", "Strong"),
        (50, "NZ", "visibility", NAN, NAN, "suspect", "Limits are no numbers"),
        (60, None, "Pressure", 2000.0, None, "invalid", "Wrong case"),
        (70, None, "id", None, 0.0, "invalid", "No measure"),
        (80, None, "pressure", None, None, "invalid", "No limits"),
    ]
    return [dict(zip(schemas.QUALITY_LIMITS_SCHEMA.names, rule)) for rule in rules]
