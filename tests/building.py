"""Builders for small test datasets. All ships, names, positions and invalid values are synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.sources.tables import create_literal_df

NAN, INF = math.nan, math.inf
EPOCH = datetime(1970, 1, 1)
START = datetime(2024, 3, 10)
ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "FLOAT": pa.float32(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def report(time, ship="Alba", lat=10.0, lon=20.0, sog=8.0, cog=90.0) -> tuple:
    """Build a raw position report row with valid defaults."""
    return (
        ship,
        *(
            None if value is None else float(value)
            for value in (time, lat, lon, sog, cog)
        ),
    )


def fix(
    seconds,
    ship="Alba",
    lat=10.0,
    lon=20.0,
    sog=8.0,
    cog=90.0,
    motion=(None, None, None),
    stamp=START,
):
    """Build a published position fix row, timestamped `seconds` after `START`."""
    return (ship, at(seconds), lat, lon, sog, cog, *motion, stamp)


def create_reports_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_literal_df(spark, rows, schemas.REPORTS)


def create_fixes_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_literal_df(spark, rows, schemas.FIXES)


def miles(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute great-circle distance in nautical miles from chord length, independently of the library."""

    def to_unit_vector(lat: float, lon: float) -> tuple:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 3440.065
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2,
            )
        )
    )


def create_arrow_table(rows: Sequence[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        [
            (name, ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, ddl.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, ddl in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write tables with a high rate of invalid values, ties, duplicates and boundary values."""
    rng = random.Random(seed)
    load_timestamps = [at(86400 * day + 0.000613) for day in (1, 2, 2.5)]
    fixes = [
        row
        for ship in ("Alba", "Brisa", "Ärø", "ΝΗΣΟΣ")
        for row in _generate_edge_case_track(rng, ship, load_timestamps)
    ]
    times = [(row[1] - EPOCH).total_seconds() for row in fixes[::5] + fixes[-1:]]
    times += [max(times) + 900.25 * step for step in range(40)]
    feed = [_generate_edge_case_report(rng, times) for _ in range(500)]
    feed += [report(times[3])] * 250
    updates = [_generate_edge_case_report(rng, times) for _ in range(300)] + rng.sample(
        feed, 40
    )
    reasons = [
        "lat_missing",
        "lat_missing;sog_missing",
        ";time_missing;;time_missing",
        " x",
        "",
    ]
    rejects = [
        (
            *_generate_edge_case_report(rng, times),
            rng.choice(reasons),
            rng.choice(load_timestamps),
        )
        for _ in range(150)
    ]
    run_timestamps = [load_timestamps[0], load_timestamps[0], load_timestamps[1], START]
    return write_tables(
        data_dir,
        position_feed=feed,
        position_updates=[(*row, rng.choice([-1, 2, 10])) for row in updates],
        position_text=[
            (row[0], *(_generate_edge_case_text(rng, value) for value in row[1:]))
            for row in feed[:400]
        ],
        silver_positions=fixes,
        coastal_positions=[row[:6] for row in fixes],
        silver_rejects=rejects + rejects[:20],
        load_runs=[
            (run_id, timestamp, "in", "out", 9, 8, 1, 8)
            for run_id, timestamp in enumerate(run_timestamps)
        ],
        quality_limits=[
            ("merchant", -75.0, NAN, None, None, None, 35.0, 12.0, None, 359.95),
            ("upside_down", 5.0, -5.0, None, INF, -INF, None, 0.0, None, None),
        ],
        watched_ships=[("Alba",), ("Alba",), (" Alba",), ("Nobody",), (None,)],
        events=[_generate_edge_case_event(rng) for _ in range(200)],
    )


def _generate_edge_case_track(
    rng: random.Random, ship: str, load_timestamps: list[datetime]
) -> list[tuple]:
    """Generate a track that jumps between points near the antimeridian and the pole. Alba gets half of all fixes."""
    positions = [
        (0.0, 179.998),
        (0.003, -179.999),
        (0.001, 180.0),
        (0.3, 179.7),
        (-0.4, -179.6),
        (90.0, 5.0),
    ]
    seconds = -90000.0
    position = positions[0]
    speed = 0.25
    rows = []
    for _ in range(240 if ship == "Alba" else 80):
        seconds += rng.choice(
            [0.000001, 1, 59.5, 300, 600, 600, 900, 1800, 1800.000001, 3600]
        )
        seconds = rng.choice([seconds, 600 * math.ceil(seconds / 600)])
        if rng.random() < 0.3:
            position = rng.choices(positions, [4, 4, 4, 2, 2, 1])[0]
            speed = rng.choice([0.0, 0.25, 0.5, 2.0, 14.5])
        sog = rng.choice(
            [
                speed,
                speed,
                speed,
                speed,
                None,
                _round_to_float32(rng.uniform(0, 20)),
                100.0,
            ]
        )
        cog = rng.choice(
            [None, 0.0, 360.0, 180.0, _round_to_float32(rng.uniform(0, 360))]
        )
        motion = [
            rng.choice([None, 0.0, 0.0, rng.uniform(low, 9), rng.uniform(low, 9)])
            for low in (-9, -9, 0)
        ]
        rows.append(
            fix(seconds, ship, *position, sog, cog, motion, rng.choice(load_timestamps))
        )
    return rows


def _generate_edge_case_report(rng: random.Random, times: list[float]) -> tuple:
    def sample_value(common_values: list, edge_cases: list):
        return rng.choice(common_values if rng.random() < 0.85 else edge_cases)

    edge_case_names = [
        None,
        "",
        " \t",
        " Alba",
        "Alba\u3000",
        "\x1fAlba\xa0",
        "ALBA@@",
        "Ärø",
        "νησος",
        "a  b",
        "A b",
    ]
    time = rng.choice(times)
    return report(
        sample_value(
            [time, time, math.nextafter(time, INF)],
            [None, NAN, INF, -INF, 0, -5, 1e18, 253402300800, 1],
        ),
        sample_value(
            ["Alba", "Alba", " Alba", "Brisa", "Ärø", "ΝΗΣΟΣ", "Nova"], edge_case_names
        ),
        sample_value([0, 90, -90, 10.5, 11], [None, NAN, 91, -INF]),
        sample_value([0, 180, -180, 20.25, 21], [None, NAN, 181, -0.0]),
        sample_value([0, 8, 8, 9, 48, 48.5, 100], [None, NAN, 102.25, -1, INF]),
        sample_value([0, 10, 180, 350, 360], [None, NAN, 511]),
    )


def _generate_edge_case_text(rng: random.Random, value: float | None) -> str | None:
    malformed = [
        "",
        "N/A",
        "NaN",
        "7,5",
        "7.5 kn",
        "7.5d",
        "7.5f",
        "0x1F",
        '"7"',
        "−7",
        "1e",
        ".",
        "\xa07",
        "٧",
    ]
    edge_cases = [
        "7.",
        ".5",
        "007",
        "+7.5",
        "1E1",
        "-iNf",
        "+Infinity",
        "1" * 1200 + "x",
    ]
    formatted = (
        [None] if value is None else [repr(value), f" {value!r}\n", f"\x0b{value:.17e}"]
    )
    return rng.choice(rng.choices([formatted, malformed, edge_cases], [8, 1, 1])[0])


def _generate_edge_case_event(rng: random.Random) -> tuple:
    return (
        rng.randrange(20),
        rng.choice([None, *(at(7200 + 0.5 * step) for step in range(30))]),
        rng.choice([None, 1, 1, 2, 3]),
        rng.choice([None, "view", "Zoom", "é"]),
        rng.choice([None, NAN, INF, -1.0, 0.0, 2.5, 7.0]),
    )


def _round_to_float32(value: float) -> float:
    return float(np.float32(value))
