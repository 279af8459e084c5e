"""Edge-case tests for column expressions."""

import math
import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.building import INF, NAN, miles
from wakeline.functions import geo, text, times, values
from wakeline.sources.tables import create_literal_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, ddl: str, inputs) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return [
            result
            for (result,) in create_literal_df(spark, rows, ddl)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_trim_matches_python_strip_for_all_whitespace_characters(evaluate):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    names = [
        name
        for ws in whitespace
        for name in (f"{ws}A{ws}b{ws}", f"{ws}A", f"A{ws}", ws * 2)
    ]
    names += ["", "~", "~a ", "!", "\u200bA\ufeff", "é", "à", "\x7fA\x00", "船"]
    assert evaluate(text.trim_name("x"), "x STRING", [*names, None]) == [
        *map(str.strip, names),
        None,
    ]


def test_only_plain_numbers_are_parsed(evaluate):
    numbers = {
        "7.": 7.0,
        ".5": 0.5,
        "007": 7.0,
        "+7.5": 7.5,
        " -1e2\t\n": -100.0,
        "-iNf": -INF,
        "1e999": INF,
    }
    # Synthetic malformed values, most of which a plain cast would accept.
    invalid = [
        "",
        " ",
        "NaN",
        "7,5",
        "7.5 kn",
        "7.5d",
        "7.5f",
        "0x1F",
        "0x1p3",
        "'7'",
        "−7",
        ".",
        "1e",
        "\x007",
    ]
    parsed = evaluate(
        text.parse_number("x"),
        "x STRING",
        [*numbers, *invalid, "9" * 50_000 + "x", None],
    )
    assert parsed == [*numbers.values(), *[None] * (len(invalid) + 2)]


def test_normalizes_name_variants_but_preserves_accents(evaluate):
    names = ["Sea  STAR@@", "Se@a", "E\u0301toile", "Etoile", "ΝΗΣΟΣ", "@@", None]
    expected = ["sea star", "se@a", "\u00e9toile", "etoile", "νησος", "", None]
    assert evaluate(text.normalise_name("x"), "x STRING", names) == expected


def test_nan_and_infinity_convert_to_null(evaluate):
    numbers = [1.5, NAN, INF, -INF, None]
    assert evaluate(values.nan_to_null("x"), "x FLOAT", numbers) == [
        1.5,
        None,
        INF,
        -INF,
        None,
    ]
    assert evaluate(values.finite_or_null("x"), "x FLOAT", numbers) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_any_true_treats_null_as_false(evaluate):
    pairs = [(None, None), (None, True), (False, None)]
    assert evaluate(values.any_true(["a", "b"]), "a BOOLEAN, b BOOLEAN", pairs) == [
        False,
        True,
        False,
    ]


def test_seconds_round_to_nearest_microsecond(evaluate):
    seconds = [1.0000019, 1.0000001, -0.5, 253402300800.0, 1e18, NAN, INF, -INF, None]
    micros = evaluate(times.nearest_micros("x"), "x DOUBLE", seconds)
    assert micros == [1000002, 1000000, -500000, *[None] * 6]


def test_timestamps_ignore_session_time_zone(evaluate):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 250000)
    seconds = 1710037800.25
    assert evaluate(times.from_epoch_seconds("x"), "x DOUBLE", [seconds]) == [
        dst_gap_ts
    ]
    assert evaluate(times.epoch_seconds("x"), "x TIMESTAMP_NTZ", [dst_gap_ts]) == [
        seconds
    ]


def test_epoch_micros_round_trip_at_boundary_timestamps(evaluate):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime.max,
    ]
    round_trip_matches = times.from_epoch_micros(times.epoch_micros("x")) == F.col("x")
    assert evaluate(round_trip_matches, "x TIMESTAMP_NTZ", timestamps) == [True] * 3


def test_period_alignment_handles_pre_epoch_values(evaluate):
    assert evaluate(times.floor_to("x", 10), "x BIGINT", [-11, -10, 0, 9]) == [
        -20,
        -10,
        0,
        0,
    ]
    assert evaluate(times.ceil_to("x", 10), "x BIGINT", [-11, -10, 0, 1]) == [
        -10,
        -10,
        0,
        10,
    ]


def test_angle_change_uses_shortest_rotation_and_is_negative_at_180_degrees(evaluate):
    courses = [
        (350.0, 10.0),
        (10.0, 350.0),
        (0.0, 180.0),
        (180.0, 0.0),
        (0.0, 360.0),
        (None, 5.0),
    ]
    turns = evaluate(geo.angle_change("a", "b"), "a DOUBLE, b DOUBLE", courses)
    assert turns == [20, -20, -180, -180, 0, None]


def test_distances_across_antimeridian_and_pole_and_between_antipodes(evaluate):
    legs = [(0, 0, 0, 1), (5, 179.9, 5, -179.9), (89.9, 0, 89.9, 180), (8, 0, -8, 180)]
    ddl = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    distances = evaluate(
        geo.great_circle_miles(*"abcd"), ddl, [*legs, (None, 0.0, 0.0, 0.0)]
    )
    assert distances == pytest.approx([*(miles(*leg) for leg in legs), None])
    assert distances[0] == pytest.approx(3440.065 * math.pi / 180)


def test_destination_from_bearing_and_distance_matches_endpoint(evaluate):
    legs = [
        (10.0, 20.0, 11.0, 19.0),
        (-5.0, 179.5, -4.0, -179.5),
        (89.0, 10.0, 89.5, -160.0),
    ]
    destination = geo.destination(
        "a", "b", geo.initial_bearing(*"abcd"), geo.great_circle_miles(*"abcd")
    )
    endpoints = evaluate(
        F.array(*destination), "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", legs
    )
    assert endpoints == [pytest.approx(leg[2:]) for leg in legs]


def test_longitudes_and_grid_columns_wrap_at_antimeridian(evaluate):
    assert evaluate(geo.wrap_longitude("x"), "x DOUBLE", [180.0, -180.5, 0.1]) == [
        -180.0,
        179.5,
        0.1,
    ]
    assert evaluate(geo.wrapped_grid_column("x", 100), "x DOUBLE", [180.0, -0.001]) == [
        -18000,
        -1,
    ]
