"""Test despiking and simplification against reference implementations, and smoothing against ground truth."""

import math
import random
import statistics
from itertools import groupby

import pytest

from tests.building import at, fix, create_fixes_df, miles, report, create_reports_df
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.sessions import LARGE_DATA_CONF, session_conf
from wakeline.analytics.despiking import detect_speed_spikes
from wakeline.analytics.simplification import simplify_tracks
from wakeline.analytics.smoothing import smooth_tracks
from wakeline.plans import tracks
from wakeline.plans.inputs import fixes
from wakeline.plans.inputs_sql import placed
from wakeline.session import TASK_ROWS_KEY

READINGS = f"""
SELECT ship_name, time_ts, min(sog) FROM {placed("position_feed")}
WHERE sog BETWEEN 0 AND 100 GROUP BY ALL"""


def reference_spikes(readings: list[tuple]) -> list[tuple]:
    last_accepted, spikes = {}, []
    for ship, time, sog in sorted(readings):
        baseline_time, baseline_sog = last_accepted.get(ship, (time, sog))
        if (time - baseline_time).total_seconds() <= 1800 and abs(
            sog - baseline_sog
        ) > 40:
            spikes.append((ship, time, sog, baseline_time, baseline_sog))
        else:
            last_accepted[ship] = time, sog
    return spikes


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_despiking_matches_reference_on_feed(request, spark, either_size, folder):
    data_dir = request.getfixturevalue(folder)
    expected = reference_spikes(
        [tuple(row.values()) for row in run_sql(READINGS, data_dir).to_pylist()]
    )
    assert expected
    assert collect_sorted_rows(tracks.speed_despike(spark, data_dir)) == expected


@pytest.mark.parametrize("batch_rows", ["10000", "7"])
def test_despiking_handles_non_converging_state_and_fully_rejected_slices(
    spark, as_if_large, batch_rows
):
    rng = random.Random(4)
    speeds = [rng.choice([0, 50, 100]) for _ in range(1500)] + [0] * 1900 + [90] * 700
    speeds += [rng.choice([0, 39.5, 40, 80, 80.5]) for _ in range(500)]
    start_epoch = 1710028800
    readings_df = create_reports_df(
        spark, *[report(start_epoch + n, sog=sog) for n, sog in enumerate(speeds)]
    )
    with session_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = collect_sorted_rows(detect_speed_spikes(readings_df))
    assert actual == reference_spikes(
        [("Alba", at(n), sog) for n, sog in enumerate(speeds)]
    )


def reference_simplify(points: list[tuple]) -> list[tuple]:
    def simplify_interior(track: list[tuple]) -> list[tuple]:
        (_, start, lat0, lon0), (_, end, lat1, lon1) = track[0], track[-1]
        errors = [0.0]
        for _, time, lat, lon in track[1:-1]:
            fraction = (time - start) / (end - start)
            interpolated = (
                lat0 + (lat1 - lat0) * fraction,
                lon0 + ((lon1 - lon0 + 540) % 360 - 180) * fraction,
            )
            errors.append(round(miles(*interpolated, lat, lon), 6))
        if max(errors) <= 0.1:
            return []
        split_idx = errors.index(max(errors))
        return [
            *simplify_interior(track[: split_idx + 1]),
            track[split_idx],
            *simplify_interior(track[split_idx:]),
        ]

    daily_tracks = [
        list(track)
        for _, track in groupby(
            sorted(points), key=lambda point: (point[0], point[1].date())
        )
    ]
    return sorted(
        {
            point
            for track in daily_tracks
            for point in (track[0], *simplify_interior(track), track[-1])
        }
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_simplification_matches_reference_on_published_tracks(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    points = collect_sorted_rows(
        fixes(spark, data_dir), "ship_name", "time_ts", "lat", "lon"
    )
    assert collect_sorted_rows(
        tracks.track_simplify(spark, data_dir)
    ) == reference_simplify(points)


def test_simplification_handles_days_exceeding_task_row_limit(spark):
    rows = [
        fix(30 * n, lat=0.02 * math.sin(n / 9), lon=(359.9 + n / 500) % 360 - 180)
        for n in range(120)
    ]
    rows += [fix(n, "Straight", lat=n / 1000) for n in range(200)]
    rows += [fix(n, "Tied", lat=0.5 if n in (15, 25) else 0.0) for n in range(41)] + [
        fix(5, "Lone")
    ]
    with session_conf(spark, {**LARGE_DATA_CONF, TASK_ROWS_KEY: "4"}):
        actual = collect_sorted_rows(simplify_tracks(create_fixes_df(spark, *rows)))
    assert actual == reference_simplify([row[:4] for row in rows])


@pytest.fixture(scope="module")
def sailed() -> tuple[list[tuple], list[tuple]]:
    """Return a curved path across the antimeridian and its noisy fixes, with injected jumps and frozen positions."""
    rng = random.Random(5)
    lat = 50.0
    lon = 179.8
    true_path = []
    rows = []
    for n in range(300):
        course = 60 + n / 4
        true_path.append((lat, (lon + 180) % 360 - 180))
        observed = (
            lat + rng.gauss(0, 0.002) / 60,
            (lon + rng.gauss(0, 0.003) / 60 + 180) % 360 - 180,
        )
        if n in (0, 50, 120, 121):
            observed = (-observed[0], observed[1])
        if 200 <= n < 215:
            observed = rows[-1][2:4]
        sog = None if n % 40 == 7 else 12 + rng.gauss(0, 0.2)
        rows.append(fix(10 * n, "Alba", *observed, sog, course + rng.gauss(0, 1)))
        heading = math.radians(course + 1 / 8)
        step = 12 * 10 / 3600 / 60.04
        lon += step * math.sin(heading) / math.cos(math.radians(lat))
        lat += step * math.cos(heading)
    return true_path, rows


def test_smoothing_recovers_true_path(spark, sailed):
    true_path, rows = sailed
    actual = smooth_tracks(create_fixes_df(spark, *rows)).orderBy("time_ts").collect()
    errors = [
        miles(*true_pos, row.smooth_lat, row.smooth_lon)
        for true_pos, row in zip(true_path, actual, strict=True)
    ]
    raw_errors = [
        miles(*true_pos, row.lat, row.lon)
        for true_pos, row in zip(true_path, actual, strict=True)
    ]
    assert max(errors) < 0.015
    assert statistics.median(errors) < 0.75 * statistics.median(raw_errors)
    assert [n for n, row in enumerate(actual) if row.verdict == "jump"] == [
        0,
        50,
        120,
        121,
    ]
    assert [n for n, row in enumerate(actual) if row.verdict == "frozen"] == list(
        range(200, 215)
    )


def test_smoothing_corrects_consecutive_jumps_and_spikes_next_to_reporting_gap(
    spark, sailed, either_size
):
    true_path, rows = sailed
    jumps_by_ship = {
        "three": range(70, 73),
        "five": range(70, 75),
        "fifty": range(70, 120),
        "most": range(20, 190),
        "twice": [*range(40, 90), *range(100, 150)],
        "silent": [100, 298],
    }
    observed_fixes = [
        fix(
            10 * n,
            ship,
            -lat if n in jumps and ship != "silent" else lat + 0.2 * (n in jumps),
            lon,
            *rows[n][4:6],
        )
        for ship, jumps in jumps_by_ship.items()
        for n, (lat, lon) in enumerate(true_path)
        if ship != "silent" or not 100 < n < 290
    ]
    for row in smooth_tracks(create_fixes_df(spark, *observed_fixes)).collect():
        n = (row.time_ts - at(0)).seconds // 10
        assert (row.ship_name, n, row.verdict == "jump") == (
            row.ship_name,
            n,
            n in jumps_by_ship[row.ship_name],
        )
        assert miles(*true_path[n], row.smooth_lat, row.smooth_lon) < 0.02


def test_smoothing_is_independent_of_slicing_and_preserves_single_fix_track(
    spark, sailed
):
    fixes_df = create_fixes_df(spark, *sailed[1], fix(0, "Lone"))
    unsliced_df = smooth_tracks(fixes_df)
    with session_conf(spark, LARGE_DATA_CONF):
        assert_same_table(smooth_tracks(fixes_df).toArrow(), unsliced_df.toArrow())
    assert unsliced_df.filter(
        "ship_name = 'Lone'"
    ).first().correction_miles == pytest.approx(0, abs=1e-9)


def test_smoothing_does_not_average_across_persistent_position_shift(spark):
    rows = [
        fix(10 * n, lat=10.0 if n < 5 else 11.0, lon=20 + n / 1e6, sog=0.0)
        for n in range(10)
    ]
    assert (
        max(
            row.correction_miles
            for row in smooth_tracks(create_fixes_df(spark, *rows)).collect()
        )
        < 0.001
    )
