"""Boundary-condition tests for reports, using small inputs and hand-computed expected results."""

import pytest

from tests.building import EPOCH, INF, NAN, START, at, fix, report, write_tables
from tests.comparing import collect_sorted_rows
from wakeline.plans import fleet, monitoring, publishing, tracks
from wakeline.plans.inputs import fixes
from wakeline.plans.inputs import rejects as quarantined

MICRO = 1e-6
T0 = (START - EPOCH).total_seconds()
MILES_PER_DEGREE = 60.04046


def near(value: float):
    return pytest.approx(value, rel=1e-5, abs=1e-9)


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path, **tables))
    )


def test_voyages_link_consecutive_stops_within_distance_and_speed_limits(result_of):
    rows = [
        fix(0, lat=0.0, sog=0.49),
        fix(600, lat=0.2, sog=0.5),
        fix(1200, lat=0.2, sog=None),
        fix(1800, lat=0.1, sog=0.0),
        fix(9000, lat=0.18, sog=0.0),
        fix(9001, lat=0.5, sog=0.0),
    ]
    distances = near(0.1 * MILES_PER_DEGREE), near(0.3 * MILES_PER_DEGREE)
    assert result_of(fleet.voyages, silver_positions=rows) == [
        ("Alba", at(0), at(1800), 0, 20, 0.1, 20, 0.5, *distances, 4)
    ]


def test_stop_requires_900_seconds_and_allows_gaps_up_to_1800_seconds(result_of):
    stop_times = [0, 1800, 3600 + MICRO, 4500 + MICRO, 9000, 9900 - MICRO]
    rows = [
        fix(seconds, lat=10.01 if seconds == 1800 else 10.0, sog=0.0)
        for seconds in stop_times
    ]
    rows += [fix(900, lat=50.0, sog=None), fix(9950, sog=0.5), fix(9990, sog=0.0)]
    assert result_of(fleet.ship_stops, silver_positions=rows) == [
        ("Alba", at(0), at(1800), 2, 10, 20, near(0.01 * MILES_PER_DEGREE)),
        ("Alba", at(3600 + MICRO), at(4500 + MICRO), 2, 10, 20, 0),
    ]


def test_jump_must_exceed_one_mile_and_100_knots_and_last_fix_is_not_a_spike(result_of):
    path = [
        (0, 0.0),
        (1, 0.016),
        (37, 1.016),
        (73, 0.016),
        (3673, 1.666),
        (3709, 2.666),
    ]
    knots = near(100 * MILES_PER_DEGREE)
    assert result_of(
        tracks.position_jumps,
        silver_positions=[fix(time, lat=lat) for time, lat in path],
    ) == [
        ("Alba", at(37), 1.016, 20, knots, True),
        ("Alba", at(73), 0.016, 20, knots, False),
        ("Alba", at(3709), 2.666, 20, knots, False),
    ]


def test_frozen_run_requires_three_fixes_and_max_speed_of_at_least_two_knots(result_of):
    speeds = {1.0: [None, 2.0, 0.0], 2.0: [9.0, 9.0], 3.0: [1.99, 1.99, None]}
    rows = [
        fix(lat * 1e6 + n * 9000, lat=lat, sog=sog)
        for lat, sogs in speeds.items()
        for n, sog in enumerate(sogs)
    ]
    assert result_of(tracks.frozen_position_runs, silver_positions=rows) == [
        ("Alba", at(1e6), at(1e6 + 18000), 3, 1, 20, 2)
    ]


def test_trailing_hour_window_excludes_lower_bound(result_of):
    steps = [
        (0, 9.0, None),
        (3600 - MICRO, 3.0, 2.0),
        (3600, None, None),
        (7200, None, 0.5),
    ]
    rows = [
        fix(time, sog=sog, motion=(None, None, miles)) for time, sog, miles in steps
    ]
    actual = result_of(tracks.running_track_metrics, silver_positions=rows)
    assert [row[2:] for row in actual] == [
        (0, 1, 9, 9),
        (2, 2, 6, 9),
        (2, 2, 3, 3),
        (2.5, 1, None, None),
    ]


def test_interpolates_missing_motion_within_1800_seconds_and_wraps_course(result_of):
    steps = [
        (0, 4.0, 350.0),
        (900, None, 0.0),
        (1800, None, None),
        (1800 + MICRO, None, 20.0),
        (3600, 8.0, None),
    ]
    actual = result_of(
        tracks.fill_missing_motion,
        silver_positions=[fix(t, sog=sog, cog=cog) for t, sog, cog in steps],
    )
    assert [row[2:] for row in actual] == [
        (None, 0, False, False),
        (6, near(20), True, True),
        (None, 20, False, False),
        (8, None, False, False),
    ]


def test_resampling_crosses_antimeridian_and_fills_gaps_up_to_1800_seconds(result_of):
    rows = [
        fix(0, lat=0.0, lon=179.0),
        fix(1800, lat=3.0, lon=-178.0),
        fix(3600 + MICRO),
        fix(9000, lon=180.0),
    ]
    assert [
        row[1:] for row in result_of(tracks.track_resample, silver_positions=rows)
    ] == [
        (at(0), 0, 179),
        (at(600), 1, -180),
        (at(1200), 2, -179),
        (at(1800), 3, -178),
        (at(9000), 10, -180),
    ]


def test_fix_on_hour_boundary_appears_in_that_snapshot_and_next_five(result_of):
    rows = [fix(0), fix(0, "Brisa"), fix(MICRO, "Brisa", sog=None)]
    assert [
        (*row[:3], row[5])
        for row in result_of(tracks.fleet_snapshots, silver_positions=rows)
    ] == [
        *[("Alba", at(3600 * hour), at(0), 8) for hour in range(6)],
        ("Brisa", at(0), at(0), 8),
        *[("Brisa", at(3600 * hour), at(MICRO), None) for hour in range(1, 7)],
    ]


def test_arrivals_are_classified_against_earlier_batches_only(result_of):
    first_batch = [
        report(10, " Alba", sog=NAN),
        report(10),
        report(9),
        report(11),
        report(11),
        report(5, "Nova"),
    ]
    first_batch += [report(0), report(12, " ")]
    updates = [(*row, 1) for row in first_batch] + [
        (*report(11), 2),
        (*report(4, "Nova"), 2),
    ]
    actual = result_of(
        monitoring.batch_arrival_report,
        position_feed=[report(10, sog=None)],
        position_updates=updates,
    )
    assert actual == [
        (1, "correction", 1, 1),
        (1, "fresh", 2, 1),
        (1, "late", 1, 1),
        (1, "new_ship", 1, 1),
        (1, "repeat", 1, 1),
        (1, "unusable", 2, 1),
        (2, "late", 1, 1),
        (2, "repeat", 1, 1),
    ]


def test_drift_groups_ties_and_ignores_non_finite_values(result_of):
    feed = [report(1, sog=sog) for sog in (1, 2, 2, 3)]
    updates = [(*report(1, sog=sog, cog=NAN), 1) for sog in (2, 4, INF, None)]
    assert result_of(
        monitoring.feed_drift, position_feed=feed, position_updates=updates
    ) == [
        (1, "cog", 4, 0, None, 1),
        (1, "lat", 4, 4, 0, 0),
        (1, "lon", 4, 4, 0, 0),
        (1, "sog", 4, 2, 0.5, 0.5),
    ]


def test_recovery_requires_publication_strictly_after_first_rejection(result_of):
    rejections = [
        (1, "b", 0),
        (1 + 2e-7, "a", 0),
        (1, "", 1),
        (2, "a", 0),
        (3, "a", 0),
        (4, "a", 0),
    ]
    rejects = [
        (*report(T0 + time), reason, at(rejected_at))
        for time, reason, rejected_at in rejections
    ]
    rejects += [(*report(0), "a", START), (*report(T0, ""), "a", START)]
    published = [fix(1, stamp=at(3600)), fix(2, stamp=at(7200)), fix(3, stamp=START)]
    actual = result_of(
        monitoring.reject_recovery, silver_rejects=rejects, silver_positions=published
    )
    assert actual == [("a", 4, 1, 2, 1, 1.5)]


def test_limits_what_if_supports_more_profiles_than_fit_in_one_pass(result_of):
    profiles = [(f"{limit:04}", None, limit / 16, *[None] * 7) for limit in range(1001)]
    actual = result_of(
        monitoring.limits_what_if,
        position_feed=[report(1, lat=62.5)],
        quality_limits=profiles,
    )
    assert actual == [
        *[(f"{limit:04}", 0, 1, 0, 1, 0) for limit in range(1000)],
        ("1000", 1, 0, 0, 0, 0),
    ]


def test_rollback_repairs_fix_after_each_gap_and_is_idempotent(spark, tmp_path):
    bad_run_at, stale_motion = at(99), (7.0, 7.0, 7.0)
    rows = [
        fix(
            n,
            sog=float(n),
            motion=stale_motion,
            stamp=bad_run_at if n in (0, 2, 3) else START,
        )
        for n in range(6)
    ]
    rejects = [(*report(1, None), "x", bad_run_at)] * 2 + [(*report(1), "x", START)]
    data_dir = write_tables(tmp_path, silver_positions=rows, silver_rejects=rejects)
    target = str(tmp_path / "target")
    assert collect_sorted_rows(
        publishing.run_rollback(spark, data_dir, [bad_run_at], target)
    ) == [
        *[
            ("delete_fix", "Alba", at(n), bad_run_at, None, None, None)
            for n in (0, 2, 3)
        ],
        *[("delete_reject", None, None, bad_run_at, None, None, None)] * 2,
        ("repair", "Alba", at(1), START, None, None, None),
        ("repair", "Alba", at(4), START, 0, 3, 0),
    ]
    assert collect_sorted_rows(fixes(spark, target), "sog", "acceleration") == [
        (1, None),
        (4, 3),
        (5, 7),
    ]
    assert collect_sorted_rows(quarantined(spark, target), "ship_name") == [("Alba",)]
    assert publishing.run_rollback(spark, data_dir, [bad_run_at], target).isEmpty()
