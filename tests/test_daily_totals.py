"""Tests for the daily summary table with repeated refreshes and late-arriving data."""

from tests.building import at, fix, create_fixes_df, report, create_reports_df
from tests.comparing import collect_sorted_rows
from wakeline.analytics.daily_totals import (
    SHIP_DAYS,
    build_daily_change_report,
    sync_with_target,
    open_daily_totals,
    refresh_daily_totals,
)
from wakeline.load.feed import SILVER
from wakeline.load.maintenance import merge_corrections, repair_motion, roll_back
from wakeline.load.runner import get_or_create_target, run_load
from wakeline.load.vessels import vessel_feed
from wakeline.sources.tables import create_literal_df

DAY = 86400


def test_refresh_assigns_late_fixes_to_event_date_and_is_idempotent(spark, tmp_path):
    first_batch = [
        fix(60, sog=4.0, stamp=at(DAY)),
        fix(60, "Brisa", sog=None, stamp=at(DAY)),
    ]
    second_batch = [
        fix(30, sog=6.0, stamp=at(DAY + 1e-6)),
        fix(DAY, stamp=at(2 * DAY + 0.5)),
    ]
    for published in (
        first_batch,
        first_batch + second_batch,
        first_batch + second_batch,
    ):
        refresh_daily_totals(
            open_daily_totals(spark, str(tmp_path)), create_fixes_df(spark, *published)
        )

    summary = open_daily_totals(spark, str(tmp_path))
    assert collect_sorted_rows(
        summary.read(SHIP_DAYS),
        "ship_name",
        "first_ts",
        "last_ts",
        "n_fixes",
        "sog_sum",
    ) == [
        ("Alba", at(30), at(60), 2, 10),
        ("Alba", at(DAY), at(DAY), 1, 8),
        ("Brisa", at(60), at(60), 1, 0),
    ]
    assert len(summary.history()) == 2


def test_corrections_repairs_and_rollbacks_propagate_to_summary(spark, tmp_path):
    feed = vessel_feed()
    target = get_or_create_target(spark, str(tmp_path / "target"), feed)
    incremental, full_refresh = (
        open_daily_totals(spark, str(tmp_path / name)) for name in ("followed", "whole")
    )
    run_load(
        create_reports_df(spark, *[report(day * DAY) for day in (1, 2, 3)]),
        target,
        feed,
    )
    run_load(
        create_reports_df(spark, report(5 * DAY, "Undone")), target, feed, stamp=at(0)
    )
    sync_with_target(incremental, target)
    before_df = incremental.read(SHIP_DAYS)

    merge_corrections(
        create_reports_df(spark, report(DAY, lat=11), report(4 * DAY, "Nova")),
        target,
        feed,
    )
    repair_motion(target)
    roll_back(target, create_literal_df(spark, [(at(0),)], "run_at TIMESTAMP_NTZ"))
    sync_with_target(incremental, target)
    refresh_daily_totals(full_refresh, target.read(SILVER))
    assert collect_sorted_rows(incremental.read(SHIP_DAYS)) == collect_sorted_rows(
        full_refresh.read(SHIP_DAYS)
    )
    changes = collect_sorted_rows(
        build_daily_change_report(before_df, incremental.read(SHIP_DAYS)),
        "fix_day",
        "n_fixes",
        "miles",
        "action",
    )
    assert [
        (n_fixes, round(miles), action) for _, n_fixes, miles, action in changes
    ] == [
        (1, 0, "update"),
        (1, 60, "update"),
        (1, 0, "keep"),
        (1, 0, "insert"),
    ]
