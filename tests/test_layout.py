"""After ten daily batches with clock skew, an eleventh must read and rewrite only the days it covers.

Files for all other days are corrupted first, so reading any of them fails the test.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.building import EPOCH, START, fix, create_fixes_df, report, create_reports_df
from tests.comparing import collect_sorted_rows
from tests.sessions import session_conf
from wakeline.analytics.daily_totals import (
    SHIP_DAYS,
    sync_with_target,
    open_daily_totals,
)
from wakeline.load.feed import REJECTS, SILVER
from wakeline.load.runner import get_or_create_target, run_load
from wakeline.load.vessels import vessel_feed
from wakeline.operators.pruning import Days
from wakeline.sources.target import Target
from wakeline.streaming.reports import BestReports, SlidingSpeeds
from wakeline.streaming.tracks import TrackSessions

DAY = 86400
FIRST_DAY = (START - EPOCH).days
CLOCK_SKEW_DAYS = (-7305, 365)

# The eleventh batch also contains a duplicate of a report from the tenth day.
LAST_DAYS = [9, 10, *(10 + skew for skew in CLOCK_SKEW_DAYS)]


def generate_batch_times(day: int) -> list[float]:
    """Return a batch's event times in seconds since `START`: 40 around noon and two with simulated clock skew."""
    noon = day * DAY + DAY / 2
    duplicate_times = [noon - DAY] if day == 10 else []
    return [
        *(noon + 60 * minute for minute in range(40)),
        *(noon + skew * DAY for skew in CLOCK_SKEW_DAYS),
        *duplicate_times,
    ]


def reports_of(spark, day: int):
    rows = [
        report(FIRST_DAY * DAY + seconds, sog=20 - day)
        for seconds in generate_batch_times(day)
    ]
    return create_reports_df(
        spark, *rows, report((FIRST_DAY + min(day, 9)) * DAY + 7200, lat=None)
    ).coalesce(1)


def fixes_of(spark, day: int):
    return create_fixes_df(
        spark, *[fix(seconds + day) for seconds in generate_batch_times(day)]
    ).coalesce(1)


@contextmanager
def other_days_unreadable(target: Target) -> Iterator[None]:
    batch_days = Days.covering((FIRST_DAY + day,) * 2 for day in LAST_DAYS)

    def get_unaffected_parts() -> set[str]:
        tables = target.latest().tables
        return {
            part
            for table in target.times
            for part, days in tables[table].items()
            if not batch_days.overlaps(days)
        }

    parts_before = get_unaffected_parts()
    assert len(parts_before) >= 9 * len(target.times)
    original_contents = {
        file: file.read_bytes()
        for part in parts_before
        for file in Path(urlparse(part).path).glob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"damaged on purpose")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert get_unaffected_parts() == parts_before


def test_load_and_daily_totals_prune_unaffected_days(spark, tmp_path):
    feed = vessel_feed()
    target = get_or_create_target(spark, str(tmp_path / "a"), feed)
    daily_totals = open_daily_totals(spark, str(tmp_path / "b"))
    for day in range(10):
        run_load(reports_of(spark, day), target, feed, remember_rejects=True)
        sync_with_target(daily_totals, target)
    with other_days_unreadable(daily_totals):
        # Refresh the lookback with an empty run first, since the refresh reads everything the previous run wrote.
        run_load(create_reports_df(spark), target, feed)
        with other_days_unreadable(target):
            summary = run_load(
                reports_of(spark, 10), target, feed, remember_rejects=True
            )
            sync_with_target(daily_totals, target)
    assert (summary.delta_rows, summary.appended_rows) == (42, 42)
    assert (target.read(SILVER).count(), target.read(REJECTS).count()) == (11 * 42, 10)
    assert (
        collect_sorted_rows(daily_totals.read(SHIP_DAYS), "n_fixes")
        == [(1,)] * 22 + [(40,)] * 11
    )


@pytest.mark.parametrize(
    ("kind", "batch_of"),
    [(BestReports, reports_of), (SlidingSpeeds, reports_of), (TrackSessions, fixes_of)],
)
def test_streaming_table_prunes_unaffected_days(spark, tmp_path, kind, batch_of):
    incremental_table = kind(spark, str(tmp_path / "a"))
    single_batch_table = kind(spark, str(tmp_path / "b"))
    all_batches_df = batch_of(spark, 10)
    for day in range(10):
        incremental_table.apply_once(
            incremental_table.prepare(batch_of(spark, day)), day
        )
        all_batches_df = all_batches_df.union(batch_of(spark, day))
    with other_days_unreadable(incremental_table.target):
        incremental_table.apply_once(incremental_table.prepare(batch_of(spark, 10)), 10)
    single_batch_table.apply_once(single_batch_table.prepare(all_batches_df), 0)
    assert collect_sorted_rows(incremental_table.read()) == collect_sorted_rows(
        single_batch_table.read()
    )


def test_skewed_day_is_written_in_parallel_as_one_part(spark, tmp_path, as_if_large):
    feed = vessel_feed()
    target = get_or_create_target(spark, str(tmp_path), feed)
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_load(create_reports_df(spark, *map(report, range(1, 600))), target, feed)
    assert len(target.latest().tables[SILVER]) == 1
    assert len(target.read(SILVER).inputFiles()) > 4
