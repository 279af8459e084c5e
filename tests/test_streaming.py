"""Live tables must end up the same however their input is cut, stopped and replayed."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import create_arrow_table, fix, report
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from wakeline import schemas
from wakeline.load.feed import REJECTS
from wakeline.load.runner import get_or_create_target
from wakeline.load.vessels import vessel_feed
from wakeline.plans import streams_sql
from wakeline.plans.inputs import FEED, PUBLISHED, UPDATES, fixes
from wakeline.sources.tables import stream_files, table_location
from wakeline.streaming.ingest import Ingest
from wakeline.streaming.reports import (
    BestReports,
    LatestPositions,
    RuleCounts,
    SlidingSpeeds,
    SpeedAlerts,
)
from wakeline.streaming.tracks import DailyDistances, TrackSessions

LIVE_TABLES = [
    (BestReports, UPDATES, streams_sql.STREAM_BEST_REPORT),
    (LatestPositions, FEED, streams_sql.STREAM_LATEST_POSITION),
    (RuleCounts, FEED, streams_sql.STREAM_RULE_COUNTS),
    (SlidingSpeeds, UPDATES, streams_sql.STREAM_SLIDING_SPEED),
    (SpeedAlerts, UPDATES, streams_sql.STREAM_SPEED_ALERTS),
    (TrackSessions, PUBLISHED, streams_sql.STREAM_TRACK_SESSIONS),
    (DailyDistances, PUBLISHED, streams_sql.STREAM_DAILY_DISTANCE),
]


def inject_failure_after(step):
    def crash(*arguments):
        step(*arguments)
        raise ConnectionError("a crash made up for the test")

    return crash


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    LIVE_TABLES,
    ids=[kind.__name__ for kind, _, _ in LIVE_TABLES],
)
def test_shuffled_arrivals_with_stops_and_crashes(
    spark, awkward_dir, tmp_path, kind, table, sql
):
    def restarted():
        extras = {"history": fixes(spark, awkward_dir)} if kind is SpeedAlerts else {}
        return kind(spark, str(tmp_path / "live"), **extras)

    rows = pq.read_table(table_location(awkward_dir, table))
    inbox = tmp_path / "inbox"
    order = random.Random(3).sample(range(len(rows)), len(rows))
    inbox.mkdir()
    stream = stream_files(spark, str(inbox), schemas.TABLES[table])

    # The first crash comes before the target's commit, the second between it and Spark's own.
    for part, crash_point in enumerate([None, "apply", "apply_once", None]):
        pq.write_table(rows.take(order[part::4]), inbox / f"{part}.parquet")
        if crash_point:
            doomed = restarted()
            setattr(
                doomed, crash_point, inject_failure_after(getattr(doomed, crash_point))
            )
            with pytest.raises(StreamingQueryException, match="made up"):
                doomed.catch_up(stream)
        result = restarted().catch_up(stream)
    assert result.count()
    assert_same_table(result.toArrow(), run_sql(sql, awkward_dir))


def test_a_late_fix_corrects_the_first_leg_of_a_later_day(spark, tmp_path):
    inbox, day = tmp_path / "inbox", 86400
    inbox.mkdir()
    live = DailyDistances(spark, str(tmp_path / "live"))
    stream = stream_files(spark, str(inbox), schemas.FIXES)
    totals = []
    for name, rows in {
        "a": [fix(0, lat=0.0), fix(3 * day, lat=1.0)],
        "b": [fix(day, lat=3.0)],
    }.items():
        pq.write_table(
            create_arrow_table(rows, schemas.FIXES), inbox / f"{name}.parquet"
        )
        totals.append(
            [
                round(miles / 60)
                for _, miles in collect_sorted_rows(
                    live.catch_up(stream), "fix_day", "miles"
                )
            ]
        )
    assert totals == [[0, 1], [0, 3, 2]]


def test_a_running_query_picks_up_files_as_they_land(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    live = BestReports(spark, str(tmp_path / "live"))
    query = live.start(stream_files(spark, str(inbox), schemas.RAW_REPORTS))
    try:
        for name, copy in {"a": report(1, sog=None), "b": report(1)}.items():
            pq.write_table(
                create_arrow_table([copy], schemas.RAW_REPORTS), tmp_path / name
            )
            (tmp_path / name).rename(inbox / f"{name}.parquet")
            query.processAllAvailable()
            assert collect_sorted_rows(live.read()) == [copy]
    finally:
        query.stop()


def write_input_batch(inbox: Path, batch_no: int, name: str, *rows: tuple) -> None:
    folder = inbox / f"batch_no={batch_no}"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, schemas.RAW_REPORTS), folder / f"{name}.parquet"
    )


def test_deliveries_are_loaded_once_and_in_order(spark, tmp_path):
    def restarted() -> Ingest:
        return Ingest(
            str(inbox),
            get_or_create_target(spark, str(tmp_path / "target"), feed),
            feed,
        )

    inbox, feed = tmp_path / "inbox", vessel_feed()
    first = [report(1, sog=1), report(2, lat=None)]
    write_input_batch(inbox, 10, "a", report(1, sog=30), report(2, sog=4))
    write_input_batch(inbox, 9, "a", *first)
    doomed = restarted()
    doomed.load_deliveries = inject_failure_after(doomed.load_deliveries)
    with pytest.raises(StreamingQueryException, match="made up"):
        doomed.catch_up()

    write_input_batch(inbox, 9, "sent again", *first)
    write_input_batch(inbox, 10, "the rest", report(3, sog=9))
    ingest = restarted()
    ingest.catch_up()
    published = collect_sorted_rows(
        ingest.published(), "sog", "acceleration", "batch_no"
    )
    assert published == [(1, None, 9), (4, 3, 10), (9, 5, 10)]
    assert ingest.target.read(REJECTS).count() == 1
    assert [run.summary["delta_rows"] for run in ingest.target.history()] == [2, 1, 1]
