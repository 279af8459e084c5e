"""Tests for loads into a persisted target: reruns, failures, full refreshes and repairs."""

import logging
from dataclasses import astuple, replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.building import (
    EPOCH,
    NAN,
    START,
    at,
    fix,
    create_fixes_df,
    report,
    create_reports_df,
)
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from wakeline.functions.times import from_epoch_seconds
from wakeline.load import maintenance
from wakeline.load.events import event_feed
from wakeline.load.feed import REJECTS, SILVER, StoredTime
from wakeline.load.retries import simulate_reruns
from wakeline.load.runner import get_or_create_target, publish, run_load
from wakeline.load.vessels import vessel_feed
from wakeline.operators.keys import KeyViolationError
from wakeline.plans import loads
from wakeline.plans.inputs_sql import build_load_ctes
from wakeline.schemas import EVENTS
from wakeline.sources.tables import create_literal_df

T0 = (START - EPOCH).total_seconds()


@pytest.fixture
def feed(spark):
    return vessel_feed()


@pytest.fixture
def target(spark, tmp_path, feed):
    return get_or_create_target(spark, str(tmp_path / "target"), feed)


@pytest.fixture
def load(spark, target, feed):
    """Provide a function that loads rows and returns the delta, clean, rejected, published and appended counts."""

    def load_and_count(*rows: tuple, **options) -> tuple:
        return astuple(
            run_load(create_reports_df(spark, *rows), target, feed, **options)
        )[1:6]

    return load_and_count


def test_run_uses_same_timestamp_for_both_outputs_and_logs_stages(load, target, caplog):
    with caplog.at_level(logging.INFO, "wakeline"):
        assert load(report(1), report(1), report(2), report(3, lat=None)) == (
            3,
            2,
            1,
            2,
            2,
        )
    timestamps = collect_sorted_rows(target.read(SILVER), "elt_published_at")
    timestamps += collect_sorted_rows(target.read(REJECTS), "elt_rejected_at")
    assert {timestamp.isoformat() for (timestamp,) in timestamps} == {
        target.latest().stamp
    }
    stage_counts = [
        "extracted: 3",
        "clean: 2",
        "quarantined: 1",
        "lookback: 0",
        "enriched: 2",
        "appended: 2",
    ]
    assert caplog.messages == [f"{stage} rows" for stage in stage_counts]


def test_default_rerun_revalidates_rejects_against_new_neighbours(load, target):
    rows = [
        report(1),
        report(2, sog=58.5),
        report(3, "Brisa", lat=None),
        report(4, " Nova"),
    ]
    assert load(*rows) == (4, 2, 2, 2, 2)
    assert load(*rows) == (3, 2, 1, 1, 1)
    assert (target.read(SILVER).count(), target.read(REJECTS).count()) == (3, 3)


def test_rerun_with_remember_rejects_is_idempotent_but_accepts_corrections(
    load, target
):
    rows = [
        report(1),
        report(2, sog=58.5),
        report(3, "Brisa", lat=NAN, cog=None),
        report(None, " Nova"),
    ]
    assert load(*rows, remember_rejects=True) == (4, 1, 3, 1, 1)
    assert load(*rows, remember_rejects=True) == (0, 0, 0, 0, 0)
    assert load(*rows, report(3, "Brisa"), remember_rejects=True) == (1, 1, 0, 1, 1)
    assert target.read(REJECTS).count() == 3


@pytest.mark.parametrize("last_stage", ["quarantined", "enriched"])
def test_failed_run_commits_nothing_and_can_be_retried(load, target, last_stage):
    def fail_at_stage(stage: str, _: int) -> None:
        if stage == last_stage:
            raise ConnectionError

    rows = [report(1), report(2, lat=None)]
    with pytest.raises(ConnectionError):
        load(*rows, on_stage=fail_at_stage)
    assert (
        target.read(SILVER).count(),
        target.read(REJECTS).count(),
        target.history(),
    ) == (0, 0, [])
    assert load(*rows) == (2, 1, 1, 1, 1)
    assert (target.read(SILVER).count(), target.read(REJECTS).count()) == (1, 1)


def test_run_tolerates_cache_eviction_between_writes(spark, load, target, as_if_large):
    load(report(1))
    rows = [report(n, lat=None if n % 5 == 0 else 10) for n in range(1, 101)]
    counts = load(
        *rows, remember_rejects=True, on_stage=lambda *_: spark.catalog.clearCache()
    )
    assert counts == (99, 79, 20, 79, 79)
    assert target.read(SILVER).filter("acceleration = 0").count() == 79


def test_run_counts_are_exact_despite_task_retries(spark, target, feed, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")

    reports_df = create_reports_df(
        spark, *[report(n, lat=None if n % 5 == 0 else 10) for n in range(1, 101)]
    )
    summary = run_load(
        reports_df.mapInArrow(fail_first_attempt, reports_df.schema), target, feed
    )
    assert astuple(summary) == (1, 100, 80, 20, 80, 80, 0)
    assert target.read(SILVER).filter("acceleration = 0").count() == 79


def test_publish_raises_on_duplicate_key(spark, target, feed):
    run = target.begin()
    with pytest.raises(KeyViolationError):
        publish(run, create_fixes_df(spark, fix(1), fix(1)), feed, run.read(SILVER))
    assert target.read(SILVER).count() == 0


@pytest.mark.parametrize(
    "rows",
    [[report(1), report(2), report(11)], [report(None)]],
    ids=["repeated", "null"],
)
def test_run_raises_on_key_violations_from_misconfigured_feed(
    spark, target, feed, rows
):
    wrapping_time = StoredTime(
        "time_ts", lambda time_col: from_epoch_seconds(F.col(time_col) % 10)
    )
    with pytest.raises(KeyViolationError) as exc_info:
        run_load(
            create_reports_df(spark, *rows),
            target,
            replace(feed, stored_time=wrapping_time, rules=feed.rules[:1]),
        )
    assert (exc_info.value.violations.count(), target.history()) == (1, [])


def test_batch_append_is_atomic(spark, target, feed):
    assert (
        maintenance.try_append_batch(
            create_fixes_df(spark, fix(1), fix(2)), target, feed
        ).count()
        == 0
    )
    violations_df = maintenance.try_append_batch(
        create_fixes_df(spark, fix(2), fix(3)), target, feed
    )
    assert collect_sorted_rows(violations_df) == [
        ("Alba", at(2), "already_published", 1)
    ]
    assert collect_sorted_rows(target.read(SILVER), "time_ts") == [(at(1),), (at(2),)]


def test_full_refresh_clears_keys_rejects_and_lookback(load, target):
    load(report(1, sog=1), report(9, lat=None))
    load(report(4, sog=2))
    assert load(report(2, sog=4), full_refresh=True) == (1, 1, 0, 1, 1)
    load(report(5, sog=9))
    assert collect_sorted_rows(target.read(SILVER), "sog", "acceleration") == [
        (4, None),
        (9, 5),
    ]
    assert target.read(REJECTS).count() == 0


def test_event_feed_has_its_own_quarantine(spark, tmp_path):
    feed = event_feed()
    target = get_or_create_target(spark, str(tmp_path), feed)
    events = [
        (1, at(0), 7, "view", -1.0),
        (2, None, 7, "view", NAN),
        (3, at(0), None, "view", 1.0),
    ]
    run_load(create_literal_df(spark, events, EVENTS), target, feed)
    assert collect_sorted_rows(target.read(SILVER), "event_id", "value") == [(1, None)]
    reasons = collect_sorted_rows(target.read(REJECTS), "event_id", "dq_reason")
    assert reasons == [(2, "ts_missing;value_invalid"), (3, "user_id_missing")]


def test_retrying_rejects_matches_rerunning_full_load(spark, awkward_dir):
    retried = loads.reject_retry_until_stable(spark, awkward_dir).toArrow()
    reruns = range(2, max(retried["run_no"].to_pylist()) + 2)
    ctes = [build_load_ctes("run1", "position_feed")]
    ctes += [
        build_load_ctes(f"run{n}", "position_feed", f"run{n - 1}_silver")
        for n in reruns
    ]
    appended_queries = [
        f"SELECT ship_name, time_ts, {n} AS run_no, lat, lon, sog, cog FROM run{n}_appended"
        for n in reruns
    ]
    assert len(reruns) > 2
    assert_same_table(
        retried,
        run_sql(
            f"WITH {', '.join(ctes)} {' UNION ALL '.join(appended_queries)}",
            awkward_dir,
        ),
    )


def test_alternating_speeds_publish_one_report_per_rerun_until_stable(
    spark, target, feed
):
    source_df = create_reports_df(
        spark, *[report(n, sog=50 * (n % 2)) for n in range(1, 31)]
    )
    run_load(source_df, target, feed)
    retried_df = simulate_reruns(source_df, target.read(SILVER), feed)
    assert [
        run_no for _, run_no in collect_sorted_rows(retried_df, "time_ts", "run_no")
    ] == list(range(2, 31))


def test_corrections_upsert_measures_and_timestamp_only_changed_rows(
    spark, load, target, feed
):
    load(report(1), report(2), report(3), stamp=START)
    corrections_df = create_reports_df(
        spark, report(1, sog=None), report(2, lat=11, cog=None), report(4)
    )
    merge_result = maintenance.merge_corrections(corrections_df, target, feed)
    assert (merge_result.inserted.count(), merge_result.updated.count()) == (1, 1)
    stored_rows = collect_sorted_rows(
        target.read(SILVER), "time_ts", "lat", "sog", "cog", "elt_published_at"
    )
    assert [(*row[1:4], row[4] == START) for row in stored_rows] == [
        (10, 8, 90, True),
        (11, 8, 90, False),
        (10, 8, 90, True),
        (10, 8, 90, False),
    ]
    rerun_result = maintenance.merge_corrections(corrections_df, target, feed)
    assert (rerun_result.inserted.count(), rerun_result.updated.count()) == (0, 0)


def test_repair_motion_updates_only_rows_affected_by_late_reports(load, target):
    load(report(T0, sog=1), report(T0 + 20, sog=7), report(T0 + 30, sog=8), stamp=START)
    load(report(T0 + 10, sog=3), stamp=START)
    assert collect_sorted_rows(maintenance.repair_motion(target), "time_ts") == [
        (at(10),),
        (at(20),),
    ]
    stored_rows = collect_sorted_rows(
        target.read(SILVER), "sog", "acceleration", "elt_published_at"
    )
    assert stored_rows == [
        (1, None, START),
        (3, 2, START),
        (7, 4, START),
        (8, 1, START),
    ]
    assert maintenance.repair_motion(target).count() == 0


def test_compaction_preserves_rows_and_reduces_file_count(load, target, feed):
    load(report(1), report(1, "Brisa"))
    load(report(2))
    before_df = target.read(SILVER)
    maintenance.compact(target, feed)
    assert collect_sorted_rows(target.read(SILVER)) == collect_sorted_rows(before_df)
    assert len(target.read(SILVER).inputFiles()) < len(before_df.inputFiles())
