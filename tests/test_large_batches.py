"""Tests for batches too large to broadcast or process in a few tasks. All ships and positions are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import EPOCH, START, fix, create_fixes_df, report, create_reports_df
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.sessions import session_conf
from wakeline.load import runner
from wakeline.load.vessels import vessel_feed
from wakeline.operators.membership import KeySet
from wakeline.operators.pruning import stored_among
from wakeline.plans import publishing, publishing_sql
from wakeline.session import BROADCAST_BYTES_KEY, SORT_ROWS_KEY
from wakeline.sources.scratch import cached
from wakeline.sources.target import Target


@pytest.fixture
def only_sieves_fit(spark):
    with session_conf(
        spark,
        {BROADCAST_BYTES_KEY: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


def test_bulk_delete_does_not_shuffle_retained_rows(spark, tmp_path, only_sieves_fit):
    run = (
        Target(spark, str(tmp_path), {"numbers": "id BIGINT"})
        .create_if_absent()
        .begin()
    )
    run.append(
        "numbers", spark.range(10_000, -1, -1, 1).selectExpr("nullif(id, 0) AS id")
    )
    run.delete(
        "numbers", spark.range(0, 10_001, 20).selectExpr("nullif(id, 0) AS id"), ["id"]
    )
    assert collect_sorted_rows(run.read("numbers")) == [
        (number,) for number in range(10_001) if number % 20
    ]
    largest_file_ids = max(
        (
            pq.read_table(file)["id"].to_pylist()
            for file in run.read("numbers").inputFiles()
        ),
        key=len,
    )
    assert len(largest_file_ids) > 9_300 and largest_file_ids == sorted(
        largest_file_ids, reverse=True
    )


def test_key_set_matches_keys_of_narrower_type(spark, only_sieves_fit):
    keys = KeySet(spark.range(0, 1000, 2).selectExpr("int(id) AS id"))
    assert collect_sorted_rows(keys.among(spark.range(1000))) == [
        (number,) for number in range(0, 1000, 2)
    ]


def test_correction_cycle_with_bloom_filters_matches_sql(
    spark, small_dir, only_sieves_fit
):
    expected = run_sql(publishing_sql.CORRECTION_CYCLE, small_dir)
    assert_same_table(publishing.correction_cycle(spark, small_dir).toArrow(), expected)


def test_load_bounds_partition_size_and_caches_raw_copies_only_for_rejects(
    spark, tmp_path, monkeypatch
):
    def cached_spy(df):
        partition_counts.extend(
            df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("received"))
            .collect()
        )
        return cached(df)

    partition_counts = []
    feed = vessel_feed()
    n_ships = 100 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(runner, "cached", cached_spy)
    batch_df = create_reports_df(
        spark, report(60, lat=91), *[report(60, f"Ship {n}") for n in range(n_ships)]
    )
    with session_conf(spark, {SORT_ROWS_KEY: "50"}):
        summary = runner.run_load(
            batch_df,
            runner.get_or_create_target(spark, str(tmp_path), feed),
            feed,
            remember_rejects=True,
        )
    assert (summary.appended_rows, summary.rejected_rows) == (n_ships, 1)
    assert max(n_rows for _, n_rows, _ in partition_counts) < 100
    assert sum(n_copies for _, _, n_copies in partition_counts) == 1


def test_large_batch_finds_published_keys_without_shuffle_join(
    spark, only_sieves_fit, capsys
):
    stored_df, incoming_df = (
        create_fixes_df(spark, *map(fix, range(0, 5000, step))).select(
            "ship_name", "time_ts"
        )
        for step in (1, 10)
    )
    candidates_df = stored_among(incoming_df, stored_df, "time_ts")
    candidates_df.explain()
    assert "hashpartitioning(xxhash64" not in capsys.readouterr().out
    assert (
        set(collect_sorted_rows(incoming_df)) <= set(collect_sorted_rows(candidates_df))
        and candidates_df.count() < 600
    )


def test_large_batch_rerun_does_not_republish_whitespace_padded_duplicates(
    spark, tmp_path, only_sieves_fit
):
    feed = vessel_feed()
    start = (START - EPOCH).total_seconds()
    target = runner.get_or_create_target(spark, str(tmp_path), feed)
    initial_rows = [report(start + n) for n in range(300)]
    runner.run_load(create_reports_df(spark, *initial_rows), target, feed)
    rerun_df = create_reports_df(
        spark, *initial_rows, report(start + 7, " Alba"), report(start + 400, "Alba ")
    )
    summary = runner.run_load(rerun_df, target, feed)
    assert (summary.delta_rows, summary.published_rows, summary.appended_rows) == (
        2,
        2,
        1,
    )
