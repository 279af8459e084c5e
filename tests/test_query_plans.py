"""Test the physical plan properties that keep jobs fast on large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from wakeline.load import maintenance, stages
from wakeline.load.vessels import cast_reports, vessel_feed
from wakeline.operators.pruning import stored_among
from wakeline.plans import (
    enrichment,
    exploration,
    extraction,
    fleet,
    monitoring,
    publishing,
    quality,
    tracks,
)
from wakeline.plans.inputs import FEED, UPDATES, fixes, reports
from wakeline.sources.tables import read_table, with_row_index

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython|MapInArrow"
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        extraction.extract_delta,
        quality.quality_gate,
        enrichment.enrich_tracks,
        exploration.iqr_anomalies,
        monitoring.limits_what_if,
        monitoring.reject_last_known_fix,
        tracks.running_track_metrics,
        fleet.ship_stops,
        fleet.voyages,
    ],
)
def test_large_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small_dir, as_if_large, plan_of, job
):
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan_of(job(spark, small_dir)))


def test_deduplication_validation_and_enrichment_share_one_shuffle_and_sort(
    spark, small_dir, plan_of
):
    plan = plan_of(stages.dry_run(reports(spark, small_dir), vessel_feed()))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_large_load_never_shuffles_by_ship_alone(
    spark, small_dir, as_if_large, plan_of
):
    plan = plan_of(stages.dry_run(reports(spark, small_dir), vessel_feed()))
    ship_shuffles = re.findall(r"hashpartitioning\(ship_name.*", plan)
    assert ship_shuffles
    assert all("_slice_" in shuffle for shuffle in ship_shuffles)


def test_deduplication_applies_partial_group_limit_before_shuffle(
    spark, awkward_dir, as_if_large, plan_of
):
    delta_df, _ = stages.deduplicate_reports(reports(spark, awkward_dir), vessel_feed())
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(delta_df)
    )


def test_retained_duplicates_do_not_skew_partitions(spark, awkward_dir, as_if_large):
    feed = vessel_feed()
    df = stages.normalize_entity(
        cast_reports(with_row_index(read_table(spark, awkward_dir, FEED))), feed
    )
    sequences = stages.build_tracks_with_duplicates(df, feed)
    partition_sizes_df = (
        sequences.sliced(stages.clean_measures(df, feed))
        .groupBy(*sequences.partition)
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < df.count() / 10


def test_large_load_prunes_history_to_key_columns_and_relevant_days(
    spark, small_dir, as_if_large, plan_of
):
    def get_overlap_plan(table: str) -> str:
        batch_df = stages.normalize_entity(reports(spark, small_dir, table), feed)
        return plan_of(
            stages.find_overlapping_keys(batch_df, fixes(spark, small_dir), feed),
            "formatted",
        )

    feed = vessel_feed()
    late_reports_plan = get_overlap_plan(FEED)
    new_days_plan = get_overlap_plan(UPDATES)
    assert (
        "ReadSchema: struct<ship_name:string,time_ts:timestamp_ntz>"
        in late_reports_plan
    )
    assert "GreaterThanOrEqual(time_ts," in late_reports_plan
    assert "Exchange" not in new_days_plan


@pytest.mark.parametrize(
    "job",
    [
        extraction.extract_delta,
        extraction.anti_join_new_rows,
        publishing.anti_join_publish_guard,
        publishing.publish_positions,
        publishing.constraint_check,
    ],
)
def test_key_join_pushes_date_filter_down_to_published_table(
    spark, small_dir, plan_of, monkeypatch, job
):
    def spy_stored_among(*args) -> DataFrame:
        plans.append(plan_of(overlap_df := stored_among(*args), "formatted"))
        return overlap_df

    plans = []
    for module in (stages, maintenance):
        monkeypatch.setattr(module, "stored_among", spy_stored_among)
    result_df = job(spark, small_dir)
    (plan,) = plans
    assert re.search(
        r"silver_positions.*\nPushedFilters: .*GreaterThanOrEqual\(time_ts,", plan
    )
    assert job is publishing.publish_positions or "silver_positions" not in plan_of(
        result_df, "formatted"
    )


def test_latest_per_ship_aggregates_without_sort(spark, small_dir, plan_of):
    assert "Sort" not in plan_of(enrichment.latest_per_ship(spark, small_dir))


def test_iqr_anomalies_for_selected_ships_match_filtered_full_result(
    spark, awkward_dir
):
    selected_df = exploration.iqr_anomalies(spark, awkward_dir, ships=["Brisa"])
    full_df = exploration.iqr_anomalies(spark, awkward_dir)
    assert (
        collect_sorted_rows(selected_df)
        == collect_sorted_rows(full_df.filter("ship_name = 'Brisa'"))
        != []
    )
