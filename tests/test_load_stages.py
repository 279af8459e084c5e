"""Unit tests for the individual load stages."""

import math

import pytest

from tests.building import (
    EPOCH,
    INF,
    NAN,
    START,
    fix,
    create_fixes_df,
    report,
    create_reports_df,
)
from tests.comparing import assert_same_table, collect_sorted_rows
from wakeline.load import stages
from wakeline.load.vessels import vessel_feed
from wakeline.operators.rules import split_rejected
from wakeline.plans.inputs import reports
from wakeline.schemas import FIX_COLUMNS, MOTION, REPORT_COLUMNS
from wakeline.settings import STANDARD_LIMITS, Limits

MILES_PER_DEGREE = 3440.065 * math.pi / 180
T0 = (START - EPOCH).total_seconds()


def run_validation(spark, *rows, limits=STANDARD_LIMITS):
    feed = vessel_feed(limits)
    normalized_df = stages.normalize_entity(create_reports_df(spark, *rows), feed)
    return stages.validate(
        normalized_df, feed, stages.build_tracks_with_duplicates(normalized_df, feed)
    )


def collect_validation_results(spark, *rows, limits=STANDARD_LIMITS) -> list[tuple]:
    validated_df = run_validation(spark, *rows, limits=limits)
    return [
        row[1:]
        for row in collect_sorted_rows(validated_df, "time", "dq_reason", "rejected")
    ]


def best(spark, *rows) -> list[tuple]:
    feed = vessel_feed()
    deduplicated_df, _ = stages.deduplicate_reports(
        create_reports_df(spark, *rows), feed
    )
    return collect_sorted_rows(deduplicated_df.select(*stages.raw_report_columns(feed)))


def collect_motion_metrics(spark, batch_rows, published_rows=()) -> list[tuple]:
    feed = vessel_feed()
    valid_df, tracks = stages.get_valid_reports(
        create_reports_df(spark, *batch_rows), feed
    )
    lookback = stages.build_lookback(
        stages.get_latest_published(create_fixes_df(spark, *published_rows), feed), feed
    )
    return collect_sorted_rows(
        stages.enrich(valid_df, feed, tracks, lookback), "time", *MOTION
    )


def test_invalid_speed_is_nulled_but_invalid_position_or_name_is_rejected(spark):
    validated_df = run_validation(
        spark, report(1, sog=250), report(2, "Brisa", lat=None), report(3, "")
    )
    valid_df, rejected_df = split_rejected(validated_df, REPORT_COLUMNS)
    assert collect_sorted_rows(valid_df) == [report(1, sog=None)]
    assert collect_sorted_rows(rejected_df, "time", "dq_reason") == [
        (2, "lat_missing"),
        (3, "ship_name_missing"),
    ]


def test_both_outputs_keep_their_columns_when_empty(spark):
    valid_df, rejected_df = split_rejected(run_validation(spark), REPORT_COLUMNS)
    assert (valid_df.columns, valid_df.count()) == ([*REPORT_COLUMNS], 0)
    assert (rejected_df.columns, rejected_df.count()) == (
        [*REPORT_COLUMNS, "dq_reason"],
        0,
    )


@pytest.mark.parametrize(
    ("faulty", "reason", "rejected"),
    [
        (report(1, ship=None), "ship_name_missing", True),
        (report(1, ship="\u3000\t"), "ship_name_missing", True),
        (report(None), "time_missing", True),
        (report(0), "time_non_positive", True),
        (report(1e18), "time_out_of_range", True),
        (report(INF, sog=-1), "sog_out_of_range;time_out_of_range", True),
        (report(1, lat=NAN), "lat_missing", True),
        (report(1, lat=-90.5), "lat_out_of_range", True),
        (report(1, lon=None), "lon_missing", True),
        (report(1, lat=0, lon=0), "gps_zero_coordinates", True),
        (report(1, sog=NAN, cog=511), "sog_missing;cog_out_of_range", False),
        (
            report(1, lat=None, lon=181, cog=None),
            "lat_missing;lon_out_of_range;cog_missing",
            True,
        ),
    ],
)
def test_dq_reason_lists_all_violated_rules_in_order(spark, faulty, reason, rejected):
    assert collect_validation_results(spark, faulty) == [(reason, rejected)]


def test_boundary_values_pass_validation(spark):
    rows = [
        report(1, lat=90, lon=-180),
        report(2, lat=-90, lon=180, sog=48),
        report(3, lat=0, cog=360),
    ]
    assert collect_validation_results(spark, *rows) == [("", False)] * 3


def test_limits_are_configurable(spark):
    results = collect_validation_results(
        spark, report(1, sog=58), report(2, sog=61), limits=Limits(max_sog_diff=2)
    )
    assert results == [("", False), ("sog_out_of_range;sog_extreme_diff", True)]


def test_duplicate_timestamp_is_rejected_even_with_padded_name(spark):
    validated_df = run_validation(
        spark, report(100, "Alba ", lat=1), report(100, "Alba", lat=2)
    )
    assert collect_sorted_rows(validated_df, "lat", "dq_reason") == [
        (1, "time_not_increasing"),
        (2, ""),
    ]


def test_speed_spike_also_rejects_next_report(spark):
    assert collect_validation_results(
        spark, report(1), report(2, sog=250), report(3, sog=9), report(4)
    ) == [
        ("", False),
        ("sog_out_of_range;sog_extreme_diff", True),
        ("sog_extreme_diff", True),
        ("", False),
    ]


def test_speed_jump_is_not_flagged_across_missing_speeds_or_names(spark):
    results = collect_validation_results(
        spark, report(1), report(2, sog=None), report(3, sog=60)
    )
    assert results == [("", False), ("sog_missing", False), ("", False)]
    assert (
        collect_validation_results(spark, report(1, ""), report(1, " ", sog=90))
        == [("ship_name_missing", True)] * 2
    )


def test_deduplication_prioritizes_latitude_over_all_other_measures(spark):
    only_lat = report(1, lon=None, sog=None, cog=None)
    assert best(spark, report(1, lat=None), only_lat) == [only_lat]


def test_deduplication_breaks_completeness_ties_by_value(spark):
    assert best(spark, report(2, sog=600), report(2, sog=11), report(2, sog=NAN)) == [
        report(2, sog=11)
    ]


def test_deduplication_groups_null_times_and_keeps_padded_names_distinct(spark):
    rows = [report(None), report(None, lat=11), report(1), report(1, "Alba ")]
    assert best(spark, *rows) == [report(None), report(1), report(1, "Alba ")]


def test_only_reports_with_unpublished_keys_are_extracted(spark):
    feed = vessel_feed()
    silver_df = create_fixes_df(spark, fix(1))
    published_rows = [report(T0 + 1), report(math.nextafter(T0 + 1, INF))]
    new_rows = [report(T0 + 1, " Alba"), report(None), report(1e18)]
    normalized_df = stages.normalize_entity(
        create_reports_df(spark, *published_rows, *new_rows), feed
    )
    assert (
        collect_sorted_rows(
            stages.filter_unpublished(normalized_df, silver_df, feed).select(
                *stages.raw_report_columns(feed)
            )
        )
        == new_rows
    )
    assert (
        stages.filter_unpublished(
            normalized_df, silver_df, feed, as_reported=False
        ).count()
        == 2
    )


def test_features_continue_from_the_lookback(spark):
    batch_rows = [
        report(T0 + 2, lat=0, lon=1, sog=12, cog=10),
        report(T0 + 3, lat=0, lon=2, sog=13, cog=None),
    ]
    assert collect_motion_metrics(
        spark, batch_rows, [fix(1, lat=0.0, lon=0.0, sog=10.0, cog=350.0)]
    ) == [
        (T0 + 2, 20, 2, pytest.approx(MILES_PER_DEGREE)),
        (T0 + 3, None, 1, pytest.approx(MILES_PER_DEGREE)),
    ]


def test_features_skip_rejected_reports_but_not_nulled_fields(spark):
    batch_rows = [
        report(1),
        report(2, lat=None, sog=20),
        report(3, sog=9),
        report(4, sog=None),
        report(5),
    ]
    assert [row[2] for row in collect_motion_metrics(spark, batch_rows)] == [
        None,
        1,
        None,
        None,
    ]


def test_late_report_has_no_published_predecessor(spark):
    batch_rows = [report(T0 + 15, sog=1), report(T0 + 25, sog=9)]
    published_rows = [fix(10), fix(20, sog=5.0)]
    assert collect_motion_metrics(spark, batch_rows, published_rows) == [
        (T0 + 15, None, None, None),
        (T0 + 25, 0, 4, 0),
    ]


def test_lookback_takes_precedence_over_report_with_same_timestamp(spark):
    batch_rows = [report(T0 + 20, " Alba", sog=1), report(T0 + 25, sog=9)]
    assert collect_motion_metrics(spark, batch_rows, [fix(20, sog=5.0)]) == [
        (T0 + 25, 0, 4, 0)
    ]


def test_earliest_report_within_same_microsecond_is_published(spark):
    reports_df = create_reports_df(
        spark, report(1.0000002, lat=2), report(1.0000001, lat=1)
    )
    assert collect_sorted_rows(stages.dry_run(reports_df, vessel_feed()), "lat") == [
        (1,)
    ]


def test_output_is_invariant_to_row_order_partitioning_and_exact_duplicates(
    spark, small_dir
):
    feed = vessel_feed()
    source_df = reports(spark, small_dir)
    shuffled_df = (
        source_df.union(source_df).repartition(5, "cog").sortWithinPartitions("lon")
    )
    assert_same_table(
        stages.dry_run(shuffled_df, feed).toArrow(),
        stages.dry_run(source_df, feed).toArrow(),
    )


def test_incremental_enrichment_matches_single_batch(spark):
    feed = vessel_feed()
    rows = [
        report(T0 + n, f"Ship {n % 3}", lat=10 + n / 7, sog=n % 11, cog=37 * n % 360)
        for n in range(60)
    ]
    first_batch_df = stages.dry_run(create_reports_df(spark, *rows[:25]), feed)
    valid_df, tracks = stages.get_valid_reports(
        create_reports_df(spark, *rows[25:]), feed
    )
    lookback = stages.build_lookback(
        stages.get_latest_published(first_batch_df, feed), feed
    )
    second_batch_df = stages.to_published_rows(
        stages.enrich(valid_df, feed, tracks, lookback), feed
    )
    expected_df = stages.dry_run(create_reports_df(spark, *rows), feed)
    assert collect_sorted_rows(
        first_batch_df.union(second_batch_df), *FIX_COLUMNS
    ) == collect_sorted_rows(expected_df, *FIX_COLUMNS)
