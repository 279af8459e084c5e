"""Tests that sketches and samples agree with exact results within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import floor

import numpy as np
import pytest

from tests.building import fix, create_fixes_df
from tests.comparing import collect_sorted_rows
from wakeline.analytics.traffic import estimate_distinct_ships
from wakeline.plans import exploration
from wakeline.plans.inputs import FEED, PUBLISHED, QUARANTINE, UPDATES, fixes, reports
from wakeline.sources.tables import read_table


def assert_rank_close(
    values: np.ndarray, estimate: float, quantile: float, relative_error: float
) -> None:
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_percentiles(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    reports_pdf = reports(spark, data_dir).toPandas()
    estimates = exploration.approx_column_quantiles(spark, data_dir).collect()
    assert len(estimates) == 35
    for row in estimates:
        values = reports_pdf[row.column_name][np.isfinite(reports_pdf[row.column_name])]
        assert row.n_values == len(values)
        assert_rank_close(values, row.estimate, row.pct / 100, 0.001)


def test_approximate_iqr_fences(spark, medium_dir):
    values = (
        fixes(spark, medium_dir)
        .toPandas()
        .melt("ship_name", exploration.SPEED_AND_MOTION)
        .dropna()
    )
    groups = dict(list(values.groupby(["ship_name", "variable"])["value"]))
    estimates = exploration.approx_iqr_fences(spark, medium_dir).collect()
    assert {row[:2]: row.n_values for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for row in estimates:
        assert_rank_close(groups[row[:2]], row.q1, 0.25, 0.005)
        assert_rank_close(groups[row[:2]], row.q3, 0.75, 0.005)
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)


def test_distinct_ships_per_day_and_trailing_week(spark, small_dir):
    dense_fixes = [
        fix(86400 * day, f"Ship {n + 1000 * day}")
        for day in (0, 1, 6, 7, 20)
        for n in range(5000)
    ]
    fixes_df = fixes(spark, small_dir).union(
        create_fixes_df(spark, *dense_fixes, fix(0, "", lat=-50.5))
    )
    ships, n_fixes = defaultdict(set), Counter()
    for ship, time, lat, lon in collect_sorted_rows(
        fixes_df, "ship_name", "time_ts", "lat", "lon"
    ):
        ships[floor(lat), floor(lon), time.date()].add(ship)
        n_fixes[floor(lat), floor(lon), time.date()] += 1

    estimates = estimate_distinct_ships(fixes_df).collect()
    assert {row[:3]: row.n_fixes for row in estimates} == n_fixes
    for y, x, day, _, day_estimate, week_estimate in estimates:
        week_ships = set().union(
            *[ships[y, x, day - timedelta(days=offset)] for offset in range(7)]
        )
        assert (day_estimate, week_estimate) == pytest.approx(
            (len(ships[y, x, day]), len(week_ships)), rel=0.05
        )


def test_samples_each_table_without_replacement(spark, small_dir):
    full_df = exploration.sample_rows(spark, small_dir)
    sample_df = exploration.sample_rows(spark, small_dir, 500)
    tables = [FEED, UPDATES, PUBLISHED, QUARANTINE]
    row_counts = sorted(
        (name, read_table(spark, small_dir, name).count()) for name in tables
    )
    assert collect_sorted_rows(full_df.groupBy("table_name").count()) == row_counts
    assert collect_sorted_rows(sample_df.groupBy("table_name").count()) == [
        (name, min(n, 500)) for name, n in row_counts
    ]
    assert sample_df.exceptAll(full_df).count() == 0
