"""Test quantile, join, key, pruning, sampling and kernel operators against plain Python."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.sessions import session_conf
from wakeline.operators.joins import BLOCK_ROWS, Lookup, as_of_join, blocked_join
from wakeline.operators.kernels import map_groups
from wakeline.operators.keys import (
    KeyViolationError,
    latest_per_key,
    require_new_unique_keys,
)
from wakeline.operators.pruning import MAX_RANGES, Days
from wakeline.operators.quantiles import exact_quantiles
from wakeline.operators.sampling import sample_exactly
from wakeline.operators.sequences import Sequences
from wakeline.sources.tables import create_literal_df


def test_exact_quantiles_match_numpy(spark, either_size):
    rng = random.Random(2)
    keys = ["long"] * 30_000 + [None] * 101 + ["pair"] * 2 + ["single"]
    rows = [
        (key, rng.gauss(0, 1), rng.choice([0.0, 0.0, None, rng.random()]), None)
        for key in keys
    ]
    df = create_literal_df(
        spark, rows, "key STRING, spread DOUBLE, lumpy DOUBLE, absent DOUBLE"
    )
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1}

    expected = {}
    for key in set(keys):
        for column_index, feature in enumerate(["spread", "lumpy"], start=1):
            if values := [
                row[column_index]
                for row in rows
                if row[0] == key and row[column_index] is not None
            ]:
                expected[key, feature] = pytest.approx(
                    (len(values), *np.quantile(values, [*probabilities.values()]))
                )
    actual = exact_quantiles(
        df, ["key"], ["spread", "lumpy", "absent"], probabilities
    ).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(None, 3, 20), ("a", 0, 10), ("a", 1, 10)]),
        ("left", [(None, 3, 20), ("a", 0, 10), ("a", 1, 10), ("b", 2, None)]),
        ("left_semi", [(None, 3), ("a", 0), ("a", 1)]),
        ("left_anti", [("b", 2)]),
    ],
)
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, either_size, how, expected
):
    df = create_literal_df(
        spark, [("a", 0), ("a", 1), ("b", 2), (None, 3)], "key STRING, id INT"
    )
    lookup_df = create_literal_df(
        spark, [("a", 10), (None, 20), ("c", 30)], "key STRING, value INT"
    )
    assert collect_sorted_rows(Lookup(lookup_df, ["key"]).join(df, how)) == expected


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark):
    with session_conf(spark, {"spark.wakeline.broadcastBytes": "1000"}):
        assert Lookup(
            create_literal_df(spark, [("a",)], "key STRING"), ["key"]
        ).is_small
        assert not Lookup(
            create_literal_df(spark, [("a" * 2000,)], "key STRING"), ["key"]
        ).is_small


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_fact_in_given_direction(
    spark, either_size, forward
):
    fact_times = range(0, 900, 3)
    probe_times = [*range(-5, 910, 7), 30, 30]
    facts_df = create_literal_df(
        spark, [("a", time) for time in fact_times], "key STRING, time INT"
    )
    probes_df = create_literal_df(
        spark,
        [("b", 30), *[("a", time) for time in probe_times]],
        "key STRING, time INT",
    )

    def find_nearest_time(time: int) -> int | None:
        if forward:
            return min(
                (fact_time for fact_time in fact_times if fact_time >= time),
                default=None,
            )
        return max(
            (fact_time for fact_time in fact_times if fact_time <= time), default=None
        )

    joined_df = as_of_join(
        probes_df, facts_df, Sequences(facts_df, ["key"], ["time"]), ["time"], forward
    )
    expected = [
        ("a", time, find_nearest_time(time)) for time in sorted(probe_times)
    ] + [("b", 30, None)]
    assert collect_sorted_rows(joined_df, "key", "time", "match.time") == expected


def test_blocked_join_matches_inner_join(spark):
    hot_key_rows = 3 * BLOCK_ROWS
    members_df = spark.range(hot_key_rows + 2).selectExpr(
        f"int(id < {hot_key_rows}) AS bucket", "id AS member"
    )
    probes_df = create_literal_df(
        spark, [(1, 0), (1, 1), (0, 2), (7, 3)], "bucket INT, probe INT"
    )
    joined_df = blocked_join(members_df, probes_df, ["bucket"], "member")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        members_df.join(probes_df, "bucket")
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = create_literal_df(
        spark,
        [("a", 1, 5), ("a", 2, None), ("b", 1, 7)],
        "key STRING, time INT, value INT",
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], "time")) == [
        ("a", 2, None),
        ("b", 1, 7),
    ]


def test_key_violations_report_first_applicable_reason(spark):
    ddl = "name STRING, time INT"
    key_columns = ["name", "time"]
    existing_df = create_literal_df(spark, [("a", 1), ("z", 9)], ddl)
    batch_df = create_literal_df(
        spark, [("a", 1), ("a", 1), ("b", 1), ("b", 1), ("b", None), ("", 1)], ddl
    )
    with pytest.raises(KeyViolationError) as exc_info:
        require_new_unique_keys(batch_df, existing_df, key_columns)
    assert collect_sorted_rows(exc_info.value.violations) == [
        ("a", 1, "already_published", 2),
        ("b", None, "null_key", 1),
        ("b", 1, "repeated_key", 2),
    ]
    require_new_unique_keys(batch_df.filter("name = ''"), existing_df, key_columns)


def test_day_ranges_split_at_widest_gaps():
    days = [(day, day) for day in (9000, 1, 2, 3, 5, 100, 101)]
    assert Days.covering(days, 9).ranges == ((1, 3), (5, 5), (100, 101), (9000, 9000))
    assert Days.covering(days, 2).ranges == ((1, 101), (9000, 9000))
    assert Days.covering([], 2).ranges == ()


@pytest.mark.parametrize("n_days", [0, 40, MAX_RANGES + 5])
def test_day_pruning_retains_all_rows_on_covered_days(spark, n_days):
    midnights = [datetime(1960, 1, 1) + timedelta(days=3 * n) for n in range(n_days)]
    timestamps = midnights + [
        day + timedelta(days=1, microseconds=-1) for day in midnights
    ]
    df = create_literal_df(
        spark, [(timestamp,) for timestamp in [*timestamps, None]], "at TIMESTAMP_NTZ"
    )
    days = Days.of(df, "at")
    out_of_range_df = create_literal_df(
        spark, [(datetime(1000, 1, 1),), (datetime(9000, 1, 1),)], "at TIMESTAMP_NTZ"
    )
    assert days.select(df.union(out_of_range_df), "at").count() == len(timestamps) + 1


def test_sample_has_exact_size_without_duplicates_or_bias(spark):
    sampled_ids = [
        row.id for row in sample_exactly(spark.range(200_000), 20_000).collect()
    ]
    assert len(set(sampled_ids)) == len(sampled_ids) == 20_000
    assert all(
        abs(n - 2000) < 200
        for n in Counter(row_id // 20_000 for row_id in sampled_ids).values()
    )
    assert sample_exactly(spark.range(5), 9).count() == 5


def test_map_groups_passes_complete_sorted_groups_across_batch_boundaries(spark):
    def collect_group_ids(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "ids": [
                    table["id"][start:end].to_pylist()
                    for start, end in pairwise(bounds)
                ]
            }
        )

    df = spark.range(400).selectExpr(
        "string(floor(sqrt(399 - id))) AS key", "399 - id AS id"
    )
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        groups = collect_sorted_rows(
            map_groups(df, ["key"], ["id"], collect_group_ids, "ids ARRAY<BIGINT>")
        )
    assert groups == [(list(range(n * n, (n + 1) ** 2)),) for n in range(20)]
