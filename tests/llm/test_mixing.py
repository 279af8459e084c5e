"""Test the curriculum against manually computed targets and the integrals of its schedules."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    kept_its_own_columns,
    normalize_rows,
    with_conflicting_columns,
)
from tests.sessions import session_conf
from wakeline.llm.mixing import plan_curriculum, rotating_schedules, training_order
from wakeline.sources.tables import create_literal_df


def corpus(spark, rows):
    doc_rows = [
        (doc_id, n_words if n_words is None else "word\n" * n_words, source)
        for doc_id, n_words, source in rows
    ]
    return create_literal_df(
        spark, doc_rows, "doc_id BIGINT, text STRING, source STRING"
    )


def create_schedules_df(spark, **schedules_by_source):
    return create_literal_df(
        spark,
        list(schedules_by_source.items()),
        "source STRING, schedule ARRAY<DOUBLE>",
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, either_size):
    rows = [
        (1, 100_000, "Z"),
        (2, 1000, "a"),
        (3, 20_000, "b"),
        (4, 0, "c"),
        (None, None, "c"),
        (6, 0, "Z"),
    ]
    rows += [(5, 9500, None), (5, 9500, None)]
    docs = with_conflicting_columns(corpus(spark, rows), "size", "taken")
    plan = plan_curriculum(docs, rotating_schedules([[1], [2], [3]])).collect()
    # With a 140,000-word budget, a and c reach their caps first, then b. Z and null split the remainder 1:2.
    targets = {"Z": 77_000 / 3, "a": 3000, "b": 60_000, "c": 0, None: 154_000 / 3}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row.taken for row in plan if row.source == source) == round(target)
    assert len(plan) == len(rows)
    assert all(row.taken <= 3 * row.size and kept_its_own_columns(row) for row in plan)


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, rng.randint(1, 9), rng.choice("aaabcd")) for doc_id in range(1500)]
    schedules_df = create_schedules_df(spark, a=[2, 0], b=[0, 2], c=[None, -1, 4])
    cdf_by_source = {
        "a": lambda t: 2 * t - t * t,
        "b": lambda t: t * t,
        "c": lambda t: max(2 * t - 1, 0) ** 2,
    }
    order = training_order(plan_curriculum(corpus(spark, rows), schedules_df)).collect()
    assert [row.position for row in order] == sorted(row.position for row in order)
    cumulative_words = Counter()
    for row in order:
        assert cumulative_words[row.source] + row.words / 2 == pytest.approx(
            cdf_by_source[row.source](row.position) * round(row.target)
        )
        cumulative_words[row.source] += row.words
    assert cumulative_words == dict.fromkeys(
        "abc", round(sum(n_words for _, n_words, _ in rows) / 3)
    )
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "3"}
    ):
        repartitioned_order = training_order(
            plan_curriculum(corpus(spark, rows[::-1]).repartition(5), schedules_df)
        ).collect()
    assert normalize_rows(repartitioned_order) == normalize_rows(order)


def test_handles_empty_input_and_null_text(spark):
    uniform_schedules = rotating_schedules([[1]])
    assert (
        training_order(plan_curriculum(corpus(spark, []), uniform_schedules)).collect()
        == []
    )
    assert plan_curriculum(
        corpus(spark, [(1, None, None)]), uniform_schedules
    ).collect() == [(1, None, None, 0, 0, 0, 0, [])]
