"""Test that sliced scans match a sequential loop over each sorted group, regardless of slice boundaries."""

import random
from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import INF, NAN
from wakeline.operators.scans import (
    LastKnown,
    Next,
    NextKnown,
    Previous,
    RunningMax,
    RunningSum,
)
from wakeline.operators.sequences import Sequences
from wakeline.sources.tables import create_literal_df

DDL = "key STRING, time DOUBLE, id INT, value INT"


def run_reference_scan(rows: list[tuple]) -> dict[int, tuple]:
    def sort_key(row: tuple) -> tuple:
        key, time, row_id, _ = row
        return (
            repr(key),
            (2, 0) if time is None else (1, 0) if time != time else (0, time),
            row_id,
        )

    expected = {}
    for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[0]):
        ids, values = zip(*[row[2:] for row in group], strict=True)
        for i, row_id in enumerate(ids):
            preceding, following = (
                [n for n in part if n is not None]
                for part in (values[:i], values[i + 1 :])
            )
            current = [] if values[i] is None else [values[i]]
            expected[row_id] = (
                values[i - 1] if i else None,
                values[i + 1] if i + 1 < len(ids) else None,
                preceding[-1] if preceding else None,
                following[0] if following else None,
                sum(preceding + current),
                sum(current + following),
                max(preceding + current, default=None),
                max(current + following, default=None),
            )
    return expected


def run_spark_scan(df, order_by: list[str], tiebreakers: list[str]) -> dict[int, tuple]:
    scanned_df = Sequences(df, ["key"], order_by).scan(
        df,
        tiebreakers,
        a=Previous("value"),
        b=Next("value"),
        c=LastKnown("value"),
        d=NextKnown("value"),
        e=RunningSum("value"),
        f=RunningSum("value", backward=True),
        g=RunningMax("value"),
        h=RunningMax("value", backward=True),
    )
    return {
        row[0]: row[1:]
        for row in scanned_df.select("id", "a.value", "b.value", *"cdefgh").collect()
    }


@pytest.mark.parametrize(("order", "ties"), [(["time"], ["id"]), (["time", "id"], [])])
def test_scans_match_reference_with_hot_keys_ties_and_missing_times(
    spark, either_size, order, ties
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, None, f"cold {rng.randrange(30)}"]),
            rng.choice([None, NAN, INF, 5.0, 5.0, *[rng.uniform(-9, 9)] * 6]),
            row_id,
            rng.choice([None, None, None, rng.randrange(-50, 50)]),
        )
        for row_id in range(900)
    ]
    assert run_spark_scan(
        create_literal_df(spark, rows, DDL), order, ties
    ) == run_reference_scan(rows)


ROW_STRATEGY = st.tuples(
    st.sampled_from("ab"), st.none() | st.floats(), st.none() | st.integers(-9, 9)
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ROW_STRATEGY, min_size=30))
def test_scans_match_reference_on_arbitrary_rows(spark, as_if_large, generated_rows):
    rows = [
        (key, time, row_id, value)
        for row_id, (key, time, value) in enumerate(generated_rows)
    ]
    assert run_spark_scan(
        create_literal_df(spark, rows, DDL), ["time"], ["id"]
    ) == run_reference_scan(rows)


def test_slice_boundaries_can_be_reused_on_sparse_subset(spark, as_if_large):
    df = spark.range(1000).withColumn("key", F.lit("only"))
    sequences = Sequences(df, ["key"], ["id"])
    selected_ids = [3, 500, 501, 998]
    scanned_df = sequences.scan(
        df.filter(F.col("id").isin(selected_ids)), total=RunningSum("id")
    )
    assert sequences.is_sliced
    assert sorted(row.total for row in scanned_df.collect()) == list(
        accumulate(selected_ids)
    )


def test_runs_are_labelled_across_slices(spark, as_if_large):
    df = spark.range(1000).withColumn("key", F.lit("only"))
    labelled_df = Sequences(df, ["key"], ["id"]).label_runs(
        df, F.col("id").isin(0, 10, 900), ["id"]
    )
    assert dict(labelled_df.groupBy("first.id").count().collect()) == {
        0: 10,
        10: 890,
        900: 100,
    }


def test_hot_key_burst_is_distributed_evenly_across_slices(spark, as_if_large):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key",
        "if(id % 3 = 0 AND id > 30, 500 + id / 1e9, id) AS time",
    )
    sequences = Sequences(df, ["key"], ["time"])
    max_slice_rows = (
        sequences.sliced(df)
        .groupBy(*sequences.partition)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 90_000 / 8 / 2


def test_small_tables_are_not_sliced(spark):
    df = spark.range(1000).withColumn("key", F.lit("only"))
    assert not Sequences(df, ["key"], ["id"]).is_sliced
