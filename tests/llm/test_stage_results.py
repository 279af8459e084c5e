"""Tests that an interrupted run resumes from its last stage checkpoint."""

import json

import pytest
from pyspark.errors import PySparkException

from wakeline.llm.stage_results import StageCheckpoints


def finished_before():
    raise AssertionError("A finished stage was computed again.")


def test_recomputes_only_the_incomplete_stage(spark, tmp_path):
    first_run = StageCheckpoints(spark, str(tmp_path), "corpus")
    numbers = first_run.stored("numbers", lambda: spark.range(6))
    with pytest.raises(PySparkException):
        first_run.stored("even", lambda: numbers.filter("assert_true(id < 5) IS NULL"))

    second_run = StageCheckpoints(spark, str(tmp_path), "corpus")
    numbers = second_run.stored("numbers", finished_before)
    assert sorted(
        second_run.stored("even", lambda: numbers.filter("id % 2 = 0")).collect()
    ) == [(0,), (2,), (4,)]
    assert json.loads((tmp_path / "even.json").read_text())["n_rows"] == 3


def test_empty_stage_preserves_columns(spark, tmp_path):
    StageCheckpoints(spark, str(tmp_path), "corpus").stored(
        "numbers", lambda: spark.range(0)
    )
    numbers = StageCheckpoints(spark, str(tmp_path), "corpus").stored(
        "numbers", finished_before
    )
    assert (numbers.columns, numbers.collect()) == (["id"], [])


@pytest.mark.parametrize(
    ("source", "stage"), [("another corpus", "first"), ("corpus", "second")]
)
def test_rejects_checkpoints_from_different_input(spark, tmp_path, source, stage):
    checkpoints = StageCheckpoints(spark, str(tmp_path), "corpus")
    for name in ("first", "second"):
        checkpoints.stored(name, lambda: spark.range(1))
    with pytest.raises(ValueError, match="was made from"):
        StageCheckpoints(spark, str(tmp_path), source).stored(stage, finished_before)
