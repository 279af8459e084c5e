"""Test target tables, scratch storage, exports and SQL file execution."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparing import collect_sorted_rows
from wakeline.operators.keys import latest_per_key
from wakeline.sources import scratch
from wakeline.sources.export import export_sorted
from wakeline.sources.sql import run_statement, temporary_views
from wakeline.sources.tables import create_literal_df
from wakeline.sources.target import Target

DDL = "key STRING, value INT"


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(
        spark, str(tmp_path / "a target 100%"), {"one": DDL, "two": DDL}
    ).create_if_absent()


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, DDL).coalesce(1)


def append(target: Target, df) -> None:
    run = target.begin()
    run.append("one", df)
    run.commit()


def test_create_if_absent_creates_empty_tables_and_is_idempotent(target, frame):
    assert target.read("one").dtypes == [("key", "string"), ("value", "int")]
    append(target, frame(("a", 1)))
    assert collect_sorted_rows(target.create_if_absent().read("one")) == [("a", 1)]
    assert collect_sorted_rows(target.read("two")) == []


def test_commit_is_atomic_across_tables(target, frame):
    run = target.begin()
    run.append("one", frame(("a", 1)))
    run.append("two", frame(("b", 2)))
    assert (
        target.read("one").count(),
        target.read("two").count(),
        run.read("one").count(),
    ) == (0, 0, 1)
    run.commit({"note": 1}, marks={"seen": 5})
    assert (target.read("one").count(), target.read("two").count()) == (1, 1)
    target.begin().commit()
    assert [run.summary for run in target.history()] == [{"note": 1}, {}]
    assert [run.marks for run in target.history()] == [{"seen": 5}] * 2


def test_second_concurrent_commit_is_rejected(target, frame):
    stale_run = target.begin()
    stale_run.append("one", frame(("late", 1)))
    append(target, frame(("early", 1)))
    with pytest.raises(FileExistsError):
        stale_run.commit()
    assert collect_sorted_rows(target.read("one")) == [("early", 1)]


def test_upsert_rewrites_only_files_with_matching_keys(target, frame):
    append(target, frame(("a", 1), ("b", 1)))
    append(target, frame(("c", 1), (None, 1), ("d", 1)))
    snapshot_df = target.read("one")
    untouched_files = target.read_written_by("one", 1).inputFiles()
    for value in (2, 3):
        run = target.begin()
        run.upsert("one", frame(("c", value), (None, value), ("e", value)), ["key"])
        run.commit()
    assert collect_sorted_rows(target.read("one")) == [
        (None, 3),
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 1),
        ("e", 3),
    ]
    assert set(snapshot_df.inputFiles()) & set(target.read("one").inputFiles()) == set(
        untouched_files
    )
    assert {value for _, value in collect_sorted_rows(snapshot_df)} == {1}


def test_seed_files_are_read_in_place_and_never_modified(spark, tmp_path, frame):
    seed_dir = tmp_path / "seed"
    frame(("a", 1), ("b", 1)).write.parquet(str(seed_dir))
    original_contents = {file: file.read_bytes() for file in seed_dir.iterdir()}
    run = (
        Target(spark, str(tmp_path / "target"), {"one": DDL})
        .create_if_absent({"one": str(seed_dir)})
        .begin()
    )
    run.upsert("one", frame(("a", 2)), ["key"])
    assert collect_sorted_rows(run.read("one")) == [("a", 2), ("b", 1)]
    run.discard("one")
    run.commit()
    assert {file: file.read_bytes() for file in seed_dir.iterdir()} == original_contents


def test_digest_refresh_is_incremental_until_source_table_is_rewritten(target, frame):
    def refresh_and_commit() -> tuple[list[int], list[tuple]]:
        input_counts, run = [], target.begin()

        def aggregate(df):
            input_counts.append(df.count())
            return latest_per_key(df, ["key"], "value")

        digest_df = run.refresh_digest("two", "one", aggregate)
        run.commit()
        return input_counts, collect_sorted_rows(digest_df)

    append(target, frame(("a", 1), ("a", 2), ("a", 3)))
    assert refresh_and_commit() == ([3], [("a", 3)])
    assert refresh_and_commit() == ([], [("a", 3)])
    append(target, frame(("b", 4)))
    assert refresh_and_commit() == ([2], [("a", 3), ("b", 4)])
    run = target.begin()
    run.upsert("one", frame(("c", 3)), ["value"])
    run.commit()
    assert refresh_and_commit() == ([4], [("a", 2), ("b", 4), ("c", 3)])


def test_scratch_storage_is_under_checkpoint_dir(spark, frame):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert checkpoint_dir in scratch.materialize(frame(("a", 1))).inputFiles()[0]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(session)


def test_export_is_globally_sorted_in_filename_order(spark, tmp_path, as_if_large):
    df = spark.range(500).selectExpr("nullif((id * 7919) % 500, 3) AS n")
    numbered_df = export_sorted(df, ["n"], ["n"], str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out").glob("*.parquet"))
    expected = [n for n in range(500) if n != 3] + [None]
    assert len(part_files) > 1
    assert [
        n for part_file in part_files for n in pq.read_table(part_file)["n"].to_pylist()
    ] == expected
    assert collect_sorted_rows(numbered_df) == list(enumerate(expected, start=1))


@pytest.fixture
def statement(tmp_path) -> Path:
    path = tmp_path / "chosen.sql"
    path.write_text(
        "SELECT value FROM IDENTIFIER(:source) WHERE key = :wanted ORDER BY value"
    )
    return path


def test_run_statement_binds_named_parameters(spark, frame, statement):
    sql_injection = "x' OR '1' = '1"
    with temporary_views(
        {"pairs": frame((sql_injection, 2), (sql_injection, 1), ("other", 3))}
    ):
        result_df = run_statement(
            spark, statement, {"wanted": sql_injection}, {"source": "pairs"}
        )
    assert [tuple(row) for row in result_df.collect()] == [(1,), (2,)]


def test_run_statement_binds_positional_parameters(spark, statement):
    statement.write_text("SELECT ? - ?")
    assert collect_sorted_rows(run_statement(spark, statement, [5, 3])) == [(2,)]


@pytest.mark.parametrize("name", ["a; DROP TABLE b", "a.b", "`a`", "1a", "", "a\n"])
def test_table_name_must_be_plain_identifier(spark, statement, name):
    with pytest.raises(ValueError, match="plain SQL identifier"):
        run_statement(spark, statement, {"wanted": "x"}, {"source": name})


def test_temporary_views_are_dropped_on_failure_and_never_replace_existing_views(
    spark, frame
):
    with temporary_views({"taken": frame()}):
        with pytest.raises(AnalysisException), temporary_views(
            {"mine": frame(), "taken": frame()}
        ):
            pass
        assert (
            spark.catalog.tableExists("mine"),
            spark.catalog.tableExists("taken"),
        ) == (False, True)
    with pytest.raises(AnalysisException), temporary_views({"mine": frame()}):
        spark.sql("SELECT absent FROM mine")
    assert not spark.catalog.tableExists("mine")
