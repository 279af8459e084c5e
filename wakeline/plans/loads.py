"""End-to-end load jobs: initial and incremental loads, reruns, full refreshes and failure recovery."""

import json
from contextlib import suppress
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.audits import count_duplicate_keys
from wakeline.analytics.review import audit_and_profile, newest_rows, read_stored_tables
from wakeline.load.events import event_feed
from wakeline.load.feed import REJECTS, SILVER
from wakeline.load.job import run_job
from wakeline.load.retries import simulate_reruns
from wakeline.load.runner import LoadSummary, get_or_create_target, run_load
from wakeline.load.vessels import vessel_feed
from wakeline.plans.inputs import (
    FEED,
    UPDATES,
    create_empty_target,
    get_or_seed_target,
    reports,
)
from wakeline.schemas import FIX_COLUMNS, FIX_KEY, MEASURES
from wakeline.settings import STANDARD_LIMITS, Limits, read_profiles
from wakeline.sources import files
from wakeline.sources.scratch import materialize, create_scratch_folder
from wakeline.sources.tables import read_table, table_location
from wakeline.sources.target import Target

COUNT_COLUMNS = ("delta_rows", "clean_rows", "rejected_rows", "published_rows")
RUNBOOK_SOURCES = (FEED, UPDATES, UPDATES)


class SimulatedFailure(Exception):
    """Raised deliberately mid-run to test failure recovery."""


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, validate, enrich and publish the raw feed into an empty target."""
    return _run_initial_load(reports(spark, data_dir)).read(SILVER).select(*FIX_COLUMNS)


def full_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined by an initial load, each with all of its reject reasons."""
    rejects_df = _run_initial_load(reports(spark, data_dir)).read(REJECTS)
    return rejects_df.select("ship_name", "raw_time", *MEASURES, "dq_reason")


def text_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of a feed with numbers stored as strings. Unparseable values are treated as missing."""
    return (
        _run_initial_load(reports(spark, data_dir, "position_text"))
        .read(SILVER)
        .select(*FIX_COLUMNS)
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed into a seeded target, continuing each ship's track, and return the appended fixes."""
    feed = vessel_feed()
    target = get_or_seed_target(spark, data_dir, feed)
    summary = run_load(reports(spark, data_dir), target, feed)
    return target.read_written_by(SILVER, summary.run_no).select(*FIX_COLUMNS)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a seeded target from both raw feeds, so late-arriving reports are processed in event-time order."""
    feed = vessel_feed()
    target = get_or_seed_target(spark, data_dir, feed)
    source_df = reports(spark, data_dir).union(reports(spark, data_dir, UPDATES))
    run_load(source_df, target, feed, full_refresh=True)
    return target.read(SILVER).select(*FIX_COLUMNS)


def generic_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same load pipeline on a different time series: user events."""
    feed = event_feed()
    target = create_empty_target(spark, feed)
    run_load(read_table(spark, data_dir, "events"), target, feed)
    columns = ["user_id", "ts", "event_id", "event_type", "value", *feed.features]
    return target.read(SILVER).select(*columns)


def configured_load(
    spark: SparkSession, data_dir: str, profile: str = "merchant"
) -> DataFrame:
    """Load the updates through the job entry point, using the named quality limits profile."""
    profiles_df = read_table(spark, data_dir, "quality_limits").filter(
        F.col("profile_name") == profile
    )
    limits = dict(read_profiles(profiles_df)).get(profile, Limits())
    job_result = run_job(
        spark,
        _write_settings_file(spark, data_dir, limits),
        table_location(data_dir, UPDATES),
    )
    target = get_or_create_target(spark, job_result["target"], vessel_feed(limits))
    return target.read(SILVER).select(*FIX_COLUMNS)


def source_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of a run that overrides its configured source with the updates."""
    settings_file = _write_settings_file(spark, data_dir, STANDARD_LIMITS)
    job_result = run_job(spark, settings_file, table_location(data_dir, UPDATES))
    return spark.range(1).select(
        *[F.lit(job_result[name]).cast("long").alias(name) for name in COUNT_COLUMNS]
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts that an incremental load of the raw feed records in its target."""
    feed = vessel_feed()
    target = get_or_seed_target(spark, data_dir, feed)
    run_load(reports(spark, data_dir), target, feed)
    return _build_summary_row(spark, LoadSummary(**target.latest().summary)).drop(
        "lookback_rows"
    )


def load_runbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load, an incremental load and a rerun, and return each run's counts and audit metrics."""
    audit_df = _run_runbook_loads(spark, data_dir, remember_rejects=False)
    return audit_df.select(
        "run_no", *COUNT_COLUMNS, "target_rows", "reject_table_rows", "duplicate_keys"
    )


def idempotent_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three runbook loads, skipping previously rejected rows so that the rerun is a no-op."""
    return _run_runbook_loads(spark, data_dir, remember_rejects=True).select(
        "run_no",
        "delta_rows",
        "rejected_rows",
        "appended_rows",
        "target_rows",
        "reject_table_rows",
    )


def loaded_target_review(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load both raw feeds in sequence, auditing and profiling all target tables after each run.

    Each run also writes a preview of the latest rows to `previews` under the target location.
    """
    feed, review_dfs = vessel_feed(), []
    target = get_or_create_target(
        spark, location or create_scratch_folder(spark, "target"), feed
    )
    for source in (FEED, UPDATES):
        summary = run_load(reports(spark, data_dir, source), target, feed)
        tables = read_stored_tables(target)
        materialize(
            newest_rows(tables), f"{target.location}/previews/run_no={summary.run_no}"
        )
        review_df = audit_and_profile(tables)
        lookback_rows = F.lit(summary.lookback_rows).cast("long").alias("lookback_rows")
        key_cols = review_df.columns[:2]
        metric_cols = review_df.columns[2:]
        review_dfs.append(
            review_df.select(
                F.lit(summary.run_no).alias("run_no"),
                *key_cols,
                lookback_rows,
                *metric_cols,
            )
        )
    return reduce(DataFrame.union, review_dfs)


def atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the updates in a single commit and count the rows appended to each table."""
    feed = vessel_feed()
    target = get_or_seed_target(spark, data_dir, feed)
    run_no = run_load(reports(spark, data_dir, UPDATES), target, feed).run_no
    silver_counts_df, reject_counts_df = (
        _count_rows_and_ships(target.read_written_by(table, run_no), table)
        for table in (SILVER, REJECTS)
    )
    return silver_counts_df.union(reject_counts_df)


def atomic_publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts visible to readers before a run, after a simulated mid-run failure and after a restart."""

    def fail_between_writes(stage: str, _: int) -> None:
        if stage == "quarantined":
            raise SimulatedFailure

    def get_committed_counts(stage: str) -> list[DataFrame]:
        target = get_or_create_target(spark, location, feed)
        count_dfs = [
            _count_rows_and_ships(target.read(table), table)
            for table in (SILVER, REJECTS)
        ]
        return [df.select(F.lit(stage).alias("stage"), "*") for df in count_dfs]

    feed = vessel_feed()
    updates_df = reports(spark, data_dir, UPDATES)
    location = get_or_seed_target(spark, data_dir, feed).location
    stage_count_dfs = get_committed_counts("before")
    with suppress(SimulatedFailure):
        run_load(
            updates_df,
            get_or_create_target(spark, location, feed),
            feed,
            on_stage=fail_between_writes,
        )
    stage_count_dfs += get_committed_counts("stopped")
    run_load(updates_df, get_or_create_target(spark, location, feed), feed)
    return reduce(DataFrame.union, stage_count_dfs + get_committed_counts("restarted"))


def reject_retry_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initially rejected reports that would be published by rerunning the load until it converges."""
    source_df = reports(spark, data_dir)
    recovered_df = simulate_reruns(
        source_df, _run_initial_load(source_df).read(SILVER), vessel_feed()
    )
    return recovered_df.select(*FIX_KEY, "run_no", *MEASURES)


def _run_initial_load(source_df: DataFrame) -> Target:
    feed = vessel_feed()
    target = create_empty_target(source_df.sparkSession, feed)
    run_load(source_df, target, feed)
    return target


def _write_settings_file(spark: SparkSession, data_dir: str, limits: Limits) -> str:
    """Write settings for loading the raw feed into a new target in the same directory, and return the file path."""
    settings_path = f"{create_scratch_folder(spark, 'job')}/settings.json"
    source_path = files.qualify_path(spark, table_location(data_dir, FEED))
    settings = {"source": source_path, "target": "target", "limits": asdict(limits)}
    files.create_text(spark, settings_path, json.dumps(settings))
    return settings_path


def _run_runbook_loads(
    spark: SparkSession, data_dir: str, remember_rejects: bool
) -> DataFrame:
    feed = vessel_feed()
    location = create_scratch_folder(spark, "target")
    audit_dfs = []
    for source in RUNBOOK_SOURCES:
        target = get_or_create_target(spark, location, feed)
        summary = run_load(
            reports(spark, data_dir, source),
            target,
            feed,
            remember_rejects=remember_rejects,
        )
        silver_df = target.read(SILVER)
        audit_cols = {
            "target_rows": silver_df.groupBy().count().scalar(),
            "reject_table_rows": target.read(REJECTS).groupBy().count().scalar(),
            "duplicate_keys": count_duplicate_keys(silver_df, FIX_KEY).scalar(),
        }
        audit_dfs.append(_build_summary_row(spark, summary).withColumns(audit_cols))
    return reduce(DataFrame.union, audit_dfs)


def _build_summary_row(spark: SparkSession, summary: LoadSummary) -> DataFrame:
    count_cols = [
        F.lit(count).cast("long").alias(name) for name, count in asdict(summary).items()
    ]
    return (
        spark.range(1).select(*count_cols).withColumn("run_no", F.lit(summary.run_no))
    )


def _count_rows_and_ships(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.count_distinct("ship_name").alias("n_ships"),
    )
