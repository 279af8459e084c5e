"""Jobs that publish to a target and maintain its tables.

Jobs with a `target` parameter modify the target at that location in place. If it is omitted, they use a temporary copy.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.audits import reconcile_runs
from wakeline.analytics.daily_totals import (
    SHIP_DAYS,
    build_daily_change_report,
    sync_with_target,
    open_daily_totals,
    refresh_daily_totals,
)
from wakeline.analytics.quarantine import deduplicate_rejects
from wakeline.functions.times import from_epoch_seconds, is_usable_time
from wakeline.load import stages
from wakeline.load.feed import REJECTS, SILVER
from wakeline.load.maintenance import (
    merge_corrections,
    try_append_batch,
    repair_motion,
    roll_back,
)
from wakeline.load.runner import get_or_create_target, publish, quarantine, run_load
from wakeline.load.vessels import normalize_reports, vessel_feed
from wakeline.operators.pruning import Days
from wakeline.plans.inputs import (
    PUBLISHED,
    UPDATES,
    create_empty_target,
    get_or_seed_target,
    fixes,
    rejects,
    reports,
)
from wakeline.schemas import FIX_COLUMNS, FIX_KEY, MEASURES, MOTION
from wakeline.sources.scratch import materialize, create_scratch_folder
from wakeline.sources.tables import read_table, create_literal_df, table_location

REPLAY_TIMESTAMP = datetime(2024, 4, 2)


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a target with only the published fixes, reopen it and return each table's row count.

    The missing quarantine table is created empty, and reopening the target leaves both tables unchanged.
    """
    feed = vessel_feed()
    location = create_scratch_folder(spark, "target")
    get_or_create_target(
        spark, location, feed, seed={SILVER: table_location(data_dir, PUBLISHED)}
    )
    target = get_or_create_target(spark, location, feed)
    silver_counts_df, reject_counts_df = (
        target.read(table).select(
            F.lit(table).alias("table_name"), F.count("*").alias("n_rows")
        )
        for table in (SILVER, REJECTS)
    )
    return silver_counts_df.union(reject_counts_df)


def dedup_publish_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the publish batch for the updates, deduplicated to one enriched row per ship and microsecond."""
    return stages.dry_run(reports(spark, data_dir, UPDATES), vessel_feed())


def anti_join_publish_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the publish batch for the raw feed, excluding keys that are already published."""
    return _build_publish_batch(reports(spark, data_dir), fixes(spark, data_dir))[0]


def publish_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw feed's new fixes and return the published table. Existing rows are unchanged."""
    feed = vessel_feed()
    target = get_or_seed_target(spark, data_dir, feed)
    run = target.begin()
    batch_df, existing_keys_df = _build_publish_batch(
        reports(spark, data_dir), run.read(SILVER)
    )
    publish(run, batch_df, feed, existing_keys_df)
    run.commit()
    return target.read(SILVER).select(*FIX_COLUMNS)


def publish_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rejected updates and return the quarantine table. It has no unique key, so duplicates are kept."""
    feed = vessel_feed()
    target = get_or_seed_target(spark, data_dir, feed)
    delta_df, tracks = stages.deduplicate_reports(
        reports(spark, data_dir, UPDATES), feed
    )
    run = target.begin()
    quarantine(run, stages.validate(delta_df, feed, tracks).filter("rejected"), feed)
    run.commit()
    return target.read(REJECTS).select("ship_name", "raw_time", *MEASURES, "dq_reason")


def audit_stamp(
    spark: SparkSession, data_dir: str, run_timestamp: datetime = REPLAY_TIMESTAMP
) -> DataFrame:
    """Load the updates as of `run_timestamp` and count the rows per audit timestamp in both output tables."""
    feed = vessel_feed()
    target = create_empty_target(spark, feed)
    run_load(reports(spark, data_dir, UPDATES), target, feed, stamp=run_timestamp)
    silver_df = target.read(SILVER).select(
        F.lit(SILVER).alias("table_name"), "elt_published_at"
    )
    timestamps_df = silver_df.union(
        target.read(REJECTS).select(F.lit(REJECTS), "elt_rejected_at")
    )
    return (
        timestamps_df.groupBy(*timestamps_df.columns)
        .count()
        .toDF("table_name", "written_at", "n_rows")
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append the raw feed without deduplication or validation, and return the key constraint violations."""
    time_ts = F.when(is_usable_time("time"), from_epoch_seconds("time"))
    batch_df = normalize_reports(reports(spark, data_dir)).withColumn(
        "time_ts", time_ts
    )
    feed = vessel_feed()
    return try_append_batch(batch_df, get_or_seed_target(spark, data_dir, feed), feed)


def feature_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recompute derived columns left stale by late-arriving reports, and return the updated rows."""
    return repair_motion(
        get_or_seed_target(spark, data_dir, vessel_feed(), target)
    ).select(*FIX_KEY, *MOTION)


def corrections_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the raw feed into the published table, and return the inserted and updated rows."""
    feed = vessel_feed()
    merge_result = merge_corrections(
        reports(spark, data_dir),
        get_or_seed_target(spark, data_dir, feed, target),
        feed,
    )
    inserted_df = merge_result.inserted.select(
        *FIX_KEY, F.lit("insert").alias("action"), *MEASURES
    )
    return inserted_df.union(
        merge_result.updated.select(*FIX_KEY, F.lit("update"), *MEASURES)
    )


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the per-ship daily summary with the latest publish date's fixes, and return it with change actions."""
    silver_df = fixes(spark, data_dir)
    latest_publish_date = silver_df.agg(
        F.to_date(F.max("elt_published_at")).cast("string")
    ).first()[0]
    cutoff = F.lit(latest_publish_date).cast("timestamp_ntz")
    daily_totals = open_daily_totals(spark, create_scratch_folder(spark, "summary"))
    refresh_daily_totals(
        daily_totals, silver_df.filter(F.col("elt_published_at") < cutoff)
    )
    before_df = daily_totals.read(SHIP_DAYS)
    refresh_daily_totals(
        daily_totals,
        silver_df,
        Days.of(silver_df.filter(F.col("elt_published_at") >= cutoff), "time_ts"),
    )
    return build_daily_change_report(before_df, daily_totals.read(SHIP_DAYS))


def correction_cycle(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    summary: str | None = None,
) -> DataFrame:
    """Upsert the raw feed as corrections, repair motion columns and return the daily summary with change actions."""
    feed = vessel_feed()
    vessel_target = get_or_seed_target(spark, data_dir, feed, target)
    daily_totals = open_daily_totals(
        spark, summary or create_scratch_folder(spark, "summary")
    )
    sync_with_target(daily_totals, vessel_target)
    before_df = daily_totals.read(SHIP_DAYS)
    merge_corrections(reports(spark, data_dir), vessel_target, feed)
    repair_motion(vessel_target)
    sync_with_target(daily_totals, vessel_target)
    return build_daily_change_report(before_df, daily_totals.read(SHIP_DAYS))


def run_rollback(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[datetime] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Roll back the runs with the timestamps in `runs` (by default, all unlogged runs) and return the changes."""
    vessel_target = get_or_seed_target(spark, data_dir, vessel_feed(), target)
    if runs is None:
        run_log_df = read_table(spark, data_dir, "load_runs")
        runs_df = reconcile_runs(
            run_log_df, fixes(spark, data_dir), rejects(spark, data_dir)
        ).filter("status = 'unlogged'")
    else:
        runs_df = create_literal_df(
            spark, [(run_timestamp,) for run_timestamp in runs], "run_at TIMESTAMP_NTZ"
        )
    rollback_result = roll_back(vessel_target, runs_df)
    fix_exprs = [*FIX_KEY, "elt_published_at AS run_at"]
    deleted_df = rollback_result.deleted_fixes.selectExpr(
        "'delete_fix' AS action", *fix_exprs
    ).union(
        rollback_result.deleted_rejects.selectExpr(
            "'delete_reject'", "ship_name", "NULL", "elt_rejected_at"
        )
    )
    repaired_df = rollback_result.repaired.selectExpr(
        "'repair' AS action", *fix_exprs, *MOTION
    )
    return repaired_df.unionByName(deleted_df, allowMissingColumns=True)


def rejects_compaction(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the quarantined rows with their rejection history, then write the result and read it back."""
    return materialize(deduplicate_rejects(rejects(spark, data_dir)), location)


def _build_publish_batch(
    source_df: DataFrame, silver_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the initial-load batch excluding keys already in `silver_df`, along with those existing keys."""
    feed = vessel_feed()
    existing_keys_df = stages.build_existing_key_set(
        stages.normalize_entity(source_df, feed), silver_df, feed
    ).hinted
    return (
        stages.exclude_existing_keys(
            stages.dry_run(source_df, feed), existing_keys_df, feed
        ),
        existing_keys_df,
    )
