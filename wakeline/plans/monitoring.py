"""Data quality monitoring for the target, the quarantine table and the source feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics import audits, coverage, feed_health, profiling, quarantine
from wakeline.load.vessels import get_timestamped_reports
from wakeline.plans.inputs import (
    FEED,
    PUBLISHED,
    QUARANTINE,
    UPDATES,
    fixes,
    rejects,
    reports,
)
from wakeline.schemas import FIX_KEY, MEASURES, REPORT_KEY
from wakeline.settings import read_profiles
from wakeline.sources.tables import read_table


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the published and quarantine tables."""
    silver_counts_df, reject_counts_df = (
        read(spark, data_dir).agg(F.count("*").alias("n_rows"))
        for read in (fixes, rejects)
    )
    return _with_table_name(PUBLISHED, silver_counts_df).union(
        _with_table_name(QUARANTINE, reject_counts_df)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in the raw feed and in the published table, whose keys must be unique."""
    raw_counts_df = audits.count_duplicate_keys(reports(spark, data_dir), REPORT_KEY)
    silver_counts_df = audits.count_duplicate_keys(fixes(spark, data_dir), FIX_KEY)
    return _with_table_name(FEED, raw_counts_df).union(
        _with_table_name(PUBLISHED, silver_counts_df)
    )


def target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicate keys and nulls in critical columns for both target tables."""
    silver_audit_df = audits.audit_table(fixes(spark, data_dir), "time_ts")
    reject_audit_df = audits.audit_table(rejects(spark, data_dir), "raw_time")
    return _with_table_name(PUBLISHED, silver_audit_df).union(
        _with_table_name(QUARANTINE, reject_audit_df)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's logged counts with the target to detect lost, overcounted and unlogged writes."""
    run_log_df = read_table(spark, data_dir, "load_runs")
    return audits.reconcile_runs(
        run_log_df, fixes(spark, data_dir), rejects(spark, data_dir)
    )


def reject_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows, affected ships and single-reason rejects by day and reject reason."""
    return quarantine.compute_reason_trend(rejects(spark, data_dir))


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recovered and unrecovered reports per reject reason, with the median time to recovery."""
    return quarantine.compute_recovery_stats(
        rejects(spark, data_dir), fixes(spark, data_dir)
    )


def reject_last_known_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each rejected report to its ship's last valid fix."""
    return quarantine.join_last_known_fixes(
        rejects(spark, data_dir), fixes(spark, data_dir)
    )


def ship_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ship's duplicates, rejects and rows with nulled fields to help identify faulty equipment."""
    return feed_health.build_ship_scorecard(reports(spark, data_dir))


def limits_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each quality limits profile would reject, partially null or accept."""
    profiles = read_profiles(read_table(spark, data_dir, "quality_limits"))
    return feed_health.compare_limits(reports(spark, data_dir), profiles)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys whose rows have conflicting readings."""
    return feed_health.find_conflicting_duplicates(read_table(spark, data_dir, FEED))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ships whose track is split across spelling variants, and suggest a canonical name for each."""
    return feed_health.find_spelling_variants(read_table(spark, data_dir, FEED))


def batch_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's reports by arrival type, such as fresh, late, correction or repeat."""
    return feed_health.count_arrivals_by_type(
        read_table(spark, data_dir, FEED), read_table(spark, data_dir, UPDATES)
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution drift of each batch's measures, using the initial feed as the baseline."""
    baseline_df = read_table(spark, data_dir, FEED)
    updates_df = read_table(spark, data_dir, UPDATES)
    return profiling.compute_distribution_drift(
        baseline_df, updates_df, "batch_no", MEASURES
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes in which a ship sent no reports, valid or invalid."""
    return coverage.find_coverage_gaps(
        get_timestamped_reports(read_table(spark, data_dir, FEED))
    )


def _with_table_name(table: str, metrics_df: DataFrame) -> DataFrame:
    return metrics_df.select(F.lit(table).alias("table_name"), "*")
