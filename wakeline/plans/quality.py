"""Data quality queries on raw rows: full validation results and violations of individual rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.values import any_true, nan_to_null
from wakeline.load import stages
from wakeline.load.feed import Feed
from wakeline.load.vessels import cast_reports, vessel_feed
from wakeline.operators.rules import apply_rules, split_rejected
from wakeline.plans.inputs import FEED, UPDATES, reports
from wakeline.schemas import MEASURES, REPORT_COLUMNS, REPORT_KEY
from wakeline.settings import STANDARD_LIMITS, Limits
from wakeline.sources.tables import read_table, with_row_index


def quality_gate(
    spark: SparkSession, data_dir: str, limits: Limits = STANDARD_LIMITS
) -> DataFrame:
    """Clean and validate all raw rows, nulling invalid fields and adding reason codes and a rejected flag."""
    return _read_validated_reports(spark, data_dir, FEED, limits).select(
        *REPORT_COLUMNS, "dq_reason", "rejected"
    )


def split_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of valid and rejected updates, labeled by the `output` column."""
    valid_df, rejected_df = split_rejected(
        _read_validated_reports(spark, data_dir, UPDATES), REPORT_COLUMNS
    )
    return valid_df.withColumn("output", F.lit("clean")).unionByName(
        rejected_df.withColumn("output", F.lit("rejects")), allowMissingColumns=True
    )


def clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that pass validation, dropping any extra source columns."""
    valid_df, _ = split_rejected(
        _read_validated_reports(spark, data_dir, UPDATES), REPORT_COLUMNS
    )
    return valid_df


def reason_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of rule codes in the raw feed."""
    validated_df = _read_validated_reports(spark, data_dir, FEED)
    return validated_df.groupBy("dq_reason", "rejected").agg(
        F.count("*").alias("n_rows")
    )


def blanked_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with invalid speed and course values set to null, plus the reason codes."""
    feed = vessel_feed()
    cleaned_df = stages.clean_measures(
        _read_identified_reports(spark, data_dir, FEED, feed), feed
    )
    nullifying_rules = [rule for rule in feed.rules if rule.blanks]
    return apply_rules(cleaned_df, nullifying_rules).select(
        *REPORT_COLUMNS, "dq_reason"
    )


def missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each null or NaN measure in the raw rows and add an overall `any_missing` flag."""
    missing_flags = {f"{name}_missing": nan_to_null(name).isNull() for name in MEASURES}
    flagged_df = reports(spark, data_dir).withColumns(missing_flags)
    return flagged_df.select(
        *REPORT_KEY, *missing_flags, any_true(missing_flags).alias("any_missing")
    )


def ship_name_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null or blank ship name."""
    return _get_rule_violations(spark, data_dir, "ship_name_missing")


def time_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a missing timestamp."""
    return _get_rule_violations(spark, data_dir, "time_missing")


def time_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a timestamp at or before the Unix epoch."""
    return _get_rule_violations(spark, data_dir, "time_non_positive")


def time_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a timestamp after the year 9999, e.g. one sent in nanoseconds."""
    return _get_rule_violations(spark, data_dir, "time_out_of_range")


def time_not_increasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with the same timestamp as the ship's previous row."""
    return _get_rule_violations(spark, data_dir, "time_not_increasing")


def lat_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a missing latitude."""
    return _get_rule_violations(spark, data_dir, "lat_missing")


def lat_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a latitude outside [-90, 90] degrees."""
    return _get_rule_violations(spark, data_dir, "lat_out_of_range")


def lon_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a missing longitude."""
    return _get_rule_violations(spark, data_dir, "lon_missing")


def lon_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a longitude outside [-180, 180] degrees."""
    return _get_rule_violations(spark, data_dir, "lon_out_of_range")


def gps_zero_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows at exactly (0, 0), which a receiver reports when it has no GPS fix."""
    return _get_rule_violations(spark, data_dir, "gps_zero_coordinates")


def sog_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a missing speed."""
    return _get_rule_violations(spark, data_dir, "sog_missing")


def sog_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a negative or implausibly high speed."""
    return _get_rule_violations(spark, data_dir, "sog_out_of_range")


def sog_extreme_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose speed change from the ship's previous row exceeds the limit."""
    return _get_rule_violations(spark, data_dir, "sog_extreme_diff")


def cog_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a missing course."""
    return _get_rule_violations(spark, data_dir, "cog_missing")


def cog_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a course outside [0, 360] degrees."""
    return _get_rule_violations(spark, data_dir, "cog_out_of_range")


def _read_identified_reports(
    spark: SparkSession, data_dir: str, table_name: str, feed: Feed
) -> DataFrame:
    return stages.normalize_entity(
        cast_reports(with_row_index(read_table(spark, data_dir, table_name))), feed
    )


def _read_validated_reports(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    feed = vessel_feed(limits)
    reports_df = _read_identified_reports(spark, data_dir, table_name, feed)
    return stages.validate(
        reports_df, feed, stages.build_tracks_with_duplicates(reports_df, feed)
    )


def _get_rule_violations(
    spark: SparkSession, data_dir: str, rule_code: str
) -> DataFrame:
    """Return cleaned rows that violate the given rule, without nulling the invalid value."""
    feed = vessel_feed()
    rule = next(rule for rule in feed.rules if rule.code == rule_code)
    reports_df = _read_identified_reports(spark, data_dir, FEED, feed)
    if rule.needs_previous:
        reports_df = stages.with_predecessor(
            reports_df, feed, stages.build_tracks_with_duplicates(reports_df, feed)
        )
    else:
        reports_df = stages.clean_measures(reports_df, feed)
    return reports_df.filter(rule.fires).select(*REPORT_COLUMNS)
