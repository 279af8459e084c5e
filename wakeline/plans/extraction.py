"""The load's extraction stages as standalone jobs: reading, casting, deduplication and delta detection."""

import uuid
from dataclasses import asdict
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.text import parse_number, trim_name
from wakeline.functions.times import epoch_seconds, from_epoch_seconds
from wakeline.load import stages
from wakeline.load.vessels import NUMERIC_COLUMNS, normalize_reports, vessel_feed
from wakeline.plans.inputs import FEED, UPDATES, fixes, reports
from wakeline.settings import STANDARD_LIMITS
from wakeline.sources.sql import run_statement, temporary_views
from wakeline.sources.tables import read_table

STATEMENTS = resources.files("wakeline.plans") / "statements"


def scan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed with the load's six-column schema, widening measures to double."""
    return reports(spark, data_dir)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim names and parse numbers in the text feed, counting the unparseable values in each row."""
    parsed_columns = {f"parsed_{name}": parse_number(name) for name in NUMERIC_COLUMNS}
    parse_failures = [
        F.expr(f"int({name} IS NOT NULL AND parsed_{name} IS NULL)")
        for name in NUMERIC_COLUMNS
    ]
    return (
        read_table(spark, data_dir, "position_text")
        .withColumns(parsed_columns)
        .select(
            trim_name("ship_name").alias("ship_name"),
            *[F.col(f"parsed_{name}").alias(name) for name in NUMERIC_COLUMNS],
            sum(parse_failures).alias("n_unreadable"),
        )
    )


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ship name with its normalized form and row count."""
    name_counts_df = (
        reports(spark, data_dir).groupBy(F.col("ship_name").alias("raw_name")).count()
    )
    return name_counts_df.select(
        "raw_name", trim_name("raw_name").alias("ship_name"), F.expr("count AS n_rows")
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw report's epoch seconds to a timestamp, or null if they cannot be converted."""
    return reports(spark, data_dir).select(
        "ship_name", "time", from_epoch_seconds("time").alias("time_ts")
    )


def timestamp_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published key with its timestamp converted to epoch seconds."""
    return fixes(spark, data_dir).select(
        "ship_name", "time_ts", epoch_seconds("time_ts").alias("time")
    )


def dedup_most_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed, keeping the most complete row per key."""
    feed = vessel_feed()
    deduplicated_df = stages.keep_most_complete(
        stages.normalize_entity(reports(spark, data_dir), feed), feed
    )
    return deduplicated_df.select(*stages.raw_report_columns(feed))


def anti_join_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows whose key is not yet published, including duplicates."""
    feed = vessel_feed()
    normalized_df = stages.normalize_entity(reports(spark, data_dir), feed)
    existing_keys = stages.build_existing_key_set(
        normalized_df, fixes(spark, data_dir), feed
    ).hinted
    return stages.filter_unpublished(normalized_df, existing_keys, feed).select(
        *stages.raw_report_columns(feed)
    )


def extract_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete row for each key that is not yet published."""
    feed = vessel_feed()
    normalized_df = stages.normalize_entity(reports(spark, data_dir), feed)
    delta_df = stages.filter_unpublished(
        normalized_df,
        stages.build_existing_key_set(
            normalized_df, fixes(spark, data_dir), feed
        ).hinted,
        feed,
    )
    return stages.keep_most_complete(delta_df, feed).select(
        *stages.raw_report_columns(feed)
    )


def parameterized_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query on both raw feeds to count each ship's total and in-range rows."""

    def count_reports(table: str) -> DataFrame:
        view = _unique_view_name(table)
        with temporary_views({view: read_table(spark, data_dir, table)}):
            statement = STATEMENTS / "reports_within_limits.sql"
            counts_df = run_statement(
                spark, statement, asdict(STANDARD_LIMITS), {"reports": view}
            )
        return counts_df.select(F.lit(table).alias("table_name"), "*")

    return count_reports(FEED).union(count_reports(UPDATES))


def sql_over_dataframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the updates before they are loaded to find which of their ships already exist in the target."""
    dataframes = {
        "batch": normalize_reports(read_table(spark, data_dir, UPDATES)).filter(
            "ship_name <> ''"
        ),
        "published": fixes(spark, data_dir),
    }
    views = {placeholder: _unique_view_name(placeholder) for placeholder in dataframes}
    with temporary_views(
        {views[placeholder]: df for placeholder, df in dataframes.items()}
    ):
        return run_statement(
            spark, STATEMENTS / "batch_against_target.sql", tables=views
        )


def _unique_view_name(prefix: str) -> str:
    """Generate a unique view name to avoid collisions in a shared session."""
    return f"{prefix}_{uuid.uuid4().hex}"
