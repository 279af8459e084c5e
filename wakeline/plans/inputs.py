"""Shared helpers for reading job inputs and creating load targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.load.feed import REJECTS, SILVER, Feed
from wakeline.load.runner import get_or_create_target, get_target
from wakeline.load.vessels import cast_reports, vessel_feed
from wakeline.schemas import REPORT_COLUMNS
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import (
    ROW_INDEX,
    read_table,
    table_location,
    with_row_index,
)
from wakeline.sources.target import Target

FEED = "position_feed"
UPDATES = "position_updates"
PUBLISHED = "silver_positions"
QUARANTINE = "silver_rejects"


def reports(spark: SparkSession, data_dir: str, table: str = FEED) -> DataFrame:
    """Read a raw table and cast it to the report schema."""
    return cast_reports(read_table(spark, data_dir, table)).select(*REPORT_COLUMNS)


def fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published fixes from a data directory, or from the load target at that path if one exists."""
    return _stored(spark, data_dir, SILVER, PUBLISHED)


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quarantined reports from a data directory, or from the load target at that path if one exists."""
    return _stored(spark, data_dir, REJECTS, QUARANTINE).drop("received")


def read_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw feed and its updates, with `table_name` identifying each row's source."""
    feed_df, updates_df = (
        with_row_index(read_table(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), *REPORT_COLUMNS, ROW_INDEX
        )
        for table in (FEED, UPDATES)
    )
    return feed_df.union(updates_df)


def create_empty_target(spark: SparkSession, feed: Feed) -> Target:
    """Create an empty target in a scratch directory."""
    return get_or_create_target(spark, create_scratch_folder(spark, "target"), feed)


def get_or_seed_target(
    spark: SparkSession, data_dir: str, feed: Feed, location: str | None = None
) -> Target:
    """Return the target at `location`, or create one seeded with the published and quarantined rows in `data_dir`."""
    seed_paths = {
        SILVER: table_location(data_dir, PUBLISHED),
        REJECTS: table_location(data_dir, QUARANTINE),
    }
    return get_or_create_target(
        spark, location or create_scratch_folder(spark, "target"), feed, seed_paths
    )


def _stored(
    spark: SparkSession, location: str, target_table: str, fallback_table: str
) -> DataFrame:
    if Target(spark, location, {}).exists():
        return get_target(spark, location, vessel_feed()).read(target_table)
    return read_table(spark, location, fallback_table)
