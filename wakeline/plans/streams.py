"""Streaming jobs that run until all available data in a table has been processed.

Rerunning a job with the same `location` resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.load.vessels import vessel_feed
from wakeline.plans.inputs import FEED, PUBLISHED, UPDATES, get_or_seed_target, fixes
from wakeline.schemas import FIX_COLUMNS
from wakeline.sources import files
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table, stream_table
from wakeline.streaming.ingest import Ingest, split_into_deliveries
from wakeline.streaming.reports import (
    BestReports,
    LatestPositions,
    RuleCounts,
    SlidingSpeeds,
    SpeedAlerts,
)
from wakeline.streaming.tracks import DailyDistances, TrackSessions


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each delivery of updates into a seeded target and return the rows each one appended.

    The stream is stopped after every delivery and resumes from its checkpoint for the next.
    """
    feed = vessel_feed()
    replay_dir = create_scratch_folder(spark, "replay")
    ingestor = Ingest(
        f"{replay_dir}/inbox", get_or_seed_target(spark, data_dir, feed), feed
    )
    for delivery in split_into_deliveries(
        read_table(spark, data_dir, UPDATES), f"{replay_dir}/outbox"
    ):
        files.move(
            spark, f"{replay_dir}/outbox/{delivery}", f"{ingestor.inbox}/{delivery}"
        )
        ingestor.catch_up()
    return ingestor.published().select(*FIX_COLUMNS, "batch_no")


def stream_best_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate updates, keeping the most complete record received so far for each key."""
    return BestReports(spark, _resolve_location(spark, location)).catch_up(
        stream_table(spark, data_dir, UPDATES)
    )


def stream_latest_position(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the latest valid position for each ship in the raw feed."""
    return LatestPositions(spark, _resolve_location(spark, location)).catch_up(
        stream_table(spark, data_dir, FEED)
    )


def stream_rule_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count hourly violations of each single-row data quality rule in the raw feed."""
    return RuleCounts(spark, _resolve_location(spark, location)).catch_up(
        stream_table(spark, data_dir, FEED)
    )


def stream_sliding_speed(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Aggregate each ship's speed updates over a one-hour window that slides every 15 minutes."""
    return SlidingSpeeds(spark, _resolve_location(spark, location)).catch_up(
        stream_table(spark, data_dir, UPDATES)
    )


def stream_speed_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return updates whose speed is unusually high compared with the ship's published history."""
    alerts = SpeedAlerts(
        spark, _resolve_location(spark, location), history=fixes(spark, data_dir)
    )
    return alerts.catch_up(stream_table(spark, data_dir, UPDATES))


def stream_track_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each ship's track by coverage gaps, merging sessions when late fixes close a gap."""
    sessions = TrackSessions(spark, _resolve_location(spark, location))
    return sessions.catch_up(stream_table(spark, data_dir, PUBLISHED))


def stream_daily_distance(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute miles per ship and day, updating the totals when fixes arrive out of order."""
    distances = DailyDistances(spark, _resolve_location(spark, location))
    return distances.catch_up(stream_table(spark, data_dir, PUBLISHED))


def _resolve_location(spark: SparkSession, location: str | None) -> str:
    return location or create_scratch_folder(spark, "live")
