"""Jobs for the individual motion enrichment steps: previous-row values, the lookback and each feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.legs import LEG, with_previous_fix
from wakeline.functions.geo import angle_change
from wakeline.load import stages
from wakeline.load.feed import Feed
from wakeline.load.vessels import vessel_feed
from wakeline.plans.inputs import UPDATES, fixes, reports
from wakeline.schemas import FIX_KEY, MEASURES, MOTION, REPORT_COLUMNS, REPORT_KEY


def previous_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated raw report with the ship's previous report, whether valid or not."""
    previous_cols = [
        F.col("previous")[name].alias(f"prev_{name}") for name in ("time", *MEASURES)
    ]
    return _with_predecessors(spark, data_dir).select(*REPORT_COLUMNS, *previous_cols)


def sequential_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's time gap and absolute speed change, as used by the sequence rules."""
    return _with_predecessors(spark, data_dir).selectExpr(
        *REPORT_KEY,
        "time - previous.time AS time_diff_sec",
        "abs(sog - previous.sog) AS sog_diff",
    )


def rate_of_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid report's course change, in degrees, since the ship's previous valid report."""
    return stages.dry_run(reports(spark, data_dir), vessel_feed()).select(
        *FIX_KEY, "cog", "rot"
    )


def acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid report's speed change, in knots, since the ship's previous valid report."""
    return stages.dry_run(reports(spark, data_dir), vessel_feed()).select(
        *FIX_KEY, "sog", "acceleration"
    )


def distance_traveled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid report's distance, in miles, from the ship's previous valid report."""
    valid_df = stages.dry_run(reports(spark, data_dir), vessel_feed())
    return valid_df.select(*FIX_KEY, "lat", "lon", "distance_traveled")


def leg_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest signed course change between each published fix and the previous one."""
    turn = angle_change("previous.cog", "cog").alias("turn")
    return with_previous_fix(fixes(spark, data_dir), "cog").select(*FIX_KEY, turn)


def leg_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the great-circle distance between each published fix and the previous one."""
    legs_df = with_previous_fix(fixes(spark, data_dir), "lat", "lon")
    return legs_df.select(*FIX_KEY, LEG.miles.alias("miles"))


def latest_per_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's latest published fix, which is the lookback for the next load."""
    feed = vessel_feed()
    return stages.published_to_reports(
        stages.get_latest_published(fixes(spark, data_dir), feed), feed
    )


def union_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrichment input: the union of valid updates and lookback rows, flagged by `is_lookback`."""
    feed = vessel_feed()
    valid_df, _ = stages.get_valid_reports(reports(spark, data_dir, UPDATES), feed)
    return _union_with_lookback_flag(
        valid_df, stages.get_latest_published(fixes(spark, data_dir), feed), feed
    )


def lookback_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the `union_lookback` rows by key, preferring the lookback row when timestamps match."""
    feed = vessel_feed()
    valid_df, _ = stages.get_valid_reports(reports(spark, data_dir, UPDATES), feed)
    latest_df = stages.get_latest_published(fixes(spark, data_dir), feed)
    deduplicated_df = (
        stages.build_lookback(latest_df, feed)
        .join(valid_df, "left")
        .filter(~stages.is_superseded_by_lookback(feed))
    )
    return _union_with_lookback_flag(deduplicated_df, latest_df, feed)


def enrich_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the valid updates with all three motion features, starting from each ship's latest published fix."""
    feed = vessel_feed()
    valid_df, tracks = stages.get_valid_reports(reports(spark, data_dir, UPDATES), feed)
    lookback = stages.build_lookback(
        stages.get_latest_published(fixes(spark, data_dir), feed), feed
    )
    return stages.enrich(valid_df, feed, tracks, lookback).select(
        *REPORT_COLUMNS, *MOTION
    )


def _with_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = vessel_feed()
    deduplicated_df, tracks = stages.deduplicate_reports(reports(spark, data_dir), feed)
    return stages.with_predecessor(deduplicated_df, feed, tracks)


def _union_with_lookback_flag(
    valid_df: DataFrame, latest_df: DataFrame, feed: Feed
) -> DataFrame:
    lookback_df = stages.published_to_reports(latest_df, feed).withColumn(
        "is_lookback", F.lit(True)
    )
    return lookback_df.union(valid_df.select(*REPORT_COLUMNS, F.lit(False)))
