"""Fleet analytics jobs: stops, voyages, traffic and the harbour network."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import harbours, passages, traffic
from wakeline.plans.inputs import fixes


def ship_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when, where and for how long each ship was stationary."""
    return passages.detect_stops(fixes(spark, data_dir))


def voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment tracks into voyages between consecutive stop locations."""
    return passages.detect_voyages(fixes(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic volume and median travel time by origin and destination."""
    return passages.aggregate_flows(voyages(spark, data_dir))


def harbour_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each stop location in the voyage graph."""
    return harbours.compute_centrality(origin_destination_flows(spark, data_dir))


def fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between each stop location and any of the three main hubs."""
    return harbours.compute_hours_to_hubs(origin_destination_flows(spark, data_dir))


def anchorage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify harbours and anchorages as connected areas where ships are stationary."""
    return harbours.find_anchorages(fixes(spark, data_dir))


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fix count, ship count, mean speed and dominant course per 0.1-degree grid cell."""
    return traffic.compute_density(fixes(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs of moving ships within half a nautical mile of each other, from brief passes to convoys."""
    return traffic.detect_encounters(fixes(spark, data_dir))


def approx_distinct_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct ship count in each one-degree grid cell, per day and over the trailing week."""
    return traffic.estimate_distinct_ships(fixes(spark, data_dir))


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ships with similar geographic coverage."""
    return traffic.find_similar_footprints(fixes(spark, data_dir))
