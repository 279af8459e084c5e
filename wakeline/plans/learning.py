"""Model training and inference jobs on the published fixes.

When given a `model_folder`, a job saves its model there as the next numbered version. With
`train=False`, it skips training and applies the latest saved version.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import anomalies, arrivals, clusters, forecast, lanes, speed
from wakeline.models.fitting import resolve_version_folder
from wakeline.plans.inputs import fixes
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.tables import read_table

TRAIN_BEFORE = datetime(2024, 3, 9)


def motion_state_clusters(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Cluster fixes into four motion states, such as stationary or cruising."""
    return clusters.motion_states(
        fixes(spark, data_dir), _resolve_model_version_dir(spark, model_folder, train)
    )


def ship_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Cluster ships into four groups by behaviour, since the feed does not include ship type."""
    return clusters.behaviour_groups(
        fixes(spark, data_dir), _resolve_model_version_dir(spark, model_folder, train)
    )


def motion_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each fix's combination of speed, turn and acceleration is for its ship."""
    return anomalies.motion_scores(fixes(spark, data_dir))


def speed_estimate_model(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None = None,
    train: bool = True,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Estimate speed from positions alone, for recent fixes and all fixes with a missing speed."""
    return speed.estimate_speeds(
        fixes(spark, data_dir),
        train_before,
        _resolve_model_version_dir(spark, model_folder, train),
    )


def next_position_forecast(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None = None,
    train: bool = True,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Forecast the position 10 to 30 minutes ahead for each recent fix of a moving ship."""
    return forecast.forecast_positions(
        fixes(spark, data_dir),
        train_before,
        _resolve_model_version_dir(spark, model_folder, train),
    )


def arrival_time_model(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None = None,
    train: bool = True,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the destination and arrival time for each recent fix of a moving ship."""
    return arrivals.predict_arrivals(
        fixes(spark, data_dir),
        train_before,
        _resolve_model_version_dir(spark, model_folder, train),
    )


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each voyage to a shipping lane and flag deviations from that lane."""
    return lanes.voyage_lanes(fixes(spark, data_dir))


def coastal_route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign lanes and flag deviations for coastal ships, whose voyages are tracked from berth to berth."""
    return lanes.voyage_lanes(read_table(spark, data_dir, "coastal_positions"))


def _resolve_model_version_dir(
    spark: SparkSession, model_folder: str | None, train: bool
) -> str:
    return resolve_version_folder(
        spark, model_folder or create_scratch_folder(spark, "model"), new=train
    )
