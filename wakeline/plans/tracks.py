"""Per-ship track analytics."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import (
    despiking,
    faults,
    interpolation,
    motion,
    simplification,
    smoothing,
)
from wakeline.plans.inputs import FEED, fixes
from wakeline.sources.tables import read_table


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published fixes whose distance from the previous fix implies an impossible speed."""
    return faults.detect_position_jumps(fixes(spark, data_dir))


def frozen_position_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck receivers: runs of identical positions while the ship reports that it is moving."""
    return faults.detect_frozen_positions(fixes(spark, data_dir))


def sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ship's reported speed and course with the values derived from its positions."""
    return faults.compute_sensor_errors(fixes(spark, data_dir))


def ship_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance, speed and turning by ship and day, with subtotals and a grand total."""
    return motion.summarise_fleet(fixes(spark, data_dir))


def running_track_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative distance and rolling one-hour speed statistics for each published fix."""
    return motion.compute_running_metrics(fixes(spark, data_dir))


def sharpest_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's five sharpest turns while under way, ranked by degrees per minute."""
    return motion.find_sharpest_turns(fixes(spark, data_dir))


def speed_band_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours each ship spends in each five-knot speed band."""
    return motion.compute_hours_per_speed_band(fixes(spark, data_dir))


def fill_missing_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the speed and course values that validation set to null."""
    return interpolation.interpolate_missing_motion(fixes(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track at ten-minute intervals so that ships can be compared."""
    return interpolation.resample_positions(fixes(spark, data_dir))


def fleet_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of each ship's last known position."""
    return interpolation.build_hourly_snapshots(fixes(spark, data_dir))


def speed_despike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in raw speed readings relative to the ship's last accepted reading."""
    return despiking.detect_speed_spikes(read_table(spark, data_dir, FEED))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each daily track to the fixes needed to stay within a 0.1-mile tolerance."""
    return simplification.simplify_tracks(fixes(spark, data_dir))


def track_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the true position of each fix, smoothing out jumps and frozen positions."""
    return smoothing.smooth_tracks(fixes(spark, data_dir))
