"""Forecast the position of a moving ship ten to thirty minutes ahead.

The initial estimate is dead reckoning. Two linear models, along and across the reported course,
predict the residual between the mean velocity up to the target and the reported velocity. Features
are the reported speed, the velocity reported at the previous fix and the velocity made good since then.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import (
    MAX_SPEED_KNOTS,
    LEG,
    MAX_FIX_GAP,
    POINT_COLUMNS,
    Move,
    is_under_way,
    build_ship_tracks,
)
from wakeline.functions.geo import destination, great_circle_miles, initial_bearing
from wakeline.functions.times import (
    MINUTE,
    SECOND,
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
)
from wakeline.models.fitting import (
    clamp,
    fit_least_squares,
    median,
    report_quality,
    robust_weight,
    load_or_fit_model,
)
from wakeline.operators.joins import as_of_join
from wakeline.operators.scans import Previous
from wakeline.sources.scratch import materialize

MIN_HORIZON = 10 * MINUTE
MAX_HORIZON = 30 * MINUTE
MOVE_TO_TARGET = Move(end="target")
FEATURES = [
    "sog",
    "earlier_along",
    "earlier_across",
    "made_good_along",
    "made_good_across",
]

# On shorter legs, position noise dominates the derived velocity.
MIN_LEG_DURATION = 20 * SECOND

# Larger deviations from the reported velocity indicate a fault or a manoeuvre rather than noise.
OUTLIER_KNOTS = 3.0
NOISE_KNOTS = 1.0


def forecast_positions(
    fixes: DataFrame, train_before: datetime, model_dir: str
) -> DataFrame:
    """Train on examples whose target precedes `train_before`, and forecast those starting at or after it.

    Saves the model in `model_dir`, along with its error and that of a stationary baseline.
    """
    examples = materialize(build_forecast_examples(fixes))
    cutoff = epoch_micros(timestamp_literal(train_before))
    train_df = examples.filter(F.col("target.micros") < cutoff)
    model = load_or_fit_model(
        fixes.sparkSession, model_dir, lambda: fit_forecast_model(train_df)
    )
    forecasts = apply_forecast_model(model, examples.filter(F.col("micros") >= cutoff))

    error_miles = great_circle_miles(
        "forecast_lat", "forecast_lon", "target.lat", "target.lon"
    )
    metrics = {
        "n_cases": F.count("*"),
        "model_error_miles": median(error_miles),
        "baseline_error_miles": median(MOVE_TO_TARGET.miles),
    }
    report_quality(forecasts, metrics, model_dir)
    return forecasts.select(
        "ship_name",
        from_epoch_micros("micros").alias("time_ts"),
        from_epoch_micros("target.micros").alias("target_ts"),
        "forecast_lat",
        "forecast_lon",
    )


def build_forecast_examples(fixes: DataFrame) -> DataFrame:
    """Return under-way fixes with their lag features and the fix to forecast as `target`."""
    timed_fixes, tracks = build_ship_tracks(fixes)
    is_recent = LEG.micros <= MAX_FIX_GAP
    is_valid_leg = (
        is_recent
        & (LEG.micros >= MIN_LEG_DURATION)
        & F.col("leg_knots").between(1e-9, MAX_SPEED_KNOTS)
    )
    speed_made_good = F.when(is_valid_leg, F.col("leg_knots"))
    differences = {
        **_velocity_difference(
            "earlier", F.when(is_recent, F.col("previous.sog")), F.col("previous.cog")
        ),
        **_velocity_difference("made_good", speed_made_good, F.col("leg_course")),
    }
    features = [
        clamp(F.zeroifnull(value), -OUTLIER_KNOTS, OUTLIER_KNOTS).alias(name)
        for name, value in differences.items()
    ]
    probes = (
        tracks.scan(timed_fixes, previous=Previous(*POINT_COLUMNS, "sog", "cog"))
        .filter(is_under_way() & F.isnotnull("cog"))
        .withColumns({"leg_knots": LEG.knots, "leg_course": initial_bearing(*LEG.ends)})
        .select("ship_name", *POINT_COLUMNS, "sog", "cog", *features)
        .withColumn("micros", F.col("micros") + MIN_HORIZON)
    )
    return (
        as_of_join(probes, timed_fixes, tracks, POINT_COLUMNS, forward=True)
        .withColumn("micros", F.col("micros") - MIN_HORIZON)
        .withColumnRenamed("match", "target")
        .filter(MOVE_TO_TARGET.micros <= MAX_HORIZON)
    )


def fit_forecast_model(examples: DataFrame) -> PipelineModel:
    """Fit the corrections `along` and `across` the reported course, in knots, on all examples."""
    residuals = _velocity_difference(
        "true", MOVE_TO_TARGET.knots, initial_bearing(*MOVE_TO_TARGET.ends)
    )
    weight = robust_weight(F.hypot(*residuals), NOISE_KNOTS)
    return fit_least_squares(
        examples.withColumns(residuals),
        FEATURES,
        weight,
        along="true_along",
        across="true_across",
    )


def apply_forecast_model(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `forecast_lat` and `forecast_lon`. Uses the target's time but not its position."""
    along_speed = F.expr("sog + along")
    course = F.col("cog") + F.degrees(F.atan2("across", along_speed))
    lat, lon = destination("lat", "lon", "course", "run")
    return (
        model.transform(examples)
        .withColumns(
            {
                "course": course,
                "run": F.hypot(along_speed, "across") * MOVE_TO_TARGET.hours,
            }
        )
        .withColumns({"forecast_lat": lat, "forecast_lon": lon})
    )


def _velocity_difference(
    prefix: str, knots: Column, course: Column
) -> dict[str, Column]:
    """Return the given velocity minus the reported one, along and across the reported course."""
    angle = F.radians(course - F.col("cog"))
    return {
        f"{prefix}_along": knots * F.cos(angle) - F.col("sog"),
        f"{prefix}_across": knots * F.sin(angle),
    }
