"""Estimate speed from positions alone, as a fallback for a failed speed sensor.

Position noise dominates movement over a few seconds, so all fixes in a short period share one
estimate. The initial estimate is the median speed of the moves between neighbouring periods, which
is robust to a jump or a frozen position. A linear model then learns how much each move should
adjust that estimate, and corrects for the apparent speed that noise gives a stationary ship.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import (
    MAX_SPEED_KNOTS,
    MAX_FIX_GAP,
    POINT_COLUMNS,
    Move,
    is_under_way,
    with_two_neighbours,
)
from wakeline.functions.times import SECOND, epoch_micros, floor_to, timestamp_literal
from wakeline.models.fitting import (
    clamp,
    fit_least_squares,
    median,
    report_quality,
    robust_weight,
    load_or_fit_model,
)
from wakeline.operators.sequences import build_derived_sequences
from wakeline.sources.scratch import materialize

PERIOD = 20 * SECOND
MOVES = {
    "before": Move("earlier", "previous"),
    "arriving": Move(start="previous"),
    "across": Move("previous", "next"),
    "leaving": Move(end="next"),
    "after": Move("next", "later"),
}
FEATURES = ["guess", "slow_guess", *MOVES]

# A move's deviation from the initial estimate is clamped to this, as anything larger is a fault.
OUTLIER_KNOTS = 3.0
NOISE_KNOTS = 1.0


def estimate_speeds(
    fixes: DataFrame, train_before: datetime, model_dir: str
) -> DataFrame:
    """Train on speeds before `train_before`, then estimate all later speeds and all missing ones.

    Saves the model in `model_dir`, along with its error on held-out under-way fixes and that of a
    baseline that always predicts the median under-way training speed.
    """
    is_train = F.col("time_ts") < timestamp_literal(train_before)
    periods = materialize(
        build_period_features(fixes.withColumn("sog", F.when(is_train, F.col("sog"))))
    )
    model = load_or_fit_model(
        fixes.sparkSession, model_dir, lambda: fit_speed_model(periods)
    )
    estimates = materialize(
        apply_speed_model(model, periods, fixes.filter(~is_train | F.isnull("sog")))
    )

    median_speed = fixes.filter(is_train & is_under_way()).agg(median("sog")).scalar()
    metrics = {
        "n_fixes": F.count("*"),
        "model_error_knots": median(F.expr("abs(estimated_sog - sog)")),
        "baseline_error_knots": median(F.expr("abs(usual_speed - sog)")),
    }
    held_out = estimates.filter(is_under_way()).withColumn("usual_speed", median_speed)
    report_quality(held_out, metrics, model_dir)
    return estimates


def build_period_features(fixes: DataFrame) -> DataFrame:
    """Compute `FEATURES` (from times and positions only), mean `sog` and `n_labels` per ship and period."""
    periods = (
        fixes.withColumn("micros", epoch_micros("time_ts"))
        .groupBy(floor_to("micros", PERIOD).alias("period"), "ship_name")
        .agg(
            *[F.min_by(name, "micros").alias(name) for name in POINT_COLUMNS],
            F.avg("sog").alias("sog"),
            F.count("sog").alias("n_labels"),
        )
    )
    speeds = {
        name: F.when(move.micros <= MAX_FIX_GAP, move.knots)
        for name, move in MOVES.items()
    }
    # Real positions jitter, so a speed of exactly zero indicates a frozen receiver.
    valid_speeds = {
        name: F.expr(f"if({name} > 0 AND {name} <= {MAX_SPEED_KNOTS}, {name}, NULL)")
        for name in MOVES
    }
    deviations = {
        name: clamp(F.expr(f"nvl({name} - guess, 0)"), -OUTLIER_KNOTS, OUTLIER_KNOTS)
        for name in MOVES
    }
    return (
        with_two_neighbours(*build_derived_sequences(periods, ["ship_name"], "micros"))
        .withColumns(speeds)
        .withColumns(valid_speeds)
        .withColumn("guess", F.zeroifnull(_lower_median(list(MOVES))))
        .withColumns(
            {
                **deviations,
                "slow_guess": F.when(is_under_way("guess"), 0.0).otherwise(
                    F.col("guess")
                ),
            }
        )
        .select("ship_name", "period", "sog", "n_labels", *FEATURES)
    )


def fit_speed_model(periods: DataFrame) -> PipelineModel:
    """Fit the `correction` to the initial estimate on `build_period_features` output, weighted by label count."""
    examples = periods.withColumn("error", F.expr("sog - guess"))
    weight = F.col("n_labels") * robust_weight(F.col("error"), NOISE_KNOTS)
    return fit_least_squares(examples, FEATURES, weight, correction="error")


def apply_speed_model(
    model: PipelineModel, periods: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Return the fixes that fall in `periods`, each with a non-null `estimated_sog`."""
    estimate = clamp(F.expr("guess + correction"), 0.0, MAX_SPEED_KNOTS).alias(
        "estimated_sog"
    )
    return (
        fixes.withColumn("period", floor_to(epoch_micros("time_ts"), PERIOD))
        .join(
            model.transform(periods).select("period", "ship_name", estimate),
            ["period", "ship_name"],
        )
        .select("ship_name", "time_ts", "sog", "estimated_sog")
    )


def _lower_median(columns: list[str]) -> Column:
    n_non_null = sum(F.isnotnull(name).cast("int") for name in columns)
    return F.get(
        F.sort_array(F.array(*columns), asc=False), F.shiftright(n_non_null, 1)
    )
