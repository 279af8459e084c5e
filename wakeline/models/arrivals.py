"""Destination and ETA prediction for ships under way.

Candidate destinations are the stops that past voyages reached from each sea area. A logistic
regression ranks them for a fix by course deviation, implied detour from the departure point,
distance and popularity. The remaining time is the distance divided by the ship's current speed,
multiplied by a stretch factor learned from past approaches. A long reporting gap may hide an
unobserved port call, so an approach gets less weight in that factor the more its duration deviates
from distance / speed. No approach is excluded, and evaluation weights them all equally.

Areas that no past voyage crossed fall back to all destinations of a wider area. If that has none
either, the ship is assumed to hold its course and speed for the median remaining time.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.legs import Move, is_under_way
from wakeline.analytics.passages import (
    MIN_VOYAGE_MILES,
    with_departure_and_arrival,
    is_voyage,
)
from wakeline.functions.geo import (
    angle_change,
    destination,
    grid_index,
    initial_bearing,
)
from wakeline.functions.times import (
    HOUR,
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
)
from wakeline.functions.values import holds, sum_or_zero
from wakeline.models.fitting import (
    fit,
    formula_model,
    is_saved,
    median,
    report_quality,
    robust_weight,
    load_or_fit_model,
)
from wakeline.operators.joins import Lookup
from wakeline.operators.keys import top_per_key
from wakeline.session import repartition_for_sort
from wakeline.sources.scratch import checkpoint_with_metrics, materialize

# Grid cell sizes in degrees for the area around a fix, in fallback order.
AREA_DEGREES = (1, 4, 16)
PLACES_PER_DEGREE = 4
FEATURES = ["off_course", "detour", "distance", "popularity"]
STEPS_PER_UNIT = 4
LOG_STRETCH_NOISE = 0.7

# The remaining time to assume when there are no training voyages.
DEFAULT_HOURS = 6.0

TO_ARRIVAL = Move(end="arrival")
TO_PLACE = Move(end="place")


@dataclass(frozen=True)
class ArrivalModel:
    """Candidate destinations per area, and a ranking model that also outputs the baseline `usual_hours`."""

    places: DataFrame
    ranking: PipelineModel

    @classmethod
    def train(cls, approaches: DataFrame, folder: str) -> "ArrivalModel":
        """Train on fixes with a known `arrival` and save the model in `folder`."""
        destinations = materialize(
            _destinations_by_area(approaches), f"{folder}/places"
        )
        return cls(
            destinations,
            load_or_fit_model(
                destinations.sparkSession,
                folder,
                lambda: _fit_ranking(approaches, destinations),
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ArrivalModel":
        """Load a model saved by `train`."""
        return cls(
            spark.read.parquet(f"{folder}/places"),
            PipelineModel.load(f"{folder}/model"),
        )

    def predict(self, fixes: DataFrame) -> DataFrame:
        """Add the most likely `place`, `hours_to_go` and the probability `chance` (null without candidates)."""
        fixes_with_area = _with_known_area(fixes, self.places)
        fix_key = ["micros", "ship_name"]
        fixes_with_area = repartition_for_sort(
            fixes_with_area, fix_key, _count_candidates(fixes_with_area, self.places)
        )
        scored = self.ranking.transform(
            _generate_candidates(fixes_with_area, self.places, "left")
        )
        scored = scored.select(
            *fixes.columns,
            F.col("place").alias("best"),
            "stretch",
            "chance",
            "usual_hours",
        )
        top_candidates = top_per_key(scored, fix_key, [F.desc("chance"), F.asc("best")])
        projected_miles = F.when(
            F.isnotnull("cog"), F.expr("sog * usual_hours")
        ).otherwise(0)
        lat, lon = destination("lat", "lon", F.zeroifnull("cog"), projected_miles)
        return top_candidates.withColumns(
            {
                "place": F.coalesce(
                    "best", F.struct(lat.alias("lat"), lon.alias("lon"))
                ),
                "chance": F.when(F.isnotnull("best"), F.col("chance")),
                "hours_to_go": F.coalesce(
                    F.col("stretch") * Move(end="best").miles / F.col("sog"),
                    "usual_hours",
                ),
            }
        )


def predict_arrivals(
    fixes: DataFrame, train_before: datetime, model_folder: str
) -> DataFrame:
    """Train on voyages that ended before `train_before` and predict for all later fixes under way.

    Saves the model in `model_folder`, with evaluation metrics on all later fixes of completed voyages.
    """
    under_way = materialize(fixes_under_way(fixes))
    cutoff = epoch_micros(timestamp_literal(train_before))
    training_fixes = under_way.filter(F.col("arrival.micros") < cutoff)
    if is_saved(fixes.sparkSession, model_folder):
        model = ArrivalModel.load(fixes.sparkSession, model_folder)
    else:
        model = ArrivalModel.train(training_fixes, model_folder)
    predictions = materialize(
        model.predict(under_way.filter(F.col("micros") >= cutoff))
    )

    metric_exprs = {
        "n_fixes": F.count("*"),
        "right_place_share": F.avg(holds(_is_correct_destination()).cast("int")),
        "model_error_hours": median(F.abs(F.col("hours_to_go") - TO_ARRIVAL.hours)),
        "baseline_error_hours": median(F.abs(F.col("usual_hours") - TO_ARRIVAL.hours)),
    }
    report_quality(
        predictions.filter("arrival IS NOT NULL"), metric_exprs, model_folder
    )
    arrival_micros = F.col("micros") + (F.col("hours_to_go") * HOUR).cast("long")
    return predictions.select(
        "ship_name",
        from_epoch_micros("micros").alias("time_ts"),
        F.col("place.lat").alias("bound_lat"),
        F.col("place.lon").alias("bound_lon"),
        "chance",
        "hours_to_go",
        from_epoch_micros(arrival_micros).alias("expected_arrival_ts"),
    )


def fixes_under_way(fixes: DataFrame) -> DataFrame:
    """Return fixes under way with their `departure`, and their `arrival` if the voyage is complete."""
    return (
        with_departure_and_arrival(fixes)
        .filter(is_under_way())
        .select(
            *["ship_name", "micros", "lat", "lon", "sog", "departure"],
            F.coalesce("cog", initial_bearing(*Move(start="previous").ends)).alias(
                "cog"
            ),
            F.when(is_voyage(), F.col("arrival")).alias("arrival"),
        )
    )


def _typical_stretch_factor() -> Column:
    """Return an aggregate for the robust geometric mean of the ratio of actual duration to distance / speed."""
    log_stretch = F.zeroifnull(
        F.log(F.try_divide(TO_ARRIVAL.hours * F.col("sog"), TO_ARRIVAL.miles))
    )
    weight = F.pow(robust_weight(log_stretch, LOG_STRETCH_NOISE), 2)
    # Smooth with one pseudo-observation of stretch 1 to stabilize destinations that only have outliers.
    return F.exp(F.sum(weight * log_stretch) / (F.sum(weight) + 1))


def _is_correct_destination() -> Column:
    return Move("place", "arrival").miles <= MIN_VOYAGE_MILES


def _area_cell(degrees: int) -> Column:
    cell = [grid_index(axis, 1 / degrees).alias(axis) for axis in ("lat", "lon")]
    return F.struct(F.lit(degrees).alias("degrees"), *cell)


def _destinations_by_area(approaches: DataFrame) -> DataFrame:
    arrival_cell = [
        grid_index(f"arrival.{axis}", PLACES_PER_DEGREE) for axis in ("lat", "lon")
    ]
    centroid = F.struct(
        F.avg("arrival.lat").alias("lat"), F.avg("arrival.lon").alias("lon")
    )
    destinations = (
        approaches.withColumn(
            "area", F.explode(F.array(*map(_area_cell, AREA_DEGREES)))
        )
        .groupBy("area", *arrival_cell)
        .agg(
            centroid.alias("place"),
            F.count_distinct("ship_name", "arrival.micros").alias("n_voyages"),
            _typical_stretch_factor().alias("stretch"),
        )
    )
    return destinations.select("area", "place", "n_voyages", "stretch")


def _with_known_area(fixes: DataFrame, destinations: DataFrame) -> DataFrame:
    """Add the smallest `area` around each fix that has destinations, falling back to the largest."""
    known_areas = Lookup(
        destinations.select("area", F.lit(True).alias("known")).distinct(), ["area"]
    )

    def widen_unmatched_areas(rows: DataFrame, degrees: int) -> DataFrame:
        area = F.when(F.col("known"), F.col("area")).otherwise(_area_cell(degrees))
        return known_areas.join(rows, "left").withColumn("area", area).drop("known")

    return reduce(
        widen_unmatched_areas,
        AREA_DEGREES[1:],
        fixes.withColumn("area", _area_cell(AREA_DEGREES[0])),
    )


def _fit_ranking(approaches: DataFrame, destinations: DataFrame) -> PipelineModel:
    # Bin the features and aggregate examples per bin, so fitting iterates over a small table.
    binned_features = [
        (F.rint(F.col(name) * STEPS_PER_UNIT) / STEPS_PER_UNIT).alias(name)
        for name in FEATURES
    ]
    examples, metrics = checkpoint_with_metrics(
        _generate_candidates(
            approaches.withColumn("area", _area_cell(AREA_DEGREES[0])),
            destinations,
            "inner",
        )
        .groupBy(
            *binned_features, _is_correct_destination().cast("double").alias("label")
        )
        .count(),
        both_labels=F.min("label") < F.max("label"),
    )
    if metrics["both_labels"]:
        logistic_regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="count",
            predictionCol="chance",
            regParam=1e-3,
            tol=1e-2,
        )
        ranking = fit(logistic_regression, examples, FEATURES)
    else:
        ranking = formula_model(chance="exp(-off_course)")
    baseline_hours = (
        approaches.agg(median(TO_ARRIVAL.hours)).first()[0] or DEFAULT_HOURS
    )
    return PipelineModel(
        [*ranking.stages, *formula_model(usual_hours=f"{baseline_hours!r}D").stages]
    )


def _count_candidates(fixes: DataFrame, destinations: DataFrame) -> int:
    """Count the rows from joining fixes to destinations on `area`, without running the full join."""
    area_counts = (
        fixes.groupBy("area").count().join(destinations.select("area"), "area", "left")
    )
    return area_counts.agg(sum_or_zero("count")).first()[0]


def _generate_candidates(
    fixes: DataFrame, destinations: DataFrame, how: str
) -> DataFrame:
    """Join each fix to the destinations reached from its `area` and compute `FEATURES` for each pair."""
    miles_via_fix = Move(start="departure").miles + TO_PLACE.miles
    features = {
        "off_course": F.abs(angle_change("cog", initial_bearing(*TO_PLACE.ends))),
        "detour": 100
        * F.abs(1 - F.try_divide(Move("departure", "place").miles, miles_via_fix)),
        "distance": TO_PLACE.miles,
        "popularity": F.col("n_voyages"),
    }
    candidates = Lookup(destinations, ["area"]).join(fixes, how)
    return candidates.withColumns(
        {name: F.log1p(F.zeroifnull(value)) for name, value in features.items()}
    )
