"""Detection of faults that pass row-level range checks and are only visible across a track."""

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
    with_previous_fix,
)
from wakeline.functions.geo import angle_change, initial_bearing
from wakeline.functions.times import from_epoch_micros
from wakeline.functions.values import holds
from wakeline.operators.quantiles import MEDIAN, exact_quantiles, pivot_by_feature
from wakeline.operators.scans import Next, Previous
from wakeline.sources.scratch import materialize

POSITION_NOISE_MILES = 1.0
MIN_BEARING_MILES = 0.05


def is_impossible_move(move: Move) -> Column:
    """Return whether a move exceeds both the maximum plausible speed and the position noise threshold."""
    return holds(
        move.miles
        > F.greatest(MAX_SPEED_KNOTS * move.hours, F.lit(POSITION_NOISE_MILES))
    )


def detect_position_jumps(fixes: DataFrame) -> DataFrame:
    """Return fixes that are too far from the previous fix to be reached in the elapsed time.

    A jump is flagged as a `lone_spike` if removing that one fix makes the track plausible.
    """
    timed_fixes, tracks = build_ship_tracks(fixes)
    with_neighbours = tracks.scan(
        timed_fixes, previous=Previous(*POINT_COLUMNS), next=Next(*POINT_COLUMNS)
    )
    is_lone_spike = is_impossible_move(Move(end="next")) & ~is_impossible_move(
        Move("previous", "next")
    )
    return with_neighbours.filter(is_impossible_move(LEG)).select(
        "ship_name",
        "time_ts",
        "lat",
        "lon",
        LEG.knots.alias("implied_knots"),
        is_lone_spike.alias("lone_spike"),
    )


def detect_frozen_positions(fixes: DataFrame, min_fixes: int = 3) -> DataFrame:
    """Return runs of identical positions in which the ship reports an under-way speed at least once."""
    timed_fixes, tracks = build_ship_tracks(fixes)
    with_previous = tracks.scan(timed_fixes, previous=Previous("lat", "lon"))
    has_moved = ~holds(F.expr("lat = previous.lat AND lon = previous.lon"))
    runs = (
        tracks.label_runs(with_previous, has_moved, ["micros", "sog"])
        .filter(~has_moved)
        .groupBy("ship_name", "first", "lat", "lon")
        .agg(
            F.max("micros").alias("end"),
            F.count("*").alias("repeats"),
            F.max("sog").alias("sog"),
        )
    )
    return runs.select(
        "ship_name",
        from_epoch_micros("first.micros").alias("start_ts"),
        from_epoch_micros("end").alias("end_ts"),
        (F.col("repeats") + 1).alias("n_fixes"),
        "lat",
        "lon",
        F.greatest("first.sog", "sog").alias("max_sog"),
    ).filter((F.col("n_fixes") >= min_fixes) & is_under_way("max_sog"))


def compute_sensor_errors(fixes: DataFrame) -> DataFrame:
    """Compute each ship's median absolute error between reported and position-derived speed and course."""
    is_comparable = (
        (LEG.micros <= MAX_FIX_GAP) & is_under_way() & (LEG.knots <= MAX_SPEED_KNOTS)
    )
    course_error = F.abs(angle_change(initial_bearing(*LEG.ends), "cog"))
    errors = materialize(
        with_previous_fix(fixes, "lat", "lon")
        .filter(is_comparable)
        .select(
            "ship_name",
            F.abs(LEG.knots - F.col("sog")).alias("speed"),
            F.when(LEG.miles >= MIN_BEARING_MILES, course_error).alias("course"),
        )
    )
    features = ["speed", "course"]
    medians = exact_quantiles(errors, ["ship_name"], features, MEDIAN)
    return pivot_by_feature(medians, ["ship_name"], features).selectExpr(
        "ship_name",
        "speed_stats.n_values AS n_legs",
        "speed_stats.median AS speed_error",
        "coalesce(course_stats.n_values, 0) AS n_course_legs",
        "course_stats.median AS course_error",
    )
