"""Track smoothing that combines each ship's reported positions, speeds and courses.

Positions are precise but contain occasional large outliers. Dead reckoning from speed and course
drifts but never jumps. Each position therefore has three estimates: the fix itself, forward dead
reckoning from the previous trusted fix, and backward dead reckoning from the next one. They are
combined by inverse-variance weighting, as in a two-pass Kalman smoother. An untrusted fix's own
position gets zero weight.

Jumps are detected per segment (the `stretch` column) rather than per fix. A track is split at every
impossible move, and a segment that it jumps to and then back from is untrusted regardless of length.

Smoothing uses Earth-centred Cartesian coordinates in miles, so the poles and the antimeridian need
no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.faults import is_impossible_move
from wakeline.analytics.legs import (
    LEG,
    MAX_FIX_GAP,
    POINT_COLUMNS,
    Move,
    is_resting,
    build_ship_tracks,
)
from wakeline.functions.geo import (
    EARTH_RADIUS,
    great_circle_miles,
    unit_vector,
    vector_position,
    velocity_vector,
)
from wakeline.functions.values import holds
from wakeline.operators.joins import Lookup
from wakeline.operators.scans import LastKnown, Next, NextKnown, Previous, RunningSum
from wakeline.operators.sequences import Sequences, build_derived_sequences
from wakeline.sources.scratch import materialize

AXES = ("x", "y", "z")

# Standard deviations of a fix, a reported velocity and an unknown velocity.
FIX_ERROR_MILES = 0.003
VELOCITY_ERROR_KNOTS = 0.1
VELOCITY_ERROR_SHARE = 0.05
UNKNOWN_VELOCITY_KNOTS = 15.0

# Gating threshold: estimates that differ by more standard deviations than this are not averaged.
GATE_DEVIATIONS = 5

# A track is also split where a leg exceeds twice the distance implied by its speed, plus this margin.
CONFLICT_THRESHOLD_MILES = 1.0

# A segment that is not a detour can only be a jump if it has at most this many fixes, or if a
# conflicting neighbour's support exceeds its own by this ratio.
SHORT_SEGMENT_FIXES = 5
MAJORITY_RATIO = 4


def smooth_tracks(fixes: DataFrame) -> DataFrame:
    """Return each fix with its smoothed position, correction distance and `verdict`.

    The verdict is `frozen` if the fix repeats the previous position while the ship is not at rest,
    `jump` if it belongs to a physically implausible segment, and `trusted` otherwise.
    """
    timed_fixes, tracks = build_ship_tracks(fixes)
    classified = _classify_fixes(timed_fixes, tracks)
    # Course is relative to local north, so convert it at a point near the ship's true position.
    velocity = velocity_vector(
        F.coalesce("near.lat", "lat"), F.coalesce("near.lon", "lon"), "sog", "cog"
    )
    classified = classified.withColumn(
        "velocity",
        F.when(
            F.isnotnull("sog") & F.isnotnull("cog"), F.struct(*_alias_axes(velocity))
        ),
    )
    legs = _with_dead_reckoning(
        tracks.scan(classified, previous=Previous("micros", "velocity"))
    )
    legs = _materialise_if_split(
        legs.select(
            "ship_name", "time_ts", *POINT_COLUMNS, "verdict", *AXES, "variance"
        ),
        tracks,
    )
    dead_reckoned = tracks.scan(
        legs, **{name: RunningSum(name) for name in (*AXES, "variance")}
    )

    # Propagate each trusted fix's offset from the dead-reckoned path to the neighbouring fixes.
    position = unit_vector("lat", "lon")
    offset = [
        component * EARTH_RADIUS - F.col(axis)
        for axis, component in zip(AXES, position, strict=True)
    ]
    anchor = F.when(
        F.col("verdict") == "trusted", F.struct(*_alias_axes(offset), "variance")
    )
    with_anchors = tracks.scan(
        dead_reckoned.withColumn("own", anchor),
        before=LastKnown("own"),
        after=NextKnown("own"),
    ).withColumns(
        {
            side: F.when(~_conflicts_with_own_fix(side), F.col(side))
            for side in ("before", "after")
        }
    )

    lat, lon = vector_position(*[F.col(axis) + _blended_offset(axis) for axis in AXES])
    smoothed_cols = {
        "smooth_lat": F.coalesce(lat, "lat"),
        "smooth_lon": F.coalesce(lon, "lon"),
    }
    correction = great_circle_miles("lat", "lon", *smoothed_cols).alias(
        "correction_miles"
    )
    return with_anchors.withColumns(smoothed_cols).select(
        "ship_name", "time_ts", "lat", "lon", *smoothed_cols, correction, "verdict"
    )


def _alias_axes(vector: Sequence[Column]) -> list[Column]:
    return [component.alias(axis) for axis, component in zip(AXES, vector, strict=True)]


def _materialise_if_split(df: DataFrame, tracks: Sequences) -> DataFrame:
    """Materialise `df` if tracks are sliced, as each scan would otherwise compute all earlier scans twice."""
    return materialize(df) if tracks.is_sliced else df


def _classify_fixes(timed_fixes: DataFrame, tracks: Sequences) -> DataFrame:
    """Add `verdict` and, for jumps, `near`: a reference point close to the true position."""
    is_frozen = holds(F.expr("lat = previous.lat AND lon = previous.lon")) & ~holds(
        is_resting()
    )
    fix_cols = ["ship_name", "time_ts", *POINT_COLUMNS, "sog", "cog"]
    flagged = tracks.scan(
        timed_fixes.select(*fix_cols), previous=Previous("lat", "lon")
    ).withColumn("frozen", is_frozen)
    with_previous = tracks.scan(
        flagged,
        previous=LastKnown(F.when(~F.col("frozen"), F.struct(*POINT_COLUMNS, "sog"))),
    )
    exceeds_expected_distance = (
        LEG.miles
        > CONFLICT_THRESHOLD_MILES + 2 * F.greatest("sog", "previous.sog") * LEG.hours
    )
    is_boundary = ~F.col("frozen") & (
        is_impossible_move(LEG) | (LEG.micros > MAX_FIX_GAP) | exceeds_expected_distance
    )
    with_boundaries = _materialise_if_split(
        with_previous.withColumn("cut", is_boundary.cast("int")).drop("previous"),
        tracks,
    )
    segmented = materialize(
        tracks.scan(with_boundaries, stretch=RunningSum("cut")).select(
            *fix_cols, "frozen", "stretch"
        )
    )
    verdict = (
        F.when(F.col("frozen"), "frozen")
        .when(F.isnotnull("near"), "jump")
        .otherwise("trusted")
    )
    return (
        Lookup(_find_jump_segments(segmented), ["ship_name", "stretch"])
        .join(segmented, "left")
        .withColumn("verdict", verdict)
    )


def _find_jump_segments(fixes: DataFrame) -> DataFrame:
    """Return the implausible segments, each with a conflicting neighbour's endpoint as `near`.

    Adjacent segments conflict if the move between them is impossible. A segment is a detour if it
    conflicts with both neighbours and the direct move between those neighbours is possible. A valid
    segment between two jumps also matches this pattern, so when the neighbours are suspect too, the
    side supported by fewer fixes is classified as the jump.
    """

    def build_endpoint(agg_func) -> Column:
        return F.struct(
            *[agg_func(name, "micros").alias(name) for name in POINT_COLUMNS]
        )

    def with_neighbours(df: DataFrame, *columns: str) -> DataFrame:
        return sequences.scan(df, previous=Previous(*columns), next=Next(*columns))

    def eval_for_conflicts(expr_template: str) -> list[Column]:
        return [
            F.expr(f"if(rivals_{side}, {expr_template.format(side=side)}, 0)")
            for side in ("previous", "next")
        ]

    segments = fixes.filter("NOT frozen").groupBy("ship_name", "stretch")
    segments, sequences = build_derived_sequences(
        segments.agg(
            build_endpoint(F.min_by).alias("first"),
            build_endpoint(F.max_by).alias("last"),
            F.count("*").alias("n"),
        ),
        ["ship_name"],
        "stretch",
    )
    moves = (
        Move("previous.last", "first"),
        Move("last", "next.first"),
        Move("previous.last", "next.first"),
    )
    conflicts_with_previous, conflicts_with_next, neighbours_conflict = (
        holds(is_impossible_move(move)) for move in moves
    )
    with_conflicts = with_neighbours(segments, "first", "last", "n").withColumns(
        {
            "rivals_previous": conflicts_with_previous,
            "rivals_next": conflicts_with_next,
            "detour": conflicts_with_previous
            & conflicts_with_next
            & ~neighbours_conflict,
            "near": F.when(conflicts_with_previous, F.col("previous.last")).otherwise(
                F.col("next.first")
            ),
            "n_previous": F.col("previous.n"),
            "n_next": F.col("next.n"),
        }
    )
    n_suspect_neighbours = sum(
        eval_for_conflicts(
            f"int({{side}}.detour OR {{side}}.n <= {SHORT_SEGMENT_FIXES})"
        )
    )
    with_support = with_neighbours(
        with_conflicts, "n", "detour", "n_previous", "n_next"
    ).withColumns(
        {
            "beyond_doubt": F.col("detour") & (n_suspect_neighbours == 0),
            "support": F.col("n")
            + sum(eval_for_conflicts("if({side}.detour, {side}.n_{side}, 0)")),
        }
    )
    required_ratio = F.when(
        F.col("detour") | (F.col("n") <= SHORT_SEGMENT_FIXES), 1
    ).otherwise(MAJORITY_RATIO)
    has_low_support = required_ratio * F.col("support") < F.greatest(
        *eval_for_conflicts("if({side}.beyond_doubt, 0, {side}.support)")
    )
    jumps = with_neighbours(with_support, "support", "beyond_doubt").filter(
        F.col("beyond_doubt") | has_low_support
    )
    return jumps.select("ship_name", "stretch", "near")


def _with_dead_reckoning(legs: DataFrame) -> DataFrame:
    """Add each leg's displacement and its `variance`, using the mean of the start and end velocities."""
    is_within_max_gap = LEG.micros <= MAX_FIX_GAP
    start_velocity = F.when(
        is_within_max_gap, F.coalesce("previous.velocity", "velocity")
    )
    mean_velocity = {axis: F.expr(f"(start.{axis} + end.{axis}) / 2") for axis in AXES}
    half_velocity_change = F.expr("hypot(x - start.x, hypot(y - start.y, z - start.z))")
    velocity_error = (
        VELOCITY_ERROR_KNOTS
        + VELOCITY_ERROR_SHARE * F.expr("sqrt(x * x + y * y + z * z)")
        + half_velocity_change
    )
    variance = F.pow(
        F.coalesce(velocity_error, F.lit(UNKNOWN_VELOCITY_KNOTS)) * F.col("hours"), 2
    )
    return (
        legs.withColumns(
            {
                "start": start_velocity,
                "end": F.coalesce("velocity", "previous.velocity"),
            }
        )
        .withColumns({**mean_velocity, "hours": LEG.hours})
        .withColumns(
            {
                "variance": variance,
                **{axis: F.col(axis) * F.col("hours") for axis in AXES},
            }
        )
    )


def _anchor_variance(anchor: str) -> Column:
    """Return the variance of an anchor's estimate: fix variance plus accumulated dead-reckoning variance."""
    return FIX_ERROR_MILES**2 + F.expr(f"abs({anchor}.variance - variance)")


def _conflicts_with_own_fix(anchor: str) -> Column:
    """Check whether an anchor's estimate is beyond the gating threshold from the row's own trusted fix."""
    squared_miles = sum(
        F.expr(f"pow({anchor}.{axis} - own.{axis}, 2)") for axis in AXES
    )
    return holds(
        squared_miles
        > GATE_DEVIATIONS**2 * (FIX_ERROR_MILES**2 + _anchor_variance(anchor))
    )


def _blended_offset(axis: str) -> Column:
    weights = {
        anchor: 1 / _anchor_variance(anchor) for anchor in ("before", "own", "after")
    }
    weighted_sum = sum(
        F.zeroifnull(weight * F.col(anchor)[axis]) for anchor, weight in weights.items()
    )
    return F.try_divide(weighted_sum, sum(map(F.zeroifnull, weights.values())))
