"""Stop detection, voyage detection and origin-destination traffic flows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import (
    MAX_SPEED_KNOTS,
    LEG,
    MAX_FIX_GAP,
    POINT_COLUMNS,
    Move,
    is_resting,
    build_ship_tracks,
)
from wakeline.functions.geo import grid_index
from wakeline.functions.times import MINUTE, from_epoch_micros
from wakeline.functions.values import holds
from wakeline.operators.quantiles import MEDIAN, exact_quantiles
from wakeline.operators.scans import LastKnown, NextKnown, Previous
from wakeline.sources.scratch import checkpoint

MIN_STOP_DURATION = 15 * MINUTE
MIN_VOYAGE_MILES = 5.0
PLACES_PER_DEGREE = 4
LINK_COLUMNS = ("from_y", "from_x", "to_y", "to_x")
PASSAGE = Move("departure", "arrival")


def detect_stops(fixes: DataFrame, min_duration: int = MIN_STOP_DURATION) -> DataFrame:
    """Return the time range and position of each stop. Fixes with a null speed are ignored."""
    timed_fixes, tracks = build_ship_tracks(fixes)
    with_previous = tracks.scan(
        timed_fixes.filter("sog IS NOT NULL"), previous=Previous("micros", "sog")
    )
    continues_stop = holds(is_resting("previous.sog") & (LEG.micros <= MAX_FIX_GAP))
    return (
        tracks.label_runs(
            with_previous.filter(is_resting()), ~continues_stop, POINT_COLUMNS
        )
        .groupBy("ship_name", "first.micros", "first.lat", "first.lon")
        .agg(
            F.max("time_ts").alias("end_ts"),
            F.max(Move(start="first").micros).alias("length"),
            F.count("*").alias("n_fixes"),
            F.max(Move(start="first").miles).alias("drift_miles"),
        )
        .filter(F.col("length") >= min_duration)
        .withColumn("start_ts", from_epoch_micros("micros"))
        .select(
            "ship_name", "start_ts", "end_ts", "n_fixes", "lat", "lon", "drift_miles"
        )
    )


def with_departure_and_arrival(fixes: DataFrame) -> DataFrame:
    """Add the `previous`, `departure` and `arrival` point structs to each fix.

    `previous` is the ship's preceding fix, `departure` its last resting fix before the current one,
    and `arrival` its first resting fix at or after it. Each is null if no such fix exists.
    """
    timed_fixes, tracks = build_ship_tracks(fixes)
    resting_point = F.when(is_resting(), F.struct(*POINT_COLUMNS))
    scanned = tracks.scan(
        timed_fixes,
        previous=Previous(*POINT_COLUMNS),
        departure=LastKnown(resting_point),
        arrival=NextKnown(resting_point),
    )
    return scanned.withColumn("arrival", F.coalesce(resting_point, "arrival"))


def is_voyage() -> Column:
    """Check that `departure` and `arrival` are far enough apart and imply a plausible speed."""
    return (PASSAGE.miles > MIN_VOYAGE_MILES) & (PASSAGE.knots <= MAX_SPEED_KNOTS)


def detect_voyages(fixes: DataFrame) -> DataFrame:
    """Return each voyage between consecutive resting positions, with its duration and distances."""
    return (
        with_departure_and_arrival(fixes)
        .filter(is_voyage())
        .groupBy("ship_name", "departure", "arrival")
        .agg(
            F.sum(LEG.miles).alias("tracked_miles"), (F.count("*") + 1).alias("n_fixes")
        )
        .select(
            "ship_name",
            from_epoch_micros("departure.micros").alias("depart_ts"),
            from_epoch_micros("arrival.micros").alias("arrive_ts"),
            F.col("departure.lat").alias("from_lat"),
            F.col("departure.lon").alias("from_lon"),
            F.col("arrival.lat").alias("to_lat"),
            F.col("arrival.lon").alias("to_lon"),
            PASSAGE.hours.alias("hours"),
            PASSAGE.miles.alias("direct_miles"),
            "tracked_miles",
            "n_fixes",
        )
    )


def aggregate_flows(voyages: DataFrame) -> DataFrame:
    """Compute voyage count, ship count and median duration per origin-destination grid cell pair."""
    coord_cols = ("from_lat", "from_lon", "to_lat", "to_lon")
    cells = [
        grid_index(coord, PLACES_PER_DEGREE).alias(name)
        for coord, name in zip(coord_cols, LINK_COLUMNS, strict=True)
    ]
    cross_cell_voyages = checkpoint(
        voyages.select(*cells, "ship_name", "hours").filter(
            "from_y <> to_y OR from_x <> to_x"
        )
    )
    counts = cross_cell_voyages.groupBy(*LINK_COLUMNS).agg(
        F.count("*").alias("n_voyages"), F.count_distinct("ship_name").alias("n_ships")
    )
    medians = exact_quantiles(cross_cell_voyages, LINK_COLUMNS, ["hours"], MEDIAN)
    return counts.join(
        medians.selectExpr(*LINK_COLUMNS, "median AS median_hours"), list(LINK_COLUMNS)
    )
