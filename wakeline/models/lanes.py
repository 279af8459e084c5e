"""Cluster voyages into shipping lanes and detect off-lane voyages.

Nearby voyage endpoints are grouped into a harbour, and the voyages between two harbours, in either
direction, form a route. Each voyage is represented by its cross-track offsets at evenly spaced gates
along the direct line. These are clustered per route by k-medians, initialized from the traffic peaks
at the gate with the most peaks, so lanes stay separate even when outlier voyages lie between them.
A voyage is off lane if its maximum distance from the lane's centre far exceeds the lane's median.

No step compares voyages pairwise, and every voyage contributes to its lane's centre.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.faults import is_impossible_move
from wakeline.analytics.legs import LEG, MAX_FIX_GAP, Move
from wakeline.analytics.passages import PASSAGE, with_departure_and_arrival, is_voyage
from wakeline.functions.geo import grid_index, initial_bearing, wrapped_grid_column
from wakeline.functions.times import from_epoch_micros
from wakeline.functions.values import holds
from wakeline.models.fitting import median
from wakeline.operators.joins import Lookup
from wakeline.operators.keys import top_per_key
from wakeline.operators.spatial import label_connected_cells
from wakeline.sources.scratch import checkpoint, materialize

HARBOUR_CELLS_PER_DEGREE = 20
SECTIONS = 16
REFINEMENTS = 2

# Offsets at each gate are binned into strips. A lane is a histogram peak LANE_STRIPS strips wide.
STRIP_MILES = 0.25
LANE_STRIPS = 4
LANE_SHARE = 0.05
MIN_VOYAGES = 3

# The off-lane threshold is this multiple of the lane's spread, with the margin as a lower bound.
OFF_LANE_SPREAD_FACTOR = 4.0
LANE_MARGIN_MILES = 1.0

VOYAGE_KEY = ["ship_name", "depart_ts"]
GATE_KEY = ["route", "gate"]


def voyage_lanes(fixes: DataFrame) -> DataFrame:
    """Return each voyage with its `lane`, the lane's size and spread, and its off-lane flag and distance.

    `off_lane_miles` is the maximum distance from the lane's centre, and `lane_spread_miles` is its median
    over the lane. Both, and `off_lane`, are null unless the voyage was observed at a gate with enough
    observations for its lane. If no lane can be assigned, `lane` falls back to the route name.
    """
    voyages = materialize(_with_routes(checkpoint(_compute_gate_offsets(fixes))))
    crossings = voyages.select(*VOYAGE_KEY, "route", F.inline("crossings"))
    centres = _initial_lane_centres(crossings)
    for _ in range(REFINEMENTS):
        members = crossings.join(_assign_nearest_lanes(crossings, centres), VOYAGE_KEY)
        centres = members.groupBy(*GATE_KEY, "lane").agg(
            median("offset").alias("centre"), F.count("*").alias("n_seen")
        )
        centres = centres.filter(F.col("n_seen") >= MIN_VOYAGES)
    assignments = materialize(
        voyages.drop("crossings")
        .join(_assign_nearest_lanes(crossings, centres), VOYAGE_KEY, "left")
        .withColumn("lane", F.coalesce("lane", "route"))
    )
    lane_stats = assignments.groupBy("lane").agg(
        F.count("*").alias("lane_voyages"),
        median("off_lane_miles").alias("lane_spread_miles"),
    )
    threshold = F.greatest(
        OFF_LANE_SPREAD_FACTOR * F.col("lane_spread_miles"), F.lit(LANE_MARGIN_MILES)
    )
    return (
        Lookup(lane_stats, ["lane"])
        .join(assignments)
        .select(
            *[
                *VOYAGE_KEY,
                "arrive_ts",
                "lane",
                "lane_voyages",
                "lane_spread_miles",
                "off_lane_miles",
            ],
            (F.col("off_lane_miles") > threshold).alias("off_lane"),
        )
    )


def _compute_gate_offsets(fixes: DataFrame) -> DataFrame:
    """Return one row per voyage, with its starboard offset at each observed gate crossing."""

    def track_coordinates(point: str | None) -> Column:
        displacement = Move("departure", point)
        angle = F.radians(initial_bearing(*displacement.ends) - F.col("heading"))
        progress = SECTIONS * displacement.miles * F.cos(angle) / F.col("length")
        return F.struct(
            progress.alias("progress"),
            (displacement.miles * F.sin(angle)).alias("offset"),
        )

    is_short = (LEG.micros <= MAX_FIX_GAP) | F.expr(
        "head.progress - tail.progress <= 2"
    )
    is_valid_leg = (
        is_short
        & ~is_impossible_move(LEG)
        & ~holds((LEG.miles > 1) & (LEG.knots > 2 * F.col("sog")))
    )
    first_gate = F.greatest(F.floor("tail.progress") + 1, F.lit(1))
    last_gate = F.least(F.floor("head.progress"), F.lit(SECTIONS - 1))
    leg_fraction = F.expr("(gate - tail.progress) / (head.progress - tail.progress)")
    offset = F.col("tail.offset") + F.expr("head.offset - tail.offset") * leg_fraction
    voyage_columns = ["ship_name", "departure", "arrival"]
    return (
        with_departure_and_arrival(fixes)
        .filter(is_voyage())
        .withColumns(
            {"heading": initial_bearing(*PASSAGE.ends), "length": PASSAGE.miles}
        )
        .withColumns(
            {"tail": track_coordinates("previous"), "head": track_coordinates(None)}
        )
        .withColumn(
            "gate",
            F.explode_outer(
                F.when(
                    (first_gate <= last_gate) & is_valid_leg,
                    F.sequence(first_gate, last_gate),
                )
            ),
        )
        .groupBy(*voyage_columns, "gate")
        .agg(F.min_by(offset, "micros").alias("offset"))
        .groupBy(*voyage_columns)
        .agg(
            F.collect_list(
                F.when(F.isnotnull("gate"), F.struct("gate", "offset"))
            ).alias("crossings")
        )
    )


def _with_routes(voyages: DataFrame) -> DataFrame:
    """Add a `route` named after the voyage's two harbours, and mirror the `crossings` of return voyages."""

    def grid_cell(endpoint: str) -> Column:
        return F.struct(
            grid_index(f"{endpoint}.lat", HARBOUR_CELLS_PER_DEGREE).alias("cell_y"),
            wrapped_grid_column(f"{endpoint}.lon", HARBOUR_CELLS_PER_DEGREE).alias(
                "cell_x"
            ),
        )

    enriched = voyages.withColumns(
        {"from_cell": grid_cell("departure"), "to_cell": grid_cell("arrival")}
    )
    cells = enriched.select(F.inline(F.array("from_cell", "to_cell"))).distinct()
    cell_labels = checkpoint(
        label_connected_cells(cells, HARBOUR_CELLS_PER_DEGREE).selectExpr(
            "(cell_y, cell_x) AS cell", "patch"
        )
    )
    min_cells = Lookup(
        cell_labels.groupBy("patch").agg(F.min("cell").alias("corner")), ["patch"]
    )
    harbours = Lookup(
        min_cells.join(cell_labels).selectExpr(
            "cell", "concat_ws(':', corner.*) AS harbour"
        ),
        ["cell"],
    )
    for cell_column, harbour_column in (("from_cell", "origin"), ("to_cell", "goal")):
        enriched = harbours.join(
            enriched.withColumn("cell", F.col(cell_column))
        ).withColumnRenamed("harbour", harbour_column)
    mirrored_sql = f"transform(crossings, at -> ({SECTIONS} - at.gate AS gate, -at.offset AS offset))"
    return enriched.select(
        "ship_name",
        from_epoch_micros("departure.micros").alias("depart_ts"),
        from_epoch_micros("arrival.micros").alias("arrive_ts"),
        F.expr("concat_ws('~', least(origin, goal), greatest(origin, goal)) AS route"),
        F.expr(f"if(origin > goal, {mirrored_sql}, crossings) AS crossings"),
    )


def _initial_lane_centres(crossings: DataFrame) -> DataFrame:
    """Seed each lane's `centre` at the gate with the most peaks, or as zero at every gate of a single-lane route."""
    histogram = crossings.groupBy(
        *GATE_KEY, F.floor(F.col("offset") / STRIP_MILES).alias("strip")
    ).count()
    # These window partitions hold one row per strip, regardless of the number of voyages.
    gate_window = Window.partitionBy(*GATE_KEY).orderBy("strip")
    half_width = LANE_STRIPS // 2
    rank = F.struct("traffic", "count", "strip")
    min_traffic = F.greatest(
        LANE_SHARE * F.sum("count").over(Window.partitionBy(*GATE_KEY)),
        F.lit(MIN_VOYAGES),
    )
    is_peak = rank == F.max(rank).over(
        gate_window.rangeBetween(-LANE_STRIPS, LANE_STRIPS)
    )
    gate_peaks = (
        histogram.withColumn(
            "traffic",
            F.sum("count").over(gate_window.rangeBetween(-half_width, half_width)),
        )
        .withColumn(
            "peak",
            F.when(
                is_peak & (F.col("traffic") >= min_traffic),
                (F.col("strip") + 0.5) * STRIP_MILES,
            ),
        )
        .groupBy(*GATE_KEY)
        .agg(F.sort_array(F.collect_list("peak")).alias("peaks"))
    )
    gate_order = [
        F.size("peaks").desc(),
        F.expr("array_max(peaks) - array_min(peaks)").desc(),
        F.asc("gate"),
    ]
    is_multi_lane = F.max(F.size("peaks")).over(Window.partitionBy("route")) > 1
    return (
        top_per_key(gate_peaks, ["route"], gate_order, SECTIONS)
        .withColumn(
            "peaks",
            F.when(~is_multi_lane, F.lit([0.0])).when(
                F.col("place") == 1, F.col("peaks")
            ),
        )
        .select(*GATE_KEY, F.posexplode("peaks").alias("number", "centre"))
        .select(
            *GATE_KEY, F.expr("concat_ws('#', route, number + 1) AS lane"), "centre"
        )
    )


def _assign_nearest_lanes(crossings: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each voyage the nearest `lane` by mean distance, with the maximum distance as `off_lane_miles`."""
    miles = F.expr("abs(offset - centre)")
    return (
        Lookup(centres, GATE_KEY)
        .join(crossings)
        .groupBy(*VOYAGE_KEY, "lane")
        .agg(F.avg(miles).alias("mean_miles"), F.max(miles).alias("off_lane_miles"))
        .groupBy(*VOYAGE_KEY)
        .agg(F.min(F.struct("mean_miles", "lane", "off_lane_miles")).alias("nearest"))
        .select(*VOYAGE_KEY, "nearest.lane", "nearest.off_lane_miles")
    )
