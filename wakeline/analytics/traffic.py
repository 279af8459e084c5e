"""Traffic analytics: density, distinct ship counts, footprint similarity and ship encounters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import is_under_way
from wakeline.functions.geo import grid_index
from wakeline.functions.times import MINUTE, epoch_micros, floor_to, from_epoch_micros
from wakeline.operators.scans import RunningSum
from wakeline.operators.sequences import scan_derived
from wakeline.operators.similarity import find_similar_sets
from wakeline.operators.spatial import pairs_within

CELL_COLUMNS = ("cell_y", "cell_x")
N_SECTORS = 8
SKETCH_BITS = 14


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the `cell_y` and `cell_x` grid index columns for a row's position."""
    return [
        grid_index("lat", cells_per_degree).alias("cell_y"),
        grid_index("lon", cells_per_degree).alias("cell_x"),
    ]


def compute_density(fixes: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Compute each cell's fix count, ship count, mean speed and most common course sector while under way."""
    sector = F.when(
        is_under_way(), F.floor(F.col("cog") / (360 / N_SECTORS)) % N_SECTORS
    )
    per_ship = (
        fixes.withColumn("sector", sector)
        .groupBy(*grid_cell(cells_per_degree), "ship_name")
        .agg(
            F.count("*").alias("n_fixes"),
            F.sum("sog").alias("sog_sum"),
            F.count("sog").alias("sog_count"),
            *[F.expr(f"count_if(sector = {i}) AS in_{i}") for i in range(N_SECTORS)],
        )
    )
    per_cell = per_ship.groupBy(*CELL_COLUMNS).agg(
        F.sum("n_fixes").alias("n_fixes"),
        F.count("*").alias("n_ships"),
        F.try_divide(F.sum("sog_sum"), F.sum("sog_count")).alias("mean_sog"),
        F.array(*[F.sum(f"in_{i}") for i in range(N_SECTORS)]).alias("rose"),
    )
    main_sector = F.expr("int(array_position(rose, nullif(array_max(rose), 0)) - 1)")
    return per_cell.withColumn("main_sector", main_sector).drop("rose")


def estimate_distinct_ships(fixes: DataFrame, cells_per_degree: int = 1) -> DataFrame:
    """Estimate daily and trailing seven-day distinct ship counts per cell.

    Each daily HyperLogLog sketch is merged into every window that contains it, so fixes are scanned once.
    """
    daily_sketches = fixes.groupBy(
        *grid_cell(cells_per_degree), F.to_date("time_ts").alias("day")
    ).agg(
        F.count("*").alias("n_fixes"),
        # Hash the name first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("ship_name"), SKETCH_BITS).alias("ships"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(*CELL_COLUMNS, F.date_add("day", "age").alias("fix_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_fixes"))).alias("n_fixes"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("ships"))).alias(
                "day_ships"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("ships")).alias("week_ships"),
        )
        .filter("n_fixes IS NOT NULL")
    )


def find_similar_footprints(
    fixes: DataFrame,
    threshold: float = 0.5,
    cells_per_degree: int = 4,
    min_cells: int = 3,
) -> DataFrame:
    """Find pairs of ships whose sets of visited cells have a Jaccard similarity of at least `threshold`."""
    cell_id = F.shiftleft(F.col("cell_y").cast("long"), 32) + F.col("cell_x")
    # The collected list is bounded by the grid size, regardless of how many fixes a ship has.
    footprints = (
        fixes.select(F.col("ship_name").alias("name"), *grid_cell(cells_per_degree))
        .distinct()
        .groupBy("name")
        .agg(F.sort_array(F.collect_list(cell_id)).alias("items"))
        .filter(F.size("items") >= min_cells)
    )
    return find_similar_sets(footprints, threshold).toDF(
        "ship_a", "ship_b", "shared_cells", "similarity"
    )


def detect_encounters(
    fixes: DataFrame, max_miles: float = 0.5, slot_micros: int = 10 * MINUTE
) -> DataFrame:
    """Find runs of consecutive time slots in which two ships under way are within `max_miles` of each other.

    A ship's position in a slot is its earliest fix under way in that slot.
    """
    positions = (
        fixes.filter(is_under_way())
        .groupBy(
            floor_to(epoch_micros("time_ts"), slot_micros).alias("slot"), "ship_name"
        )
        .agg(
            F.min_by("lat", "time_ts").alias("lat"),
            F.min_by("lon", "time_ts").alias("lon"),
        )
    )
    pair_keys = ["ship_a", "ship_b"]
    nearby_pairs = pairs_within(positions, max_miles, "ship_name", ["slot"]).toDF(
        "slot", *pair_keys, "miles"
    )
    numbered_pairs = scan_derived(
        nearby_pairs, pair_keys, "slot", number=RunningSum(F.lit(1))
    )
    # Gaps and islands: slot minus row number times slot length is constant within a run.
    return (
        numbered_pairs.groupBy(
            *pair_keys, (F.col("slot") - F.col("number") * slot_micros).alias("run")
        )
        .agg(
            from_epoch_micros(F.min("slot")).alias("first_slot"),
            F.count("*").alias("n_slots"),
            F.min("miles").alias("closest_miles"),
        )
        .drop("run")
    )
