"""Geospatial operators: distance self-joins on points and connected components of grid cells."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS, great_circle_miles, unit_vector
from wakeline.operators.graph import connected_components, local_connected_components
from wakeline.operators.joins import blocked_join
from wakeline.operators.kernels import map_groups
from wakeline.sources.scratch import checkpoint

CUBE_EDGE_IN_RADII = 3
TILE_CELLS = 256


def pairs_within(
    points: DataFrame, max_miles: float, id_col: str, join_keys: Sequence[str]
) -> DataFrame:
    """Find pairs of points that match on `join_keys` and are at most `max_miles` apart.

    `points` has `lat`, `lon` and an `id_col` that is unique per join key. Returns `join_keys`,
    `name_a` and `name_b` in ascending order, and their distance in `miles`.

    Points are binned into small 3D cubes, so the poles and the antimeridian need no special handling.
    Each point is compared only with points in the cubes its search radius overlaps (at most eight).
    """
    radius = 2 * math.sin(max_miles / EARTH_RADIUS / 2) * (1 + 1e-6)
    cube_size = CUBE_EDGE_IN_RADII * radius
    axes = ("x", "y", "z")
    vector = dict(zip(axes, unit_vector("lat", "lon"), strict=True))
    points_3d = checkpoint(
        points.select(*join_keys, id_col, "lat", "lon").withColumns(vector)
    )

    def with_suffix(suffix: str) -> DataFrame:
        return points_3d.toDF(
            *join_keys, f"name_{suffix}", f"lat_{suffix}", f"lon_{suffix}", *axes
        )

    binned = with_suffix("a").withColumns(
        {axis: F.floor(F.col(axis) / cube_size) for axis in axes}
    )
    replicated = with_suffix("b")
    for axis in axes:
        min_bin, max_bin = (
            F.floor((F.col(axis) + offset) / cube_size) for offset in (-radius, radius)
        )
        replicated = replicated.withColumn(
            axis, F.explode(F.sequence(min_bin, max_bin))
        )
    distance = great_circle_miles("lat_a", "lon_a", "lat_b", "lon_b")
    return (
        blocked_join(binned, replicated, [*join_keys, *axes], "name_a")
        .filter("name_a < name_b")
        .select(*join_keys, "name_a", "name_b", distance.alias("miles"))
        .filter(F.col("miles") <= max_miles)
    )


def label_connected_cells(cells: DataFrame, cells_per_degree: int) -> DataFrame:
    """Label each distinct (`cell_y`, `cell_x`) with its connected component ID, as `patch`.

    Adjacency includes diagonals and wraps around the antimeridian; `cell_x` must stay below
    180 degrees. Components are first computed within tiles of bounded size, so the iterative
    algorithm only handles edges that cross tile boundaries.
    """
    half_width = 180 * cells_per_degree
    tiled = cells.select(
        "cell_y",
        "cell_x",
        (F.col("cell_y").cast("long") * (2 * half_width) + F.col("cell_x")).alias(
            "cell_no"
        ),
        F.floor(F.col("cell_y") / TILE_CELLS).alias("tile_y"),
        F.floor(F.col("cell_x") / TILE_CELLS).alias("tile_x"),
    )
    schema = "cell_y INT, cell_x INT, node BIGINT"
    local_labels = checkpoint(
        map_groups(
            tiled, ["tile_y", "tile_x"], ["cell_y", "cell_x"], _label_in_tiles, schema
        )
    )

    offsets = F.expr("inline(array((0, 1), (1, -1), (1, 0), (1, 1))) AS (north, east)")
    neighbours = local_labels.select("*", offsets).select(
        F.expr("cell_y + north").alias("cell_y"),
        (
            F.pmod(F.expr("cell_x + east") + half_width, 2 * half_width) - half_width
        ).alias("cell_x"),
        F.col("node").alias("src"),
    )
    edges = neighbours.join(
        local_labels.withColumnRenamed("node", "dst"), ["cell_y", "cell_x"]
    )
    joined = local_labels.join(connected_components(edges), "node", "left")
    return joined.select(
        "cell_y", "cell_x", F.coalesce("component", "node").alias("patch")
    )


def _label_in_tiles(tiles: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Label each cell with the ID of a representative cell from its connected component within the tile."""
    # Flatten the tiles into one index space in input order, with padding between tiles.
    width = TILE_CELLS + 1
    y, x = (tiles[axis].to_numpy() % TILE_CELLS for axis in ("cell_y", "cell_x"))
    positions = (
        np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * width + y
    ) * width + x
    neighbour_positions = positions[:, None] + [1, width - 1, width, width + 1]
    match_indices = np.searchsorted(positions, neighbour_positions).clip(
        max=len(positions) - 1
    )
    is_adjacent = positions[match_indices] == neighbour_positions
    labels = local_connected_components(
        len(positions), is_adjacent.nonzero()[0], match_indices[is_adjacent]
    )
    return tiles.select(["cell_y", "cell_x"]).append_column(
        "node", tiles["cell_no"].take(labels)
    )
