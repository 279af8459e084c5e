"""Anchorage clustering and graph analysis of the voyage network between stop locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import is_resting
from wakeline.analytics.traffic import CELL_COLUMNS
from wakeline.functions.geo import grid_index, wrapped_grid_column
from wakeline.operators.graph import distances_to, page_rank
from wakeline.operators.joins import Lookup
from wakeline.operators.spatial import label_connected_cells
from wakeline.sources.scratch import checkpoint


def find_anchorages(fixes: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return each grid cell with stationary fixes, labelled with its cluster of connected cells.

    A cluster is identified by its minimum cell coordinates.
    """
    cell_y = grid_index("lat", cells_per_degree).alias("cell_y")
    cell_x = wrapped_grid_column("lon", cells_per_degree).alias("cell_x")
    visits = checkpoint(
        fixes.filter(is_resting()).groupBy(cell_y, cell_x, "ship_name").count()
    )
    cells = visits.groupBy(*CELL_COLUMNS).agg(F.sum("count").alias("n_fixes"))
    clustered_cells = checkpoint(
        cells.join(label_connected_cells(cells, cells_per_degree), list(CELL_COLUMNS))
    )
    clusters = clustered_cells.groupBy("patch").agg(
        F.min(F.struct(*CELL_COLUMNS)).alias("corner"),
        F.count("*").alias("cluster_cells"),
    )
    ship_counts = (
        visits.join(clustered_cells, list(CELL_COLUMNS))
        .groupBy("patch")
        .agg(F.count_distinct("ship_name").alias("cluster_ships"))
    )
    return (
        Lookup(clusters.join(ship_counts, "patch"), ["patch"])
        .join(clustered_cells)
        .selectExpr(
            *CELL_COLUMNS,
            "n_fixes",
            "corner.cell_y AS cluster_y",
            "corner.cell_x AS cluster_x",
            "cluster_cells",
            "cluster_ships",
        )
    )


def compute_centrality(flows: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each stop location's PageRank in the `flows` graph, weighted by voyage count."""
    edges = flows.select(
        _place("from", "src"), _place("to", "dst"), F.expr("n_voyages AS weight")
    )
    return page_rank(edges, iterations).select("node.*", "score")


def compute_hours_to_hubs(flows: DataFrame, n_hubs: int = 3) -> DataFrame:
    """Compute the shortest travel time over observed routes from each stop location to any hub.

    Hubs are the `n_hubs` locations with the most arrivals.
    """
    edges = checkpoint(
        flows.select(
            _place("from", "src"),
            _place("to", "dst"),
            "n_voyages",
            F.expr("median_hours AS length"),
        )
    )
    arrivals = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("n_voyages").alias("arrivals")
    )
    hubs = checkpoint(arrivals.orderBy(F.desc("arrivals"), "node").limit(n_hubs))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return (
        nodes.join(hubs, "node", "left")
        .join(distances_to(edges, hubs), "node", "left")
        .selectExpr(
            "node.*", "arrivals IS NOT NULL AS is_hub", "distance AS hours_to_hub"
        )
    )


def _place(prefix: str, alias: str) -> Column:
    return F.expr(f"struct({prefix}_y AS cell_y, {prefix}_x AS cell_x)").alias(alias)
