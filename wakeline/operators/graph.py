"""Iterative graph algorithms over an edge table with `src` and `dst` columns.

Each iteration is a join and an aggregation, checkpointed so that query plans stay small and a lost
executor requires recomputing at most that iteration.
"""

import math
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import holds, sum_or_zero
from wakeline.session import get_shuffle_partitions, get_max_task_rows
from wakeline.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    observe_metrics,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its connected `component`.

    Uses randomized contraction: each iteration merges every node into its lowest-ranked neighbour under
    a new random order. This shrinks any graph by a constant factor, so even a long chain takes O(log n)
    iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    labels = None
    n_partitions = get_shuffle_partitions(edges.sparkSession)
    for iteration in count():
        both_directions = F.expr("inline(array((src, dst), (dst AS src, src AS dst)))")
        symmetric_edges, observation = observe_metrics(
            edges.filter("src <> dst").select(both_directions).distinct(),
            n_links=F.count("*"),
        )
        # Materialize instead of checkpointing: a checkpoint keeps its size estimate, which these joins would cube.
        symmetric_edges = materialize(symmetric_edges.coalesce(n_partitions))
        if not observation.get["n_links"]:
            return (
                symmetric_edges.toDF("node", "component") if labels is None else labels
            )
        # Use fewer tasks and output files as the graph shrinks.
        n_partitions = math.ceil(
            observation.get["n_links"] / get_max_task_rows(edges.sparkSession)
        )
        representative = F.min(
            F.least(
                _random_sort_key("src", iteration), _random_sort_key("dst", iteration)
            )
        )["node"]
        mapping = checkpoint(
            symmetric_edges.groupBy("src")
            .agg(representative)
            .toDF("node", "component")
            .coalesce(n_partitions)
        )
        edges = _relabel_nodes(
            _relabel_nodes(symmetric_edges, "src", mapping), "dst", mapping
        )
        labels = (
            mapping if labels is None else _relabel_nodes(labels, "component", mapping)
        )


def local_connected_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the smallest node ID in its component, within a single task."""
    labels = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            labels, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        is_unmerged = labels[sources] != labels[targets]
        sources = labels[sources[is_unmerged]]
        targets = labels[targets[is_unmerged]]
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute each node's PageRank `score` in a fixed number of iterations. Edges must have a `weight`.

    The score of dangling nodes (no outgoing edges) is redistributed evenly, so scores sum to 1.
    """
    edges = checkpoint(edges)
    endpoints = edges.selectExpr("src AS node", "weight").union(
        edges.selectExpr("dst", "0")
    )
    nodes, metrics = checkpoint_with_metrics(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")),
        n_nodes=F.count("*"),
        n_sinks=F.count_if(F.col("outflow") == 0),
    )
    uniform_score = 1 / max(metrics["n_nodes"], 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))
    dangling_mass = metrics["n_sinks"] * uniform_score
    for _ in range(iterations):
        contributions = edges.join(scores, F.col("src") == F.col("node")).selectExpr(
            "dst AS node", "0 AS outflow", "score * weight / outflow AS score"
        )
        base_score = (1 - damping + damping * dangling_mass) * uniform_score
        by_node = contributions.union(nodes.withColumn("score", F.lit(0.0))).groupBy(
            "node"
        )
        scores, metrics = checkpoint_with_metrics(
            by_node.agg(
                F.max("outflow").alias("outflow"),
                (base_score + damping * F.sum("score")).alias("score"),
            ),
            stranded=sum_or_zero(F.when(F.col("outflow") == 0, F.col("score"))),
        )
        dangling_mass = metrics["stranded"]
    return scores.select("node", "score")


def distances_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each `node` that can reach a `node` in `targets`, with its shortest-path `distance`.

    Edges must have a non-negative `length`. Only nodes that improved in the last iteration are relaxed again.
    """
    distances = targets.selectExpr("node", "0D AS distance", "true AS improved")
    while True:
        relaxed = edges.join(
            distances.filter("improved"), F.col("dst") == F.col("node")
        ).selectExpr(
            "src AS node", "distance + length AS distance", "double(NULL) AS known"
        )
        candidates = relaxed.union(
            distances.select("node", "distance", "distance")
        ).groupBy("node")
        distances, metrics = checkpoint_with_metrics(
            candidates.agg(
                F.min("distance").alias("distance"),
                (~holds(F.min("known") <= F.min("distance"))).alias("improved"),
            ),
            n_improved=F.count_if("improved"),
        )
        if not metrics["n_improved"]:
            return distances.drop("improved")


def _random_sort_key(node_column: str, seed: int) -> Column:
    """Wrap the node in a struct that sorts in a deterministic pseudorandom order."""
    return F.struct(
        F.xxhash64(node_column, F.lit(seed)).alias("rank"),
        F.col(node_column).alias("node"),
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative in `mapping`, if it has one."""
    joined = df.join(mapping.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(*df.columns)
