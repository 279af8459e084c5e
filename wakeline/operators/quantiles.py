"""Exact quantiles per group, for groups of any size.

Spark's `percentile` buffers all of a group's values on one task's heap, regardless of group size.
This module counts the rows per group first. Small groups are sorted in memory. Large groups use
rank-based selection: values are counted per narrow slice, and only the slices that contain a
target rank are shuffled and sorted.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike, as_column, stack_columns
from wakeline.operators.joins import Lookup
from wakeline.operators.scans import Ordering, RunningSum
from wakeline.operators.sequences import build_derived_sequences
from wakeline.operators.slices import Slices
from wakeline.session import get_max_task_rows
from wakeline.sources.scratch import checkpoint

QUARTILES = {"q1": 0.25, "q3": 0.75}
MEDIAN = {"median": 0.5}
FENCE_REACH = 1.5
SLICES_PER_TASK = 256

# At this sample size, the margin exceeds four standard errors of a quantile's rank.
SAMPLE_ROWS = 2**17
SAMPLE_MARGIN = 0.006


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    points: Mapping[str, float],
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute exact quantiles of several double columns per group, ignoring nulls.

    Returns `keys`, `feature`, `n_values` and one column per point, for each group and feature
    with a non-null value. The quantile at p is the value at zero-based rank p * (n_values - 1),
    interpolated linearly. `rows` is read more than once, so materialize it if it is expensive.
    Passing `group_sizes` (the `keys` and row `count` of each group) saves one of those reads.
    """
    rows = rows.select(*keys, *features)
    group_sizes = rows.groupBy(*keys).count() if group_sizes is None else group_sizes
    large_sizes = group_sizes.filter(
        F.col("count") > get_max_task_rows(rows.sparkSession)
    )
    large_groups = Lookup(
        large_sizes.withColumn("_long_no", F.monotonically_increasing_id()), keys
    )
    if not large_groups.n_rows:
        return _quantiles_by_sorting(rows, keys, features, points)
    small_quantiles = _quantiles_by_sorting(
        large_groups.join(rows, "left_anti"), keys, features, points
    )

    # Encode the keys and feature name as integer IDs, since they repeat on every unpivoted row.
    id_cols = ["_long_no", "_feature_no"]
    indexed_features = [
        F.col(name).alias(str(index)) for index, name in enumerate(features)
    ]
    values = (
        large_groups.join(rows)
        .unpivot("_long_no", indexed_features, "_feature_no", "_value")
        .filter("_value IS NOT NULL")
        .withColumn("_feature_no", F.col("_feature_no").try_cast("int"))
    )
    n_values = large_groups.table.agg(F.sum("count")).first()[0] * len(features)
    selected = _quantiles_by_selection(
        Slices(values, id_cols, ["_value"], n_values, SLICES_PER_TASK), values, points
    )
    large_quantiles = selected.join(large_groups.hinted, "_long_no").withColumn(
        "feature", F.lit(list(features))[F.col("_feature_no")]
    )
    return small_quantiles.union(large_quantiles.select(*small_quantiles.columns))


def column_quantiles(
    rows: DataFrame, n_rows: int, points: Mapping[str, float]
) -> DataFrame:
    """Compute `exact_quantiles` for every column of a table with `n_rows` rows. Values must be finite or null.

    A sample gives a bracket around each quantile. Values outside the brackets are only counted, so
    just a few percent are shuffled and ranked. If a quantile falls outside its bracket, its column
    falls back to a full ranking, so results never depend on the sample.
    """
    if n_rows <= get_max_task_rows(rows.sparkSession):
        return _quantiles_by_sorting(rows, [], rows.columns, points)
    gaps = _gaps_between_brackets(
        rows.sample(min(1.0, SAMPLE_ROWS / n_rows), seed=0), points.values()
    )
    collapsed = F.array(
        *[
            _collapse_gap_values(F.col(name), gaps.get(name, {}))
            for name in rows.columns
        ]
    )
    values = rows.select(F.posexplode(collapsed).alias("_feature_no", "_value")).filter(
        "_value IS NOT NULL"
    )
    value_counts = values.groupBy(*values.columns).agg(F.count("*").alias("_weight"))
    weighted, sequences = build_derived_sequences(
        value_counts, ["_feature_no"], "_value"
    )
    totals = weighted.groupBy("_feature_no").agg(F.sum("_weight").alias("n_values"))
    targets = checkpoint(
        sequences.scan(weighted, _end=RunningSum("_weight"))
        .join(F.broadcast(totals), "_feature_no")
        .filter(_contains_target_rank_sql(points.values()))
        .withColumn("feature", F.lit(rows.columns)[F.col("_feature_no")])
    )
    quantiles = _quantiles_from_ranks(targets, ["feature"], points)
    fallback_cols = {
        name
        for name, value in targets.select("feature", "_value").collect()
        if value in gaps.get(name, {})
    }
    if not fallback_cols:
        return quantiles
    recomputed = exact_quantiles(
        rows.withColumn("_table", F.lit(0)), ["_table"], sorted(fallback_cols), points
    )
    return quantiles.filter(~F.col("feature").isin(fallback_cols)).unionByName(
        recomputed.drop("_table")
    )


def tukey_fences(
    q1: ColumnLike = "q1", q3: ColumnLike = "q3", reach: float = FENCE_REACH
) -> tuple[Column, Column]:
    """Return Tukey's outlier fences: `reach` interquartile ranges below q1 and above q3."""
    q1, q3 = as_column(q1), as_column(q3)
    margin = reach * (q3 - q1)
    return q1 - margin, q3 + margin


def pivot_by_feature(
    quantiles: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Pivot `exact_quantiles` output to one row per group, with a `<feature>_stats` struct per feature."""
    stats = F.struct(
        *[name for name in quantiles.columns if name not in (*keys, "feature")]
    )
    return quantiles.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("feature") == name, stats)).alias(f"{name}_stats")
            for name in features
        ]
    )


def _quantiles_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    points: Mapping[str, float],
) -> DataFrame:
    def quantile_sql(point: float) -> str:
        rank = _rank_sql(point)
        return _interpolation_sql(
            f"_sorted[int(floor({rank}))]", f"_sorted[int(ceil({rank}))]", rank
        )

    return (
        rows.groupBy(*keys)
        .agg(*[F.sort_array(F.collect_list(name)).alias(name) for name in features])
        .select(*keys, stack_columns(features, "feature", "_sorted"))
        .withColumn("n_values", F.size("_sorted").cast("long"))
        .filter("n_values > 0")
        .select(
            *keys,
            "feature",
            "n_values",
            *[F.expr(quantile_sql(p)).alias(name) for name, p in points.items()],
        )
    )


def _gaps_between_brackets(
    sample: DataFrame, points: Iterable[float]
) -> dict[str, dict[float, tuple[float, float]]]:
    """Return each column's open intervals that are unlikely to contain a quantile, keyed by a placeholder value."""
    probs = [
        min(max(point + sign * SAMPLE_MARGIN, 0), 1)
        for point in points
        for sign in (-1, 1)
    ]
    brackets = _quantiles_by_sorting(
        sample,
        [],
        sample.columns,
        {f"_bound_{i}": prob for i, prob in enumerate(probs)},
    )
    gaps = {}
    for name, _, *bounds in brackets.collect():
        endpoints = [-math.inf, *sorted(bounds), math.inf]
        intervals = zip(endpoints[::2], endpoints[1::2], strict=True)
        gaps[name] = {
            placeholder: (low, high)
            for low, high in intervals
            if (placeholder := math.nextafter(low, high)) < high
        }
    return gaps


def _collapse_gap_values(
    value: Column, gaps: Mapping[float, tuple[float, float]]
) -> Column:
    collapsed = value
    for placeholder, (low, high) in gaps.items():
        collapsed = F.when((value > low) & (value < high), placeholder).otherwise(
            collapsed
        )
    return collapsed


def _quantiles_from_ranks(
    ranked: DataFrame, keys: Sequence[str], points: Mapping[str, float]
) -> DataFrame:
    def quantile_sql(point: float) -> str:
        rank = _rank_sql(point)
        below = f"min(_value) FILTER (WHERE _end > floor({rank}))"
        above = f"min(_value) FILTER (WHERE _end > ceil({rank}))"
        return _interpolation_sql(below, above, rank)

    return ranked.groupBy(*keys, "n_values").agg(
        *[F.expr(quantile_sql(p)).alias(name) for name, p in points.items()]
    )


def _quantiles_by_selection(
    slices: Slices, values: DataFrame, points: Mapping[str, float]
) -> DataFrame:
    if slices.is_sliced:
        weighted = _values_near_ranks(slices, values, points.values())
    else:
        weighted = values.selectExpr(
            "*", "1L AS _weight", "0L AS _skipped", "NULL AS n_values"
        )
    running_window = Ordering(slices.partition, ["_value"]).so_far()
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = {
        "_end": F.col("_skipped") + F.sum("_weight").over(running_window),
        "n_values": F.coalesce("n_values", F.sum("_weight").over(full_window)),
    }
    return _quantiles_from_ranks(
        weighted.withColumns(ranks).filter(_contains_target_rank_sql(points.values())),
        slices.keys,
        points,
    )


def _values_near_ranks(
    slices: Slices, values: DataFrame, points: Iterable[float]
) -> DataFrame:
    """Return all values of unsliced groups, plus the values of slices that contain a target rank.

    A slice whose values are all equal is collapsed to one row, weighted by its row count.
    """
    slice_stats = slices.summarize_slices(
        values,
        F.count("*").alias("_weight"),
        F.min("_value").alias("_value"),
        (F.min("_value") == F.max("_value")).alias("_uniform"),
    )
    group_window = Window.partitionBy(slices.group_column)
    ranks = {
        "_end": F.sum("_weight").over(group_window.orderBy(slices.slice_column)),
        "n_values": F.sum("_weight").over(group_window),
    }
    target_slices = checkpoint(
        slice_stats.withColumns(ranks).filter(_contains_target_rank_sql(points))
    )
    target_slices = target_slices.withColumn("_skipped", F.expr("_end - _weight"))
    nonuniform_slices = target_slices.filter("NOT _uniform").select(
        slices.slice_column, "_skipped", "n_values"
    )
    individual_values = (
        slices.sliced(values)
        .join(F.broadcast(nonuniform_slices), slices.slice_column, "left")
        .filter(F.isnull(slices.group_column) | F.isnotnull("n_values"))
        .withColumns(
            {"_weight": F.lit(1), "_skipped": F.coalesce("_skipped", F.lit(0))}
        )
    )
    uniform_slices = target_slices.filter("_uniform").join(
        F.broadcast(slices.cut_groups()), slices.group_column
    )
    return individual_values.unionByName(
        uniform_slices.select(*individual_values.columns)
    )


def _contains_target_rank_sql(points: Iterable[float]) -> str:
    """Build a SQL predicate testing whether [`_end - _weight`, `_end`) contains a target rank's floor or ceiling."""
    ranks = map(_rank_sql, points)
    return " OR ".join(
        f"_end > floor({rank}) AND _end - _weight <= ceil({rank})" for rank in ranks
    )


def _rank_sql(point: float) -> str:
    return f"{float(point)!r}D * (n_values - 1)"


def _interpolation_sql(below: str, above: str, rank: str) -> str:
    fraction = f"({rank} - floor({rank}))"
    return f"if({below} = {above}, {below}, {below} * (1 - {fraction}) + {above} * {fraction})"
