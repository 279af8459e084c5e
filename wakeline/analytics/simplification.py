"""Daily track simplification using a time-aware Douglas-Peucker algorithm.

A segment between two retained fixes is split at the fix furthest from its time-interpolated
position, until every fix is within the tolerance. Segments are independent of each other. Those
too large for a single task are split with Spark aggregations; the rest are simplified within
tasks in vectorised batches.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import POINT_COLUMNS, Move
from wakeline.functions.geo import EARTH_RADIUS, angle_change, great_circle_miles
from wakeline.functions.times import (
    DAY,
    MINUTE,
    epoch_micros,
    floor_to,
    from_epoch_micros,
)
from wakeline.operators.joins import Lookup
from wakeline.operators.kernels import map_groups
from wakeline.session import get_max_task_rows
from wakeline.sources.scratch import checkpoint, materialize

# Errors are rounded to millionths of a mile so that floating-point noise cannot break a tie.
UNITS_PER_MILE = 1_000_000
PIECE_KEYS = ["ship_name", "piece"]


def simplify_tracks(fixes: DataFrame, tolerance_miles: float = 0.1) -> DataFrame:
    """Return the fixes needed to reconstruct each ship's daily track within `tolerance_miles`."""
    tolerance = round(tolerance_miles * UNITS_PER_MILE)
    points = fixes.select(
        "ship_name", epoch_micros("time_ts").alias("micros"), "lat", "lon"
    )
    pieces = points.withColumn("piece", floor_to("micros", DAY))
    piece_sizes = pieces.groupBy(*PIECE_KEYS).count()
    oversized_days = Lookup(
        piece_sizes.filter(F.col("count") > _max_piece_rows(fixes)), PIECE_KEYS
    )
    if oversized_days.n_rows:
        split_pieces = _split_long_days(
            materialize(oversized_days.join(pieces, "left_semi")), tolerance
        )
        pieces = oversized_days.join(pieces, "left_anti").unionByName(split_pieces)

    schema = "ship_name STRING, micros BIGINT, lat DOUBLE, lon DOUBLE"
    simplified = map_groups(
        pieces,
        PIECE_KEYS,
        ["micros"],
        partial(_simplify_pieces, tolerance=tolerance),
        schema,
    )
    if oversized_days.n_rows:
        simplified = simplified.distinct()
    return simplified.select(
        "ship_name", from_epoch_micros("micros").alias("time_ts"), "lat", "lon"
    )


def _max_piece_rows(points: DataFrame) -> int:
    """Return the row limit per piece. It is high because each split outside a task costs a Spark job."""
    return 5 * get_max_task_rows(points.sparkSession)


def _split_long_days(points: DataFrame, tolerance: int) -> DataFrame:
    """Split oversized daily tracks at Douglas-Peucker split points, into pieces that share endpoints.

    A piece already within the tolerance is reduced to its two endpoints, regardless of its size.
    """
    segments = points.groupBy(*PIECE_KEYS).agg(
        _end_point(F.min_by, "head"), _end_point(F.max_by, "tail")
    )
    segments = segments.drop("piece")
    stats_by_level = []
    fits_in_task = F.col("n_points") <= _max_piece_rows(points)
    is_within_tolerance = F.col("worst.error") <= tolerance
    while (segment_index := _index_segments_by_minute(segments)).n_rows:
        split_candidate = F.struct(
            _interpolation_error().alias("error"),
            -F.col("micros"),
            F.struct(*POINT_COLUMNS).alias("point"),
        )
        segment_stats = checkpoint(
            _join_points_to_spans(segment_index, points)
            .groupBy("ship_name", "head", "tail")
            .agg(F.count("*").alias("n_points"), F.max(split_candidate).alias("worst"))
        )
        stats_by_level.append(segment_stats)
        split_expr = (
            "inline(array((head, worst.point AS tail), (worst.point AS head, tail)))"
        )
        segments = segment_stats.filter(
            ~fits_in_task & ~is_within_tolerance
        ).selectExpr("ship_name", split_expr)

    all_segments = reduce(DataFrame.union, stats_by_level)
    pending_points = _join_points_to_spans(
        _index_segments_by_minute(
            all_segments.filter(fits_in_task & ~is_within_tolerance)
        ),
        points,
    )
    endpoints = all_segments.filter(is_within_tolerance).select(
        "ship_name", "head", F.inline(F.array("head", "tail"))
    )
    columns = ["ship_name", *POINT_COLUMNS, F.col("head.micros").alias("piece")]
    return pending_points.select(*columns).union(endpoints.select(*columns))


def _end_point(agg_func: Callable[[str, str], Column], name: str) -> Column:
    return F.struct(
        *[agg_func(field, "micros").alias(field) for field in POINT_COLUMNS]
    ).alias(name)


def _index_segments_by_minute(segments: DataFrame) -> Lookup:
    """Bin segments by each minute they overlap, so the range join has few candidates per fix."""
    minutes = F.sequence(floor_to("head.micros", MINUTE), "tail.micros", F.lit(MINUTE))
    binned_segments = segments.select(
        "ship_name", "head", "tail", F.explode(minutes).alias("minute")
    )
    return Lookup(binned_segments, ["ship_name", "minute"])


def _join_points_to_spans(segment_index: Lookup, points: DataFrame) -> DataFrame:
    candidates = segment_index.join(
        points.withColumn("minute", floor_to("micros", MINUTE))
    )
    return candidates.filter("micros BETWEEN head.micros AND tail.micros")


def _interpolation_error() -> Column:
    time_fraction = Move(start="head").micros / Move("head", "tail").micros
    expected_lat = F.col("head.lat") + F.expr("tail.lat - head.lat") * time_fraction
    expected_lon = (
        F.col("head.lon") + angle_change("head.lon", "tail.lon") * time_fraction
    )
    return F.rint(
        great_circle_miles(expected_lat, expected_lon, "lat", "lon") * UNITS_PER_MILE
    )


def _simplify_pieces(pieces: pa.Table, bounds: np.ndarray, tolerance: int) -> pa.Table:
    """Run vectorised Douglas-Peucker on all pieces at once, one recursion level per iteration."""
    time, lat, lon = (pieces[name].to_numpy() for name in POINT_COLUMNS)
    heads, tails = bounds[:-1], bounds[1:] - 1
    keep_mask = np.zeros(len(pieces), dtype=bool)
    keep_mask[heads] = keep_mask[tails] = True
    while (has_interior := tails - heads > 1).any():
        heads = heads[has_interior]
        tails = tails[has_interior]
        sizes = tails - heads - 1
        offsets = np.cumsum(sizes) - sizes
        head_idx = np.repeat(heads, sizes)
        tail_idx = np.repeat(tails, sizes)
        interior_idx = (
            head_idx + 1 + np.arange(len(head_idx)) - np.repeat(offsets, sizes)
        )

        time_fraction = (time[interior_idx] - time[head_idx]) / (
            time[tail_idx] - time[head_idx]
        )
        expected_lat = lat[head_idx] + (lat[tail_idx] - lat[head_idx]) * time_fraction
        expected_lon = (
            lon[head_idx]
            + np.repeat((lon[tails] - lon[heads] + 540) % 360 - 180, sizes)
            * time_fraction
        )
        error = np.rint(
            _haversine_miles(
                expected_lat, expected_lon, lat[interior_idx], lon[interior_idx]
            )
            * UNITS_PER_MILE
        )

        max_error = np.maximum.reduceat(error, offsets)
        candidate_idx = np.where(
            error == np.repeat(max_error, sizes), interior_idx, len(pieces)
        )
        exceeds_tolerance = max_error > tolerance
        split_idx = np.minimum.reduceat(candidate_idx, offsets)[exceeds_tolerance]
        keep_mask[split_idx] = True
        heads = np.append(heads[exceeds_tolerance], split_idx)
        tails = np.append(split_idx, tails[exceeds_tolerance])
    return pieces.select(["ship_name", *POINT_COLUMNS]).filter(keep_mask)


def _haversine_miles(*coords_deg: np.ndarray) -> np.ndarray:
    from_lat, from_lon, to_lat, to_lon = map(np.radians, coords_deg)
    lon_term = np.cos(from_lat) * np.cos(to_lat) * np.sin((to_lon - from_lon) / 2) ** 2
    sin_half_angle = np.sqrt(np.sin((to_lat - from_lat) / 2) ** 2 + lon_term)
    return np.arcsin(np.minimum(sin_half_angle, 1)) * (2 * EARTH_RADIUS)
