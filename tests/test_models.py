"""Tests for ML models: accuracy on held-out data, no temporal data leakage, and model persistence."""

import json
import math
import random
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.building import at, fix, create_fixes_df, miles
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.sessions import session_conf
from wakeline.functions.times import timestamp_literal
from wakeline.models import arrivals, clusters, forecast, lanes, speed
from wakeline.models.fitting import fit_least_squares, formula_model
from wakeline.plans import learning
from wakeline.plans.fleet import voyages
from wakeline.plans.inputs import fixes
from wakeline.plans.learning import TRAIN_BEFORE
from wakeline.session import SORT_ROWS_KEY

FORECAST_CASES = """
SELECT c.ship_name, c.time_ts, t.time_ts AS target_ts, c.lat, c.lon, t.lat AS to_lat, t.lon AS to_lon
FROM silver_positions c
ASOF JOIN silver_positions t ON c.ship_name = t.ship_name AND c.time_ts + INTERVAL 10 MINUTE <= t.time_ts
WHERE c.sog >= 2 AND c.cog IS NOT NULL AND c.time_ts >= '2024-03-09'
  AND t.time_ts <= c.time_ts + INTERVAL 30 MINUTE"""

FINISHED_APPROACHES = """
WITH rests AS (FROM silver_positions WHERE sog < 0.5)
SELECT f.ship_name, f.time_ts, d.time_ts AS depart_ts, a.time_ts AS arrive_ts, [d.lat, d.lon, a.lat, a.lon] AS ends
FROM silver_positions f
ASOF JOIN rests d ON f.ship_name = d.ship_name AND f.time_ts > d.time_ts
ASOF JOIN rests a ON f.ship_name = a.ship_name AND f.time_ts < a.time_ts
WHERE f.sog >= 2"""
HOUR = timedelta(hours=1)


def assert_compact_clusters(
    features: np.ndarray, labels: np.ndarray, max_unexplained_variance_ratio: float
) -> None:
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([z_scores[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((z_scores[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= max_unexplained_variance_ratio * (z_scores**2).sum()
    )


def test_motion_state_clusters_are_compact_and_reproduced_by_saved_model(
    spark, medium_dir, tmp_path
):
    complete_df = fixes(spark, medium_dir).dropna(subset=clusters.MOTION_FEATURES)
    states_df = learning.motion_state_clusters(spark, medium_dir, str(tmp_path))
    rescored_df = PipelineModel.load(str(tmp_path / "1" / "model")).transform(
        complete_df
    )
    assert collect_sorted_rows(states_df) == collect_sorted_rows(
        rescored_df, *states_df.columns
    )
    labelled_features = np.array(
        collect_sorted_rows(rescored_df, *clusters.MOTION_FEATURES, "state_no")
    )
    assert_compact_clusters(
        np.log1p(np.abs(labelled_features[:, :3])),
        labelled_features[:, 3].astype(int),
        0.35,
    )


def test_retraining_saves_new_version_and_inference_uses_latest(
    spark, small_dir, awkward_dir, tmp_path
):
    with pytest.raises(FileNotFoundError):
        learning.motion_state_clusters(spark, awkward_dir, str(tmp_path), train=False)
    for data_dir in (awkward_dir, small_dir):
        learning.motion_state_clusters(spark, data_dir, str(tmp_path))
    actual_df = learning.motion_state_clusters(
        spark, awkward_dir, str(tmp_path), train=False
    )
    complete_df = fixes(spark, awkward_dir).dropna(subset=clusters.MOTION_FEATURES)
    expected_df = PipelineModel.load(str(tmp_path / "2" / "model")).transform(
        complete_df
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df, *actual_df.columns
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["1", "2"]


def test_behaviour_clusters_are_compact(spark, medium_dir):
    assignments = learning.ship_behaviour_clusters(spark, medium_dir).toArrow()
    features_sql = """
    SELECT ship_name, avg((sog < 0.5)::INT) AS rest_share, avg(sog) AS mean_sog, stddev_pop(sog) AS std_sog
    FROM silver_positions GROUP BY ship_name HAVING count(sog) >= 10"""
    assert_same_table(
        assignments.drop_columns("group_no"), run_sql(features_sql, medium_dir)
    )
    features = assignments.select(clusters.BEHAVIOUR_FEATURES).to_pandas().to_numpy()
    assert_compact_clusters(features, assignments["group_no"].to_numpy(), 0.5)


@pytest.mark.parametrize("n_kinds", [1, 2])
def test_motion_states_handle_fewer_distinct_points_than_clusters(
    spark, tmp_path, n_kinds
):
    rows = [fix(n, sog=float(n % n_kinds), motion=(0.1, 0.0, None)) for n in range(20)]
    states_df = clusters.motion_states(create_fixes_df(spark, *rows), str(tmp_path))
    assert (
        collect_sorted_rows(states_df.groupBy("state_no").count(), "count")
        == [(20 / n_kinds,)] * n_kinds
    )


def test_least_squares_fits_line_with_collinear_features(spark):
    train_df = spark.range(50).selectExpr(
        "double(id) AS a", "2D * id AS b", "3 - 0.5D * id AS truth"
    )
    predictions_df = fit_least_squares(train_df, ["a", "b"], guess="truth").transform(
        train_df
    )
    assert predictions_df.agg(F.max(F.expr("abs(guess - truth)"))).first()[0] < 1e-6


def test_speed_estimates_beat_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    published_df = fixes(spark, medium_dir).union(
        create_fixes_df(spark, fix(0, "Heard once"))
    )
    is_before_cutoff = F.col("time_ts") < timestamp_literal(TRAIN_BEFORE)
    estimates_df = speed.estimate_speeds(
        published_df, TRAIN_BEFORE, str(tmp_path / "a")
    )
    expected_df = published_df.where(~is_before_cutoff | F.isnull("sog"))
    assert collect_sorted_rows(
        estimates_df, "ship_name", "time_ts", "sog"
    ) == collect_sorted_rows(expected_df, "ship_name", "time_ts", "sog")
    assert all(
        0 <= estimate <= 100
        for (estimate,) in collect_sorted_rows(estimates_df, "estimated_sog")
    )

    median_sog = statistics.median(
        sog
        for (sog,) in collect_sorted_rows(
            published_df.where(is_before_cutoff).where("sog >= 2"), "sog"
        )
    )
    held_out = collect_sorted_rows(
        estimates_df.where("sog >= 2"), "sog", "estimated_sog"
    )
    model_error = statistics.median(abs(sog - estimate) for sog, estimate in held_out)
    baseline_error = statistics.median(abs(sog - median_sog) for sog, _ in held_out)
    assert model_error < baseline_error / 10
    assert json.loads((tmp_path / "a" / "quality.json").read_text()) == pytest.approx(
        {
            "n_fixes": len(held_out),
            "model_error_knots": model_error,
            "baseline_error_knots": baseline_error,
        },
        rel=0.05,
    )

    masked_df = published_df.withColumns(
        {
            "sog": F.when(is_before_cutoff, F.col("sog")).otherwise(77.0),
            "cog": F.lit(1.0),
        }
    )
    masked_estimates_df = speed.estimate_speeds(
        masked_df, TRAIN_BEFORE, str(tmp_path / "b")
    )
    assert_same_table(
        masked_estimates_df.drop("sog").toArrow(), estimates_df.drop("sog").toArrow()
    )


def test_speed_estimates_are_accurate_for_subsecond_reports(spark, tmp_path):
    rng = random.Random(8)
    rows = [
        fix(n / 10, lat=(12 * n / 36000 + rng.gauss(0, 0.002)) / 60.04, sog=12.0)
        for n in range(20_000)
    ]
    estimates_df = speed.estimate_speeds(
        create_fixes_df(spark, *rows), at(1500), str(tmp_path)
    )
    assert estimates_df.agg(F.max(F.expr("abs(estimated_sog - 12)"))).first()[0] < 1


def test_position_forecasts_beat_baseline(spark, medium_dir, tmp_path):
    cases = sorted(
        tuple(row.values()) for row in run_sql(FORECAST_CASES, medium_dir).to_pylist()
    )
    forecasts = collect_sorted_rows(
        learning.next_position_forecast(spark, medium_dir, str(tmp_path))
    )
    assert [row[:3] for row in forecasts] == [case[:3] for case in cases]
    model_error = statistics.median(
        miles(*row[3:], *case[5:]) for row, case in zip(forecasts, cases, strict=True)
    )
    assert model_error < statistics.median(miles(*case[3:]) for case in cases) / 10
    metrics = json.loads((tmp_path / "1" / "quality.json").read_text())
    assert metrics["model_error_miles"] == pytest.approx(model_error, rel=0.05)
    assert PipelineModel.load(str(tmp_path / "1" / "model")).stages


def test_forecasts_do_not_depend_on_later_fixes(spark, medium_dir, tmp_path):
    is_known = F.col("time_ts") <= timestamp_literal(TRAIN_BEFORE + timedelta(hours=20))
    published_df = fixes(spark, medium_dir)
    perturbed_df = published_df.withColumn(
        "lat", F.when(is_known, F.col("lat")).otherwise(F.col("lat") / 2)
    )
    original_forecasts, perturbed_forecasts = (
        forecast.forecast_positions(df, TRAIN_BEFORE, str(tmp_path / name))
        .where(is_known)
        .toArrow()
        for name, df in {"a": published_df, "b": perturbed_df}.items()
    )
    assert max(original_forecasts["target_ts"].to_pylist()) > TRAIN_BEFORE + timedelta(
        hours=20
    )
    assert_same_table(perturbed_forecasts, original_forecasts)


def generate_voyage(
    ship: str, start: float, origin: tuple, destination: tuple, bulge_miles: float = 0.0
) -> list[tuple]:
    """Generate a six-hour voyage near the equator at about ten knots, curving north and stationary at both ends."""
    course = (
        math.degrees(math.atan2(destination[1] - origin[1], destination[0] - origin[0]))
        % 360
    )
    rows = []
    for step in range(61):
        lat, lon = (
            a + (b - a) * step / 60 for a, b in zip(origin, destination, strict=True)
        )
        lat += bulge_miles / 60 * math.sin(math.pi * step / 60)
        rows.append(
            fix(
                start + 360 * step,
                ship,
                lat,
                lon,
                0.0 if step in (0, 60) else 10.0,
                course,
            )
        )
    return rows


def test_arrivals_are_predicted_from_past_voyages(spark, tmp_path):
    origin = (0.1, 0.1)
    destinations = {"North": (1.1, 0.1), "East": (0.1, 1.1)}
    rows = [fix(0, "Stranger", lat=-40.0)]
    for name, destination in destinations.items():
        rows += generate_voyage(name, 0, origin, destination)
        rows += [
            row
            for n in range(3)
            for row in generate_voyage(f"{name} {n}", -90000, origin, destination)
        ]
    fixes_df = create_fixes_df(spark, *rows)
    predictions = arrivals.predict_arrivals(fixes_df, at(0), str(tmp_path)).collect()

    assert len(predictions) == 2 * 59 + 1
    for row in predictions:
        if row.ship_name == "Stranger":
            assert row.chance is None
            assert miles(-40, 20, row.bound_lat, row.bound_lon) == pytest.approx(
                8 * row.hours_to_go
            )
            assert row.hours_to_go == pytest.approx(3)
        else:
            assert (row.bound_lat, row.bound_lon) == pytest.approx(
                destinations[row.ship_name]
            )
            assert abs(row.expected_arrival_ts - at(6 * 3600)) < timedelta(minutes=1)
    loaded_model = arrivals.ArrivalModel.load(spark, str(tmp_path))
    rescored_df = loaded_model.predict(
        arrivals.fixes_under_way(fixes_df).where("ship_name = 'East'")
    )
    assert rescored_df.agg(F.min("place.lon")).first()[0] == pytest.approx(1.1)


def test_wider_area_fallback_finds_low_traffic_destination_on_course(spark, tmp_path):
    origin, low_traffic_port = (0.1, 0.1), (3.6, 3.6)
    busy_ports = [
        (0.1 + row / 4, 1.1 + column / 4) for row in range(7) for column in range(10)
    ]
    rows = [
        row
        for n, port in enumerate([*busy_ports, *busy_ports, low_traffic_port])
        for row in generate_voyage(f"Past {n}", -90000, origin, port)
    ]
    # Training fixes are all near the origin, so both test fixes fall in grid cells with no voyage history.
    train_df = arrivals.fixes_under_way(create_fixes_df(spark, *rows)).where(
        "lat < 0.3 AND lon < 0.3"
    )
    places_df = arrivals.ArrivalModel.train(train_df, str(tmp_path)).places
    model = arrivals.ArrivalModel(
        places_df, formula_model(chance="exp(-off_course)", usual_hours="6D")
    )
    test_df = create_fixes_df(
        spark, fix(0, "Near", 3.1, 3.6, 10.0, 0.0), fix(0, "Far", 3.6, 5.1, 10.0, 270.0)
    )
    predictions = model.predict(arrivals.fixes_under_way(test_df)).collect()
    assert [tuple(row.place) for row in predictions] == [
        pytest.approx(low_traffic_port)
    ] * 2


def test_destination_ranking_parallelism_scales_with_candidate_count(spark):
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    places_df = spark.range(50).selectExpr(
        "named_struct('degrees', 1, 'lat', 10, 'lon', 20) AS area",
        "named_struct('lat', 10D + id, 'lon', 21D) AS place",
        "1L AS n_voyages",
        "1D AS stretch",
    )
    model = arrivals.ArrivalModel(
        places_df, formula_model(chance="exp(-off_course)", usual_hours="6D")
    )
    under_way_df = arrivals.fixes_under_way(
        create_fixes_df(spark, *map(fix, range(40 * n_tasks)))
    )
    with session_conf(spark, {SORT_ROWS_KEY: str(40 * 50)}):
        predictions = (
            model.predict(under_way_df)
            .select(F.spark_partition_id(), "place.lat")
            .collect()
        )
    assert [lat for _, lat in predictions] == [10] * 40 * n_tasks
    assert np.bincount([partition_id for partition_id, _ in predictions]).max() < 2 * 40


def test_arrival_times_beat_baseline_on_held_out_fixes_of_completed_voyages(
    spark, large_dir
):
    predictions = {
        row[:2]: row for row in learning.arrival_time_model(spark, large_dir).collect()
    }
    under_way_df = (
        fixes(spark, large_dir)
        .where("sog >= 2")
        .where(F.col("time_ts") >= timestamp_literal(TRAIN_BEFORE))
    )
    assert sorted(predictions) == collect_sorted_rows(
        under_way_df, "ship_name", "time_ts"
    )
    assert all(
        None not in (row.bound_lat, row.expected_arrival_ts)
        for row in predictions.values()
    )

    fixes_between_stops = map(
        dict.values, run_sql(FINISHED_APPROACHES, large_dir).to_pylist()
    )
    approaches = [
        (ship, time, arrival, endpoints)
        for ship, time, departure, arrival, endpoints in fixes_between_stops
        if 5 < miles(*endpoints) <= 100 * (arrival - departure) / HOUR
    ]
    median_time_to_arrival = statistics.median(
        arrival - time for _, time, arrival, _ in approaches if arrival < TRAIN_BEFORE
    )
    held_out = [
        (predictions[ship, time], *ground_truth)
        for ship, time, *ground_truth in approaches
        if time >= TRAIN_BEFORE
    ]
    model_error = statistics.median(
        abs(row.expected_arrival_ts - arrival) for row, arrival, _ in held_out
    )
    assert (
        model_error
        < statistics.median(
            abs(row.time_ts + median_time_to_arrival - arrival)
            for row, arrival, _ in held_out
        )
        / 2
    )
    assert (
        statistics.mean(
            miles(row.bound_lat, row.bound_lon, *endpoints[2:]) <= 5
            for row, _, endpoints in held_out
        )
        > 0.5
    )


def test_lanes_ignore_direction_cluster_by_shape_and_flag_outliers(spark, either_size):
    west = (0.12, 179.52)
    east = (0.12, 180.52)
    rows = []
    for n in range(5):
        endpoints = (west, east) if n % 2 else (east, west)
        rows += generate_voyage(f"Direct {n}", 0, *endpoints, bulge_miles=n / 10)
        rows += (
            generate_voyage(f"Northern {n}", 0, *endpoints, bulge_miles=12 + n / 10)
            if n < 4
            else []
        )
    rows += generate_voyage("Stray 0", 0, west, east, bulge_miles=-9)
    rows += generate_voyage("Elsewhere 0", 0, (5.0, 5.0), (5.0, 6.0))
    fixes_df = create_fixes_df(spark, *rows).withColumn(
        "lon", F.expr("(lon + 180) % 360 - 180")
    )
    lanes_df = lanes.voyage_lanes(fixes_df).withColumn(
        "kind", F.split("ship_name", " ")[0]
    )

    members_df = lanes_df.groupBy("lane", "lane_voyages").agg(
        F.sort_array(F.collect_set("kind"))
    )
    assert collect_sorted_rows(members_df.drop("lane")) == [
        (1, ["Elsewhere"]),
        (4, ["Northern"]),
        (6, ["Direct", "Stray"]),
    ]
    outliers = collect_sorted_rows(lanes_df.where("off_lane"), "kind", "off_lane_miles")
    assert outliers == [("Stray", pytest.approx(9, abs=0.2))]
    assert collect_sorted_rows(lanes_df.where("off_lane IS NULL"), "kind") == [
        ("Elsewhere",)
    ]


def test_adjacent_busy_lanes_are_not_merged_and_outliers_are_flagged(spark):
    rng = random.Random(6)
    west = (0.12, 10.02)
    east = (0.12, 11.02)
    offsets = {f"Usual {n}": rng.gauss(3 * (n % 2), 0.5) for n in range(400)}
    offsets |= {"Between 0": 1.4, "Between 1": 1.6, "Stray 0": -3.5, "Stray 1": 7.0}
    rows = [
        row
        for ship, offset in offsets.items()
        for row in generate_voyage(ship, 0, west, east, offset)
    ]
    assignments = lanes.voyage_lanes(create_fixes_df(spark, *rows)).collect()
    south_lanes, north_lanes = (
        {row.lane for row in assignments if abs(offsets[row.ship_name] - centre) < 1.2}
        for centre in (0, 3)
    )
    assert len(south_lanes) == len(north_lanes) == 1 and south_lanes != north_lanes
    flagged_ships = {row.ship_name for row in assignments if row.off_lane}
    assert flagged_ships >= {"Stray 0", "Stray 1"} and len(flagged_ships) < 10


def test_every_published_voyage_gets_one_lane(spark, medium_dir):
    key_columns = ("ship_name", "depart_ts", "arrive_ts")
    lanes_df = learning.route_clusters(spark, medium_dir)
    assert collect_sorted_rows(
        lanes_df.where("lane IS NOT NULL"), *key_columns
    ) == collect_sorted_rows(voyages(spark, medium_dir), *key_columns)
