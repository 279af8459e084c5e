"""Test graph, spatial and similarity operators against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product
from math import floor, inf

import pytest

from tests.building import fix, create_fixes_df, miles
from tests.comparing import collect_sorted_rows
from wakeline.analytics.harbours import find_anchorages
from wakeline.operators.graph import connected_components, distances_to
from wakeline.operators.similarity import candidate_pairs, find_similar_sets
from wakeline.operators.spatial import pairs_within
from wakeline.plans import fleet
from wakeline.plans.inputs import fixes
from wakeline.sources.tables import create_literal_df


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1050)]
        + [(2000, 2000)]
    )
    members = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(create_literal_df(spark, edges, "src BIGINT, dst BIGINT"))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [list(range(301)), list(range(1000, 1050))]


def test_shortest_path_prefers_lower_total_length_over_fewer_hops(spark):
    edges = [(n, n + 1, 1.0) for n in range(6)] + [
        (0, 6, 50.0),
        (6, 7, 1.0),
        (3, 2, 0.0),
    ]
    distances_df = distances_to(
        create_literal_df(spark, edges, "src INT, dst INT, length DOUBLE"),
        create_literal_df(spark, [(6,)], "node INT"),
    )
    assert collect_sorted_rows(distances_df) == [(n, 6 - n) for n in range(7)]


@pytest.fixture(scope="module")
def links(spark, medium_dir) -> list[tuple]:
    flows = fleet.origin_destination_flows(spark, medium_dir).collect()
    return [(flow[:2], flow[2:4], flow.n_voyages, flow.median_hours) for flow in flows]


def test_harbour_rank_matches_reference_pagerank(spark, medium_dir, links):
    cells = {cell for link in links for cell in link[:2]}
    outflow = Counter()
    for origin, _, weight, _ in links:
        outflow[origin] += weight
    scores = dict.fromkeys(cells, 1 / len(cells))
    for _ in range(20):
        contributions = dict.fromkeys(
            cells, sum(scores[cell] for cell in cells - set(outflow)) / len(cells)
        )
        for origin, destination, weight, _ in links:
            contributions[destination] += scores[origin] * weight / outflow[origin]
        scores = {
            cell: 0.15 / len(cells) + 0.85 * contributions[cell] for cell in cells
        }
    assert cells - set(outflow)
    actual = {
        (y, x): score for y, x, score in fleet.harbour_rank(spark, medium_dir).collect()
    }
    assert actual == pytest.approx(scores, rel=1e-12)


def test_fastest_connections_match_bellman_ford(spark, medium_dir, links):
    arrivals = Counter()
    for _, destination, weight, _ in links:
        arrivals[destination] += weight
    hubs = sorted(arrivals, key=lambda cell: (-arrivals[cell], cell))[:3]
    hours = {cell: 0 if cell in hubs else inf for link in links for cell in link[:2]}
    for _, (origin, destination, _, length) in product(hours, links):
        hours[origin] = min(hours[origin], hours[destination] + length)
    reachable_hours = {
        cell: pytest.approx(time) for cell, time in hours.items() if time < inf
    }
    expected = [
        (*cell, cell in hubs, reachable_hours.get(cell)) for cell in sorted(hours)
    ]
    assert collect_sorted_rows(fleet.fastest_connections(spark, medium_dir)) == expected


def brute_force_anchorages(fixes_df) -> list[tuple]:
    ships_by_cell = defaultdict(list)
    for ship, lat, lon in collect_sorted_rows(
        fixes_df.filter("sog < 0.5"), "ship_name", "lat", "lon"
    ):
        ships_by_cell[
            floor(lat * 100), (floor(lon * 100) + 18000) % 36000 - 18000
        ].append(ship)
    unvisited, expected = set(ships_by_cell), []
    while unvisited:
        cluster = [unvisited.pop()]
        for y, x in cluster:
            neighbours = {
                (y + dy, (x + dx + 18000) % 36000 - 18000)
                for dy, dx in product((-1, 0, 1), repeat=2)
            }
            cluster += neighbours & unvisited
            unvisited -= neighbours
        ships = {ship for cell in cluster for ship in ships_by_cell[cell]}
        expected += [
            (*cell, len(ships_by_cell[cell]), *min(cluster), len(cluster), len(ships))
            for cell in cluster
        ]
    return sorted(expected)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_anchorages_of_published_fixes_match_brute_force(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    assert collect_sorted_rows(
        fleet.anchorage_clusters(spark, data_dir)
    ) == brute_force_anchorages(fixes(spark, data_dir))


def test_anchorages_spanning_many_tiles_and_antimeridian(spark):
    rng = random.Random(6)
    cells = [(n - 700, 17500 + n) for n in range(1500)]
    cells += [(rng.randrange(-20, 20), rng.randrange(-20, 20)) for _ in range(600)]
    rows = [
        fix(
            n,
            f"Ship {n % 7}",
            (y + 0.5) / 100,
            ((x + 0.5) / 100 + 180) % 360 - 180,
            sog=0.0,
        )
        for n, (y, x) in enumerate(cells)
    ]
    fixes_df = create_fixes_df(spark, *rows, fix(-1, sog=None), fix(-2, sog=0.5))
    assert collect_sorted_rows(find_anchorages(fixes_df)) == brute_force_anchorages(
        fixes_df
    )


def test_pairs_within_handles_dense_cluster_pole_and_antimeridian(spark):
    rng = random.Random(7)
    positions = [(rng.uniform(89.97, 90), rng.uniform(-180, 180)) for _ in range(100)]
    positions += [
        (rng.uniform(-0.03, 0.03), (rng.uniform(-0.03, 0.03) + 360) % 360 - 180)
        for _ in range(100)
    ]
    positions += [(40 + rng.uniform(0, 0.0001), 5.0) for _ in range(600)]
    points = [(int(n % 10 == 0), n, *position) for n, position in enumerate(positions)]
    points_df = create_literal_df(
        spark, points, "slot INT, name INT, lat DOUBLE, lon DOUBLE"
    )
    pairs = combinations(points, 2)
    expected = sorted(
        (a[0], a[1], b[1])
        for a, b in pairs
        if a[0] == b[0] and miles(*a[2:], *b[2:]) <= 0.5
    )
    assert (
        collect_sorted_rows(
            pairs_within(points_df, 0.5, "name", ["slot"]), "slot", "name_a", "name_b"
        )
        == expected
    )


def assert_high_pair_recall(actual: list[tuple], sets: dict[str, set]) -> None:
    pairs = combinations(sorted(sets), 2)
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    ]
    expected = {
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if 2 * n_shared >= n_union
    }
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected) > 0


def test_similar_sets_with_many_duplicates_and_pairs_at_threshold(spark):
    sets = {f"copy {n}": {1, 2, 3} for n in range(300)} | {"half": {1, 2, 4}}
    for n in range(10, 2000, 10):
        sets |= {f"left {n}": {n, n + 1, n + 2}, f"right {n}": {n, n + 1, n + 3}}
    rows = [(name, sorted(items)) for name, items in sets.items()]
    pairs_df = find_similar_sets(
        create_literal_df(spark, rows, "name STRING, items ARRAY<BIGINT>"), 0.5
    )
    assert_high_pair_recall(collect_sorted_rows(pairs_df), sets)


def test_candidate_pairs_are_bounded_and_unique_for_ships_on_shared_lanes(spark):
    rng = random.Random(7)
    # Each ship uses 3 of 40 lanes. A pair must share two lanes to meet the threshold; about 20% of pairs share one.
    lanes = [frozenset(rng.sample(range(40), 3)) for _ in range(2000)]
    rows = [
        (ship, sorted(4 * lane + cell for lane in route for cell in range(4)))
        for ship, route in enumerate(lanes)
    ]
    sets_df = create_literal_df(spark, rows, "set_id INT, items ARRAY<BIGINT>")
    candidates = collect_sorted_rows(
        candidate_pairs(sets_df, 0.5).filter("id_a <> id_b")
    )
    similar_pairs = {
        (a, b) for a, b in combinations(range(2000), 2) if len(lanes[a] & lanes[b]) >= 2
    }
    assert len(set(candidates)) == len(candidates) < 2.5 * len(similar_pairs)
    assert len(similar_pairs.intersection(candidates)) >= 0.9 * len(similar_pairs)


def test_approx_similar_routes_has_high_recall(spark, medium_dir):
    cells_by_ship = defaultdict(set)
    for ship, lat, lon in collect_sorted_rows(
        fixes(spark, medium_dir), "ship_name", "lat", "lon"
    ):
        cells_by_ship[ship].add((floor(lat * 4), floor(lon * 4)))
    eligible_routes = {
        ship: cells for ship, cells in cells_by_ship.items() if len(cells) >= 3
    }
    assert_high_pair_recall(
        collect_sorted_rows(fleet.approx_similar_routes(spark, medium_dir)),
        eligible_routes,
    )
