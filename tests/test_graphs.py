"""Test connected components, hierarchy rollups and nearest-site search against brute-force results."""

import math
import random
from collections import defaultdict

import pytest

from spendloom.operators.components import connected_components
from spendloom.operators.hierarchy import roll_up_hierarchy
from spendloom.operators.nearest import find_nearest_site
from tests.builders import make_df
from tests.comparing import assert_same_rows


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    labels_df = connected_components(
        make_df(
            spark, "a bigint, b bigint", *edges, *edges[:5], (5000, 5000), (None, 1)
        )
    )
    components = defaultdict(set)
    for node, component in labels_df.collect():
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == [
        [-3, -2, -1],
        list(range(300)),
        list(range(1000, 1200)),
    ]
    assert all(label in members for label, members in components.items())


def compute_reference_rollup(parents):
    """Compute the expected rollup by traversing each node's ancestors, using node IDs as amounts."""
    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        paths[node] = path
    subtrees = {
        node: [descendant for descendant, path in paths.items() if node in path]
        for node in parents
    }
    roots = {
        node: None if parents[path[-1]] in parents else path[-1]
        for node, path in paths.items()
    }
    return [
        (
            node,
            node,
            len(paths[node]) - 1,
            roots[node],
            len(subtrees[node]),
            sum(subtrees[node]),
        )
        for node in parents
    ]


def ring(*nodes):
    return dict(zip(nodes, [*nodes[1:], nodes[0]]))


@pytest.mark.parametrize(
    "parents",
    [
        {1: None, 2: 1, 3: 1, 4: 3, 5: 99},
        {node: node - 1 for node in range(1, 70)}
        | {100: 100, 101: 100}
        | ring(200, 201),
        ring(*range(10, 47))
        | ring(*range(50, 58))
        | {node: node + 1 for node in range(-30, 10)},
        {node: random.Random(node).randrange(125) for node in range(120)},
    ],
    ids=["trees", "deep chain and short rings", "long rings with a tail", "random"],
)
def test_hierarchy_rollup_matches_brute_force(spark, parents):
    nodes_df = make_df(
        spark,
        "node bigint, parent bigint, amount bigint",
        *((n, p, n) for n, p in parents.items()),
    )
    assert_same_rows(
        roll_up_hierarchy(nodes_df).collect(), compute_reference_rollup(parents)
    )


def great_circle_miles(a, b):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return 2 * 3961 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


def test_nearest_site_matches_brute_force(spark):
    rng = random.Random(3)
    sites = [(rng.uniform(0, 90), rng.uniform(100, 180)) for _ in range(40)]
    sites += [sites[0], (10.0, 179.99)]
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [sites[0], (10.0, -179.99), (-90.0, 0.0)]
    invalid = [(None, 0.0), (91.0, 0.0), (0.0, float("nan"))]

    def make_coords_df(id_column, coords):
        rows = ((row_id, *coord) for row_id, coord in enumerate(coords))
        return make_df(
            spark, f"{id_column} int, latitude double, longitude double", *rows
        )

    result_df = find_nearest_site(
        make_coords_df("id", points + invalid),
        "id",
        make_coords_df("site_id", sites + invalid),
    )
    nearest = [
        min(
            (great_circle_miles(point, site), site_id)
            for site_id, site in enumerate(sites)
        )
        for point in points
    ]
    nearest += [(None, None)] * len(invalid)
    assert_same_rows(
        result_df.collect(),
        [(i, site_id, distance) for i, (distance, site_id) in enumerate(nearest)],
    )
