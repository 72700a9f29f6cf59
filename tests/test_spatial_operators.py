"""Test connected components, containment and proximity against brute-force references."""

import math
import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from pacegrid.functions.geo import EARTH_RADIUS_M, to_cartesian
from pacegrid.operators.components import find_connected_components
from pacegrid.operators.containment import join_points_to_areas
from pacegrid.operators.proximity import cluster_by_distance, find_nearest_targets
from pacegrid.operators.relational import create_local_df
from tests.awkward import square
from tests.support import assert_rows_equal, sorted_rows


def reference_components(nodes, edges) -> dict:
    """Map each node to its connected component. Members share the same set object."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_on_path_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(2)
    edges = list(pairwise(range(400))) + [(-1, -leaf) for leaf in range(2, 300)]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)] * 2
    edges_df = create_local_df(spark, edges + [(5000, 5000)], "a bigint, b bigint")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        roots_df = find_connected_components(edges_df, edges_in_memory=100)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    actual = sorted_rows(
        roots_df.groupBy("root").agg(F.collect_list("node").alias("nodes")), "nodes"
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(sorted(nodes) for (nodes,) in actual) == sorted(
        sorted(nodes) for node, nodes in expected.items() if node == min(nodes)
    )


def in_ring(ring, lng, lat) -> bool:
    """Apply the even-odd rule in exact arithmetic, perturbing the point east and slightly north."""
    x = Fraction(lng) + Fraction(1, 10**20)
    y = Fraction(lat) + Fraction(1, 10**40)
    vertices = [tuple(map(Fraction, vertex)) for vertex in ring]
    crossing_edges = [(a, b) for a, b in pairwise(vertices) if (a[1] < y) != (b[1] < y)]
    crossings = [
        a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0]) for a, b in crossing_edges
    ]
    return sum(x < crossing for crossing in crossings) % 2 == 1


def test_containment_on_edges_vertices_holes_and_mixed_sizes(spark, many_partitions):
    rng = random.Random(3)

    def generate_ring(num_vertices):
        ring = [
            [float(rng.randint(-8, 8)), float(rng.randint(-8, 8))]
            for _ in range(num_vertices)
        ]
        return [*ring, ring[0]]

    areas = [
        (n % 7, [[generate_ring(rng.randint(3, 9)) for _ in range(n % 3 + 1)]])
        for n in range(9)
    ]
    areas += [
        (7, [[generate_ring(120)]]),
        (8, [[square(-90.0, -90.0, 91)], [square(2.0, 2.0, 2**-20)]]),
    ]
    points = [(n, (n % 37 - 18) / 2, (n // 37 - 9) * 1.0) for n in range(37 * 19)]
    actual_df = join_points_to_areas(
        create_local_df(spark, points, "id int, lng double, lat double"),
        "id",
        create_local_df(
            spark, areas * 2, "area int, polygons array<array<array<array<double>>>>"
        ),
        "area",
    )
    expected = {
        (point_id, area_id)
        for point_id, *coords in points
        for area_id, polygons in areas
        for exterior, *holes in polygons
        if in_ring(exterior, *coords)
        and not any(in_ring(hole, *coords) for hole in holes)
    }
    assert_rows_equal(sorted_rows(actual_df), expected)


def haversine_metres(a, b) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a[-2:], *b[-2:]))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_a - lng_b) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lng_term))
    )


def generate_point_clusters(rng, *clusters) -> list[tuple]:
    """Generate random (id, group, lat, lng) rows from (count, lat, lng, spread) cluster specs."""
    coords = [
        (
            lat + rng.uniform(-spread, spread),
            (lng + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for count, lat, lng, spread in clusters
        for _ in range(count)
    ]
    rng.shuffle(coords)
    return [(n, rng.choice("aaab"), *coord) for n, coord in enumerate(coords)]


def make_cartesian_df(spark, points, id_col):
    df = create_local_df(
        spark, points, f"{id_col} bigint, g string, lat double, lng double"
    )
    return df.withColumns(to_cartesian())


def test_nearest_targets_handle_dense_clusters_antimeridian_and_pole(spark):
    rng = random.Random(4)
    clusters = (40, 0, 0, 85), (30, 45, 9, 0.01), (10, 10, 180, 1), (10, 89.5, 0, 0.5)
    probes = generate_point_clusters(rng, *clusters, (3, -45, -171, 0.1)) + [
        (999, "no targets", 0.0, 0.0)
    ]
    targets = generate_point_clusters(
        rng, *clusters, (200, 45, 9, 0.001), (30, 45, 9, 0), (8, 10, 179, 1e-8)
    )
    probes_df = make_cartesian_df(spark, probes, "probe")
    targets_df = make_cartesian_df(spark, targets, "target")
    actual_df = find_nearest_targets(
        probes_df, "probe", targets_df, "target", "g", tie_m=0.001, leaf_size=8
    )
    expected = []
    for probe in probes[:-1]:
        distances = {
            target[0]: haversine_metres(probe, target)
            for target in targets
            if target[1] == probe[1]
        }
        min_distance = min(distances.values())
        tied_ids = (
            target_id
            for target_id, distance in distances.items()
            if distance <= min_distance + 0.001
        )
        expected.append((*probe[:2], min(tied_ids), round(min_distance, 5)))
    assert_rows_equal(
        [(*row[:3], round(row[3], 5)) for row in sorted_rows(actual_df)], expected
    )


@pytest.mark.parametrize("leaf_size", [3, 1000])
def test_clustering_links_nearby_points_transitively(spark, leaf_size):
    rng = random.Random(5)
    # Two dense clusters whose closest points are just within the threshold, and a third just beyond.
    dense_clusters = [
        (40, 20 + lat_offset, 0, 0.00002) for lat_offset in (0, 0.00047, 0.00097)
    ]
    points = generate_point_clusters(
        rng, (300, 45, 9, 0.004), (20, 0, 180, 0.0005), (30, 5, 5, 0), *dense_clusters
    )
    same_group_pairs = [(a, b) for a, b in combinations(points, 2) if a[1] == b[1]]
    edges = [(a[0], b[0]) for a, b in same_group_pairs if haversine_metres(a, b) <= 50]
    expected = reference_components(range(len(points)), edges)
    actual_df = cluster_by_distance(
        make_cartesian_df(spark, points, "id"), "id", "g", 50, leaf_size
    )
    assert_rows_equal(
        sorted_rows(actual_df, "id", "cluster_id", "cluster_size"),
        [
            (point_id, min(members), len(members))
            for point_id, members in expected.items()
        ],
    )
