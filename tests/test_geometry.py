"""Tests that spatial grid searches and graph algorithms match brute-force, all-pairs results."""

import random

import pytest

from plumeline.operators.graph import multi_source_bfs, with_connected_component
from plumeline.queries import fleet
from plumeline.schemas import METHANE, STATION_STATUS
from tests.compare import assert_same_rows, run_sql
from tests.rows import reading, values, write_parquet_atomically


def generate_random_points(rng, count, latitude, longitude, max_dlat, max_dlon):
    return [
        (
            min(90.0, latitude + rng.uniform(-max_dlat, max_dlat)),
            (longitude + rng.uniform(-max_dlon, max_dlon) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    """Write spatial edge cases: dense, coincident and sparse points, the antimeridian, a pole and invalid positions."""
    rng = random.Random(3)
    positions = [
        *generate_random_points(rng, 400, 34.8, -118.2, 0.001, 0.001),
        *generate_random_points(rng, 60, 34.8064, -118.2, 0.001, 0.001),
        *generate_random_points(rng, 60, 34.7934, -118.2, 0.001, 0.001),
        *[(34.81, -118.21)] * 40,
        *generate_random_points(rng, 250, 34.8, -118.2, 0.04, 0.05),
        *generate_random_points(rng, 30, 0.0, 180.0, 0.01, 0.01),
        *generate_random_points(rng, 30, 89.995, 0.0, 0.007, 180),
        (0.0, 0.0),
        (None, 5.0),
        (91.0, 5.0),
        (-40.0, 5.0),
    ]
    station_ids = rng.sample(range(10_000), len(positions))
    rows = [
        reading(
            station,
            0,
            1,
            group_id=index // 5,
            latitude=latitude,
            longitude=longitude,
            alert_status=1,
        )
        for index, (station, (latitude, longitude)) in enumerate(
            zip(station_ids, positions)
        )
    ]
    data_dir = tmp_path_factory.mktemp("awkward")
    write_parquet_atomically(data_dir / "methane_readings.parquet", METHANE, rows)
    write_parquet_atomically(data_dir / "station_status.parquet", STATION_STATUS, rows)
    return str(data_dir)


def test_nearest_stations(spark, awkward_dir):
    assert_same_rows(
        fleet.nearest_stations(spark, awkward_dir),
        run_sql(fleet.NEAREST_STATIONS_SQL, awkward_dir),
    )


def test_leak_clusters(spark, awkward_dir):
    assert_same_rows(
        fleet.leak_clusters(spark, awkward_dir),
        run_sql(fleet.LEAK_CLUSTERS_SQL, awkward_dir),
    )


def test_connected_components_of_shuffled_chain_star_and_isolated_node(spark):
    chain = random.Random(1).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((700, leaf) for leaf in range(600, 800)),
        (900, 900),
    ]
    nodes = spark.createDataFrame(
        [(node,) for node in {n for edge in edges for n in edge}], "node bigint"
    )
    result = with_connected_component(
        nodes, "node", spark.createDataFrame(edges, "a bigint, b bigint"), "component"
    )
    assert values(result.groupBy("component").count(), "component", "count") == [
        (0, 500),
        (600, 200),
        (900, 1),
    ]


def test_bfs_assigns_nearest_source_and_breaks_ties_by_lowest_id(spark):
    edges = [(node, node + 1) for node in range(6)] + [(10, 11)]
    edges_df = spark.createDataFrame(
        edges + [(b, a) for a, b in edges], "a bigint, b bigint"
    )
    result = multi_source_bfs(
        spark.createDataFrame([(0,), (6,)], "node bigint"), edges_df
    )
    expected = [
        (0, 0, 0),
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (4, 2, 6),
        (5, 1, 6),
        (6, 0, 6),
    ]
    assert values(result, "node", "hops", "source_id") == expected
