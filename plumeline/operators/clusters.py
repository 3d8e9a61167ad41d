"""Cluster nearby alerting stations so that a single plume is treated as a single leak.

To avoid pairwise comparisons, stations are bucketed into 3D grid cells small enough that all stations in a cell
are connected. Two neighboring cells are then connected if any one pair of their stations is within range.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    hypot,
    lit,
    shiftright,
    struct,
)

from plumeline.functions.geo import (
    AXES,
    chord_length_m,
    to_grid_cell,
    distance_m,
    has_valid_position,
    position,
    to_cartesian,
)
from plumeline.operators.graph import with_connected_component
from plumeline.operators.joins import join_aggregate
from plumeline.scratch import materialize

# Tolerance for the floating-point error of converting coordinates to a Cartesian point.
_EPSILON_M = 1e-6
# Offsets to the cells that may contain a station within range, keeping only one of each pair of opposite offsets.
_NEIGHBOR_OFFSETS = [
    list(offset)
    for offset in itertools.product(range(-2, 3), repeat=len(AXES))
    if offset > (0, 0, 0)
]


def find_leak_clusters(status: DataFrame, max_distance_m: float = 500.0) -> DataFrame:
    """Assign each alerting station to a cluster, transitively connecting stations at most `max_distance_m` apart."""
    cell_size_m = (chord_length_m(max_distance_m) - _EPSILON_M) / math.sqrt(len(AXES))
    alerting_stations = (
        status.where((col("alert_status") == 1) & has_valid_position())
        .select(
            "station_id",
            "group_id",
            position().alias("position"),
            to_cartesian(position()).alias("point"),
        )
        .withColumn("cube", to_grid_cell(col("point"), cell_size_m))
    )
    cell_leaders = alerting_stations.groupBy("cube").agg(
        F.min("station_id").alias("leader")
    )
    stations = materialize(
        join_aggregate(alerting_stations, cell_leaders, "cube").drop("cube")
    )

    members = with_connected_component(
        stations,
        "leader",
        _find_cell_edges(stations, cell_size_m, max_distance_m),
        "cluster_id",
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("stations"), count_distinct("group_id").alias("sites")
    )
    return join_aggregate(members, cluster_sizes, "cluster_id").select(
        "station_id", "group_id", "cluster_id", "stations", "sites"
    )


def _find_cell_edges(
    stations: DataFrame, cell_size_m: float, max_distance_m: float
) -> DataFrame:
    """Return edges `(a, b)` between the leaders of cells that have a pair of stations within `max_distance_m`.

    A pair of bounding boxes is connected if their representative stations are within range, and pruned if their
    bounds are out of range. Undecided pairs are subdivided at half the cell size and checked again.
    """
    boxes = _build_bounding_boxes(stations, cell_size_m)
    neighbor_cell = struct(
        *(
            (col("a.cube")[axis] + col("step")[i]).alias(axis)
            for i, axis in enumerate(AXES)
        )
    )
    candidate_pairs = (
        boxes.select(
            col("box").alias("a"), explode(lit(_NEIGHBOR_OFFSETS)).alias("step")
        )
        .join(boxes.select(col("box").alias("b")), neighbor_cell == col("b.cube"))
        .drop("step")
    )
    edge_dfs = []
    while True:
        is_linked = distance_m(col("a.picked"), col("b.picked")) <= max_distance_m
        checked_pairs = materialize(
            candidate_pairs.where(
                _box_distance_m(col("a"), col("b")) <= max_distance_m + _EPSILON_M
            )
            .withColumn(
                "leaders",
                struct(col("a.leader").alias("a"), col("b.leader").alias("b")),
            )
            .withColumn("is_linked", is_linked)
        )
        linked_pairs = checked_pairs.where("is_linked").select("leaders")
        edge_dfs.append(linked_pairs.select("leaders.*"))
        candidate_pairs = checked_pairs.where(col("a.is_wide") | col("b.is_wide")).join(
            linked_pairs, "leaders", "left_anti"
        )
        if candidate_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        cell_size_m /= 2
        candidate_pairs = _subdivide_box_pairs(
            candidate_pairs.select("a", "b"),
            _build_bounding_boxes(stations, cell_size_m),
        )


def _build_bounding_boxes(stations: DataFrame, cell_size_m: float) -> DataFrame:
    """Return one `box` per non-empty cell, with the bounds of its stations and one representative position."""
    min_corner = struct(*(F.min(col("point")[axis]).alias(axis) for axis in AXES))
    max_corner = struct(*(F.max(col("point")[axis]).alias(axis) for axis in AXES))
    return (
        stations.groupBy(
            "leader", to_grid_cell(col("point"), cell_size_m).alias("cube")
        )
        .agg(
            min_corner.alias("low"),
            max_corner.alias("high"),
            F.min("position").alias("picked"),
        )
        .withColumn(
            "is_wide",
            greatest(*(col("high")[axis] - col("low")[axis] for axis in AXES))
            > _EPSILON_M,
        )
        .select(struct("*").alias("box"))
    )


def _subdivide_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Expand each pair of boxes into all pairs of their child boxes."""
    parent_cell = struct(
        *(shiftright(col("box.cube")[axis], 1).alias(axis) for axis in AXES)
    )
    for side in ("a", "b"):
        pairs = (
            pairs.join(child_boxes, col(f"{side}.cube") == parent_cell)
            .drop(side)
            .withColumnRenamed("box", side)
        )
    return pairs


def _box_distance_m(a: Column, b: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in AXES
    ]
    return reduce(hypot, gaps)
