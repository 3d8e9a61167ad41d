"""Nearest-neighbor search over reported positions, using equi-joins on a spatial grid."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, row_number, struct

from plumeline.functions.geo import (
    AXES,
    to_grid_cell,
    distance_m,
    has_valid_position,
    position,
    to_cartesian,
)
from plumeline.operators.joins import join_aggregate
from plumeline.operators.ordered import last_rows
from plumeline.scratch import materialize

# The search radius grows by this factor per step, so 12 radii cover the range from under a millimetre upward.
_RADIUS_GROWTH_FACTOR = 4
_MAX_SEARCH_RADII = 12
# The search starts at the largest radius for which no grid cell has more candidates than this.
_DENSE_CELL_THRESHOLD = 256

_LOCATION_KEYS = ["group_id", "position"]


def join_within_radius(
    query_points: DataFrame,
    candidates: DataFrame,
    radius_m: float,
    same: Sequence[str] = (),
    unlike: str | None = None,
) -> DataFrame:
    """Join each query point (`position`) to the candidates (`other_position`) within `radius_m`, adding `distance_m`.

    Grid cells are as wide as the search diameter, so the search sphere intersects only the eight cells around one
    vertex. `same` lists additional join keys. If `unlike` is set, that column must differ from the candidates'
    `other_<unlike>`. This filter runs once per distinct value in a cell, before individual candidates are joined.
    """
    point = col("point")
    probe_cells = [
        struct(
            *(
                (floor(point[a] / (2 * radius_m) - 0.5) + offset).alias(a)
                for a, offset in zip(AXES, offsets)
            )
        )
        for offsets in itertools.product((0, 1), repeat=len(AXES))
    ]
    indexed_candidates = candidates.withColumn(
        "cube", to_grid_cell(to_cartesian(col("other_position")), 2 * radius_m)
    )
    probes = query_points.withColumn("point", to_cartesian(col("position"))).withColumn(
        "cube", explode(array(*probe_cells))
    )
    join_keys = ["cube", *same]
    if unlike:
        other_col = f"other_{unlike}"
        probes = join_aggregate(
            probes,
            indexed_candidates.select(*join_keys, other_col).distinct(),
            join_keys,
        )
        probes = probes.where(col(unlike) != col(other_col))
        join_keys = [*join_keys, other_col]
    return (
        probes.join(indexed_candidates, join_keys)
        .withColumn("distance_m", distance_m(col("position"), col("other_position")))
        .where(col("distance_m") <= radius_m)
        .drop("point", "cube")
    )


def get_latest_positions(readings: DataFrame) -> DataFrame:
    """Return each station's group and `position` from its latest reading with a valid position."""
    valid_readings = readings.where(has_valid_position())
    return last_rows(valid_readings, "station_id").select(
        "station_id", "group_id", position().alias("position")
    )


def nearest_stations(
    methane: DataFrame, k: int = 3, max_distance_m: float = 2000.0
) -> DataFrame:
    """Return each station's `k` nearest stations at other sites, ranked by distance and then by id.

    The search radius expands iteratively, and a station is resolved once it has `k` neighbors. Dense areas are
    therefore searched on a fine grid and sparse areas on a coarse one, with exact results in both.
    """
    stations = materialize(get_latest_positions(methane))
    candidates = materialize(_prune_candidates(stations, k))
    distance_window = Window.partitionBy(*_LOCATION_KEYS).orderBy(
        "distance_m", "neighbor_id"
    )

    pending_locations = stations.select(*_LOCATION_KEYS).distinct()
    results = []
    for radius_m in _search_radii(candidates, max_distance_m):
        matches = (
            join_within_radius(
                pending_locations, candidates, radius_m, unlike="group_id"
            )
            .select(
                *_LOCATION_KEYS,
                row_number().over(distance_window).alias("place"),
                "neighbor_id",
                "distance_m",
            )
            .where(col("place") <= k)
        )
        if radius_m < max_distance_m:
            matches = materialize(matches)
            resolved_locations = matches.where(col("place") == k).select(
                *_LOCATION_KEYS
            )
            matches = matches.join(resolved_locations, _LOCATION_KEYS, "left_semi")
            pending_locations = pending_locations.join(
                resolved_locations, _LOCATION_KEYS, "left_anti"
            )
        results.append(matches)
    neighbors = reduce(DataFrame.unionByName, results)
    return join_aggregate(stations, neighbors, _LOCATION_KEYS).select(
        "station_id", "place", "neighbor_id", "distance_m"
    )


def _prune_candidates(stations: DataFrame, k: int) -> DataFrame:
    """Limit the candidates at each position to those that can rank in the top `k`.

    Ties are broken by lowest id, so only the first `k` stations per group and position matter. A query excludes
    just one group, its own, so keeping `2 * k` of those per position is always sufficient.
    """
    for keys, limit in ((_LOCATION_KEYS, k), (["position"], 2 * k)):
        rank = row_number().over(Window.partitionBy(*keys).orderBy("station_id"))
        stations = stations.withColumn("rank", rank).where(col("rank") <= limit)
    return stations.select(
        col("station_id").alias("neighbor_id"),
        col("group_id").alias("other_group_id"),
        col("position").alias("other_position"),
    )


def _search_radii(candidates: DataFrame, max_distance_m: float) -> list[float]:
    """Return the search radii in ascending order, starting at the largest one whose grid has no dense cell."""
    radii = [
        max_distance_m / _RADIUS_GROWTH_FACTOR**step
        for step in reversed(range(_MAX_SEARCH_RADII))
    ]
    min_dense_radius = (
        candidates.withColumn("radius_m", explode(lit(radii[1:])))
        .groupBy(
            "radius_m",
            to_grid_cell(to_cartesian(col("other_position")), 2 * col("radius_m")),
        )
        .count()
        .where(col("count") > _DENSE_CELL_THRESHOLD)
        .agg(F.min("radius_m"))
        .first()[0]
    )
    return (
        radii[-1:]
        if min_dense_radius is None
        else radii[radii.index(min_dense_radius) - 1 :]
    )
