"""Graph analysis of the sensor network defined by the `nearest_sensors` lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, inline, struct, zeroifnull

from plumeline.functions.text import parse_id_list
from plumeline.operators.graph import multi_source_bfs, with_connected_component
from plumeline.operators.joins import join_aggregate
from plumeline.scratch import materialize


def build_sensor_graph(methane: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the stations and their edges `(a, b)` in both directions. Ids with no readings are excluded.

    A station repeats its neighbor list in every reading, so the lists are deduplicated before parsing.
    """
    adjacency_lists = materialize(
        methane.select("station_id", "nearest_sensors").distinct()
    )
    stations = adjacency_lists.select("station_id").distinct()
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    raw_edges = adjacency_lists.select(
        col("station_id").alias("a"),
        explode(parse_id_list("nearest_sensors")).alias("b"),
    )
    valid_edges = join_aggregate(
        raw_edges.where(col("a") != col("b")),
        stations.withColumnRenamed("station_id", "b"),
        "b",
    )
    return stations, materialize(valid_edges.select(inline(both_directions)).distinct())


def network_components(methane: DataFrame) -> DataFrame:
    """Return each station's connected component (labeled by its lowest station id), component size and degree."""
    stations, edges = build_sensor_graph(methane)
    components = with_connected_component(stations, "station_id", edges, "component_id")
    sizes = components.groupBy("component_id").agg(count("*").alias("component_size"))
    degrees = edges.groupBy(col("a").alias("station_id")).agg(count("*").alias("links"))
    return join_aggregate(
        components.join(degrees, "station_id", "left"), sizes, "component_id"
    ).select(
        "station_id",
        "component_id",
        "component_size",
        zeroifnull("links").alias("links"),
    )


def hops_from_alert(methane: DataFrame, status: DataFrame) -> DataFrame:
    """Return each station's nearest alerting station and the hop count to it, or nulls if none is reachable."""
    stations, edges = build_sensor_graph(methane)
    alerting_stations = stations.join(
        status.where(col("alert_status") == 1), "station_id", "left_semi"
    )
    hop_counts = multi_source_bfs(
        alerting_stations.withColumnRenamed("station_id", "node"), edges
    )
    return stations.join(
        hop_counts.withColumnRenamed("node", "station_id"), "station_id", "left"
    ).select("station_id", "hops", "source_id")
