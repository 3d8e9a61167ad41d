"""Graph algorithms over a table of undirected edges `(a, b)`.

Iterations use only aggregations and equi-joins, so no single task collects all edges of a high-degree node. Each
iteration is checkpointed to shared storage, which truncates lineage and limits recomputation after executor loss.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from plumeline.operators.joins import join_aggregate
from plumeline.scratch import IterationState, create_temp_folder


def with_connected_component(
    nodes: DataFrame, node_column: str, edges: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column` with the lowest node ID in each node's connected component, which may be its own.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). It reduces each component to a star in a number of iterations that is logarithmic in practice.
    """
    state = IterationState()
    oriented_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    current_edges = state.advance(
        oriented_edges.where(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = state.advance(_small_star(_large_star(current_edges)))
    components = current_edges.withColumnsRenamed(
        {"high": node_column, "low": output_column}
    )
    return nodes.join(components, node_column, "left").withColumn(
        output_column, coalesce(output_column, node_column)
    )


def _min_lower_neighbor(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbor, if it has a lower one."""
    joined = join_aggregate(edges, _min_lower_neighbor(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the lowest of those neighbors."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_aggregate(edges, _min_lower_neighbor(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def multi_source_bfs(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from all `sources` (column `node`). `edges` must list both directions.

    Returns each reachable `node` with its `hops` and `source_id`, the lowest ID among its nearest sources. A
    frontier's neighbors are in the same or an adjacent level, so each iteration reads only the last two frontiers.
    """
    cached_edges = edges.repartition("a").sortWithinPartitions("a").persist()
    try:
        return _expand_frontiers(sources, cached_edges)
    finally:
        cached_edges.unpersist()


def _expand_frontiers(sources: DataFrame, edges: DataFrame) -> DataFrame:
    spark = sources.sparkSession
    frontiers_dir = create_temp_folder(spark, "rings")
    frontier = sources.select("node", col("node").alias("source_id"))
    schema = frontier.schema
    previous_frontier = frontier.limit(0)
    for hops in itertools.count():
        path = (frontiers_dir / f"hops={hops}").path
        frontier.write.parquet(path)
        stored_frontier = spark.read.schema(schema).parquet(path)
        if stored_frontier.isEmpty():
            return spark.read.schema(schema).parquet(frontiers_dir.path)
        frontier = (
            edges.join(stored_frontier.withColumnRenamed("node", "a"), "a")
            .groupBy(col("b").alias("node"))
            .agg(F.min("source_id").alias("source_id"))
            .join(stored_frontier.unionByName(previous_frontier), "node", "left_anti")
        )
        previous_frontier = stored_frontier
