"""Tests that query plans keep the operators parallel on large and skewed data."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import (
    count,
    greatest,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from plumeline.functions.geo import position
from plumeline.operators.averages import rolling_averages_from_panes, aggregate_to_panes
from plumeline.operators.joins import join_aggregate
from plumeline.operators.leaks import with_previous_reading
from plumeline.operators.nearest import nearest_stations, join_within_radius
from plumeline.operators.ordered import aggregate_runs
from plumeline.operators.peers import pair_agreement
from plumeline.queries import catalog
from plumeline.rules import DEFAULT_RULES
from tests.rows import configured, values

QUERIES = catalog()
ORDER_DEPENDENT_QUERIES = [
    "asof_baseline",
    "lateness_audit",
    "peer_faulty_sensors",
    "station_timeseries",
    "stuck_sensors",
    "threshold_backtest",
]


def iter_plan_nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from iter_plan_nodes(children.apply(i))


def is_aggregated(plan):
    """Return whether every path from a leaf node to `plan` passes through an Aggregate node."""
    children = plan.children()
    child_nodes = [children.apply(i) for i in range(children.size())]
    return plan.nodeName() == "Aggregate" or (
        bool(child_nodes) and all(map(is_aggregated, child_nodes))
    )


def execution(spark, data_dir, query_name):
    return QUERIES[query_name](spark, data_dir)._jdf.queryExecution()


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_windows_never_partition_raw_rows_by_key_alone(spark, rough_dir, name):
    windows = [
        node
        for node in iter_plan_nodes(execution(spark, rough_dir, name).optimizedPlan())
        if node.nodeName() == "Window"
    ]
    assert windows
    for window in windows:
        assert is_aggregated(window) or re.search(
            "_block|_lane|_level", window.partitionSpec().toString()
        )


@pytest.mark.parametrize(
    "name",
    ["alerts_during_faults", "nearest_stations", "reporting_gaps", "fresh_status"],
)
def test_range_and_distance_conditions_avoid_nested_loop_joins(spark, rough_dir, name):
    assert not re.search(
        "NestedLoop|Cartesian",
        execution(spark, rough_dir, name).executedPlan().toString(),
    )


def test_calibration_uses_shuffled_hash_join_without_broadcast(spark, rough_dir):
    plan = execution(spark, rough_dir, "calibrate").executedPlan().toString()
    assert re.findall(r"\w+Join", plan) == ["ShuffledHashJoin"]


def test_join_aggregate_splits_skewed_partition(spark):
    skewed_df = spark.range(60_000, numPartitions=6).withColumn(
        "key", greatest("id", lit(59_000))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with ExitStack() as stack:
        for key, value in skew_join_conf.items():
            stack.enter_context(configured(spark, key, value))
        joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plain(spark):
    """Return a session with AQE and automatic broadcast joins disabled, as a caller's own session might be."""
    session = spark.newSession()
    conf = {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 24,
    }
    for key, value in conf.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


def network(session, num_rows, **overrides):
    """Generate calibrated readings from SQL expressions over the row `id`, one reading per station by default."""
    defaults = {
        "seq": "id",
        "station_id": "id",
        "group_id": "id",
        "second": "0",
        "calibrated": "double(id)",
    }
    expressions = defaults | {"latitude": "34.8d", "longitude": "-118.2d"} | overrides
    df = session.range(num_rows).selectExpr(
        *(f"{sql} AS {name}" for name, sql in expressions.items())
    )
    return df.withColumn("event_ts", timestamp_seconds("second"))


def get_max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_numpy()
    )
    return partition_sizes.max() / partition_sizes.sum()


def count_join_output_rows(df):
    df.collect()
    joins = [
        node
        for node in iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        if "Join" in node.nodeName()
    ]
    return sum(join.metrics().apply("numOutputRows").value() for join in joins)


SKEWED_KEY_EXPR = "if(id % 3 = 0, 0, id)"


@pytest.mark.parametrize(
    "timing",
    [{"second": "id div 600"}, {"second": "id * 200"}, {"seq": "id * 100000"}],
    ids=["fast station", "long history", "storm in one second"],
)
def test_lag_over_skewed_station_is_spread_across_partitions(plain, timing):
    readings_df = network(plain, 60_000, station_id=SKEWED_KEY_EXPR, **timing)
    assert (
        get_max_partition_share(with_previous_reading(readings_df, DEFAULT_RULES)) < 0.1
    )


def test_rolling_averages_over_long_history_are_spread_across_partitions(plain):
    readings_df = network(plain, 9000, station_id=SKEWED_KEY_EXPR, second="id * 2000")
    assert (
        get_max_partition_share(
            rolling_averages_from_panes(aggregate_to_panes(readings_df))
        )
        < 0.1
    )


def test_run_aggregation_over_long_history_is_spread_across_partitions(plain):
    readings_df = network(plain, 60_000, station_id=SKEWED_KEY_EXPR, second="id * 200")
    assert (
        get_max_partition_share(aggregate_runs(readings_df, "station_id", "calibrated"))
        < 0.1
    )


def test_pair_agreement_salts_join_key_for_large_site(plain):
    pairs_df = pair_agreement(network(plain, 200, group_id="0"))
    joins = [
        node
        for node in iter_plan_nodes(pairs_df._jdf.queryExecution().sparkPlan())
        if "Join" in node.nodeName()
    ]
    assert ["lane" in join.leftKeys().toString() for join in joins] == [True]
    assert values(pairs_df, "station_b", "station_a", "bias") == [
        (b, a, a - b) for b in range(200) for a in range(b)
    ]


def test_radius_join_avoids_pairing_rows_within_dense_group(plain):
    dense_df = network(
        plain, 20_002, group_id="greatest(id - 19999, 0)", latitude="34.8d + id * 1e-8"
    )
    positions_df = dense_df.select("group_id", position().alias("position"))
    pairs_df = join_within_radius(
        positions_df,
        positions_df.toDF("other_group_id", "other_position"),
        2000.0,
        unlike="group_id",
    )
    assert count_join_output_rows(pairs_df.agg(count("*"))) < 10 * 20_002
    neighbors = values(nearest_stations(dense_df), "station_id", "place", "neighbor_id")
    assert neighbors[:40_000] == [
        (station, rank, 19_999 + rank) for station in range(20_000) for rank in (1, 2)
    ]
    assert neighbors[-3:] == [
        (20_001, 1, 20_000),
        (20_001, 2, 19_999),
        (20_001, 3, 19_998),
    ]
