"""Tests that corpus operators stay parallel, including under data skew where one key holds a third of the rows."""

import re

import numpy as np
from pyspark.sql.functions import col, lit, spark_partition_id, when

from plumeline.llm import queries
from plumeline.llm.corpus import read_documents
from plumeline.llm.joins import MAX_BROADCAST_BYTES_KEY, join_annotations, salted_join
from plumeline.llm.tasks import aggregate_to_array
from tests.llm.documents import documents
from tests.rows import configured


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_distributes_hot_key_without_aqe(spark):
    session = spark.newSession()
    sql_conf = {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 24,
    }
    for key, value in sql_conf.items():
        session.conf.set(f"spark.sql.{key}", value)
    skewed_df = session.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined_df = salted_join(
        skewed_df, session.range(0, 60_000, 2).toDF("key"), ["key"], "id", "left"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 3 * 60_000 / 24


def test_annotations_are_broadcast_only_within_size_limit(spark):
    docs = documents(spark, [(1, "a")])
    annotations_df = spark.range(1000).select("id", lit(0).alias("value"))
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), configured(
        spark, MAX_BROADCAST_BYTES_KEY, "99000"
    ):
        small_df, large_df = (
            join_annotations(docs, annotations_df, {"id": col("doc_id")}, lit(size))[0]
            for size in (8, 800)
        )
        assert "Broadcast" in get_executed_plan(
            small_df
        ) and "Broadcast" not in get_executed_plan(large_df)


def test_aggregate_to_array_merges_all_partitions(spark):
    def update_counts(acc, values):
        np.add.at(acc, values.to_numpy() % len(acc), 1)

    assert (
        aggregate_to_array(
            spark.range(10_500, numPartitions=7), update_counts, (3000,), np.int64
        ).tolist()
        == [4] * 1500 + [3] * 1500
    )


def test_single_file_is_repartitioned_to_default_parallelism(spark, small_dir):
    docs = read_documents(spark, small_dir)
    assert (
        docs.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_token_counts_prunes_columns_and_runs_in_one_pass_without_shuffle(
    spark, small_dir, tmp_path
):
    read_documents(spark, small_dir).write.parquet(str(tmp_path / "documents.parquet"))
    plan = get_executed_plan(queries.token_counts(spark, str(tmp_path)))
    assert re.findall("Exchange|ArrowEvalPython", plan) == ["ArrowEvalPython"]
    assert "struct<doc_id:bigint,text:string>" in plan
