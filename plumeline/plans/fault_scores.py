"""Batch job that scores all stations for faults and records model evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from plumeline.models.fault_classifier import score_stations
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.sinks.tables import Table
from plumeline.sources.tables import read_archive, read_table


def write_fault_scores(
    spark: SparkSession, data_dir: str, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite and return the `scores` table, and overwrite the `quality` JSON with split sizes and test AUC."""
    scores = score_stations(
        *read_archive(spark, data_dir),
        read_table(spark, data_dir, "inspections"),
        rules,
    )
    station_scores = Table(spark, f"{output_dir}/scores").replace(scores.stations)
    split_counts = (
        count_if(col("split") == split).alias(f"{split}_stations")
        for split in ("train", "test")
    )
    metrics = station_scores.agg(
        *split_counts, lit(scores.test_auc).cast("double").alias("test_auc")
    )
    Table(spark, f"{output_dir}/quality", "json").replace(metrics)
    return station_scores
