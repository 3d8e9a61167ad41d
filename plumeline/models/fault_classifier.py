"""Classify faulty sensors using technician inspection results as labels."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    lit,
    percentile_approx,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from plumeline.functions.clock import to_utc_date
from plumeline.functions.numbers import finite_or_null, is_finite, share
from plumeline.operators.calibration import calibrate
from plumeline.operators.ordered import last_rows
from plumeline.operators.peers import aggregate_station_slots
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize

log = logging.getLogger(__name__)

# Degrees Celsius. Thermometers report their error codes outside this range.
_PLAUSIBLE_TEMPERATURE_RANGE = (-60.0, 70.0)


@dataclass(frozen=True)
class FaultScores:
    """The `label`, `split` and `fault_score` of each station, and the ROC AUC on the test split."""

    stations: DataFrame
    test_auc: float | None


def build_station_labels(stations: DataFrame, inspections: DataFrame) -> DataFrame:
    """Label each station with its latest inspection result, holding out the most recent day as the `test` split."""
    labeled_inspections = inspections.where(col("faulty").isNotNull())
    labels = last_rows(
        labeled_inspections, "station_id", order=["inspected_at", "inspection_id"]
    ).join(stations, "station_id", "left_semi")
    inspection_date = to_utc_date("inspected_at")
    split = when(
        inspection_date == labels.select(F.max(inspection_date)).scalar(), "test"
    ).otherwise("train")
    return labels.select(
        "station_id", col("faulty").alias("label"), split.alias("split")
    )


def build_station_features(
    methane: DataFrame, temperature: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build fault detection features per station. Peer comparisons distinguish real leaks from sensor faults."""
    value = col("calibrated")
    slots = aggregate_station_slots(
        calibrate(methane, temperature, rules),
        rules,
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (F.min("concentration") == F.max("concentration")).alias("is_flat"),
        (F.min("event_ts") != F.max("event_ts")).alias("spans_time"),
    )
    slot_mean = col("total") / col("n")
    peer_mean = col("peer_mean")
    relative_offset = try_divide(
        slot_mean - peer_mean, F.abs(slot_mean) + F.abs(peer_mean)
    )
    relative_range = try_divide(col("high") - col("low"), F.abs("high") + F.abs("low"))
    is_high = col("high") > rules.leak_threshold
    clean_air_mean = when(~is_high & (col("low") >= 0), slot_mean)

    def median(column: Column) -> Column:
        return percentile_approx(column, 0.5)

    slot_features = slots.groupBy("station_id").agg(
        share(col("low") < 0).alias("negative"),
        share(col("is_flat") & col("spans_time")).alias("frozen"),
        share(is_high).alias("high"),
        share(is_high & (peer_mean <= rules.leak_threshold)).alias("high_alone"),
        share(is_high & (col("low") <= rules.leak_threshold)).alias("spiking"),
        median(slot_mean).alias("level"),
        F.max("high").alias("peak"),
        stddev_pop(clean_air_mean).alias("wander"),
        try_divide(covar_pop(clean_air_mean, "slot"), var_pop("slot")).alias("trend"),
        median(relative_range).alias("swing"),
        median(relative_offset).alias("offset"),
        avg(F.abs(relative_offset)).alias("disagreement"),
    )
    unreadable_rate = share(col("concentration").isNull() | ~is_finite("concentration"))
    bad_temp_rate = 1 - share(col("temperature").between(*_PLAUSIBLE_TEMPERATURE_RANGE))
    features = (
        methane.groupBy("station_id")
        .agg(unreadable_rate.alias("unreadable"))
        .join(
            temperature.groupBy("station_id").agg(
                bad_temp_rate.alias("bad_temperature")
            ),
            "station_id",
            "left",
        )
        .join(slot_features, "station_id", "left")
    )
    return features.withColumns(
        {name: zeroifnull(finite_or_null(col(name))) for name in features.columns[1:]}
    )


def score_stations(
    methane: DataFrame,
    temperature: DataFrame,
    inspections: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> FaultScores:
    """Train a random forest on the `train` split, score all stations, and evaluate on the `test` split."""
    features = materialize(build_station_features(methane, temperature, rules))
    labeled = features.join(
        build_station_labels(features, inspections), "station_id", "left"
    )
    stations = materialize(
        labeled.fillna("unlabeled", "split").withColumn(
            "target", col("label").cast("double")
        )
    )
    split_label_pairs = {
        tuple(row) for row in stations.select("split", "label").distinct().collect()
    }

    def has_both_labels(split: str) -> bool:
        return {(split, True), (split, False)} <= split_label_pairs

    if has_both_labels("train"):
        vectors = VectorAssembler(
            inputCols=features.columns[1:], outputCol="features"
        ).transform(stations)
        forest = RandomForestClassifier(
            labelCol="target", numTrees=60, maxDepth=6, minInstancesPerNode=2, seed=0
        )
        scored = forest.fit(vectors.where(col("split") == "train")).transform(vectors)
        scored = scored.withColumn("fault_score", vector_to_array("probability")[1])
    else:
        log.warning(
            "The training verdicts lack a faulty or a sound sensor, so all stations score the same"
        )
        scored = stations.withColumn("fault_score", lit(0.5))

    test_auc = None
    if has_both_labels("test"):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="fault_score", labelCol="target"
        )
        test_auc = evaluator.evaluate(scored.where(col("split") == "test"))
    log.info("Area under the ROC curve on the test stations: %s", test_auc)
    return FaultScores(
        scored.select("station_id", "label", "split", "fault_score"), test_auc
    )
