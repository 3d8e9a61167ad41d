"""What-if analyses that rerun leak detection with different parameters or inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from plumeline.operators import leaks
from plumeline.operators.lateness import drop_late_rows
from plumeline.operators.redeliveries import drop_redeliveries
from plumeline.operators.screening import detect_warnings, get_leak_candidate_readings
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize

_READING_ID_COLUMNS = ("seq", "station_id", "group_id", "event_ts")


def threshold_backtest(
    methane: DataFrame,
    temperature: DataFrame,
    rules: Rules = DEFAULT_RULES,
    thresholds: Sequence[int] = (3000, 4000, 5000, 7500, 10000),
    limits_s: Sequence[int] = (10, 20, 40),
) -> DataFrame:
    """Count warnings, alerts and alerted sites for every combination of threshold and time limit.

    A reading's predecessor does not depend on the parameters, so the readings are sorted only once. Only the
    warnings from the most permissive combination are then evaluated against the rest of the grid.
    """
    param_cols = ["threshold", "within_s"]

    def explode_param_grid(df: DataFrame) -> DataFrame:
        per_threshold = df.withColumn("threshold", explode(lit(list(thresholds))))
        return per_threshold.withColumn("within_s", explode(lit(list(limits_s))))

    relaxed_rules = replace(
        rules, leak_threshold=min(thresholds), leak_within_s=max(limits_s)
    )
    warnings = (
        leaks.with_previous_reading(
            get_leak_candidate_readings(methane, temperature, relaxed_rules),
            relaxed_rules,
        )
        .where(
            leaks.is_warning(relaxed_rules.leak_threshold, relaxed_rules.leak_within_s)
        )
        .transform(explode_param_grid)
        .where(leaks.is_warning(col("threshold"), col("within_s")))
        .select(*param_cols, *_READING_ID_COLUMNS)
    )
    outcomes = leaks.with_previous_warning(warnings, relaxed_rules, *param_cols).select(
        *param_cols,
        "seq",
        when(leaks.is_alert(col("within_s")), col("group_id")).alias("alerted"),
    )
    param_grid = explode_param_grid(methane.sparkSession.range(1)).select(*param_cols)
    return (
        outcomes.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            count("seq").alias("warnings"),
            count("alerted").alias("alerts"),
            count_distinct("alerted").alias("alerted_groups"),
        )
    )


def redelivery_impact(
    methane: DataFrame, temperature: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count warnings and alerts per site, with and without deduplicating redelivered readings.

    Duplicates share the same station, event second and value, so they calibrate identically and can be
    dropped after calibration.
    """
    candidates = get_leak_candidate_readings(
        methane, temperature, replace(rules, drop_redeliveries=False)
    )
    readings = materialize(
        candidates.select(*_READING_ID_COLUMNS, "concentration", "calibrated")
    )
    raw_warnings = leaks.leak_warnings(readings, rules).withColumn(
        "deduped", lit(False)
    )
    deduped_warnings = leaks.leak_warnings(
        drop_redeliveries(readings).drop("copies"), rules
    )
    warnings = raw_warnings.unionByName(
        deduped_warnings.withColumn("deduped", lit(True))
    )

    is_deduped = col("deduped")
    is_alert = leaks.is_alert(rules.leak_within_s)
    return (
        leaks.with_previous_warning(warnings, rules, "deduped")
        .groupBy("group_id")
        .agg(
            count_if(~is_deduped).alias("warnings"),
            count_if(~is_deduped & is_alert).alias("alerts"),
            count_if(is_deduped).alias("warnings_deduped"),
            count_if(is_deduped & is_alert).alias("alerts_deduped"),
        )
    )


def late_data_impact(
    methane: DataFrame, temperature: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count missed and spurious alerts per site caused by live detection dropping late rows."""
    on_time_methane = materialize(
        drop_late_rows(methane.select(*_READING_ID_COLUMNS, "concentration"), rules)
    )
    on_time_temperature = drop_late_rows(temperature, rules)

    def detect_alerts(
        readings: DataFrame, temperatures: DataFrame, flag_col: str
    ) -> DataFrame:
        return (
            leaks.with_previous_warning(
                detect_warnings(readings, temperatures, rules), rules
            )
            .where(leaks.is_alert(rules.leak_within_s))
            .select("group_id", "seq", lit(True).alias(flag_col))
        )

    return (
        detect_alerts(methane, temperature, "in_full")
        .join(
            detect_alerts(on_time_methane, on_time_temperature, "in_live"),
            ["group_id", "seq"],
            "full",
        )
        .groupBy("group_id")
        .agg(
            count("in_full").alias("full_alerts"),
            count("in_live").alias("live_alerts"),
            count_if(col("in_live").isNull()).alias("missed"),
            count_if(col("in_full").isNull()).alias("spurious"),
        )
    )
