"""Estimate the position and strength of each leak from nearby sensors.

Every incident is assigned to exactly one leak. Around each leak's strongest site, sources of unknown position, width
and strength are fitted to the sensor observations (`plume_fit`). Strength is in sensor units and is proportional to
the emission rate under steady weather. For wind-based mass flow estimates, see `leak_rates`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    hypot,
    least,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    percentile_approx,
    sequence,
    struct,
    zeroifnull,
)

from plumeline.functions.clock import period_of, seconds_between
from plumeline.functions.geo import (
    to_grid_cell,
    has_valid_position,
    translate_position,
    offset_m,
    position,
    to_cartesian,
)
from plumeline.models import plume_fit
from plumeline.operators.graph import with_connected_component
from plumeline.operators.joins import join_aggregate
from plumeline.operators.nearest import join_within_radius
from plumeline.operators.peers import with_slot
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize

# Pickle `plume_fit` by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(plume_fit)

_FIT_COLUMNS = ("east", "north", "spread_m", "strength", "explained", "error_m")


@dataclass(frozen=True)
class PlumeConfig:
    """The typical plume width and the distance thresholds used to group and locate leaks.

    An incident is assigned to the leak of the strongest concurrent incident within `shared_m`. Sensors within
    `reach_m` are used to locate a leak, and sensors in the same grid cell of size `spot_m` count as one.
    """

    spread_m: float = 150.0
    shared_m: float = 500.0
    reach_m: float = 1500.0
    spot_m: float = 25.0


DEFAULT_PLUME_CONFIG = PlumeConfig()


def compute_excess_field(
    calibrated: DataFrame, config: PlumeConfig, rules: Rules
) -> DataFrame:
    """Compute the concentration above background per site, grid cell (`spot`) and slot.

    A sensor's background level is its lower quartile. For collocated sensors the minimum excess is used, because a
    leak raises all of them and a fault does not.
    """
    slot_means = materialize(
        with_slot(calibrated, rules)
        .where(has_valid_position() & (col("calibrated") > 0))
        .groupBy("station_id", "group_id", "slot", "latitude", "longitude")
        .agg(avg("calibrated").alias("level"))
    )
    background = slot_means.groupBy("station_id").agg(
        percentile_approx("level", 0.25).alias("usual")
    )
    excess = greatest(
        col("level") - least("usual", lit(rules.leak_threshold)), lit(0.0)
    )
    return (
        join_aggregate(slot_means, background, "station_id")
        .groupBy(
            "group_id",
            to_grid_cell(to_cartesian(position()), config.spot_m).alias("spot"),
            "slot",
        )
        .agg(F.min(position()).alias("position"), F.min(excess).alias("excess"))
    )


def explode_leak_slots(rules: Rules) -> Column:
    first_slot, last_slot = (
        period_of(column, rules.slot_s) for column in ("started_at", "ended_at")
    )
    return explode(sequence(first_slot, last_slot, lit(rules.slot_s)))


def group_incidents_into_leaks(
    incidents: DataFrame, excess_field: DataFrame, config: PlumeConfig, rules: Rules
) -> DataFrame:
    """Return one row per `leak`, with its time range and number of `incidents`.

    The site, `position` and `dose` come from the strongest incident. An incident without a valid position becomes
    its own leak, with a null position.
    """
    located = (
        incidents.withColumn("slot", explode_leak_slots(rules))
        .join(excess_field, ["group_id", "slot"], "left")
        .groupBy("group_id", "started_at", "ended_at")
        .agg(
            mode("position", deterministic=True).alias("position"),
            F.sum("excess").alias("dose"),
        )
        .withColumns(
            {"incidents": lit(1).cast("bigint"), "leak": monotonically_increasing_id()}
        )
    )
    return _merge_into_strongest(materialize(located), config.shared_m, config, rules)


def locate_leak_sources(
    calibrated: DataFrame,
    incidents: DataFrame,
    config: PlumeConfig = DEFAULT_PLUME_CONFIG,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per leak, with its strongest site, estimated source position, strength and fit quality.

    The `incidents` column sums to the number of input incidents. A fit is `determined` if its position error is less
    than the typical spread. Otherwise the source falls back to the site's position and the strength observed there;
    both are null if the site has no valid position. `emitted` is the strength times the duration in seconds, and
    `explained` is the fraction of squared excess in the surrounding grid cells (`spots`) that the fit accounts for.
    """
    excess_field = materialize(compute_excess_field(calibrated, config, rules))
    leaks = group_incidents_into_leaks(incidents, excess_field, config, rules)
    # Aggregating by grid cell bounds the number of observations per leak, regardless of sensor density.
    cells = excess_field.groupBy("spot", "slot").agg(
        F.min("position").alias("other_position"), avg("excess").alias("excess")
    )
    offset = offset_m(col("position"), col("other_position"))
    observations = (
        join_within_radius(
            leaks.withColumn("slot", explode_leak_slots(rules)),
            cells,
            config.reach_m,
            same=["slot"],
        )
        .groupBy("leak", "spot")
        .agg(
            *(avg(offset[axis]).alias(axis) for axis in ("east", "north")),
            avg("excess").alias("excess"),
        )
    )
    fitted = leaks.join(
        _fit_leak_sources(observations.drop("spot"), config), "leak", "left"
    )
    sources = materialize(
        fitted.withColumn(
            "position", translate_position(col("position"), col("east"), col("north"))
        )
    )
    return _merge_into_strongest(sources, config.spread_m, config, rules).select(
        "group_id",
        "started_at",
        "ended_at",
        "incidents",
        "position.*",
        col("error_m").isNotNull().alias("determined"),
        "error_m",
        hypot("east", "north").alias("distance_m"),
        "spread_m",
        "strength",
        (col("strength") * (seconds_between("started_at", "ended_at") + 1)).alias(
            "emitted"
        ),
        zeroifnull("spots").alias("spots"),
        "explained",
    )


def _fit_leak_sources(observations: DataFrame, config: PlumeConfig) -> DataFrame:
    unit_m = config.spread_m
    reach_m = config.reach_m
    column_names = _FIT_COLUMNS

    def fit_leak(table: pa.Table) -> pa.Table:
        table = table.sort_by([("east", "ascending"), ("north", "ascending")])
        positions = np.column_stack((table["east"], table["north"])) / unit_m
        excess = table["excess"].to_numpy()
        fit = plume_fit.fit_source(positions, excess)
        if fit.error < 1 and np.hypot(fit.east, fit.north) * unit_m < reach_m:
            lengths_m = [
                unit_m * length for length in (fit.east, fit.north, fit.spread)
            ]
            values = [*lengths_m, fit.strength, fit.explained, unit_m * fit.error]
        else:
            values = [
                0.0,
                0.0,
                None,
                excess[np.hypot(*positions.T).argmin()],
                None,
                None,
            ]
        columns = {
            name: pa.array([value], pa.float64())
            for name, value in zip(column_names, values)
        }
        return pa.table({"leak": table["leak"][:1], "spots": [len(table)], **columns})

    schema = ", ".join(
        ["leak bigint", "spots bigint", *(f"{name} double" for name in column_names)]
    )
    return observations.groupBy("leak").applyInArrow(fit_leak, schema)


def _merge_into_strongest(
    leaks: DataFrame, radius_m: float, config: PlumeConfig, rules: Rules
) -> DataFrame:
    """Link each leak to the strongest concurrent leak within `radius_m`, then merge each connected component."""
    rank = struct("dose", "group_id", "started_at", "leak")
    leak_slots = leaks.withColumn("slot", explode_leak_slots(rules))
    strongest_per_cell = (
        leak_slots.groupBy(
            to_grid_cell(to_cartesian(col("position")), config.spot_m), "slot"
        )
        .agg(
            F.max(rank).alias("rival"), max_by("position", rank).alias("other_position")
        )
        .select("slot", "rival", "other_position")
    )
    nearby = join_within_radius(leak_slots, strongest_per_cell, radius_m, same=["slot"])
    edges = nearby.groupBy(col("leak").alias("a")).agg(
        F.max("rival")["leak"].alias("b")
    )
    agg_fns = {"started_at": F.min, "ended_at": F.max, "incidents": F.sum}
    strongest = max_by(struct(*leaks.drop(*agg_fns).columns), rank).alias("strongest")
    components = with_connected_component(leaks, "leak", edges, "merged").groupBy(
        "merged"
    )
    aggregates = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    return materialize(
        components.agg(strongest, *aggregates).select("strongest.*", *agg_fns)
    )
