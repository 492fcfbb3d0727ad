"""What-if analysis of alternative speed limits on historical episodes."""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.text import normalize_columns
from fleetpace.operators.limits import SpeedLimits, lasts
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables

_PARAMETERS = ("light_limit", "heavy_limit", "min_duration_s")
_MAX_SCENARIOS = 63


def limit_what_if(
    spark: SparkSession,
    data_dir: str,
    *,
    light_limits: tuple[int, ...] = (111, 121, 131),
    heavy_limits: tuple[int, ...] = (80, 88, 96),
    min_durations_s: tuple[int, ...] = (0, 30, 60),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count violations, vehicles and sites under every combination of limits and durations.

    Each episode gets a bitmask of the scenarios in which it is a violation. Masks are combined
    per vehicle and site with bitwise OR, so episodes are scanned once and never exploded.
    """
    grid = list(product(light_limits, heavy_limits, min_durations_s))
    if not 0 < len(grid) <= _MAX_SCENARIOS:
        raise ValueError(
            f"one run compares 1 to {_MAX_SCENARIOS} scenarios, not {len(grid)}"
        )
    tables = FleetTables(spark, data_dir)
    candidates = tables.events.filter(
        F.col("speed") >= min(*light_limits, *heavy_limits)
    )
    episodes = SpeedLimits(tables.register, rules).with_class(candidates)

    grouped_masks = (
        episodes.groupBy(
            *normalize_columns("plate", "site"), _scenario_bitmask(grid).alias("bits")
        )
        .count()
        .withColumn("pattern", F.col("bits"))
        .groupingSets([["pattern"], ["plate"], ["site"]], "pattern", "plate", "site")
        .agg(F.bit_or("bits").alias("bits"), F.sum("count").alias("rows"))
    )
    scenario_counts = (
        grouped_masks.withColumn(
            "scenario", F.explode(F.sequence(F.lit(0), F.lit(len(grid) - 1)))
        )
        .filter(F.bit_get("bits", "scenario") == 1)
        .groupBy("scenario")
        .agg(
            F.sum(F.when(F.isnotnull("pattern"), F.col("rows"))).alias("violations"),
            F.count("plate").alias("vehicles"),
            F.count("site").alias("sites"),
        )
    )
    scenarios = spark.range(0, len(grid), numPartitions=1).select(
        F.col("id").alias("scenario"),
        *(
            F.lit(list(values))[F.col("id")].alias(name)
            for name, values in zip(_PARAMETERS, zip(*grid))
        ),
    )
    return (
        scenarios.join(scenario_counts, "scenario", "left").fillna(0).drop("scenario")
    )


def _scenario_bitmask(grid: list[tuple[int, int, int]]) -> Column:
    """Return a bitmask with bit n set if the episode is a violation in scenario n."""

    def build_mask(param_index: int, predicate) -> Column:
        masks = {}
        for bit, scenario in enumerate(grid):
            masks[scenario[param_index]] = (
                masks.get(scenario[param_index], 0) | 1 << bit
            )
        matched_masks = (
            F.when(predicate(value), mask).otherwise(0) for value, mask in masks.items()
        )
        return reduce(
            lambda acc, mask: acc + mask, matched_masks, F.lit(0).cast("long")
        )

    def reaches_limit(limit: int) -> Column:
        return F.col("speed") >= limit

    speed_mask = (
        F.when(F.col("vehicle_class") == "light", build_mask(0, reaches_limit))
        .when(F.col("vehicle_class") == "heavy", build_mask(1, reaches_limit))
        .otherwise(0)
    )
    return speed_mask.bitwiseAND(build_mask(2, lasts))
