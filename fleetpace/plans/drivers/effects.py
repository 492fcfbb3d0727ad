"""Estimation of driver and vehicle effects on excess speed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.text import normalize_columns_or_null
from fleetpace.operators.joins import broadcast_if_small, union_by_name
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint_with_metrics


def driver_vehicle_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = 10,
    shrinkage: float = 10.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Decompose the speed over the limit into driver and vehicle effects.

    Fits ``excess = mean + driver effect + vehicle effect`` by alternating least squares.
    ``shrinkage`` is a pseudo-count of average violations that shrinks small-sample effects to 0.
    Episodes are aggregated to one row per driver-vehicle pair before the first iteration.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    excess = (F.col("speed") - F.col("speed_limit")).alias("excess")
    pairs, metrics = checkpoint_with_metrics(
        violations(FleetTables(spark, data_dir), rules)
        .filter(F.col("speed") <= rules.top_plausible_speed)
        .select("event_id", *normalize_columns_or_null("driver_name", "plate"), excess)
        .dropna()
        .distinct()
        .groupBy(F.col("driver_name").alias("driver"), F.col("plate").alias("vehicle"))
        .agg(F.count("*").alias("rows"), F.sum("excess").alias("excess")),
        mean=F.sum("excess") / F.sum("rows"),
    )

    def fit_effects(kind: str, pairs_df: DataFrame) -> DataFrame:
        expected = F.col("rows") * (F.col("effect") + F.lit(metrics["mean"]))
        effect = F.sum(F.col("excess") - expected) / (F.sum("rows") + shrinkage)
        return broadcast_if_small(
            pairs_df.groupBy(kind).agg(
                F.sum("rows").alias("violations"), effect.alias("effect")
            )
        )

    with_vehicle_effects = pairs.withColumn("effect", F.lit(0.0))
    for _ in range(iterations):
        drivers = fit_effects("driver", with_vehicle_effects)
        vehicles = fit_effects("vehicle", pairs.join(drivers, "driver"))
        with_vehicle_effects = pairs.join(vehicles, "vehicle")
    return union_by_name(
        _label_effects(drivers, "driver"), _label_effects(vehicles, "vehicle")
    )


def _label_effects(effects: DataFrame, kind: str) -> DataFrame:
    label = F.lit(kind).alias("kind")
    name = F.col(kind).alias("name")
    return effects.select(label, name, "violations", "effect")
