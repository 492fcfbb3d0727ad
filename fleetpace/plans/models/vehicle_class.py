"""Predict the vehicle class and speed limit for episodes whose category has no limit."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import timestamp_ntz_lit
from fleetpace.functions.text import normalize_columns
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.operators.limits import SpeedLimits
from fleetpace.operators.logistic import fit_probability
from fleetpace.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint

# The effect of speed is modelled as piecewise linear between these knots.
_SPEED_KNOTS = (70, 90, 100, 110, 120, 140)
# Pseudo-count per class that smooths the class ratio towards 1:1 for cities with little data.
_LOCATION_PRIOR_WEIGHT = 25


def vehicle_class_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Suggest the light or heavy vehicle speed limit for episodes whose category has no limit.

    Trains on labelled episodes before ``run_date``, using speed, duration and city as features, and
    scores all others. Later episodes with a ``known_class`` can serve as a test set. Readings are
    binned and pre-aggregated, so the training table doesn't grow with the number of episodes.
    """
    tables = FleetTables(spark, data_dir)
    is_plausible = (F.col("speed") > 0) & (F.col("speed") <= rules.top_plausible_speed)
    is_training_row = F.isnotnull("known_class") & (
        F.col("event_ts") < timestamp_ntz_lit(run_date)
    )
    episodes = (
        SpeedLimits(tables.register, rules)
        .with_class(tables.events, "known_class")
        .select(
            "event_id",
            "known_class",
            F.coalesce(is_training_row, F.lit(False)).alias("is_example"),
            F.when(is_plausible, F.floor("speed")).alias("speed"),
            F.floor(F.log1p("duration_s")).alias("log_duration"),
            F.xxhash64(*normalize_columns("state", "city")).alias("place"),
        )
        .distinct()
    )

    is_light = F.col("known_class") == "light"
    group_cols = ["known_class", "speed", "log_duration"]
    example_counts = checkpoint(
        episodes.filter("is_example").groupBy(*group_cols, "place").count()
    )
    light_count, heavy_count = (
        F.sum(F.col("count") * mask.cast("int")) for mask in (is_light, ~is_light)
    )
    odds = (light_count + _LOCATION_PRIOR_WEIGHT) / (
        heavy_count + _LOCATION_PRIOR_WEIGHT
    )
    location_log_odds = broadcast_if_small(
        example_counts.groupBy("place").agg(F.round(F.log(odds), 1).alias("place_odds"))
    )
    training_data = (
        example_counts.join(location_log_odds, "place")
        .groupBy(*group_cols, "place_odds")
        .agg(F.sum("count").alias("count"))
    )
    probability = fit_probability(training_data, _features(), is_light, F.col("count"))

    limit = F.when(F.col("light_probability") >= 0.5, rules.light_limit)
    return (
        episodes.filter(~F.col("is_example"))
        .join(location_log_odds, "place", "left")
        .select("event_id", "known_class", probability.alias("light_probability"))
        .withColumn("suggested_limit", limit.otherwise(rules.heavy_limit))
    )


def _features() -> list[Column]:
    speed_features = [
        F.least(F.greatest("speed", F.lit(low)), F.lit(high)) - low
        for low, high in pairwise(_SPEED_KNOTS)
    ]
    other_features = [
        F.coalesce(name, F.lit(0)) for name in ("log_duration", "place_odds")
    ]
    return [*speed_features, F.isnull("speed").cast("int"), *other_features]
