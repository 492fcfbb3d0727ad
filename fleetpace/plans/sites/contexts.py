"""Mine association rules for the contexts in which an episode is most likely to be a violation."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.text import normalize_columns_or_null
from fleetpace.operators.limits import SpeedLimits
from fleetpace.operators.membership import TextSet
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint_with_metrics

_ATTRIBUTES = ("site", "category", "city", "day_of_week", "from_hour")


def violation_context_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.005,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Mine the frequent combinations of site, category, city and time, with their violation rates.

    A context specifies one or more attributes and leaves the others null. It is frequent if it
    matches at least ``min_support`` of all rows. ``confidence`` is its violation rate, and ``lift``
    is that rate divided by the overall rate.
    """
    tables = FleetTables(spark, data_dir)
    agg_exprs = {"episodes": F.sum("episodes"), "violations": F.sum("violations")}
    group_counts, totals = checkpoint_with_metrics(
        SpeedLimits(tables.register, rules)
        .with_limit(tables.events)
        .groupBy(
            *normalize_columns_or_null("site", "category", "city"),
            F.dayofweek("event_ts").alias("day_of_week"),
            (F.hour("event_ts") - F.hour("event_ts") % 3).alias("from_hour"),
        )
        .agg(
            F.count("*").alias("episodes"),
            F.count_if(F.col("speed") >= F.col("speed_limit")).alias("violations"),
        ),
        **agg_exprs,
    )
    total_episodes, total_violations = (totals[name] or 0 for name in agg_exprs)
    min_episodes = math.ceil(Fraction(str(min_support)) * total_episodes)
    confidence = F.col("violations") / F.col("episodes")
    lift = F.try_divide(confidence * total_episodes, F.lit(total_violations))
    return (
        _explode_contexts(_mask_rare_cities(group_counts, min_episodes))
        .groupBy(*_ATTRIBUTES)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .filter(F.col("episodes") >= min_episodes)
        .withColumns({"confidence": confidence, "lift": lift})
    )


def _mask_rare_cities(group_counts: DataFrame, min_episodes: int) -> DataFrame:
    """Set cities below the minimum support to null, as they account for most combinations."""
    city_totals = group_counts.groupBy("city").agg(F.sum("episodes").alias("episodes"))
    frequent_cities = TextSet(
        city_totals.filter(F.col("episodes") >= min_episodes).select("city")
    )
    flagged = frequent_cities.flag(group_counts, F.col("city"), "frequent")
    return flagged.withColumn("city", F.when(F.col("frequent"), F.col("city")))


def _explode_contexts(group_counts: DataFrame) -> DataFrame:
    """Explode each row into its matching contexts. Unlike ``cube``, null only means "any value"."""
    for name in _ATTRIBUTES:
        values = F.when(F.isnull(name), F.array(name)).otherwise(
            F.array(name, F.lit(None))
        )
        group_counts = group_counts.withColumn(name, F.explode(values))
    return group_counts.dropna(how="all", subset=_ATTRIBUTES)
