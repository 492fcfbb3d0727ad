"""Identify speeding hotspots by road segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.text import is_not_blank, normalize_columns
from fleetpace.operators.ranking import most_frequent, top_per_group
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint

_ROAD_SEGMENT_KEY = ("state", "city", "road")


def road_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    per_state: int = 10,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each state's top road segments by violations, with the most frequent address on each.

    A road is an address up to its first comma, and a segment is a road within one city.
    """
    violation_locations = (
        violations(FleetTables(spark, data_dir), rules)
        .withColumn("road", F.substring_index("address", ",", 1))
        .filter(is_not_blank("state") & is_not_blank("road"))
        .select(*normalize_columns(*_ROAD_SEGMENT_KEY, "address", "plate"))
    )
    segments = checkpoint(
        violation_locations.groupingSets(
            [[*_ROAD_SEGMENT_KEY, "address"], [*_ROAD_SEGMENT_KEY, "plate"]],
            *violation_locations.columns
        )
        .count()
        .groupBy(*_ROAD_SEGMENT_KEY)
        .agg(
            F.sum(F.when(F.isnotnull("address"), F.col("count"))).alias("violations"),
            F.count("plate").alias("vehicles"),
            most_frequent("address", "count").alias("worst_address"),
        )
    )
    state_totals = segments.groupBy("state").agg(F.sum("violations").alias("in_state"))
    top_segments = top_per_group(
        segments, ["state"], [F.desc("violations"), "city", "road"], per_state
    )
    return top_segments.join(state_totals, "state").select(
        "state",
        "position",
        "city",
        "road",
        "violations",
        "vehicles",
        "worst_address",
        (F.col("violations") / F.col("in_state")).alias("state_share"),
    )
