"""Stratified sampling of violations for manual audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.text import normalize_columns
from fleetpace.operators.joins import join_null_safe
from fleetpace.operators.ranking import top_per_group
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables


def violation_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    per_site: int = 25,
    seed: int = 42,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Draw a reproducible random sample of violations per site, with inverse-probability weights.

    Episodes are ordered by a hash of the seed and event ID, so the sample is unaffected by input
    order or task retries.
    """
    episodes = (
        violations(FleetTables(spark, data_dir), rules)
        .select("event_id", *normalize_columns("site"), "event_ts", "speed")
        .distinct()
    )
    site_totals = episodes.groupBy("site").agg(F.count("*").alias("site_violations"))
    sample_hash = F.xxhash64(F.lit(seed), "event_id")
    sampled = top_per_group(episodes, ["site"], [sample_hash, "event_id"], per_site)
    weight = F.col("site_violations") / F.least("site_violations", F.lit(per_site))
    return join_null_safe(sampled.drop("position"), site_totals, ["site"]).withColumn(
        "weight", weight
    )
