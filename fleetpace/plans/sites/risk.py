"""Compare site risk, adjusted for fleet size and vehicle category mix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import week_start
from fleetpace.functions.text import is_not_blank, normalize_text, normalize_columns
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables


def site_risk_comparison(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each site's weekly violations with the expected count for its registered vehicles.

    A vehicle's expected count is the fleet-wide mean for its category and week, so a ``ratio``
    above 1 means a site has more violations than its vehicle mix predicts. Violations by vehicles
    missing from that week's register are counted as ``unlisted`` under the episode's site.
    """
    tables = FleetTables(spark, data_dir)
    vehicles = (
        tables.register.filter(is_not_blank("plate") & F.isnotnull("snapshot_date"))
        .groupBy(
            week_start("snapshot_date").alias("week_start"), *normalize_columns("plate")
        )
        .agg(
            F.min(F.struct(*_nulls_last("category"), *_nulls_last("site"))).alias(
                "listed"
            )
        )
    )
    # Pre-aggregate to avoid join skew: a placeholder plate contributes one row per site and week.
    violation_counts = (
        violations(tables, rules)
        .dropna(subset="event_ts")
        .groupBy(
            week_start("event_ts").alias("week_start"),
            *normalize_columns("plate", "site"),
        )
        .agg(F.count_distinct("event_id").alias("count"))
    )
    is_registered = F.isnotnull("listed")
    site = (
        F.when(is_registered, F.col("listed.site"))
        .otherwise(F.col("site"))
        .alias("site")
    )
    per_category = (
        vehicles.join(violation_counts, ["week_start", "plate"], "full")
        .groupBy("week_start", site, F.col("listed.category").alias("category"))
        .agg(
            F.count_distinct(F.when(is_registered, F.col("plate"))).alias("vehicles"),
            F.sum(F.when(is_registered, F.col("count"))).alias("violations"),
            F.sum(F.when(~is_registered, F.col("count"))).alias("unlisted"),
        )
        .fillna(0)
    )
    category_window = Window.partitionBy("week_start", "category")
    category_mean = F.try_divide(
        F.sum("violations").over(category_window),
        F.sum("vehicles").over(category_window),
    )
    agg_exprs = (
        F.sum(name).alias(name)
        for name in ("vehicles", "violations", "unlisted", "expected")
    )
    return (
        per_category.withColumn(
            "expected", F.coalesce(F.col("vehicles") * category_mean, F.lit(0.0))
        )
        .groupBy("week_start", "site")
        .agg(*agg_exprs)
        .withColumn("ratio", F.try_divide("violations", "expected"))
    )


def _nulls_last(name: str) -> list[Column]:
    return [F.isnull(name).alias(f"no_{name}"), normalize_text(name).alias(name)]
