"""Aggregate violations by accounting unit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace.functions.text import normalize_columns
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables

_ACCOUNTING_KEY = ("year_month", "branch_code", "cost_center")


def monthly_cost_center_rollup(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up violations by month, branch and cost centre, with each row's share of its parent.

    ``level`` is the number of key columns a row is grouped by, which distinguishes a subtotal from
    a null key in the source data.
    """
    per_vehicle = (
        violations(FleetTables(spark, data_dir), rules)
        .groupBy(*normalize_columns(*_ACCOUNTING_KEY, "plate"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.coalesce("duration_s", F.lit(0))).alias("duration_s"),
            F.sum(F.col("speed") - F.col("speed_limit")).alias("excess"),
        )
    )
    totals = per_vehicle.rollup(*_ACCOUNTING_KEY).agg(
        (len(_ACCOUNTING_KEY) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("rows").alias("violations"),
        F.count_distinct("plate").alias("vehicles"),
        F.sum("duration_s").alias("total_duration_s"),
        (F.sum("excess") / F.sum("rows")).alias("mean_excess"),
    )
    level = F.col("level")
    parent_key = [
        F.when(level > depth, F.col(name))
        for depth, name in enumerate(_ACCOUNTING_KEY[:-1], 1)
    ]
    parent_total = F.sum("violations").over(Window.partitionBy(level, *parent_key))
    return totals.select(
        "level",
        *_ACCOUNTING_KEY,
        "violations",
        "vehicles",
        "total_duration_s",
        "mean_excess",
        F.when(level > 0, F.col("violations") / parent_total).alias("parent_share"),
    )
