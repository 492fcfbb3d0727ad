"""Violation severity by vehicle category, measured by speed and duration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.text import normalize_columns
from fleetpace.operators.percentiles import exact_percentiles
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables

_PERCENTILES = {"p50": 0.5, "p85": 0.85, "p99": 0.99, "top": 1.0}


def category_speed_percentiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact percentiles of violation speed and duration for each category."""
    readings = (
        violations(FleetTables(spark, data_dir), rules)
        .select(
            *normalize_columns("category"), "speed", F.col("duration_s").cast("double")
        )
        .unpivot("category", ["speed", "duration_s"], "measure", "value")
    )

    def get_stat(measure: str, stat_col: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(stat_col)))

    return (
        exact_percentiles(readings, ["category", "measure"], "value", _PERCENTILES)
        .groupBy("category")
        .agg(
            get_stat("speed", "values").alias("violations"),
            get_stat("speed", "p50").alias("speed_p50"),
            get_stat("speed", "p85").alias("speed_p85"),
            get_stat("speed", "p99").alias("speed_p99"),
            get_stat("speed", "top").alias("top_speed"),
            get_stat("duration_s", "p50").alias("duration_p50"),
        )
    )
