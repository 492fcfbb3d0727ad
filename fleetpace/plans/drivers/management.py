"""Violation rollups over the management hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.text import normalize_columns_or_null
from fleetpace.operators.hierarchy import roll_up
from fleetpace.operators.joins import union_by_name
from fleetpace.operators.limits import SpeedLimits
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint


def management_chain_rollup(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the violations of each person and all of their direct and indirect reports.

    A driver's supervisor comes from their latest episode that has one. Reporting lines can form
    cycles. Everyone in a cycle has the same team, and each member is still counted once.
    """
    tables = FleetTables(spark, data_dir)
    reporting_lines = checkpoint(
        SpeedLimits(tables.register, rules)
        .with_limit(tables.events)
        .groupBy(*normalize_columns_or_null("driver_id", "supervisor_id"))
        .agg(
            F.max(F.struct("event_ts", "event_id")).alias("last_seen"),
            F.count_if(F.col("speed") >= F.col("speed_limit")).alias("violations"),
        )
    )
    supervisors = reporting_lines.select(F.col("supervisor_id").alias("driver_id"))
    supervisor_last_seen = F.when(F.isnotnull("supervisor_id"), F.col("last_seen"))
    nodes = (
        union_by_name(reporting_lines, supervisors)
        .dropna(subset="driver_id")
        .groupBy(F.col("driver_id").alias("node"))
        .agg(
            F.max_by("supervisor_id", supervisor_last_seen).alias("parent"),
            F.coalesce(F.sum("violations"), F.lit(0)).alias("weight"),
        )
    )
    return roll_up(nodes).select(
        F.col("node").alias("person_id"),
        F.col("parent").alias("superior_id"),
        F.col("members").alias("team_size"),
        F.col("depth").cast("int"),
        F.col("weight").alias("own_violations"),
        F.col("total_weight").alias("team_violations"),
        "in_loop",
    )
