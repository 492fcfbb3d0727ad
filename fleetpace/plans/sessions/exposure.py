"""Violation rates normalized by actual driving time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import hour_start
from fleetpace.functions.text import normalize_columns, normalize_columns_or_null
from fleetpace.operators.ranking import filter_named_drivers
from fleetpace.operators.spans import covered_seconds, cut_by_hour, cut_on_active_days
from fleetpace.plans.base import (
    load_violation_history,
    get_session_intervals,
    violations,
)
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables

_HOUR_S = 3600


def fleet_hourly_activity(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the active vehicle count, driving time and violation rate for each hour."""
    tables = FleetTables(spark, data_dir)
    hourly_intervals = cut_by_hour(
        get_session_intervals(tables.sessions, *normalize_columns("plate"))
    )
    driving_time = (
        covered_seconds(hourly_intervals, ["plate", "hour_start"])
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("vehicles"),
            F.sum("covered_s").cast("double").alias("driving_s"),
        )
    )
    violation_counts = (
        violations(tables, rules)
        .dropna(subset="event_ts")
        .groupBy(hour_start("event_ts").alias("hour_start"))
        .agg(F.count("*").alias("violations"))
    )
    rate = F.try_divide(F.col("violations") * (100 * _HOUR_S), "driving_s")
    return (
        driving_time.join(violation_counts, "hour_start", "full")
        .fillna(0)
        .withColumn("per_100_hours", rate)
    )


def violations_per_driving_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    history: str | None = None,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each driver's violations per 100 driving hours, so driving more isn't penalized.

    Overlapping session time is counted once. The rate is null for drivers with under one hour.
    """
    tables = FleetTables(spark, data_dir)
    intervals = get_session_intervals(
        tables.sessions, *normalize_columns_or_null("driver_name")
    )
    daily_intervals = cut_on_active_days(intervals, "driver_name")
    driving_time = (
        covered_seconds(daily_intervals, ["driver_name", "day_start"])
        .groupBy("driver_name")
        .agg((F.sum("covered_s").cast("double") / _HOUR_S).alias("driving_hours"))
    )
    violation_counts = (
        filter_named_drivers(load_violation_history(tables, rules, history))
        .groupBy(*normalize_columns("driver_name"))
        .agg(F.count("*").alias("violation_count"))
    )
    hours = F.col("driving_hours")
    rate = F.when(hours >= 1, 100 * F.col("violation_count") / hours)
    return (
        violation_counts.join(driving_time, "driver_name", "full")
        .fillna(0)
        .withColumn("per_100_hours", rate)
    )
