"""Weekly trends in driver violations and their distribution across drivers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import Period, week_start
from fleetpace.functions.text import normalize_columns
from fleetpace.operators.joins import join_null_safe
from fleetpace.operators.limits import lasts
from fleetpace.operators.ranking import (
    most_frequent,
    filter_named_drivers,
    top_per_group,
)
from fleetpace.operators.running import add_global_row_number
from fleetpace.plans.base import load_violation_history, get_counted_violations
from fleetpace.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint, checkpoint_with_metrics

_DRIVER_SITE_KEY = ("driver_name", "site")


def _filter_rankable_rows(violations: DataFrame, rules: Rules) -> DataFrame:
    """Keep violations that have a driver name and meet the fleet ranking's minimum duration."""
    return filter_named_drivers(violations.filter(lasts(rules.fleet_min_duration_s)))


def driver_rank_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report which drivers entered, stayed in or left the fleet's top N since the previous week.

    Positions outside the top N are computed by counting higher-ranked (driver, site) pairs,
    which avoids a full sort of each week.
    """
    this_week = Period.before(run_date, rules.window_days)
    both_weeks = Period.before(run_date, 2 * rules.window_days)
    counts = checkpoint(
        _filter_rankable_rows(
            get_counted_violations(FleetTables(spark, data_dir), rules, both_weeks),
            rules,
        )
        .groupBy(
            this_week.holds("event_ts").alias("is_current"),
            *normalize_columns(*_DRIVER_SITE_KEY),
        )
        .count()
        .withColumn("standing", F.struct(F.negative("count"), *_DRIVER_SITE_KEY))
    )
    top_drivers = top_per_group(
        counts, ["is_current"], ["standing"], rules.ranking_size
    )
    # Safe to broadcast: only two top-N lists, with at most two weekly rows per (driver, site).
    top_driver_counts = join_null_safe(
        counts,
        F.broadcast(top_drivers.select(*_DRIVER_SITE_KEY)),
        _DRIVER_SITE_KEY,
        "left_semi",
    )
    positions = (
        counts.select("is_current", F.col("standing").alias("rival"))
        .join(F.broadcast(top_driver_counts), "is_current")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy("is_current", *_DRIVER_SITE_KEY, "count")
        .agg(F.count("*").alias("position"))
    )

    def get_week_metric(is_current: bool, metric_col: str) -> Column:
        return F.max(F.when(F.col("is_current") == is_current, F.col(metric_col)))

    in_current_top = F.col("position") <= rules.ranking_size
    in_previous_top = F.col("previous_position") <= rules.ranking_size
    movement = (
        F.when(in_current_top & in_previous_top, "stayed")
        .when(in_current_top, "entered")
        .otherwise("left")
    )
    return (
        positions.groupBy(*_DRIVER_SITE_KEY)
        .agg(
            get_week_metric(True, "count").alias("violation_count"),
            get_week_metric(True, "position").alias("position"),
            get_week_metric(False, "count").alias("previous_count"),
            get_week_metric(False, "position").alias("previous_position"),
        )
        .fillna(0, ["violation_count", "previous_count"])
        .withColumn("movement", movement)
    )


def repeat_offender_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_weeks: int = 3,
    history: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find each driver's streaks of consecutive weeks with a violation, across all sites."""
    weekly_counts = (
        _filter_rankable_rows(
            load_violation_history(FleetTables(spark, data_dir), rules, history), rules
        )
        .dropna(subset="event_ts")
        .groupBy(
            *normalize_columns("driver_name"), week_start("event_ts").alias("week")
        )
        .count()
    )
    # Gaps and islands: subtracting the row number in weeks maps consecutive weeks to the same date.
    row_number = F.row_number().over(Window.partitionBy("driver_name").orderBy("week"))
    return (
        weekly_counts.withColumn("streak", F.date_sub("week", 7 * row_number))
        .groupBy("driver_name", "streak")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").cast("int").alias("weeks"),
            F.sum("count").alias("violation_count"),
            most_frequent("week", "count").alias("worst_week"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .drop("streak")
    )


def offender_concentration(
    spark: SparkSession,
    data_dir: str,
    *,
    core_percent: int = 80,
    history: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank all drivers and flag the smallest set accounting for ``core_percent`` of violations."""
    counts = checkpoint(
        _filter_rankable_rows(
            load_violation_history(FleetTables(spark, data_dir), rules, history), rules
        )
        .groupBy(*normalize_columns("driver_name"))
        .agg(F.count("*").alias("violation_count"))
    )
    ranked = add_global_row_number(
        counts, [F.desc("violation_count"), "driver_name"], "violation_count"
    )
    preceding_total = F.col("cumulative") - F.col("violation_count")
    return ranked.select(
        "driver_name",
        "violation_count",
        "position",
        (F.col("position") / F.col("total_rows")).alias("driver_share"),
        (F.col("cumulative") / F.col("total_weight")).alias("cumulative_share"),
        (preceding_total * 100 < F.col("total_weight") * core_percent).alias("in_core"),
    )


def ranking_follow_up(
    spark: SparkSession,
    data_dir: str,
    *,
    history: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare next-week violations of each site's top-ranked drivers with its other drivers.

    Next-week counts include all sites. The latest week is excluded as it has no following week.
    """
    site_week_key = ["week_start", "site"]
    counts, metrics = checkpoint_with_metrics(
        filter_named_drivers(
            load_violation_history(FleetTables(spark, data_dir), rules, history)
        )
        .dropna(subset=["event_ts", "site"])
        .groupBy(
            week_start("event_ts").alias("week_start"),
            *normalize_columns(*_DRIVER_SITE_KEY),
        )
        .count(),
        latest=F.max("week_start"),
    )
    top_drivers = top_per_group(
        counts, site_week_key, [F.desc("count"), "driver_name"], rules.ranking_size
    )
    previous_week = F.date_sub("week_start", 7).alias("week_start")
    next_week_counts = counts.groupBy(previous_week, "driver_name").agg(
        F.sum("count").alias("next")
    )
    return (
        counts.filter(F.col("week_start") < F.lit(metrics["latest"]))
        .join(top_drivers.drop("count"), [*site_week_key, "driver_name"], "left")
        .join(next_week_counts, ["week_start", "driver_name"], "left")
        .fillna({"next": 0})
        .groupBy(*site_week_key, F.isnotnull("position").alias("listed"))
        .agg(
            F.count("*").alias("drivers"),
            F.sum("count").alias("violation_count"),
            F.sum("next").alias("next_count"),
            F.count_if(F.col("next") < F.col("count")).alias("improved"),
        )
    )
