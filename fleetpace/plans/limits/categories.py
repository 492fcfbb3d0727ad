"""Vehicle categories as reported in episodes and as recorded in the tracker register."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import day_start
from fleetpace.functions.text import is_not_blank, normalize_text, normalize_columns
from fleetpace.operators.intervals import TimeWheel, interval_join
from fleetpace.operators.joins import union_by_name
from fleetpace.operators.limits import SpeedLimits, violation_status
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables

# Registrations span weeks and the latest is open-ended, so use few buckets to limit replication.
_REGISTER_WHEEL = TimeWheel(tick=timedelta(days=2), slots=32)


def category_limit_review(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each category's speed limit and how many episodes the report includes and excludes."""
    tables = FleetTables(spark, data_dir)
    limits = SpeedLimits(tables.register, rules)
    speed_counts = tables.events.groupBy(
        *normalize_columns("category"), "speed"
    ).count()
    registered = tables.register.select(
        *normalize_columns("category"), F.isnotnull("category").alias("listed")
    )
    classified = limits.with_limit(
        limits.with_class(union_by_name(speed_counts, registered.distinct()), "kind")
    )
    is_violation = F.coalesce(F.col("speed") >= F.col("speed_limit"), F.lit(False))
    return (
        classified.fillna({"kind": "unrated", "listed": False, "count": 0})
        .groupBy("category", "kind", "speed_limit")
        .agg(
            F.max("listed").alias("in_history"),
            F.sum(F.when(is_violation, F.col("count")).otherwise(0)).alias("excesso"),
            F.sum(F.when(is_violation, 0).otherwise(F.col("count"))).alias("avaliar"),
            F.max(F.when(~is_violation, F.col("speed"))).alias("top_avaliar_speed"),
        )
        .select(
            "category",
            "in_history",
            "kind",
            "speed_limit",
            "excesso",
            "avaliar",
            "top_avaliar_speed",
        )
    )


def get_category_intervals(register: DataFrame) -> DataFrame:
    """Return vehicle categories per snapshot, valid from ``first_day`` through ``last_day``."""
    next_snapshot = F.lead("snapshot_date", default=date.max.isoformat()).over(
        Window.partitionBy("plate").orderBy("snapshot_date")
    )
    return (
        register.dropna(subset=["plate", "category", "snapshot_date"])
        .groupBy(*normalize_columns("plate"), "snapshot_date")
        .agg(F.min(normalize_text("category")).alias("registered_category"))
        .withColumn("first_day", day_start("snapshot_date"))
        .withColumn("last_day", day_start(F.date_sub(next_snapshot, 1)))
    )


def category_at_event_time(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Re-evaluate episodes by the category registered at event time to find misapplied limits."""
    tables = FleetTables(spark, data_dir)
    limits = SpeedLimits(tables.register, rules)
    episodes = tables.events.select(
        "event_id",
        *normalize_columns("plate", "category"),
        "speed",
        day_start("event_ts").alias("day")
    ).distinct()
    matched = interval_join(
        limits.with_limit(episodes),
        limits.with_limit(
            get_category_intervals(tables.register), "registered_category", "due_limit"
        ),
        on=["plate"],
        at="day",
        start="first_day",
        end="last_day",
        wheel=_REGISTER_WHEEL,
    )
    return matched.select(
        "event_id",
        "category",
        violation_status(F.col("speed"), F.col("speed_limit")).alias("status"),
        "snapshot_date",
        "registered_category",
        violation_status(F.col("speed"), F.col("due_limit")).alias("registered_status"),
    )


def vehicle_assignment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's category and site from register snapshots.

    ``valid_to`` is exclusive, and null for the current period. Conflicts within a snapshot are
    resolved by taking the first row ordered by category, then site, with nulls last.
    """
    register = FleetTables(spark, data_dir).register
    assignment = F.struct(
        F.isnull("category"),
        *normalize_columns("category"),
        F.isnull("site"),
        *normalize_columns("site")
    )
    snapshots = (
        register.filter(is_not_blank("plate") & F.isnotnull("snapshot_date"))
        .groupBy(
            *normalize_columns("plate"), F.col("snapshot_date").alias("valid_from")
        )
        .agg(F.min(assignment).alias("assignment"))
    )
    plate_window = Window.partitionBy("plate").orderBy("valid_from")
    changes = snapshots.select(
        "*",
        F.lag("assignment").over(plate_window).alias("before"),
        F.row_number().over(plate_window).alias("number"),
        F.count("*").over(Window.partitionBy("plate")).alias("last_number"),
    ).filter(~F.col("assignment").eqNullSafe(F.col("before")))
    next_row_number = F.coalesce(
        F.lead("number").over(plate_window), F.col("last_number") + 1
    )
    return changes.select(
        "plate",
        "valid_from",
        F.lead("valid_from").over(plate_window).alias("valid_to"),
        "assignment.category",
        "assignment.site",
        (next_row_number - F.col("number")).alias("snapshots"),
    )
