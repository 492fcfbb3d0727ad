"""Daily violation metrics per site."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import day_of
from fleetpace.functions.text import normalize_columns, normalize_columns_or_null
from fleetpace.operators.calendar import fill_missing_days
from fleetpace.operators.joins import join_null_safe
from fleetpace.plans.base import load_violation_history, violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.tables import materialize_table
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint, output_folder


def daily_site_counts(tables: FleetTables, rules: Rules) -> DataFrame:
    """Count ``violations`` per non-null site and day, omitting days with no violations."""
    return (
        violations(tables, rules)
        .dropna(subset=["event_ts", "site"])
        .groupBy(*normalize_columns("site"), day_of("event_ts").alias("event_date"))
        .agg(F.count("*").alias("violations"))
    )


def daily_site_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    history: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Materialize the dashboard table of daily and rolling 7-day metrics per site."""
    site_day_key = ["site", "event_date"]
    violation_stats = checkpoint(
        load_violation_history(FleetTables(spark, data_dir), rules, history)
        .dropna(subset="event_ts")
        .withColumn("event_date", day_of("event_ts"))
        .groupBy(
            "event_date",
            *normalize_columns("site", "plate"),
            *normalize_columns_or_null("driver_name"),
        )
        .agg(F.count("*").alias("rows"), F.max("speed").alias("speed"))
    )
    daily_metrics = violation_stats.groupBy(*site_day_key).agg(
        F.sum("rows").alias("violation_count"),
        F.count_distinct("driver_name").alias("drivers"),
        F.count_distinct("plate").alias("vehicles"),
        F.max("speed").alias("top_speed"),
    )
    window_end_dates = F.sequence("event_date", F.date_add("event_date", 6))
    rolling_metrics = (
        violation_stats.withColumn("event_date", F.explode(window_end_dates))
        .groupBy(*site_day_key)
        .agg(
            F.sum("rows").alias("violations_7d"),
            F.count_distinct("driver_name").alias("drivers_7d"),
        )
    )
    dashboard = join_null_safe(
        fill_missing_days(daily_metrics, "site"), rolling_metrics, site_day_key, "left"
    )
    count_cols = [
        name for name in dashboard.columns if name not in (*site_day_key, "top_speed")
    ]
    return materialize_table(
        dashboard.fillna(0, count_cols),
        f"{output_folder(spark, output)}/site_dashboard",
    )


def site_day_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 5.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect days on which a site's violation count is far above its baseline for that weekday.

    ``usual`` is the median and ``spread`` is the median absolute deviation. Both are robust to
    outliers, so a spike cannot mask itself by inflating the baseline.
    """
    daily_counts = daily_site_counts(FleetTables(spark, data_dir), rules)
    weekday_window = Window.partitionBy("site", "weekday")
    deviation = F.col("violations") - F.col("usual")
    return (
        fill_missing_days(daily_counts, "site")
        .fillna(0)
        .withColumn("weekday", F.dayofweek("event_date"))
        .withColumn("usual", F.median("violations").over(weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .filter(F.col("score") >= min_score)
        .drop("weekday")
    )
