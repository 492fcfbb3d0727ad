"""Next-week violation forecasts per site."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import weeks_before
from fleetpace.plans.sites.daily import daily_site_counts
from fleetpace.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint

# Weeks below this fraction of the typical violation count are treated as missing or incomplete.
_REPORTING_SHARE = 0.2
# Minimum weekly violation count that confirms full reporting, even for a small site.
_FULL_CONFIDENCE_THRESHOLD = 5


def site_violation_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    half_weight_weeks: int = 13,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast each site's daily violations for the seven days from ``run_date``.

    The forecast averages two estimates: the site's median for that weekday, which is robust to
    holidays and spikes, and its weekly level distributed by fleet-wide day-of-week seasonality,
    which reduces variance for small sites. Both use all earlier weeks, weighted by recency so
    that data ``half_weight_weeks`` old has half weight. ``actual`` and the naive ``last_week``
    baseline are included for evaluation.
    """
    week = weeks_before(run_date, "event_date")
    daily_counts = checkpoint(
        daily_site_counts(FleetTables(spark, data_dir), rules)
        .select(
            "site", week.alias("week"), F.date_add("event_date", 7 * week), "violations"
        )
        .toDF("site", "week", "event_date", "violations")
    )
    coverage = _get_reporting_coverage(daily_counts.filter(F.col("week") >= 1))
    forecast_dates = F.sequence(F.lit(run_date), F.date_add(F.lit(run_date), 6))
    series = (
        coverage.withColumn("event_date", F.explode(forecast_dates))
        .join(daily_counts, ["site", "week", "event_date"], "left")
        .fillna(0)
    )

    week, count = F.col("week"), F.col("violations")
    recency_weight = F.when(
        week >= 1, 1 / (1 + F.pow(week / half_weight_weeks, 2))
    ).otherwise(0)
    effective_weight = recency_weight * F.col("reported")
    weekday_stats = series.groupBy("site", "event_date").agg(
        F.sum(F.when(week == 0, count)).alias("actual"),
        F.sum(F.when(week == 1, count)).alias("last_week"),
        F.percentile(count, 0.5, F.ceil(effective_weight * 1e9)).alias("median"),
        (F.sum(recency_weight * count) / F.sum(effective_weight)).alias("mean"),
    )
    site_window = Window.partitionBy("site")
    weekday_share = F.try_divide("fleet_mean", F.sum("fleet_mean").over(site_window))
    pooled_estimate = F.sum("mean").over(site_window) * F.coalesce(
        weekday_share, F.lit(0.0)
    )
    return (
        weekday_stats.withColumn(
            "fleet_mean", F.sum("mean").over(Window.partitionBy("event_date"))
        )
        .withColumn("forecast", (F.col("median") + pooled_estimate) / 2)
        .select("site", "event_date", "actual", "last_week", "forecast")
    )


def _get_reporting_coverage(historical_counts: DataFrame) -> DataFrame:
    """Estimate reporting coverage (``reported``) for each site and week.

    The forecast week and the previous week are always included. From a site's first week of
    normal volume onward, low-volume weeks get at least the fleet's coverage for that week. This
    avoids zero-filling caused by outlier dates or the period before a site opened.
    """
    site_totals = historical_counts.groupBy("site", "week").agg(
        F.sum("violations").alias("total")
    )
    fleet_totals = site_totals.groupBy("week").agg(F.sum("total").alias("total"))
    fleet_median = fleet_totals.agg(_weighted_median_total()).first()[0] or 1
    fleet_coverage = F.least(
        F.lit(1), F.col("total") / (_REPORTING_SHARE * fleet_median)
    )

    site_threshold = _REPORTING_SHARE * F.col("usual")
    site_stats = site_totals.withColumn(
        "usual", _weighted_median_total().over(Window.partitionBy("site"))
    )
    site_coverage = F.least(
        F.lit(1),
        F.col("total") / F.greatest(site_threshold, F.lit(_FULL_CONFIDENCE_THRESHOLD)),
    )
    week_spine = (
        site_stats.filter(F.col("total") >= site_threshold)
        .groupBy("site")
        .agg(F.explode(F.sequence(F.lit(0), F.max("week"))).alias("week"))
        .join(
            fleet_totals.select("week", fleet_coverage.alias("activity")),
            "week",
            "left",
        )
    )
    return (
        week_spine.join(site_stats, ["site", "week"], "full")
        .fillna(0)
        .select("site", "week", F.greatest("activity", site_coverage).alias("reported"))
        .filter((F.col("reported") > 0) | (F.col("week") <= 1))
    )


def _weighted_median_total() -> Column:
    """Return the violation-weighted median weekly total, which is robust to sparse weeks."""
    return F.percentile("total", 0.5, F.col("total"))
