"""Audit the weekly report's episode outcomes and deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import Period, run_date_of
from fleetpace.functions.text import is_not_blank, normalize_text, normalize_columns
from fleetpace.operators.attribution import attribute
from fleetpace.operators.deliveries import delivery_status
from fleetpace.operators.joins import join_null_safe, union_by_name
from fleetpace.operators.limits import VIOLATION, SpeedLimits, lasts, violation_status
from fleetpace.operators.recipients import report_sites, route_to_sites
from fleetpace.plans.base import load_violation_history
from fleetpace.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint


def weekly_episode_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Trace each of the week's episodes through the report to explain exclusions and duplicates.

    ``outcome`` is the first filter that excluded the episode from the fleet ranking: ``too_slow``
    for any limit, ``no_limit`` for its category, ``under_limit``, ``too_short`` or ``unnamed``;
    otherwise it is ``counted``. ``fleet_rows`` and ``site_rows`` are the episode's row counts in
    the report details.
    """
    tables = FleetTables(spark, data_dir)
    week = Period.before(run_date, rules.window_days)
    classified_events = (
        SpeedLimits(tables.register, rules)
        .with_limit(tables.events_in(week).drop("key_id"))
        .withColumn("status", violation_status(F.col("speed"), F.col("speed_limit")))
    )
    episode_columns = [
        "event_id",
        "site",
        "speed",
        "speed_limit",
        "status",
        "duration_s",
    ]
    episodes = (
        attribute(classified_events, tables.sessions_in(week))
        .groupBy(*episode_columns)
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(is_not_blank("driver_name")).alias("named"),
        )
    )
    spelling_counts = (
        report_sites(tables.contacts)
        .groupBy(normalize_text("report_site").alias("route"))
        .count()
    )

    outcome = (
        F.when(F.isnull("speed") | (F.col("speed") < rules.lowest_limit), "too_slow")
        .when(F.isnull("speed_limit"), "no_limit")
        .when(F.col("status") != VIOLATION, "under_limit")
        .when(~lasts(rules.fleet_min_duration_s), "too_short")
        .when(~F.col("named"), "unnamed")
        .otherwise("counted")
    )
    fleet_rows, site_rows = (
        F.when(
            (F.col("status") == VIOLATION) & lasts(min_duration_s), F.col("rows")
        ).otherwise(0)
        for min_duration_s in (rules.fleet_min_duration_s, rules.site_min_duration_s)
    )
    return episodes.join(
        spelling_counts, normalize_text("site") == F.col("route"), "left"
    ).select(
        *episode_columns,
        outcome.alias("outcome"),
        fleet_rows.alias("fleet_rows"),
        (site_rows * F.coalesce("count", F.lit(0))).alias("site_rows"),
    )


def undelivered_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    history: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List the Monday reports up to ``run_date`` that have violations but were never sent.

    Includes reports that were never attempted because all of their violations arrived late.
    """
    tables = FleetTables(spark, data_dir)
    report_keys = ["run_date", "report_site"]
    weekly_counts = checkpoint(
        load_violation_history(tables, rules, history)
        .groupBy(run_date_of("event_ts").alias("run_date"), *normalize_columns("site"))
        .agg(
            F.count_if(lasts(rules.fleet_min_duration_s)).alias("for_fleet"),
            F.count_if(lasts(rules.site_min_duration_s)).alias("detail_rows"),
        )
        .filter(F.col("run_date") <= run_date)
    )
    expected_reports = union_by_name(
        route_to_sites(weekly_counts, report_sites(tables.contacts)).select(
            *report_keys, "detail_rows"
        ),
        weekly_counts.groupBy("run_date").agg(F.sum("for_fleet").alias("detail_rows")),
    )
    return (
        join_null_safe(
            expected_reports, delivery_status(tables.deliveries), report_keys, "left"
        )
        .filter((F.col("detail_rows") > 0) & F.isnull("first_sent_at"))
        .fillna({"attempts": 0})
        .drop("first_sent_at")
    )
