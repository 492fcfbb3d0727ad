"""Attribute episodes to drivers using badge sessions, and measure identification coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import run_date_of
from fleetpace.functions.text import (
    is_not_blank,
    normalize_text,
    normalize_text_or_null,
    normalize_columns,
)
from fleetpace.operators.attribution import attribute
from fleetpace.operators.intervals import interval_join
from fleetpace.operators.limits import lasts
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables


def get_identified_sessions(sessions: DataFrame) -> DataFrame:
    """Return distinct sessions with a driver name (``badge_name``) and ``start_ts <= end_ts``."""
    return (
        sessions.filter(
            is_not_blank("driver_name") & (F.col("start_ts") <= F.col("end_ts"))
        )
        .select(
            *normalize_columns("plate"),
            "start_ts",
            "end_ts",
            normalize_text("driver_name").alias("badge_name"),
        )
        .distinct()
    )


def single_driver_attribution(
    spark: SparkSession, data_dir: str, *, grace_minutes: int = 30
) -> DataFrame:
    """Attribute each episode to a single driver, even when sessions overlap.

    ``basis`` is the source of the name, in priority order: ``own`` (the episode itself),
    ``session`` (the covering session that started last), ``recent`` (the session that ended last
    within the grace period) or ``none``. ``candidates`` counts the distinct driver names among the
    covering sessions.
    """
    tables = FleetTables(spark, data_dir)
    episodes = tables.events.select(
        "event_id",
        *normalize_columns("plate"),
        "event_ts",
        normalize_text_or_null("driver_name").alias("own_name"),
    )
    grace_period = F.lit(timedelta(minutes=grace_minutes))
    extended_sessions = get_identified_sessions(tables.sessions).withColumn(
        "grace_end", F.col("end_ts") + grace_period
    )
    matched = interval_join(
        episodes,
        extended_sessions,
        on=["plate"],
        at="event_ts",
        start="start_ts",
        end="grace_end",
    )

    event_ts = F.col("event_ts")
    in_session = event_ts <= F.col("end_ts")
    per_candidate = matched.groupBy("event_id", "own_name", "badge_name").agg(
        F.min(F.when(in_session, event_ts - F.col("start_ts"))).alias("since_start"),
        F.min(F.when(~in_session, event_ts - F.col("end_ts"))).alias("since_end"),
    )
    sort_key = F.struct(
        F.isnull("since_start"), F.coalesce("since_start", "since_end"), "badge_name"
    )
    per_episode = per_candidate.groupBy("event_id", "own_name").agg(
        F.min(sort_key)["badge_name"].alias("badge_name"),
        F.count("since_start").alias("candidates"),
    )
    basis = (
        F.when(F.isnotnull("own_name"), "own")
        .when(F.col("candidates") > 0, "session")
        .when(F.isnotnull("badge_name"), "recent")
        .otherwise("none")
    )
    driver_name = F.coalesce("own_name", "badge_name").alias("driver_name")
    return per_episode.select(
        "event_id", driver_name, basis.alias("basis"), "candidates"
    )


def driver_identification_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver identification rates and badge name conflicts per site and vehicle."""
    tables = FleetTables(spark, data_dir)
    own_name = normalize_text_or_null("driver_name").alias("own_name")
    episodes = tables.events.select(
        "event_id", *normalize_columns("site", "plate"), "event_ts", own_name
    )
    matched = interval_join(
        episodes,
        get_identified_sessions(tables.sessions),
        on=["plate"],
        at="event_ts",
        start="start_ts",
        end="end_ts",
    )
    per_episode = matched.groupBy("event_id", "site", "plate").agg(
        F.bool_or(F.isnotnull("own_name")).alias("own"),
        F.bool_or(F.isnotnull("badge_name")).alias("badged"),
        F.bool_or(F.col("badge_name") == F.col("own_name")).alias("confirmed"),
    )
    has_own_name = F.col("own")
    has_badge_name = F.col("badged")
    return per_episode.groupBy("site", "plate").agg(
        F.count("*").alias("events"),
        F.count_if(has_own_name).alias("own_named"),
        F.count_if(~has_own_name & has_badge_name).alias("badge_named"),
        F.count_if(~has_own_name & ~has_badge_name).alias("unnamed"),
        F.count_if(has_own_name & has_badge_name & ~F.col("confirmed")).alias(
            "conflicts"
        ),
        (F.count_if(has_own_name | has_badge_name) / F.count("*")).alias(
            "identified_share"
        ),
    )


def site_report_reconciliation(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile episode, report and ranking row counts per week and site.

    ``episodes + repeat_rows + session_copies = site_rows = short_rows + fleet_rows``, and the
    fleet ranking counts ``fleet_rows - unnamed_rows``.
    """
    tables = FleetTables(spark, data_dir)
    episodes = (
        violations(tables, rules)
        .dropna(subset="event_ts")
        .groupBy("event_id", "event_ts", "plate", "site", "duration_s", "driver_name")
        .agg(F.count("*").alias("copies"))
    )
    in_fleet_report = lasts(rules.fleet_min_duration_s)
    per_episode = (
        attribute(episodes, tables.sessions)
        .groupBy(
            run_date_of("event_ts").alias("run_date"),
            *normalize_columns("site"),
            "event_id",
            "copies",
        )
        .agg(
            (F.count("*") - 1).alias("session_copies"),
            F.count("*").alias("site_rows"),
            F.count_if(~in_fleet_report).alias("short_rows"),
            F.count_if(in_fleet_report).alias("fleet_rows"),
            F.count_if(in_fleet_report & ~is_not_blank("driver_name")).alias(
                "unnamed_rows"
            ),
        )
    )
    per_copy_cols = (
        "session_copies",
        "site_rows",
        "short_rows",
        "fleet_rows",
        "unnamed_rows",
    )
    return per_episode.groupBy("run_date", "site").agg(
        F.count("*").alias("episodes"),
        F.sum(F.col("copies") - 1).alias("repeat_rows"),
        *(F.sum(F.col("copies") * F.col(name)).alias(name) for name in per_copy_cols),
    )
