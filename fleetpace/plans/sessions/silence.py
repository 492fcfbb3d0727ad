"""Detect inactive vehicles, whose lack of violations may be due to a failed tracker."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import Period, day_of, timestamp_ntz_lit
from fleetpace.functions.text import normalize_text, normalize_columns
from fleetpace.operators.joins import union_by_name
from fleetpace.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from fleetpace.sources.tables import FleetTables


def silent_vehicles(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return vehicles in the report week's register that had no activity during that week.

    Activity is any episode, session start or session end. ``last_seen`` is the latest activity
    before the week, or null if there is none.
    """
    tables = FleetTables(spark, data_dir)
    week = Period.before(run_date, rules.window_days)
    registered_vehicles = (
        tables.register.filter(F.isnotnull("plate") & week.holds("snapshot_date"))
        .groupBy(*normalize_columns("plate"))
        .agg(F.min(normalize_text("site")).alias("site"))
    )
    activity = union_by_name(
        tables.events.select("plate", F.col("event_ts").alias("seen")),
        tables.sessions.select(
            "plate", F.explode(F.array("start_ts", "end_ts")).alias("seen")
        ),
    )
    latest_activity = (
        activity.filter(F.col("seen") < timestamp_ntz_lit(run_date))
        .groupBy(*normalize_columns("plate"))
        .agg(F.max("seen").alias("last_seen"))
    )
    return (
        registered_vehicles.join(latest_activity, "plate", "left")
        .filter(
            F.isnull("last_seen")
            | (F.col("last_seen") < timestamp_ntz_lit(week.first_day))
        )
        .withColumn("silent_days", F.date_diff(F.lit(run_date), day_of("last_seen")))
    )
