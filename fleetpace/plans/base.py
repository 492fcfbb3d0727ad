"""Shared input views for the batch jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import Period, run_date_of
from fleetpace.operators.attribution import attribute
from fleetpace.operators.limits import SpeedLimits
from fleetpace.rules import Rules
from fleetpace.sinks.tables import read_table
from fleetpace.sources.schemas import VIOLATION_HISTORY
from fleetpace.sources.tables import FleetTables

HISTORY_TABLE = "violation_history"


def violations(
    tables: FleetTables, rules: Rules, period: Period | None = None
) -> DataFrame:
    """Return the events that violate their category's speed limit, including duplicates."""
    events = tables.events_in(period) if period else tables.events
    return SpeedLimits(tables.register, rules).violations(events)


def get_counted_violations(
    tables: FleetTables,
    rules: Rules,
    period: Period | None = None,
    *,
    with_keys: bool = False,
) -> DataFrame:
    """Return violations as counted in reports: once per covering session, with drivers attributed.

    ``key_id`` is only included if ``with_keys`` is set, because it widens the sessions shuffle.
    """
    events = violations(tables, rules, period)
    sessions = tables.sessions_in(period) if period else tables.sessions
    return attribute(events if with_keys else events.drop("key_id"), sessions)


def load_violation_history(
    tables: FleetTables, rules: Rules, history: str | None, period: Period | None = None
) -> DataFrame:
    """Load the counted violations for a multi-week job.

    If ``history`` points to the output of ``violation_history_build``, that table is read instead
    of recomputing the join. It reflects the limits and data at the time it was built.
    """
    if not history:
        return get_counted_violations(tables, rules, period)
    history_df = read_table(
        tables.spark, f"{history}/{HISTORY_TABLE}", VIOLATION_HISTORY
    )
    if not period:
        return history_df
    run_date_bounds = (
        run_date_of(F.lit(day)) for day in (period.first_day, period.last_day)
    )
    return history_df.filter(
        F.col("run_date").between(*run_date_bounds) & period.holds("event_ts")
    )


def get_session_intervals(sessions: DataFrame, *keys: Column) -> DataFrame:
    """Return distinct half-open session intervals with positive duration and non-null ``keys``."""
    bounds = F.col("start_ts").alias("from_ts"), F.col("end_ts").alias("to_ts")
    valid_sessions = sessions.filter(F.col("start_ts") < F.col("end_ts"))
    return valid_sessions.select(*keys, *bounds).dropna().distinct()
