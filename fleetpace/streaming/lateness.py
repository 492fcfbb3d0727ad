"""Late-event filters for jobs that must not update old results."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DELAY = timedelta(days=7)


def _is_on_time() -> Column:
    delay = F.col("loaded_at") - F.col("event_ts")
    return F.isnotnull("event_ts") & (delay <= F.lit(MAX_DELAY))


def filter_on_time_events(events: DataFrame) -> DataFrame:
    """Return events that have an event time and were loaded at most ``MAX_DELAY`` after it.

    Lateness is evaluated per row, so unlike a watermark it doesn't depend on batch boundaries.
    """
    return events.filter(_is_on_time())


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return events that fail the on-time check, with a ``reason`` of ``undated`` or ``late``."""
    reason = F.when(F.isnull("event_ts"), "undated").otherwise("late")
    return events.filter(~_is_on_time()).withColumn("reason", reason)
