"""Speeding patterns by weekday and time of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import (
    NO_BAND,
    TIME_BANDS,
    day_of,
    seconds_of_day,
    time_band,
    weekday_name,
)
from fleetpace.functions.text import normalize_columns
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables


def with_calendar(events: DataFrame) -> DataFrame:
    """Add ``event_date``, ``weekday``, ``seconds_of_day`` and ``time_band``."""
    enriched_events = events.withColumns(
        {
            "event_date": day_of("event_ts"),
            "weekday": weekday_name("event_ts"),
            "seconds_of_day": seconds_of_day(F.col("event_ts")),
        }
    )
    return enriched_events.withColumn("time_band", time_band(F.col("seconds_of_day")))


def event_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, weekday, time of day and three-hour band for each episode."""
    episodes = (
        FleetTables(spark, data_dir).events.select("event_id", "event_ts").distinct()
    )
    return with_calendar(episodes).drop("event_ts")


def weekday_band_matrix(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate each site's violations by weekday and three-hour band."""
    timestamped_violations = violations(FleetTables(spark, data_dir), rules).dropna(
        subset="event_ts"
    )
    band_cols = {label: f"band_{label[:2]}" for label, _, _ in TIME_BANDS} | {
        NO_BAND: "unbanded"
    }
    band = F.col("time_band")
    return (
        with_calendar(timestamped_violations)
        .groupBy(*normalize_columns("site"), "weekday")
        .agg(
            *(
                F.count_if(band == label).alias(name)
                for label, name in band_cols.items()
            )
        )
    )
