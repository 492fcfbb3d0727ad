"""Driver suggestions for episodes with a missing driver name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import day_of
from fleetpace.functions.text import normalize_text_or_null, normalize_columns
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.operators.ranking import most_frequent
from fleetpace.rules import DEFAULT_RUN_DATE
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint

# Join keys for matching against episodes with a known driver, from most to least specific.
_CONTEXTS = {
    "by_tracker_day": ["tracker_id", "day"],
    "by_tracker": ["tracker_id"],
    "by_vehicle": ["plate", "site"],
}


def unnamed_driver_suggestions(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Suggest a driver for episodes with no driver name, based on vehicle usage history.

    Picks the most frequent driver among named episodes before ``run_date``, using the most
    specific key with a match: tracker and day, then tracker, then plate and site. ``confidence``
    is that driver's share of the matches, with one added to the denominator to allow for an unseen
    driver. Later named episodes are also returned, with their ``known_name``, for evaluation.
    """
    episodes = (
        FleetTables(spark, data_dir)
        .events.select(
            "event_id",
            *normalize_columns("tracker_id", "plate", "site"),
            day_of("event_ts").alias("day"),
            normalize_text_or_null("driver_name").alias("known_name"),
        )
        .distinct()
    )
    is_training_row = (
        F.isnotnull("known_name") & F.isnotnull("day") & (F.col("day") < run_date)
    )
    usage_counts = checkpoint(
        episodes.filter(is_training_row)
        .groupBy("tracker_id", "plate", "site", "day", "known_name")
        .count()
    )
    scored = episodes.filter(~is_training_row)
    for output_col, join_keys in _CONTEXTS.items():
        scored = scored.join(
            _most_frequent_drivers(usage_counts, join_keys, output_col),
            join_keys,
            "left",
        )
    suggestions = scored.withColumn("guess", F.coalesce(*_CONTEXTS))
    return suggestions.select("event_id", "known_name", "guess.*")


def _most_frequent_drivers(
    usage_counts: DataFrame, join_keys: list[str], output_col: str
) -> DataFrame:
    suggestion = F.struct(
        most_frequent("known_name", "votes").alias("suggested_name"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )
    driver_counts = usage_counts.groupBy(*join_keys, "known_name").agg(
        F.sum("count").alias("votes")
    )
    return broadcast_if_small(
        driver_counts.groupBy(*join_keys).agg(suggestion.alias(output_col))
    )
