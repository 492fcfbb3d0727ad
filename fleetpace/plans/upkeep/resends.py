"""Deduplicate episodes that a tracker or the loader delivered more than once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.text import normalize_text
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.operators.repeats import split_duplicate_candidates
from fleetpace.sinks.tables import materialize_table
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import output_folder


def episode_key() -> Column:
    """Return the deduplication key: plate, tracker and timestamp, plus the id if any is null."""
    is_incomplete = F.isnull("plate") | F.isnull("tracker_id") | F.isnull("event_ts")
    return F.struct(
        normalize_text("plate").alias("plate"),
        normalize_text("tracker_id").alias("tracker_id"),
        "event_ts",
        F.when(is_incomplete, F.col("event_id")).alias("event_id"),
    ).alias("episode")


def deduplicate_resends(events: DataFrame) -> DataFrame:
    """Return the earliest-loaded row of each episode, with the episode's number of ``copies``.

    Full rows are shuffled only for the few episodes that may be duplicated.
    """
    unique, duplicate_candidates = split_duplicate_candidates(events, episode_key())
    sort_columns = ["loaded_at", "event_id"]
    row_struct = F.struct(
        *sort_columns, *(name for name in events.columns if name not in sort_columns)
    )
    deduplicated = (
        duplicate_candidates.groupBy(episode_key())
        .agg(F.min(row_struct).alias("first"), F.count("*").alias("copies"))
        .select(*(f"first.{name}" for name in events.columns), "copies")
    )
    return deduplicated.union(unique.withColumn("copies", F.lit(1)))


def map_dropped_ids(events: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Map each ``event_id`` dropped by :func:`deduplicate_resends` to its ``kept_id``."""
    kept_id = F.col("event_id").alias("kept_id")
    resent = deduplicated.filter(F.col("copies") > 1).select(episode_key(), kept_id)
    return (
        events.select(episode_key(), "event_id")
        .join(broadcast_if_small(resent), "episode")
        .filter(F.col("event_id") != F.col("kept_id"))
        .select("event_id", "kept_id")
        .distinct()
    )


def resent_event_removal(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate episodes that were delivered more than once and would inflate the rankings.

    Writes the deduplicated table and the dropped ids, and returns one row per episode with its
    row count and distinct id count.
    """
    events = FleetTables(spark, data_dir).events
    folder = output_folder(spark, output)
    deduplicated = materialize_table(
        deduplicate_resends(events), f"{folder}/cleaned_events"
    )
    dropped_ids = materialize_table(
        map_dropped_ids(events, deduplicated), f"{folder}/dropped_event_ids"
    )
    dropped_counts = dropped_ids.groupBy(F.col("kept_id").alias("event_id")).count()
    return deduplicated.join(dropped_counts, "event_id", "left").select(
        "event_id",
        "plate",
        "tracker_id",
        "event_ts",
        "speed",
        "loaded_at",
        "copies",
        (F.coalesce("count", F.lit(0)) + 1).alias("event_ids"),
    )
