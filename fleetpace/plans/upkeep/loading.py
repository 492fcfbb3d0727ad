"""Ingest the raw feed and upsert it into the stored event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import day_of
from fleetpace.operators.joins import broadcast_if_small, union_by_name
from fleetpace.operators.repeats import split_by_keys, deduplicate_events
from fleetpace.operators.versions import get_latest_versions
from fleetpace.sinks.tables import run_concurrent_writes, materialize_table, write_table
from fleetpace.sources.feed import (
    FEED_FIELDS,
    OK,
    accepted_lines,
    damaged_lines,
    parse_feed,
)
from fleetpace.sources.schemas import SPEED_EVENTS
from fleetpace.sources.tables import FleetTables, event_table
from fleetpace.storage import checkpoint, output_folder


def load_feed(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse feed lines once and write each to either ``feed_episodes`` or ``feed_quarantine``."""
    parsed = checkpoint(parse_feed(lines))
    accepted, quarantined = run_concurrent_writes(
        lines.sparkSession,
        lambda: materialize_table(accepted_lines(parsed), f"{folder}/feed_episodes"),
        lambda: materialize_table(damaged_lines(parsed), f"{folder}/feed_quarantine"),
    )
    return accepted, quarantined


def event_feed_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the raw feed into a typed table, quarantine malformed lines and return all verdicts."""
    accepted, quarantined = load_feed(
        FleetTables(spark, data_dir).feed, output_folder(spark, output)
    )
    lines = union_by_name(accepted.withColumn("verdict", F.lit(OK)), quarantined)
    return lines.select("line_id", "event_id", "verdict", *FEED_FIELDS)


def get_feed_changes(accepted: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest feed version of each episode that is new or newer than the stored one.

    Adds the ``change`` type and the ``stored_day`` of the version being replaced.
    """
    latest = checkpoint(
        get_latest_versions(accepted).withColumnRenamed("sent_at", "loaded_at")
    )
    _, candidates = split_by_keys(events, latest.select("event_id"))
    # The ids in latest are unique, so an inner join is safe. Spark would push a semi join below
    # the split and shuffle every row.
    existing = (
        candidates.join(broadcast_if_small(latest.select("event_id")), "event_id")
        .groupBy("event_id")
        .agg(
            F.max("loaded_at").alias("stored_at"),
            F.max(day_of("event_ts")).alias("stored_day"),
        )
    )
    is_new = F.col("stored_at").isNull()
    change_type = F.when(is_new, "inserted").otherwise("updated")
    return (
        latest.join(existing, "event_id", "left")
        .filter(is_new | (F.col("loaded_at") > F.col("stored_at")))
        .select(*SPEED_EVENTS.names, change_type.alias("change"), "stored_day")
    )


def event_table_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected episodes from the feed into the stored event table.

    The first run initializes the table from the input events, partitioned by day. An upsert reads
    three of its columns and writes only the changed rows, as one atomic revision; no revision is
    written if nothing changed. If ``output`` is the data folder, all later jobs read the merged
    table. Returns that table, with each row's ``change``: ``inserted``, ``updated`` or ``kept``.
    """
    tables = FleetTables(spark, data_dir)
    events = tables.events
    parsed = checkpoint(parse_feed(tables.feed))
    folder = output_folder(spark, output)
    table = event_table(spark, folder)
    if table.latest_revision() is None:
        table.write_snapshot(_with_event_day(deduplicate_events(events)), 0)
    write_table(damaged_lines(parsed), f"{folder}/feed_quarantine")

    existing = table.read().select(*SPEED_EVENTS.names)
    changes = checkpoint(get_feed_changes(accepted_lines(parsed), existing))
    if not changes.isEmpty():
        keeps_partition = (F.col("change") == "inserted") | day_of(
            "event_ts"
        ).eqNullSafe(F.col("stored_day"))
        moved_keys = changes.filter(~keeps_partition).select(
            "event_id", F.col("stored_day").alias("event_day")
        )
        table.upsert(
            _with_event_day(changes), table.latest_revision() + 1, removed=moved_keys
        )
    unchanged = _filter_unchanged(existing, changes)
    return unchanged.withColumn("change", F.lit("kept")).unionByName(
        changes.drop("stored_day")
    )


def _filter_unchanged(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the episodes with no match in ``changes``. Only candidate matches are joined."""
    non_candidates, candidates = split_by_keys(events, changes.select("event_id"))
    # Use a left join: Spark would push an anti join below the split and shuffle every row.
    changed_ids = broadcast_if_small(changes.select("event_id", "change"))
    unmatched = candidates.join(changed_ids, "event_id", "left").filter(
        F.col("change").isNull()
    )
    return non_candidates.unionByName(unmatched.drop("change"))


def _with_event_day(events: DataFrame) -> DataFrame:
    return events.withColumn("event_day", day_of("event_ts"))
