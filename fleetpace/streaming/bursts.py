"""Sessionize closely spaced violations into bursts of sustained speeding."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpace.functions.clock import day_of
from fleetpace.functions.text import normalize_columns
from fleetpace.operators.days import Days, span_label
from fleetpace.operators.joins import broadcast_if_small, union_by_name
from fleetpace.operators.spans import cut_by_day, merge_pieces, rejoin_days
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.sinks.tables import run_concurrent_writes
from fleetpace.sources.schemas import (
    DATE,
    TIMESTAMP_NTZ,
    DOUBLE,
    SPEED_EVENTS,
    STRING,
    LONG,
    project_schema,
    schema,
)
from fleetpace.storage import checkpoint
from fleetpace.streaming.job import StreamJob
from fleetpace.streaming.lateness import get_rejected_events, filter_on_time_events
from fleetpace.streaming.replay import DEFAULT_BATCHES, replay

MAX_GAP = timedelta(seconds=600)

_INPUT_COLUMNS = (
    "event_id",
    "plate",
    "tracker_id",
    "event_ts",
    "speed",
    "category",
    "loaded_at",
)
_VEHICLE_KEY = ["plate", "tracker_id"]
_BURST_KEY = [*_VEHICLE_KEY, "first_ts"]
_PROCESSED_IDS_SCHEMA = schema(event_day=DATE, event_id=LONG)
_BURSTS_SCHEMA = schema(
    plate=STRING,
    tracker_id=STRING,
    first_ts=TIMESTAMP_NTZ,
    last_ts=TIMESTAMP_NTZ,
    violations=LONG,
    top_speed=DOUBLE,
    days=STRING,
)


def merge_bursts(bursts_df: DataFrame) -> DataFrame:
    """Merge each vehicle's bursts that are at most ``MAX_GAP`` apart, propagating ``changed``."""
    intervals_df = bursts_df.withColumns(
        {"from_ts": F.col("first_ts"), "to_ts": F.col("last_ts") + F.lit(MAX_GAP)}
    )
    # When a burst is split at midnight, count its violations only in the first segment.
    segment_violations = F.when(
        F.col("from_ts") == F.col("first_ts"), F.col("violations")
    )
    segments_df = cut_by_day(intervals_df).withColumn("violations", segment_violations)
    aggs = [
        F.sum("violations").alias("violations"),
        F.max("top_speed").alias("top_speed"),
        F.max("changed").alias("changed"),
    ]
    merged_df = rejoin_days(
        merge_pieces(segments_df, [*_VEHICLE_KEY, "day_start"], *aggs),
        _VEHICLE_KEY,
        *aggs,
    )
    last_ts = F.col("to_ts") - F.lit(MAX_GAP)
    bounds = {
        "first_ts": F.col("from_ts"),
        "last_ts": last_ts,
        "days": span_label("from_ts", last_ts),
    }
    return merged_df.withColumns(bounds).drop("from_ts", "to_ts")


class SpeedingBursts(StreamJob):
    """Incrementally updates ``bursts``, including bursts that are still open.

    A session window would emit a burst only after the watermark passes it, a week later, and
    would process all of a vehicle's violations in one task. Instead, each micro-batch is merged
    with nearby stored bursts, so a late violation can connect two of them. Events are deduplicated
    against their day's IDs in ``counted_events``, so there is no watermark that could drop
    backlogged events.
    """

    inputs = {"speed_events": project_schema(SPEED_EVENTS, _INPUT_COLUMNS)}

    def writers(self, events_df: DataFrame) -> dict[str, DataStreamWriter]:
        violations_df = self.limits.violations(filter_on_time_events(events_df)).dropna(
            subset=_VEHICLE_KEY
        )
        violations_df = violations_df.select(
            "event_id",
            day_of("event_ts").alias("event_day"),
            *normalize_columns(*_VEHICLE_KEY),
            F.col("event_ts").alias("first_ts"),
            F.col("event_ts").alias("last_ts"),
            F.lit(1).alias("violations"),
            F.col("speed").alias("top_speed"),
            F.lit(True).alias("changed"),
        )
        return {
            "bursts": violations_df.writeStream.foreachBatch(self._add_batch),
            "set_aside": self.appending(get_rejected_events(events_df), "set_aside"),
        }

    def result(self) -> DataFrame:
        return self._bursts.read().drop("days")

    @property
    def _bursts(self) -> RevisedTable:
        return self.table("bursts", _BURSTS_SCHEMA, "days", _BURST_KEY)

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(batch_df.distinct())
        gap = F.lit(MAX_GAP)
        days = Days.of(incoming_df, F.col("first_ts") - gap, F.col("first_ts") + gap)
        if not days:
            return
        processed_ids = self.table("counted_events", _PROCESSED_IDS_SCHEMA, "event_day")
        new_df = checkpoint(
            incoming_df.join(
                processed_ids.read(batch_id, days), "event_id", "left_anti"
            )
        )
        vehicles_df = broadcast_if_small(new_df.select(*_VEHICLE_KEY).distinct())
        existing_df = self._bursts.read(batch_id, days).join(vehicles_df, _VEHICLE_KEY)
        merged_df = checkpoint(merge_bursts(union_by_name(existing_df, new_df)))
        superseded_df = existing_df.join(merged_df, ["days", *_BURST_KEY], "left_anti")
        run_concurrent_writes(
            self.spark,
            lambda: processed_ids.upsert(new_df, batch_id),
            lambda: self._bursts.upsert(
                merged_df.filter("changed"), batch_id, removed=superseded_df
            ),
        )


def stream_speeding_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge a vehicle's violations that are at most ten minutes apart, as they arrive."""
    return replay(SpeedingBursts(spark, data_dir, output, rules), batches)
