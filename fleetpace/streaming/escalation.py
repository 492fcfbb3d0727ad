"""Streaming job that escalates repeated speeding violations to the driver's supervisor."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpace.functions.clock import day_of
from fleetpace.functions.text import is_not_blank, normalize_columns
from fleetpace.operators.days import Days
from fleetpace.operators.joins import broadcast_if_small, union_by_name
from fleetpace.operators.sequences import count_recent, throttle
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.sources.schemas import DATE, SPEED_EVENTS, LONG, project_schema
from fleetpace.storage import checkpoint_with_metrics
from fleetpace.streaming.job import StreamJob
from fleetpace.streaming.lateness import get_rejected_events, filter_on_time_events
from fleetpace.streaming.replay import DEFAULT_BATCHES, replay

# Escalate at this many violations within the lookback window, at most once per window.
MIN_VIOLATIONS = 3
LOOKBACK = timedelta(days=1)

_STORED_COLUMNS = ("event_id", "driver_id", "event_ts", "supervisor_id")
_VIOLATIONS_SCHEMA = project_schema(SPEED_EVENTS, _STORED_COLUMNS).add(
    "event_day", DATE
)
_ESCALATIONS_SCHEMA = (
    project_schema(SPEED_EVENTS, _STORED_COLUMNS)
    .add("recent_violations", LONG)
    .add("event_day", DATE)
)


def recompute_escalations(violations: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep each driver's ``existing`` escalations before ``reopened_at`` and recompute the rest.

    Both inputs must start at least ``LOOKBACK`` before ``reopened_at``, and ``violations`` must
    be deduplicated.
    """
    needs_recompute = F.col("event_ts") >= F.col("reopened_at")
    with_counts = count_recent(violations, "driver_id", LOOKBACK, "recent_violations")
    eligible = with_counts.filter(
        needs_recompute & (F.col("recent_violations") >= MIN_VIOLATIONS)
    )
    candidates = union_by_name(existing.filter(~needs_recompute), eligible).select(
        *_ESCALATIONS_SCHEMA.names
    )
    return throttle(candidates, "driver_id", LOOKBACK)


class DriverEscalation(StreamJob):
    """Maintains the ``escalations`` table by event time for all events received so far.

    The job uses no watermark. A late violation can move an escalation earlier and shift the ones
    after it, so each batch recomputes every affected driver from their earliest new violation,
    using the history in ``driver_violations``. Only changed rows are written.
    """

    inputs = {
        "speed_events": project_schema(
            SPEED_EVENTS, (*_STORED_COLUMNS, "speed", "category", "loaded_at")
        )
    }

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        with_driver_id = self.limits.violations(filter_on_time_events(events)).filter(
            is_not_blank("driver_id")
        )
        violations = with_driver_id.select(
            "event_id", "event_ts", *normalize_columns("driver_id", "supervisor_id")
        )
        return {
            "escalations": violations.writeStream.foreachBatch(self._add_batch),
            "set_aside": self.appending(get_rejected_events(events), "set_aside"),
        }

    def result(self) -> DataFrame:
        return self._escalations.read().drop("event_day")

    @property
    def _escalations(self) -> RevisedTable:
        return self.table("escalations", _ESCALATIONS_SCHEMA, "event_day", ["event_id"])

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_violations, metrics = checkpoint_with_metrics(
            batch_df.distinct().withColumn("event_day", day_of("event_ts")),
            since=F.min(day_of(F.col("event_ts") - F.lit(LOOKBACK))),
        )
        if metrics["since"] is None:
            return
        violations_table = self.table(
            "driver_violations", _VIOLATIONS_SCHEMA, "event_day"
        )
        violations_table.upsert(new_violations, batch_id)
        earliest_per_driver = new_violations.groupBy("driver_id").agg(
            F.min("event_ts").alias("reopened_at")
        )
        affected_drivers = broadcast_if_small(earliest_per_driver)
        days = Days.between(metrics["since"])

        def filter_to_recompute_window(df: DataFrame) -> DataFrame:
            in_window = F.col("event_ts") >= F.col("reopened_at") - F.lit(LOOKBACK)
            return df.join(affected_drivers, "driver_id").filter(in_window)

        violations = filter_to_recompute_window(
            violations_table.read(batch_id, days).unionByName(new_violations)
        ).distinct()
        existing = filter_to_recompute_window(self._escalations.read(batch_id, days))
        escalations = recompute_escalations(violations, existing)
        to_upsert = escalations.join(
            existing, ["event_id", "recent_violations"], "left_anti"
        )
        to_delete = existing.join(escalations, "event_id", "left_anti")
        self._escalations.upsert(to_upsert, batch_id, removed=to_delete)


def stream_driver_escalation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Alert the supervisor, at most once a day, when a driver has three violations in 24 hours."""
    return replay(DriverEscalation(spark, data_dir, output, rules), batches)
