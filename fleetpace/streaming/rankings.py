"""Streaming job that incrementally updates each site's driver rankings."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType

from fleetpace.functions.clock import run_date_of
from fleetpace.functions.text import normalize_columns
from fleetpace.operators.attribution import attribute, of_vehicles_in
from fleetpace.operators.days import Days
from fleetpace.operators.joins import union_by_name
from fleetpace.operators.ranking import filter_named_drivers, rank_order, top_per_group
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.sinks.tables import run_concurrent_writes
from fleetpace.sources.schemas import (
    DATE,
    SPEED_EVENTS,
    STRING,
    LONG,
    project_schema,
    schema,
)
from fleetpace.storage import checkpoint, checkpoint_with_metrics
from fleetpace.streaming.job import StreamJob
from fleetpace.streaming.replay import DEFAULT_BATCHES, replay
from fleetpace.streaming.sessions import PartitionedSessions

_INPUT_COLUMNS = ("plate", "event_ts", "speed", "category", "driver_name", "site")
_REPORT_KEY = ["run_date", "site"]
_ENTRY_KEY = [*_REPORT_KEY, "driver_name"]
_COUNTS_SCHEMA = schema(
    run_date=DATE, site=STRING, driver_name=STRING, violation_count=LONG
)
_RANKINGS_SCHEMA = schema(
    run_date=DATE,
    site=STRING,
    position=IntegerType(),
    driver_name=STRING,
    violation_count=LONG,
)


class SiteTopDrivers(StreamJob):
    """Maintains weekly violation counts in ``driver_counts`` and the top drivers in ``rankings``.

    The stored tables are the only state, so an event updates its week however late it arrives.
    Each batch reads only the counts for its weeks and the sessions for its days, and joins only
    the sessions for its vehicles. Sessions come from a snapshot taken at the job's first batch.
    """

    inputs = {"speed_events": project_schema(SPEED_EVENTS, _INPUT_COLUMNS)}

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        violations = self.limits.violations(events).dropna(subset=["event_ts", "site"])
        return {"rankings": violations.writeStream.foreachBatch(self._add_batch)}

    def result(self) -> DataFrame:
        return self._rankings.read()

    @property
    def _counts(self) -> RevisedTable:
        return self.table(
            "driver_counts", _COUNTS_SCHEMA, "run_date", ["site", "driver_name"]
        )

    @property
    def _rankings(self) -> RevisedTable:
        return self.table(
            "rankings", _RANKINGS_SCHEMA, "run_date", ["site", "position"]
        )

    @cached_property
    def _sessions(self) -> PartitionedSessions:
        return PartitionedSessions(self.tables, f"{self.folder}/sessions")

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_violations, metrics = checkpoint_with_metrics(batch_df, rows=F.count("*"))
        if not metrics["rows"]:
            return
        run_dates = Days.of(new_violations, run_date_of("event_ts"))
        sessions = self._sessions.on(Days.of(new_violations, "event_ts"))

        updated_counts = checkpoint(
            filter_named_drivers(
                attribute(new_violations, of_vehicles_in(sessions, new_violations))
            )
            .groupBy(
                run_date_of("event_ts").alias("run_date"),
                *normalize_columns("site", "driver_name"),
            )
            .count()
            .join(self._counts.read(batch_id, run_dates), _ENTRY_KEY, "left")
            .withColumn(
                "violation_count",
                F.coalesce("violation_count", F.lit(0)) + F.col("count"),
            )
        )

        # Counts only increase, so re-ranking needs only the previous ranking and updated counts.
        previous_rankings = self._rankings.read(batch_id, run_dates)
        candidates = (
            union_by_name(
                previous_rankings.join(
                    updated_counts.select(*_REPORT_KEY).distinct(), _REPORT_KEY
                ),
                updated_counts,
            )
            .groupBy(*_ENTRY_KEY)
            .agg(F.max("violation_count").alias("violation_count"))
        )
        rankings = top_per_group(
            candidates, _REPORT_KEY, rank_order(), self.rules.ranking_size
        )
        run_concurrent_writes(
            self.spark,
            lambda: self._counts.upsert(updated_counts, batch_id),
            lambda: self._rankings.upsert(rankings, batch_id),
        )


def stream_site_top_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain each site's weekly ranking, updating past weeks when late events arrive."""
    return replay(SiteTopDrivers(spark, data_dir, output, rules), batches)
