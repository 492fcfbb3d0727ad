"""Streaming job that maintains each vehicle's trailing seven-day metrics for every run date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpace.functions.clock import day_of
from fleetpace.functions.text import normalize_columns
from fleetpace.operators.days import Days
from fleetpace.operators.joins import broadcast_if_small, union_by_name
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.sources.schemas import (
    DATE,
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

_INPUT_COLUMNS = (
    "event_id",
    "plate",
    "event_ts",
    "speed",
    "duration_s",
    "category",
    "loaded_at",
)
_METRICS_SCHEMA = schema(
    run_date=DATE,
    plate=STRING,
    violations=LONG,
    total_duration_s=LONG,
    top_speed=DOUBLE,
)


class TrailingWeekCounts(StreamJob):
    """Merges each batch into the ``trailing_counts`` metrics for the affected run dates.

    The stored table is the only state. A windowed aggregation would need a watermark to evict
    state, which would drop on-time rows that arrive out of order in a backlog.
    """

    inputs = {"speed_events": project_schema(SPEED_EVENTS, _INPUT_COLUMNS)}

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        violations = self.limits.violations(filter_on_time_events(events)).dropna(
            subset="plate"
        )
        violations = violations.select(
            day_of("event_ts").alias("event_day"),
            *normalize_columns("plate"),
            F.lit(1).alias("violations"),
            F.coalesce("duration_s", F.lit(0)).alias("total_duration_s"),
            F.col("speed").alias("top_speed"),
        )
        return {
            "trailing_counts": violations.writeStream.foreachBatch(self._add_batch),
            "set_aside": self.appending(get_rejected_events(events), "set_aside"),
        }

    def result(self) -> DataFrame:
        return self._figures.read()

    @property
    def _figures(self) -> RevisedTable:
        return self.table("trailing_counts", _METRICS_SCHEMA, "run_date", ["plate"])

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_metrics = checkpoint(_aggregate_metrics(batch_df, "event_day"))
        first_run_date, last_run_date = (
            F.date_add("event_day", days) for days in (1, self.rules.window_days)
        )
        increments = daily_metrics.withColumn(
            "run_date", F.explode(F.sequence(first_run_date, last_run_date))
        )
        stored = self._figures.read(
            batch_id, only=Days.of(daily_metrics, first_run_date, last_run_date)
        )
        existing = stored.join(
            broadcast_if_small(daily_metrics.select("plate").distinct()), "plate"
        )
        is_changed = (F.count("event_day") > 0).alias("changed")
        totals = _aggregate_metrics(
            union_by_name(existing, increments), "run_date", is_changed
        )
        self._figures.upsert(totals.filter("changed"), batch_id)


def _aggregate_metrics(
    df: DataFrame, date_column: str, *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(date_column, "plate").agg(
        F.sum("violations").alias("violations"),
        F.sum("total_duration_s").alias("total_duration_s"),
        F.max("top_speed").alias("top_speed"),
        *extra_aggs,
    )


def stream_trailing_week_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain each vehicle's trailing-week metrics so that a report can run on any date."""
    return replay(TrailingWeekCounts(spark, data_dir, output, rules), batches)
