"""Join streaming speeding events to streaming driver sessions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StructType

from fleetpace.functions.clock import day_of, run_date_of
from fleetpace.operators.attribution import attribute, of_vehicles_in
from fleetpace.operators.days import Days, span_label
from fleetpace.operators.joins import broadcast_if_small, is_broadcast, union_by_name
from fleetpace.operators.limits import filter_violation_candidates
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.sinks.tables import run_concurrent_writes
from fleetpace.sources.schemas import (
    DATE,
    DRIVER_SESSIONS,
    TIMESTAMP_NTZ,
    SPEED_EVENTS,
    STRING,
    project_schema,
    schema,
)
from fleetpace.storage import checkpoint
from fleetpace.streaming.job import StreamJob
from fleetpace.streaming.replay import DEFAULT_BATCHES, replay

_EPISODES_SCHEMA = project_schema(
    SPEED_EVENTS, ("event_id", "plate", "event_ts", "driver_name", "key_id")
)
_PAST_EPISODES_SCHEMA = StructType([*_EPISODES_SCHEMA, *schema(event_day=DATE)])
_PAST_SESSIONS_SCHEMA = StructType([*DRIVER_SESSIONS, *schema(days=STRING)])
_MATCH_FIELDS = schema(
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    belated=BooleanType(),
    run_date=DATE,
)
_MATCHES_SCHEMA = StructType([*_EPISODES_SCHEMA, *_MATCH_FIELDS])


class DriverAttribution(StreamJob):
    """Appends candidate violations and their sessions to ``matches``, whichever arrives first.

    Sessions can be arbitrarily long or late, so no watermark applies and a stream-stream join
    would have unbounded state. Instead, both inputs are stored in date partitions, and each
    micro-batch is joined to the history for its vehicles and days. An unmatched event is written
    immediately and remains in the result until a late (``belated``) match supersedes it.
    """

    inputs = {
        "speed_events": project_schema(
            SPEED_EVENTS, (*_EPISODES_SCHEMA.names, "speed")
        ),
        "driver_sessions": DRIVER_SESSIONS,
    }

    def writers(
        self, events_df: DataFrame, sessions_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        valid_sessions_df = sessions_df.filter(
            F.isnotnull("plate") & (F.col("start_ts") <= F.col("end_ts"))
        )
        combined_df = union_by_name(
            filter_violation_candidates(events_df, self.rules).drop("speed"),
            valid_sessions_df,
        )
        return {"matches": combined_df.writeStream.foreachBatch(self._add_batch)}

    def result(self) -> DataFrame:
        df = self._matches.read().drop("run_date")
        late_ids_df = (
            df.filter("belated")
            .select(F.col("event_id").alias("belated_id"))
            .distinct()
        )
        late_lookup_df = broadcast_if_small(late_ids_df)
        is_unmatched = F.isnull("session_start")
        same_id = F.col("event_id") == F.col("belated_id")
        if is_broadcast(late_lookup_df):
            return df.join(late_lookup_df, is_unmatched & same_id, "left_anti").drop(
                "belated"
            )
        # This join shuffles, and a second scan is cheaper than shuffling the matched rows too.
        unmatched_df = df.filter(is_unmatched).join(
            late_lookup_df, same_id, "left_anti"
        )
        return df.filter(~is_unmatched).unionByName(unmatched_df).drop("belated")

    @property
    def _matches(self) -> RevisedTable:
        return self.table("matches", _MATCHES_SCHEMA, "run_date")

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(batch_df)
        events_df = incoming_df.filter(F.isnull("start_ts")).select(
            *_EPISODES_SCHEMA.names
        )
        sessions_df = incoming_df.filter(F.isnotnull("start_ts")).select(
            *DRIVER_SESSIONS.names
        )
        event_history = self.table("episodes", _PAST_EPISODES_SCHEMA, "event_day")
        session_history = self.table("sessions", _PAST_SESSIONS_SCHEMA, "days")

        if batch_id == 0:
            # There is no history yet, so skip collecting the initial backlog's days and vehicles.
            attributed_df = attribute(events_df, sessions_df)
            matches_df = attributed_df.withColumn(
                "belated", F.lit(None).cast("boolean")
            )
        else:
            past_sessions_df = session_history.read(
                batch_id, Days.of(events_df, "event_ts")
            )
            past_events_df = event_history.read(
                batch_id, Days.of(sessions_df, "start_ts", "end_ts")
            )
            attributed_df = attribute(
                events_df,
                union_by_name(of_vehicles_in(past_sessions_df, events_df), sessions_df),
            )
            late_matches_df = attribute(
                of_vehicles_in(past_events_df, sessions_df), sessions_df, "inner"
            )
            matches_df = union_by_name(
                attributed_df, late_matches_df.withColumn("belated", F.lit(True))
            )
        writes = (
            (self._matches, matches_df.withColumn("run_date", run_date_of("event_ts"))),
            (event_history, events_df.withColumn("event_day", day_of("event_ts"))),
            (
                session_history,
                sessions_df.withColumn("days", span_label("start_ts", "end_ts")),
            ),
        )
        run_concurrent_writes(
            self.spark, *(partial(table.upsert, df, batch_id) for table, df in writes)
        )


def stream_driver_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Attribute streaming events to drivers, even if the session arrives after the event."""
    return replay(DriverAttribution(spark, data_dir, output, rules), batches)
