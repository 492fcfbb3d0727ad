"""Streaming job that maintains the latest version of each event in the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetpace.operators.joins import broadcast_if_small
from fleetpace.operators.versions import get_latest_versions
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.sources.feed import (
    FEED_FIELDS,
    accepted_lines,
    damaged_lines,
    parse_feed,
)
from fleetpace.sources.schemas import (
    EVENT_FEED,
    TIMESTAMP_NTZ,
    SPEED_EVENTS,
    LONG,
    project_schema,
    schema,
)
from fleetpace.storage import checkpoint_with_metrics
from fleetpace.streaming.job import StreamJob
from fleetpace.streaming.replay import DEFAULT_BATCHES, replay

_VERSION_SCHEMA = schema(
    id_range=LONG, event_id=LONG, line_id=LONG, sent_at=TIMESTAMP_NTZ, versions=LONG
)
_STORED_SCHEMA = StructType(
    [*_VERSION_SCHEMA, *project_schema(SPEED_EVENTS, FEED_FIELDS)]
)
# Partition by ranges of about a million ids. Ranges wrap around to limit the number of
# partitions when ids are sparse.
_ID_RANGE_BITS = 20
_NUM_ID_RANGES = 4096


class FeedIngest(StreamJob):
    """Upserts valid lines into ``latest_versions`` and appends malformed ones to ``quarantine``.

    A correction can arrive at any time, so the stored table is the only state. It is partitioned
    by id range, and each batch reads only the partitions that contain its event ids.
    """

    inputs = {"event_feed": EVENT_FEED}

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = parse_feed(lines)
        return {
            "latest_versions": accepted_lines(parsed).writeStream.foreachBatch(
                self._add_batch
            ),
            "quarantine": self.appending(damaged_lines(parsed), "quarantine"),
        }

    def result(self) -> DataFrame:
        event_columns = (
            "plate",
            "event_ts",
            "speed",
            "duration_s",
            "category",
            "driver_name",
            "site",
        )
        return self._latest.read().select(
            "event_id", "line_id", "sent_at", *event_columns, "versions"
        )

    @property
    def _latest(self) -> RevisedTable:
        return self.table("latest_versions", _STORED_SCHEMA, "id_range", ["event_id"])

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        id_range = F.pmod(F.shiftright("event_id", _ID_RANGE_BITS), _NUM_ID_RANGES)
        incoming, metrics = checkpoint_with_metrics(
            get_latest_versions(batch_df), ranges=F.collect_set(id_range)
        )
        stored = self._latest.read(
            batch_id, only=set(map(str, metrics["ranges"]))
        ).drop("id_range")
        existing = stored.join(
            broadcast_if_small(incoming.select("event_id")), "event_id"
        )
        latest = get_latest_versions(existing.unionByName(incoming))
        self._latest.upsert(latest.withColumn("id_range", id_range), batch_id)


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream the raw feed into a table of latest versions, and return its main columns."""
    return replay(FeedIngest(spark, data_dir, output), batches)
