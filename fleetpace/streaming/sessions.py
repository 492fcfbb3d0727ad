"""Driver badge sessions, partitioned for jobs that look up a few days at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.operators.days import Days, span_label
from fleetpace.sinks.tables import create_empty_df, write_table
from fleetpace.sinks.versions import VersionedFolder
from fleetpace.sources.schemas import DRIVER_SESSIONS
from fleetpace.sources.tables import FleetTables


class PartitionedSessions:
    """A snapshot of ``driver_sessions`` in ``base_dir``, partitioned by start day and duration.

    If the table is organized by end time, looking up a past day means scanning all later days,
    since any of their sessions may have started much earlier. The snapshot is rewritten only when
    the source files change. Sessions that cannot match any event are excluded.
    """

    def __init__(self, tables: FleetTables, base_dir: str) -> None:
        self._spark = tables.spark
        snapshot_dir = f"{base_dir}/{tables.stamp('driver_sessions')}"
        versions = VersionedFolder(self._spark, snapshot_dir)
        if not versions.exist():
            is_valid = F.isnotnull("plate") & (F.col("start_ts") <= F.col("end_ts"))
            sessions = tables.sessions.filter(is_valid)
            with_partition_key = sessions.withColumn(
                "days", span_label("start_ts", "end_ts")
            )
            write_table(with_partition_key, snapshot_dir, partition_by="days")
        self._folders = versions.partitions()

    def on(self, days: Days) -> DataFrame:
        """Return the sessions that may overlap ``days``, reading only the matching partitions."""
        partition_paths = [
            path
            for name, path in self._folders.items()
            if name.partition("=")[2] in days
        ]
        if not partition_paths:
            return create_empty_df(self._spark, DRIVER_SESSIONS)
        return self._spark.read.schema(DRIVER_SESSIONS).parquet(*partition_paths)
