"""Base class for streaming jobs, covering inputs, checkpoints and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetpace.operators.limits import SpeedLimits
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import is_local_mode, output_folder

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Applied to each query unless already set on the session.
_QUERY_DEFAULTS = {
    # Keeps state on disk rather than on the heap, and uploads only what a batch changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job uses a watermark, so empty micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """A set of streaming queries whose tables and checkpoints share one output directory.

    Restarting a job with the same ``output`` resumes it without losing or duplicating rows, so
    each job needs its own directory. Static tables are read from ``data_dir``.
    ``state_partitions`` sets the number of state store partitions for a stateful job and is fixed
    for the life of the checkpoint. It defaults to the session's number of shuffle partitions.

    Attributes:
        inputs: The read schema of each streaming source table, in the order in which the job
            expects the streams.
    """

    inputs: ClassVar[Mapping[str, StructType]]

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
        state_partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.tables = FleetTables(spark, data_dir)
        self.folder = output_folder(spark, output)
        self.rules = rules
        self._state_partitions = state_partitions

    @cached_property
    def limits(self) -> SpeedLimits:
        """The speed limits, based on the register as of job start."""
        return SpeedLimits(self.tables.register, self.rules)

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with the trigger interval ``every``, such as ``"1 minute"``.

        Without an interval, the queries process the available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        queries = []
        with _query_settings(
            self.spark, self._state_partitions
        ), ExitStack() as on_failure:
            for name, writer in self.writers(*streams).items():
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                queries.append(writer.trigger(**trigger).start())
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def run(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Process the Parquet files that arrive under ``<input_dir>/<table name>``.

        ``files_per_batch`` splits a backlog into several batches, oldest files first. Blocks
        until all queries terminate. If one fails, the others are stopped.
        """
        options = {"recursiveFileLookup": True}
        if files_per_batch:
            options["maxFilesPerTrigger"] = files_per_batch
        streams = [
            self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(f"{input_dir}/{table_name}")
            for table_name, schema in self.inputs.items()
        ]
        active_queries = self.start(*streams, every=every)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: str,
        key_columns: Sequence[str] = (),
    ) -> RevisedTable:
        """Return a table in the job's output directory.

        ``key_columns`` identify a row within a partition. Without them, the table is append-only.
        Use the batch id as the revision of an upsert, and read only the partitions a batch needs.
        """
        key_columns = [partition_by, *key_columns] if key_columns else []
        path = f"{self.folder}/{name}"
        return RevisedTable(
            self.spark, path, schema, key_columns, partition_by=partition_by
        )

    def appending(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to the named output table."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table_name}"
        )


@contextmanager
def _query_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the streaming query settings to the session.

    A query copies the session config when it starts, so the config can be restored afterwards.
    """
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _QUERY_DEFAULTS.items()
    }
    if state_partitions:
        settings[_SHUFFLE_PARTITIONS_KEY] = state_partitions
    elif is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        # Each partition has its own state store, and unlike a cluster, local mode can't scale out.
        settings[_SHUFFLE_PARTITIONS_KEY] = spark.sparkContext.defaultParallelism
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
