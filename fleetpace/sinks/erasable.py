"""A table partitioned by day that supports permanent erasure of values and rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetpace.sinks.tables import read_folders, read_table
from fleetpace.sinks.versions import VersionedFolder
from fleetpace.sources.schemas import DATE
from fleetpace.storage import OwnedFolder, mark_complete, list_folder, write_file

FILED_DAY = "filed_day"
# Spark's directory name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Marker file for a version that is not yet partitioned by day.
_UNFILED = "_UNFILED"


class ErasableTable:
    """A versioned table with the columns of ``schema`` plus a ``filed_day`` partition column.

    Each erasure commits a new version atomically, so an interrupted run loses no rows. Erased
    values remain on disk until the superseded folders are deleted. An instance deletes only the
    copy that it stored itself; folders from other runs are listed by :meth:`superseded`.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType([*schema, StructField(FILED_DAY, DATE)])
        self._versions = VersionedFolder(spark, folder)
        self._own_copy: OwnedFolder | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.exist()

    def read(self) -> DataFrame:
        """Read the current rows. Once partitioned, a ``filed_day`` filter prunes other days."""
        return read_table(self._spark, self._folder, self._schema)

    def store(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, without a shuffle.

        Partitioning by day is deferred to the first erasure, which rewrites this copy in full.
        """
        with self._versions.adding() as version_dir:
            self._own_copy = OwnedFolder(self._spark, version_dir)
            write_file(self._spark, f"{version_dir}/{_UNFILED}", b"")
            df.select(self._schema.names).write.parquet(version_dir, mode="append")

    def erase(
        self, affected: DataFrame, erase_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that contain ``affected`` rows by applying ``erase_fn``.

        ``erase_fn`` must preserve each row's day and leave other partitions unchanged. Those are
        not read or written, except by the first erasure after :meth:`store`, which rewrites all
        remaining rows partitioned by day.
        """
        if self._is_unfiled():
            self._file(erase_fn(self.read()))
            return
        partition_value = F.coalesce(
            F.col(FILED_DAY).cast("string"), F.lit(_NULL_PARTITION)
        )
        partitions = [
            f"{FILED_DAY}={value}"
            for (value,) in affected.select(partition_value).distinct().collect()
        ]
        if partitions:
            self._patch(partitions, erase_fn)

    def superseded(self) -> list[str]:
        """List the folders that are no longer read but may still contain erased values."""
        return self._versions.superseded()

    def _is_unfiled(self) -> bool:
        current_dirs = self._versions.current()
        return len(current_dirs) == 1 and _UNFILED in list_folder(
            self._spark, current_dirs[0]
        )

    def _file(self, df: DataFrame) -> None:
        with self._versions.adding() as version_dir:
            self._write(df, version_dir)
        if self._own_copy is not None:
            self._own_copy.remove()
            self._own_copy = None

    def _patch(
        self, partitions: list[str], erase_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        partition_dirs = self._versions.partitions()
        df = read_folders(
            self._spark,
            self._folder,
            [partition_dirs[partition] for partition in partitions],
            self._schema,
        )
        with self._versions.adding(patch=True) as version_dir:
            self._write(erase_fn(df), version_dir)
            # An emptied partition still needs a folder, or its previous version would stay current.
            for partition in partitions:
                mark_complete(self._spark, f"{version_dir}/{partition}")

    def _write(self, df: DataFrame, version_dir: str) -> None:
        rebalanced = df.select(self._schema.names).hint("rebalance", FILED_DAY)
        rebalanced.write.parquet(version_dir, mode="append", partitionBy=FILED_DAY)
