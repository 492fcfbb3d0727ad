"""Restart-safe upserts on plain Parquet."""

import json
import math
from collections.abc import Container, Iterable, Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from fleetpace.operators.joins import join_null_safe
from fleetpace.sinks.tables import read_folders
from fleetpace.sinks.versions import VersionedFolder
from fleetpace.storage import partition_values, read_file, write_file

_CHANGE_FIELDS = (
    StructField("_removed", BooleanType()),
    StructField("revision", LongType()),
)
_INHERITED_FILE = "_inherited.json"


class RevisedTable:
    """A merge-on-read table whose update cost scales with the changes, not the table size.

    ``snapshots/revision=N`` holds the table as of revision N, and ``changes/revision=N`` only the
    rows upserted or deleted in revision N. Readers merge the latest committed snapshot with the
    committed changes after it, so an interrupted write cannot corrupt the table. Without a key,
    the table is append-only.

    Setting ``partition_by`` to a key column enables partition pruning on read. Compaction then
    rewrites only the changed partitions and references the existing paths of the others. To move
    a row to another partition, delete its old key in the same revision.

    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 32,
        partition_by: str | None = None,
    ) -> None:
        if key and partition_by and partition_by not in key:
            raise ValueError(f"{partition_by} must be part of the key")
        self._spark = spark
        self._snapshots = f"{path}/snapshots"
        self._changes = f"{path}/changes"
        self._schema = schema
        self._key = list(key)
        self._compact_after = compact_after
        self._partition_by = partition_by

    def latest_revision(self) -> int | None:
        """Return the latest committed revision number, or None if there is none yet."""
        snapshot, changes = self._live()
        return max([*snapshot, *changes], default=None)

    def read(
        self, before: float = math.inf, only: Container[str] | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to revision ``before``.

        If given, ``only`` restricts the read to those partition values.
        """

        def prune_partitions(partitions: Iterable[tuple[str, str]]) -> list[str]:
            return [path for value, path in partitions if only is None or value in only]

        snapshot, changes = self._live(before)
        base_paths = prune_partitions(self._snapshot_parts(snapshot).items())
        base_df = read_folders(self._spark, self._snapshots, base_paths, self._schema)
        if not (change_paths := prune_partitions(self._parts(changes))):
            return base_df
        change_schema = StructType([*self._schema, *_CHANGE_FIELDS])
        changes_df = read_folders(
            self._spark, self._changes, change_paths, change_schema
        )
        if self._key:
            base_df = join_null_safe(
                base_df, changes_df.select(*self._key), self._key, "left_anti"
            )
        if self._key and len(changes) > 1:
            rank = F.row_number().over(
                Window.partitionBy(*self._key).orderBy(F.desc("revision"))
            )
            changes_df = changes_df.withColumn("_age", rank).filter(F.col("_age") == 1)
        return base_df.unionByName(
            changes_df.filter(~F.col("_removed")).select(*self._schema.names)
        )

    def write_snapshot(self, df: DataFrame, revision: int) -> None:
        """Write ``df`` as a full snapshot of the table."""
        self._write(df.select(*self._schema.names), self._snapshots, revision)

    def upsert(
        self, df: DataFrame, revision: int, removed: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``removed``.

        Keys must be unique across both inputs. Writing the latest revision again, as a restarted
        stream does, replaces it.
        """
        changes_df = df.select(*self._schema.names, F.lit(False).alias("_removed"))
        if removed is not None:
            tombstones_df = removed.select(*self._key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, self._changes, revision)
        if len(self._live()[1]) >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact the changes into a new snapshot to avoid merging them on read."""
        snapshot, changes = self._live()
        if changes:
            changed_partitions = dict(self._parts(changes))
            inherited = {
                value: path.removeprefix(self._snapshots)
                for value, path in self._snapshot_parts(snapshot).items()
                if value not in changed_partitions
            }
            self._write(
                self.read(only=changed_partitions),
                self._snapshots,
                max(changes),
                inherited,
            )

    def _write(
        self,
        df: DataFrame,
        root: str,
        revision: int,
        inherited: dict[str, str] | None = None,
    ) -> None:
        partition_cols = [self._partition_by] if self._partition_by else []
        if partition_cols:
            df = df.hint("rebalance", *partition_cols)
        if self._key:
            df = df.sortWithinPartitions(*dict.fromkeys([*partition_cols, *self._key]))
        with VersionedFolder(
            self._spark, f"{root}/revision={revision}"
        ).adding() as version_path:
            if inherited:
                write_file(
                    self._spark,
                    f"{version_path}/{_INHERITED_FILE}",
                    json.dumps(inherited).encode(),
                )
            df.write.parquet(
                version_path, mode="append", partitionBy=self._partition_by
            )

    def _parts(self, revisions: dict[int, str]) -> Iterator[tuple[str, str]]:
        """Yield the value and path of each partition written by the given revisions."""
        for path in revisions.values():
            if not self._partition_by:
                yield "", path
                continue
            for value in partition_values(self._spark, path, self._partition_by):
                yield value, f"{path}/{self._partition_by}={value}"

    def _snapshot_parts(self, snapshot: dict[int, str]) -> dict[str, str]:
        partitions = dict(self._parts(snapshot))
        for snapshot_path in snapshot.values():
            inherited = json.loads(
                read_file(self._spark, f"{snapshot_path}/{_INHERITED_FILE}") or "{}"
            )
            partitions |= {
                value: self._snapshots + path for value, path in inherited.items()
            }
        return partitions

    def _live(self, before: float = math.inf) -> tuple[dict[int, str], dict[int, str]]:
        """Return the paths of the latest snapshot and subsequent changes, keyed by revision."""
        snapshot = dict(islice(self._newest_first(self._snapshots, -1, before), 1))
        return snapshot, dict(
            self._newest_first(self._changes, max(snapshot, default=-1), before)
        )

    def _newest_first(
        self, root: str, after: int, before: float
    ) -> Iterator[tuple[int, str]]:
        revisions = map(int, partition_values(self._spark, root, "revision"))
        for revision in sorted(
            (n for n in revisions if after < n < before), reverse=True
        ):
            for path in VersionedFolder(
                self._spark, f"{root}/revision={revision}"
            ).current():
                yield revision, path
