"""A table partitioned by run date that rewrites a week only when its inputs change."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpace.sinks.tables import read_folders
from fleetpace.sinks.versions import VersionedFolder
from fleetpace.storage import read_file, write_file

_FINGERPRINT_FILE = "_inputs"
_EMPTY_FINGERPRINT = "none"


class IncrementalWeeklyTable:
    """Stores each week with a fingerprint: any string that changes whenever its inputs change.

    Disable ``rebalance`` to avoid a shuffle when rows are already sorted by run date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        rebalance: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = path
        self._schema = schema
        self._rebalance = rebalance
        self._versions = VersionedFolder(spark, path)

    def refresh(
        self,
        fingerprints: Mapping[date, str],
        compute: Callable[[list[date]], DataFrame],
        weeks_per_batch: int = 13,
        until: date = date.max,
    ) -> DataFrame:
        """Recompute weeks up to ``until`` whose fingerprint changed, and return the full table.

        Stored weeks missing from ``fingerprints`` are emptied. Each batch commits atomically and
        writes its fingerprints last, so an interruption loses at most one batch.
        """
        stored = {
            date.fromisoformat(name.partition("=")[2]): read_file(
                self._spark, f"{path}/{_FINGERPRINT_FILE}"
            )
            for name, path in self._versions.partitions().items()
        }
        expected = dict.fromkeys(stored, _EMPTY_FINGERPRINT) | dict(fingerprints)
        stale = sorted(
            week
            for week, fingerprint in expected.items()
            if stored.get(week) != fingerprint.encode()
        )
        for weeks in _batch_run_dates(
            [week for week in stale if week <= until], weeks_per_batch
        ):
            df = (
                compute(weeks)
                .filter(F.col("run_date").isin(weeks))
                .select(*self._schema.names)
            )
            if self._rebalance:
                df = df.hint("rebalance", "run_date")
            with self._versions.adding(patch=True) as patch_path:
                df.write.parquet(patch_path, partitionBy="run_date")
                for week in weeks:
                    fingerprint_path = (
                        f"{patch_path}/run_date={week}/{_FINGERPRINT_FILE}"
                    )
                    write_file(self._spark, fingerprint_path, expected[week].encode())
        return read_folders(
            self._spark, self._folder, self._versions.current(), self._schema
        )


def _batch_run_dates(
    run_dates: Sequence[date], weeks_per_batch: int
) -> Iterator[list[date]]:
    """Split sorted run dates into batches spanning at most ``weeks_per_batch`` weeks."""
    batch = []
    for run_date in run_dates:
        if batch and run_date - batch[0] >= timedelta(weeks=weeks_per_batch):
            yield batch
            batch = []
        batch.append(run_date)
    if batch:
        yield batch
