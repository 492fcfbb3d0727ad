"""Versioned output directories for non-destructive overwrites."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fleetpace.storage import is_complete, mark_complete, list_folder

_PATCH_SUFFIX = "-patch"


class VersionedFolder:
    """An output directory with numbered versions, where the latest committed one is current.

    Every write goes to a new ``version=N``, so an interrupted job leaves the output unchanged and
    files are never modified during a read. A ``version=N-patch`` replaces only the partitions it
    contains. Superseded versions remain until the storage retention policy removes them.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = path

    @contextmanager
    def adding(self, *, patch: bool = False) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        next_version = (
            max(map(_parse_version_number, self._newest_first()), default=0) + 1
        )
        path = f"{self._folder}/version={next_version}{_PATCH_SUFFIX if patch else ''}"
        yield path
        mark_complete(self._spark, path)

    def exist(self) -> bool:
        """Return whether any committed version exists."""
        return any(self._complete())

    def current(self) -> list[str]:
        """Return the current data paths: one full version, or partitions from several."""
        latest = next(self._complete(), None)
        if latest and not latest.endswith(_PATCH_SUFFIX):
            return [latest]
        return list(self.partitions().values())

    def partitions(self) -> dict[str, str]:
        """Return the current path of each partition, keyed by its ``column=value`` name."""
        partition_paths = {}
        for name, path in self._live_partitions():
            partition_paths.setdefault(name, path)
        return partition_paths

    def superseded(self) -> list[str]:
        """Return the version and partition paths that are safe to delete, in any order.

        This includes uncommitted versions, so call it only when no write is in progress.
        """
        active = set(self._live())
        current = self.partitions()
        replaced = [
            path for name, path in self._live_partitions() if path != current[name]
        ]
        return [
            version for version in self._newest_first() if version not in active
        ] + replaced

    def _live(self) -> Iterator[str]:
        """Yield the active patches, newest first, followed by their base version."""
        for version in self._complete():
            yield version
            if not version.endswith(_PATCH_SUFFIX):
                return

    def _live_partitions(self) -> Iterator[tuple[str, str]]:
        for version in self._live():
            for name in sorted(list_folder(self._spark, version)):
                if "=" in name:
                    yield name, f"{version}/{name}"

    def _complete(self) -> Iterator[str]:
        return (
            version
            for version in self._newest_first()
            if is_complete(self._spark, version)
        )

    def _newest_first(self) -> list[str]:
        names = list_folder(self._spark, self._folder)
        versions = [
            f"{self._folder}/{name}" for name in names if name.startswith("version=")
        ]
        return sorted(versions, key=_parse_version_number, reverse=True)


def _parse_version_number(version: str) -> int:
    return int(version.rpartition("=")[2].removesuffix(_PATCH_SUFFIX))
