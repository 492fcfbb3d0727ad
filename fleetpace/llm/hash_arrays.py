"""Read-only maps from 64-bit hashes to numbers, stored as sorted arrays in shared storage.

Models that grow with the corpus can't be collected or broadcast, and joining every text to them
would shuffle more data than the texts themselves. Instead, tasks write each map as bounded-size
shards partitioned by hash range, and other tasks look up keys in the matching shards. When the
storage is mounted locally, shards are memory-mapped: only the searched pages are read, and workers
on the same machine share them.

Each task attempt writes its own files, and only files from the attempt that Spark accepts are
used, so losing an executor cannot corrupt a map.
"""

import math
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.batches import find_run_starts
from fleetpace.llm.shipping import distribute_code
from fleetpace.storage import checkpoint, output_folder, get_qualified_uri

SHARD_ENTRIES = 1 << 20

_ENTRY_BYTES = 12
_MAX_CACHE_BYTES = 128 << 20


@dataclass(frozen=True)
class HashArray:
    """Distinct unsigned ``hashes`` in ascending order, and their ``values``."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a map from unsorted entries, storing the values as float32."""
        order = np.argsort(hashes)
        return cls(hashes[order].astype("<u8"), values[order].astype("<f4"))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up ``hashes``, returning ``default`` for any that are missing."""
        if not len(self.hashes):
            return np.full(len(hashes), default, np.float32)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass
class _ShardCache:
    """A directory of shards. Each worker caches shards on read until full, with no eviction."""

    uri: str
    room: int = _MAX_CACHE_BYTES
    held: dict[str, HashArray] = field(default_factory=dict)

    def write(self, shard: HashArray) -> str:
        (filesystem, folder), name = self._located(), uuid.uuid4().hex
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(f"{folder}/{name}") as stream:
            stream.write(shard.hashes)
            stream.write(shard.values)
        return name

    def read(self, name: str) -> HashArray:
        if name in self.held:
            return self.held[name]
        filesystem, folder = self._located()
        with filesystem.open_input_file(f"{folder}/{name}") as stream:
            data = stream.read_buffer()
        size = len(data) // _ENTRY_BYTES
        shard = HashArray(
            np.frombuffer(data, "<u8", size), np.frombuffer(data[8 * size :], "<f4")
        )
        if len(data) <= self.room:
            self.held[name], self.room = shard, self.room - len(data)
        return shard

    def _located(self) -> tuple[fs.FileSystem, str]:
        filesystem, folder = fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        return (
            fs.LocalFileSystem(use_mmap=True)
            if filesystem.type_name == "local"
            else filesystem
        ), folder


@dataclass(frozen=True)
class StoredHashArray:
    """A map partitioned into ``ranges`` equal hash ranges; ``files`` lists the non-empty shards."""

    shelf: _ShardCache
    ranges: int
    files: dict[int, str]

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up ``hashes``, which should be sorted so that each shard is opened only once."""
        values = np.full(len(hashes), default, np.float32)
        shard_ids = (hashes >> 32) * self.ranges >> 32
        starts = find_run_starts(shard_ids).tolist()
        for start, end in zip(starts, [*starts[1:], len(hashes)]):
            if name := self.files.get(int(shard_ids[start])):
                values[start:end] = self.shelf.read(name).get(
                    hashes[start:end], default
                )
        return values


def store_hash_arrays(
    entries: DataFrame, num_arrays: int, shard_entries: int = SHARD_ENTRIES
) -> list[StoredHashArray]:
    """Write rows of ``array`` (an index below ``num_arrays``), ``hash`` and ``value`` as maps.

    Each ``hash`` is the signed representation of an unsigned hash and must be unique within its
    map. Only map sizes and file names are collected to the driver.
    """
    spark = entries.sparkSession
    distribute_code(spark)
    cache = _ShardCache(get_qualified_uri(spark, output_folder(spark, None)))
    entries = checkpoint(entries)
    sizes = dict(entries.groupBy("array").count().collect())
    shard_counts = [
        math.ceil(sizes.get(array_id, 0) / shard_entries)
        for array_id in range(num_arrays)
    ]

    def write_shard(table: pa.Table) -> pa.Table:
        shard = HashArray.of(
            table["hash"].to_numpy().view(np.uint64), table["value"].to_numpy()
        )
        return (
            table[:1]
            .select(["array", "shard"])
            .append_column("name", [[cache.write(shard)]])
        )

    scaled = (
        F.shiftrightunsigned("hash", 32)
        * F.lit(shard_counts).cast("array<int>")[F.col("array")]
    )
    shards = entries.withColumn("shard", F.shiftright(scaled, 32)).groupBy(
        "array", "shard"
    )
    manifest = shards.applyInArrow(write_shard, "array int, shard long, name string")
    stored_arrays = [StoredHashArray(cache, count, {}) for count in shard_counts]
    for array_id, shard, name in manifest.collect():
        stored_arrays[array_id].files[shard] = name
    return stored_arrays
