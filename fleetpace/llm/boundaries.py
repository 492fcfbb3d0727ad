"""A Roaring bitmap of offsets that supports rank and select queries.

Offsets are grouped by all but their low 16 bits. Each group uses the smallest of three container
types: a sorted array for sparse values, run-length encoding for contiguous ranges, or a bitmap.
Cumulative cardinalities locate the container of the k-th offset, which is then searched. See
Lemire, Ssi-Yan-Kai and Kaser, "Consistently Faster and Smaller Compressed Bitmaps with Roaring"
(2016). All lookups are vectorized, so Python overhead is per container rather than per offset.
"""

from dataclasses import dataclass

import numpy as np

from fleetpace.llm.batches import lengths_to_offsets

_LOW_BITS = 16
_CONTAINER_CAPACITY = 1 << _LOW_BITS
_BITMAP_BYTES = _CONTAINER_CAPACITY // 8


@dataclass(frozen=True)
class ArrayContainer:
    """Sparse container that stores its members in a sorted array."""

    members: np.ndarray

    def rank(self, values: np.ndarray) -> np.ndarray:
        """Return the number of members less than each value."""
        return np.searchsorted(self.members, values)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each rank."""
        return self.members[ranks].astype(np.int64)


@dataclass(frozen=True)
class BitmapContainer:
    """Dense container that stores one bit per possible member in 64-bit words."""

    words: np.ndarray

    def rank(self, values: np.ndarray) -> np.ndarray:
        """Return the number of members less than each value."""
        word_idx, bit_idx = np.divmod(values, 64)
        lower_bits = self.words[word_idx] & ((1 << bit_idx.astype(np.uint64)) - 1)
        return self._before()[word_idx] + np.bitwise_count(lower_bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each rank."""
        prefix_counts = self._before()
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = np.unpackbits(
            self.words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        is_before_target = (
            bits.cumsum(axis=1, dtype=np.uint8)
            <= (ranks - prefix_counts[word_idx])[:, None]
        )
        return 64 * word_idx + is_before_target.sum(axis=1)

    def _before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


@dataclass(frozen=True)
class RunContainer:
    """Container that stores the first and last member of each contiguous run."""

    firsts: np.ndarray
    lasts: np.ndarray

    def rank(self, values: np.ndarray) -> np.ndarray:
        """Return the number of members less than each value."""
        run_idx = np.searchsorted(self.lasts, values)
        return self._before()[run_idx] + np.maximum(
            values - np.append(self.firsts, _CONTAINER_CAPACITY)[run_idx], 0
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each rank."""
        prefix_counts = self._before()
        run_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        return self.firsts[run_idx] + ranks - prefix_counts[run_idx]

    def _before(self) -> np.ndarray:
        return lengths_to_offsets(self.lasts.astype(np.int64) - self.firsts + 1)


Container = ArrayContainer | BitmapContainer | RunContainer


@dataclass(frozen=True)
class BoundarySet:
    """A Roaring bitmap in which container ``i`` stores the offsets with high bits ``keys[i]``.

    ``before[i]`` is the total cardinality of the preceding containers, and ``before[-1]`` is the
    size of the set. Containers are never empty.
    """

    keys: np.ndarray
    containers: list[Container]
    before: np.ndarray

    @classmethod
    def of(cls, is_member: np.ndarray) -> "BoundarySet":
        """Build the set of offsets at which a boolean mask is true."""
        chunks = np.split(
            is_member, range(_CONTAINER_CAPACITY, len(is_member), _CONTAINER_CAPACITY)
        )
        cardinalities = np.array([np.count_nonzero(chunk) for chunk in chunks])
        keys = np.flatnonzero(cardinalities)
        containers = [
            _build_smallest_container(chunks[key], cardinalities[key]) for key in keys
        ]
        return cls(keys, containers, lengths_to_offsets(cardinalities[keys]))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        high_bits, low_bits = np.divmod(offsets, _CONTAINER_CAPACITY)
        ranks = self.before[np.searchsorted(self.keys, high_bits)]
        for i in np.flatnonzero(np.isin(self.keys, high_bits)):
            in_container = high_bits == self.keys[i]
            ranks[in_container] += self.containers[i].rank(low_bits[in_container])
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank. Ranks must be less than the set's size."""
        container_idx = np.searchsorted(self.before, ranks, "right") - 1
        offsets = self.keys[container_idx] << _LOW_BITS
        for i in np.unique(container_idx):
            in_container = container_idx == i
            offsets[in_container] += self.containers[i].select(
                ranks[in_container] - self.before[i]
            )
        return offsets


def _build_smallest_container(is_member: np.ndarray, cardinality: int) -> Container:
    edges = np.diff(is_member, prepend=False, append=False)
    run_bytes = 2 * np.count_nonzero(edges)
    array_bytes = 2 * cardinality
    if run_bytes < min(array_bytes, _BITMAP_BYTES):
        starts, ends = np.flatnonzero(edges).reshape(-1, 2).T
        return RunContainer(starts.astype(np.uint16), (ends - 1).astype(np.uint16))
    if array_bytes <= _BITMAP_BYTES:
        return ArrayContainer(np.flatnonzero(is_member).astype(np.uint16))
    padded_mask = np.pad(is_member, (0, _CONTAINER_CAPACITY - len(is_member)))
    return BitmapContainer(np.packbits(padded_mask, bitorder="little").view("<u8"))
