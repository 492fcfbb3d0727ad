"""Array helpers for the code that runs inside tasks, on one Arrow batch at a time."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The first index of every run over which all of the equally long ``keys`` stay the same."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of items; in each, all but the last add up to less than ``limit``."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def text_chunk_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Ranges of whole texts of about ``limit`` bytes, which bound a task's working memory."""
    return chunk_slices(pc.binary_length(texts).to_numpy().astype(np.int64) + 1, limit)


def rebatch_hashes(hashes: Iterable[np.ndarray], limit: int) -> Iterator[np.ndarray]:
    """Arrays of unsigned 64-bit integers, joined until there are ``limit`` values or no more."""
    held = bytearray()
    for some in hashes:
        held += some.tobytes()
        if len(held) >= 8 * limit:
            yield np.frombuffer(held, np.uint64)
            held = bytearray()
    if held:
        yield np.frombuffer(held, np.uint64)


def with_memory_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's batches. Before and after them, freed memory goes back to the operating system.

    Workers outlive their tasks, and their allocators would keep the most that any task needed.
    """
    release_memory()
    yield from batches
    release_memory()


def release_memory() -> None:
    """Give the memory that this worker has freed back to the operating system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of the given lengths begin, and last where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the different values from 0, in the order in which they first occur."""
    return pc.dictionary_encode(values).indices.to_numpy()


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null, without a copy, and the offsets of their bounds."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """For every position of ``data``, the little-endian integer of the eight bytes from there."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


@dataclass(frozen=True)
class Words:
    """The words of some texts, so that work per word is done once for each different word.

    Text ``i`` has the words ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, which must not be null, at ASCII white space."""
        trimmed = pc.ascii_trim_whitespace(texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = lists.flatten().dictionary_encode()
        counts = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )
