"""A run-length Burrows-Wheeler index of a small collection of byte strings.

The Burrows-Wheeler transform (BWT) of repetitive text has few runs. The index stores each run's
symbol and length and the suffix array samples at both ends of the run, with no per-byte data. The
samples are enough to recover every position's matching statistic, because within a run each match
is the previous position's match shifted by one byte. See Gagie, Navarro and Prezza, "Fully
Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space" (2020).
"""

from dataclasses import dataclass

import numpy as np

from fleetpace.llm.batches import sliding_uint64, lengths_to_offsets, find_run_starts


@dataclass(frozen=True)
class RunLengthIndex:
    """An index of concatenated strings, each followed by a unique terminator.

    String ``i`` starts at ``bounds[i]``. Its terminator is the symbol ``i``, and a byte's symbol
    is its value plus the number of strings. The other arrays have one entry per run: its symbol,
    its length, the positions of its first and last suffix, and the longest common prefix (LCP)
    length of its first suffix and the previous run's last suffix.
    """

    bounds: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    overlaps: np.ndarray

    @classmethod
    def build(cls, strings: list[bytes]) -> "RunLengthIndex":
        """Build an index of one or more strings."""
        data = b"\0".join([*strings, b""])
        sizes = np.fromiter(map(len, strings), np.int64) + 1
        bounds = lengths_to_offsets(sizes)
        symbols = np.frombuffer(data, np.uint8).astype(np.int64) + len(strings)
        symbols[bounds[1:] - 1] = np.arange(len(strings))

        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        starts = find_run_starts(bwt)
        lengths = np.diff(starts, append=len(bwt))
        first = suffix_array[starts]
        last = suffix_array[starts + lengths - 1]

        prev_last = np.roll(last, 1)
        remaining = np.repeat(bounds[1:] - 1, sizes) - np.arange(len(data))
        lcp = _common_prefix_lengths(
            data, first, prev_last, np.minimum(remaining[first], remaining[prev_last])
        )
        return cls(bounds, bwt[starts], lengths, first, last, lcp)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the longest match for each position, in text order.

        Only lexicographically smaller suffixes are considered, so following the pointers visits
        all occurrences of a substring and never forms a cycle.
        """
        size = self.lengths.sum()
        run_by_position = np.full(size, -1)
        run_by_position[self.first_samples] = np.arange(len(self.heads))
        sampled = np.flatnonzero(run_by_position >= 0)
        runs = run_by_position[sampled]
        gaps = np.diff(sampled, append=size)
        shifts = np.arange(size) - np.repeat(sampled, gaps)
        pointers = np.repeat(self.last_samples[runs - 1], gaps) + shifts
        return pointers, np.repeat(self.overlaps[runs], gaps) - shifts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of non-negative ``symbols``, whose last symbol must be unique.

    This generalizes prefix doubling: each round packs as many prefix ranks as fit into one integer
    alongside the position, because sorting integers is several times faster than sorting by key.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size)
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, max(2, ranks_per_key)):
            keys <<= rank_bits
            keys[: max(0, size - step * prefix_length)] |= ranks[step * prefix_length :]
        prefix_length *= max(2, ranks_per_key)
        if ranks_per_key >= 2:
            keys = np.sort((keys << position_bits) | positions)
            order = keys & ((1 << position_bits) - 1)
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return order
        ranks[order] = lengths_to_offsets(is_new_key)


def _common_prefix_lengths(
    data: bytes, a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix lengths of the suffixes at ``a`` and ``b``, capped at ``limits``."""
    words = sliding_uint64(data)
    lengths = limits.copy()
    active, offset = np.flatnonzero(limits), 0
    while len(active):
        diff_bits = words[a[active] + offset] ^ words[b[active] + offset]
        equal_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) // 8
        lengths[active] = offset + equal_bytes.astype(np.int64)
        offset += 8
        active = active[(diff_bits == 0) & (limits[active] > offset)]
    return np.minimum(lengths, limits)
