"""Minimizer-based partitioning that co-locates passages that may share a long substring.

Every text window has an anchor (minimizer): a shorter substring determined only by the window's
content, so equal windows have equal anchors and adjacent windows usually share one. See
Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004).

Texts are split into blocks with hashed ids. An anchor's partition key (``home``) is derived from
the block with the smallest hash that contains it. Windows are shuffled by this key, so all copies
of a window are co-located and a duplicated span stays contiguous. Text whose anchors appear in no
other block is not shuffled. A hash collision only causes a passage to be shuffled unnecessarily.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpace.llm.batches import (
    sliding_uint64,
    get_string_buffers,
    mix64,
    lengths_to_offsets,
    chunk_slices,
    find_run_starts,
)
from fleetpace.llm.parcels import KEY_BITS, MESSAGE_SCHEMA, Grid, deserialize_records

_CHUNK_BYTES = 1 << 16
_POSITION_BITS = 24
# At this hash width, about one anchor in a thousand collides within 4 MB of text.
_HASH_BITS = 28
_PASSAGE_SCHEMA = pa.schema(
    {
        "home": pa.int64(),
        "is_split": pa.bool_(),
        "doc_id": pa.int64(),
        "place": pa.int64(),
        "passage": pa.binary(),
    }
)


@dataclass(frozen=True)
class Bundle:
    """A group's sorted ``rows``, with their texts concatenated in ``data`` at offsets ``bounds``.

    A byte's global position packs the bundle ``number`` into the high bits and its offset in
    ``data`` into the low bits, so it also serves as the key that routes records to this bundle.
    """

    number: int
    rows: pa.Table
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Bundle":
        """Build from the rows of one ``bundle``, which must be unique on ``(doc_id, variant)``."""
        rows = rows.sort_by(
            [("doc_id", "ascending"), ("variant", "ascending")]
        ).combine_chunks()
        return cls(
            rows["bundle"][0].as_py(), rows, *get_string_buffers(rows["data"].chunk(0))
        )


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of windows sharing an anchor, each with a row, block, start offset and window count."""

    anchor: np.ndarray
    row: np.ndarray
    block: np.ndarray
    start: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class AnchorPartitioner:
    """Partitions the ``window``-byte substrings of a corpus with one bundle per ``grid`` group.

    To limit skew, the partition key is salted for anchors found in more than ``crowd`` blocks.
    """

    window: int
    grid: Grid
    crowd: int
    block_windows: int = 1024

    def passages(self, bundles: GroupedData) -> DataFrame:
        """Return candidate duplicate passages.

        Input rows require ``bundle``, ``doc_id``, ``variant`` and ``data``. Each output ``passage``
        has a ``doc_id``, global position (``place``), partition key (``home``) and a flag for
        salted keys (``is_split``). Anchor counts are pre-aggregated per bundle, then merged at
        each routing hop.
        """
        # Spark requires plain functions here and inspects their argument count.
        counts_df = bundles.applyInArrow(
            lambda rows: self._count(Bundle.of(rows)), MESSAGE_SCHEMA
        )
        assignments = self.grid.ask(
            counts_df,
            lambda counts, _: _merge_anchor_counts(counts),
            lambda counts, _: self._homes(_merge_anchor_counts(counts)),
        )
        return bundles.cogroup(assignments).applyInArrow(
            lambda rows, messages: self._cut(rows, messages),
            from_arrow_schema(_PASSAGE_SCHEMA),
        )

    def _count(self, bundle: Bundle) -> pa.Table:
        """Emit each anchor's block count and minimum-hash block within the bundle."""
        chunks = [(runs.anchor, runs.block) for runs in self._stretches(bundle)]
        anchors, blocks = np.hstack([np.empty((2, 0), np.int64), *chunks])
        ones = np.ones(len(anchors), np.int32)
        columns = {
            "bundle": ones * bundle.number,
            "block": blocks.astype(np.int32),
            "count": ones,
        }
        return self.grid.post(
            _merge_anchor_counts(pa.table({"key": anchors, **columns})), bundle.number
        )

    def _homes(self, counts: pa.Table) -> pa.Table:
        """Return the target block and salt bit count (``halvings``) of each multi-block anchor."""
        shared_anchors = counts.filter(pc.greater(counts["count"], 1))
        # Use power-of-two bucket counts so adjacent anchors with similar counts stay co-located.
        salt_bits = np.ceil(
            np.log2(np.ceil(shared_anchors["count"].to_numpy() / self.crowd))
        )
        return shared_anchors.drop_columns("count").append_column(
            "halvings", [salt_bits.astype(np.int32)]
        )

    def _cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Extract each block's maximal runs of windows that share a partition key."""
        tables = [_PASSAGE_SCHEMA.empty_table()]
        if not len(messages):
            return tables[0]
        bundle = Bundle.of(rows)
        shared_anchors = deserialize_records(messages)
        anchor_keys = pd.Index(shared_anchors["key"].to_numpy())
        num_buckets = 1 << np.uint64(shared_anchors["halvings"])
        partition_keys = np.append(
            mix64(
                _hash_blocks(shared_anchors["bundle"], shared_anchors["block"])
                + num_buckets
            ),
            np.uint64(0),
        )
        for runs in self._stretches(bundle):
            anchor_idx = anchor_keys.get_indexer(runs.anchor)
            first_run_idx = find_run_starts(runs.block, partition_keys[anchor_idx])
            is_shared = anchor_idx[first_run_idx] >= 0
            sizes = (
                np.add.reduceat(runs.windows, first_run_idx)[is_shared]
                + self.window
                - 1
            )
            first_run_idx = first_run_idx[is_shared]
            anchor_idx = anchor_idx[first_run_idx]
            starts = runs.start[first_run_idx]
            salt = (
                _hash_blocks(bundle.number, runs.block[first_run_idx])
                % num_buckets[anchor_idx]
            )
            spans = zip(starts.tolist(), (starts + sizes).tolist())
            columns = {
                "home": (partition_keys[anchor_idx] + salt).view(np.int64),
                "is_split": num_buckets[anchor_idx] > 1,
                "doc_id": bundle.rows["doc_id"].take(runs.row[first_run_idx]),
                "place": bundle.number << KEY_BITS | starts,
                "passage": [bundle.data[start:end].tobytes() for start, end in spans],
            }
            tables.append(pa.table(columns, schema=_PASSAGE_SCHEMA))
        return pa.concat_tables(tables).combine_chunks()

    def _stretches(self, bundle: Bundle) -> Iterator[_AnchorRuns]:
        """Yield anchor runs from overlapping blocks; each window fits in exactly one block."""
        window_counts = np.maximum(np.diff(bundle.bounds) - self.window + 1, 0)
        block_counts = (
            -(-window_counts // self.block_windows)
            * bundle.rows["doc_id"].is_valid().to_numpy()
        )
        row_idx = np.repeat(np.arange(len(window_counts)), block_counts)
        text_offsets = (
            np.arange(len(row_idx)) - lengths_to_offsets(block_counts)[row_idx]
        ) * self.block_windows
        starts = bundle.bounds[row_idx] + text_offsets
        sizes = (
            np.minimum(window_counts[row_idx] - text_offsets, self.block_windows)
            + self.window
            - 1
        )
        for chunk in chunk_slices(sizes, _CHUNK_BYTES):
            spans = zip(starts[chunk].tolist(), (starts[chunk] + sizes[chunk]).tolist())
            data = b"".join(bundle.data[start:end] for start, end in spans)
            anchors, block_idx, run_offsets, run_lengths = self._anchors(
                data, sizes[chunk]
            )
            block_idx += chunk.start
            yield _AnchorRuns(
                anchors,
                row_idx[block_idx],
                block_idx,
                starts[block_idx] + run_offsets,
                run_lengths,
            )

    def _anchors(self, data: bytes, block_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Anchor each window at the leftmost minimum-hash 8-byte word where a full anchor fits."""
        words = sliding_uint64(data)
        anchor_words = max(1, self.window // 16)
        num_candidates = self.window - 8 * anchor_words + 1
        ranks = (
            (words * np.uint64(0x9E3779B97F4A7C15)) >> _POSITION_BITS << _POSITION_BITS
        )
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width = width + step

        block_offsets = lengths_to_offsets(block_sizes)
        is_run_start = np.append(False, ranks[1:] != ranks[:-1])
        is_run_start[block_offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        block_idx = np.searchsorted(block_offsets[1:-1], run_starts, "right")
        max_run_ends = block_offsets[block_idx + 1] - self.window + 1
        run_lengths = (
            np.minimum(np.append(run_starts[1:], len(data)), max_run_ends) - run_starts
        )
        run_starts = run_starts[run_lengths > 0]
        block_idx = block_idx[run_lengths > 0]
        run_lengths = run_lengths[run_lengths > 0]

        positions = (ranks[run_starts] & ((1 << _POSITION_BITS) - 1)).view(np.int64)
        hashes = np.zeros(len(positions), np.uint64)
        for word_idx in range(anchor_words):
            hashes = mix64(hashes + words[positions + 8 * word_idx])
        high_bits, low_bits = np.divmod(hashes, 1 << _HASH_BITS)
        anchors = (high_bits % self.grid.size << KEY_BITS | low_bits).view(np.int64)
        return anchors, block_idx, run_starts - block_offsets[block_idx], run_lengths


def _hash_blocks(
    bundle_ids: pa.ChunkedArray | int, block_ids: pa.ChunkedArray | np.ndarray
) -> np.ndarray:
    return mix64(np.uint64(bundle_ids) << KEY_BITS | np.uint64(block_ids))


def _merge_anchor_counts(counts: pa.Table) -> pa.Table:
    """Aggregate to one record per anchor, with its minimum-hash block and total block ``count``.

    Consecutive records for the same anchor and block are counted once.
    """
    keys = counts["key"].to_numpy()
    block_hashes = _hash_blocks(counts["bundle"], counts["block"])
    order = np.argsort(keys, kind="stable")
    order = order[find_run_starts(keys[order], block_hashes[order])]
    starts = find_run_starts(keys[order])
    block_hashes = block_hashes[order]
    min_hashes = np.repeat(
        np.minimum.reduceat(block_hashes, starts), np.diff(starts, append=len(order))
    )
    totals = np.add.reduceat(counts["count"].to_numpy()[order], starts, dtype=np.int64)
    min_blocks = counts.drop_columns("count").take(order[block_hashes == min_hashes])
    return min_blocks.append_column("count", [totals])
