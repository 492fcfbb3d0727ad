"""Pack documents into fixed-capacity training sequences with best-two-fit bin packing.

A sequence is filled greedily with the longest pieces that fit. Its shortest piece is then swapped
for two unpacked pieces if that leaves less unused capacity. See Friesen and Langston,
"Analysis of a Compound Bin Packing Algorithm" (1991).

Pieces are randomly assigned to shards of a few thousand, which are packed independently. This
costs at most one partly filled sequence per shard and keeps task size independent of corpus size.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fleetpace.llm.batches import (
    lengths_to_offsets,
    with_memory_release,
    text_chunk_slices,
)
from fleetpace.llm.columns import columns_except, shard_count, text_or_empty
from fleetpace.llm.shipping import BATCH_BYTES, distribute_code, broadcast_model
from fleetpace.llm.tokenizing import TextEncoder
from fleetpace.storage import checkpoint_with_metrics

_ID_BYTES = 4


def split_into_pieces(
    documents: DataFrame, encoder: TextEncoder, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids``, as little-endian unsigned 32-bit integers. Only a document's last piece may be
    shorter than ``capacity``. A null or empty text produces only the end id. Each row is a
    separate document, even with a null or duplicate id, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    broadcast_encoder = broadcast_model(documents.sparkSession, encoder)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_memory_release(batches):
            for pieces in encode_pieces(
                batch["text"], broadcast_encoder.value, capacity, end_id
            ):
                yield pieces.set_column(
                    0, "doc_id", batch["doc_id"].take(pieces["row"])
                )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int, shard_pieces: int = 4096
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any columns with those names.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. All other columns are
    passed through. Pieces of equal length are ordered by id and piece.
    Duplicate rows are all packed, and empty input produces empty output.
    """
    distribute_code(pieces.sparkSession)
    row_struct = F.struct(*columns_except(pieces, "sequence_id", "offset")).alias("row")
    checkpointed_df, metrics = checkpoint_with_metrics(
        pieces.select(row_struct), pieces=F.count("*")
    )
    # Every task attempt reads a checkpoint in the same order, so row ids are stable across retries.
    # Hashing them also spreads duplicate pieces, which a hash of the columns would put in one shard.
    num_shards = shard_count(metrics["pieces"], shard_pieces)
    sharded_df = checkpointed_df.withColumn(
        "shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_shards)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        rows = shard["row"].combine_chunks()
        sort_keys = pa.table(
            {name: rows.field(name) for name in ("length", "doc_id", "piece")}
        )
        sort_order = [(name, "ascending") for name in sort_keys.column_names]
        rows = rows.take(pc.sort_indices(sort_keys, sort_order))
        sequence_ids, offsets = compute_placements(
            rows.field("length").to_numpy(), capacity
        )
        first_id = shard["shard"][0].as_py() << 32
        return pa.table(
            {"row": rows, "sequence_id": first_id + sequence_ids, "offset": offsets}
        )

    output_schema = (
        StructType([*checkpointed_df.schema])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    packed_df = sharded_df.groupBy("shard").applyInArrow(pack_shard, output_schema)
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    sequences_df = grouped_df.select("sequence_id", ids, "parts.doc_id", "parts.offset")
    return sequences_df.toDF("sequence_id", "ids", "doc_ids", "offsets")


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Pack ascending ``lengths`` into bins, and yield the indices of each bin's items."""
    if len(lengths) and not 1 <= lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    get_length = lengths.tolist().__getitem__
    unpacked = list(range(len(lengths)))
    while unpacked:
        items, remaining = [], capacity
        while num_candidates := bisect_right(unpacked, remaining, key=get_length):
            items.append(unpacked.pop(num_candidates - 1))
            remaining -= get_length(items[-1])
        if remaining and len(items) > 1:
            gap = remaining + get_length(items[-1])
            candidate_lengths = lengths[
                unpacked[: bisect_right(unpacked, gap, key=get_length)]
            ]
            if pair := _find_best_fit_pair(
                candidate_lengths, get_length(items[-1]), gap
            ):
                smallest = items.pop()
                items += [unpacked.pop(index) for index in pair]
                insort(unpacked, smallest)
        yield items


def _find_best_fit_pair(
    lengths: np.ndarray, lower_bound: int, gap: int
) -> Sequence[int]:
    """Find the pair in ascending ``lengths`` with the largest sum in (lower_bound, gap].

    Returns their indices, highest first, or an empty tuple if no pair qualifies.
    """
    indices = np.arange(len(lengths))
    pair_indices = (
        np.minimum(np.searchsorted(lengths, gap - lengths, "right"), indices) - 1
    )
    sums = np.where(pair_indices >= 0, lengths + lengths[pair_indices], 0)
    if sums.max(initial=0) <= lower_bound:
        return ()
    return sums.argmax(), pair_indices[sums.argmax()]


def compute_placements(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best-two-fit sequence id and offset for each of the ascending ``lengths``."""
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for sequence_id, items in enumerate(best_two_fit(lengths, capacity)):
        sequence_ids[items] = sequence_id
        offsets[items] = lengths_to_offsets(lengths[items])[:-1]
    return sequence_ids, offsets


def encode_pieces(
    texts: pa.Array, encoder: TextEncoder, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield pieces as in :func:`split_into_pieces`, with a ``row`` index instead of ``doc_id``."""
    for row_slice in text_chunk_slices(texts, BATCH_BYTES):
        yield _build_piece_batch(
            row_slice.start, encoder.encode(texts[row_slice]), capacity, end_id
        )


def _build_piece_batch(
    first_row: int, ids: pa.LargeListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_offsets = ids.offsets.to_numpy()
    terminated_ids = np.insert(ids.values.to_numpy(), doc_offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        capacity, doc_lengths[doc_indices] - piece_indices * capacity
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(piece_lengths) * _ID_BYTES),
        pa.py_buffer(terminated_ids),
    ]
    return pa.record_batch(
        {
            "row": first_row + doc_indices,
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
