"""Pack a mixed stream of documents into training sequences that follow the stream's order.

A mixed stream keeps its sources in the target proportions throughout, which packing all documents
globally would undo. The stream is therefore split into windows of a few thousand documents, each
packed independently with best-two-fit (:mod:`fleetpace.llm.packing`). Texts are shuffled once, by
window. Token ids are never shuffled: a single task encodes, packs and concatenates them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.batches import factorize, release_memory, find_run_starts
from fleetpace.llm.columns import text_or_empty
from fleetpace.llm.packing import compute_placements, encode_pieces
from fleetpace.llm.shipping import broadcast_model
from fleetpace.llm.tokenizing import TextEncoder
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.operators.running import add_global_row_number, running_sum
from fleetpace.storage import checkpoint, checkpoint_with_metrics, output_folder

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, doc_ids array<long>, positions array<long>,"
    " epochs array<long>, pieces array<int>, offsets array<long>"
)


def with_positions(documents: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``text`` and 1-based ``position`` of each row in a stored stream.

    Positions follow Parquet file name and row order within each file, as produced by a sorted
    write, regardless of input splits. DataFrames without file metadata are written out first.
    """
    try:
        metadata = documents.metadataColumn("_metadata")
    except AnalysisException:
        folder = output_folder(documents.sparkSession, None)
        documents.select("doc_id", "text").write.parquet(folder)
        return with_positions(documents.sparkSession.read.parquet(folder))
    df = documents.select("doc_id", "text", metadata.file_path, metadata.row_index + 1)
    df = df.toDF("doc_id", "text", "file", "row")
    counts_df = checkpoint(df.groupBy("file").agg(F.max("row").alias("rows")))
    file_offset = (F.col("cumulative") - F.col("rows")).alias("before")
    offsets_df = add_global_row_number(
        counts_df, [F.length("file"), "file"], "rows"
    ).select("file", file_offset)
    position = (F.col("before") + F.col("row")).alias("position")
    return df.join(broadcast_if_small(offsets_df), "file").select(
        position, "doc_id", "text"
    )


def pack_stream(
    stream: DataFrame,
    encoder: TextEncoder,
    *,
    capacity: int,
    end_id: int,
    window_bytes: int = 4 << 20,
) -> DataFrame:
    """Encode and pack rows that have a unique 1-based ``position``, a ``doc_id`` and a ``text``.

    Returns one row per sequence, with ``sequence_id`` increasing in stream order. ``ids`` holds
    ``n_tokens`` little-endian unsigned 32-bit integers. Five parallel arrays describe the pieces
    in a sequence: ``doc_ids``, ``positions``, ``epochs`` (the number of earlier rows with the same
    id and text), ``pieces`` (the piece's index within its document) and ``offsets``.

    ``end_id`` is appended to every text, so a null or empty text encodes to ``end_id`` alone. Only
    texts longer than ``capacity`` tokens are split, into full pieces and a remainder. Pieces of
    equal length are placed in position order. Null ids and duplicate rows are packed normally,
    other columns are ignored, and an empty stream produces no sequences. Each window holds about
    ``window_bytes`` of text.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    df = stream.select(
        "position", F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    doc_hash = F.xxhash64("doc_id", "text").alias("identity")
    size = F.octet_length("text") + 32
    metadata_df, metrics = checkpoint_with_metrics(
        df.select("position", doc_hash, size.alias("size")), size=F.avg("size")
    )
    window_id = F.floor(
        F.col("position") / max(1, window_bytes // (metrics["size"] or 1))
    )
    occurrences_df = running_sum(
        metadata_df.select("position", "identity", F.lit(1).alias("one")),
        *("one", "copy"),
        by=["identity"],
        order=["position"],
        block=window_id,
    )
    broadcast_encoder = broadcast_model(stream.sparkSession, encoder)

    def encode_and_pack(texts: pa.Table, counts: pa.Table) -> pa.Table:
        release_memory()
        texts = texts.sort_by("position").combine_chunks()
        texts = texts.append_column(
            "epoch", pc.subtract(counts.sort_by("turn")["copy"], 1)
        )
        pieces = encode_pieces(
            texts["text"].chunk(0), broadcast_encoder.value, capacity, end_id
        )
        return _pack_window(
            texts.drop_columns("text"), pa.Table.from_batches(pieces), capacity
        )

    counts_df = occurrences_df.select(
        window_id.alias("stretch"), F.col("position").alias("turn"), "copy"
    )
    windows = df.withColumn("window", window_id).groupBy("window")
    return windows.cogroup(counts_df.groupBy("stretch")).applyInArrow(
        encode_and_pack, _SEQUENCE_SCHEMA
    )


def _pack_window(window: pa.Table, pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack a window's pieces into sequences, numbered in order of their earliest piece."""
    lengths = pieces["length"].to_numpy()
    by_length = np.argsort(lengths, kind="stable")
    sequence_ids, offsets = np.empty((2, len(pieces)), np.int64)
    sequence_ids[by_length], offsets[by_length] = compute_placements(
        lengths[by_length], capacity
    )

    order = np.lexsort((offsets, factorize(sequence_ids)))
    starts = find_run_starts(sequence_ids[order])
    (sorted_pieces,) = pieces.take(order).combine_chunks().to_batches()
    (docs,) = window.take(sorted_pieces["row"]).to_batches()

    def group_by_sequence(values: pa.Array | np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(starts, len(order)).astype(np.int32), values
        )

    columns = {
        "sequence_id": (window["window"][0].as_py() << 32) + np.arange(len(starts)),
        "n_tokens": np.add.reduceat(lengths[order], starts),
        "ids": pc.binary_join(group_by_sequence(sorted_pieces["ids"]), b""),
        **{
            f"{name}s": group_by_sequence(docs[name])
            for name in ("doc_id", "position", "epoch")
        },
        "pieces": group_by_sequence(sorted_pieces["piece"]),
        "offsets": group_by_sequence(offsets[order]),
    }
    return pa.table(columns)
