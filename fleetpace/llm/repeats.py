"""Exact substring deduplication across documents, using run-length indexes.

An index of the whole corpus would not fit on one machine, so passages that may share a substring
are first shuffled into the same bucket (:mod:`fleetpace.llm.anchors`). Each bucket is small and
highly repetitive. It gets a run-length Burrows-Wheeler index (:mod:`fleetpace.llm.run_index`),
whose matching statistics are used to mark long matches in every document but the earliest.

The result is exact because hashes only determine where bytes are compared. The job is a single
query plan that shuffles the texts once, so losing an executor only reruns its own tasks. Bundles
of texts exchange counts and marks as serialized messages (:mod:`fleetpace.llm.parcels`).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetpace.llm.anchors import Bundle, AnchorPartitioner
from fleetpace.llm.batches import (
    factorize,
    mix64,
    lengths_to_offsets,
    chunk_slices,
    with_memory_release,
    find_run_starts,
)
from fleetpace.llm.columns import (
    columns_except,
    parallel_shard_count,
    text_or_empty,
    estimate_column_bytes,
)
from fleetpace.llm.copies import split_by_repeated_ids
from fleetpace.llm.parcels import (
    KEY_BITS,
    MESSAGE_SCHEMA,
    Grid,
    get_destination,
    deserialize_records,
)
from fleetpace.llm.run_index import RunLengthIndex
from fleetpace.llm.shipping import distribute_code
from fleetpace.operators.joins import join_null_safe, union_by_name

_TASK_BYTES = 256 << 20
_INDEX_BYTES = 56_000
_MARK_BATCH_SIZE = 1 << 15
_DOCUMENT_KEYS = ["doc_id", "variant"]
_ADDED_COLUMNS = ("n_bytes", "spans", "kept")
_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
        "mended": pa.string(),
    }
)


def remove_repeats(
    documents: DataFrame,
    *,
    min_bytes: int = 50,
    bundle_bytes: int = 4 << 20,
    crowd: int = 1024,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original texts. Every row is returned with all its columns
    plus the following, which overwrite existing columns of the same name:

    * ``n_bytes``: the size of the original text.
    * ``spans``: the maximal removed ranges, as byte offsets ``start`` and ``end``.
    * ``kept``: the remaining bytes.
    * ``text``: the remaining text, with partially removed characters dropped.

    A null text stays null and has zero bytes, and very long texts are searched in full. Repeats
    within a document, or among rows with the same id, are kept. Duplicate rows are searched once
    and get the same result. Rows with a null id are unchanged and do not affect other rows. Empty
    input gives empty output. Text is processed ``bundle_bytes`` at a time, and a passage shared by
    more than ``crowd`` documents is indexed in parts; neither setting changes the result.
    """
    if not 8 <= min_bytes <= 1 << 20:
        raise ValueError("min_bytes must be from 8 to a million")
    distribute_code(documents.sparkSession)
    passthrough = F.struct(*columns_except(documents, "text", *_ADDED_COLUMNS)).alias(
        "given"
    )
    unique_id_df, repeated_id_df = split_by_repeated_ids(
        documents.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("variant"),
            text_or_empty().cast("binary").alias("data"),
            F.struct(passthrough, F.isnull("text").alias("is_null")).alias("row"),
        )
    )
    deduped_df = _remove_duplicate_spans(
        union_by_name(unique_id_df, repeated_id_df.drop("row").distinct()),
        min_bytes,
        bundle_bytes,
        crowd,
    )
    rejoined_df = join_null_safe(
        repeated_id_df.drop("data"),
        deduped_df.where("row IS NULL").drop("row"),
        _DOCUMENT_KEYS,
    )
    text = F.when(
        ~F.col("row.is_null"), F.coalesce("mended", F.col("kept").cast("string"))
    )
    all_rows_df = deduped_df.where("row IS NOT NULL").unionByName(rejoined_df)
    result_df = all_rows_df.select("row.given.*", text.alias("text"), *_ADDED_COLUMNS)
    return result_df.select(
        *columns_except(documents, *_ADDED_COLUMNS), *_ADDED_COLUMNS
    )


def _remove_duplicate_spans(
    texts: DataFrame, min_bytes: int, bundle_bytes: int, crowd: int
) -> DataFrame:
    """Replace ``data`` with the ``_DEDUP_RESULT_SCHEMA`` columns.

    Rows must be unique by ``doc_id`` and ``variant``.
    """
    spark = texts.sparkSession
    total_bytes = estimate_column_bytes(texts, "data")
    grid = Grid.of(
        parallel_shard_count(spark, total_bytes, bundle_bytes),
        parallel_shard_count(spark, total_bytes, _TASK_BYTES),
    )
    bundle_id = F.pmod(F.xxhash64(*_DOCUMENT_KEYS), grid.size).cast("int")
    bundles = grid.grouped(texts.withColumn("bundle", bundle_id), "bundle")

    candidate_marks = (
        AnchorPartitioner(min_bytes, grid, crowd)
        .passages(bundles)
        .repartition(grid.partitions, "home")
        .sortWithinPartitions("home")
        .mapInArrow(
            lambda batches: _mark_duplicates(batches, min_bytes, grid), MESSAGE_SCHEMA
        )
    )
    marks = grid.deliver(candidate_marks, _resolve_pending_marks).applyInArrow(
        lambda messages: _route_confirmed_marks(messages, grid), MESSAGE_SCHEMA
    )
    schema = StructType(
        [*texts.drop("data").schema, *from_arrow_schema(_DEDUP_RESULT_SCHEMA)]
    )
    return bundles.cogroup(grid.deliver(marks)).applyInArrow(_cut, schema)


def _mark_duplicates(
    batches: Iterator[pa.RecordBatch], min_bytes: int, grid: Grid
) -> Iterator[pa.RecordBatch]:
    """Index passages sorted by bucket (``home``), a few whole buckets at a time, and emit marks.

    Pending marks are routed by the hash of their window, which spreads out even a skewed bucket.
    Confirmed marks are staged in a group that acts as the sender for this task.
    """
    hash_weights = mix64(np.arange(1, min_bytes + 1, dtype=np.uint64))
    matches = (
        _find_long_matches(batch, min_bytes)
        for batch in _rebatch_for_indexing(with_memory_release(batches))
    )
    for batch_id, marks in enumerate(
        _rebatch_marks(matches), TaskContext.get().partitionId()
    ):
        sender = batch_id % grid.size
        pending = marks["window"].drop_null().combine_chunks()
        windows = np.frombuffer(
            pending.buffers()[1], np.uint8, len(pending) * min_bytes
        )
        hashes = mix64(
            np.einsum("ij,j->i", windows.reshape(-1, min_bytes), hash_weights)
        )
        destinations = np.full(len(marks), sender)
        destinations[marks["window"].is_valid().to_numpy()] = hashes % grid.size
        keyed_marks = marks.append_column("key", [destinations << KEY_BITS])
        yield from grid.post(keyed_marks, sender).to_batches()


def _rebatch_for_indexing(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup passages into batches of whole buckets that are small enough to index quickly."""
    for passages in _align_batches_to_buckets(batches):
        starts = find_run_starts(passages["home"].to_numpy())
        bucket_bytes = np.add.reduceat(
            pc.binary_length(passages["passage"]).to_numpy(), starts
        )
        bounds = np.append(starts, len(passages))
        for buckets in chunk_slices(bucket_bytes, _INDEX_BYTES):
            yield passages[bounds[buckets.start] : bounds[buckets.stop]]


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no bucket is split across batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        last_bucket_start = find_run_starts(batch["home"].to_numpy())[-1]
        carryover = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from carryover


def _rebatch_marks(marks: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Coalesce marks into larger tables, sorted by ``place``, to avoid sending small messages."""
    buffered, num_rows = [], 0
    for table in marks:
        buffered.append(table)
        num_rows += len(table)
        if num_rows >= _MARK_BATCH_SIZE:
            yield pa.concat_tables(buffered).sort_by("place")
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.concat_tables(buffered).sort_by("place")


def _find_long_matches(passages: pa.RecordBatch, min_bytes: int) -> pa.Table:
    """Return marks (``place``, ``length``) for substrings also in an earlier document's passage.

    In a split bucket, the earliest local occurrence of a window may have an earlier one in another
    part of the bucket. It gets a pending mark, which carries its ``window`` bytes and ``doc_id``.
    """
    strings = passages["passage"].to_pylist()
    index = RunLengthIndex.build(strings)
    pointers, lengths = index.matching_statistics()
    positions = np.arange(len(pointers))
    row_ids = np.repeat(np.arange(len(strings)), np.diff(index.bounds))

    # Long-match pointers chain all occurrences of a window; pointer jumping finds the chain's root.
    matched = np.flatnonzero(lengths >= min_bytes)
    roots = np.where(lengths >= min_bytes, pointers, positions)
    active = matched
    while len(active):
        next_roots = roots[roots[active]]
        changed = next_roots != roots[active]
        roots[active] = next_roots
        active = active[changed]
    doc_ids = passages["doc_id"].to_numpy()[row_ids]
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, roots[matched], doc_ids[matched])
    is_duplicate = min_doc_ids[roots] < doc_ids

    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    pending = np.flatnonzero(
        passages["is_split"].to_numpy(zero_copy_only=False)[row_ids] & ~is_duplicate
    )
    pending = pending[pending + min_bytes < index.bounds[row_ids[pending] + 1]]
    first = np.append(edges[::2], pending)
    last = np.append(edges[1::2] - 1, pending)
    data = sliding_window_view(np.frombuffer(b"\0".join(strings), np.uint8), min_bytes)[
        pending
    ]
    windows = pa.Array.from_buffers(
        pa.binary(min_bytes), len(data), [None, pa.py_buffer(data)]
    )
    marks = {
        "place": first
        + (passages["place"].to_numpy() - index.bounds[:-1])[row_ids[first]],
        "length": last - first + min_bytes,
        "doc_id": np.append(0 * edges[::2], doc_ids[pending]),
        "window": pa.concat_arrays([pa.nulls(len(edges) // 2, windows.type), windows]),
    }
    return pa.table(marks)


def _resolve_pending_marks(marks: pa.Table, here: int) -> pa.Table:
    """Confirm pending marks whose window also occurs in an earlier document.

    Newly confirmed marks stay in the current group, ``here``. Each window is therefore forwarded
    for only one document, so no group receives many copies of it.
    """
    is_pending = marks["window"].is_valid()
    pending = marks.filter(is_pending)
    window_ids = factorize(pending["window"].combine_chunks())
    doc_ids = pending["doc_id"].to_numpy()
    min_doc_ids = np.full(len(pending), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    is_duplicate = min_doc_ids[window_ids] < doc_ids

    duplicates = pending.filter(is_duplicate)
    for name, value in {"key": here << KEY_BITS, "doc_id": 0, "window": None}.items():
        constant = pa.repeat(pa.scalar(value, marks[name].type), len(duplicates))
        duplicates = duplicates.set_column(
            marks.schema.get_field_index(name), name, constant
        )
    confirmed = marks.filter(pc.invert(is_pending))
    return pa.concat_tables([confirmed, duplicates, pending.filter(~is_duplicate)])


def _route_confirmed_marks(parcels: pa.Table, grid: Grid) -> pa.Table:
    """Route confirmed marks to their bundles. Marks still pending are first occurrences."""
    marks = _resolve_pending_marks(
        deserialize_records(parcels), get_destination(parcels)
    )
    confirmed = marks.filter(marks["window"].is_null()).select(["place", "length"])
    return grid.post(
        confirmed.rename_columns({"place": "key"}), get_destination(parcels)
    )


def _cut(rows: pa.Table, parcels: pa.Table) -> pa.Table:
    """Merge a bundle's marks into maximal spans and remove those spans from its texts.

    A text is decoded, and returned as ``mended``, only if a span boundary splits a character.
    """
    bundle = Bundle.of(rows)
    data, bounds = bundle.data, bundle.bounds
    row_ids, starts, ends = _merge_marked_spans(parcels, bounds)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    is_kept = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(row_ids, np.arange(len(bounds)))
    kept_bounds = (bounds - lengths_to_offsets(ends - starts)[span_offsets]).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(kept_bounds), pa.py_buffer(data[is_kept])]

    repaired_texts = [None] * len(rows)
    is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
    for row in np.unique(
        row_ids[is_continuation_byte[starts] | is_continuation_byte[ends]]
    ):
        row_slice = slice(bounds[row], bounds[row + 1])
        # 0xFF is invalid in UTF-8, so it stops fragments of two characters decoding as a new one.
        repaired_texts[row] = (
            np.where(is_kept[row_slice], data[row_slice], 0xFF)
            .tobytes()
            .decode(errors="ignore")
        )

    edges = [starts - bounds[row_ids], ends - bounds[row_ids]]
    columns = {name: bundle.rows[name] for name in (*_DOCUMENT_KEYS, "row")} | {
        "n_bytes": np.diff(bounds),
        "spans": pa.ListArray.from_arrays(
            span_offsets.astype(np.int32),
            pa.StructArray.from_arrays(edges, ["start", "end"]),
        ),
        "kept": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
        "mended": pa.array(repaired_texts, pa.string()),
    }
    return pa.table(columns)


def _merge_marked_spans(parcels: pa.Table, bounds: np.ndarray) -> np.ndarray:
    """Return the row, start and end of each merged span in the texts delimited by ``bounds``."""
    if not len(parcels):
        return np.empty((3, 0), np.int64)
    marks = deserialize_records(parcels).sort_by("key")
    starts = marks["key"].to_numpy() % (1 << KEY_BITS)
    max_ends = np.maximum.accumulate(starts + marks["length"].to_numpy())
    row_ids = np.searchsorted(bounds, starts, "right") - 1
    is_first = np.append(
        True, (starts[1:] > max_ends[:-1]) | (row_ids[1:] != row_ids[:-1])
    )
    return np.stack(
        [row_ids[is_first], starts[is_first], max_ends[np.roll(is_first, -1)]]
    )
