"""Token counts per field or section, computed by encoding each full document once.

A token can cross a section boundary, so encoding sections separately would count tokens that a
model never sees. Instead, token character spans are joined to section spans, and an allocation rule
assigns each crossing token to one section, so section counts sum to the document total. Both sets
of spans are sorted and belong to one document, so the join runs locally without a shuffle.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpace.llm.batches import lengths_to_offsets, find_run_starts, text_chunk_slices
from fleetpace.llm.columns import text_or_empty
from fleetpace.llm.shipping import broadcast_model
from fleetpace.llm.tokenizing import SpanEncoder

AllocationRule = Literal["majority", "first", "last"]

_CHUNK_BYTES = 1 << 20
_TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "section": pa.int32(),
        "name": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "n_tokens": pa.int64(),
        "n_crossing": pa.int64(),
        "document_tokens": pa.int64(),
    }
)


def split_sections(text: Column, after: str, name: str) -> Column:
    """Split into sections named ``name`` after each match of the fixed-length pattern ``after``."""
    parts = F.array_remove(F.split(text, f"(?<={after})"), "")
    return F.transform(parts, lambda part: _section_struct(name, part))


def concat_fields(
    fields: Mapping[str, Column], separator: str
) -> tuple[Column, Column]:
    """Return the concatenated fields, each followed by ``separator``, and one section per field.

    A null field adds nothing to the text and produces an empty section.
    """
    parts = {
        name: F.coalesce(F.concat(field, F.lit(separator)), F.lit(""))
        for name, field in fields.items()
    }
    return F.concat(*parts.values()), F.array(
        *map(_section_struct, parts, parts.values())
    )


def count_tokens(
    documents: DataFrame,
    sections: Column,
    encoder: SpanEncoder,
    *,
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Count the tokens of ``text`` in each of ``sections``, an array of (name, characters).

    Returns one row per section with ``doc_id``, the ``section`` index, ``name``, ``start`` and
    ``end`` in code points, ``n_tokens``, ``n_crossing`` (how many of those tokens cross a section
    boundary) and ``document_tokens``. A crossing token is assigned to the section containing its
    ``first`` or ``last`` character, or the ``majority`` of its characters (the earliest on a tie).

    Sections are contiguous from the start of the text and truncated at its end. A null or negative
    length is treated as 0. Trailing text, or a text without sections, becomes a section with a null
    name. A null text is treated as empty, so every input row produces at least one output row. Rows
    with null or duplicate ids are counted independently, other columns are ignored, and empty input
    produces empty output.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"rule must be one of {get_args(AllocationRule)}")
    encoder_bc = broadcast_model(documents.sparkSession, encoder)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
                yield _count(batch[chunk], encoder_bc.value, rule)

    input_df = documents.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        sections.cast("array<struct<name: string, characters: long>>").alias(
            "sections"
        ),
    )
    return input_df.mapInArrow(count_batches, from_arrow_schema(_TOKEN_COUNT_SCHEMA))


def _section_struct(name: str, part: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.length(part).alias("characters"))


def _count(
    documents: pa.RecordBatch, encoder: SpanEncoder, rule: AllocationRule
) -> pa.RecordBatch:
    """Count tokens per section, using batch-wide offsets so one join covers all documents."""
    texts = documents["text"].to_pylist()
    doc_offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
    names, ends = zip(
        *map(_resolve_section_bounds, texts, documents["sections"].to_pylist())
    )
    section_offsets = lengths_to_offsets(np.fromiter(map(len, ends), np.int64))
    doc_idx = np.repeat(np.arange(len(texts)), np.diff(section_offsets))
    boundaries = np.append(0, np.concatenate(ends) + doc_offsets[doc_idx])

    spans = [
        np.stack(encoder.spans(text)) + offset
        for text, offset in zip(texts, doc_offsets)
    ]
    token_sections, crossing = _allocate_tokens(
        *np.concatenate(spans, axis=1), boundaries, rule
    )
    counts = np.bincount(token_sections, minlength=len(doc_idx))
    columns = {
        "doc_id": documents["doc_id"].take(doc_idx),
        "section": np.arange(len(doc_idx)) - section_offsets[doc_idx],
        "name": [name for section_names in names for name in section_names],
        "start": boundaries[:-1] - doc_offsets[doc_idx],
        "end": boundaries[1:] - doc_offsets[doc_idx],
        "n_tokens": counts,
        "n_crossing": np.bincount(token_sections[crossing], minlength=len(doc_idx)),
        "document_tokens": np.add.reduceat(counts, section_offsets[:-1])[doc_idx],
    }
    return pa.record_batch(columns, schema=_TOKEN_COUNT_SCHEMA)


def _resolve_section_bounds(
    text: str, sections: list[dict | None] | None
) -> tuple[list, list[int]]:
    """Return section names and end offsets, adjusted to cover ``text`` exactly."""
    normalized = [section or {} for section in sections or ()]
    names = [section.get("name") for section in normalized]
    lengths = (max(section.get("characters") or 0, 0) for section in normalized)
    ends = [min(end, len(text)) for end in accumulate(lengths)]
    return (
        (names, ends)
        if ends[-1:] == [len(text)]
        else ([*names, None], [*ends, len(text)])
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of tokens that cross ``boundaries``."""
    assigned = np.searchsorted(boundaries[1:], starts, "right")
    crossing = np.flatnonzero(ends > boundaries[assigned + 1])
    last_section = np.searchsorted(boundaries[1:], ends[crossing])
    if rule == "last":
        assigned[crossing] = last_section
    elif rule == "majority":
        n_sections = last_section - assigned[crossing] + 1
        token = np.repeat(crossing, n_sections)
        section = (
            assigned[token]
            + np.arange(len(token))
            - np.repeat(lengths_to_offsets(n_sections)[:-1], n_sections)
        )
        overlap_start = np.maximum(starts[token], boundaries[section])
        overlap = np.minimum(ends[token], boundaries[section + 1]) - overlap_start
        assigned[crossing] = section[np.lexsort((-overlap, token))][
            find_run_starts(token)
        ]
    return assigned, crossing
