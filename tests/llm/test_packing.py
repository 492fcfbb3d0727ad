"""Tests that sequence packing preserves every document's tokens with little unused capacity."""

import math
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetpace.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from fleetpace.llm.queries import packed_sequences
from fleetpace.llm.tokenizing import TextEncoder, WordEncoder, resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    generate_text,
    sample_rows,
    create_documents_df,
    with_extra_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\u2028\x00\u0301İΣßé😀'.1aB",
    "'s",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module")
def word_file():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain_ids(word_file):
    tokenizer = Tokenizer.from_file(word_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder(word_file):
    return WordEncoder(word_file, max_words=20)


def expected_pieces(rows, encode, capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, len(piece), np.array(piece, "<u4").tobytes())
        for doc_id, text in rows
        for ids in [[*encode(text), 1]]
        for start in range(0, len(ids), capacity)
        for piece in [ids[start : start + capacity]]
    ]


def sequence_sizes(placements) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_reference_tokenizer(forgetful_encoder, plain_ids, texts):
    assert forgetful_encoder.encode(pa.array(texts)).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    assert TextEncoder(path).encode(pa.array(["a  b"])).to_pylist() == [[64, 220, 275]]
    with pytest.raises(ValueError):
        WordEncoder(path)


def test_best_two_fit_saves_bin_by_swapping_smallest_item_for_pair():
    lengths = np.array([2, 3, 3, 3, 4, 5])
    bins = [lengths[items].tolist() for items in best_two_fit(lengths, 10)]
    assert bins == [[5, 3, 2], [4, 3, 3]]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20)).map(sorted))
def test_every_item_is_packed_once_within_capacity(lengths):
    bins = list(best_two_fit(np.array(lengths, int), 20))
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 20 for items in bins)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30)).map(sorted))
def test_best_two_fit_matches_brute_force(lengths):
    remaining, expected = lengths[::-1], []
    while remaining:
        items = []
        while candidates := [
            length for length in remaining if sum(items) + length <= 50
        ]:
            items.append(remaining.pop(remaining.index(candidates[0])))
        gap = 50 - sum(items[:-1])
        better_pairs = [
            pair for pair in combinations(remaining, 2) if items[-1] < sum(pair) <= gap
        ]
        if better_pairs and len(items) > 1:
            best_pair = max(better_pairs, key=lambda pair: (sum(pair), -pair[0]))
            remaining = sorted([*remaining, items.pop()], reverse=True)
            items += [remaining.pop(remaining.index(length)) for length in best_pair]
        expected.append(items)
    bins = best_two_fit(np.array(lengths, int), 50)
    assert [[lengths[item] for item in items] for items in bins] == expected


def test_packed_sequences_matches_reference_on_sample(spark, sample_dir, plain_ids):
    packed = packed_sequences(spark, sample_dir).toArrow()
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    pieces = expected_pieces(rows, plain_ids, 4096)
    assert_same_rows(
        packed.select(range(5)), [(*row[:4], zlib.crc32(row[4])) for row in pieces]
    )
    sizes = sequence_sizes(
        collect_rows(packed.select(["sequence_id", "offset", "length"]))
    )
    assert max(sizes) <= 4096 and len(sizes) <= math.ceil(sum(sizes) / 4096) + 1


def test_edge_case_rows_round_trip(spark, word_file, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, generate_text(1, 30_000)),
    ]
    rows += [(None, "no id"), *[(6, "one of many copies")] * 500]
    documents_df = with_extra_columns(create_documents_df(spark, rows), "length", "ids")
    pieces_df = split_into_pieces(
        documents_df, WordEncoder(word_file), capacity=64, end_id=1
    )
    packed_df = pack_pieces(
        with_extra_columns(pieces_df, "offset", "shard"), capacity=64, shard_pieces=200
    )
    assert_same_rows(
        packed_df.select(pieces_df.columns), expected_pieces(rows, plain_ids, 64)
    )
    assert (
        max(
            sequence_sizes(
                collect_rows(packed_df.select("sequence_id", "offset", "length"))
            )
        )
        == 64
    )
    assert (
        len(
            {
                seq_id >> 32
                for *_, seq_id, _ in collect_rows(packed_df.filter("doc_id = 6"))
            }
        )
        > 5
    )

    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for seq_id, offset, ids in collect_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[seq_id][4 * offset :].startswith(ids)


def test_empty_input(spark, word_file):
    pieces_df = split_into_pieces(
        create_documents_df(spark, []), WordEncoder(word_file), capacity=8, end_id=1
    )
    assert collect_rows(pack_pieces(pieces_df, capacity=8)) == []
