"""Tests that passage deduplication matches a brute-force sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpace.llm import repeats
from fleetpace.llm.queries import repeated_passages
from fleetpace.llm.repeats import remove_repeats
from fleetpace.llm.run_index import RunLengthIndex, build_suffix_array
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    generate_text,
    sample_rows,
    create_documents_df,
    with_extra_columns,
)
from tests.rows import create_df

byte_corpora = st.lists(
    st.text("\0ab", max_size=40).map(str.encode), min_size=1, max_size=6
)


def reference_span_dedup(rows, width: int) -> list[tuple]:
    """Return each document's ID, byte length, removed spans and remaining bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        removal_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                removal_mask[i : i + width] = b"\1" * width
        seen.update(windows)
        spans = [
            {"start": m.start(), "end": m.end()}
            for m in re.finditer(b"\1+", removal_mask)
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, remaining))
    return results


def make_overlapping_texts() -> list[tuple]:
    """Build documents from overlapping substrings of a few source texts, some of them periodic."""
    rng = random.Random(7)
    sources = [
        generate_text(1, 500),
        generate_text(2, 40, "cc"),
        "a" * 3000,
        "ab " * 400,
        generate_text(3, 12),
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([5, 30, 49, 50, 51, 80, 2500])]

    ids = rng.sample(range(-(2**62), 2**62, 2**50), 150)
    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randint(0, 6))))
        for doc_id in ids
    ]


@settings(max_examples=200)
@given(byte_corpora)
def test_matching_statistics_are_longest_matches_with_smaller_suffixes(strings):
    terminated = [
        [byte + 99 for byte in string] + [i] for i, string in enumerate(strings)
    ]
    text = sum(terminated, [])
    pointers, lengths = RunLengthIndex.build(strings).matching_statistics()
    for pos, (pointer, length) in enumerate(zip(pointers, lengths)):
        smaller_suffixes = [
            text[start:] for start in range(len(text)) if text[start:] < text[pos:]
        ]
        assert length == len(
            os.path.commonprefix([max(smaller_suffixes, default=[]), text[pos:]])
        )
        assert text[pointer : pointer + length] == text[pos : pos + length]


@settings(max_examples=100)
@given(byte_corpora)
def test_run_length_bwt_round_trip(strings):
    index = RunLengthIndex.build(strings)
    bwt = np.repeat(index.heads, index.lengths)
    next_row = np.argsort(bwt, kind="stable")
    row = bwt.tolist().index(len(strings) - 1)
    symbols = []
    for _ in bwt:
        row = next_row[row]
        symbols.append(max(bwt[row] - len(strings), 0))
    assert bytes(symbols) == b"\0".join([*strings, b""])


def test_duplicates_add_few_runs():
    text = generate_text(1, 200).encode()
    single_index = RunLengthIndex.build([text])
    duplicated_index = RunLengthIndex.build([text] * 50)
    assert len(duplicated_index.heads) < len(single_index.heads) + 60


def test_suffix_array_is_sorted_when_ranks_are_too_large_to_pack_with_positions():
    symbols = np.random.default_rng(0).permutation(1000) // 2 << 20
    symbols[-1] = 1
    assert build_suffix_array(symbols).tolist() == sorted(
        range(1000), key=lambda i: [*symbols[i:]]
    )


def test_repeated_passages_matches_reference_on_sample(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_span_dedup(
            sample_rows(sample_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize("width, crowd", [(50, 1024), (50, 2), (8, 5), (333, 1)])
def test_overlapping_repeats(spark, width, crowd):
    rows = make_overlapping_texts()
    deduped_df = remove_repeats(
        create_documents_df(spark, rows),
        min_bytes=width,
        crowd=crowd,
        bundle_bytes=5000,
    )
    assert_same_rows(deduped_df.drop("text"), reference_span_dedup(rows, width))


def test_edge_case_rows(spark):
    a = generate_text(1, 9)[:50]
    b = generate_text(2, 9)[:50]
    c = generate_text(3, 9)[:49]
    long_text = generate_text(4, 300_000)
    rows = [
        *[
            (1, None, None),
            (2, "", ""),
            (3, a + a, a + a),
            (None, a, a),
            (4, f"<{a}>", "<>"),
        ],
        *[(5, b, b), (5, b, b), (5, f"{a}|{b}", f"|{b}"), (6, b, ""), (6, b, "")],
        *[(7, c + "é", c + "é"), (8, c + "è!", "!"), (9, c + "!", c + "!")],
        *[(10, long_text, long_text), (11, f"[{long_text}]", "[]")],
        *[(12, f"é{c[::-1]}è", f"é{c[::-1]}è"), (13, f"©{c[::-1]}à", "")],
    ]
    input_df = with_extra_columns(
        create_documents_df(spark, [row[:2] for row in rows]), "spans", "row", "bundle"
    )
    deduped_df = remove_repeats(input_df)
    assert (
        deduped_df.columns
        == "doc_id text row bundle odd.`name n_bytes spans kept".split()
    )
    assert_same_rows(
        deduped_df.select(deduped_df.columns[:3]),
        [(key, remaining, "row") for key, _, remaining in rows],
    )


def test_empty_input(spark):
    assert collect_rows(remove_repeats(create_documents_df(spark, []))) == []


def test_texts_are_shuffled_once(spark, sample_dir):
    summary_df = repeated_passages(spark, sample_dir)
    summary_df.collect()
    plan = physical_plan(summary_df).partition("== Initial Plan")[0]
    assert plan.count("Scan parquet") == plan.count("MapInArrow") == 1


def test_heavily_duplicated_row_is_searched_once(spark, monkeypatch, no_broadcasts):
    def cut_with_size_check(rows, batches, original_cut=repeats._cut):
        assert len(rows) < 30
        return original_cut(rows, batches)

    monkeypatch.setattr(
        repeats, "_cut", lambda rows, batches: cut_with_size_check(rows, batches)
    )
    rows = sorted(make_overlapping_texts())
    expected = reference_span_dedup(rows, 50)
    hot_index = max(range(len(rows)), key=lambda i: len(expected[i][2]))
    numbered_rows = [(*row, i) for i, row in enumerate(rows + [rows[hot_index]] * 75)]
    documents_df = create_df(
        spark, numbered_rows, "doc_id long, text string, number int"
    )
    deduped_df = (
        remove_repeats(documents_df, bundle_bytes=5000)
        .orderBy("number")
        .drop("text", "number")
    )
    assert collect_rows(deduped_df) == expected + [expected[hot_index]] * 75
