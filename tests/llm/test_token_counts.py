"""Tests that token counts match Hugging Face tokenizer offsets for the same vocabulary."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpace.llm.queries import paragraph_token_counts
from fleetpace.llm.token_counts import count_tokens, concat_fields, split_sections
from fleetpace.llm.tokenizing import SpanEncoder, resolve_tokenizer_path
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    generate_text,
    sample_rows,
    create_documents_df,
    with_extra_columns,
)
from tests.rows import create_df

SECTIONED_DOCS_SCHEMA = (
    "doc_id long, text string, sections array<struct<name: string, characters: int>>"
)
ASSIGNMENT_RULES = {
    "first": min,
    "last": max,
    "majority": lambda overlap: max(overlap, key=overlap.get),
}


@pytest.fixture(scope="module")
def encoder():
    return SpanEncoder(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def reference_token_counts(doc_id, name, lengths, spans, rule) -> list[tuple]:
    char_to_section = [
        section for section, length in enumerate(lengths) for _ in range(length)
    ]
    overlaps = [Counter(char_to_section[start:end]) for start, end in spans]
    counts = Counter(map(ASSIGNMENT_RULES[rule], overlaps))
    crossing = Counter(
        ASSIGNMENT_RULES[rule](overlap) for overlap in overlaps if len(overlap) > 1
    )
    return [
        (
            doc_id,
            section,
            name,
            start,
            end,
            counts[section],
            crossing[section],
            len(spans),
        )
        for section, (start, end) in enumerate(pairwise(accumulate(lengths, initial=0)))
    ]


def test_paragraph_token_counts_match_reference_without_shuffle(
    spark, sample_dir, offsets
):
    expected = []
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        lengths = list(map(len, text.splitlines(keepends=True)))
        expected += reference_token_counts(
            doc_id, "paragraph", lengths, offsets(text), "majority"
        )
    counts_df = paragraph_token_counts(spark, sample_dir)
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in physical_plan(counts_df)


@pytest.mark.parametrize("rule", ASSIGNMENT_RULES)
def test_boundary_crossing_tokens_and_multibyte_characters(
    spark, encoder, offsets, rule
):
    rng, rows, expected = random.Random(1), [], []
    fragments = [
        " international",
        " the",
        "😀",
        "é",
        "語",
        "  ",
        "\n",
        "<|endoftext|>",
        "1234",
    ]
    for doc_id in range(60):
        text, lengths = "".join(rng.choices(fragments, k=12)), []
        while sum(lengths) < len(text):
            lengths.append(min(rng.randint(0, 6), len(text) - sum(lengths)))
        rows.append((doc_id, text, [("s", length) for length in lengths]))
        expected += reference_token_counts(doc_id, "s", lengths, offsets(text), rule)
    counts_df = count_tokens(
        create_df(spark, rows, SECTIONED_DOCS_SCHEMA),
        F.col("sections"),
        encoder,
        rule=rule,
    )
    assert_same_rows(counts_df, expected)


def test_counts_tokens_per_field(spark, encoder):
    text, sections = concat_fields(
        {name: F.col(name) for name in ("title", "note", "body")}, " "
    )
    schema = "doc_id long, title string, note string, body string"
    input_df = create_df(spark, [(1, "Hello", None, "world")], schema)
    counts_df = count_tokens(input_df.withColumn("text", text), sections, encoder)
    actual_df = counts_df.select("name", "n_tokens", "n_crossing")
    assert collect_rows(actual_df) == [("title", 1, 0), ("note", 0, 0), ("body", 2, 1)]


def test_edge_case_rows(spark, encoder):
    rows = [
        (1, None, None),
        (2, "", []),
        (None, "one two", [None, ("a", -2), ("b", 3)]),
    ]
    rows += [(3, "one", [("a", 99), ("b", 1)])] * 2
    input_df = with_extra_columns(
        create_df(spark, rows, SECTIONED_DOCS_SCHEMA), "n_tokens", "start"
    )
    counts_df = count_tokens(input_df, F.col("sections"), encoder)
    assert_same_rows(
        counts_df.select("doc_id", "name", "end", "n_tokens"),
        [
            *[(1, None, 0, 0), (2, None, 0, 0)],
            *[
                (None, None, 0, 0),
                (None, "a", 0, 0),
                (None, "b", 3, 1),
                (None, None, 7, 1),
            ],
            *[(3, "a", 3, 1), (3, "b", 3, 0)] * 2,
        ],
    )
    lines = split_sections(F.col("text"), "\n", "line")
    assert (
        collect_rows(count_tokens(create_documents_df(spark, []), lines, encoder)) == []
    )


@pytest.mark.parametrize("unit", ["a", " ", "\n ", f"{generate_text(1, 3, 'bb')} "])
def test_very_long_texts(encoder, offsets, unit):
    text = f"x{unit * (1_200_000 // len(unit))}x"
    assert list(zip(*(bounds.tolist() for bounds in encoder.spans(text)))) == offsets(
        text
    )
