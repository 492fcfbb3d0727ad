"""BoundarySet matches a sorted list, and the fill-in-the-middle transform round-trips."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpace.llm.boundaries import (
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from fleetpace.llm.definitions import INFILLED_DOCUMENTS_SQL
from fleetpace.llm.infilling import FillInMiddle
from fleetpace.llm.queries import infilled_documents
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    assert_matches_reference,
    generate_text,
    create_documents_df,
    with_extra_columns,
)

UNIT_PATTERNS = {"character": r"(?s).", "word": r"(?a)\S+\s*|\s+", "line": r".*\n|.+"}


def reference_infilling(
    infilling: FillInMiddle, doc_id: int | None, text: str | None
) -> tuple:
    units = re.findall(UNIT_PATTERNS[infilling.unit], text or "")
    digest = hashlib.sha256(
        f"{infilling.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    *split_hashes, sample_hash, form_hash = (
        int(digest.hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= infilling.percent:
        return doc_id, text, len(units), "plain", None, None, text or ""
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    forms = ("psm", f"<P>{prefix}<S>{suffix}"), ("spm", f"<S>{suffix}<P>{prefix}")
    form, context = forms[form_hash % 100 < infilling.suffix_first_percent]
    return (
        doc_id,
        text,
        len(units),
        form,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
    )


def assert_boundary_set_matches_list(is_member: np.ndarray) -> BoundarySet:
    boundaries = BoundarySet.of(is_member)
    members = np.flatnonzero(is_member)
    offsets = np.arange(len(is_member) + 2)
    assert np.array_equal(boundaries.rank(offsets), np.searchsorted(members, offsets))
    assert np.array_equal(
        boundaries.select(np.arange(len(members))[::-1]), members[::-1]
    )
    return boundaries


def test_each_chunk_uses_smallest_container():
    rng = np.random.default_rng(0)
    is_member = np.concatenate(
        [rng.random(1 << 16) < density for density in (0.01, 0, 0.5, 1, 0.99)]
    )
    boundaries = assert_boundary_set_matches_list(is_member[:-77])
    expected_types = [ArrayContainer, BitmapContainer, RunContainer, RunContainer]
    assert list(map(type, boundaries.containers)) == expected_types
    assert boundaries.keys.tolist() == [0, 2, 3, 4]


@settings(max_examples=60)
@given(
    st.lists(
        st.tuples(st.integers(0, 70_000), st.sampled_from([0, 0.03, 0.5, 1])),
        max_size=4,
    )
)
def test_rank_and_select_on_arbitrary_segments(segments):
    rng = np.random.default_rng(1)
    masks = [rng.random(size) < density for size, density in [(0, 0), *segments]]
    assert_boundary_set_matches_list(np.concatenate(masks))


def test_job_matches_reference_sql(spark, sample_dir):
    result = infilled_documents(spark, sample_dir)
    assert_matches_reference(result, INFILLED_DOCUMENTS_SQL, sample_dir)
    plan = physical_plan(result)
    assert "Exchange" not in plan and len(re.findall(r"\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_rows_for_each_unit(spark, unit):
    rng = random.Random(2)
    fragments = [
        "<",
        "P>",
        "<S",
        "M",
        ">",
        " ",
        "\n",
        "\r\n",
        "\0",
        "é",
        "é",
        "😀",
        "語",
        "\xa0",
    ]
    rows = [(i - 99, "".join(rng.choices(fragments, k=i % 25))) for i in range(600)]
    rows += [
        (None, "no id\nat all"),
        (700, None),
        (701, "has <M> in it"),
        *[(702, "a b\nc")] * 2,
    ]
    rows += [
        (2**62 + i, "\n".join([generate_text(i, 9, "cc")] * 20_000)) for i in range(3)
    ]
    infilling = FillInMiddle(percent=80, unit=unit, seed=7)
    result = infilling.transform(create_documents_df(spark, rows))
    assert_same_rows(result, [reference_infilling(infilling, *row) for row in rows])
    restored = result.select(
        "doc_id", infilling.restore(F.col("output"), F.col("form"))
    )
    assert_same_rows(restored, [(doc_id, text or "") for doc_id, text in rows])


def test_custom_sentinels_and_extra_columns(spark):
    sentinels = {
        f"{part}_sentinel": f"<|{part}|>" for part in ("prefix", "suffix", "middle")
    }
    infilling = FillInMiddle(percent=100, **sentinels)
    documents = with_extra_columns(
        create_documents_df(spark, [(1, "a <P> b"), (2, "<|middle|>")]),
        "N",
        "row",
        "cut",
    )
    result = infilling.transform(documents)
    assert result.columns[:6] == ["doc_id", "text", "row", "cut", "odd.`name", "n"]
    restored = infilling.restore(F.col("output"), F.col("form"))
    assert collect_rows(result.select(F.col("form") == "plain", restored, "cut")) == [
        (False, "a <P> b", "cut"),
        (True, "<|middle|>", "cut"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_null_or_empty_text(spark, rows):
    expected = [(*row, 0, "plain", None, None, "") for row in rows]
    assert (
        collect_rows(FillInMiddle().transform(create_documents_df(spark, rows)))
        == expected
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"percent": 101},
        {"unit": "token"},
        {"prefix_sentinel": "<S>"},
        {"middle_sentinel": "##"},
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        FillInMiddle(**wrong)
