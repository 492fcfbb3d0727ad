"""Tests that every corpus pipeline stage takes effect and leaves clean documents unchanged."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import (
    unpack_documents,
    replace_words,
    generate_text,
    token_ids,
    with_extra_columns,
)
from tests.rows import get_file_mtimes, create_df

SCHEMA = "doc_id long, text string, lang string, source string"
CLEAN_DOCUMENTS = [
    (key, generate_text(key, 120, language), language, f"source{key % 3}")
    for key, language in enumerate(["aa", "bb"] * 100)
]


def store(spark, input_dir, rows):
    documents_df = create_df(spark, rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    extended_df = with_extra_columns(
        documents_df, "score", "rejected", "spans", "position", "given", "length"
    )
    extended_df.write.parquet(f"{input_dir}/documents.parquet")
    return extended_df


def test_each_stage_produces_expected_output(spark, tmp_path, output):
    passage = " ".join(CLEAN_DOCUMENTS[2][1].split()[:60])
    unique_text = generate_text(900, 100)
    edge_cases = [
        *[
            (300, None, "aa", "s"),
            (301, "", None, None),
            (302, generate_text(1, 80, "cc"), None, "s"),
        ],
        *[
            (303, CLEAN_DOCUMENTS[0][1], "aa", "s"),
            (304, replace_words(CLEAN_DOCUMENTS[0][1], 60), "aa", "s"),
        ],
        *[(305, f"{unique_text}:{passage}", None, None), (306, passage, "aa", "s")],
        *[
            (None, generate_text(901, 30), "aa", "s"),
            *[(307, generate_text(902, 5000), "aa", "s")] * 2,
        ],
        (308, generate_text(903, 150_000), "aa", "long"),
    ]
    documents_df = store(spark, tmp_path, CLEAN_DOCUMENTS + edge_cases)
    packed_df = corpus_pipeline.run(spark, str(tmp_path), output)
    stage_dirs = (f"{output}/{name}/attempt-1" for name, _ in corpus_pipeline.STAGES)
    stage_dfs = [spark.read.parquet(stage_dir) for stage_dir in stage_dirs]
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, trimmed, mixed = (
        Counter(collect_rows(df)) for df in stage_dfs[:-1]
    )

    original = Counter(collect_rows(documents_df))
    assert {row[0] for row in original - filtered} == {300, 301, 302}
    assert {row[0] for row in filtered - deduplicated} == {303, 304}
    assert {row[0] for row in deduplicated - trimmed} == {305, 306}
    assert [row[:5] for row in trimmed - deduplicated] == [
        (305, f"{unique_text}:", None, None, len(unique_text) + 1)
    ]
    assert set(mixed) <= set(trimmed) and {1, 2} <= set(mixed.values())

    files = sorted(Path(output, "source_mix", "attempt-1").glob("*.parquet"))
    stream = [row[:2] for file in files for row in collect_rows(pq.read_table(file))]
    assert unpack_documents(packed_df) == [
        (i + 1, stream[:i].count((doc_id, text)), doc_id, token_ids(text))
        for i, (doc_id, text) in enumerate(stream)
    ]
    schedule_df = (
        corpus_pipeline.build_training_mix(stage_dfs[2])
        .queue.filter("served")
        .orderBy("position")
    )
    assert [(doc_id,) for doc_id, _ in stream] == collect_rows(
        schedule_df.select("doc_id")
    )


def test_resumes_after_failure_on_empty_corpus(spark, tmp_path, output, monkeypatch):
    def fail_stage(*_, **__):
        raise OSError("stopped by the test")

    store(spark, tmp_path, [])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(corpus_pipeline, "remove_repeats", fail_stage)
        corpus_pipeline.run(spark, str(tmp_path), output)
    mtimes_before = get_file_mtimes(f"{output}/near_duplicates")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path), output)) == []
    assert get_file_mtimes(f"{output}/near_duplicates") == mtimes_before


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark):
    documents_df = create_df(
        spark, [(key, text, None, "s") for key, text, *_ in CLEAN_DOCUMENTS[:3]], SCHEMA
    )
    assert corpus_pipeline.keep_known_languages(spark, documents_df, "").count() == 3


def test_recomputes_when_input_changes(spark, tmp_path, output, monkeypatch):
    passthrough_stages = [
        (name, lambda _spark, df, _stage_dir: df) for name in ("first", "second")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", passthrough_stages)
    for subdir, rows in (("one", CLEAN_DOCUMENTS[:2]), ("other", CLEAN_DOCUMENTS[:3])):
        documents_df = store(spark, tmp_path / subdir, rows)
        assert corpus_pipeline.run(
            spark, str(tmp_path / subdir), output
        ).count() == len(rows)
    documents_df.write.parquet(f"{tmp_path}/other/documents.parquet", mode="append")
    assert corpus_pipeline.run(spark, str(tmp_path / "other"), output).count() == 6


def test_removes_repeated_passages_without_n_chars_column(spark):
    documents_df = create_df(
        spark,
        [CLEAN_DOCUMENTS[0], (1, f"New:{CLEAN_DOCUMENTS[0][1]}", None, None)],
        SCHEMA,
    )
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, documents_df, "")
    assert sorted(collect_rows(trimmed_df)) == [
        CLEAN_DOCUMENTS[0],
        (1, "New:", None, None),
    ]
