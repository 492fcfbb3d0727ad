"""Tests for text statistics, isolation forest scores and quality filtering on held-out data."""

import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from fleetpace.llm.definitions import BASE_QUALITY_RULES_SQL
from fleetpace.llm.isolation import IsolationForest, average_path_length
from fleetpace.llm.quality import QualityFilter
from fleetpace.llm.queries import document_quality, held_out, read_table
from fleetpace.llm.text_statistics import STATISTICS, with_text_statistics
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_matches_reference,
    generate_text,
    create_documents_df,
    with_extra_columns,
)
from tests.rows import create_df

LABELS_SCHEMA = "doc_id long, quality int"


def one_by_one(text: str | None) -> tuple:
    words = re.findall(r"(?a)\S+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"(?a)\S", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    characters = "".join(words)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        *(len(words), len(characters), sum(map(characters.count, "#*$%&|<>"))),
        *(len(lines) - len(set(lines)), len(repeated), len(lines)),
        sum(map(str.isupper, words)),
        sum(not any(map(str.isalpha, word)) for word in words),
        sum(unicodedata.category(character)[0] == "P" for character in characters),
    )


def path_length(tree: np.ndarray, point: np.ndarray, node: int = 0) -> float:
    feature, low, split, high, leaf_path_length = tree[node]
    if feature < 0:
        return leaf_path_length
    gap = max(low - point[feature], point[feature] - high, 0)
    survival_prob = (high - low) / (high - low + gap) if gap else 1
    return 1 + survival_prob * path_length(
        tree, point, 2 * node + 1 + int(point[feature] > split)
    )


def make_article(seed: int, n_lines: int = 8) -> str:
    return "\n".join(
        f"{generate_text(1000 * seed + i, 8 + (seed + i) % 9)}." for i in range(n_lines)
    )


def make_corrupted_text(seed: int) -> str:
    """Generate a synthetic low-quality article by inserting symbols or uppercasing it."""
    return (
        make_article(seed).replace(" ", "### ")
        if seed % 2
        else make_article(seed).upper()
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (key, make_article(key) if key >= 40 else make_corrupted_text(key))
        for key in range(400)
    ]
    labels = [(key, int(key >= 40)) for key in range(400)]
    return rows, create_df(
        spark, [*labels, (50, 0), (51, None), (None, 0), (9999, 0)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def quality(spark, labelled):
    rows, labels_df = labelled
    return QualityFilter.fit(
        with_text_statistics(create_documents_df(spark, rows)), labels_df
    )


def test_base_quality_rules_match_reference_sql(spark, sample_dir):
    result_df = document_quality(spark, sample_dir)
    assert_matches_reference(
        result_df.drop("kept", "anomaly_score"), BASE_QUALITY_RULES_SQL, sample_dir
    )
    outcomes = set(collect_rows(result_df.select("base_failed", "kept")))
    assert outcomes == {(True, False), (False, False), (False, True)}


def test_held_out_accuracy_on_sample(spark, sample_dir):
    stats_df = with_text_statistics(read_table(spark, sample_dir, "documents"))
    labels_df = read_table(spark, sample_dir, "labels")
    scored_df = QualityFilter.fit(stats_df, labels_df.where(~held_out())).judge(
        stats_df
    )
    holdout = (
        scored_df.where("NOT base_failed")
        .join(labels_df.where(held_out()), "doc_id")
        .toPandas()
    )
    keep_rate = holdout.groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.97 and keep_rate[0] <= 0.15


def test_statistics_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n\t\n",
        "one",
        "a a",
        "a a a",
        "a a a a",
        "a b c",
        "a b c x a b c y a b",
    ]
    texts += [
        "x\nx \nx\n\n \n \nx\r\nx",
        "É😀\xa0<B> #1 | ÄB, ok\x0b\x1c¿?",
        "b c",
        "d",
        "b c d",
    ]
    texts += [f"{generate_text(1, 300_000)}\n{generate_text(1, 9)}"]
    stats_df = with_text_statistics(
        with_extra_columns(
            create_documents_df(spark, enumerate(texts)).coalesce(1), "N_WORDS"
        )
    )
    assert stats_df.columns == ["doc_id", "text", "odd.`name", *STATISTICS]
    assert collect_rows(stats_df.select(*STATISTICS)) == list(map(one_by_one, texts))


def test_forest_scores_match_recursive_traversal():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 4)) * [1, 5, 0.1, 0]
    forest = IsolationForest.fit(points, trees=30, tree_points=64)
    queries = np.vstack([points[:40], [9, 0, 0, 0], [0, 0, 0, 1]])
    lengths = np.array(
        [[path_length(tree, point) for tree in forest.nodes] for point in queries]
    )
    scores = forest.scores(queries)
    assert scores == pytest.approx(
        2 ** (-lengths.mean(axis=1) / average_path_length(64))
    )
    assert scores[40:].min() > np.quantile(scores[:40], 0.9)
    assert [average_path_length(size) for size in range(4)] == pytest.approx(
        [0, 0, 1, 5 / 3]
    )


def test_threshold_minimizes_misclassification_cost(spark, labelled, quality):
    scored = quality.judge(
        with_text_statistics(create_documents_df(spark, labelled[0]))
    ).toPandas()
    scores = scored.anomaly_score
    is_good = scored.doc_id >= 40

    def cost(threshold: float) -> int:
        return (scores[~is_good] <= threshold).sum() + 2 * (
            scores[is_good] > threshold
        ).sum()

    assert (
        cost(quality.threshold)
        == min(cost(step / 1000) for step in range(500, 1001))
        < 5
    )


def test_rejects_corruption_type_not_seen_in_training(spark, quality):
    texts = [make_article(900), make_article(901).replace(" ", " | ")]
    scored_df = quality.judge(
        with_text_statistics(create_documents_df(spark, enumerate(texts)))
    )
    assert collect_rows(scored_df.select("base_failed", "kept")) == [
        (False, True),
        (False, False),
    ]


def test_model_is_independent_of_duplicates_and_partitioning(
    spark, labelled, quality, as_if_large
):
    rows, labels_df = labelled
    skewed_df = with_text_statistics(
        create_documents_df(spark, rows + rows[-1:] * 200).repartition(5)
    )
    refitted = QualityFilter.fit(skewed_df, labels_df)
    assert refitted.threshold == quality.threshold
    assert np.array_equal(refitted.forest.nodes, quality.forest.nodes)


def test_edge_case_rows(spark, quality):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 49)),
        (4, half_repeated.replace(generate_text(2, 1), "", 1)),
    ]
    expected = [(key, True, False) for key, _ in rows] + [
        (None, False, True),
        (7, False, True),
    ] * 2
    rows += [(None, make_article(5)), (7, make_article(7, 20_000))] * 2
    stats_df = with_text_statistics(
        with_extra_columns(create_documents_df(spark, rows), "kept", "row", "found")
    )
    assert_same_rows(
        quality.judge(stats_df).select("doc_id", "base_failed", "kept"), expected
    )
    boundary_df = with_text_statistics(
        create_documents_df(spark, [(5, generate_text(3, 50)), (6, half_repeated)])
    )
    assert (
        collect_rows(quality.judge(boundary_df).select("base_failed")) == [(False,)] * 2
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, make_article(1)), (2, make_corrupted_text(2))]]
)
def test_only_base_rules_apply_without_labels(spark, rows):
    stats_df = with_text_statistics(create_documents_df(spark, rows))
    scored_df = QualityFilter.fit(stats_df, create_df(spark, [], LABELS_SCHEMA)).judge(
        stats_df
    )
    assert collect_rows(scored_df.select("kept")) == [(True,)] * len(rows)
