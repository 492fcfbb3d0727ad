"""ProjectionForest finds the same similar pairs as brute force, with no false positives."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpace.llm.embeddings import ProjectionForest
from fleetpace.llm.queries import embedding_duplicates
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import sample_rows, reference_components, with_extra_columns
from tests.rows import create_df

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_duplicates(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    link_counts = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return [
        (vec_id, count, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, count in link_counts
    ]


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return randomly rotated unit vectors with the given cosine similarity to the inputs."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=normalized.shape)
    orthogonal -= normalized * (orthogonal * normalized).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * normalized + np.sqrt(1 - cosine**2) * orthogonal


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    rows = sample_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(
        embedding_duplicates(spark, sample_dir), brute_force_duplicates(rows)
    )


def test_groups_dense_clusters_exact_duplicates_and_chains(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(600, 24))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.985, rng))
    cluster = rotate_vectors(np.repeat(base_vectors[1:2], 400, axis=0), 0.99, rng)
    below_threshold = rotate_vectors(base_vectors[100:200], 0.9799, rng)
    vectors = rng.permutation(
        np.concatenate([base_vectors, *chain, cluster, cluster[:30], below_threshold])
    )
    rows = [
        (vec_id, list(vector), "xy"[vec_id % 5 == 0])
        for vec_id, vector in enumerate(vectors)
    ]
    groups = ProjectionForest(leaf_size=48).groups(create_df(spark, rows, SCHEMA))
    assert_same_rows(groups, brute_force_duplicates(rows))


def test_recall_near_threshold_with_deep_trees(spark):
    rng = np.random.default_rng(1)
    uncentered = rng.normal(size=(1500, 64)) + 1
    vectors = np.concatenate([uncentered, rotate_vectors(uncentered, 0.9801, rng)])
    rows = [(vec_id, list(vector), "x") for vec_id, vector in enumerate(vectors)]
    forest = ProjectionForest(trees=3, leaf_size=32)
    actual = sorted(collect_rows(forest.groups(create_df(spark, rows, SCHEMA))))
    links, true_links = (
        np.array([row[1] for row in result])
        for result in (actual, brute_force_duplicates(rows))
    )
    assert (links <= true_links).all() and links.sum() >= 0.97 * true_links.sum()


def test_anisotropic_vectors_are_partitioned_with_high_recall(spark, monkeypatch):
    candidate_ratios = []
    original_leaves = ProjectionForest._leaves

    def spy_leaves(forest, points):
        leaves = original_leaves(forest, points)
        num_candidates, max_leaf_size = (
            leaves.select(F.inline("nodes")).agg(F.sum("size"), F.max("size")).first()
        )
        assert max_leaf_size <= forest.leaf_size
        candidate_ratios.append(num_candidates / leaves.count() ** 2)
        return leaves

    monkeypatch.setattr(ProjectionForest, "_leaves", spy_leaves)
    rng = np.random.default_rng(3)
    for count in (5000, 20_000):
        aligned = rng.normal(size=(count, 64)) + 3
        vectors = np.concatenate([rotate_vectors(aligned[:500], 0.9801, rng), aligned])
        rows = [(vec_id, vector, "x") for vec_id, vector in enumerate(vectors)]
        groups = ProjectionForest().groups(create_df(spark, rows, SCHEMA))
        duplicates = collect_rows(
            groups.filter("NOT kept").select("vec_id", "component_id")
        )
        assert len(duplicates) >= 0.95 * 500 and all(
            vec_id == root + 500 for vec_id, root in duplicates
        )
    assert candidate_ratios[1] < 0.6 * candidate_ratios[0] and candidate_ratios[1] < 0.3


def test_sketches_cause_no_false_negatives_near_threshold(spark):
    rng = np.random.default_rng(2)
    rows, expected = [], []
    for dim in (2, 7, 64):
        # Heavy-tailed samples have one dominant component, which gives the least precise sketches.
        base_vectors = np.concatenate(
            [rng.standard_cauchy((60, dim)), rng.normal(size=(60, dim))]
        )
        rotated = [
            rotate_vectors(base_vectors, cosine, rng) for cosine in (0.980001, 0.979999)
        ]
        vectors = enumerate(np.concatenate([base_vectors, *rotated]), len(rows))
        dim_rows = [(vec_id, list(vector), "x") for vec_id, vector in vectors]
        rows += dim_rows
        expected += brute_force_duplicates(dim_rows)
    single_leaf_forest = ProjectionForest(trees=1, leaf_size=400)
    assert_same_rows(
        single_leaf_forest.groups(create_df(spark, rows, SCHEMA)), expected
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, "x") for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [3.0, 4.0], None), (21, [3.0, 4.0], None), (22, [3.0, 4.0, 0.0], "x")]
    rows += [(None, [3.0, 4.0], "x"), (23, [-3.0, -4.0], "x")]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [3.0, 4.0], "x"),
        (30, [3.0, 4.0], "x"),
        (31, [4 * 2.0**900, 3 * 2.0**900], "x"),
    ]
    embeddings = with_extra_columns(
        create_df(spark, rows, SCHEMA), "key", "n_links", "root"
    )
    assert_same_rows(
        ProjectionForest(min_cosine=24 / 25).groups(embeddings),
        [*singletons, (30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)],
    )


def test_empty_input(spark):
    assert collect_rows(ProjectionForest().groups(create_df(spark, [], SCHEMA))) == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        ProjectionForest(min_cosine=0)
