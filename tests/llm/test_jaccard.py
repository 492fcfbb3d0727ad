"""JaccardJoin finds exactly the same similar pairs as a brute-force comparison."""

import random
from itertools import combinations

import pytest

from fleetpace.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from fleetpace.llm.jaccard import JaccardJoin
from fleetpace.llm.queries import near_duplicate_groups
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    run_reference_query,
    replace_words,
    generate_text,
    reference_components,
    create_documents_df,
    with_extra_columns,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(rows, join: JaccardJoin) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text, join.width)) for doc_id, text in sorted(rows)
    ]
    return [
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= join.min_percent * len(a | b)
    ]


def make_near_duplicates() -> list[tuple]:
    """Generate texts by slightly editing earlier ones, so many pairs are near the threshold."""
    rng = random.Random(3)
    texts = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate((3, 12, 40, 60, 90))
    ]
    for i in range(150):
        words = rng.choice(texts).split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{i % 40}"] * rng.randint(1, 2)
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.fixture
def verified(monkeypatch):
    """Track the number of candidate pairs and the number that reach full verification."""
    counts = {"_filtered": 0, "_verified": 0}

    def make_spy(name, method):
        def spy(self, pairs, rows):
            counts[name] += pairs.distinct().count()
            return method(self, pairs, rows)

        return spy

    for name in counts:
        monkeypatch.setattr(
            JaccardJoin, name, make_spy(name, getattr(JaccardJoin, name))
        )
    return counts.values()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query(NEAR_DUPLICATE_GROUPS_SQL, sample_dir, "documents")
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(4, 85, crowd=3), JaccardJoin(2, 70, orders=5, common_shingles=7)],
)
def test_groups_match_brute_force(spark, join):
    rows = make_near_duplicates()
    roots = reference_components(
        dict(rows), [link[:2] for link in brute_force_similar_pairs(rows, join)]
    )
    expected = [
        (doc_id, len(shingles(text, join.width)), roots[doc_id])
        for doc_id, text in rows
    ]
    assert_same_rows(
        join.groups(create_documents_df(spark, rows)).drop("representative_id"),
        expected,
    )


def test_returns_all_links_between_distinct_shingle_sets(spark):
    rows = make_near_duplicates()
    join = JaccardJoin(3, 75, crowd=4)
    members, links = join.links(create_documents_df(spark, rows))
    representatives = {representative for *_, representative in collect_rows(members)}
    assert_same_rows(
        links,
        [
            link
            for link in brute_force_similar_pairs(rows, join)
            if representatives >= set(link[:2])
        ],
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    words = generate_text(2, 23).split()
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, None)],
        *[
            (5, "Two\x0bWORDS "),
            (6, "two words"),
            (7, "two\xa0words"),
            (8, "É"),
            (9, "é"),
        ],
        *[
            (10, long_text),
            (11, replace_words(long_text, 199_999)),
            (11, replace_words(long_text, 199_999)),
            (None, long_text),
        ],
        *[(12, " ".join(words)), (13, " ".join(words[:20])), (14, " ".join(words[4:]))],
    ]
    documents = with_extra_columns(
        create_documents_df(spark, rows), "size", "token", "component_id", "a", "gone"
    )
    num_shingles = len(shingles(long_text, 4))
    assert_same_rows(
        JaccardJoin(4, 85).groups(documents).drop("representative_id"),
        [
            *[(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4)],
            *[(5, 1, 5), (6, 1, 5), (7, 1, 7), (8, 1, 8), (9, 1, 9)],
            *[
                (10, num_shingles, 10),
                (11, num_shingles, 10),
                (11, num_shingles, 10),
                (None, num_shingles, None),
            ],
            *[(12, 20, 12), (13, 17, 12), (14, 16, 14)],
        ],
    )


def test_empty_input(spark):
    assert collect_rows(JaccardJoin().groups(create_documents_df(spark, []))) == []


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, verified):
    base = generate_text(5, 200)
    rows = [(i, replace_words(base, i % 200, mark=f"v{i}")) for i in range(600)]
    groups = JaccardJoin().groups(create_documents_df(spark, rows))
    assert set(collect_rows(groups.select("component_id"))) == {(0,)}
    assert max(verified) < 20 * len(rows)


def test_extra_orderings_prune_most_candidates(spark, verified):
    rows = [
        (i, f"{generate_text(0, 120)} {generate_text(i + 1, 330)}") for i in range(30)
    ]
    groups = JaccardJoin(common_shingles=0, orders=4).groups(
        create_documents_df(spark, rows)
    )
    assert all(doc_id == root for doc_id, _, root, _ in collect_rows(groups))
    num_candidates, num_verified = verified
    assert num_candidates > 300 and num_verified < num_candidates / 4


def test_duplicate_rows_and_ids_are_compared_once(spark, verified, no_broadcasts):
    base = generate_text(5, 200)
    other = generate_text(6, 200)
    rows = [(1, base), (2, replace_words(base, 9))] * 1000 + [
        (3, other),
        (4, other),
        (4, replace_words(base, 7)),
    ]
    rows += [(9, generate_text(seed, 20)) for seed in range(10, 1000)] + [
        (10, generate_text(10, 20))
    ]
    join = JaccardJoin()
    groups = join.groups(create_documents_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups, [(doc_id, 1 if doc_id < 9 else 9) for doc_id, _ in rows])
    assert max(verified) <= 3


def test_shuffles_text_only_for_candidate_pairs(spark, no_broadcasts, shuffled_bytes):
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(rng.randbytes(500).hex() for _ in range(30)))
        for doc_id in range(200)
    ]
    rows.append((200, replace_words(rows[0][1], 0)))
    documents = with_extra_columns(create_documents_df(spark, rows), "row", "key")
    assert_same_rows(
        JaccardJoin().deduplicate(documents), collect_rows(documents)[:200]
    )
    assert shuffled_bytes() < 0.1 * sum(len(text) for _, text in rows)
