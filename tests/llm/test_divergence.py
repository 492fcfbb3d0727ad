"""DivergenceAudit matches the reference formula exactly, however terms and sources are sharded."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetpace.llm.definitions import SOURCE_DIVERGENCES_SQL
from fleetpace.llm.divergence import DivergenceAudit, smoothed_frequency_ppb
from fleetpace.llm.queries import source_divergences
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpus import assert_matches_reference, generate_text, with_extra_columns
from tests.rows import create_df

SCHEMA = "text string, lang string, source string"


def reference_divergence(rows, audit: DivergenceAudit) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def smoothed_probs(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    def chi_square_by_term(p: dict, q: dict) -> dict[str, int]:
        return {term: (p[term] - q[term]) ** 2 // q[term] for term in p}

    def rank_by_score(scores: dict[str, int], *group_keys: str) -> list[tuple]:
        order = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group_keys, item, scores[item], rank)
            for rank, item in enumerate(order, 1)
        ]

    results = []
    for lang, sources in term_counts.items():
        vocab = [
            term
            for term, count in doc_freqs[lang].items()
            if count >= audit.min_documents
        ]
        baseline = smoothed_probs(sum(sources.values(), Counter()), vocab)
        source_probs = {
            source: smoothed_probs(counts, vocab) for source, counts in sources.items()
        }
        for source, p in source_probs.items():
            divergences = {
                name: sum(chi_square_by_term(p, q).values())
                for name, q in source_probs.items()
                if name != source
            }
            overrepresented = {
                term: p[term]
                for term in p
                if sources[source][term] and p[term] > baseline[term]
            }
            results += rank_by_score(divergences, lang, source, "pair")
            results += rank_by_score(
                chi_square_by_term(overrepresented, baseline), lang, source, "term"
            )[: audit.top_terms]
    return results


def test_job_matches_reference_sql(spark, sample_dir):
    result = source_divergences(spark, sample_dir)
    assert_matches_reference(result, SOURCE_DIVERGENCES_SQL, sample_dir)
    assert "WindowGroupLimit" in physical_plan(result)


@pytest.mark.parametrize(
    "audit",
    [
        DivergenceAudit(),
        DivergenceAudit(2, top_terms=3, shard_terms=90, block_sources=3),
    ],
)
def test_edge_case_rows_with_single_and_multiple_shards(spark, as_if_large, audit):
    rng = random.Random(4)
    sources = ["hot"] * 4 + ["a", "b", "É", "😀", "\uffff", "", None]
    rows = [
        (generate_text(seed, 30), rng.choice(["aa", None]), rng.choice(sources))
        for seed in range(99)
    ]
    rows += [("Tie tië TIË 😀 \uffff x1y_z\0tie\xa0tie", "", "ties")] * 3
    rows += [
        (None, "aa", "no text"),
        ("123", "aa", "no term"),
        (generate_text(1, 500_000), "aa", "long"),
    ]
    rows += [
        ("rare", "bb", "one"),
        ("words", "bb", "two"),
        *[("all alone", "cc", "only")] * 3,
    ]
    documents = with_extra_columns(
        create_df(spark, rows, SCHEMA).repartition(3), "term", "n", "rank"
    )
    assert_same_rows(audit.report(documents), reference_divergence(rows, audit))


def test_smoothed_frequency_is_exact_for_very_large_counts():
    counts = [0, 9_300_000_000, 10**12 + 7, 9 * 10**15 - 2]
    total = 9 * 10**15 - 1
    expected = [1 + 10**9 * (count + 1) // total for count in counts]
    assert smoothed_frequency_ppb(np.array(counts), total).tolist() == expected


def test_empty_input(spark):
    assert collect_rows(DivergenceAudit().report(create_df(spark, [], SCHEMA))) == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        DivergenceAudit(top_terms=0)
