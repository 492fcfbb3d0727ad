"""Tests that weak supervision recovers voter accuracies and generalizes to held-out texts.

The abusive sentences in this module are synthetic test data.
"""

import math
import random
import re
from fnmatch import fnmatchcase
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpace.llm.label_model import LabelModel
from fleetpace.llm.queries import toxicity_scores
from fleetpace.llm.toxicity import ToxicityScorer
from fleetpace.llm.voters import Voters
from fleetpace.operators import repeats
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    generate_text,
    sample_rows,
    create_documents_df,
    with_extra_columns,
)
from tests.rows import create_df


def make_corpus(toxic_terms: list[str]) -> list[tuple]:
    """Build a corpus in which every seventh document contains three toxic terms."""
    rng = random.Random(1)
    return [
        (
            key,
            " ".join(
                [generate_text(key, 40), *rng.sample(toxic_terms, 0 if key % 7 else 3)]
            ),
        )
        for key in range(700)
    ]


def get_lexicon_terms(scorer: ToxicityScorer, origin: str) -> set[str]:
    entries = collect_rows(scorer.terms.select("lexicon", "term"))
    return {term for lexicon, term in entries if origin in lexicon}


def reference_scores(text: str, lexicons: dict, scorer: ToxicityScorer) -> tuple:
    """Return a text's vote bitmask, label model posterior and classifier score."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    length = len(text.split())
    matches = [
        bool(re.search(pattern, text)) for pattern in scorer.voters.patterns.values()
    ]
    votes, features = [], [1, *matches]
    for name, terms in lexicons.items():
        hits = [
            word for word in words if any(fnmatchcase(word, term) for term in terms)
        ]
        if "inferred" not in name:
            votes += bool(hits), len(set(hits)) > 1 and len(hits) >= 0.005 * length
        density = min(len(hits) / (length + 50) / 0.005, 4)
        features += bool(hits), math.log1p(len(set(hits))), math.log1p(density)
    votes += matches

    model = scorer.label_model
    joint = np.array([1 - model.prevalence, model.prevalence])
    for voter, vote in enumerate(votes):
        rates = model.rates[:, voter, int(votes[model.parents[voter]])]
        joint *= rates if vote else 1 - rates
    score = 1 / (1 + math.exp(-np.dot(features, scorer.coefficients)))
    return (
        sum(vote << bit for bit, vote in enumerate(votes)),
        joint[1] / joint.sum(),
        score,
    )


@pytest.fixture(scope="module")
def unsupervised(spark):
    toxic_terms = "idiot, Moron!, scum, worthless, you are stupid, shut up, bastard, nitwit".split(
        ", "
    )
    return ToxicityScorer.fit(
        create_documents_df(spark, [*make_corpus(toxic_terms), (None, None), (1, "")])
    )


def test_learns_voter_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.7, 0.5, 0.6, 0.4, 0.25], [0.02, 0.05, 0.1, 0.01, 0.2]
    )
    independent_votes = rng.random(rates.shape) < rates
    correlated_votes = independent_votes[:, 4:] ^ (
        rng.random((len(independent_votes), 2)) < 0.01
    )
    votes = np.hstack([independent_votes, correlated_votes]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, 0 * counts, 0 * counts)
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    expected_precision = is_toxic @ votes / votes.sum(axis=0)
    assert model.accuracies(patterns, counts) == pytest.approx(
        expected_precision, abs=0.04
    )
    assert model.parents[5:].tolist() == [4, 4]
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]])) < 0.1


def test_evidence_counts_whole_words_and_stems(spark):
    voters = Voters({"a": ["bad", "vil*"], "none": []}, {"loud": "!!"})
    rows = enumerate(["Bad, bad/VILE villain evil badge!!", "fine", None])
    evidence_df = create_documents_df(spark, rows).select(voters.evidence(spark))
    assert collect_rows(evidence_df) == [
        ([5, 4, 3, 0, 0, 1],),
        ([1, 0, 0, 0, 0, 0],),
        ([0] * 6,),
    ]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    result = toxicity_scores(spark, sample_dir).toPandas()
    holdout = result[result.held_out & result.doc_id.isin(labels)]
    is_toxic = holdout.doc_id.map(labels) == 1
    assert (
        holdout.predicted[is_toxic].mean() >= 0.8
        and holdout.predicted[~is_toxic].mean() <= 0.05
    )


def test_classifier_generalizes_beyond_voter_lexicons(spark, unsupervised):
    texts = [
        f"{generate_text(900, 40)} {suffix}"
        for suffix in ("", "nitwit", "worthless idiot")
    ]
    scored_df = unsupervised.score(
        create_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    clean, out_of_lexicon, in_lexicon = (score for *_, score in collect_rows(scored_df))
    assert clean < 0.05 and out_of_lexicon > 0.3 and in_lexicon > 0.9


def test_learns_new_language_from_few_labels(spark):
    rows = make_corpus([f"гад{suffix}" for suffix in "аеиоуыэюя"])
    labels = [(key, int(key % 7 == 0)) for key in range(140)]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1)]
    scorer = ToxicityScorer.fit(
        create_documents_df(spark, rows),
        create_df(spark, labels, "doc_id long, toxic int"),
    )
    scored_rows = collect_rows(scorer.score(create_documents_df(spark, rows[140:])))
    assert all((score >= 0.3) == (key % 7 == 0) for key, _, score in scored_rows)


@pytest.mark.parametrize("max_examples", [50, 12_000])
def test_learns_all_discriminative_terms_regardless_of_sample_size(spark, max_examples):
    # Synthetic data: 5,832 toxic terms, each appearing in 8 of the 432 toxic texts.
    toxic_terms = [
        "".join(letters) for letters in product("бвгджзклмнпрстфхцч", repeat=3)
    ]
    toxic = [
        " ".join([*toxic_terms[key % 54 :: 54], generate_text(key, 3)])
        for key in range(432)
    ]
    clean = [generate_text(key, 100) for key in range(2000)]
    documents_df = create_documents_df(
        spark, enumerate(toxic + clean + [f"{clean[0]} {toxic_terms[0]}"] * 1200)
    )
    labels = [(key, int(key < len(toxic))) for key in range(3632)]
    scorer = ToxicityScorer.fit(
        documents_df,
        create_df(spark, labels, "doc_id long, toxic int"),
        max_examples=max_examples,
    )
    assert (
        get_lexicon_terms(scorer, "labelled")
        == get_lexicon_terms(scorer, "inferred")
        == set(toxic_terms)
    )


def test_votes_posteriors_and_scores_match_reference(spark, request):
    toxic_terms = [
        *(f"гад{suffix}" for suffix in "аеиоуыэюя"),
        "Idiot!!",
        "shut up",
        "vile",
        "жлоб",
        "хам",
    ]
    rows = make_corpus(toxic_terms)
    labels = [(key, int(key % 7 == 0)) for key in range(300)]
    labels_df = create_df(spark, labels, "doc_id long, toxic int")
    documents_df = create_documents_df(spark, rows + rows[290:310])
    baseline = ToxicityScorer.fit(documents_df, labels_df)
    request.getfixturevalue("no_broadcasts")
    scorer = ToxicityScorer.fit(documents_df, labels_df, shard_entries=2)
    assert len(scorer.voters.lexicons["precise labelled terms"].files) > 1
    assert scorer.coefficients == pytest.approx(baseline.coefficients)

    lexicons = {name: [] for name in scorer.voters.lexicons} | Voters.english().lexicons
    for name, term in collect_rows(scorer.terms.select("lexicon", "term")):
        lexicons[name].append(term)
    votes = scorer.voters.votes(F.col("evidence"))
    vote_mask = sum(
        votes[name].cast("long") * 2**bit for bit, name in enumerate(scorer.accuracies)
    )
    scored_df = scorer.score(create_documents_df(spark, rows)).withColumn(
        "evidence", scorer.voters.evidence(spark)
    )
    posterior = scorer.label_model.posterior_of(F.col("ballot"))
    actual_df = scored_df.withColumn("ballot", vote_mask).select(
        "doc_id", "ballot", posterior, "score"
    )
    assert_same_rows(
        actual_df,
        [(key, *reference_scores(text, lexicons, scorer)) for key, text in rows],
    )


def test_labelled_or_sampled_clean_texts_are_not_shuffled(
    spark, no_broadcasts, shuffled_bytes
):
    rng = random.Random(5)
    # Random digits make the texts large and hard to compress without adding vocabulary terms.
    rows = [
        (key, f"{text} {''.join(rng.choices('0123456789', k=30_000))}")
        for key, text in make_corpus(["idiot", "moron", "scum"])[:280]
    ]
    labels_df = create_df(
        spark, [(key, int(key % 7 == 0)) for key, _ in rows], "doc_id long, toxic int"
    )
    ToxicityScorer.fit(create_documents_df(spark, rows), labels_df)
    assert shuffled_bytes() < 0.5 * sum(len(text) for _, text in rows)


def test_saturated_filter_does_not_change_terms_or_coefficients(spark, monkeypatch):
    rows = make_corpus([f"гад{suffix}" for suffix in "аеиоуыэюя"])
    documents_df = create_documents_df(spark, rows + rows[290:310])
    labels = [(key, int(key % 7 == 0)) for key in range(300)]
    labels_df = create_df(spark, labels, "doc_id long, toxic int")
    baseline = ToxicityScorer.fit(documents_df, labels_df)
    monkeypatch.setattr(repeats, "_FILTER_WORDS", 8)
    saturated = ToxicityScorer.fit(documents_df, labels_df)
    assert_same_rows(saturated.terms, collect_rows(baseline.terms))
    assert saturated.coefficients == pytest.approx(baseline.coefficients)


def test_edge_case_rows(spark, unsupervised):
    long_text = generate_text(1, 300_000)
    rows = [(1, None), (2, ""), (3, long_text), (None, f"{long_text} worthless idiot")]
    rows += [(4, "idiot scum")] * 2
    scored_df = unsupervised.score(
        with_extra_columns(create_documents_df(spark, rows), "score", "row", "signs")
    )
    null, empty, clean, toxic_suffix, first, second = (
        row[-1] for row in collect_rows(scored_df)
    )
    assert scored_df.columns == ["doc_id", "text", "row", "signs", "odd.`name", "score"]
    assert null == empty < 0.3 < first == second and clean < toxic_suffix
    empty_df = create_documents_df(spark, [])
    assert collect_rows(ToxicityScorer.fit(empty_df).score(empty_df)) == []
