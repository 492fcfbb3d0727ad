"""Language models are normalized distributions and identify the language of held-out texts."""

from collections import Counter
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from fleetpace.llm.batches import mix64
from fleetpace.llm.hash_arrays import HashArray
from fleetpace.llm.kneser_ney import (
    KneserNey,
    extract_char_ngrams,
    cross_entropies,
    build_normalization_table,
)
from fleetpace.llm.language import LanguageIdentifier
from fleetpace.llm.queries import document_languages
from tests.compare import physical_plan, collect_rows
from tests.llm.corpus import (
    generate_text,
    sample_rows,
    create_documents_df,
    with_extra_columns,
)
from tests.rows import create_df

FOLDING_TABLE = build_normalization_table()


def fit_local_model(*train_texts: str) -> KneserNey:
    """Fit a Kneser-Ney model on the given texts in memory, without Spark."""
    ngrams, counts = np.unique(
        extract_char_ngrams(pa.array(train_texts), FOLDING_TABLE)[0], return_counts=True
    )
    discounted_probs, backoff_weights = [], []
    for lower_order in (3, 2, 1, 0):
        n1 = np.sum(counts == 1) + 1
        n2 = np.sum(counts == 2) + 1
        discount = n1 / (n1 + 2 * n2)
        contexts, context_idx = np.unique(ngrams >> 16, return_inverse=True)
        totals = np.bincount(context_idx, counts)
        num_successors = np.bincount(context_idx)
        discounted_probs.insert(
            0, HashArray.of(mix64(ngrams), (counts - discount) / totals[context_idx])
        )
        backoff_weights.insert(
            0, HashArray.of(mix64(contexts), discount * num_successors / totals)
        )
        ngrams, counts = np.unique(
            ngrams % np.uint64(1 << 16 * lower_order), return_counts=True
        )
    return KneserNey(discounted_probs, backoff_weights)


def four_grams(text: str) -> list[str]:
    return [f"   {text} "[i : i + 4] for i in range(len(text) + 1)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(freq) + 1 for freq in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [(generate_text(seed, 40, "aa"), "aa") for seed in range(400)]
    rows += [(generate_text(seed, 40, "bb"), "bb") for seed in range(100)]
    rows += [(generate_text(1, 40, "cc"), None), (None, "dd"), ("123", "ee")]
    return LanguageIdentifier.fit(create_df(spark, rows, "text string, lang string"))


def test_cross_entropy_matches_reference_formula():
    train_text = generate_text(1, 60, "bb")
    test_text = f"{generate_text(2, 6, 'bb')} qж"
    probs = [
        reference_probability(Counter(four_grams(train_text)), ngram)
        for ngram in four_grams(test_text)
    ]
    noisy = pa.array(["", f" 1. {test_text.upper().replace(' ', ', ')}!", "?"])
    actual = cross_entropies(
        [fit_local_model(train_text)], *extract_char_ngrams(noisy, FOLDING_TABLE)
    )
    assert actual[:, 0] == pytest.approx(
        [0, -sum(map(log2, probs)) / len(probs), 0], rel=1e-5
    )


@pytest.mark.parametrize("context", ["kal", " zz", "zka"])
def test_next_character_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(f"{context}\0".encode("utf-16-be")) + np.arange(
        2**16, dtype=np.uint64
    )
    entropies = cross_entropies(
        [fit_local_model(generate_text(1, 500))], ngrams, np.arange(2**16 + 1)
    )
    assert (2**-entropies).sum() == pytest.approx(1, abs=1e-5)


def test_job_is_accurate_and_matches_local_models(spark, sample_dir):
    rows = sorted(sample_rows(sample_dir, "documents", "doc_id", "text", "lang"))
    true_labels = {doc_id: lang for doc_id, _, lang in rows}
    result = document_languages(spark, sample_dir).toPandas().sort_values("doc_id")
    held_out = result[result.held_out]
    assert len(result) == len(true_labels) and 0.2 < len(held_out) / len(result) < 0.3
    assert (held_out.lang_pred == held_out.doc_id.map(true_labels)).mean() > 0.98
    assert held_out.rejected.mean() < 0.01 and held_out.score.median() > 0.9

    train_rows = [row[1:] for row in rows if crc32(str(row[0]).encode()) % 4 != 2]
    languages = sorted(set(true_labels.values()))
    models = [
        fit_local_model(*(text for text, label in train_rows if label == lang))
        for lang in languages
    ]
    entropies = cross_entropies(
        models, *extract_char_ngrams(pa.array(row[1] for row in rows), FOLDING_TABLE)
    )
    assert result.lang_pred.tolist() == [
        languages[best] for best in entropies.argmin(axis=1)
    ]
    assert result.cross_entropy.tolist() == pytest.approx(
        entropies.min(axis=1), rel=1e-9
    )


def test_rejects_unknown_languages_but_accepts_foreign_quotations(spark, identifier):
    mixed_text = f"{generate_text(900, 80, 'bb')} {generate_text(901, 20, 'aa')}"
    test_texts = [
        generate_text(900, 30),
        mixed_text,
        generate_text(900, 30, "cc"),
        "xqj wvx qqy jxw yyq",
    ]
    predictions = (
        identifier.identify(create_documents_df(spark, enumerate(test_texts)))
        .toPandas()
        .sort_values("doc_id")
    )
    assert predictions.lang_pred.tolist()[:2] == ["aa", "bb"]
    assert predictions.rejected.tolist() == [False, False, True, True]


def test_model_with_over_a_million_ngrams_is_not_truncated(spark):
    # Synthetic data: random ideographs, so that nearly every 4-gram occurs once.
    code_points = np.random.default_rng(0).integers(0x4E00, 0x4E50, (111, 10_000))
    *train_texts, held_out = ("".join(map(chr, row)) for row in code_points)
    test_texts = [train_texts[0], held_out]
    local_model = fit_local_model(*train_texts)
    expected = cross_entropies(
        [local_model], *extract_char_ngrams(pa.array(test_texts), FOLDING_TABLE)
    )

    train_df = create_df(
        spark, [(text, "zz") for text in train_texts], "text string, lang string"
    )
    predictions = LanguageIdentifier.fit(train_df).identify(
        create_documents_df(spark, enumerate(test_texts))
    )
    actual = predictions.toPandas().sort_values("doc_id").cross_entropy.tolist()
    assert len(
        local_model.shares[-1].hashes
    ) > 1_000_000 and "Exchange" not in physical_plan(predictions)
    assert actual == pytest.approx(expected[:, 0], rel=1e-9)


def test_predictions_are_independent_of_shard_size(spark, as_if_large):
    rows = [
        (generate_text(seed, 30, lang), lang)
        for seed, lang in enumerate(["aa", "aa", "bb"] * 40)
    ]
    train_df = create_df(
        spark, [*rows, ("한국어 낱말 𐐨𐐩𐐪", "cc")], "text string, lang string"
    )
    test_texts = [None, "", "12 + 3", "한국어 𐐨𐐩", *["Kalomi!"] * 2]
    test_texts += [generate_text(900, 30, lang) for lang in ("aa", "bb", "cc")]
    documents = with_extra_columns(
        create_documents_df(spark, [(None, text) for text in test_texts]),
        "key",
        "row",
        "score",
    )

    single_shard, multi_shard = (
        LanguageIdentifier.fit(train_df, shard_entries=n) for n in (10**6, 40)
    )
    assert (
        len(single_shard.models[0].shares[-1].files) == 1
        and len(multi_shard.models[0].shares[-1].files) > 9
    )
    assert multi_shard.curves == pytest.approx(single_shard.curves)
    expected, actual = (
        sorted(collect_rows(model.identify(documents)), key=str)
        for model in (single_shard, multi_shard)
    )
    assert len(actual) == len(test_texts) and actual == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_edge_case_rows(spark, identifier):
    mostly_bb_text = (
        f"{generate_text(1, 20_000, 'aa')} {generate_text(1, 300_000, 'bb')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (None, mostly_bb_text),
        *[(4, "Kalomi!")] * 2,
    ]
    predictions = identifier.identify(
        with_extra_columns(create_documents_df(spark, rows), "score", "row", "verdict")
    )
    actual = collect_rows(
        predictions.select("lang_pred", "rejected", predictions.score > 0, "row")
    )
    assert identifier.languages == ["aa", "bb"]
    assert actual[:3] == [("und", True, False, "row")] * 3
    assert actual[3:] == [("bb", False, True, "row"), *[("aa", False, True, "row")] * 2]
    assert collect_rows(identifier.identify(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("labels, predicted", [([], "und"), (["y", "x"], "x")])
def test_empty_training_set_and_tie_breaking(spark, labels, predicted):
    train_df = create_df(
        spark, [("same text", label) for label in labels], "text string, lang string"
    )
    predictions = LanguageIdentifier.fit(train_df).identify(
        create_documents_df(spark, [(1, "same text")])
    )
    assert predictions.first().lang_pred == predicted
