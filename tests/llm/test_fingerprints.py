"""Fingerprints are built from terms in the IDF band when a text has enough of them."""

import math
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetpace.llm.fingerprints import (
    with_fingerprint,
    build_idf_lexicon,
    estimate_similarity,
)
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    replace_words,
    generate_text,
    sample_rows,
    create_documents_df,
    with_extra_columns,
    xxhash64,
)
from tests.rows import create_df

TERMS = [f"term{i}" for i in range(3000)]


def murmur3(value: int) -> int:
    """Compute Spark's ``hash`` of a long."""

    def rotate_left(word: int, bits: int) -> int:
        return (word % 2**32 * (2**32 + 1) >> 32 - bits) % 2**32

    state = 42
    for half in (value, value >> 32):
        state = (
            rotate_left(state ^ rotate_left(half * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    state = (state ^ 8) % 2**32
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def reference_signatures(
    text: str, band_terms: set, common_terms: set, ladders: int
) -> str:
    def sorted_hashes(words: set) -> list[int]:
        return sorted(xxhash64(word.encode()) for word in words)

    def compute_signature(hashes: list[int], *salt: bytes) -> str:
        return f"{xxhash64(*salt, *(struct.pack('<q', h) for h in hashes)) % 2**64:X}"

    def iter_subset_signatures(words: set):
        for ladder in range(ladders):
            hashes = sorted_hashes(words)
            for salt in range(10 * ladder + 1, 10 * ladder + 10):
                if hashes := [h for h in hashes if murmur3(h ^ salt - 1) % 4 == 0]:
                    yield compute_signature(hashes, struct.pack("<i", salt))

    terms = set(re.findall(r"[^\W_]+", text.lower()))
    in_band = terms & band_terms
    min_terms = max(3, len(terms) / 5)
    selected = next(
        (
            subset
            for subset in (in_band, terms - common_terms)
            if len(subset) >= min_terms
        ),
        terms,
    )
    signatures = [
        (
            compute_signature(sorted_hashes(selected))
            if terms
            else f"{xxhash64(text.encode()) % 2**64:X}"
        )
    ]
    if len(in_band) >= min_terms:
        signatures += iter_subset_signatures(in_band)
    if len(in_band) < max(3, len(terms) / 3) or len(in_band) <= len(
        terms & common_terms
    ):
        signatures += (f"00{signature}" for signature in iter_subset_signatures(terms))
    return " ".join(signatures)


@pytest.fixture(scope="module")
def lexicon(spark):
    """Build a lexicon with ``TERMS`` in band; ``filler`` is too common and ``typo`` too rare."""
    corpus = [f"filler {' '.join(TERMS)}"] * 3 + ["filler typo"] + ["filler"] * 36
    distinct_rows = [
        (doc_id, text + "." * doc_id) for doc_id, text in enumerate(corpus)
    ]
    return build_idf_lexicon(
        create_documents_df(spark, distinct_rows), max_idf=math.log(20)
    )


def test_lexicon_and_signatures_match_reference(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    terms_by_id = {
        doc_id: set(re.findall(r"[^\W_]+", text.lower())) for doc_id, text in rows
    }
    terms_by_text = {text: terms_by_id[doc_id] for doc_id, text in rows}
    doc_freqs = Counter(term for terms in terms_by_text.values() for term in terms)
    num_docs = len(terms_by_text)
    band_terms = {
        term
        for term, count in doc_freqs.items()
        if num_docs / 200 <= count <= num_docs / 10
    }

    lexicon_df = build_idf_lexicon(
        create_documents_df(spark, rows), max_idf=math.log(200)
    )
    expected_hashes = create_df(spark, zip(band_terms), "term string").select(
        F.xxhash64("term")
    )
    assert_same_rows(
        lexicon_df.where("in_band").select("term"), collect_rows(expected_hashes)
    )
    common_terms = {term for term, count in doc_freqs.items() if count > num_docs / 10}
    rows += [
        (-1, "?!"),
        (-2, "the of"),
        (-3, f"{generate_text(1, 40, 'cc')} the {min(band_terms)}"),
    ]
    expected = [
        (doc_id, reference_signatures(text, band_terms, common_terms, ladders=3))
        for doc_id, text in rows
    ]
    assert_same_rows(
        with_fingerprint(create_documents_df(spark, rows), lexicon_df, ladders=3),
        expected,
    )


def test_out_of_vocabulary_texts_fall_back_to_rare_terms(spark, lexicon):
    oov_text = f"{generate_text(1, 60, 'cc')} term555"
    others = [
        f"{generate_text(2, 60, 'bb')} term555",
        "term555",
        replace_words(oov_text, 9),
        f"{oov_text} filler",
    ]
    fingerprints = with_fingerprint(
        create_documents_df(spark, enumerate([oov_text, *others])), lexicon
    )
    similarity = estimate_similarity(
        F.col("fingerprint"), F.lit(dict(collect_rows(fingerprints))[0])
    )
    estimates = [
        value
        for _, value in sorted(collect_rows(fingerprints.select("doc_id", similarity)))
    ]
    unrelated, single_term, near_duplicate, padded = estimates[1:]
    assert max(unrelated, single_term) < 0.1 and near_duplicate > 0.85 and padded == 1


def test_fingerprint_ignores_order_case_repeats_and_out_of_band_terms(spark, lexicon):
    rows = [
        (1, "term1 term2 term3"),
        (2, "TERM3, filler typo term2; term1 term1!"),
        (3, "term1"),
    ]
    fingerprints = with_fingerprint(create_documents_df(spark, rows), lexicon)
    first, second, third = (
        fingerprint for _, fingerprint in sorted(collect_rows(fingerprints))
    )
    assert first == second != third
    assert not re.search("Python|Arrow|Pandas", physical_plan(fingerprints))


def test_similarity_approximates_jaccard_at_any_length(spark, lexicon):
    cases = [
        (size, jaccard) for size in (20, 200, 2000) for jaccard in (0, 0.2, 0.5, 0.9, 1)
    ]
    rows = [
        (2 * case_idx + side, " ".join(terms))
        for case_idx, (size, jaccard) in enumerate(cases)
        for offset in [round(size * (1 - jaccard) / 2)]
        for side, terms in enumerate((TERMS[: size - offset], TERMS[offset:size]))
    ]
    fingerprints = with_fingerprint(
        create_documents_df(spark, rows), lexicon, ladders=200
    )
    similarity = estimate_similarity(
        F.min("fingerprint"), F.max("fingerprint"), ladders=200
    )
    estimates = sorted(
        collect_rows(fingerprints.groupBy(F.floor(F.col("doc_id") / 2)).agg(similarity))
    )
    assert [value for _, value in estimates] == pytest.approx(
        [jaccard for _, jaccard in cases], abs=0.1
    )


def test_exact_duplicates_do_not_change_lexicon(spark):
    rows = [(doc_id, generate_text(doc_id, 90)) for doc_id in range(100)]
    with_duplicates = build_idf_lexicon(
        create_documents_df(spark, rows + rows[:1] * 49 + rows[1:9] * 2)
    )
    assert_same_rows(
        with_duplicates,
        collect_rows(build_idf_lexicon(create_documents_df(spark, rows))),
    )


def test_near_duplicates_match_when_they_are_a_third_of_the_corpus(spark):
    original = generate_text(1000, 90)
    unrelated = [generate_text(seed, 90) for seed in range(120)]
    near_duplicates = [
        replace_words(original, i, mark=f"changed{i}") for i in range(59)
    ]
    rewritten = " ".join(original.split()[:60] + unrelated[0].split()[:30])
    documents = create_documents_df(
        spark, enumerate([original, *near_duplicates, rewritten, *unrelated])
    )
    lexicon_df = build_idf_lexicon(documents)

    def score_against_original(**kwargs) -> list[float]:
        fingerprints = with_fingerprint(documents, lexicon_df, **kwargs)
        similarity = estimate_similarity(
            F.col("fingerprint"), F.lit(dict(collect_rows(fingerprints))[0]), **kwargs
        )
        return [
            value
            for _, value in sorted(
                collect_rows(fingerprints.select("doc_id", similarity))
            )
        ]

    estimates = score_against_original()
    assert (
        min(estimates[1:60]) > 0.85 > estimates[60] > 0.3 and max(estimates[61:]) < 0.2
    )
    assert score_against_original(ladders=200)[60] == pytest.approx(0.5, abs=0.1)


def test_edge_case_rows(spark, lexicon):
    long_text = generate_text(1, 300_000)
    rows = [(1, None), (2, ""), (3, "typo"), (4, "filler"), (5, "term1"), (5, "term1")]
    rows += [(None, f"{long_text} term1"), (6, long_text)]
    fingerprints = with_fingerprint(
        with_extra_columns(
            create_documents_df(spark, rows), "terms", "fingerprint", "key0"
        ),
        lexicon,
    )
    assert fingerprints.columns == [
        "doc_id",
        "terms",
        "key0",
        "odd.`name",
        "fingerprint",
    ]
    actual = collect_rows(fingerprints)
    by_id = {row[0]: row[-1] for row in actual}
    assert len(actual) == 7 and {row[1:3] for row in actual} == {("terms", "key0")}
    assert (
        by_id[1] == by_id[2]
        and len({fingerprint.split()[0] for fingerprint in by_id.values()}) == 6
    )


def test_fingerprinting_does_not_explode_terms(spark, lexicon, as_if_large):
    plan = physical_plan(
        with_fingerprint(create_documents_df(spark, [(1, " ".join(TERMS))]), lexicon)
    )
    assert "binarySearch" in plan and not re.search(
        "posexplode|Join|collect_set|from_json", plan
    )


@pytest.mark.parametrize("kept", ["true", "in_band", "not in_band", "false"])
def test_joined_and_inlined_lexicons_give_same_fingerprints(spark, lexicon, kept):
    mixed = f"filler typo {' '.join(TERMS[::7])} {generate_text(1, 40)}"
    rows = [
        (1, None),
        (1, ""),
        (2, "?!"),
        (3, mixed),
        (3, mixed),
        (3, "filler"),
        (None, mixed),
    ]
    rows += [
        (None, mixed),
        (None, None),
        (4, " ".join(TERMS)),
        (5, generate_text(2, 60, "cc")),
    ]
    documents = with_extra_columns(create_documents_df(spark, rows), "band", "whole")
    filtered_lexicon = lexicon.where(kept)
    joined = collect_rows(with_fingerprint(documents, filtered_lexicon, max_inline=-1))
    assert len(joined) == 8
    assert_same_rows(with_fingerprint(documents, filtered_lexicon), joined)


def test_empty_input(spark):
    assert (
        collect_rows(
            with_fingerprint(
                create_documents_df(spark, []),
                build_idf_lexicon(create_documents_df(spark, [])),
            )
        )
        == []
    )
