"""Confirm a paragraph's predicted license family with order-sensitive template matching.

A long template is a passage from a standard header or license text, scored by the fraction of its
bigrams that appear in the paragraph in the same order. A short template is a grant: a grant phrase
followed by the family name within one clause, with no preceding negation.
"""

import re
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpace.llm.columns import typed_lit, let
from fleetpace.llm.license_notices import (
    CLAUSE_END_PATTERN,
    CREDIT_PATTERN,
    NEGATION_PATTERN,
    FAMILIES,
    STOP_WORDS,
    GRANT_PATTERN,
    RIGHTS_RESERVED_NOTICE,
)

GRANT = "grant"
HEADER = "header"
TERMS = "terms"
RESERVED = "reservation"

_NUMBER_PATTERN = r"(?<!cc)[0-9][0-9.]*"
_TEMPLATE_SCHEMA = "struct<kind: string, pairs: array<string>, needs_name: boolean>"
_MATCH_RULE_SCHEMA = f"struct<name: string, granted: string, denied: string, templates: array<{_TEMPLATE_SCHEMA}>>"


def tokenize_column(text: Column) -> Column:
    """Split text into lowercase tokens, normalizing "licence" to "license" and numbers to ``0``."""
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(
        F.regexp_replace(normalized, _NUMBER_PATTERN, "0"), F.lit(r"cc0|\p{L}+|0"), 0
    )


def tokenize_string(text: str) -> list[str]:
    """Tokenize a built-in license text; the Python counterpart of :func:`tokenize_column`."""
    return re.findall("cc0|[a-z]+|0", re.sub(_NUMBER_PATTERN, "0", text.lower()))


def extract_informative_ngrams(text: str) -> list[str]:
    """Return distinct unigrams, then bigrams, in order, skipping those made only of stop words."""
    ngrams = [*zip(tokenize_string(text)), *pairwise(tokenize_string(text))]
    return list(
        dict.fromkeys(
            " ".join(ngram) for ngram in ngrams if not STOP_WORDS >= set(ngram)
        )
    )


def build_match_rules() -> dict[str, dict]:
    """Build each family's name, grant and negated-grant patterns, and its long ``templates``."""
    rules = {}
    for family, spec in FAMILIES.items():
        name_pattern = f" (?:{spec.pattern}) (?!compatible )"
        prefix_pattern = (
            f"{GRANT_PATTERN}|{CREDIT_PATTERN}"
            if family.startswith("CC-")
            else GRANT_PATTERN
        )
        granted_pattern = rf"(?: (?:{prefix_pattern})(?: \S+){{0,10}}{name_pattern}|{name_pattern}(?:\S+ ){{0,3}}licensed )"
        denied_pattern = rf" (?:{NEGATION_PATTERN})(?: \S+){{0,3}}(?:{granted_pattern}|{name_pattern})"
        passages = [(HEADER, text) for text in spec.headers] + [
            (TERMS, text) for text in spec.terms
        ]
        passages += (
            [(RESERVED, RIGHTS_RESERVED_NOTICE[1])]
            if family == RIGHTS_RESERVED_NOTICE[0]
            else []
        )
        templates = [
            {
                "kind": kind,
                "pairs": [
                    ngram for ngram in extract_informative_ngrams(text) if " " in ngram
                ],
                "needs_name": bool(
                    re.search(name_pattern, f" {' '.join(tokenize_string(text))} ")
                ),
            }
            for kind, text in passages
        ]
        rules[family] = {
            "name": name_pattern,
            "granted": granted_pattern,
            "denied": denied_pattern,
            "templates": templates,
        }
    return rules


def find_best_template(
    paragraph: Column, ngrams: Column, family: Column, min_match: float
) -> Column:
    """Return the family's best template match for a paragraph and its ordered ``ngrams``.

    The result is a struct of ``confirmed``, ``evidence`` (the number of matched bigrams),
    ``template_match`` (the fraction matched) and ``kind``. A template containing the family name
    matches only if the paragraph contains it too, since related licenses differ in little else.
    """

    def build_result(matched: Column, total: Column | int, kind: Column) -> Column:
        values = (matched / total >= min_match), matched, matched / total, kind
        field_names = "confirmed", "evidence", "template_match", "kind"
        return F.struct(
            *(value.alias(name) for value, name in zip(values, field_names))
        )

    def select_best_match(rule: Column) -> Column:
        def is_grant_clause(clause: Column) -> Column:
            return F.rlike(clause, rule.granted) & ~F.rlike(clause, rule.denied)

        def score_template(template: Column) -> Column:
            is_eligible = ~template.needs_name | F.rlike(
                _normalize_and_pad(paragraph), rule["name"]
            )
            matched = F.when(
                is_eligible, _lcs_length(ngrams, template.pairs)
            ).otherwise(0)
            return let(
                matched,
                lambda n: build_result(n, F.size(template.pairs), template.kind),
            )

        is_granted = F.exists(
            F.transform(F.split(paragraph, CLAUSE_END_PATTERN), _normalize_and_pad),
            is_grant_clause,
        )
        grant_result = let(
            is_granted.cast("int"),
            lambda matched: build_result(matched, 1, F.lit(GRANT)),
        )
        return F.array_max(
            F.array_append(F.transform(rule.templates, score_template), grant_result)
        )

    return let(
        typed_lit(build_match_rules(), f"map<string, {_MATCH_RULE_SCHEMA}>")[family],
        select_best_match,
    )


def _normalize_and_pad(text: Column) -> Column:
    return F.concat_ws(" ", F.lit(""), tokenize_column(text), F.lit(""))


def _lcs_length(items: Column, template: Column) -> Column:
    """Compute the length of the longest common subsequence using patience sorting.

    ``template`` must not contain duplicates. ``tails[k]`` is the earliest template position at
    which a common subsequence of length ``k + 1`` can end.
    """

    def update_tails(tails: Column, position: Column) -> Column:
        suffix = F.slice(
            F.filter(tails, lambda tail: tail >= position), 2, F.size(tails)
        )
        return F.concat(
            F.filter(tails, lambda tail: tail < position), F.array(position), suffix
        )

    positions = F.array_remove(
        F.transform(items, lambda item: F.array_position(template, item)), 0
    )
    return F.size(F.aggregate(positions, F.array().cast("array<long>"), update_tails))
