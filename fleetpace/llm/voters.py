"""Labelling functions for toxicity: lexicons and patterns that each vote toxic or abstain."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetpace.llm.batches import Words, text_chunk_slices
from fleetpace.llm.columns import text_or_empty
from fleetpace.llm.hash_arrays import StoredHashArray
from fleetpace.llm.learned_terms import NON_LETTER_PATTERN, match_lexicons
from fleetpace.llm.shipping import broadcast_model

# Common abusive English words. A trailing * matches any suffix.
LEXICONS = {
    "insults": "idiot* moron* imbecil* cretin* stupid* dumb dimwit* fool fools loser losers jerk"
    " clown clowns freak creep",
    "contempt": "scum* trash garbage filth* vermin parasite* subhuman degenerate* pathetic"
    " worthless disgusting repulsive vile",
    "profanity": "fuck* motherfuck* shit shitty bullshit asshole* bastard* bitch* dickhead*"
    " wanker*",
}

# RE2 patterns for abusive phrases and writing styles.
PATTERNS = {
    "attack": r"(?i)\byou(?:'re| are)? (?:\w+ ){0,2}(?:idiot|moron|stupid|ugly|useless|suck)",
    "threat": r"(?i)\b(?:will|'ll|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    "masking": r"(?i)\b(?:f|sh?|b)[*#@$]{1,4}(?:c?k|t|t?ch)",
    "shouting": r"[A-Z]{3}!* [A-Z]{2,}!* [A-Z]{3}",
    "exclaiming": r"![!?]",
}

_CHUNK_BYTES = 8 << 20
_DENSITY_THRESHOLD = 0.005

Lexicon = Iterable[str] | StoredHashArray


@dataclass(frozen=True)
class Voters:
    """Named ``lexicons`` of lowercase words and wildcard stems, and named regex ``patterns``.

    A learned lexicon can be arbitrarily large and is represented by its stored term hashes.
    """

    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    @classmethod
    def english(cls) -> "Voters":
        """Create voters from the built-in English lexicons and patterns."""
        return cls({name: terms.split() for name, terms in LEXICONS.items()}, PATTERNS)

    def plus(self, lexicons: Mapping[str, Lexicon]) -> "Voters":
        """Return a copy with ``lexicons`` added."""
        return Voters({**self.lexicons, **lexicons}, self.patterns)

    def evidence(self, spark: SparkSession) -> Column:
        """Compute match statistics over the full ``text`` for :meth:`votes` and :meth:`features`.

        The array holds the word count, total and distinct hits per lexicon, and a match flag per
        pattern. Words are matched as runs of letters, so punctuation doesn't prevent a match.
        """
        voters_bc = broadcast_model(spark, self)

        @F.arrow_udf("array<long>")
        def extract_evidence(texts: pa.Array) -> pa.Array:
            parts = [
                voters_bc.value._gather(texts[chunk])
                for chunk in text_chunk_slices(texts, _CHUNK_BYTES)
            ]
            return pa.array(list(np.concatenate(parts)), pa.list_(pa.int64()))

        return extract_evidence(text_or_empty())

    def votes(self, evidence: Column) -> dict[str, Column]:
        """Map each voter's name to a boolean column that is true when it votes toxic."""
        votes = {}
        for name, hits, n_distinct in self._hits(evidence):
            votes[f"any {name}"] = hits > 0
            votes[f"dense {name}"] = (n_distinct > 1) & (
                hits >= _DENSITY_THRESHOLD * evidence[0]
            )
        return votes | {name: matched > 0 for name, matched in self._matches(evidence)}

    def features(self, evidence: Column) -> list[tuple[str, Column]]:
        """Return features for a linear classifier, each paired with its lexicon or pattern name."""
        features = [
            (name, matched.cast("double")) for name, matched in self._matches(evidence)
        ]
        for name, hits, n_distinct in self._hits(evidence):
            # Smooth the word count so that one hit in a very short text isn't overweighted.
            density = F.least(hits / (evidence[0] + 50) / _DENSITY_THRESHOLD, F.lit(4))
            lexicon_features = F.signum(hits), F.log1p(n_distinct), F.log1p(density)
            features += [(name, feature) for feature in lexicon_features]
        return features

    def _hits(self, evidence: Column) -> list[tuple[str, Column, Column]]:
        indexed_names = enumerate(self.lexicons)
        return [
            (name, evidence[2 * i + 1], evidence[2 * i + 2])
            for i, name in indexed_names
        ]

    def _matches(self, evidence: Column) -> list[tuple[str, Column]]:
        indexed_names = enumerate(self.patterns, 1 + 2 * len(self.lexicons))
        return [(name, evidence[i]) for i, name in indexed_names]

    def _gather(self, texts: pa.Array) -> np.ndarray:
        tokens = Words.of(texts)
        parts = pc.split_pattern_regex(
            pc.utf8_lower(tokens.vocabulary), NON_LETTER_PATTERN
        )
        words = parts.flatten().dictionary_encode()
        lexicons = self.lexicons.items()
        stored = {
            name: terms
            for name, terms in lexicons
            if isinstance(terms, StoredHashArray)
        }
        learned_masks = match_lexicons(words.dictionary, stored)
        lexicon_masks = [
            (
                learned_masks[name]
                if name in stored
                else _match_terms(words.dictionary, terms)
            )
            for name, terms in lexicons
        ]

        has_match = np.zeros(len(tokens.vocabulary), bool)
        for in_lexicon in lexicon_masks:
            has_match[
                pc.list_parent_indices(parts).filter(in_lexicon[words.indices])
            ] = True
        positions = np.flatnonzero(has_match[tokens.codes])
        matched = (
            type(parts)
            .from_arrays(parts.offsets, words.indices)
            .take(tokens.codes[positions])
        )
        word_idx = matched.flatten().to_numpy()
        doc_idx = np.searchsorted(tokens.bounds[1:], positions, "right")[
            pc.list_parent_indices(matched)
        ]

        columns = [np.diff(tokens.bounds)]
        for in_lexicon in lexicon_masks:
            hits = (doc_idx << 32 | word_idx)[in_lexicon[word_idx]]
            for hit_keys in (hits, np.unique(hits)):
                columns.append(np.bincount(hit_keys >> 32, minlength=len(texts)))
        columns += [
            pc.match_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(columns)


def _match_terms(words: pa.Array, terms: Iterable[str]) -> np.ndarray:
    """Return a mask of the words that match one of ``terms`` exactly or by wildcard prefix."""
    stems = [term[:-1] for term in terms if term.endswith("*")]
    is_match = pc.is_in(words, pa.array(terms, words.type))
    for length in set(map(len, stems)):
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        is_match = pc.or_(is_match, pc.is_in(prefixes, pa.array(stems, words.type)))
    return is_match.to_numpy(zero_copy_only=False)
