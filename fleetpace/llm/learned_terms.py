"""Learn words and stems associated with toxic texts, and match them in other texts.

The number of learned terms is unbounded, so they are kept in a DataFrame. For lookups, their hashes
are stored as sorted arrays in the shared directory (:mod:`fleetpace.llm.hash_arrays`).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetpace.llm.batches import get_string_buffers, mix64
from fleetpace.llm.hash_arrays import StoredHashArray, store_hash_arrays
from fleetpace.storage import checkpoint

NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Appended to the prefix entry that a lexicon stores alongside each term.
_PREFIX_MARKER = "?"
_TYPICAL_WORD_COUNT = 200
_WEIGHT_STEPS = 1 << 16


def extract_word_occurrences(examples_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``word`` in each ``text``, given ``toxic`` labels in [0, 1].

    Long texts are downweighted to count no more than a text of typical length. Weights are
    quantized so that sums are exact in any order. ``least`` and ``greatest`` hold the text's hash
    if it is toxic.
    """

    def quantize(weight: Column) -> Column:
        return F.rint(weight * _WEIGHT_STEPS) / _WEIGHT_STEPS

    words = F.array_distinct(
        F.array_remove(F.split(F.lower("text"), NON_LETTER_PATTERN), "")
    )
    toxic_text_hash = F.when(F.col("toxic") > 0.5, F.xxhash64("text")).alias("witness")
    weight = _TYPICAL_WORD_COUNT / F.greatest(
        F.size("words"), F.lit(_TYPICAL_WORD_COUNT)
    )
    weighted_df = examples_df.select(
        "toxic", toxic_text_hash, words.alias("words")
    ).select(
        "words",
        quantize(F.col("toxic") * weight).alias("toxic"),
        quantize(weight).alias("uses"),
        *(F.col("witness").alias(name) for name in ("least", "greatest")),
    )
    return weighted_df.withColumn("word", F.explode_outer("words")).drop("words")


def aggregate_word_counts(
    occurrences_df: DataFrame, group_col: str = "word"
) -> DataFrame:
    """Aggregate the output of :func:`extract_word_occurrences`, or merge existing counts."""
    sums = (F.sum(name).alias(name) for name in ("toxic", "uses"))
    hash_bounds = F.min("least").alias("least"), F.max("greatest").alias("greatest")
    return occurrences_df.groupBy(group_col).agg(*sums, *hash_bounds)


def select_predictive_terms(
    counts_df: DataFrame, *, min_share: float, min_evidence: float
) -> DataFrame:
    """Select words and stems with at least ``min_share`` of their occurrences in toxic texts.

    A stem is counted once per distinct matching word in a text. Terms must occur in at least two
    distinct toxic texts. Returns each ``term``, its smoothed ``precision``, and its ``evidence``:
    the log-likelihood ratio against the base rate over all terms, which must reach
    ``min_evidence``. A stem is dropped if a longer stem or word it matches has as much evidence.
    """
    toxic_count = F.col("toxic")
    total_count = F.col("uses")
    is_recurring = F.col("least") < F.col("greatest")
    # Ineligible words only contribute to the totals, so collapse them into a single empty term.
    word_term = F.when(is_recurring, F.col("word")).when(F.isnotnull("word"), "")
    terms_df = counts_df.withColumn(
        "term", F.explode(F.array(word_term, *_wildcard_stems(F.col("word"))))
    )
    totals = Observation()
    term_counts_df = aggregate_word_counts(
        terms_df.dropna(subset="term"), "term"
    ).observe(
        totals, F.sum(toxic_count).alias("toxic"), F.sum(total_count).alias("uses")
    )
    candidates_df = checkpoint(
        term_counts_df.filter(
            (F.col("term") != "")
            & is_recurring
            & (toxic_count >= min_share * total_count)
        )
    )
    base_rate = ((totals.get["toxic"] or 0) + 1) / ((totals.get["uses"] or 0) + 2)

    def compute_llr_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / total_count / expected_rate)
        ).otherwise(0)

    evidence = F.round(
        compute_llr_term(toxic_count, base_rate)
        + compute_llr_term(total_count - toxic_count, 1 - base_rate),
        6,
    )
    scored_df = candidates_df.filter(
        (toxic_count > base_rate * total_count) & (evidence >= min_evidence)
    ).select(
        "term",
        ((toxic_count + base_rate) / (total_count + 1)).alias("precision"),
        evidence.alias("evidence"),
    )
    stems = F.explode(
        F.array_except(
            F.array(_wildcard_stems(F.rtrim("term", F.lit("*")))), F.array("term")
        )
    )
    stems_df = scored_df.select(stems.alias("term"), "evidence")
    max_evidence_df = stems_df.groupBy("term").agg(F.max("evidence").alias("longer"))
    has_more_evidence = F.col("evidence") > F.coalesce("longer", F.lit(0.0))
    return (
        scored_df.join(max_evidence_df, "term", "left")
        .filter(has_more_evidence)
        .drop("longer")
    )


def store_lexicons(
    terms_df: DataFrame, lexicon_names: list[str], shard_entries: int
) -> dict[str, StoredHashArray]:
    """Store each ``term`` and its prefix in its ``lexicon``, which must be in ``lexicon_names``."""

    @F.arrow_udf("long")
    def hash_keys(keys: pa.Array) -> pa.Array:
        return pa.array(TermHashes(keys).of_words().view(np.int64))

    lexicon_index = (
        (F.array_position(F.lit(lexicon_names), F.col("lexicon")) - 1)
        .cast("int")
        .alias("array")
    )
    prefix = F.concat(F.substring("term", 1, STEM_LENGTHS[0]), F.lit(_PREFIX_MARKER))
    keys_df = terms_df.select(
        lexicon_index, F.explode(F.array("term", prefix)).alias("key")
    ).distinct()
    entries_df = keys_df.select(
        "array", hash_keys("key").alias("hash"), F.lit(1.0).alias("value")
    )
    return dict(
        zip(
            lexicon_names,
            store_hash_arrays(entries_df, len(lexicon_names), shard_entries),
        )
    )


def match_lexicons(
    words: pa.Array, lexicons: dict[str, StoredHashArray]
) -> dict[str, np.ndarray]:
    """Return a boolean mask per lexicon of the words that match it exactly or by stem.

    Only words that share a prefix with a stored term are hashed and looked up.
    """
    prefixes = pc.utf8_slice_codeunits(words, 0, STEM_LENGTHS[0]).dictionary_encode()
    prefix_keys = pc.binary_join_element_wise(
        prefixes.dictionary.cast(pa.string()), _PREFIX_MARKER, ""
    )
    hashes = TermHashes(prefix_keys)
    is_known_prefix = np.zeros(len(prefix_keys), bool)
    for lexicon in lexicons.values():
        is_known_prefix |= hashes.listed(lexicon)
    candidates = np.flatnonzero(is_known_prefix[prefixes.indices])
    hashes = TermHashes(words.take(candidates))
    masks = np.zeros((len(lexicons), len(words)), bool)
    for mask, lexicon in zip(masks, lexicons.values()):
        mask[candidates] = hashes.listed(lexicon)
    return dict(zip(lexicons, masks))


@dataclass(frozen=True)
class TermHashes:
    """Hashes of ``words`` and their wildcard stems.

    Each hash is the sum of one pseudorandom value per (position, byte) pair, so a single cumulative
    sum over all words also yields the hash of every prefix.
    """

    words: pa.Array

    def of_words(self) -> np.ndarray:
        """Return the hash of each full word."""
        _, offsets, prefix_sums = self._sums
        return np.diff(prefix_sums[offsets])

    def listed(self, lexicon: StoredHashArray) -> np.ndarray:
        """Return a boolean mask of the words that match ``lexicon`` exactly or by stem."""
        mask = np.zeros(len(self.words), bool)
        if lexicon.files:
            hashes, word_indices = self._sorted
            mask[word_indices[lexicon.get(hashes, 0.0) > 0]] = True
        return mask

    @cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = get_string_buffers(self.words)
        positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        return (
            data,
            offsets,
            np.cumsum(np.append(np.uint64(0), _hash_positioned_bytes(positions, data))),
        )

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """All word and stem hashes in ascending order, with the index of each source word."""
        data, offsets, prefix_sums = self._sums
        char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        char_offsets = np.searchsorted(char_starts, offsets)
        hashes = [self.of_words()]
        word_indices = [np.arange(len(self.words))]
        for length in STEM_LENGTHS:
            word_indices.append(np.flatnonzero(np.diff(char_offsets) >= length))
            start = offsets[word_indices[-1]]
            end = char_starts[char_offsets[word_indices[-1]] + length]
            hashes.append(
                prefix_sums[end]
                - prefix_sums[start]
                + _hash_positioned_bytes(end - start, ord("*"))
            )
        order = np.argsort(np.concatenate(hashes))
        return np.concatenate(hashes)[order], np.concatenate(word_indices)[order]


def _hash_positioned_bytes(
    positions: np.ndarray, values: np.ndarray | int
) -> np.ndarray:
    return mix64(((positions + 1) << 8 | values).view(np.uint64))


def _wildcard_stems(word: Column) -> list[Column]:
    """Return the wildcard stem for each stem length, or null where the word is too short."""
    return [
        F.when(
            F.length(word) >= length, F.concat(F.substring(word, 1, length), F.lit("*"))
        )
        for length in STEM_LENGTHS
    ]
