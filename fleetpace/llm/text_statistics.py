"""Per-document text statistics for quality rules, computed over whole texts without a shuffle.

Words are delimited by ASCII whitespace. Each distinct word in a batch is analyzed once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.batches import (
    Words,
    factorize,
    lengths_to_offsets,
    text_chunk_slices,
)
from fleetpace.llm.columns import columns_except, text_or_empty
from fleetpace.llm.shipping import distribute_code

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
    "n_punctuation",
)

_CHUNK_BYTES = 1 << 20
_WINDOW_WORDS = 3


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each row's ``text``, overwriting any of the same name.

    * ``n_words``: words; ``word_chars``: code points in words.
    * ``n_symbols``: characters in ``#*$%&|<>``; ``n_punctuation``: all punctuation marks.
    * ``n_upper_words``: uppercase words; ``n_letterless_words``: words with no letters.
    * ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.

    All counts are 0 for a null or empty text, and exact for texts of any length. Duplicate rows
    get identical counts, and empty input gives empty output.
    """
    distribute_code(documents.sparkSession)

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def compute_stats(texts: pa.Array) -> pa.Array:
        chunk_stats = [
            _count(texts[rows]) for rows in text_chunk_slices(texts, _CHUNK_BYTES)
        ]
        columns = [
            np.concatenate([stats[name] for stats in chunk_stats])
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    row = F.struct(*columns_except(documents, *STATISTICS)).alias("row")
    return documents.select(row, compute_stats(text_or_empty()).alias("found")).select(
        "row.*", "found.*"
    )


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    vocabulary = words.vocabulary
    n_words = np.diff(words.bounds)
    vocabulary_stats = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": pc.count_substring_regex(vocabulary, "[#*$%&|<>]"),
        "n_punctuation": pc.count_substring_regex(vocabulary, r"\pP"),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_letterless_words": pc.invert(pc.match_substring_regex(vocabulary, r"\pL")),
    }
    per_word = {
        name: np.asarray(values)[words.codes]
        for name, values in vocabulary_stats.items()
    }
    # Scope word codes to their text so that repeats are only detected within a single text.
    scoped_codes = _factorize_pairs(
        np.repeat(np.arange(len(texts)), n_words), words.codes
    )
    per_word["n_repeat_words"] = _in_repeated_window(scoped_codes)
    counts = {
        name: np.diff(lengths_to_offsets(values)[words.bounds])
        for name, values in per_word.items()
    }
    return counts | {"n_words": n_words} | _count_lines(texts)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    row_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    is_first = _is_first_occurrence(
        _factorize_pairs(row_ids, factorize(lines.flatten().filter(has_word)))
    )
    row_ids_by_stat = {"n_lines": row_ids, "n_dup_lines": row_ids[~is_first]}
    return {
        name: np.bincount(ids, minlength=len(texts))
        for name, ids in row_ids_by_stat.items()
    }


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    ngram_codes = word_codes
    for offset in range(1, _WINDOW_WORDS):
        ngram_codes = _factorize_pairs(ngram_codes[:-1], word_codes[offset:])
    is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
    is_covered = np.zeros(len(word_codes), bool)
    for offset in range(_WINDOW_WORDS):
        is_covered[offset : offset + len(is_repeated)] |= is_repeated
    return is_covered


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return factorize(first.astype(np.int64) << 32 | second)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code. Codes must be numbered in order of appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
