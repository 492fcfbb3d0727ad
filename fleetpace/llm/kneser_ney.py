"""Character 4-gram language models with interpolated Kneser-Ney smoothing.

A 4-gram is four UTF-16 code units packed into one integer, with the last in the lowest bits. A mask
therefore drops its first character, and a right shift gives its context. See Chen and Goodman,
"An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetpace.llm.batches import mix64
from fleetpace.llm.hash_arrays import HashArray, StoredHashArray

ORDER = 4
UNIT_BITS = 16

_SPACE = ord(" ")


def build_normalization_table() -> np.ndarray:
    """Build a table mapping every code unit except letters, marks and surrogates to a space."""
    categories = (unicodedata.category(chr(unit)) for unit in range(1 << UNIT_BITS))
    keep_mask = [category[0] in "LM" or category == "Cs" for category in categories]
    return np.where(keep_mask, np.arange(1 << UNIT_BITS), _SPACE).astype(np.uint16)


def extract_char_ngrams(
    texts: pa.Array, norm_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-gram ending at each character, and the offsets delimiting each text's 4-grams.

    Texts are normalised to lowercase words, each followed by a single space.
    """
    encoded = [
        f"{text} ".encode("utf-16-le") for text in pc.utf8_lower(texts).to_pylist()
    ]
    padding = (" " * (ORDER - 1)).encode("utf-16-le")
    units = norm_table[np.frombuffer(padding.join([b"", *encoded]), "<u2")]
    starts = np.cumsum([0, *(len(padding + text) // 2 for text in encoded[:-1])])

    is_letter = units != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    counts = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    is_target = keep_mask.copy()
    keep_mask[starts[:, None] + np.arange(ORDER - 1)] = True
    units = units[keep_mask]
    is_target = is_target[keep_mask]
    ngrams = np.ndarray(
        max(0, len(units) - ORDER + 1), ">u8", units.astype(">u2"), strides=2
    )
    return ngrams.astype(np.uint64)[is_target[ORDER - 1 :]], np.append(
        0, np.cumsum(counts)
    )


@dataclass(frozen=True)
class KneserNey:
    """One language's discounted n-gram probabilities and backoff weights, per order from 1."""

    shares: list[HashArray | StoredHashArray]
    remainders: list[HashArray | StoredHashArray]


def cross_entropies(
    models: list[KneserNey], ngrams: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return bits per character for each text (rows) and model (columns); 0 for empty texts."""
    encoded = pa.array(ngrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.intp)
    lookups = [
        [
            np.unique(mix64(keys), return_inverse=True)
            for keys in (suffix, suffix >> UNIT_BITS)
        ]
        for suffix in (_ngram_suffix(distinct, order) for order in range(1, ORDER + 1))
    ]

    entropies = np.zeros((len(bounds) - 1, len(models)))
    lengths = np.diff(bounds)
    nonempty = np.flatnonzero(lengths)
    for column, model in enumerate(models):
        probs = np.full(len(distinct), 2.0**-UNIT_BITS)
        for order, ((suffixes, suffix_idx), (contexts, context_idx)) in enumerate(
            lookups
        ):
            probs *= model.remainders[order].get(contexts, 1.0)[context_idx]
            probs += model.shares[order].get(suffixes, 0.0)[suffix_idx]
        bits = -np.log2(probs)
        entropies[nonempty, column] = (
            np.add.reduceat(bits[codes], bounds[nonempty]) / lengths[nonempty]
        )
    return entropies


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << UNIT_BITS * length) - 1)
