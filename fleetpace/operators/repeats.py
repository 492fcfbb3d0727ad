"""Bloom filter helpers for selecting a few rows of a wide table by key without a full shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.storage import checkpoint

# Maximum Bloom filter size in 64-bit words, regardless of table size.
_FILTER_WORDS = 1 << 21


def split_duplicate_candidates(
    df: DataFrame, *key: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` is definitely unique and possible duplicates.

    Only key hashes are shuffled. Duplicate hashes go into a bounded-size Bloom filter, which is
    broadcast. Beyond roughly 20 million duplicate keys, false positives put increasingly many
    unique rows in the second result. This affects performance but not correctness.
    """
    hashes = df.select(F.xxhash64(*key).alias("hash"))
    return _split_by_bloom_filter(
        df, F.xxhash64(*key), hashes.groupBy("hash").count().filter("count > 1")
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches on the columns of ``keys``.

    Use this before a selective join. Column types must match on both sides, and the comparison
    is null-safe. Uses the same Bloom filter as :func:`split_duplicate_candidates`.
    """
    key_hash = F.xxhash64(*keys.columns)
    return _split_by_bloom_filter(df, key_hash, keys.select(key_hash.alias("hash")))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Remove exact duplicate rows, using ``event_id`` to find duplicate candidates."""
    unique, candidates = split_duplicate_candidates(events, "event_id")
    return unique.union(candidates.distinct())


def _split_by_bloom_filter(
    df: DataFrame, key_hash: Column, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into misses and possible matches using a Bloom filter of ``wanted.hash``."""
    word_index, mask = _bloom_index_and_mask(F.col("hash"))
    bloom = checkpoint(
        wanted.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_set"))
    )

    word_index, mask = _bloom_index_and_mask(key_hash)
    probed = df.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    may_match = F.col("_set").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(cond).drop("_word", "_set") for cond in (~may_match, may_match)
    )


def _bloom_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a hash and the mask of its three bit positions."""
    shifts = (
        F.shiftrightunsigned(key_hash, n).bitwiseAND(63).cast("int")
        for n in (40, 46, 52)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return F.pmod(key_hash, _FILTER_WORDS), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
