"""String similarity self-join for edit distances up to two, without comparing all pairs.

Each string is split into segments. Two edits affect at most two segments, leaving the rest
unchanged and shifted by at most two positions. Strings are compared only if they share a signature
formed by masking two segments (based on Li et al., "Pass-Join", 2011). In large signature buckets,
such as those of numbered names, the masked segments must also match after deleting up to two
characters. Every true pair meets both conditions, so there are no false negatives.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.operators.joins import broadcast_if_small

MAX_EDITS = 2

_SEGMENTS = 5
# Length changes two edits can make to the two masked segments without shortening the string.
_SEGMENT_LENGTH_DELTAS = (
    (0, 0),
    (1, -1),
    (-1, 1),
    (1, 0),
    (0, 1),
    (1, 1),
    (2, 0),
    (0, 2),
)


def find_similar_pairs(
    texts: DataFrame, by: str, text_col: str, skew_threshold: int = 32
) -> DataFrame:
    """Find pairs of strings with an edit distance of one or two within each ``by`` group.

    Returns ``by``, ``text_a``, ``text_b`` (the greater string) and ``edits`` in code points. The
    input must be distinct and is read three times. ``skew_threshold`` only affects performance.
    """
    texts = texts.select(by, text_col).toDF("_group", "_text")
    index = _build_signatures(texts, _SEGMENT_LENGTH_DELTAS[:1])
    probes = _build_signatures(texts, _SEGMENT_LENGTH_DELTAS)
    hot_signatures = broadcast_if_small(
        index.groupBy("_signature").count().filter(F.col("count") > skew_threshold)
    )
    shorter = _build_join_keys(index, hot_signatures).toDF(by, "_key", "_shorter")
    longer = _build_join_keys(probes, hot_signatures).toDF(by, "_key", "_longer")
    return (
        longer.join(shorter, [by, "_key"])
        .filter(F.col("_shorter") != F.col("_longer"))
        .select(
            by,
            F.least("_shorter", "_longer").alias("text_a"),
            F.greatest("_shorter", "_longer").alias("text_b"),
            F.levenshtein("_shorter", "_longer", MAX_EDITS).alias("edits"),
        )
        .filter(F.col("edits") > 0)
        .distinct()
    )


def _build_signatures(
    texts: DataFrame, length_deltas: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Mask each pair of segments, returning a hash of the rest and the masked text as ``_open``."""
    exploded = texts.withColumn(
        "_pair", _explode_pairs(combinations(range(_SEGMENTS), 2))
    ).withColumn("_stretch", _explode_pairs(length_deltas))
    first = F.col("_pair")[0]
    second = F.col("_pair")[1]
    first_delta = F.col("_stretch")[0]
    total_delta = first_delta + F.col("_stretch")[1]

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * F.col("_length") / _SEGMENTS).cast("int")

    segmented = (
        exploded.withColumn("_length", F.length("_text") - total_delta)
        .filter(F.col("_length") >= 0)
        .withColumns(
            {
                "_a": segment_start(first),
                "_b": segment_start(first + 1) + first_delta,
                "_c": segment_start(second) + first_delta,
                "_d": segment_start(second + 1) + total_delta,
            }
        )
    )
    text, a, b, c, d = map(F.col, ("_text", "_a", "_b", "_c", "_d"))
    unmasked = F.left(text, a), _slice(text, b, c), F.substr(text, d + 1)
    return segmented.filter((a <= b) & (c <= d)).select(
        "_group",
        "_text",
        F.xxhash64("_group", "_length", "_pair", *unmasked).alias("_signature"),
        F.concat(_slice(text, a, b), _slice(text, c, d)).alias("_open"),
    )


def _build_join_keys(signatures: DataFrame, hot_signatures: DataFrame) -> DataFrame:
    """Build join keys, splitting hot signatures by the deletion variants of their masked text."""
    variants = F.when(F.isnotnull("count"), _deletion_variants(F.col("_open")))
    return (
        signatures.join(hot_signatures, "_signature", "left")
        .withColumn("_variant", F.explode_outer(variants))
        .select("_group", F.xxhash64("_signature", "_variant"), "_text")
    )


def _deletion_variants(text: Column) -> Column:
    """Hash every variant with up to two characters deleted. Deleting past the end is a no-op."""

    def hash_variants(first: Column) -> Column:
        return F.transform(
            F.sequence(first + 1, F.length(text) + 1),
            lambda second: F.xxhash64(
                F.concat(
                    F.left(text, first),
                    _slice(text, first + 1, second),
                    F.substr(text, second + 2),
                )
            ),
        )

    positions = F.sequence(F.lit(0), F.length(text))
    return F.array_distinct(F.flatten(F.transform(positions, hash_variants)))


def _slice(text: Column, start: Column, end: Column) -> Column:
    return F.substr(text, start + 1, end - start)


def _explode_pairs(pairs) -> Column:
    return F.explode(F.lit([list(pair) for pair in pairs]))
