"""I-Match fingerprints with randomised lexicons, using only DataFrame operations.

The lexicon holds the terms that are neither very common nor very rare. A text's signature is the
hash of its sorted, distinct terms in that lexicon, which ignores word order, repetition, stop
words and most typos. Additional signatures use random subsets of the lexicon, and are unaffected by
edits to other terms. See Chowdhury et al., "Collection Statistics for Fast Duplicate
Document Detection" (2002), and Kolcz et al., "Improved Robustness of Signature-Based Near-Replica
Detection via Lexicon Randomization" (2004).

A fixed subset size suits only one text length and edit rate, so subsets are nested in chains,
where each level is a random quarter of the previous one.

The lexicon has poor coverage of texts in another language, whose terms are too rare, and of texts
in a large near-duplicate cluster, whose terms are too common. These texts fall back to a secondary
lexicon that includes the rare terms, and then to all their terms.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from fleetpace.llm.columns import columns_except, typed_lit, let, text_or_empty
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.storage import checkpoint

NUM_SIGNATURE_CHAINS = 16
# Lexicon size is at most exp(max_idf) times the average terms per text, regardless of corpus size.
MAX_INLINE_TERMS = 1 << 19

_SUBSAMPLING_FACTOR = 4
_SUBSET_LEVELS = 10
# Coverage thresholds: a minimum term count, then minimum fractions (1 in N) of a text's terms.
_FEWEST_TERMS, _ENOUGH, _AMPLE = 3, 5, 3
# Marks signatures drawn from all terms; other signatures have no leading zeros.
_WIDE_SIGNATURE_PREFIX = "00"


def build_idf_lexicon(
    documents: DataFrame,
    *,
    min_idf: float = math.log(10),
    max_idf: float = math.log(5000),
) -> DataFrame:
    """Return each hashed ``term`` whose IDF, log(texts / texts with term), is at most ``max_idf``.

    ``in_band`` flags the primary lexicon, whose IDF is also at least ``min_idf``; the rest are too
    common. Duplicate texts count once, and null text is treated as empty. If the corpus is too
    small for any term to reach ``min_idf``, terms that occur in only one text are in band.
    """
    texts = documents.select("text", F.xxhash64(text_or_empty()).alias("whole"))
    text_counts = checkpoint(texts.groupBy("whole").agg(F.count("*").alias("copies")))
    num_texts = text_counts.count()
    min_doc_freq, max_doc_freq = (
        round(num_texts * math.exp(-idf), 6) for idf in (max_idf, min_idf)
    )

    # Weight duplicates by 1 / copies to avoid the full-text shuffle that deduplication would need.
    doc_freqs = (
        texts.join(
            broadcast_if_small(text_counts.filter(F.col("copies") > 1)), "whole", "left"
        )
        .select("copies", F.explode(_extract_terms()).alias("term"))
        .groupBy(F.xxhash64("term").alias("term"))
        .agg(F.round(F.sum(1 / F.coalesce("copies", F.lit(1)))).alias("texts"))
    )
    in_band = (F.col("texts") <= max(max_doc_freq, 1)).alias("in_band")
    return broadcast_if_small(
        doc_freqs.filter(F.col("texts") >= min_doc_freq).select("term", in_band)
    )


def with_fingerprint(
    documents: DataFrame,
    lexicon: DataFrame,
    *,
    keys: Sequence[str] = ("doc_id",),
    ladders: int = NUM_SIGNATURE_CHAINS,
    max_inline: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``, overwriting any existing column of that name.

    A fingerprint is a space-separated list of hex signatures. Group by the first to find
    duplicates, or by any to find near duplicates. A term set has sufficient coverage if it contains
    at least three terms and at least a fifth of the text's terms.

    * The first signature hashes the in-band terms, or else the in-band and rare terms, if coverage
      is sufficient. Otherwise it hashes all terms, or the raw text if there are none.
    * If the in-band terms have sufficient coverage, a signature is added for each of their subsets.
    * If they make up under a third of the terms, or don't outnumber the common terms, a signature
      is added for each subset of all terms. Near duplicates on opposite sides of a threshold
      therefore still share a signature type.

    Null text is treated as empty, and long texts are not truncated. Rows are deduplicated on
    ``keys`` and text, including null keys, and empty input returns no rows.

    A lexicon of at most ``max_inline`` terms is looked up inline. A larger one is joined, which
    gives the same result but explodes each text to one row per term.
    """
    key_cols = [F.col(key).alias(f"key{i}") for i, key in enumerate(keys)]
    key_aliases = [f"key{i}" for i in range(len(keys))]
    other_cols = columns_except(
        documents, "text", "fingerprint", *(key.lower() for key in keys)
    )
    texts = documents.select(
        *key_cols,
        F.xxhash64(text_or_empty()).alias("whole"),
        F.struct(*other_cols).alias("others"),
        _extract_terms().alias("terms"),
    )
    dedup_keys = [*key_aliases, "whole"]
    fingerprint = _build_fingerprint(
        *map(F.col, ("band", "rare", "common", "whole")), ladders
    )
    columns = *dedup_keys, "others", fingerprint.alias("fingerprint")
    if lexicon.count() <= max_inline:
        result = (
            _classify_terms_inline(texts, lexicon)
            .select(*columns)
            .dropDuplicates(dedup_keys)
        )
    else:
        result = _classify_terms_by_join(texts, lexicon, dedup_keys).select(*columns)
    original_keys = (F.col(name).alias(key) for name, key in zip(key_aliases, keys))
    return result.select(*original_keys, "others.*", "fingerprint")


def estimate_similarity(
    first: Column, second: Column, *, ladders: int = NUM_SIGNATURE_CHAINS
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms from their fingerprints.

    If a fraction ``d`` of the terms occurs in only one text, a chain drops the last of those about
    log4(1 / d) levels before it becomes empty, and the signatures match at these levels. If both
    texts also have signatures drawn from all terms, the higher of the two estimates is returned.
    """

    def get_max_match_count(shared: Column) -> Column:
        num_wide = F.size(
            F.filter(
                shared, lambda signature: signature.startswith(_WIDE_SIGNATURE_PREFIX)
            )
        )
        return F.greatest(num_wide, F.size(shared) - num_wide)

    num_matches = let(
        F.array_intersect(F.split(first, " "), F.split(second, " ")),
        get_max_match_count,
    )
    is_duplicate = F.substring_index(first, " ", 1) == F.substring_index(second, " ", 1)
    return F.when(is_duplicate, 1.0).otherwise(
        1 - F.pow(float(_SUBSAMPLING_FACTOR), -num_matches / ladders)
    )


def _extract_terms() -> Column:
    """Extract the distinct lowercase alphanumeric tokens from ``text``."""
    tokens = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(tokens)


def _classify_terms_inline(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Hash each row's ``terms`` and split them into ``band``, ``rare`` and ``common`` arrays."""

    def filter_terms(condition: Column) -> Column:
        (hashes,) = lexicon.filter(condition).agg(F.collect_list("term")).first()
        lookup = typed_lit(sorted(hashes), "array<long>")
        # array_contains would do a linear scan, and an IN list this long overloads the planner.
        return F.filter(
            "terms", lambda t: InternalFunction.array_binary_search(lookup, t) >= 0
        )

    term_hashes = F.array_distinct(F.transform("terms", lambda term: F.xxhash64(term)))
    # Without the single-element explode, Spark evaluates local rows before parsing the lookup
    # arrays, and reparses them for every term.
    return (
        texts.withColumn("terms", F.explode(F.array(term_hashes)))
        .withColumns(
            {
                "band": filter_terms(F.col("in_band")),
                "common": filter_terms(~F.col("in_band")),
            }
        )
        .withColumn("rare", F.array_except("terms", F.concat("band", "common")))
    )


def _classify_terms_by_join(
    texts: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`_classify_terms_inline`, but for any lexicon size. Deduplicates on ``keys``."""
    terms = texts.select(
        *keys, "others", F.posexplode_outer("terms").alias("place", "spelling")
    )

    # Keep the passthrough columns only on the row for each document's first term.
    is_first = F.coalesce("place", F.lit(0)) == 0
    joined = terms.join(lexicon, F.xxhash64("spelling") == F.col("term"), "left")
    term = F.when(F.col("spelling").isNotNull(), F.xxhash64("spelling")).alias("term")
    in_band = F.col("in_band")
    passthrough = F.when(is_first, F.col("others")).alias("others")
    filters = {"band": in_band, "rare": in_band.isNull(), "common": ~in_band}
    return (
        joined.select(*keys, term, in_band, passthrough)
        .groupBy(*keys)
        .agg(
            *(
                F.collect_set(F.when(filters[name], F.col("term"))).alias(name)
                for name in filters
            ),
            F.first("others", True).alias("others"),
        )
    )


def _build_fingerprint(
    band: Column, rare: Column, common: Column, text_hash: Column, ladders: int
) -> Column:
    """Build a fingerprint from a text's classified term hashes and its full-text hash."""
    total = F.size(band) + F.size(rare) + F.size(common)

    def has_coverage(count: Column, denominator: int = _ENOUGH) -> Column:
        return (count >= _FEWEST_TERMS) & (denominator * count >= total)

    primary, secondary, all_terms = (
        F.sort_array(F.concat(*arrays))
        for arrays in ([band], [band, rare], [band, rare, common])
    )
    main_signature = (
        F.when(has_coverage(F.size(band)), F.xxhash64(primary))
        .when(has_coverage(F.size(band) + F.size(rare)), F.xxhash64(secondary))
        .when(total > 0, F.xxhash64(all_terms))
        .otherwise(text_hash)
    )
    band_signatures = F.when(
        has_coverage(F.size(band)), _subset_signatures(primary, ladders)
    )
    is_sparse = ~has_coverage(F.size(band), _AMPLE) | (F.size(band) <= F.size(common))
    wide_signatures = F.when(
        is_sparse, _subset_signatures(all_terms, ladders, _WIDE_SIGNATURE_PREFIX)
    )
    return F.concat_ws(" ", F.hex(main_signature), band_signatures, wide_signatures)


def _subset_signatures(terms: Column, ladders: int, prefix: str = "") -> Column:
    """Return the hex signatures of sorted ``terms`` across all chains."""
    chain_ids = F.slice(F.sequence(F.lit(0), F.lit(ladders)), 1, ladders)
    chains = let(
        terms,
        lambda hashes: F.transform(chain_ids, lambda i: _signature_chain(hashes, i)),
    )
    return F.transform(
        F.flatten(chains), lambda value: F.concat(F.lit(prefix), F.hex(value))
    )


def _signature_chain(terms: Column, chain_id: Column) -> Column:
    """Return the signatures for one chain of successively subsampled subsets of ``terms``."""

    def hash_and_subsample(acc: Column, level: Column) -> Column:
        salt = chain_id * _SUBSET_LEVELS + level
        appended = F.array_append(acc.signatures, F.xxhash64(salt, acc.terms))
        sampled = F.filter(
            acc.terms,
            lambda term: F.hash(term.bitwiseXOR(salt)) % _SUBSAMPLING_FACTOR == 0,
        )
        should_append = (level > 0) & (F.size(acc.terms) > 0)
        return F.struct(
            sampled.alias("terms"),
            F.when(should_append, appended)
            .otherwise(acc.signatures)
            .alias("signatures"),
        )

    initial = F.struct(
        terms.alias("terms"), F.array().cast("array<long>").alias("signatures")
    )
    levels = F.sequence(F.lit(0), F.lit(_SUBSET_LEVELS - 1))
    return F.aggregate(levels, initial, hash_and_subsample, lambda acc: acc.signatures)
