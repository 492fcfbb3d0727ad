"""Term distribution divergence between corpus sources, and each source's most distinctive terms.

Terms are counted map-side with Arrow compute kernels, and Spark merges the partial counts.
A divergence is a sum over terms, so each language's vocabulary is split into shards. Each shard
is a small source-by-term matrix that yields a partial sum for every pair of sources. Sources are
compared in blocks, so task size does not grow with corpus size or source skew.

Probabilities are stored in parts per billion and all arithmetic uses integers, so results do not
depend on the order in which partitions are aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fleetpace.llm.batches import with_memory_release, text_chunk_slices
from fleetpace.llm.columns import text_or_empty
from fleetpace.llm.shipping import distribute_code
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.storage import checkpoint

PAIR, TERM = "pair", "term"

_ASCII_NON_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_CHUNK_BYTES = 3 << 20
_GROUP_KEYS = ["lang", "source"]
_TERM_COUNT_SCHEMA = "lang string, source string, term string, n long, documents long"
_FINDINGS_SCHEMA = "lang string, source string, part string, item string, value long"


@dataclass(frozen=True)
class DivergenceAudit:
    """Pearson's chi-squared divergence between the term distributions of a language's sources.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the ``V`` terms found in at least ``min_documents`` of its documents. Given ``N``
    total occurrences of these, a term seen ``count`` times has a smoothed probability of
    ``p = 1 + floor(1e9 * (count + 1) / (N + V))`` parts per billion. Against a reference
    probability ``q``, it contributes ``floor((p - q)^2 / q)``.

    Each task compares two blocks of ``block_sources`` sources over about ``shard_terms`` terms.
    Neither setting affects the results.
    """

    min_documents: int = 3
    top_terms: int = 200
    shard_terms: int = 4096
    block_sources: int = 128

    def __post_init__(self):
        if (
            min(
                self.min_documents, self.top_terms, self.shard_terms, self.block_sources
            )
            < 1
        ):
            raise ValueError("all settings must be positive")

    def report(self, documents: DataFrame) -> DataFrame:
        """Return rows of ``part``, ``item``, ``value`` and ``rank`` per ``lang`` and ``source``.

        * Part ``pair``: the divergence from each other source in the language.
        * Part ``term``: the top ``top_terms`` terms overrepresented in the source relative to its
          language, with each term's contribution to the divergence from the language.

        Ranks start at 1 in descending value order, with ties broken by the item's UTF-8 bytes. A
        null ``text``, ``lang`` or ``source`` is treated as an empty string. Sources without terms
        are still compared, and all divergences are 0 if the language's vocabulary is empty. Texts
        are not truncated and rows are not deduplicated. Other columns are ignored, and empty input
        returns no rows.
        """
        distribute_code(documents.sparkSession)
        texts = documents.select(
            [text_or_empty(name).alias(name) for name in (*_GROUP_KEYS, "text")]
        )
        counts = checkpoint(self._kept_counts(texts))
        groups = broadcast_if_small(self._groups(texts, counts))

        num_shards = F.col("shards")
        joined = counts.join(
            groups.select(*_GROUP_KEYS, "number", "blocks", "shards"), _GROUP_KEYS
        )
        sharded_counts = joined.withColumn(
            "shard", F.pmod(F.xxhash64("term"), num_shards)
        )
        source_stats = groups.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        findings = checkpoint(
            self._tiles(sharded_counts, "term", "n", "lang_n")
            .cogroup(
                self._tiles(source_stats, "source", "mass", "lang_mass", "lang_terms")
            )
            .applyInArrow(
                lambda left, right: self._compare(left, right), _FINDINGS_SCHEMA
            )
        )

        rank_keys = [*_GROUP_KEYS, "part"]
        rank = F.row_number().over(
            Window.partitionBy(rank_keys).orderBy(F.desc("value"), "item")
        )
        partial_sums = findings.filter(F.col("part") == PAIR).groupBy(
            *rank_keys, "item"
        )
        pairs = partial_sums.agg(F.sum("value").alias("value")).withColumn("rank", rank)
        terms = findings.filter(F.col("part") == TERM).withColumn("rank", rank)
        return pairs.union(terms.filter(F.col("rank") <= self.top_terms))

    def _kept_counts(self, texts: DataFrame) -> DataFrame:
        """Count vocabulary terms per source and language; ``is_first`` flags one row per term."""
        sums = (F.sum(name).alias(name) for name in ("n", "documents"))
        merged = (
            texts.mapInArrow(_count_terms_in_batches, _TERM_COUNT_SCHEMA)
            .groupBy(*_GROUP_KEYS, "term")
            .agg(*sums)
        )
        term_window = Window.partitionBy("term", "lang")
        in_vocabulary = F.sum("documents").over(term_window) >= self.min_documents
        term_stats = {
            "lang_n": F.sum("n").over(term_window),
            "is_first": F.col("source") == F.min("source").over(term_window),
            "is_kept": in_vocabulary,
        }
        return (
            merged.withColumns(term_stats)
            .filter("is_kept")
            .drop("documents", "is_kept")
        )

    def _groups(self, texts: DataFrame, counts: DataFrame) -> DataFrame:
        """Return each source's index in its language, ``mass`` (N + V) of both, and tile layout."""
        totals = counts.groupBy(_GROUP_KEYS).agg(
            F.sum("n").alias("uses"), F.count_if("is_first").alias("terms")
        )
        groups = (
            texts.select(_GROUP_KEYS)
            .distinct()
            .join(totals, _GROUP_KEYS, "left")
            .fillna(0)
        )
        lang_window = Window.partitionBy("lang")
        vocab_size = F.sum("terms").over(lang_window)
        return groups.select(
            *_GROUP_KEYS,
            (F.row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
            (F.col("uses") + vocab_size).alias("mass"),
            (F.sum("uses").over(lang_window) + vocab_size).alias("lang_mass"),
            vocab_size.alias("lang_terms"),
            F.ceil(F.count("*").over(lang_window) / self.block_sources).alias("blocks"),
            F.greatest(F.ceil(vocab_size / self.shard_terms), F.lit(1)).alias("shards"),
        )

    def _tiles(self, df: DataFrame, *value_cols: str) -> GroupedData:
        """Replicate each row to every tile in its shard that includes its source's block."""
        block = F.floor(F.col("number") / self.block_sources)
        other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        tile_keys = {
            "lang": F.col("lang"),
            "shard": F.col("shard"),
            "low": F.least(block, "partner"),
            "high": F.greatest(block, "partner"),
        }
        columns = tile_keys | {name: F.col(name) for name in ("number", *value_cols)}
        aliased = (column.alias(name) for name, column in columns.items())
        return (
            df.withColumn("partner", other_block).select(*aliased).groupBy(*tile_keys)
        )

    def _compare(self, term_counts: pa.Table, sources: pa.Table) -> pa.Table:
        """Compute a tile's partial divergences and top-term candidates for one shard.

        A tile has no rows for terms absent from all its sources. These terms contribute equally,
        so the first shard counts every term as unseen, and each shard corrects for its own terms.
        """
        sources = sources.sort_by("number")
        (tile,) = sources[:1].to_pylist()
        source_ids = sources["number"].to_numpy()
        denominators = sources["mass"].to_numpy()
        terms = term_counts["term"].combine_chunks().dictionary_encode()
        coords = (
            np.searchsorted(source_ids, term_counts["number"].to_numpy()),
            terms.indices.to_numpy(),
        )
        counts = np.zeros((len(sources), len(terms.dictionary)), np.int64)
        counts[coords] = term_counts["n"].to_numpy()
        probs = smoothed_frequency_ppb(counts, denominators[:, None])
        unseen_probs = smoothed_frequency_ppb(0, denominators)

        is_diagonal = tile["low"] == tile["high"]
        side = source_ids if is_diagonal else source_ids // self.block_sources
        pair_mask = side[:, None] != side
        left, right = np.nonzero(pair_mask)
        seen_sums = [
            _chi_squared_terms(p, probs[mask]).sum(axis=1)
            for p, mask in zip(probs, pair_mask)
        ]
        unseen_weight = tile["lang_terms"] * (tile["shard"] == 0) - len(
            terms.dictionary
        )
        sums = np.concatenate(seen_sums) + unseen_weight * _chi_squared_terms(
            unseen_probs[left], unseen_probs[right]
        )
        findings = [
            _build_findings_table(
                sources, left, PAIR, sources["source"].take(right), sums
            )
        ]
        if is_diagonal:
            p = probs[coords]
            q = smoothed_frequency_ppb(
                term_counts["lang_n"].to_numpy(), tile["lang_mass"]
            )
            items = term_counts["term"].filter(p > q)
            values = _chi_squared_terms(p, q)[p > q]
            findings.append(self._leaders(sources, coords[0][p > q], items, values))
        return pa.concat_tables(findings)

    def _leaders(
        self,
        sources: pa.Table,
        rows: np.ndarray,
        terms: pa.ChunkedArray,
        values: np.ndarray,
    ) -> pa.Table:
        """Return each source's ``top_terms`` in one shard as candidates for the global ranking."""
        sort_keys = pa.table({"row": rows, "shortfall": -values, "term": terms})
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        ranked = rows[order]
        top_k = order.filter(
            np.arange(len(rows)) - np.searchsorted(ranked, ranked) < self.top_terms
        )
        return _build_findings_table(
            sources, rows[top_k], TERM, terms.take(top_k), values[top_k]
        )


def smoothed_frequency_ppb(
    counts: np.ndarray | int, denominator: np.ndarray | int
) -> np.ndarray:
    """Return ``1 + floor(1e9 * (counts + 1) / denominator)``, exact for denominators up to 9e15.

    Multiplying directly would overflow at a count of ten billion, so this uses long division,
    three digits at a time.
    """
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, denominator)
        quotient = 1000 * quotient + digits
    return 1 + quotient


def _chi_squared_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _build_findings_table(
    sources: pa.Table,
    rows: np.ndarray,
    part: str,
    items: pa.ChunkedArray,
    values: np.ndarray,
) -> pa.Table:
    columns = {name: sources[name].take(rows) for name in _GROUP_KEYS}
    return pa.table(
        columns | {"part": pa.repeat(part, len(rows)), "item": items, "value": values}
    )


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in with_memory_release(batches):
        for row_slice in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            yield _count_terms(batch[row_slice])


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute a batch's term and document frequencies per language, source and term."""
    tokens = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), _ASCII_NON_LETTERS)
    encoded = {name: pc.dictionary_encode(batch[name]) for name in _GROUP_KEYS}
    terms = pc.dictionary_encode(tokens.flatten())

    occurrences = pa.table(
        {"row": pc.list_parent_indices(tokens), "term": terms.indices}
    )
    per_doc = occurrences.group_by(["row", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    codes = {
        name: values.indices.take(per_doc["row"]) for name, values in encoded.items()
    }
    per_group = (
        pa.table(codes | {"term": per_doc["term"], "n": per_doc["count_all"]})
        .group_by([*_GROUP_KEYS, "term"], use_threads=False)
        .aggregate([("n", "sum"), ("n", "count")])
    )

    encoded["term"] = terms
    columns = {
        name: values.dictionary.take(per_group[name])
        for name, values in encoded.items()
    }
    columns |= {"n": per_group["n_sum"], "documents": per_group["n_count"]}
    counts = pa.record_batch(
        {name: values.combine_chunks() for name, values in columns.items()}
    )
    return counts.filter(pc.not_equal(counts["term"], ""))
