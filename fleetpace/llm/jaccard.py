"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Under any token ordering, two sufficiently similar sets share a token in their prefixes. Prefixes
from the first ordering are indexed to generate candidate pairs. Candidates must then pass the
filter under every other ordering before they are verified against the full sets. See Rong et al.,
"Efficient and Scalable Processing of String Similarity Join" (2013).

Three optimisations avoid all-pairs comparisons within large groups:

* Duplicate rows, and then identical sets, are first collapsed into one representative.
* Every ordering puts frequent shingles last, so boilerplate rarely appears in a prefix.
* Members of a posting list are first compared with a single pivot. After that, only members not
  yet known to be connected are paired, using a salted join.

Only the texts of pairs that pass every filter are shuffled. Shingles are compared by 64-bit hash,
as are the texts of rows that share an id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from fleetpace.llm.batches import (
    Words,
    factorize,
    rebatch_hashes,
    mix64,
    lengths_to_offsets,
    chunk_slices,
    with_memory_release,
    find_run_starts,
    text_chunk_slices,
)
from fleetpace.llm.columns import parallel_shard_count, text_or_empty
from fleetpace.llm.copies import split_by_repeated_ids
from fleetpace.llm.shipping import distribute_code, broadcast_model
from fleetpace.operators.components import connected_components
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.operators.repeats import split_by_keys
from fleetpace.storage import checkpoint, checkpoint_with_metrics

_CHUNK_BYTES = 2 << 20
_COUNTED_SHINGLES = 5_000_000
_BATCH_SHINGLES = 1 << 19
_LOCAL_FREQUENCY_THRESHOLD = 3
_CLASS_BITS = 6
_PROFILE_SCHEMA = (
    "key long, doc_id long, size long, digest binary, tokens array<long>,"
    " prefixes array<array<int>>"
)
_LINK_SCHEMA = (
    "first long, second long, first_id long, second_id long, similarity double"
)

Numbers = Column | np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``min_percent``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``width`` words
    yields one shingle. Null or blank texts have no shingles and never match; rows with a null id
    never match either. Long texts are not truncated, and the ``min_percent`` threshold is
    inclusive. Rows with the same id form one node, which can match through any of their texts.
    Only ``doc_id`` and ``text`` are read, and empty input produces empty results.

    The remaining settings affect performance only. ``orders`` is the number of global orderings,
    ``common_shingles`` caps the size of the shingle frequency table, and posting lists with more
    than ``crowd`` members are salted into slices of that size.
    """

    width: int = 5
    min_percent: int = 80
    orders: int = 3
    common_shingles: int = 250_000
    crowd: int = 64

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or min(self.width, self.orders, self.crowd) < 1
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, and the other settings positive"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``representative_id`` and ``component_id`` for each input row.

        These are the size of its shingle set, the smallest id with an identical set, and the
        smallest id in its connected component. Either id may be the row's own.
        """
        members, links = self._join(documents, every_link=False)
        # An id with multiple texts also connects their representatives.
        shared_id_edges = members.where("shares_id").select(
            "doc_id", "representative_id"
        )
        roots = connected_components(
            links.select("first_id", "second_id").union(shared_id_edges)
        )
        roots = broadcast_if_small(roots.withColumnRenamed("node", "representative_id"))
        return members.join(roots, "representative_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "representative_id").alias("component_id"),
            "representative_id",
        )

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's ``representative_id`` and all links between representatives.

        Links have ``first_id``, a greater ``second_id`` and their ``similarity``. Unlike
        :meth:`groups`, this must compare all pairs within a group of distinct near-duplicates.
        """
        members, links = self._join(documents, every_link=True)
        pairs = links.where(F.col("first_id") < F.col("second_id")).groupBy(
            "first_id", "second_id"
        )
        return members.drop("shares_id"), pairs.agg(
            F.max("similarity").alias("similarity")
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Drop rows whose connected component contains a smaller id, keeping all input columns."""
        duplicates = self.groups(documents).where(
            F.col("doc_id") != F.col("component_id")
        )
        drop_ids = broadcast_if_small(duplicates.select("doc_id").distinct())
        rows = documents.select(
            F.col("doc_id").cast("long"), F.struct("*").alias("row")
        )
        unmatched, candidates = split_by_keys(rows, drop_ids)
        return unmatched.union(candidates.join(drop_ids, "doc_id", "left_anti")).select(
            "row.*"
        )

    def _join(
        self, documents: DataFrame, every_link: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return each row's set membership and the links between sets, profiling duplicates once.

        A row's ``key`` is its id, or a hash of its id and text if the id may not be unique.
        """
        distribute_code(documents.sparkSession)
        rows = documents.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        unique_id_rows, shared_id_rows = split_by_repeated_ids(rows)
        shared_id_rows = shared_id_rows.withColumn("key", F.xxhash64("doc_id", "text"))
        texts = unique_id_rows.withColumn("key", F.col("doc_id")).union(
            shared_id_rows.distinct()
        )
        profiles = checkpoint(self._profiles(texts))
        sets = _with_representatives(profiles)

        shares_id = ~F.col("key").eqNullSafe(F.col("doc_id"))
        output_cols = "doc_id", F.col("size").alias("n_shingles"), "representative_id"
        assignments = sets.select("key", *output_cols, shares_id.alias("shares_id"))
        shared_id_members = shared_id_rows.select("key").join(
            assignments.where("shares_id"), "key"
        )
        members = (
            assignments.where("NOT shares_id").union(shared_id_members).drop("key")
        )

        postings = checkpoint(_build_prefix_index(sets.where("is_representative")))
        if every_link:
            pairs = self._pairs_across(postings.withColumn("group", F.col("key")))
            return members, self._verified(self._filtered(pairs, profiles), texts)

        pivot_pairs = self._filtered(self._pivot_pairs(postings), profiles)
        pivot_links = checkpoint(self._verified(pivot_pairs, texts))
        roots = connected_components(pivot_links.select("first", "second")).toDF(
            "key", "root"
        )
        long_postings = postings.where(F.col("members") > 2).join(roots, "key", "left")
        pairs = self._pairs_across(
            long_postings.withColumn("group", F.coalesce("root", "key"))
        )
        return members, pivot_links.union(
            self._verified(self._filtered(pairs, profiles), texts)
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        for chunk in text_chunk_slices(texts, _CHUNK_BYTES):
            words = Words.of(pc.ascii_lower(texts[chunk]))
            vocab = words.vocabulary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
                words.codes
            ]
            # Zero-pad each text so that shingles don't cross document boundaries.
            pad_indices = np.repeat(words.bounds[1:], self.width)
            hashes = np.insert(hashes, pad_indices, 0)
            starts = words.bounds[:-1] + self.width * np.arange(len(words.bounds) - 1)
            shingles = np.zeros(len(hashes) - self.width, np.uint64)
            for offset in range(self.width):
                shingles = mix64(shingles + hashes[offset : offset + len(shingles)])
            for start, count in zip(starts.tolist(), np.diff(words.bounds).tolist()):
                doc_shingles = np.sort(
                    shingles[start : start + min(count, max(count - self.width + 1, 1))]
                )
                yield doc_shingles[find_run_starts(doc_shingles)]

    def _frequency_classes(self, texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the most frequent shingles, sorted by hash, and their log2 document counts."""

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sets = (
                s
                for batch in with_memory_release(batches)
                for s in self._sets(batch["text"])
            )
            for shingles in rebatch_hashes(sets, _COUNTED_SHINGLES):
                shingles.sort()
                shifted = shingles[_LOCAL_FREQUENCY_THRESHOLD - 1 :]
                repeats = shifted[shifted == shingles[: len(shifted)]].view(np.int64)
                frequent, counts = np.unique(repeats, return_counts=True)
                yield pa.record_batch(
                    {"shingle": frequent, "n": counts + _LOCAL_FREQUENCY_THRESHOLD - 1}
                )

        partial_counts = texts.select("text").mapInArrow(
            count_shingles, "shingle long, n long"
        )
        totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
        top = (
            totals.orderBy(F.desc("n"), "shingle").limit(self.common_shingles).toArrow()
        )
        shingles = top["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        return shingles[order], np.log2(top["n"].to_numpy()[order]).astype(np.uint64)

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Compute the size, digest and prefixes of each row's shingle set.

        ``tokens`` is the prefix under the first ordering. ``prefixes`` holds the prefix under every
        ordering, truncated to 32 bits per token, which is enough for pairwise comparison.
        """
        frequency_broadcast = broadcast_model(
            texts.sparkSession, self._frequency_classes(texts)
        )
        multipliers = (mix64(np.arange(1, self.orders + 1, dtype=np.uint64)) | 1)[
            :, None
        ]

        def compute_prefixes(shingles: np.ndarray) -> np.ndarray:
            frequent, classes = frequency_broadcast.value
            ranks = (shingles * multipliers) >> _CLASS_BITS
            if len(frequent):
                idx = np.searchsorted(frequent, shingles) % len(frequent)
                ranks |= (classes[idx] * (frequent[idx] == shingles)) << (
                    64 - _CLASS_BITS
                )
            ranks.sort()
            return ranks[
                :, : len(shingles) * (100 - self.min_percent) // 100 + 1
            ].copy()

        def build_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in with_memory_release(batches):
                for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
                    sets = list(self._sets(batch["text"][chunk]))
                    prefixes = list(map(compute_prefixes, sets))
                    truncated = _to_list_array(
                        [prefix for row in prefixes for prefix in row], np.int32
                    )
                    row_offsets = np.arange(len(sets) + 1, dtype=np.int32) * self.orders
                    columns = {
                        "key": batch["key"][chunk],
                        "doc_id": batch["doc_id"][chunk],
                        "size": pa.array(map(len, sets), pa.int64()),
                        "digest": pa.array(
                            map(xxhash.xxh3_128_digest, sets), pa.binary()
                        ),
                        "tokens": _to_list_array(
                            [row[0] for row in prefixes], np.int64
                        ),
                        "prefixes": pa.ListArray.from_arrays(row_offsets, truncated),
                    }
                    yield pa.record_batch(columns)

        return texts.mapInArrow(build_profiles, _PROFILE_SCHEMA)

    def _alike(self, overlap: Numbers, size_sum: Numbers) -> Numbers:
        """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (size_sum - overlap)

    def _candidates(
        self,
        left: DataFrame,
        right: DataFrame,
        join_keys: list[str],
        condition: Column,
        hub: str,
    ) -> DataFrame:
        """Return posting pairs that pass the positional filter, taking this match as the first."""
        max_overlap = F.least(
            F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")
        )
        size_sum = F.col("a.size") + F.col("b.size")
        keys = ("a.key", "b.key")
        return _assign_pair_batches(
            left.alias("a")
            .join(right.alias("b"), join_keys)
            .where(condition & self._alike(max_overlap, size_sum))
            .groupBy(F.least(*keys).alias("first"), F.greatest(*keys).alias("second"))
            .agg(F.min(hub).alias("hub"), F.max(size_sum).alias("work"))
        )

    def _pivot_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each posting list's members with its pivot, the one with the token earliest."""
        pivot = F.min(F.struct("place", "key", "size")).alias("pivot")
        pivots = checkpoint(
            postings.groupBy("token").agg(pivot).select("token", "pivot.*")
        )
        is_not_pivot = F.col("a.key") != F.col("b.key")
        return self._candidates(postings, pivots, ["token"], is_not_pivot, hub="b.key")

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Pair the members of each posting list that belong to different groups.

        A list's largest group is on only one side of the join, so it is never joined with itself.
        """
        postings = checkpoint(postings)
        group_sizes = postings.groupBy("token", "group").count()
        largest = F.max(F.struct("count", "group"))["group"].alias("largest")
        shared_tokens = group_sizes.groupBy("token").agg(
            largest, F.count("*").alias("groups")
        )
        shared_tokens = checkpoint(
            shared_tokens.where(F.col("groups") > 1).select("token", "largest")
        )
        shared_postings = checkpoint(postings.join(shared_tokens, "token"))

        num_salts = F.ceil(F.col("members") / self.crowd)
        salted = shared_postings.withColumn(
            "slice", F.pmod(F.xxhash64("key"), num_salts)
        )
        replicated = shared_postings.where(
            F.col("group") != F.col("largest")
        ).withColumn("slice", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        is_canonical = (F.col("b.group") == F.col("b.largest")) | (
            F.col("a.group") < F.col("b.group")
        )
        return self._candidates(
            replicated, salted, ["token", "slice"], is_canonical, hub="b.largest"
        )

    def _filtered(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Keep the pairs whose prefixes share enough tokens under every ordering.

        Up to the end of whichever prefix ends first, every shared token is in both prefixes. The
        set overlap is therefore at most the prefix overlap plus the length of the longer suffix.
        """

        def filter_batch(batch: pa.Table, members: pa.Table) -> pa.Table:
            pair_idx = _find_pair_indices(batch, members)
            sizes = members["size"].to_numpy()[pair_idx]
            passing = np.arange(len(batch))
            for order in range(self.orders):
                prefixes = pc.list_element(members["prefixes"], order).combine_chunks()
                suffix_sizes = (
                    sizes - pc.list_value_length(prefixes).to_numpy()[pair_idx]
                )
                overlap = _intersection_sizes(prefixes, *pair_idx[:, passing])
                max_overlap = overlap + suffix_sizes.max(axis=0)[passing]
                passing = passing[
                    (overlap > 0) & self._alike(max_overlap, sizes.sum(axis=0)[passing])
                ]
            return batch.take(passing)

        members = profiles.select("key", "size", "prefixes")
        return _cogroup_with_members(pairs, members).applyInArrow(
            filter_batch, pairs.schema
        )

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return matching pairs with ids and similarity. Only candidate texts are re-shingled."""

        def verify_batch(batch: pa.Table, members: pa.Table) -> pa.Table:
            sets = _to_list_array(
                list(self._sets(members["text"].combine_chunks())), np.int64
            )
            pair_idx = _find_pair_indices(batch, members)
            overlap = _intersection_sizes(sets, *pair_idx)
            size_sum = sets.value_lengths().to_numpy()[pair_idx].sum(axis=0)
            ids = np.sort(members["doc_id"].to_numpy()[pair_idx], axis=0)
            columns = [
                batch["first"],
                batch["second"],
                *ids,
                overlap / (size_sum - overlap),
            ]
            links = pa.table(
                columns, ["first", "second", "first_id", "second_id", "similarity"]
            )
            return links.filter(self._alike(overlap, size_sum))

        return _cogroup_with_members(checkpoint(pairs), texts).applyInArrow(
            verify_batch, _LINK_SCHEMA
        )


def _to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = lengths_to_offsets(np.fromiter(map(len, arrays), np.int64)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).astype(dtype))


def _with_representatives(profiles: DataFrame) -> DataFrame:
    """Add the smallest id with an identical set, and flag one row per set as ``is_representative``.

    Rows with no shingles or a null id keep their own id and are not flagged.
    """
    is_linkable = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    duplicate_sets = (
        profiles.where(is_linkable)
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "key")).alias("smallest"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("digest", "smallest")
    )
    new_cols = {
        "representative_id": F.coalesce(
            F.when(is_linkable, F.col("smallest.doc_id")), "doc_id"
        ),
        "is_representative": is_linkable
        & (F.coalesce("smallest.key", "key") == F.col("key")),
    }
    return profiles.join(
        broadcast_if_small(duplicate_sets), "digest", "left"
    ).withColumns(new_cols)


def _build_prefix_index(profiles: DataFrame) -> DataFrame:
    """Build an inverted index of the first ordering's prefixes, omitting singleton lists."""
    postings = profiles.select(
        "key", "size", F.posexplode("tokens").alias("place", "token")
    )
    token_counts = postings.groupBy("token").agg(F.count("*").alias("members"))
    return postings.join(checkpoint(token_counts.where(F.col("members") > 1)), "token")


def _assign_pair_batches(pairs: DataFrame) -> DataFrame:
    """Assign pairs to batches of bounded ``work``, co-locating pairs that share a ``hub``.

    Each document is then shuffled once per batch that needs it rather than once per pair. Skewed
    hubs with more than half a batch of work are salted.
    """
    pairs, metrics = checkpoint_with_metrics(pairs, work=F.sum("work"))
    work = metrics["work"] or 1
    num_batches = parallel_shard_count(pairs.sparkSession, work, _BATCH_SHINGLES)
    hubs = pairs.groupBy("hub").agg(
        F.ceil(F.sum("work") / (work / num_batches / 2)).alias("parts")
    )
    skewed_hubs = broadcast_if_small(hubs.where(F.col("parts") > 1))
    salt = F.pmod(F.xxhash64("first", "second"), F.coalesce("parts", F.lit(1)))
    batch = F.pmod(F.xxhash64("hub", salt), num_batches).alias("batch")
    return pairs.join(skewed_hubs, "hub", "left").select("first", "second", batch)


def _cogroup_with_members(pairs: DataFrame, members: DataFrame) -> PandasCogroupedOps:
    """Cogroup each batch of pairs with the ``members`` it references. The rest aren't shuffled."""
    key = F.explode(F.array("first", "second")).alias("key")
    batch_keys = broadcast_if_small(
        pairs.select(F.col("batch").alias("needed_in"), key).distinct()
    )
    _, candidates = split_by_keys(members, batch_keys.select("key"))
    return pairs.groupBy("batch").cogroup(
        candidates.join(batch_keys, "key").groupBy("needed_in")
    )


def _find_pair_indices(pairs: pa.Table, members: pa.Table) -> np.ndarray:
    """Return the indices in ``members`` of each pair's first and second key, with shape (2, n)."""
    indices = [pc.index_in(pairs[side], members["key"]) for side in ("first", "second")]
    return np.stack(indices).astype(np.int64)


def _intersection_sizes(
    lists: pa.ListArray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """For each given pair of ``lists``, count the values of the first that occur in the second.

    Entries are packed as (list index, value) keys in one sorted array. Replacing the first list's
    index with the second's lets a single vectorised binary search handle all pairs.
    """
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    keys = np.sort(
        np.repeat(np.arange(len(lists)) << 32, sizes) | factorize(lists.flatten())
    )
    starts = lengths_to_offsets(sizes)
    overlap = np.empty(len(first), np.int64)
    for chunk in chunk_slices(sizes[first], _BATCH_SHINGLES):
        counts = sizes[first[chunk]]
        bounds = lengths_to_offsets(sizes[first[chunk]])
        probes = keys[
            np.arange(bounds[-1])
            + np.repeat(starts[first[chunk]] - bounds[:-1], counts)
        ]
        probes += np.repeat((second[chunk] - first[chunk]) << 32, counts)
        overlap[chunk] = np.diff(
            lengths_to_offsets(keys[np.searchsorted(keys[:-1], probes)] == probes)[
                bounds
            ]
        )
    return overlap
