"""Build random-projection spill trees over a table of vectors, several levels at a time.

Each node projects its vectors onto a random direction and splits them at or near the median.
Vectors close to the split point go to both children. See Dasgupta and Sinha, "Randomized Partition
Trees for Exact Nearest Neighbor Search" (2013). Split points and overlaps are quantiles of the
node's own projections, so every split shrinks the node, even if its vectors are nearly parallel.

Each pass plans the next levels below every oversized node from a bounded sample, then routes all
of the node's vectors through that plan. Only vectors whose new node is still oversized enter the
next pass. Each vector tracks the probability that a neighbor at the distance threshold would share
its node, and trees are added for a label until few such neighbors would be missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.batches import get_string_buffers, mix64, chunk_slices
from fleetpace.llm.columns import hash_to_unit_interval
from fleetpace.llm.regression import sigmoid
from fleetpace.operators.joins import broadcast_if_small, union_by_name
from fleetpace.operators.repeats import split_by_keys
from fleetpace.storage import checkpoint, checkpoint_with_metrics

_CHUNK_VALUES = 1 << 20
_NUM_DIRECTIONS = 1024
# Each node picks the best split among these quantiles along this many candidate directions.
_QUANTILES = np.array([0.3, 0.5, 0.7])
_TRIED_DIRECTIONS = 4
_MAX_CHILD_FRACTION = 0.85
_SAMPLE_PER_LEAF = 32
_LEAST_SAMPLE = 64
_GREATEST_SAMPLE = 1536
# Sizes are estimates, so planned leaves are filled to at most this fraction of the leaf size.
_FILL_FACTOR = 0.7
# A node is a dense cluster if its best split would separate at least this many sampled neighbor
# pairs, and at least this fraction of all sampled pairs.
_CROWD_LINKS = 8
_CROWD_SHARE = 0.01
_CROWD_SAMPLE = 256

# A plan is an array of nodes. A split's children are at indices ``below`` and ``below + 1``.
_NODE_DTYPE = np.dtype(
    [("direction", "<u2"), ("low", "<f4"), ("high", "<f4"), ("below", "i1")]
)
_PLAN_NODES = 127
_OPEN, _CROWD = (0, 0, 0, 0), (0, 0, 0, -1)
_NO_PLAN = np.array([_CROWD], _NODE_DTYPE).tobytes()
_MEMBER_SCHEMA = (
    "key binary, root long, tree int, node long, together double, is_crowd boolean"
)


@dataclass(frozen=True)
class SpillTrees:
    """Spill trees that co-locate unit vectors within distance ``reach`` of each other.

    See :class:`fleetpace.llm.embeddings.ProjectionForest` for the other parameters.
    """

    reach: float
    trees: int
    leaf_size: int
    spill: float
    max_spill: float
    min_recall: float
    seed: int

    def leaves(self, points: DataFrame) -> DataFrame:
        """Return the leaf ``nodes`` of each ``key``, given its ``label`` and ``embedding``.

        Each leaf has a ``node`` id and a ``size``. Only dense clusters exceed ``leaf_size``.
        """
        root = F.xxhash64(F.lit(self.seed), "label", F.size("embedding")).alias("root")
        points_df = points.select("key", "embedding", root)
        size = F.count("*")
        num_trees = F.max("trees")
        miss_rate = F.avg("missed")
        initial_trees = F.sequence(
            F.lit(1), F.when(size > self.leaf_size, self.trees).otherwise(1)
        )
        num_required = F.ceil(
            F.try_divide(num_trees * np.log(1 - self.min_recall), F.log(miss_rate))
        )
        extra_trees = F.when(
            num_required > num_trees,
            F.sequence(num_trees + 1, num_required.cast("int")),
        )

        requests_df = points_df.groupBy("root").agg(
            size.alias("size"), initial_trees.alias("trees")
        )
        members = []
        while True:
            members += self._grow(points_df, requests_df)
            leaves_df = checkpoint(_aggregate_by_point(union_by_name(*members)))
            low_recall_df = (
                leaves_df.groupBy("root")
                .agg(size.alias("size"), extra_trees.alias("trees"))
                .dropna()
            )
            requests_df, metrics = checkpoint_with_metrics(
                low_recall_df, roots=F.count("*")
            )
            if not metrics["roots"]:
                return leaves_df.select("key", "nodes")

    def _grow(
        self, points_df: DataFrame, requests_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Build the requested ``trees`` for each ``root``, yielding each pass's leaf members."""
        pending_df = (
            points_df.join(broadcast_if_small(requests_df), "root")
            .select(
                "key", "embedding", "root", "size", F.explode("trees").alias("tree")
            )
            .withColumns({"node": F.xxhash64("root", "tree"), "together": F.lit(1.0)})
        )
        size = F.col("size")
        is_oversized = size > self.leaf_size
        sample_size = size / self.leaf_size * _SAMPLE_PER_LEAF
        sample_size = F.least(
            F.greatest(sample_size, F.lit(_LEAST_SAMPLE)), F.lit(_GREATEST_SAMPLE)
        )
        while True:
            sample_df = pending_df.filter(
                is_oversized
                & (hash_to_unit_interval("key", "node") * size < sample_size)
            )
            by_node = sample_df.select("node", "size", "key", "embedding").groupBy(
                "node"
            )
            plans_df = by_node.applyInArrow(
                lambda sample: self._plan(sample), "node long, plan binary"
            )
            planned_df = pending_df.join(broadcast_if_small(plans_df), "node", "left")
            assigned_df = checkpoint(
                planned_df.mapInArrow(self._descend, _MEMBER_SCHEMA)
            )
            node_sizes_df = assigned_df.groupBy("node").agg(F.count("*").alias("size"))
            members_df = assigned_df.join(broadcast_if_small(node_sizes_df), "node")
            needs_split = is_oversized & ~F.col("is_crowd")
            yield members_df.filter(~needs_split)

            assignments = F.collect_list(
                F.struct("root", "size", "tree", "node", "together")
            )
            remaining_df, metrics = checkpoint_with_metrics(
                members_df.filter(needs_split)
                .groupBy("key")
                .agg(assignments.alias("places")),
                points=F.count("*"),
            )
            if not metrics["points"]:
                return
            _, vectors_df = split_by_keys(
                points_df.drop("root"), remaining_df.select("key")
            )
            next_pass_df = checkpoint(vectors_df.join(remaining_df, "key"))
            pending_df = next_pass_df.select("key", "embedding", F.inline("places"))

    def _plan(self, sample: pa.Table) -> pa.Table:
        """Split a node's sample, largest subset first, until every subset would fit in a leaf."""
        node = sample["node"][0].as_py()
        weight = sample["size"][0].as_py() / len(sample)
        rng = np.random.default_rng(node % 2**64)
        embeddings = sample.sort_by("key")["embedding"]
        plan, subsets = [_OPEN], {0: normalize_vectors(embeddings.combine_chunks())}
        while subsets and len(plan) < _PLAN_NODES:
            node_idx = max(subsets, key=lambda idx: len(subsets[idx]))
            vectors = subsets.pop(node_idx)
            if len(vectors) * weight <= _FILL_FACTOR * self.leaf_size:
                break
            direction, low, high, projections = self._best_cut(vectors, rng)
            below = projections <= high
            above = projections > low
            if self._is_crowd(vectors, below, above):
                plan[node_idx] = _CROWD
            else:
                plan[node_idx] = direction, low, high, len(plan)
                subsets |= {len(plan): vectors[below], len(plan) + 1: vectors[above]}
                plan += _OPEN, _OPEN
        return pa.table(
            {"node": [node], "plan": [np.array(plan, _NODE_DTYPE).tobytes()]}
        )

    def _best_cut(self, vectors: np.ndarray, rng: np.random.Generator) -> tuple:
        """Return the direction, overlap bounds and projections of the best candidate split.

        The best split minimizes separated neighbors and replicated vectors per unit of entropy.
        """
        candidates = rng.integers(_NUM_DIRECTIONS, size=_TRIED_DIRECTIONS)
        projections = (
            _random_directions(self.seed, vectors.shape[1])[candidates] @ vectors.T
        )
        quantiles = _QUANTILES + self.max_spill * np.array([[-0.5], [0], [0.5]])
        min_low, split_points, max_high = np.quantile(
            projections, quantiles, axis=1, keepdims=True
        )
        low = np.maximum(min_low, split_points - self.spill * self.reach).astype(
            np.float32
        )
        high = np.minimum(max_high, split_points + self.spill * self.reach).astype(
            np.float32
        )

        miss_prob = self._chance_below(
            np.minimum(projections - high, low - projections)
        )
        costs = np.where(
            (projections > low) & (projections <= high), 1, miss_prob
        ).mean(axis=2)
        entropy = -_QUANTILES * np.log(_QUANTILES) - (1 - _QUANTILES) * np.log(
            1 - _QUANTILES
        )
        best = np.unravel_index((costs / entropy[:, None]).argmin(), costs.shape)
        return (
            candidates[best[1]],
            low[best].item(),
            high[best].item(),
            projections[best[1]],
        )

    def _is_crowd(
        self, vectors: np.ndarray, below: np.ndarray, above: np.ndarray
    ) -> bool:
        """Return whether the node is a dense cluster that is not worth splitting.

        Either the split barely shrinks it, or so many pairs are neighbors that an all-pairs
        comparison costs little more than counting them.
        """
        if max(below.mean(), above.mean()) > _MAX_CHILD_FRACTION:
            return True
        vectors, below, above = (
            values[:_CROWD_SAMPLE] for values in (vectors, below, above)
        )
        num_separated = np.count_nonzero(
            vectors[~above] @ vectors[~below].T >= 1 - self.reach**2 / 2
        )
        return num_separated >= max(_CROWD_LINKS, _CROWD_SHARE * len(vectors) ** 2 / 2)

    def _descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each point to the leaves of its node's plan. Nodes without a plan are not split."""
        for points in chunk_vectors(batches):
            vectors = normalize_vectors(points["embedding"])
            plans = points["plan"].fill_null(_NO_PLAN).dictionary_encode()
            data, bounds = get_string_buffers(plans.dictionary)
            nodes = data.view(_NODE_DTYPE)
            plan_starts = bounds[plans.indices] // _NODE_DTYPE.itemsize
            rows, node_idx = np.arange(len(points)), np.zeros(len(points), np.int64)
            recall = points["together"].to_numpy()
            while (is_split := nodes["below"][plan_starts[rows] + node_idx] > 0).any():
                active_rows = rows[is_split]
                splits = nodes[(plan_starts[rows] + node_idx)[is_split]]
                sides, selected, same_side_prob = self._children(
                    vectors[active_rows], splits
                )
                rows = np.append(rows[~is_split], active_rows[selected])
                node_idx = np.append(
                    node_idx[~is_split], splits["below"][selected] + sides
                )
                recall = np.append(
                    recall[~is_split], recall[is_split][selected] * same_side_prob
                )
            leaf_ids = mix64(
                mix64(points["node"].to_numpy().view(np.uint64))[rows]
                + node_idx.view(np.uint64)
            )
            columns = {
                name: points[name].take(rows) for name in ("key", "root", "tree")
            }
            columns |= {"node": leaf_ids.view(np.int64), "together": recall}
            yield pa.record_batch(
                columns | {"is_crowd": nodes["below"][plan_starts[rows] + node_idx] < 0}
            )

    def _children(
        self, vectors: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each child assignment's side, vector row and probability that a neighbor follows.

        If a vector spills to both sides, a neighbor counts on only one, so probabilities add up.
        """
        directions = _random_directions(self.seed, vectors.shape[1])[
            splits["direction"]
        ]
        projections = np.einsum("ij,ij->i", vectors, directions)
        low, high = splits["low"], splits["high"]
        in_child = np.stack([projections <= high, projections > low])
        below_prob = self._chance_below(
            np.select(~in_child, [low, high], (low + high) / 2) - projections
        )
        return *np.nonzero(in_child), np.stack([below_prob, 1 - below_prob])[in_child]

    def _chance_below(self, margin: np.ndarray) -> np.ndarray:
        """Return the probability that a neighbor projects less than ``margin`` above a vector.

        Approximates the normal CDF with the sigmoid of a cubic polynomial.
        """
        z_scores = margin / max(self.reach, 1e-9)
        return sigmoid(1.5976 * z_scores + 0.070566 * z_scores**3)


def chunk_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of bounded size whose vectors all have the same dimension."""
    for batch in batches:
        widths = pc.list_value_length(batch["embedding"]).to_numpy()
        for width in np.unique(widths).tolist():
            same_width = batch.filter(widths == width)
            for rows in chunk_slices(np.full(len(same_width), width), _CHUNK_VALUES):
                yield same_width[rows]


def scale_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return same-dimension vectors and their norms, scaled by powers of two to avoid overflow."""
    vectors = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of the same dimension."""
    vectors, norms = scale_vectors(embeddings)
    return vectors / norms[:, None]


@lru_cache(maxsize=2)
def _random_directions(seed: int, width: int) -> np.ndarray:
    """Return random projection directions.

    They are scaled so that a random displacement's projection has a standard deviation equal to
    the displacement's length.
    """
    directions = np.random.default_rng(seed).normal(size=(_NUM_DIRECTIONS, width))
    return (
        directions * np.sqrt(width) / np.linalg.norm(directions, axis=1, keepdims=True)
    )


def _aggregate_by_point(members_df: DataFrame) -> DataFrame:
    """Return each point's ``nodes``, tree count and probability that all trees miss a neighbor."""
    by_tree = members_df.repartition("key").groupBy("key", "root", "tree")
    miss_prob = F.greatest(1 - F.sum("together"), F.lit(0.0)).alias("parted")
    per_tree_df = by_tree.agg(
        miss_prob, F.collect_list(F.struct("node", "size")).alias("nodes")
    )
    return per_tree_df.groupBy("key", "root").agg(
        F.flatten(F.collect_list("nodes")).alias("nodes"),
        F.max("tree").alias("trees"),
        F.product("parted").alias("missed"),
    )
