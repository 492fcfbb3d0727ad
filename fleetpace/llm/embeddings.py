"""Near-duplicate vector detection using a forest of random-projection spill trees.

The trees (:mod:`fleetpace.llm.spill_trees`) bucket candidate matches into small leaves for
pairwise comparison. Verified matches are then merged into connected components.

Each vector belongs to many leaves, so it is shuffled as a sketch quantized to four bits per
component. Sketches have known error bounds, so they prune most pairs without dropping a true match.
Full vectors are only sent to leaves where they may have a match, for exact comparison.

A dense cluster of near duplicates can't be split without losing many matches, so it stays in one
leaf and is compared in bounded-size tiles. Tiles emit counts and a spanning forest, not all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.shipping import distribute_code
from fleetpace.llm.spill_trees import (
    SpillTrees,
    scale_vectors,
    normalize_vectors,
    chunk_vectors,
)
from fleetpace.operators.components import connected_components
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.storage import checkpoint

# Added to a sketch's error bound to allow for floating-point rounding.
_ROUNDING_TOLERANCE = 1e-5
_TILE_KEYS = ("width", "leaf", "low", "high")


@dataclass(frozen=True)
class ProjectionForest:
    """Matches vectors with the same ``label`` and a cosine similarity of at least ``min_cosine``.

    ``spill`` is the overlap width on each side of a split, relative to the match distance
    threshold. The overlap holds at most a ``max_spill`` fraction of a node's vectors. A match is
    missed only if every tree separates the pair. Each label gets ``trees`` trees, or more if needed
    for an expected recall of ``min_recall`` on pairs exactly at the threshold. Splits are chosen
    from samples of at most 1,536 vectors per node, but every vector is indexed.
    """

    min_cosine: float = 0.98
    trees: int = 6
    leaf_size: int = 384
    spill: float = 0.5
    max_spill: float = 0.1
    min_recall: float = 0.98
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.min_cosine <= 1
            or min(self.trees, self.leaf_size) < 1
            or self.spill < 0
        ):
            raise ValueError(
                "min_cosine must be in (0, 1], and the other settings positive"
            )
        if not (0 <= self.max_spill <= 0.25 and 0 <= self.min_recall < 1):
            raise ValueError("max_spill must be in [0, 0.25], and min_recall in [0, 1)")

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Assign each row of ``vec_id``, ``embedding`` and ``label`` to a near-duplicate group.

        Returns ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` (the
        smallest id in the connected component) and ``kept`` (whether that is the row's own id).

        A row has no matches if its id, label or vector is null, or its vector is empty, zero, or
        has a null or non-finite component. Vectors of different dimensions never match, and the
        ``min_cosine`` threshold is inclusive. Duplicate rows match each other. Other columns are
        ignored, and empty input returns no rows.
        """
        distribute_code(embeddings.sparkSession)
        keyed = embeddings.select(
            F.col("vec_id").cast("long"), "label", "embedding", _key()
        )
        points = checkpoint(
            keyed.filter(F.col("key").isNotNull())
            .groupBy("key", "label", "embedding")
            .agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
        )
        candidates = self._candidates(points).join(points, "key")
        tile_results = checkpoint(
            candidates.groupBy("label", *_TILE_KEYS).applyInArrow(
                lambda tile: self._compare(tile),
                "key binary, point long, root long, links long",
            )
        )
        roots = connected_components(tile_results.select("point", "root")).toDF(
            "point", "root"
        )
        match_counts = tile_results.groupBy("key").agg(F.sum("links").alias("links"))
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        matched = (
            points.join(match_counts, "key", "left")
            .filter(n_links > 0)
            .join(roots, "point", "left")
            .select(
                "key",
                n_links.alias("n_links"),
                F.coalesce("root", "point").alias("root"),
            )
        )
        component_id = F.coalesce("root", "vec_id")
        return keyed.join(broadcast_if_small(matched), "key", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    @property
    def _reach(self) -> float:
        """The maximum Euclidean distance between two matching unit vectors."""
        return np.sqrt(2 - 2 * self.min_cosine)

    def _candidates(self, points: DataFrame) -> DataFrame:
        """Return one row per point and tile where the sketches indicate a possible match."""
        sketches = points.select("key", "embedding").mapInArrow(
            _quantize_vectors, "key binary, width int, sketch binary, error float"
        )
        tiles = self._tiles(self._leaves(points).join(sketches, "key"))
        schema = tiles.drop("sketch", "error").schema
        return tiles.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: self._screen(tile), schema
        )

    def _leaves(self, points: DataFrame) -> DataFrame:
        """Build the trees and return each point's leaf ``nodes`` with their sizes."""
        tree_params = (
            self.trees,
            self.leaf_size,
            self.spill,
            self.max_spill,
            self.min_recall,
        )
        return SpillTrees(self._reach, *tree_params, self.seed).leaves(points)

    def _tiles(self, points: DataFrame) -> DataFrame:
        """Split leaves into blocks and replicate each point to all tiles that include its block."""
        num_blocks = F.ceil(F.col("size") / self.leaf_size)
        members = (
            points.select("*", F.inline("nodes"))
            .filter(F.col("size") > 1)
            .withColumn("block", F.pmod(F.xxhash64("key", "node"), num_blocks))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        )
        return members.select(
            *("key", "width", "sketch", "error", "block"),
            F.col("node").alias("leaf"),
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            F.filter("nodes.node", lambda leaf: leaf < F.col("node")).alias(
                "earlier_leaves"
            ),
        )

    def _screen(self, tile: pa.Table) -> pa.Table:
        """Keep points whose sketch is within match distance of another, given both error bounds."""
        packed = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8)
        approx = _dequantize_vectors(packed.reshape(len(tile), -1))
        errors = tile["error"].to_numpy()
        is_candidate = (
            2 - 2 * (approx @ approx.T) <= (self._reach + errors[:, None] + errors) ** 2
        )
        tile, is_candidate = _get_owned_pairs(tile, is_candidate)
        return tile.filter(is_candidate.any(axis=1)).drop_columns(["sketch", "error"])

    def _compare(self, tile: pa.Table) -> pa.Table:
        """Return each matched point's match count and smallest connected id within the tile."""
        vectors, norms = scale_vectors(tile["embedding"].combine_chunks())
        cosines = vectors @ vectors.T / np.outer(norms, norms)
        tile, adjacency = _get_owned_pairs(tile, cosines >= self.min_cosine)
        match_counts = adjacency @ tile["copies"].to_numpy()
        roots = _find_component_roots(tile["point"].to_numpy(), adjacency)
        columns = {
            "key": tile["key"],
            "point": tile["point"],
            "root": roots,
            "links": match_counts,
        }
        return pa.table(columns).filter(match_counts > 0)


def _key() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row is invalid for matching."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid_vector = is_finite & F.exists("embedding", lambda value: value != 0)
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(n), "label", "embedding")), 16, "0")
        for n in (0, 1)
    )
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return F.when(has_id_and_label & is_valid_vector, F.unhex(F.concat(*hashes))).alias(
        "key"
    )


def _quantize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantize vectors to 4 bits per component; ``error`` is the unit vector's L2 error."""
    for points in chunk_vectors(batches):
        normalized = normalize_vectors(points["embedding"])
        dim = normalized.shape[1]
        normalized = np.pad(normalized, ((0, 0), (0, dim % 2)))
        levels = 7.5 + 7.5 * normalized / np.abs(normalized).max(axis=1, keepdims=True)
        high_nibbles, low_nibbles = np.hsplit(np.rint(levels).astype(np.uint8), 2)
        packed = high_nibbles << 4 | low_nibbles
        columns = {
            "key": points["key"],
            "width": np.full(len(packed), dim, np.int32),
            "sketch": pa.array(map(bytes, packed), pa.binary()),
            "error": np.float32(
                np.linalg.norm(normalized - _dequantize_vectors(packed), axis=1)
                + _ROUNDING_TOLERANCE
            ),
        }
        yield pa.record_batch(columns)


def _dequantize_vectors(packed: np.ndarray) -> np.ndarray:
    """Decode packed sketches into unit vectors."""
    levels = np.hstack([packed >> 4, packed & 15]) - 7.5
    return levels / np.linalg.norm(levels, axis=1, keepdims=True)


def _get_owned_pairs(
    tile: pa.Table, adjacency: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the tile's paired points and an adjacency matrix of the pairs this tile owns.

    A pair is owned by the tile for its two blocks in the first leaf that contains both points.
    """
    adjacency = np.triu(adjacency, 1)
    adjacency |= adjacency.T
    if tile["low"][0] != tile["high"][0]:
        blocks = tile["block"].to_numpy()
        adjacency &= blocks[:, None] != blocks
    has_pair = adjacency.any(axis=1)
    tile = tile.filter(has_pair)
    adjacency = adjacency[has_pair][:, has_pair]

    earlier_leaves = tile["earlier_leaves"].combine_chunks()
    leaves, leaf_indices = np.unique(earlier_leaves.flatten(), return_inverse=True)
    membership = np.zeros((len(tile), len(leaves)), np.float32)
    membership[pc.list_parent_indices(earlier_leaves).to_numpy(), leaf_indices] = 1
    return tile, adjacency & (membership @ membership.T == 0)


def _find_component_roots(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    src, dst = np.nonzero(adjacency)
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return roots
