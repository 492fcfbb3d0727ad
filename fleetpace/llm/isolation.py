"""Isolation forest anomaly detection: points isolated by few random splits are anomalies.

See Liu, Ting and Zhou, "Isolation Forest" (2008). Each split threshold is sampled between the
node's minimum and maximum. If an out-of-range point had been in the node during training, the
threshold could have fallen in the gap and isolated it immediately. Path lengths are discounted by
that probability; otherwise a distant outlier would score the same as the outermost training point.
"""

import math
from dataclasses import dataclass

import numpy as np

_NODE_DTYPE = np.dtype(
    [
        ("feature", np.intp),
        ("low", float),
        ("cut", float),
        ("high", float),
        ("rest", float),
    ]
)
_LEAF = -1
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as one row of ``nodes`` per tree; node ``i`` has children ``2i + 1, 2i + 2``.

    A leaf's ``rest`` field is the expected remaining path length if it were split further.
    """

    nodes: np.ndarray
    tree_points: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        *,
        trees: int = 100,
        tree_points: int = 256,
        tolerance: float = 0.0,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on an independent random sample of ``tree_points`` rows of ``points``.

        Each node's range is padded by ``tolerance`` on both sides. Otherwise even a tiny value for
        a feature absent from the training data would isolate a point.
        """
        rng = np.random.default_rng(seed)
        tree_points = min(tree_points, len(points))
        num_internal = 2 ** math.ceil(math.log2(max(tree_points, 1))) - 1
        nodes = np.zeros((trees, 2 * num_internal + 1), _NODE_DTYPE)
        nodes["feature"] = _LEAF
        for tree in nodes:
            stack = [(0, points[rng.choice(len(points), tree_points, replace=False)])]
            while stack:
                node_id, samples = stack.pop()
                if node_id >= num_internal or len(samples) < 2:
                    tree["rest"][node_id] = average_path_length(len(samples))
                    continue
                feature = rng.integers(points.shape[1])
                values = samples[:, feature]
                low = values.min() - tolerance
                high = values.max() + tolerance
                threshold = rng.uniform(low, high)
                tree[node_id] = feature, low, threshold, high, 0
                is_right = values > threshold
                stack += (2 * node_id + 1, samples[~is_right]), (
                    2 * node_id + 2,
                    samples[is_right],
                )
        return cls(nodes, tree_points)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score: up to about 0.5 for inliers, and at most 1.

        A forest fitted on fewer than two points scores every row as 0.
        """
        if self.tree_points < 2:
            return np.zeros(len(points))
        chunks = np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
        mean_path_lengths = np.concatenate(
            [self._paths(chunk).mean(axis=1) for chunk in chunks]
        )
        return 2 ** (-mean_path_lengths / average_path_length(self.tree_points))

    def _paths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected path length of each point (rows) in each tree (columns)."""
        rows, trees = np.ogrid[: len(points), : len(self.nodes)]
        node_ids = np.zeros((len(points), len(self.nodes)), np.intp)
        path_length = np.zeros(node_ids.shape)
        reach_prob = np.ones(node_ids.shape)
        while reach_prob.any():
            node = self.nodes[trees, node_ids]
            is_split = node["feature"] != _LEAF
            value = points[rows, node["feature"]]
            path_length += reach_prob * np.where(is_split, 1, node["rest"])
            span = node["high"] - node["low"]
            widened = np.maximum(node["high"], value) - np.minimum(node["low"], value)
            reach_prob *= is_split * np.divide(
                span, widened, np.ones(node_ids.shape), where=widened > 0
            )
            node_ids = np.where(
                is_split, 2 * node_ids + 1 + (value > node["cut"]), node_ids
            )
        return path_length


def average_path_length(num_points: int) -> float:
    """Return the mean leaf depth of a random binary tree over ``num_points`` points."""
    return 2 * sum(1 / size for size in range(2, num_points + 1))
