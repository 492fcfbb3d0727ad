"""Subtree aggregates for a hierarchy that may be deep and may contain cycles.

Uses pointer doubling: each iteration doubles how far a node's totals have propagated upwards. This
takes a logarithmic number of passes over one row per node and never builds the transitive closure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.operators.joins import union_by_name
from fleetpace.operators.running import running_max
from fleetpace.storage import checkpoint, checkpoint_with_metrics

_CYCLE_BLOCK_SIZE = 100_000


def roll_up(nodes: DataFrame) -> DataFrame:
    """Aggregate rows of ``node``, ``parent`` and ``weight`` over each node and its descendants.

    Every non-null parent must also be a node. Adds ``members``, ``total_weight``, ``in_loop`` and
    ``depth``, the maximum shortest-path distance from any member to the node.
    """
    nodes = checkpoint(nodes)
    state = _run_pointer_doubling(nodes)
    tree_totals = state.filter(~F.col("in_loop")).select(
        "node", "members", "total_weight", "depth"
    )
    totals = union_by_name(
        tree_totals.withColumn("in_loop", F.lit(False)),
        _compute_cycle_totals(state).withColumn("in_loop", F.lit(True)),
    )
    return nodes.join(totals, "node")


def _subtree_aggregates() -> list[Column]:
    return [
        F.sum("members").alias("members"),
        F.sum("total_weight").alias("total_weight"),
        F.max("depth").alias("depth"),
    ]


def _run_pointer_doubling(nodes: DataFrame) -> DataFrame:
    """Compute final totals for nodes outside cycles, and a ``landmark`` for nodes in cycles.

    A landmark is the smallest reachable node and the distance to it; it identifies a cycle and each
    node's position in it. Once doubling the stride no longer shrinks the set of pointer targets,
    that set contains only cycle nodes.
    """
    state = nodes.select(
        "node",
        "parent",
        F.col("parent").alias("target"),
        F.struct("node", F.lit(0).cast("long").alias("steps")).alias("landmark"),
        F.lit(1).cast("long").alias("members"),
        F.col("weight").alias("total_weight"),
        F.lit(0).cast("long").alias("depth"),
        "weight",
    )
    stride, prev_target_count = 1, None
    while True:
        state, metrics = checkpoint_with_metrics(
            _pointer_doubling_step(state, stride),
            landed_on=F.count_if("in_loop"),
            unplaced=F.count_if(F.col("in_loop") & F.col("new_landmark")),
        )
        if metrics["landed_on"] in (0, prev_target_count) and not metrics["unplaced"]:
            return state
        stride = stride * 2
        prev_target_count = metrics["landed_on"]


def _pointer_doubling_step(state: DataFrame, stride: int) -> DataFrame:
    """Add each node's totals to its ``target``, ``stride`` levels up, then double the pointer."""
    descendant_totals = (
        state.dropna(subset="target")
        .groupBy(F.col("target").alias("node"))
        .agg(F.struct(*_subtree_aggregates()).alias("below"))
    )
    next_landmark = F.col("landmark").withField(
        "steps", F.col("landmark.steps") + stride
    )
    targets = state.select("node", "target", next_landmark).toDF(
        "target", "next_target", "further"
    )
    return (
        state.join(descendant_totals, "node", "left")
        .join(targets, "target", "left")
        .select(
            "node",
            "parent",
            F.col("next_target").alias("target"),
            F.least("landmark", "further").alias("landmark"),
            *(
                (F.col(total) + F.coalesce(f"below.{total}", F.lit(0))).alias(total)
                for total in ("members", "total_weight")
            ),
            F.greatest("depth", F.col("below.depth") + stride).alias("depth"),
            "weight",
            F.col("below").isNotNull().alias("in_loop"),
            (F.col("further") < F.col("landmark")).alias("new_landmark"),
        )
    )


def _compute_cycle_totals(state: DataFrame) -> DataFrame:
    """Compute totals for cycle nodes, counting each tree attached to the cycle once."""
    cycle_nodes = state.filter("in_loop")
    self_totals = cycle_nodes.select(
        "node",
        F.lit(1).alias("members"),
        F.col("weight").alias("total_weight"),
        F.lit(0).alias("depth"),
        F.col("landmark.node").alias("loop"),
        F.col("landmark.steps").alias("place"),
    )
    child_totals = state.filter(~F.col("in_loop")).select(
        F.col("parent").alias("node"),
        "members",
        "total_weight",
        (F.col("depth") + 1).alias("depth"),
    )
    trees = checkpoint(
        union_by_name(self_totals, child_totals)
        .groupBy("node")
        .agg(
            F.max("loop").alias("loop"),
            F.max("place").alias("place"),
            *_subtree_aggregates(),
        )
        .dropna(subset="loop")
        .withColumn("depth", F.col("depth") + F.col("place"))
    )
    cycle_totals = trees.groupBy("loop").agg(
        *_subtree_aggregates(), F.count("*").alias("length")
    )

    # Depths are now distances to the landmark. The path from a tree attached between a node and
    # the landmark must wrap around the cycle to reach that node.
    nodes = trees.select("node", "loop", "place")
    shifted_depths = trees.select("loop", (F.col("place") + 1).alias("place"), "depth")
    running_depths = running_max(
        union_by_name(nodes, shifted_depths),
        "depth",
        "passed",
        by=["loop"],
        order=["place"],
        block=F.floor(F.col("place") / _CYCLE_BLOCK_SIZE),
    )
    depth = F.greatest("depth", F.col("passed") + F.col("length")) - F.col("place")
    return (
        running_depths.dropna(subset="node")
        .drop("depth")
        .join(cycle_totals, "loop")
        .select("node", "members", "total_weight", depth.alias("depth"))
    )
