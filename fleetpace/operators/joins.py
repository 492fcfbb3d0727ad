"""Helpers for joins and unions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.storage import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping the left keys. Supports inner and all left joins."""
    renames = {key: f"_right_{key}" for key in on}
    condition = [
        F.col(key).eqNullSafe(F.col(renamed)) for key, renamed in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(
    frame: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it fits within ``max_bytes``.

    Use this when the other side may be skewed. Broadcasting avoids shuffling the other side,
    which adaptive query execution (AQE) would already have started. Otherwise, the checkpoint
    lets AQE split skewed partitions, which it cannot do when joining directly to an aggregate.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    checkpointed, metrics = checkpoint_with_metrics(frame, size=F.sum(row_bytes))
    return (
        F.broadcast(checkpointed)
        if (metrics["size"] or 0) <= max_bytes
        else checkpointed
    )


def is_broadcast(df: DataFrame) -> bool:
    """Return whether a result of :func:`broadcast_if_small` has a broadcast hint."""
    return df._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint"
