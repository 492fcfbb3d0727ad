"""Helpers for avoiding data skew caused by duplicate rows.

Identical rows always have the same partition key, so a shuffle would send them all to one task.
Instead, operators process each distinct row once and join the result back to its duplicates,
since Spark can split a skewed join across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.operators.repeats import split_by_keys
from fleetpace.storage import checkpoint_with_metrics


def split_by_repeated_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``doc_id`` is guaranteed unique and all remaining rows.

    Null counts as an id, and only the id column is scanned to detect duplicates. If there are none,
    the optimizer knows the second DataFrame is empty and prunes any plan built on it.
    """
    duplicate_counts_df = df.groupBy("doc_id").count().filter(F.col("count") > 1)
    duplicate_ids_df, metrics = checkpoint_with_metrics(
        duplicate_counts_df.select("doc_id"), ids=F.count("*")
    )
    return split_by_keys(df, duplicate_ids_df) if metrics["ids"] else (df, df.limit(0))
