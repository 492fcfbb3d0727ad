"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.operators.joins import broadcast_if_small
from fleetpace.operators.running import running_sum
from fleetpace.storage import checkpoint


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null count (``values``) and an interpolated percentile per fraction.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. This counts each
    value instead, then uses cumulative counts to find the values at the target ranks.
    """
    counts = df.dropna(subset=value_col).groupBy(*by, value_col).count()
    partitioned = checkpoint(
        counts.repartitionByRange(*by, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_sizes = partitioned.groupBy(*by).agg(F.sum("count").alias("values"))
    ranked = running_sum(
        partitioned,
        "count",
        "_through",
        by=by,
        order=[value_col],
        block=F.col("_range"),
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, F.col(value_col)))

    def percentile(fraction: float) -> Column:
        position = (F.col("values") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        ranked.join(broadcast_if_small(group_sizes), list(by))
        .groupBy(*by, "values")
        .agg(
            *(percentile(fraction).alias(name) for name, fraction in fractions.items())
        )
    )
