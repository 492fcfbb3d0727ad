"""Running totals and maxima that avoid sorting all rows for a key in a single task.

Unlike a plain window, these split the ordered rows into blocks and scan each independently.
Only one summary row per block is combined to compute the carry-over from preceding blocks.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.storage import checkpoint


def running_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add ``output_col`` with the running sum of ``value_col`` per key, including tied rows.

    ``by`` and ``block`` must not be null, and ``block`` must be non-decreasing along ``order``.
    """
    partials = _add_block_aggregates(df, F.sum, value_col, by, order, block)
    total = F.col("_local") + F.coalesce("_carried", F.lit(0))
    return partials.select(*df.columns, total.alias(output_col))


def running_max(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Like :func:`running_sum`, but compute the running maximum, ignoring nulls.

    Applied to a struct whose first field is a timestamp, this is an as-of lookup.
    """
    partials = _add_block_aggregates(df, F.max, value_col, by, order, block)
    return partials.select(
        *df.columns, F.greatest("_local", "_carried").alias(output_col)
    )


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], weight_col: str | None = None
) -> DataFrame:
    """Add a 1-based global row number as ``position``. ``order`` must have no ties.

    An integer ``weight_col`` requires a second shuffle and adds its running sum as ``cumulative``,
    plus the grand totals ``total_rows`` and ``total_weight``. Only two statistics per partition
    are collected from the executors.
    """
    # Range boundaries are sampled, so checkpoint before anything depends on them.
    partitioned = df.repartitionByRange(*order).withColumn(
        "_block", F.spark_partition_id()
    )
    if weight_col is None:
        return _number_within_partitions(partitioned, order).select(
            *df.columns, "position"
        )
    partitioned = checkpoint(partitioned)
    stats = _collect_partition_stats(partitioned, F.sum(weight_col))
    row_offsets, weight_offsets = (
        list(accumulate(totals, initial=0)) for totals in stats
    )

    window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block = F.col("_block")
    return partitioned.select(
        *df.columns,
        (_long_array(row_offsets)[block] + F.count("*").over(window)).alias("position"),
        (_long_array(weight_offsets)[block] + F.sum(weight_col).over(window)).alias(
            "cumulative"
        ),
        F.lit(row_offsets[-1]).cast("long").alias("total_rows"),
        F.lit(weight_offsets[-1]).cast("long").alias("total_weight"),
    )


def _number_within_partitions(
    partitioned: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort within partitions, then offset each partition's consecutive IDs to global positions."""
    sorted_df = partitioned.sortWithinPartitions(*order)
    with_ids = checkpoint(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    sizes, first_ids = _collect_partition_stats(with_ids, F.min("_id"))
    offsets = [
        start - first for start, first in zip(accumulate(sizes, initial=1), first_ids)
    ]
    return with_ids.withColumn(
        "position", F.col("_id") + _long_array(offsets)[F.col("_block")]
    )


def _collect_partition_stats(
    partitioned: DataFrame, aggregate: Column
) -> list[tuple[int, ...]]:
    """Collect row counts and aggregate values in partition order, using 0 for empty partitions."""
    rows = partitioned.groupBy("_block").agg(F.count("*"), aggregate).collect()
    stats = {block: (row_count, value) for block, row_count, value in rows}
    return list(
        zip(*(stats.get(block, (0, 0)) for block in range(max(stats, default=0) + 1)))
    )


def _long_array(values: list[int]) -> Column:
    """Build an ``array<long>`` from a single literal, as a per-partition list can be large."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _add_block_aggregates(
    df: DataFrame,
    aggregate: Callable[[str], Column],
    value_col: str,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    with_block = df.withColumn("_block", block)
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        with_block.groupBy(*by, "_block")
        .agg(aggregate(value_col).alias("_summary"))
        .select(*by, "_block", aggregate("_summary").over(preceding).alias("_carried"))
    )
    local_agg = aggregate(value_col).over(
        Window.partitionBy(*by, "_block").orderBy(*order)
    )
    return with_block.withColumn("_local", local_agg).join(
        carry_over, [*by, "_block"], "left"
    )
