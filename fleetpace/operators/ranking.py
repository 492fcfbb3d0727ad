"""Violation counts per driver and top-N rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.functions.text import is_not_blank, normalize_text

RANKING_COLUMNS = ("driver_name", "site", "violation_count")


def filter_named_drivers(df: DataFrame) -> DataFrame:
    """Keep rows with a non-blank driver name for ranking. Detail reports still include all rows."""
    return df.filter(is_not_blank("driver_name"))


def count_by_driver(df: DataFrame) -> DataFrame:
    """Count rows per named driver and site, displaying the spelling of each that sorts first.

    Rows are counted by exact spelling, then merged by normalized value. This keeps the pass over
    all rows a hash aggregate, whereas ``min`` over strings would require a sort aggregate.
    """
    return (
        filter_named_drivers(df)
        .groupBy("driver_name", "site")
        .count()
        .groupBy(normalize_text("driver_name"), normalize_text("site"))
        .agg(
            F.min("driver_name").alias("driver_name"),
            F.min("site").alias("site"),
            F.sum("count").alias("violation_count"),
        )
        .select(*RANKING_COLUMNS)
    )


def rank_order() -> list[Column]:
    """Return the sort order: violation count descending, then name, then site (nulls first)."""
    return [
        F.desc("violation_count"),
        normalize_text("driver_name"),
        normalize_text("site"),
    ]


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark also applies the limit
    before the shuffle, so a large group sends only ``limit`` rows from each task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def most_frequent(value: Column | str, weight: Column | str) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by smallest value."""
    return F.min_by(
        value, F.when(F.isnotnull(value), F.struct(F.negative(weight), value))
    )
