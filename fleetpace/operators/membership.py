"""An existence join that avoids shuffling the large side when the lookup set is small."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.operators.joins import broadcast_if_small

MAX_INLINE_MEMBERS = 2000
MAX_INLINE_BYTES = 512


class TextSet:
    """Membership lookup over the distinct non-null values of a single-column DataFrame.

    Spark cannot tell in advance that a large table has low cardinality, and would shuffle the
    rows being flagged. The set is therefore measured once: with at most ``max_inline`` members of
    at most ``MAX_INLINE_BYTES`` each, it becomes a literal ``IN`` list. Otherwise it is joined.
    """

    def __init__(self, values: DataFrame, max_inline: int = MAX_INLINE_MEMBERS) -> None:
        members = values.toDF("_member").dropna().distinct()
        inline_value = F.when(
            F.octet_length("_member") <= MAX_INLINE_BYTES, F.col("_member")
        )
        sample = [row[0] for row in members.select(inline_value).take(max_inline + 1)]
        self._inline = (
            sorted(sample) if len(sample) <= max_inline and None not in sample else None
        )
        self._members = broadcast_if_small(members) if self._inline is None else None

    def flag(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` indicating whether ``value`` is in the set (false for null)."""
        if self._inline is not None:
            return df.withColumn(
                output_col, F.coalesce(value.isin(self._inline), F.lit(False))
            )
        joined = df.join(self._members, value == F.col("_member"), "left")
        return joined.withColumn(output_col, F.col("_member").isNotNull()).drop(
            "_member"
        )
