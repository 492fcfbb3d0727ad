"""Column expressions and shard sizing helpers shared by the corpus operators."""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(col_name, F.lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of ``df`` not in ``excluded``, quoted to allow special characters."""
    col_names = (name for name in df.columns if name.lower() not in excluded)
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in col_names]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas, so it would otherwise
    re-evaluate ``value`` for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def typed_lit(value: object, data_type: str) -> Column:
    """Build a nested literal of the given type, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def estimate_column_bytes(df: DataFrame, col_name: str) -> int:
    """Estimate a non-null column's size in bytes, with per-row overhead so empty values count."""
    return df.agg(F.sum(F.octet_length(col_name).cast("long") + 32)).first()[0] or 0


def shard_count(total_size: int, shard_size: int) -> int:
    """Return the number of shards of about ``shard_size`` needed for ``total_size`` (minimum 1)."""
    return max(1, math.ceil(total_size / shard_size))


def parallel_shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Like :func:`shard_count`, but return at least the number of shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        shard_count(total_size, shard_size),
    )


def hash_to_unit_interval(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int, *keys: Column | str
) -> DataFrame:
    """Return a deterministic hash-based sample of at most ``max_rows`` out of ``total_rows``.

    Most rows are filtered out before the shuffle, so only slightly over ``max_rows`` are sorted.
    """
    sample_key = hash_to_unit_interval(*keys)
    candidates_df = df.filter(sample_key < (1.1 * max_rows + 20) / max(total_rows, 1))
    return candidates_df.orderBy(sample_key).limit(max_rows)
