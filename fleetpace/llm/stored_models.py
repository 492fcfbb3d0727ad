"""Estimate Kneser-Ney models of any size from a table of n-gram counts.

Discounts, context totals and lower-order counts are Spark aggregations over all 4-grams. Results
are written to sorted hash arrays in the shared folder (:mod:`fleetpace.llm.hash_arrays`), so no
process has to hold a whole model in memory and no n-gram is pruned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.llm.batches import mix64
from fleetpace.llm.hash_arrays import SHARD_ENTRIES, store_hash_arrays
from fleetpace.llm.kneser_ney import ORDER, UNIT_BITS, KneserNey
from fleetpace.llm.shipping import distribute_code
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.storage import checkpoint


def estimate_models(
    counts_df: DataFrame, num_models: int, shard_entries: int = SHARD_ENTRIES
) -> list[KneserNey]:
    """Estimate models 0 to ``num_models - 1`` from the count ``n`` per ``model`` and ``gram``.

    Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    """
    distribute_code(counts_df.sparkSession)
    order, n = F.col("order"), F.col("n")
    highest_order_df = counts_df.filter(n > 0).select(
        "model", F.lit(ORDER).alias("order"), "gram", "n"
    )
    lower_order_df = (
        highest_order_df.withColumn(
            "order", F.explode(F.sequence(F.lit(2), F.lit(ORDER)))
        )
        .select("model", (order - 1).alias("order"), _ngram_suffix(order).alias("gram"))
        .distinct()
        .groupBy("model", "order", _ngram_suffix(order).alias("gram"))
        .count()
    )
    ngrams_df = checkpoint(highest_order_df.union(lower_order_df))
    n1, n2 = (F.count_if(n == frequency) + 1 for frequency in (1, 2))
    discounts_df = ngrams_df.groupBy("model", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )

    # A context has at most one continuation per code unit, so window partitions are bounded.
    context = F.shiftrightunsigned("gram", UNIT_BITS)
    context_window = Window.partitionBy(context, "model", "order")
    total = F.sum(n).over(context_window)
    discount = F.col("discount")
    is_first = F.col("gram") == F.min("gram").over(context_window)
    weights_df = ngrams_df.join(
        broadcast_if_small(discounts_df), ["model", "order"]
    ).select(
        (2 * (F.col("model") * ORDER + order - 1)).cast("int").alias("array"),
        "gram",
        ((n - discount) / total).alias("share"),
        F.when(is_first, discount * F.count("*").over(context_window) / total).alias(
            "remainder"
        ),
    )
    unpivoted = F.stack(
        F.lit(2), "array", "gram", "share", F.col("array") + 1, context, "remainder"
    )
    entries_df = weights_df.select(unpivoted.alias("array", "key", "value")).dropna()

    @F.arrow_udf("long")
    def hash_keys(keys: pa.Array) -> pa.Array:
        return pa.array(mix64(keys.to_numpy().view(np.uint64)).view(np.int64))

    entries_df = entries_df.select(
        "array", hash_keys("key").alias("hash"), F.col("value").cast("float")
    )
    arrays = store_hash_arrays(entries_df, 2 * ORDER * num_models, shard_entries)
    per_model = (
        arrays[start : start + 2 * ORDER] for start in range(0, len(arrays), 2 * ORDER)
    )
    return [
        KneserNey(shares=tables[::2], remainders=tables[1::2]) for tables in per_model
    ]


def _ngram_suffix(length: Column) -> Column:
    masks = [(1 << UNIT_BITS * num_units) - 1 for num_units in range(ORDER)]
    return F.col("gram").bitwiseAND(F.lit([*masks, -1])[length])
