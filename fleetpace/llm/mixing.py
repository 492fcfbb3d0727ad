"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents, shuffled once per epoch. A document's virtual finish
time is the cumulative word count of its queue divided by the source's target. When sorted by
finish time, every prefix of the stream contains the sources in the target proportions, so
truncating it at the budget gives the mix. See Demers, Keshav and Shenker, "Analysis and Simulation
of a Fair Queueing Algorithm" (1989).

Running totals are computed over range partitions, so a large source is spread over many tasks.
Texts are excluded from the sorts, and neither texts nor the source list are collected on one node.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.columns import text_or_empty, word_count
from fleetpace.operators.joins import broadcast_if_small, join_null_safe
from fleetpace.operators.running import add_global_row_number
from fleetpace.storage import checkpoint, checkpoint_with_metrics

WeightFunction = Callable[[Column, Column], Column]

_DOCUMENT_KEYS = ("doc_id", "source", "variant")


def cyclic_weights(cycle: Sequence[int]) -> WeightFunction:
    """Return a weight function that repeats ``cycle`` over the sources in name order."""
    if not cycle or min(cycle) <= 0:
        raise ValueError("weights must be positive")
    return lambda _source, rank: F.lit(list(cycle))[(rank % len(cycle)).cast("int")]


@dataclass(frozen=True)
class MixPlan:
    """A sampling and ordering plan for ``documents``.

    ``queue`` has one row per input row and epoch, with ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``epoch``, ``finish``, the 1-based ``position`` in the stream,
    and a ``served`` flag for rows selected within the budget.
    """

    documents: DataFrame
    queue: DataFrame
    has_repeats: bool

    def allocation(self) -> DataFrame:
        """Return the source size and target, ``copies`` and words ``taken`` for each input row."""
        size_cols = ("size", "source_size", "target")
        counts_df = self.queue.groupBy(*_DOCUMENT_KEYS, "repeat", *size_cols).agg(
            F.count_if("served").alias("copies")
        )
        words_taken = (F.col("size") * F.col("copies")).alias("taken")
        return counts_df.select("doc_id", *size_cols, words_taken, "source", "copies")

    def stream(self) -> DataFrame:
        """Return the mix: ``position``, ``epoch`` and the input row as a ``document`` struct."""
        selected_df = self.queue.filter("served").select(
            *_DOCUMENT_KEYS, "epoch", "position"
        )
        keyed_df = self.documents.select(
            *_row_key_columns(), F.struct("*").alias("document")
        )
        if self.has_repeats:
            keyed_df = keyed_df.dropDuplicates(list(_DOCUMENT_KEYS))
        return join_null_safe(keyed_df, selected_df, _DOCUMENT_KEYS).select(
            "position", "epoch", "document"
        )


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``budget_share`` times the total word count.

    Requires ``doc_id``, ``text`` and ``source``. ``weight_fn`` maps a source and its rank (0-based,
    by code point, nulls last) to a positive integer. Targets are capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources by weight. Documents are
    never split, and every source ends within one document of its target. The mix is deterministic
    for a given input and ``seed``, regardless of partitioning.

    Null sources and ids are treated as regular values. Null and blank texts have size 0 and are
    never selected. Duplicate rows count as separate documents, and ties are broken by source and
    id. Other columns may have any names, and empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    word_counts_df = documents.select(
        *_row_key_columns(), word_count(text_or_empty()).alias("size")
    )
    sizes_df, metrics = checkpoint_with_metrics(
        word_counts_df.groupBy(*word_counts_df.columns).agg(
            F.count("*").alias("repeats")
        ),
        repeated=F.count_if(F.col("repeats") > 1),
    )
    targets_df = broadcast_if_small(
        _compute_source_targets(sizes_df, weight_fn, budget_share, max_epochs)
    )
    candidates_df = (
        join_null_safe(sizes_df, targets_df, ["source"])
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "variant", "repeat")
        )
    )
    queue_order = ["rank", "epoch", "draw", "doc_id", "variant", "repeat"]
    served_words = F.col("cumulative") - max_epochs * F.col("size_before")
    queued_df = add_global_row_number(candidates_df, queue_order, "size").select(
        *candidates_df.columns,
        F.try_divide(served_words, "target").alias("finish"),
        (served_words - F.col("size") < F.col("target")).alias("wanted"),
    )
    merged_df = add_global_row_number(
        queued_df, [F.asc_nulls_last("finish"), *queue_order], "size"
    )
    is_served = (
        F.col("wanted") & (F.col("size") > 0) & (F.col("cumulative") <= F.col("budget"))
    )
    output_cols = (
        *_DOCUMENT_KEYS,
        "repeat",
        "size",
        "source_size",
        "target",
        "epoch",
        "finish",
        "position",
    )
    return MixPlan(
        documents,
        merged_df.select(*output_cols, is_served.alias("served")),
        metrics["repeated"] > 0,
    )


def _row_key_columns() -> list[Column]:
    """Return the row key columns. The text hash distinguishes rows with null or duplicate ids."""
    return [F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("variant")]


def _compute_source_targets(
    sizes_df: DataFrame, weight_fn: WeightFunction, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(cap, level * weight)``.

    As the shared level rises, sources reach their caps in order of size / weight. Assuming the
    first k are capped and distributing the remaining budget gives a lower bound on the level,
    which is exact for the correct k. The level is thus the maximum over k and needs no iteration.
    """
    sources_df = checkpoint(
        sizes_df.groupBy("source").agg(F.expr("sum(size * repeats) AS source_size"))
    )
    rank = F.col("position") - 1
    ranked_df = add_global_row_number(
        sources_df, [F.asc_nulls_last("source")], "source_size"
    ).select(
        "source",
        "source_size",
        rank.alias("rank"),
        weight_fn(F.col("source"), rank).cast("long").alias("weight"),
        (F.col("cumulative") - F.col("source_size")).alias("size_before"),
        (F.col("total_weight") * float(budget_share)).alias("budget"),
    )
    saturation_order = [F.col("source_size") / F.col("weight"), "rank"]
    uncapped_weight = F.col("total_weight") - F.col("cumulative") + F.col("weight")
    weighted_df = add_global_row_number(ranked_df, saturation_order, "weight").select(
        *ranked_df.columns, uncapped_weight.alias("open_weight")
    )
    capped_words = max_epochs * (F.col("cumulative") - F.col("source_size"))
    levels_df = add_global_row_number(weighted_df, saturation_order, "source_size")
    level = (
        levels_df.agg(
            F.max((F.col("budget") - capped_words) / F.col("open_weight"))
        ).first()[0]
        or 0.0
    )
    target = F.least(max_epochs * F.col("source_size"), level * F.col("weight"))
    return ranked_df.withColumn("target", target).drop("weight")
