"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and the number of iterations is polylogarithmic even for long chains. A node's
neighbours are only aggregated to their minimum, so no high-degree node's edges end up in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.operators.joins import broadcast_if_small
from fleetpace.storage import checkpoint, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a two-column edge list with the smallest node in its component.

    Returns ``node`` and ``root`` for every node except the roots themselves.
    """
    src, dst = edges.columns
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    edges = checkpoint(
        edges.filter(F.col(src) != F.col(dst)).select(*endpoints).distinct()
    )
    while True:
        nodes, metrics = checkpoint_with_metrics(
            _summarize_neighbourhoods(edges), open=F.count_if("unsettled")
        )
        if not metrics["open"]:
            return edges.toDF("node", "root")
        edges = checkpoint(_small_star(_large_star(edges, nodes)))


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Find the minimum of each node and its neighbours, and flag non-root, non-leaf nodes."""
    symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
    min_neighbour = F.min("other")
    max_neighbour = F.max("other")
    return symmetric_edges.groupBy("node").agg(
        F.least("node", min_neighbour).alias("smallest"),
        ((min_neighbour < F.col("node")) & (min_neighbour != max_neighbour)).alias(
            "unsettled"
        ),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = nodes.select(F.col("node").alias("low"), "smallest")
    return edges.join(min_neighbours, "low").select(
        "high", F.col("smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    min_neighbours = broadcast_if_small(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    relinked = edges.join(min_neighbours, "high").select(new_high, "smallest")
    return relinked.toDF("high", "low").distinct()
