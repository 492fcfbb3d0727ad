"""Point-in-interval range joins on timestamps."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.clock import day_of, epoch_seconds
from fleetpace.operators.joins import union_by_name
from fleetpace.operators.running import running_sum


@dataclass(frozen=True)
class TimeWheel:
    """Buckets time into ticks that wrap around a fixed number of slots.

    A timestamp maps to one slot and a span to each slot at most once, so joining on the slot adds
    no duplicates. Wrapping caps a span's fan-out at ``slots`` rows, regardless of its duration.
    """

    tick: timedelta = timedelta(hours=6)
    slots: int = 1024

    def tick_of(self, timestamp_col: str) -> Column:
        """Return the index of the tick that contains ``timestamp_col``."""
        return F.floor(epoch_seconds(F.col(timestamp_col)) / self.tick.total_seconds())


DEFAULT_WHEEL = TimeWheel()


def interval_join(
    points: DataFrame,
    spans: DataFrame,
    *,
    on: Sequence[str],
    at: str,
    start: str,
    end: str,
    how: str = "left",
    wheel: TimeWheel = DEFAULT_WHEEL,
) -> DataFrame:
    """Join each point to every span with matching ``on`` keys and ``start <= at <= end``.

    Nulls and reversed spans match nothing. The time slot is part of the join key, which spreads
    a skewed key over many tasks and compares a point only with nearby spans. Apart from
    ``on``, the two DataFrames must not share a column name.
    """
    first = F.col("_first_tick")
    slotted_spans = (
        spans.filter(F.col(start) <= F.col(end))
        .withColumnsRenamed({key: f"_span_{key}" for key in on})
        .withColumn("_first_tick", wheel.tick_of(start))
        .withColumn(
            "_tick",
            F.explode(
                F.sequence(
                    first, F.least(wheel.tick_of(end), first + (wheel.slots - 1))
                )
            ),
        )
        .withColumn("_span_slot", F.pmod("_tick", wheel.slots))
        .drop("_first_tick", "_tick")
    )
    slotted_points = points.withColumn("_slot", F.pmod(wheel.tick_of(at), wheel.slots))
    condition = [
        *(F.col(key) == F.col(f"_span_{key}") for key in on),
        F.col("_slot") == F.col("_span_slot"),
        F.col(at).between(F.col(start), F.col(end)),
    ]
    joined = slotted_points.join(slotted_spans, condition, how)
    return joined.drop("_slot", "_span_slot", *(f"_span_{key}" for key in on))


def count_points_in_spans(
    spans: DataFrame,
    points: DataFrame,
    *,
    on: Sequence[str],
    at: str,
    start: str,
    end: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the number of points in each span, bounds inclusive.

    Uses the difference between a running count at the two endpoints, which avoids a join.
    ``spans`` must be distinct and have non-null keys and endpoints.
    """
    # For equal timestamps, span starts sort before points and span ends sort after them.
    side = F.col("_side")
    endpoints = (
        spans.withColumn("_side", F.explode(F.lit([-1, 1])))
        .withColumn("_at", F.when(side < 0, F.col(start)).otherwise(F.col(end)))
        .withColumn("_points", F.lit(0))
    )
    point_events = points.select(
        *on, F.col(at).alias("_at"), F.lit(0).alias("_side"), F.lit(1).alias("_points")
    ).dropna()
    running_counts = running_sum(
        union_by_name(endpoints, point_events),
        "_points",
        "_so_far",
        by=on,
        order=["_at", "_side"],
        block=day_of("_at"),
    )
    point_count = F.sum(side * F.col("_so_far")).alias(name)
    return running_counts.filter(side != 0).groupBy(*spans.columns).agg(point_count)
