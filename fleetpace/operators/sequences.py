"""Per-key event sequence operators: rolling counts and cooldown-based throttling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import epoch_micros
from fleetpace.operators.joins import broadcast_if_small, union_by_name
from fleetpace.operators.ranking import top_per_group
from fleetpace.storage import checkpoint, checkpoint_with_metrics

_MICROSECOND = timedelta(microseconds=1)


def count_recent(
    events: DataFrame, by: str, lookback: timedelta, output_col: str
) -> DataFrame:
    """Add ``output_col``, counting this event and the key's earlier ones up to ``lookback`` older.

    Events are ordered by ``event_ts``, then ``event_id``. Time is split into lookback-sized blocks
    and each event is replicated to the next block, so no task holds all rows for a key. The result
    is the difference of two running counts, since a sliding frame costs O(frame size) per row.
    """
    lookback_us = lookback // _MICROSECOND
    replicated = (
        events.withColumn("_at", epoch_micros(F.col("event_ts")))
        .withColumn("_lent", F.explode(F.lit([0, 1])))
        .withColumn(
            "_block",
            _floor_to(F.col("_at"), lookback_us)
            + F.col("_lent").cast("long") * lookback_us,
        )
    )
    window = Window.partitionBy(by, "_block")
    running_count = F.row_number().over(window.orderBy("_at", "event_id"))
    expired_window = window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, -lookback_us - 1
    )
    return (
        replicated.withColumn(
            output_col, running_count - F.count("*").over(expired_window)
        )
        .filter(F.col("_lent") == 0)
        .select(*events.columns, output_col)
    )


def throttle(
    events: DataFrame,
    by: str,
    cooldown: timedelta,
    lookahead: int = 500,
    max_steps: int = 10_000,
) -> DataFrame:
    """Keep each key's first event, then each event more than ``cooldown`` after the last one kept.

    Each selection depends on the previous one, so a key's events must be scanned sequentially. To
    bound the scan, a pass reads only the first ``lookahead`` events per cooldown-length period and
    at most ``max_steps`` per key. If the next event to keep could be among those skipped, the pass
    stops and the next one resumes from there. The result is exact; most data needs one pass.
    """
    results = []
    while True:
        events = checkpoint(events)
        states = _throttle_pass(
            events, by, cooldown // _MICROSECOND, lookahead, max_steps
        )
        states, metrics = checkpoint_with_metrics(states, stopped=F.count_if("stopped"))
        results.append(states.select(F.inline("kept.event")))
        if not metrics["stopped"]:
            return union_by_name(*results)
        last_ts = F.element_at("kept", -1)["event"]["event_ts"]
        cutoffs = states.filter("stopped").select(
            by, (last_ts + F.lit(cooldown)).alias("_quiet")
        )
        events = (
            events.join(cutoffs, by)
            .filter(F.col("event_ts") > F.col("_quiet"))
            .drop("_quiet")
        )


def _throttle_pass(
    events: DataFrame, by: str, cooldown_us: int, lookahead: int, max_steps: int
) -> DataFrame:
    """Return one row per key with the events ``kept`` and whether the scan ``stopped`` early."""
    timestamped = events.select(
        by,
        epoch_micros(F.col("event_ts")).alias("at"),
        "event_id",
        F.struct("*").alias("event"),
    )
    origins = broadcast_if_small(
        timestamped.groupBy(by).agg(F.min("at").alias("origin"))
    )
    with_period = timestamped.join(origins, by).withColumn(
        "period", _floor_to(F.col("at") - F.col("origin"), cooldown_us)
    )
    order_cols = ["at", "event_id"]
    candidates = top_per_group(with_period, [by, "period"], order_cols, lookahead)
    candidates = candidates.withColumn("last_seen", F.col("position") == lookahead)
    step = F.struct(*order_cols, "period", "last_seen", "event")

    def update_state(state: Column, event: Column) -> Column:
        last = F.element_at(state["kept"], -1)
        should_keep = ~state["stopped"] & (event["at"] > last["at"] + cooldown_us)
        should_stop = (
            event["last_seen"] & ~should_keep & (last["period"] < event["period"])
        )
        selected = F.when(
            should_keep, F.concat(state["kept"], F.array(event))
        ).otherwise(state["kept"])
        return F.struct(
            selected.alias("kept"), (state["stopped"] | should_stop).alias("stopped")
        )

    initial_state = F.struct(
        F.slice("steps", 1, 1).alias("kept"), F.lit(False).alias("stopped")
    )
    return (
        top_per_group(candidates, [by], order_cols, max_steps)
        .groupBy(by)
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
        .withColumn("walk", F.aggregate("steps", initial_state, update_state))
        .withColumn("stopped", F.col("walk.stopped") | (F.size("steps") == max_steps))
        .select(by, "walk.kept", "stopped")
    )


def _floor_to(value: Column, step: int) -> Column:
    return value - F.pmod(value, F.lit(step))
