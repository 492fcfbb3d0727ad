"""Attribute episodes to drivers using badge sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpace.functions.text import fill_blank, normalize_text
from fleetpace.operators.intervals import interval_join
from fleetpace.operators.joins import broadcast_if_small

# Maps each event column that a session can fill in to the alias for the session's value.
BADGE_COLUMNS = {"driver_name": "session_driver", "key_id": "session_key"}

_BUCKET_SIZE = 1 << 16


def attach_sessions(
    events: DataFrame, sessions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each episode to every session of its vehicle that contains it, bounds inclusive.

    Adds ``session_start``, ``session_end`` and the session's value for each of the
    ``BADGE_COLUMNS`` present in the events. An episode matching two sessions appears twice. In a
    left join, an unmatched episode appears once, with nulls.

    Spark can split a skewed partition only on the left side of an outer join, so duplicate sessions
    are collapsed to a count before the join and exploded again after it.
    """
    session_counts = sessions.groupBy(
        normalize_text("plate").alias("_vehicle"),
        F.col("start_ts").alias("session_start"),
        F.col("end_ts").alias("session_end"),
        *(
            F.col(name).alias(alias)
            for name, alias in _get_badge_columns(events).items()
        ),
    ).agg(F.count("*").alias("_copies"))
    matched = interval_join(
        events.withColumn("_vehicle", normalize_text("plate")),
        session_counts,
        on=["_vehicle"],
        at="event_ts",
        start="session_start",
        end="session_end",
        how=how,
    )
    # Explode in two stages to keep the arrays small, however many duplicates a session has.
    bucket_starts = F.sequence(F.lit(1), "_copies", F.lit(_BUCKET_SIZE))
    copy_ids = F.sequence(
        "_lot", F.least(F.col("_lot") + (_BUCKET_SIZE - 1), "_copies")
    )
    bucketed = matched.withColumn("_lot", F.explode_outer(bucket_starts))
    return bucketed.withColumn("_lot", F.explode_outer(copy_ids)).drop(
        "_vehicle", "_copies", "_lot"
    )


def attribute(events: DataFrame, sessions: DataFrame, how: str = "left") -> DataFrame:
    """Fill in drivers from sessions, at the reporting grain of one row per episode and session.

    Blank names and blank keys are replaced independently, and become null if no session matches.
    """
    columns = _get_badge_columns(events)
    filled = {
        name: fill_blank(F.col(name), F.col(alias)) for name, alias in columns.items()
    }
    return (
        attach_sessions(events, sessions, how)
        .withColumns(filled)
        .drop(*columns.values())
    )


def of_vehicles_in(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``other_df`` on plate, to avoid shuffling unmatched rows later."""
    plates = broadcast_if_small(
        other_df.select(normalize_text("plate").alias("_wanted")).distinct()
    )
    return df.join(plates, normalize_text("plate") == F.col("_wanted"), "left_semi")


def _get_badge_columns(events: DataFrame) -> dict[str, str]:
    return {
        name: alias for name, alias in BADGE_COLUMNS.items() if name in events.columns
    }
