"""Entity resolution for drivers using names, employee numbers and key IDs.

No single field identifies a driver: names can be misspelled, abbreviated or shared, keys can be
borrowed or reassigned, and sessions have no employee number. Transitive matching on key IDs would
merge unrelated people. Instead, an employee number defines a person, and a mention without one is
linked by the highest-priority match key that identifies exactly one person. Every step is an
exact-key lookup, with no pairwise comparison of mentions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import Period
from fleetpace.functions.names import (
    first_word,
    normalize_name,
    drop_first_word,
    short_name,
)
from fleetpace.functions.text import is_not_blank, normalize_columns_or_null
from fleetpace.operators.attribution import BADGE_COLUMNS, attach_sessions
from fleetpace.operators.joins import broadcast_if_small, join_null_safe, union_by_name
from fleetpace.operators.limits import lasts
from fleetpace.operators.ranking import most_frequent
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from fleetpace.sinks.tables import read_table, materialize_table
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint, output_folder

MENTION_KEY = ("driver_name", "driver_id", "key_id", "plate")


def _match_keys() -> dict[str, Column]:
    """Return the keys for matching a mention to one with an employee number, in priority order.

    A mention with a name never matches on key ID alone: part of the name must match too.
    """

    def build_composite_key(id_col: str, name: Column | str) -> Column:
        return F.concat(name, F.lit("/"), id_col)

    has_employee_id = F.isnotnull("driver_id")
    return {
        "key_and_name": build_composite_key("key_id", "folded"),
        "key_and_short_name": build_composite_key("key_id", "short"),
        "vehicle_and_name": build_composite_key("plate", "folded"),
        "name": F.col("folded"),
        "key_and_surnames": build_composite_key("key_id", drop_first_word("short")),
        "key_and_first_name": build_composite_key("key_id", first_word("folded")),
        "vehicle_and_short_name": build_composite_key("plate", "short"),
        # Match on the abbreviated name alone only if the source name was already abbreviated.
        "short_name": F.when(has_employee_id, F.col("short")).otherwise(
            F.col("folded")
        ),
        "key": F.when(has_employee_id | F.isnull("driver_name"), F.col("key_id")),
    }


def extract_mentions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return distinct driver identifier combinations with counts and first/last seen times."""
    event_mentions = events.select(
        "event_id",
        *normalize_columns_or_null(*MENTION_KEY),
        F.col("event_ts").alias("seen"),
    )
    session_mentions = sessions.select(
        *normalize_columns_or_null("driver_name", "key_id", "plate"),
        F.col("start_ts").alias("seen"),
        "end_ts",
    )
    return (
        union_by_name(event_mentions, session_mentions)
        .dropna(how="all", subset=["driver_name", "driver_id", "key_id"])
        .distinct()
        .groupBy(*MENTION_KEY)
        .agg(
            F.count("event_id").alias("episodes"),
            F.count_if(F.isnull("event_id")).alias("sessions"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )


def link_mentions(mentions: DataFrame) -> DataFrame:
    """Add ``person_id``, ``employee_id`` and the match rule (``basis``) to each mention.

    A name that matches no employee, or several, is treated as a separate person. A mention with
    only a key ID and no unique employee match gets a null ``person_id``.
    """
    normalized_name = F.nullif(normalize_name("driver_name"), F.lit(""))
    mentions = checkpoint(
        mentions.withColumn("folded", normalized_name).withColumn(
            "short", short_name("folded")
        )
    )
    match_keys = _match_keys()
    exploded_keys = F.posexplode(F.array(*match_keys.values())).alias(
        "strength", "clue"
    )
    candidate_keys = mentions.select(*MENTION_KEY, exploded_keys).dropna(subset="clue")

    unambiguous_keys = (
        candidate_keys.filter(F.isnotnull("driver_id"))
        .groupBy("strength", "clue")
        .agg(F.min("driver_id").alias("owner"), F.max("driver_id").alias("last_owner"))
        .filter(F.col("owner") == F.col("last_owner"))
        .drop("last_owner")
    )
    best_matches = (
        candidate_keys.filter(F.isnull("driver_id"))
        .join(broadcast_if_small(unambiguous_keys), ["strength", "clue"])
        .groupBy(*MENTION_KEY)
        .agg(
            F.min("strength").alias("strength"),
            F.min_by("owner", "strength").alias("owner"),
        )
    )

    employee_id = F.coalesce("driver_id", "owner")
    name_based_id = F.concat(F.lit("name:"), F.coalesce("folded", "driver_name"))
    match_rule = F.coalesce(
        F.when(F.isnotnull("driver_id"), "employee_number"),
        F.elt(F.col("strength") + 1, *map(F.lit, match_keys)),
        F.lit("unlinked"),
    )
    return (
        join_null_safe(mentions, best_matches, MENTION_KEY, "left")
        .withColumn(
            "person_id",
            F.coalesce(F.concat(F.lit("employee:"), employee_id), name_based_id),
        )
        .withColumns({"employee_id": employee_id, "basis": match_rule})
        .drop("folded", "short", "owner", "strength")
    )


def build_person_records(links: DataFrame) -> DataFrame:
    """Build one record per person, using the most frequent spelling as the canonical name."""
    person_key = ["person_id", "employee_id"]
    is_name_group = F.grouping("key_id") == 1
    return (
        links.dropna(subset="person_id")
        .groupingSets(
            [[*person_key, "driver_name"], [*person_key, "key_id"]],
            *person_key,
            "driver_name",
            "key_id",
        )
        .agg(
            F.when(is_name_group, F.sum("episodes")).alias("episodes"),
            F.when(is_name_group, F.sum("sessions")).alias("sessions"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .groupBy(*person_key)
        .agg(
            most_frequent("driver_name", F.col("episodes") + F.col("sessions")).alias(
                "name"
            ),
            F.count("driver_name").alias("spellings"),
            F.count("key_id").alias("keys"),
            F.sum("episodes").alias("episodes"),
            F.sum("sessions").alias("sessions"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def driver_record_linkage(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Resolve misspelled and shared names, employee numbers and keys into one record per person.

    The mention-to-person mapping, including the match rule, is written to ``person_links``.
    """
    tables = FleetTables(spark, data_dir)
    links = link_mentions(extract_mentions(tables.events, tables.sessions))
    return build_person_records(
        materialize_table(links, f"{output_folder(spark, output)}/person_links")
    )


def weekly_person_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    linkage: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank drivers by resolved person instead of the weekly report's (driver name, site) key.

    Each episode in the fleet report counts once, attributed by its driver name or employee number,
    or otherwise by the latest-starting session that spans it. ``linkage`` may point to the output
    of a ``driver_record_linkage`` run made after the week ended, in which case only that week's
    episodes are read.
    """
    tables = FleetTables(spark, data_dir)
    week = Period.before(run_date, rules.window_days)
    episodes = violations(tables, rules, week).filter(lasts(rules.fleet_min_duration_s))
    episode_mentions = _get_episode_mentions(episodes, tables.sessions_in(week))
    if linkage:
        links = read_table(spark, f"{linkage}/person_links")
    else:
        links = checkpoint(
            link_mentions(extract_mentions(tables.events, tables.sessions))
        )
    counts = (
        join_null_safe(
            episode_mentions.groupBy(*MENTION_KEY).count(), links, MENTION_KEY
        )
        .groupBy("person_id")
        .agg(F.sum("count").alias("violation_count"))
    )
    return (
        counts.join(build_person_records(links), "person_id")
        .select("person_id", "employee_id", "name", "spellings", "violation_count")
        .orderBy(F.desc("violation_count"), "person_id")
        .limit(rules.ranking_size)
    )


def _get_episode_mentions(episodes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one mention per episode, using its latest session if it has no driver name or ID."""
    use_session = (
        ~is_not_blank("driver_name")
        & ~is_not_blank("driver_id")
        & F.isnotnull("session_start")
    )
    resolved_cols = {
        episode_col: F.when(use_session, F.col(session_col)).otherwise(
            F.col(episode_col)
        )
        for episode_col, session_col in BADGE_COLUMNS.items()
    }
    return (
        attach_sessions(episodes, sessions)
        .withColumns(resolved_cols)
        .groupBy("event_id")
        .agg(
            F.max(
                F.struct("session_start", *normalize_columns_or_null(*MENTION_KEY))
            ).alias("latest")
        )
        .select(*(f"latest.{name}" for name in MENTION_KEY))
    )
