"""Identity resolution across driver names, ID keys and employees, since rankings group by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import day_of
from fleetpace.functions.text import normalize_columns, normalize_columns_or_null
from fleetpace.operators.components import connected_components
from fleetpace.operators.joins import broadcast_if_small, union_by_name
from fleetpace.operators.ranking import most_frequent
from fleetpace.operators.running import running_max
from fleetpace.operators.similarity import find_similar_pairs
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint


def driver_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names within a site that are one or two edits apart and may refer to the same driver."""
    events = FleetTables(spark, data_dir).events
    names = checkpoint(
        events.groupBy(*normalize_columns_or_null("site", "driver_name"))
        .count()
        .dropna()
    )
    pairs = find_similar_pairs(names, "site", "driver_name").toDF(
        "site", "name_a", "name_b", "edits"
    )
    return (
        pairs.join(names.toDF("site", "name_a", "events_a"), ["site", "name_a"])
        .join(names.toDF("site", "name_b", "events_b"), ["site", "name_b"])
        .select(*pairs.columns, "events_a", "events_b")
    )


def driver_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group driver names into connected components linked by shared ID keys."""
    tables = FleetTables(spark, data_dir)
    link_cols = normalize_columns_or_null("driver_name", "key_id")
    links = checkpoint(
        union_by_name(
            tables.events.select(*link_cols), tables.sessions.select(*link_cols)
        )
        .dropna(subset="driver_name")
        .distinct()
    )
    # Represent each key by its smallest driver name so that the graph contains only names.
    key_holders = (
        links.dropna().groupBy("key_id").agg(F.min("driver_name").alias("holder"))
    )
    edges = checkpoint(links.join(broadcast_if_small(key_holders), "key_id", "left"))
    components = connected_components(edges.select("driver_name", "holder"))
    members = checkpoint(
        edges.groupBy("driver_name")
        .agg(F.count_if(F.col("holder") == F.col("driver_name")).alias("keys"))
        .join(components.toDF("driver_name", "root"), "driver_name", "left")
        .select(
            "driver_name", F.coalesce("root", "driver_name").alias("group_name"), "keys"
        )
    )
    group_sizes = members.groupBy("group_name").agg(
        F.count("*").alias("group_names"), F.sum("keys").alias("group_keys")
    )
    with_sizes = members.join(broadcast_if_small(group_sizes), "group_name")
    return with_sizes.select("driver_name", *group_sizes.columns)


def with_key_holder(episodes: DataFrame, events: DataFrame) -> DataFrame:
    """Set ``driver_id`` from the latest event with the same ID key, as of each episode's time."""
    episode_keys = broadcast_if_small(episodes.select("key_id").distinct())
    key_uses = (
        events.select(
            "event_id", "event_ts", *normalize_columns_or_null("key_id", "driver_id")
        )
        .dropna()
        .join(episode_keys, "key_id")
        .distinct()
        .select(
            "key_id",
            "event_ts",
            F.struct("event_ts", "event_id", "driver_id").alias("use"),
        )
    )
    timeline = running_max(
        union_by_name(episodes, key_uses),
        "use",
        "last_use",
        by=["key_id"],
        order=["event_ts"],
        block=day_of("event_ts"),
    )
    resolved = timeline.filter(F.isnull("use")).withColumn(
        "driver_id", F.col("last_use.driver_id")
    )
    return resolved.select(*episodes.columns)


def employee_violations_by_key(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count violations per employee ID, filling missing IDs from the key's most recent user.

    ``by_key`` counts the violations resolved that way. Unresolved ones are grouped under a null ID.
    """
    tables = FleetTables(spark, data_dir)
    identity_cols = normalize_columns_or_null("driver_id", "key_id", "driver_name")
    episodes = (
        violations(tables, rules)
        .select("event_id", "event_ts", *normalize_columns("site"), *identity_cols)
        .distinct()
    )
    needs_lookup = (
        F.isnull("driver_id") & F.isnotnull("key_id") & F.isnotnull("event_ts")
    )
    resolved = with_key_holder(checkpoint(episodes.filter(needs_lookup)), tables.events)
    attributed = union_by_name(
        episodes.filter(~needs_lookup),
        resolved.withColumn("traced", F.col("driver_id")),
    )
    is_name_group = F.grouping("site") == 1
    grouping_sets = [["driver_id", "driver_name"], ["driver_id", "site"]]
    return (
        attributed.groupingSets(grouping_sets, "driver_id", "driver_name", "site")
        .agg(
            F.when(is_name_group, F.count("*")).alias("violations"),
            F.when(is_name_group, F.count("traced")).alias("by_key"),
        )
        .groupBy("driver_id")
        .agg(
            most_frequent("driver_name", "violations").alias("driver_name"),
            F.sum("violations").alias("violations"),
            F.sum("by_key").alias("by_key"),
            F.count("site").alias("sites"),
        )
    )
