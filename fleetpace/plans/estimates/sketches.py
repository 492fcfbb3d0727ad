"""Distinct counts, quantiles and frequent items from mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import interval_seconds, week_start
from fleetpace.functions.text import is_not_blank, normalize_text, normalize_columns
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.tables import materialize_table
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import output_folder

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size takes about 200 KB and has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192
_QUANTILES = {"delay_p50": 0.5, "delay_p95": 0.95, "delay_p99": 0.99}
# Per-task sketches are pre-merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def approx_distinct_vehicles(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the number of distinct vehicles with violations by site, by week and overall.

    One sketch is persisted per site and week, and all totals are derived from those sketches.
    A null site or week marks a total row.
    """
    sketches = (
        violations(FleetTables(spark, data_dir), rules)
        .dropna(subset=["plate", "site", "event_ts"])
        .groupBy(*normalize_columns("site"), week_start("event_ts").alias("week_start"))
        .agg(
            F.count("*").alias("violations"),
            # Hash the plate first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64(normalize_text("plate")), _REGISTER_BITS).alias(
                "plates"
            ),
        )
    )
    return merge_vehicle_sketches(
        materialize_table(sketches, f"{output_folder(spark, output)}/vehicle_sketches")
    )


def merge_vehicle_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored vehicle sketches over a cube of site and week."""
    return sketches.cube("site", "week_start").agg(
        F.sum("violations").alias("violations"),
        F.hll_sketch_estimate(F.hll_union_agg("plates")).alias("vehicles"),
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles per site and overall, to help schedule the weekly run."""
    delay = interval_seconds(F.col("loaded_at") - F.col("event_ts")).cast("double")
    sketches = (
        FleetTables(spark, data_dir)
        .events.dropna(subset="event_ts")
        .select(*normalize_columns("site"), delay.alias("delay"), _merge_group())
        .groupBy("site", "merge_group")
        .agg(
            F.kll_sketch_agg_double("delay", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.count("*").alias("events"),
            F.max("delay").alias("max_delay_s"),
        )
    )
    merged_sketches = sketches.rollup("site").agg(
        F.when(F.grouping("site") == 1, "fleet").otherwise("site").alias("scope"),
        F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.sum("events").alias("events"),
        F.max("max_delay_s").alias("max_delay_s"),
    )
    quantile_cols = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
        for name, quantile in _QUANTILES.items()
    )
    return merged_sketches.select(
        "scope", "site", "events", *quantile_cols, "max_delay_s"
    )


def approx_frequent_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.001,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find addresses that each account for at least ``min_share`` of all violations.

    A frequent-items sketch avoids shuffling the long tail of addresses. Its count error is below
    ``min_share / 4`` of the total, so every qualifying address is returned and none with a share
    below ``min_share / 2`` is included.
    """
    max_items_tracked = round(12 / min_share)
    top_k = round(2 / min_share)
    full_address = F.struct(*normalize_columns("state", "city", "address"))
    addresses = (
        violations(FleetTables(spark, data_dir), rules)
        .filter(is_not_blank("address"))
        .select(F.to_json(full_address).alias("place"), _merge_group())
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", "place", F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(max_items_tracked)
    )
    top_items = F.call_function("approx_top_k_estimate", "sketch", F.lit(top_k))
    return (
        addresses.groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant: on empty input a global aggregate would merge zero sketches and fail.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total"))
        .select(F.inline(top_items), "total")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .withColumn(
            "place", F.from_json("item", "state string, city string, address string")
        )
        .select("place.*", F.col("count").alias("violations"), "total")
    )


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("merge_group")
