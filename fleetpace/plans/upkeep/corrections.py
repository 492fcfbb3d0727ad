"""Generate notices for changes to each report's ranking caused by feed corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpace.functions.clock import Period, run_date_of
from fleetpace.operators.attribution import attribute
from fleetpace.operators.joins import broadcast_if_small, join_null_safe, union_by_name
from fleetpace.operators.limits import SpeedLimits
from fleetpace.operators.ranking import rank_order
from fleetpace.operators.recipients import report_sites
from fleetpace.operators.repeats import split_by_keys, deduplicate_events
from fleetpace.operators.running import add_global_row_number
from fleetpace.plans.upkeep.history import (
    fingerprint_inputs,
    build_ranking_entries,
    fingerprint_weeks,
)
from fleetpace.plans.upkeep.loading import get_feed_changes
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.weeks import IncrementalWeeklyTable
from fleetpace.sources.feed import accepted_lines, parse_feed
from fleetpace.sources.schemas import DATE, STRING, LONG, schema
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint, output_folder

_INPUT_COLUMNS = (
    "event_id",
    "plate",
    "event_ts",
    "duration_s",
    "driver_name",
    "site",
    "loaded_at",
)
_REPORT_KEY = ["run_date", "report_site"]
_ENTRY_SCHEMA = schema(
    run_date=DATE, report_site=STRING, driver_name=STRING, site=STRING
)
_RANKINGS_SCHEMA = StructType(
    [*_ENTRY_SCHEMA, *schema(violation_count=LONG, position=LONG)]
)
_METRICS_SCHEMA = schema(
    count_before=LONG, position_before=LONG, count_after=LONG, position_after=LONG
)
_NOTICES_SCHEMA = StructType([*_ENTRY_SCHEMA, *schema(notice=STRING), *_METRICS_SCHEMA])


def ranking_correction_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply feed corrections to the stored rankings and return notices for affected drivers.

    A notice is ``cleared`` (removed from a ranking), ``named`` (added to it) or ``recounted``
    (still ranked, with a different count). The ``published_rankings``, ``rankings`` and ``notices``
    tables are partitioned by run date. Only weeks with a corrected violation are re-ranked, and a
    week is rewritten only if its inputs, rules or corrections have changed, so reprocessing the
    same feed never duplicates a notice.
    """
    tables = FleetTables(spark, data_dir, corrected=False)
    output_dir = output_folder(spark, output)
    limits = SpeedLimits(tables.register, rules)
    sites = report_sites(tables.contacts)
    changes = get_feed_changes(accepted_lines(parse_feed(tables.feed)), tables.events)
    deltas = _get_violation_deltas(tables.events, changes, limits)
    delta_fingerprints = fingerprint_weeks(deltas, *_INPUT_COLUMNS)
    entries_cache: dict[date, DataFrame] = {}

    def compute_entries(weeks: list[date]) -> DataFrame:
        """Build entries with pre- and post-correction counts, joining the sessions only once."""
        period = Period.reported_on(weeks)
        in_weeks = run_date_of("event_ts").isin(weeks)
        violations = (
            limits.violations(tables.events_in(period))
            .filter(in_weeks)
            .select(*_INPUT_COLUMNS)
        )
        combined = union_by_name(
            deduplicate_events(violations), deltas.filter(in_weeks).distinct()
        )
        return build_ranking_entries(
            attribute(combined, tables.sessions_in(period)),
            sites,
            rules,
            count_before=F.isnull("correction").cast("int"),
            count_after=F.coalesce("correction", F.lit(1)),
        )

    def compute_rankings(
        weeks: list[date], count_col: str = "count_before"
    ) -> DataFrame:
        if uncached_weeks := [week for week in weeks if week not in entries_cache]:
            entries_cache.update(
                dict.fromkeys(uncached_weeks, compute_entries(uncached_weeks))
            )
        entries = union_by_name(*dict.fromkeys(entries_cache[week] for week in weeks))
        eligible_entries = entries.filter(
            F.col("run_date").isin(weeks) & (F.col(count_col) > 0)
        )
        return _rank_entries(
            eligible_entries.select(
                *_ENTRY_SCHEMA.names, F.col(count_col).alias("violation_count")
            )
        )

    def compute_corrected_rankings(weeks: list[date]) -> DataFrame:
        affected_weeks = [week for week in weeks if week in delta_fingerprints]
        unchanged = rankings_before.filter(~F.col("run_date").isin(affected_weeks))
        return (
            union_by_name(unchanged, compute_rankings(affected_weeks, "count_after"))
            if affected_weeks
            else unchanged
        )

    def compute_notices(weeks: list[date]) -> DataFrame:
        is_affected = F.col("run_date").isin(
            [week for week in weeks if week in delta_fingerprints]
        )
        return _build_notices(
            rankings_before.filter(is_affected),
            rankings_after.filter(is_affected),
            rules.ranking_size,
        )

    input_fingerprints = fingerprint_inputs(tables, rules)
    merged_fingerprints = {
        week: f"{input_fingerprints.get(week)} {delta_fingerprints.get(week)}"
        for week in input_fingerprints | delta_fingerprints
    }
    published_table = IncrementalWeeklyTable(
        spark, f"{output_dir}/published_rankings", _RANKINGS_SCHEMA, rebalance=False
    )
    current_table = IncrementalWeeklyTable(
        spark, f"{output_dir}/rankings", _RANKINGS_SCHEMA, rebalance=False
    )
    rankings_before = published_table.refresh(input_fingerprints, compute_rankings)
    rankings_after = current_table.refresh(
        merged_fingerprints, compute_corrected_rankings
    )
    return IncrementalWeeklyTable(
        spark, f"{output_dir}/notices", _NOTICES_SCHEMA
    ).refresh(merged_fingerprints, compute_notices)


def _get_violation_deltas(
    events: DataFrame, changes: DataFrame, limits: SpeedLimits
) -> DataFrame:
    """Return the violations that the changes retract (``correction`` = -1) or add (1)."""
    changes = checkpoint(changes.select(*_INPUT_COLUMNS, "speed", "category"))
    changed_ids = changes.select("event_id")
    _, candidates = split_by_keys(
        limits.violations(events).select(*_INPUT_COLUMNS), changed_ids
    )
    retracted = candidates.join(broadcast_if_small(changed_ids), "event_id")
    added = limits.violations(changes).select(
        *_INPUT_COLUMNS, F.lit(1).alias("correction")
    )
    return checkpoint(retracted.withColumn("correction", F.lit(-1)).unionByName(added))


def _rank_entries(entries: DataFrame) -> DataFrame:
    """Rank entries per report with one range-partitioned sort, avoiding skew on large rankings."""
    numbered = add_global_row_number(entries, [*_REPORT_KEY, *rank_order()])
    first_positions = broadcast_if_small(
        numbered.groupBy(*_REPORT_KEY).agg(F.min("position").alias("first"))
    )
    position = F.col("position") - F.col("first") + 1
    return join_null_safe(numbered, first_positions, _REPORT_KEY).withColumn(
        "position", position
    )


def _build_notices(before: DataFrame, after: DataFrame, ranking_size: int) -> DataFrame:
    suffixed_rankings = (
        rankings.toDF(*_ENTRY_SCHEMA.names, f"count_{suffix}", f"position_{suffix}")
        for suffix, rankings in (("before", before), ("after", after))
    )
    agg_exprs = (F.max(name).alias(name) for name in _METRICS_SCHEMA.names)
    was_listed = F.col("position_before") <= ranking_size
    is_listed = F.col("position_after") <= ranking_size
    entries = union_by_name(*suffixed_rankings)
    # Bounded by 2 * ranking_size rows per report, regardless of the number of drivers.
    listed_keys = broadcast_if_small(
        entries.filter(was_listed | is_listed).select(*_ENTRY_SCHEMA.names)
    )
    listed_entries = join_null_safe(
        entries, listed_keys, _ENTRY_SCHEMA.names, "left_semi"
    )
    comparison = listed_entries.groupBy(*_ENTRY_SCHEMA.names).agg(*agg_exprs)
    recount_notice = F.when(F.col("count_before") != F.col("count_after"), "recounted")
    notice = (
        F.when(was_listed & is_listed, recount_notice)
        .when(was_listed, "cleared")
        .when(is_listed, "named")
    )
    zero_filled = comparison.fillna(0, ["count_before", "count_after"])
    return zero_filled.withColumn("notice", notice).dropna(subset="notice")
