"""Full-history violations and rankings, partitioned by the Monday run date that reports them."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from fleetpace.functions.clock import Period, run_date_of
from fleetpace.functions.text import normalize_columns
from fleetpace.operators.joins import union_by_name
from fleetpace.operators.limits import get_heavy_categories, lasts
from fleetpace.operators.ranking import (
    RANKING_COLUMNS,
    filter_named_drivers,
    rank_order,
    top_per_group,
)
from fleetpace.operators.recipients import report_sites, route_to_sites
from fleetpace.plans.base import (
    HISTORY_TABLE,
    load_violation_history,
    get_counted_violations,
)
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.tables import read_table, write_table
from fleetpace.sinks.versions import VersionedFolder
from fleetpace.sinks.weeks import IncrementalWeeklyTable
from fleetpace.sources.schemas import DATE, STRING, VIOLATION_HISTORY, LONG, schema
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint, output_folder

_RANKINGS_SCHEMA = schema(
    run_date=DATE,
    report_site=STRING,
    position=IntegerType(),
    driver_name=STRING,
    site=STRING,
    violation_count=LONG,
)


def to_violation_history(violations: DataFrame, rules: Rules) -> DataFrame:
    """Convert counted violations to the history table's schema."""
    in_fleet_report = lasts(rules.fleet_min_duration_s) & F.isnotnull("event_ts")
    derived_columns = {
        "run_date": run_date_of("event_ts"),
        "in_fleet_report": in_fleet_report,
    }
    return violations.withColumns(derived_columns).select(*VIOLATION_HISTORY.names)


def violation_history_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    only_week: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write all violations with their drivers, partitioned by run date, and return the full table.

    If ``only_week`` (a Monday run date) is set, only that week is read and its partition is
    overwritten, even if the result is empty.
    """
    if only_week and only_week.weekday() != 0:
        raise ValueError(f"{only_week} is not a Monday")
    period = Period.before(only_week, 7) if only_week else None
    violations = get_counted_violations(
        FleetTables(spark, data_dir), rules, period, with_keys=True
    )
    history_df = to_violation_history(violations, rules)
    folder = f"{output_folder(spark, output)}/{HISTORY_TABLE}"
    if only_week:
        with VersionedFolder(spark, folder).adding(patch=True) as patch_dir:
            history_df.drop("run_date").write.parquet(
                f"{patch_dir}/run_date={only_week}"
            )
    else:
        write_table(history_df, folder, partition_by="run_date")
    return read_table(spark, folder, VIOLATION_HISTORY)


def build_ranking_entries(
    violations: DataFrame, sites: DataFrame, rules: Rules, **weights: Column
) -> DataFrame:
    """Count each driver's violations for the fleet and site reports in a single aggregation.

    ``weights`` replaces ``violation_count`` with other counts, mapping each output column name to
    its per-row weight. An entry is kept if any of its counts is positive.
    """
    weights = weights or {"violation_count": F.lit(1)}
    min_durations = {
        "fleet": rules.fleet_min_duration_s,
        "site": rules.site_min_duration_s,
    }
    agg_exprs = (
        F.sum(F.when(lasts(seconds), weight).otherwise(0)).alias(
            f"{report_type}_{name}"
        )
        for report_type, seconds in min_durations.items()
        for name, weight in weights.items()
    )
    counts = checkpoint(
        filter_named_drivers(violations)
        .groupBy(
            run_date_of("event_ts").alias("run_date"),
            *normalize_columns("driver_name", "site"),
        )
        .agg(*agg_exprs)
    )

    def select_counts(report_type: str) -> DataFrame:
        count_columns = (F.col(f"{report_type}_{name}").alias(name) for name in weights)
        return counts.select("run_date", "driver_name", "site", *count_columns)

    entries = union_by_name(
        route_to_sites(select_counts("site"), sites), select_counts("fleet")
    )
    return entries.filter(reduce(or_, (F.col(name) > 0 for name in weights)))


def build_weekly_rankings(
    violations: DataFrame, sites: DataFrame, rules: Rules
) -> DataFrame:
    """Build the fleet ranking and all site rankings for each run date."""
    report_keys = ["run_date", "report_site"]
    entries = build_ranking_entries(violations, sites, rules)
    ranked = top_per_group(entries, report_keys, rank_order(), rules.ranking_size)
    return ranked.select(*report_keys, "position", *RANKING_COLUMNS)


def fingerprint_weeks(df: DataFrame, *hash_columns: str) -> dict[date, str]:
    """Return the row count and a checksum of ``hash_columns`` for each run date."""
    by_week = df.dropna(subset="event_ts").groupBy(run_date_of("event_ts"))
    stats = by_week.agg(F.count("*"), F.sum(F.hash(*hash_columns))).collect()
    return {run_date: f"{count}:{checksum}" for run_date, count, checksum in stats}


def fingerprint_settings(rules: Rules, *lookups: DataFrame) -> str:
    """Return a fingerprint of the rules and the lookup tables that all weeks depend on."""
    stats = (df.agg(F.count("*"), F.sum(F.hash(*df.columns))).first() for df in lookups)
    return " ".join(
        [repr(rules), *(f"{count}:{checksum}" for count, checksum in stats)]
    )


def fingerprint_inputs(tables: FleetTables, rules: Rules) -> dict[date, str]:
    """Return a fingerprint of the ranking inputs for each run date that has episodes."""
    lookups = report_sites(tables.contacts), get_heavy_categories(
        tables.register, rules
    )
    settings = fingerprint_settings(rules, *lookups)
    valid_sessions = tables.sessions.filter(F.col("start_ts") <= F.col("end_ts"))
    week_bounds = (F.unix_date(run_date_of(bound)) for bound in ("start_ts", "end_ts"))
    checksums = (
        valid_sessions.groupBy(*week_bounds)
        .agg(F.sum(F.hash(*valid_sessions.columns)))
        .collect()
    )
    fingerprints = fingerprint_weeks(tables.events, "event_id", "loaded_at")
    for run_date in fingerprints:
        epoch_day = (run_date - date(1970, 1, 1)).days
        fingerprints[
            run_date
        ] += f":{sum(checksum for start, end, checksum in checksums if start <= epoch_day <= end)}"
    return {
        run_date: f"{fingerprint} {settings}"
        for run_date, fingerprint in fingerprints.items()
    }


def weekly_ranking_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    until: date | None = None,
    weeks_per_step: int = 13,
    history: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the fleet and site rankings for every run date with new or changed inputs.

    A week is recomputed when one of its episodes or sessions is inserted, deleted or updated, so
    a partial week is never treated as final. All weeks are recomputed when the rules, the sites
    with recipients or the heavy categories change. Each batch joins only its own weeks, and an
    interrupted run loses at most one batch. ``until`` is the last run date to include.
    """
    tables = FleetTables(spark, data_dir)
    sites = report_sites(tables.contacts)
    if history:
        history_fingerprints = fingerprint_weeks(
            load_violation_history(tables, rules, history), *VIOLATION_HISTORY.names
        )
        settings = fingerprint_settings(rules, sites)
        fingerprints = {
            run_date: f"{fingerprint} {settings}"
            for run_date, fingerprint in history_fingerprints.items()
        }
    else:
        fingerprints = fingerprint_inputs(tables, rules)

    def compute_rankings(weeks: list[date]) -> DataFrame:
        violations = load_violation_history(
            tables, rules, history, Period.reported_on(weeks)
        )
        return build_weekly_rankings(
            violations.filter(run_date_of("event_ts").isin(weeks)), sites, rules
        )

    rankings_table = IncrementalWeeklyTable(
        spark, f"{output_folder(spark, output)}/weekly_rankings", _RANKINGS_SCHEMA
    )
    return rankings_table.refresh(
        fingerprints, compute_rankings, weeks_per_step, until or date.max
    )
