"""Data quality checks for rows that the weekly report would silently drop, miss or double-count."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.text import is_not_blank
from fleetpace.operators.joins import union_by_name
from fleetpace.operators.recipients import ADDRESS_COLUMNS
from fleetpace.operators.repeats import split_duplicate_candidates
from fleetpace.sinks.tables import run_concurrent_writes, materialize_table
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import output_folder

DUPLICATE_ROW_CHECK = "repeated_row"


def failure_conditions() -> dict[str, dict[str, Column]]:
    """Return each input table's checks, as a mapping of check name to failure condition."""
    return {
        "speed_events": {
            "no_plate": ~is_not_blank("plate"),
            "no_time": F.isnull("event_ts"),
            "bad_speed": F.isnull("speed") | (F.col("speed") <= 0),
            "bad_duration": F.isnull("duration_s") | (F.col("duration_s") < 0),
            "no_category": ~is_not_blank("category"),
            "no_site": ~is_not_blank("site"),
            DUPLICATE_ROW_CHECK: F.col("copies") > 1,
        },
        "driver_sessions": {
            "no_plate": ~is_not_blank("plate"),
            "open_ended": F.isnull("start_ts") | F.isnull("end_ts"),
            "reversed": F.col("end_ts") < F.col("start_ts"),
            "no_driver": ~is_not_blank("driver_name"),
            DUPLICATE_ROW_CHECK: F.col("copies") > 1,
        },
        "category_history": {"no_category": ~is_not_blank("category")},
        "site_contacts": {
            "no_site": ~is_not_blank("site"),
            "no_address": ~is_not_blank(F.concat_ws("", *ADDRESS_COLUMNS)),
        },
    }


def get_failing_rows(table: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Return each distinct failing row with its number of ``copies`` and its ``failed_checks``.

    Full rows are shuffled only if they fail a check or their id or hash may be duplicated.
    """
    fails_any = F.greatest(*checks.values(), F.lit(False))
    if DUPLICATE_ROW_CHECK in checks:
        key_columns = ["event_id"] if "event_id" in table.columns else table.columns
        unique, duplicate_candidates = split_duplicate_candidates(table, *key_columns)
        invalid = unique.withColumn("copies", F.lit(1)).filter(fails_any).drop("copies")
        candidates = invalid.union(duplicate_candidates)
    else:
        candidates = table.filter(fails_any)
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    row_counts = candidates.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    return row_counts.filter(fails_any).withColumn("failed_checks", failed_checks)


def input_quality_checks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate the report's four inputs, write their failing rows and count them per check."""
    tables = FleetTables(spark, data_dir)
    folder = f"{output_folder(spark, output)}/failing_rows"
    audit_tasks = [
        partial(_audit, name, tables.load(name), checks, folder)
        for name, checks in failure_conditions().items()
    ]
    return union_by_name(*run_concurrent_writes(spark, *audit_tasks))


def _audit(
    name: str, table: DataFrame, checks: dict[str, Column], folder: str
) -> DataFrame:
    failing_rows = materialize_table(
        get_failing_rows(table, checks), f"{folder}/{name}"
    )

    def count_failures(check: str) -> Column:
        row_count = (
            F.col("copies") - 1 if check == DUPLICATE_ROW_CHECK else F.col("copies")
        )
        total = F.sum(F.when(F.array_contains("failed_checks", check), row_count))
        return F.coalesce(total, F.lit(0)).alias(check)

    return (
        failing_rows.agg(*map(count_failures, checks))
        .unpivot([], list(checks), "check_name", "failed_rows")
        .select(F.lit(name).alias("table_name"), "*")
        .withColumn("total_rows", F.lit(table.count()).cast("long"))
    )
