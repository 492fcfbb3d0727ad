"""Restate published counts to include episodes that arrived after their week's run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpace.functions.clock import day_start, run_date_of
from fleetpace.functions.text import normalize_columns
from fleetpace.operators.joins import join_null_safe
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.sinks.tables import write_table
from fleetpace.sources.schemas import DATE, TIMESTAMP_NTZ, STRING, LONG, schema
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint, output_folder

_KEY = ["run_date", "site"]
_COUNTS_SCHEMA = schema(
    run_date=DATE,
    site=STRING,
    published_count=LONG,
    late_count=LONG,
    complete_at=TIMESTAMP_NTZ,
)


def site_counts_table(spark: SparkSession, output: str) -> RevisedTable:
    """Return the table of weekly counts per site. Revision 0 holds them as first published."""
    return RevisedTable(spark, f"{output}/weekly_site_counts", _COUNTS_SCHEMA, _KEY)


def late_event_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Restate weekly site counts with late-arriving violations, and write those as a supplement.

    A violation is late if it was loaded on or after its run date, so no report included it.
    The upsert writes only the groups whose totals differ from the stored ones, so reruns are
    idempotent.
    """
    violations_df = (
        violations(FleetTables(spark, data_dir), rules)
        .dropna(subset="event_ts")
        .withColumn("run_date", run_date_of("event_ts"))
    )
    is_late = F.col("loaded_at") >= day_start("run_date")
    current_counts = checkpoint(
        violations_df.groupBy("run_date", *normalize_columns("site")).agg(
            F.count_if(~is_late).alias("published_count"),
            F.count_if(is_late).alias("late_count"),
            F.max("loaded_at").alias("complete_at"),
            F.max(F.when(~is_late, F.col("loaded_at"))).alias("last_published"),
        )
    )

    folder = output_folder(spark, output)
    table = site_counts_table(spark, folder)
    if table.latest_revision() is None:
        as_published = {
            "late_count": F.lit(0).cast("long"),
            "complete_at": F.col("last_published"),
        }
        table.write_snapshot(
            current_counts.dropna(subset="last_published").withColumns(as_published), 0
        )
    write_table(
        violations_df.filter(is_late),
        f"{folder}/late_violations",
        partition_by="run_date",
    )
    changed_counts = join_null_safe(
        current_counts, table.read(), _COUNTS_SCHEMA.names, "left_anti"
    )
    table.upsert(changed_counts, table.latest_revision() + 1)
    return _rank_sites(table.read())


def _rank_sites(counts: DataFrame) -> DataFrame:
    week_window = Window.partitionBy("run_date")
    restated_count = F.col("published_count") + F.col("late_count")
    return counts.select(
        *_KEY,
        "published_count",
        "late_count",
        restated_count.alias("restated_count"),
        F.rank()
        .over(week_window.orderBy(F.desc("published_count")))
        .alias("published_rank"),
        F.rank()
        .over(week_window.orderBy(restated_count.desc()))
        .alias("restated_rank"),
        "complete_at",
    )
