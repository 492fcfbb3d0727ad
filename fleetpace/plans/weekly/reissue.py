"""Reissue a single site's report on demand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.text import normalize_text
from fleetpace.operators.ranking import (
    RANKING_COLUMNS,
    count_by_driver,
    rank_order,
    top_per_group,
)
from fleetpace.operators.recipients import for_site, route_to_sites
from fleetpace.plans.weekly.layout import RunFolders, replace_reports
from fleetpace.plans.weekly.outbox import with_ranking_tables
from fleetpace.plans.weekly.reports import site_rows, week_details
from fleetpace.rules import DEFAULT_RULES, Rules
from fleetpace.sinks.details import site_folders, write_site_details
from fleetpace.sinks.tables import read_table
from fleetpace.sinks.versions import VersionedFolder
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint, checkpoint_with_metrics


def single_site_reissue(
    spark: SparkSession,
    data_dir: str,
    *,
    site: str = "PONTE D'ARVELA",
    run_date: date = date(2024, 1, 8),
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reissue one site's report: overwrite its details for a run date and return its ranking.

    The details are overwritten for every stored spelling of the site, and each message is updated
    and requeued. If no spelling is stored, the details are written under the given one, so the
    site needs no contacts. Nothing is written for a site without violations.
    """
    details = week_details(FleetTables(spark, data_dir), run_date, rules)
    site_details, metrics = checkpoint_with_metrics(
        for_site(site_rows(details, rules), site), rows=F.count("*")
    )
    counts = count_by_driver(site_details).withColumn("route", normalize_text("site"))
    ranking = top_per_group(counts, ["route"], rank_order(), rules.ranking_size)
    if metrics["rows"]:
        folders = RunFolders(spark, output, run_date)
        matches_site = normalize_text("report_site") == normalize_text(F.lit(site))
        stored_spellings = site_folders(spark, folders.site_details).filter(
            matches_site
        )
        if stored_spellings.isEmpty():
            routed = site_details.withColumn("report_site", F.lit(site))
        else:
            routed = route_to_sites(site_details, stored_spellings)
        write_site_details(routed, folders.site_details, keep_other_sites=True)
        reports = site_folders(spark, folders.site_details).filter(matches_site)
        reports_with_counts = reports.withColumn(
            "detail_rows", F.lit(metrics["rows"]).cast("long")
        )
        _requeue_messages(folders, reports_with_counts, ranking)
    return ranking.select("position", "driver_name", "violation_count").orderBy(
        "position"
    )


def _requeue_messages(
    folders: RunFolders, reports: DataFrame, ranking: DataFrame
) -> None:
    """Update and requeue the stored messages for ``reports`` with the new details and ranking."""
    spark = reports.sparkSession
    if not VersionedFolder(spark, folders.outbox).exist():
        return
    rankings = route_to_sites(ranking, reports).select(
        "report_site", "position", *RANKING_COLUMNS
    )
    stored_messages = read_table(spark, folders.outbox).drop(
        "detail_rows", "detail_folder"
    )
    messages = checkpoint(
        with_ranking_tables(stored_messages.join(reports, "report_site"), rankings)
    )
    replace_reports(folders.rankings, reports, rankings)
    replace_reports(folders.outbox, reports, messages)
    replace_reports(folders.queue, reports, messages)
