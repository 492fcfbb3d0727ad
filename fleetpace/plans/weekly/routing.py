"""Routing gaps and per-recipient digests for the week's violations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import Period
from fleetpace.functions.mail import split_recipients
from fleetpace.functions.text import (
    normalize_text,
    normalize_text_or_null,
    normalize_columns,
)
from fleetpace.operators.joins import union_by_name
from fleetpace.operators.recipients import address_cells, has_address
from fleetpace.plans.base import violations
from fleetpace.plans.weekly.reports import site_rows, week_violations
from fleetpace.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from fleetpace.sources.tables import FleetTables


def site_routing_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Identify sites with violations but no recipients, and sites with contacts but no violations.

    ``routing`` is ``no_contact``, ``no_address``, ``idle`` (no violations), ``doubled`` (the
    contact sheet has several spellings of the site, each of which gets a report) or ``routed``.
    """
    tables = FleetTables(spark, data_dir)
    violations_df = violations(
        tables, rules, Period.before(run_date, rules.window_days)
    )
    site_violations = site_rows(violations_df, rules).select(
        *normalize_columns("site"), F.lit(1).alias("violations")
    )
    contact_counts = (
        tables.contacts.dropna(subset="site")
        .groupBy("site")
        .agg(
            F.count("*").alias("contact_rows"),
            F.max(has_address().cast("int")).alias("report_spellings"),
        )
        .withColumn("site", normalize_text("site"))
    )
    metrics = ("violations", "contact_rows", "report_spellings")
    routing_status = (
        F.when(F.col("contact_rows") == 0, "no_contact")
        .when(F.col("report_spellings") == 0, "no_address")
        .when(F.col("violations") == 0, "idle")
        .when(F.col("report_spellings") > 1, "doubled")
        .otherwise("routed")
    )
    return (
        union_by_name(site_violations, contact_counts)
        .groupBy("site")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .fillna(0)
        .withColumn("routing", routing_status)
    )


def recipient_weekly_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one summary per recipient across all their sites, instead of one message per site."""
    tables = FleetTables(spark, data_dir)
    driver_counts = (
        site_rows(week_violations(tables, run_date, rules), rules)
        .groupBy(
            *normalize_columns("site"),
            normalize_text_or_null("driver_name").alias("driver_name"),
        )
        .count()
    )
    return (
        driver_counts.join(_extract_email_addresses(tables.contacts), "site")
        .groupBy("mailbox")
        .agg(
            F.sort_array(F.collect_set("site")).alias("sites"),
            F.sum("count").alias("violation_count"),
            F.count_distinct("driver_name").alias("drivers"),
        )
    )


def _extract_email_addresses(contacts: DataFrame) -> DataFrame:
    """Return distinct (site, mailbox) pairs, treating any token with an ``@`` as an address."""
    return (
        address_cells(contacts)
        .select(
            *normalize_columns("site"),
            F.explode(split_recipients(F.lower("cell"))).alias("mailbox"),
        )
        .filter(F.col("mailbox").contains("@"))
        .distinct()
    )
