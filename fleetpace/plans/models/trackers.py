"""Detect faulty trackers that report unreliable readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import Period, timestamp_ntz_lit, week_start
from fleetpace.functions.text import is_not_blank, normalize_columns
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.plans.base import violations
from fleetpace.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint

# Maximum share of readings with each fault on a healthy tracker. Speeds are mostly integers
# in a narrow range, so many of them are equal by chance.
TOLERATED_SHARES = {"impossible_speed": 0.05, "stuck_speed": 0.3, "wrong_distance": 0.1}
# Plausible range for the ratio of an episode's mean speed to its top speed.
_SPEED_RATIO_RANGE = (0.25, 1.5)
# Z-score by which a share must exceed its tolerance (99.5% one-sided confidence).
_CONFIDENCE_Z = 2.576
# A week with at least this many readings and all shares within tolerance clears a lifetime fault.
_MIN_READINGS_TO_CLEAR = 5


def score_trackers(
    events: DataFrame, week: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each tracker over its lifetime and per ``week``, returning one row per tracker.

    With lifetime scores alone, a long history would mask a new fault and an old fault would persist
    after repair. Shares are lifetime values, while ``score`` and ``fault`` are the worst of the
    lifetime and weekly results. ``current_fault`` is the latest week's fault, falling back to the
    lifetime fault unless that week clears it. ``hold_back`` is true if there is a current fault.
    """
    readings = _aggregate_readings(events, week, rules)
    breaches = (
        F.col(f"{fault}_share") > share for fault, share in TOLERATED_SHARES.items()
    )
    clears_fault = (F.col("readings") >= _MIN_READINGS_TO_CLEAR) & ~F.greatest(
        *breaches, F.lit(False)
    )
    weekly_scores = _score_faults(readings, ["tracker_id", "week"], rules).groupBy(
        "tracker_id"
    )
    weekly_scores = weekly_scores.agg(
        F.max(F.struct("score", "fault")).alias("worst"),
        F.max(F.struct("week", "fault", clears_fault.alias("clears"))).alias("latest"),
        F.count("fault").alias("faulty_weeks"),
    )
    worst_fault = F.greatest(F.struct("score", "fault"), "worst")
    current_fault = F.coalesce(
        "latest.fault", F.when(~F.col("latest.clears"), F.col("fault"))
    )
    result_columns = {
        "score": worst_fault.score,
        "fault": worst_fault.fault,
        "current_fault": current_fault,
        "hold_back": current_fault.isNotNull(),
    }
    lifetime_scores = _score_faults(readings, ["tracker_id"], rules)
    return (
        lifetime_scores.join(weekly_scores, "tracker_id")
        .withColumns(result_columns)
        .drop("worst", "latest")
    )


def faulty_tracker_scores(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score trackers on impossible speeds, stuck speeds and distance/duration mismatches."""
    return score_trackers(
        FleetTables(spark, data_dir).events, week_start("event_ts"), rules
    )


def held_back_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the week's violations from faulty trackers, for review before drivers are reported.

    An impossible speed is always held back, regardless of the tracker's score. Trackers are scored
    only on episodes before ``run_date``, so reruns are reproducible.
    """
    tables = FleetTables(spark, data_dir)
    week = Period.before(run_date, rules.window_days)
    prior_events = tables.events.filter(F.col("event_ts") < timestamp_ntz_lit(run_date))
    scores = score_trackers(prior_events, week.holds("event_ts"), rules)
    faulty_trackers = scores.filter("hold_back").selectExpr(
        "tracker_id", "current_fault AS fault", "score"
    )
    return (
        violations(tables, rules, week)
        .select(
            "event_id",
            "event_ts",
            *normalize_columns("tracker_id", "plate", "site"),
            "speed",
        )
        .distinct()
        .join(broadcast_if_small(faulty_trackers), "tracker_id", "left")
        .withColumn(
            "fault",
            F.coalesce(
                "fault", F.when(~_is_plausible_speed(rules), "impossible_speed")
            ),
        )
        .dropna(subset="fault")
    )


def _is_plausible_speed(rules: Rules) -> Column:
    return (F.col("speed") > 0) & (F.col("speed") <= rules.top_plausible_speed)


def _aggregate_readings(events: DataFrame, week: Column, rules: Rules) -> DataFrame:
    """Count episodes by tracker, week and speed."""
    raw_speed_ratio = F.try_divide(
        F.col("distance") * 3600, F.col("duration_s") * F.col("speed")
    )
    speed_ratio = F.when(_is_plausible_speed(rules), raw_speed_ratio)
    return checkpoint(
        events.filter(is_not_blank("tracker_id"))
        .select(
            "event_id",
            *normalize_columns("tracker_id"),
            week.alias("week"),
            "speed",
            speed_ratio.alias("pace"),
        )
        .distinct()
        .groupBy("tracker_id", "week", "speed")
        .agg(
            F.count("*").alias("rows"),
            F.count("pace").alias("measured"),
            F.count_if(~F.col("pace").between(*_SPEED_RATIO_RANGE)).alias("off_pace"),
        )
    )


def _score_faults(
    readings: DataFrame, group_cols: list[str], rules: Rules
) -> DataFrame:
    """Compute the share of readings with each fault, per group.

    ``score`` is the highest ratio of a share's lower confidence bound to its tolerance, so a few
    outliers do not flag a tracker. ``fault`` names that fault when the score is at least 1.
    """
    speed = F.col("speed")
    is_plausible = _is_plausible_speed(rules)

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows")).otherwise(0)

    fault_counts = {
        "impossible_speed": (
            F.sum(row_count_if(~is_plausible)),
            F.sum(row_count_if(speed.isNotNull())),
        ),
        # Subtract 1 because the first occurrence of a value is not a repeat.
        "stuck_speed": (
            F.max(row_count_if(is_plausible)) - 1,
            F.sum(row_count_if(is_plausible)),
        ),
        "wrong_distance": (F.sum("off_pace"), F.sum("measured")),
    }
    worst_fault = F.greatest(
        *(
            F.struct(
                (_wilson_lower_bound(*fault_counts[fault]) / tolerance).alias("score"),
                F.lit(fault).alias("fault"),
            )
            for fault, tolerance in TOLERATED_SHARES.items()
        )
    )
    tracker_stats = readings.groupBy(*group_cols).agg(
        F.sum("rows").alias("readings"),
        *(
            F.try_divide(*counts).alias(f"{fault}_share")
            for fault, counts in fault_counts.items()
        ),
        worst_fault.alias("worst"),
    )
    is_faulty = F.col("worst.score") >= 1
    fault = F.when(is_faulty, F.col("worst.fault")).alias("fault")
    return tracker_stats.select("*", "worst.score", fault).drop("worst")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, or 0 if there are no successes."""
    z_squared = _CONFIDENCE_Z**2
    margin = _CONFIDENCE_Z * F.sqrt(
        successes * (1 - F.try_divide(successes, trials)) + z_squared / 4
    )
    return F.when(
        successes > 0, (successes + z_squared / 2 - margin) / (trials + z_squared)
    ).otherwise(0.0)
