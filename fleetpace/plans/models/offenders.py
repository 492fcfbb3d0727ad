"""Next-week offender prediction and driver clustering by speeding behavior."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.functions.clock import weeks_before
from fleetpace.functions.text import normalize_columns
from fleetpace.operators.logistic import fit_probability
from fleetpace.operators.ranking import filter_named_drivers
from fleetpace.plans.base import load_violation_history, violations
from fleetpace.rules import DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from fleetpace.sources.tables import FleetTables
from fleetpace.storage import checkpoint, checkpoint_with_metrics

_STYLE_FEATURES = ("mean_excess", "mean_log_duration", "night_share")


def next_week_offender_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    min_violations: int = 3,
    training_weeks: int = 4,
    history: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict which past offenders will reach ``min_violations`` in the week from ``run_date``.

    The model is trained on point-in-time features and labels for the previous ``training_weeks``.
    ``offended`` is the actual outcome, included for evaluation; it does not affect ``probability``.
    """
    weekly_counts = checkpoint(
        filter_named_drivers(
            load_violation_history(FleetTables(spark, data_dir), rules, history)
        )
        .dropna(subset="event_ts")
        .groupBy(
            *normalize_columns("driver_name"),
            weeks_before(run_date, "event_ts").alias("week"),
        )
        .count()
    )
    dataset = checkpoint(_build_offender_features(weekly_counts, training_weeks))
    label = F.col("next_week") >= min_violations
    features = [
        F.log1p("past_violations"),
        F.log1p(F.col("past_violations") / F.col("weeks_known")),
        F.log1p("last_week"),
        F.log1p("last_month"),
        F.col("active_weeks") / F.col("weeks_known"),
        F.log("weeks_since"),
    ]
    probability = fit_probability(
        dataset.filter(F.col("asked") > 0), features, label, F.lit(1)
    )
    return dataset.filter(F.col("asked") == 0).select(
        "driver_name",
        "past_violations",
        label.alias("offended"),
        probability.alias("probability"),
    )


def _build_offender_features(
    weekly_counts: DataFrame, training_weeks: int
) -> DataFrame:
    """Build each past offender's features as of ``asked`` weeks ago, with the next week's count."""
    age_weeks = F.col("week") - F.col("asked")
    past_age_weeks = F.when(age_weeks >= 1, age_weeks)

    def sum_violations(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        weekly_counts.withColumn(
            "asked", F.explode(F.sequence(F.lit(0), F.lit(training_weeks)))
        )
        .groupBy("driver_name", "asked")
        .agg(
            sum_violations(age_weeks == 0).alias("next_week"),
            sum_violations(age_weeks >= 1).alias("past_violations"),
            sum_violations(age_weeks == 1).alias("last_week"),
            sum_violations(age_weeks.between(1, 4)).alias("last_month"),
            F.count(past_age_weeks).alias("active_weeks"),
            F.min(past_age_weeks).alias("weeks_since"),
            F.max(past_age_weeks).alias("weeks_known"),
        )
        .filter(F.col("past_violations") > 0)
    )


def driver_style_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    styles: int = 4,
    min_violations: int = 10,
    seed: int = 42,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Segment drivers by excess speed, duration and night-time share to target driver training.

    The segments are k-means clusters of the three features, each scaled to unit variance.
    """
    is_night = ~F.hour("event_ts").between(6, 17)
    drivers, stddevs = checkpoint_with_metrics(
        filter_named_drivers(violations(FleetTables(spark, data_dir), rules))
        .filter(
            (F.col("duration_s") >= 0) & (F.col("speed") <= rules.top_plausible_speed)
        )
        .dropna(subset="event_ts")
        .groupBy(*normalize_columns("driver_name"))
        .agg(
            F.count("*").alias("violations"),
            F.avg(F.col("speed") - F.col("speed_limit")).alias("mean_excess"),
            F.avg(F.log1p("duration_s")).alias("mean_log_duration"),
            F.avg(is_night.cast("int")).alias("night_share"),
        )
        .filter(F.col("violations") >= min_violations),
        **{name: F.stddev_pop(name) for name in _STYLE_FEATURES},
    )
    scaled_features = [
        F.col(name) / stddevs[name]
        for name in _STYLE_FEATURES
        if (stddevs[name] or 0) > 1e-9
    ]
    if not scaled_features:
        return drivers.withColumn("cluster", F.lit(0))
    dataset = drivers.withColumn("features", array_to_vector(F.array(*scaled_features)))
    kmeans = KMeans(k=styles, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster")
    return kmeans.fit(dataset).transform(dataset).drop("features")
