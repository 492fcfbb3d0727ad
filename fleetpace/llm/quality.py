"""A document quality filter based on anomaly detection, trained on labelled documents.

Two fixed rules reject documents that are too short or too repetitive. The rest are scored by an
isolation forest (:mod:`fleetpace.llm.isolation`), which avoids a hand-tuned limit per statistic:
it is trained on good documents, so low-quality text of any kind is isolated in few splits. The
labels are then used to choose the anomaly score threshold.

The filter works on the counts from :func:`fleetpace.llm.text_statistics.with_text_statistics`, so
texts are read only once, however often a filter is fitted or applied.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.columns import columns_except, bounded_sample
from fleetpace.llm.isolation import IsolationForest
from fleetpace.llm.shipping import broadcast_model
from fleetpace.llm.text_statistics import STATISTICS
from fleetpace.operators.joins import broadcast_if_small
from fleetpace.storage import checkpoint_with_metrics

# Thresholds fall on score bin edges and are never below the baseline score of a typical document.
_SCORE_STEPS = 1000
_BASELINE_SCORE = 0.5
# A single unusual word in a short document shifts its ratios by this much.
_TOLERANCE = 0.02


@dataclass(frozen=True)
class BaseRules:
    """Requires at least ``min_words`` words, at most ``max_repeat_percent`` of them in repeats."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        """Return a boolean column that is true where a row's statistics violate a rule."""
        num_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * num_words
        )
        return (num_words < self.min_words) | is_repetitive


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents that pass ``rules`` and have an anomaly score of at most ``threshold``."""

    rules: BaseRules
    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        *,
        rules: BaseRules = BaseRules(),
        max_examples: int = 20_000,
        rejection_cost: float = 2.0,
    ) -> "QualityFilter":
        """Fit on document statistics and ``labels`` with ``doc_id`` and ``quality`` (1 = good).

        The forest is trained on at most ``max_examples`` good documents that pass the ``rules``.
        The threshold minimizes misclassification cost over all labelled documents that pass, where
        rejecting a good one costs ``rejection_cost`` times as much as keeping a bad one. If several
        thresholds tie, the middle one is used.

        Documents are deduplicated by their statistics, keeping the highest label, so duplicates do
        not bias the fit. Null labels and labels with a null or unmatched id are ignored. With
        fewer than two good examples, only the rules apply.
        """
        binary_labels_df = labels.select(
            "doc_id", (F.col("quality").cast("int") > 0).alias("is_good")
        )
        valid_labels_df = broadcast_if_small(binary_labels_df.dropna().distinct())
        passing_df = statistics.select("doc_id", *STATISTICS).filter(~rules.failed())
        max_label = F.max("is_good").alias("is_good")
        examples_df, metrics = checkpoint_with_metrics(
            passing_df.join(valid_labels_df, "doc_id")
            .groupBy(*STATISTICS)
            .agg(max_label),
            good=F.count_if("is_good"),
        )
        sample_df = bounded_sample(
            examples_df.filter("is_good"), max_examples, metrics["good"], *STATISTICS
        )
        features = np.column_stack(sample_df.select(rule_features()).toArrow().columns)
        uncalibrated_filter = cls(
            rules, IsolationForest.fit(features, tolerance=_TOLERANCE), 1.0
        )

        score_bin = F.ceil(F.col("anomaly_score") * _SCORE_STEPS)
        histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
        counts_df = (
            uncalibrated_filter.judge(examples_df)
            .groupBy(F.col("is_good").cast("int"), score_bin)
            .count()
        )
        for is_good, bin_index, count in counts_df.collect():
            histogram[is_good, bin_index] = count
        return replace(
            uncalibrated_filter,
            threshold=_find_min_cost_threshold(*histogram, rejection_cost),
        )

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add or replace the ``base_failed``, ``kept`` and ``anomaly_score`` columns.

        A null or empty text has no words and so fails the rules. The threshold is inclusive.
        Length is not a feature, so a very long text is scored only on its composition. The id is
        not used, duplicate rows get identical results, and empty input produces empty output.
        """
        broadcast_forest = broadcast_model(statistics.sparkSession, self.forest)

        @F.arrow_udf("double")
        def compute_anomaly_score(*features: pa.Array) -> pa.Array:
            return pa.array(broadcast_forest.value.scores(np.column_stack(features)))

        failed = self.rules.failed()
        score = compute_anomaly_score(*rule_features())
        return statistics.select(
            *columns_except(statistics, "base_failed", "kept", "anomaly_score"),
            failed.alias("base_failed"),
            (~failed & (score <= self.threshold)).alias("kept"),
            score.alias("anomaly_score"),
        )


def rule_features() -> list[Column]:
    """Return length-normalized feature columns derived from the text statistics."""
    num_words, num_lines = (
        F.greatest(name, F.lit(1)) for name in ("n_words", "n_lines")
    )
    per_word_cols = ("word_chars", "n_symbols", "n_punctuation", "n_repeat_words")
    per_word_cols += ("n_upper_words", "n_letterless_words")
    line_features = F.col("n_dup_lines") / num_lines, F.log(num_words / num_lines)
    return [*(F.col(name) / num_words for name in per_word_cols), *line_features]


def _find_min_cost_threshold(
    bad_counts: np.ndarray, good_counts: np.ndarray, rejection_cost: float
) -> float:
    """Return the minimum-cost threshold, given the score histograms of bad and good documents."""
    costs = bad_counts.cumsum() + rejection_cost * (
        good_counts.sum() - good_counts.cumsum()
    )
    min_bin = int(_BASELINE_SCORE * _SCORE_STEPS)
    best_bins = min_bin + np.flatnonzero(costs[min_bin:] == costs[min_bin:].min())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
