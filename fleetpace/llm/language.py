"""Language identification with one character language model per language.

Each text is assigned the language with the lowest cross-entropy, in bits per character. Confidence
is calibrated on held-out labelled texts: for each language, a logistic curve separates the
cross-entropy of texts in that language from that of all other texts.

Models of any size are stored in the shared directory as sorted hash arrays. Texts are scored
within their input partitions, so only n-gram counts are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.batches import with_memory_release, text_chunk_slices
from fleetpace.llm.columns import columns_except, hash_to_unit_interval, text_or_empty
from fleetpace.llm.hash_arrays import SHARD_ENTRIES
from fleetpace.llm.kneser_ney import (
    UNIT_BITS,
    KneserNey,
    extract_char_ngrams,
    cross_entropies,
    build_normalization_table,
)
from fleetpace.llm.regression import fit_logistic
from fleetpace.llm.shipping import broadcast_model
from fleetpace.llm.stored_models import estimate_models
from fleetpace.storage import checkpoint

UNDETERMINED = "und"

_CHUNK_BYTES = 1 << 20
_STEPS_PER_BIT = 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a model and a calibration curve (intercept, slope) per language."""

    languages: list[str]
    models: list[KneserNey]
    curves: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        calibration_share: float = 0.1,
        shard_entries: int = SHARD_ENTRIES,
    ) -> "LanguageIdentifier":
        """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

        The models store every 4-gram in shards of about ``shard_entries`` entries; shard size does
        not affect results. Duplicate texts fall on the same side of the training/calibration split.
        """
        examples_df = labelled_df.where(
            F.col("lang").isNotNull() & _has_letter()
        ).select(
            "text",
            F.col("lang").cast("string"),
            (hash_to_unit_interval("text") < calibration_share).alias("calibrates"),
        )
        counts_df = _count_ngrams(examples_df)
        languages = sorted(
            language for (language,) in counts_df.select("lang").distinct().collect()
        )
        lang_index = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        model_counts = F.stack(
            F.lit(2), 2 * lang_index, "n", 2 * lang_index + 1, "estimating"
        ).alias("model", "n")
        models = estimate_models(
            counts_df.select("gram", model_counts), 2 * len(languages), shard_entries
        )
        curves = _calibrate(examples_df.where("calibrates"), languages, models[1::2])
        return cls(languages, models[::2], curves)

    def identify(
        self, documents_df: DataFrame, *, min_score: float = 0.01
    ) -> DataFrame:
        """Predict each row's language from ``text`` alone, adding or overwriting these columns.

        * ``lang_pred``: the language with the lowest cross-entropy; ties go to the first by name.
        * ``cross_entropy``: the text's bits per character in that language.
        * ``score``: the calibrated probability of that language, given the cross-entropy.
        * ``rejected``: whether the score is below ``min_score``, e.g. for an unknown language.

        Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as are all
        texts if the training set was empty. Long texts are not truncated, duplicate rows get
        identical results, and empty input produces empty output.
        """
        passthrough_cols = columns_except(
            documents_df, "lang_pred", "cross_entropy", "score", "rejected"
        )
        scored_df = _with_entropies(
            documents_df.select(passthrough_cols), self.models
        ).withColumn(
            "cross_entropy", F.when(_has_letter("row.text"), F.array_min("entropies"))
        )

        entropy = F.col("cross_entropy")
        best_index = F.array_position("entropies", entropy).cast("int") - 1
        language = F.lit(self.languages).cast("array<string>")[best_index]
        curve = F.lit(self.curves.tolist()).cast("array<array<double>>")[best_index]
        score = F.coalesce(1 / (1 + F.exp(-curve[0] - curve[1] * entropy)), F.lit(0.0))
        return scored_df.select(
            "row.*",
            F.coalesce(language, F.lit(UNDETERMINED)).alias("lang_pred"),
            entropy,
            score.alias("score"),
            (entropy.isNull() | (score < min_score)).alias("rejected"),
        )


def _has_letter(col_name: str = "text") -> Column:
    return text_or_empty(col_name).rlike(r"\p{L}")


def _with_entropies(documents_df: DataFrame, models: list[KneserNey]) -> DataFrame:
    """Wrap each document in a ``row`` struct and add the per-model ``entropies`` of its text."""
    rows_df = documents_df.select(F.struct("*").alias("row"))
    text = text_or_empty("row.text")
    models_broadcast = broadcast_model(
        documents_df.sparkSession, (models, build_normalization_table())
    )

    @F.arrow_udf("array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_compute_entropies(texts, *models_broadcast.value)),
            pa.list_(pa.float64()),
        )

    return rows_df.withColumn("entropies", score_texts(text))


def _compute_entropies(
    texts: pa.Array, models: list[KneserNey], normalization_table: np.ndarray
) -> np.ndarray:
    ngram_chunks = (
        extract_char_ngrams(texts[rows], normalization_table)
        for rows in text_chunk_slices(texts, _CHUNK_BYTES)
    )
    return np.concatenate([cross_entropies(models, *chunk) for chunk in ngram_chunks])


def _count_ngrams(examples_df: DataFrame) -> DataFrame:
    """Count 4-grams per language: ``n`` in all texts, ``estimating`` in non-calibration texts."""
    normalization_broadcast = broadcast_model(
        examples_df.sparkSession, build_normalization_table()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_memory_release(batches):
            groups = (
                batch.select(["lang", "calibrates"])
                .to_pandas()
                .groupby(["lang", "calibrates"])
            )
            for (language, is_calibration), row_indices in groups.indices.items():
                texts = batch["text"].take(row_indices)
                for rows in text_chunk_slices(texts, 2 * _CHUNK_BYTES):
                    ngrams, _ = extract_char_ngrams(
                        texts[rows], normalization_broadcast.value
                    )
                    ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    columns = [
                        pa.repeat(language, len(counts)),
                        ngrams,
                        counts,
                        counts * (not is_calibration),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n", "estimating"])

    partial_counts_df = examples_df.mapInArrow(
        count_partition, "lang string, gram long, n long, estimating long"
    )
    sums = (F.sum(name).alias(name) for name in ("n", "estimating"))
    return checkpoint(partial_counts_df.groupBy("lang", "gram").agg(*sums))


def _calibrate(
    examples_df: DataFrame, languages: list[str], models: list[KneserNey]
) -> np.ndarray:
    """Fit a one-vs-rest calibration curve per language from a histogram of cross-entropies."""
    if not languages:
        return np.empty((0, 2))
    # With a non-outer explode, Spark would score every text again to filter out empty arrays. That
    # starts a second Python worker per core, which then stays alive through all later jobs.
    model_entropies = F.posexplode_outer("entropies").alias("model", "bits")
    scored_df = _with_entropies(examples_df, models).select("row.lang", model_entropies)
    entropy_bin = F.round(F.col("bits") * _STEPS_PER_BIT) / _STEPS_PER_BIT
    is_positive = F.lit(languages)[F.col("model")] == F.col("lang")
    histogram_df = scored_df.groupBy(
        "model", entropy_bin.alias("bits"), is_positive.alias("is_own")
    ).count()
    bins = np.array(sorted(histogram_df.collect()), float).reshape(-1, 4)
    return np.array(
        [
            _fit_calibration_curve(*bins[bins[:, 0] == i, 1:].T)
            for i in range(len(languages))
        ]
    )


def _fit_calibration_curve(
    entropies: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic curve with balanced class weights, so rare languages are not penalized.

    Two pseudo-observations ensure a decreasing curve even without examples: a positive with zero
    cross-entropy and a negative with the cross-entropy of random code units.
    """
    entropies = np.append(entropies, [0, UNIT_BITS])
    labels = np.append(labels, [1, 0])
    counts = np.append(counts, [1, 1])
    num_positive = counts @ labels
    num_negative = counts @ (1 - labels)
    weights = (
        counts
        * min(num_positive, num_negative)
        / np.where(labels, num_positive, num_negative)
    )
    features = np.column_stack([np.ones(len(entropies)), entropies])
    return fit_logistic(
        features, labels, weights, np.array([1e-3, 0.01 * weights.sum()])
    )
