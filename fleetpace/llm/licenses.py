"""License detection with a trained paragraph classifier, using only DataFrame operations.

Logistic regressions on word unigrams and bigrams predict whether a paragraph is a notice or
``unknown`` (such as a mention or a negated grant), and whether it refers to each family. One
paragraph can therefore grant several licenses. Predictions are confirmed by order-sensitive
matching against the family's templates (:mod:`fleetpace.llm.license_templates`).

The model is fitted with MLlib and applied as a column expression, so a scan reads each text once
and needs no shuffle.
"""

from dataclasses import dataclass
from itertools import product
from zlib import crc32

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.columns import (
    columns_except,
    bounded_sample,
    typed_lit,
    let,
    text_or_empty,
)
from fleetpace.llm.license_examples import generate_examples
from fleetpace.llm.license_notices import NEGATION_PATTERN, FAMILIES
from fleetpace.llm.license_templates import (
    GRANT,
    RESERVED,
    TERMS,
    find_best_template,
    extract_informative_ngrams,
    tokenize_column,
)
from fleetpace.storage import checkpoint

UNKNOWN = "unknown"
# Classifier heads: notice vs. unknown first, followed by one per license family.
HEADS = ["notice", *FAMILIES]

# Split on a blank line or a line break after a sentence, so hard-wrapped headers stay intact.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
_EXAMPLE_SCHEMA = "struct<text: string, families: array<string>, is_notice: boolean, held_out: boolean>"
_SLOPES = (0.5, 0.7, 1.0, 1.4, 2.0)
_SHIFTS = (-1.0, -0.5, 0.0, 0.5, 1.0)
_BUCKETS = 512


@dataclass(frozen=True)
class LicenseScanner:
    """License classifier with n-gram weights and an intercept for each of the ``HEADS``."""

    weights: dict[str, list[float]]
    intercepts: list[float]

    @classmethod
    def fit(
        cls, documents_df: DataFrame, *, max_background: int = 2000
    ) -> "LicenseScanner":
        """Train on standard license passages, synthetic sentences and negatives from the corpus.

        The corpus supplies up to ``max_background`` random paragraphs as ``unknown`` examples,
        each with fewer than two distinct bigrams from the notice vocabulary. Held-out sentences
        are then used to select the slope and shift that calibrate the probabilities.
        """
        examples = list(generate_examples())
        notices = [
            NEGATION_PATTERN,
            *(example["text"] for example in examples if example["is_notice"]),
        ]
        vocabulary = sorted(
            {ngram for text in notices for ngram in extract_informative_ngrams(text)}
        )
        example_rows = F.inline(typed_lit(examples, f"array<{_EXAMPLE_SCHEMA}>"))
        background_df = _sample_background_examples(documents_df, max_background)
        examples_df = (
            documents_df.sparkSession.range(1)
            .select(example_rows)
            .unionByName(background_df)
        )
        examples_df = checkpoint(
            examples_df.withColumn(
                "grams", _extract_known_ngrams(F.col("text"), vocabulary)
            )
        )
        bigrams = F.filter(F.array_distinct("grams"), lambda ngram: ngram.contains(" "))
        family_labels = F.transform(
            F.lit(list(FAMILIES)), lambda family: F.array_contains("families", family)
        )
        labels = F.posexplode(F.array_prepend(family_labels, F.col("is_notice"))).alias(
            "head", "label"
        )
        labelled_df = examples_df.filter(
            F.isnotnull("families") | (F.size(bigrams) < 2)
        ).select("held_out", F.array_distinct("grams").alias("grams"), labels)
        # The row count is bounded, so sort it in a single partition to get reproducible weights.
        labelled_df = checkpoint(
            labelled_df.dropna()
            .repartition(1)
            .sortWithinPartitions(labelled_df.columns)
        )
        return cls._regressed(
            labelled_df.filter("NOT held_out"), vocabulary
        )._calibrated(labelled_df)

    def scan(
        self,
        documents_df: DataFrame,
        *,
        min_probability: float = 0.5,
        min_match: float = 0.75,
    ) -> DataFrame:
        """Detect each row's licenses from ``text`` alone, adding or overwriting these columns.

        * ``notices``: one entry per ``paragraph`` index and ``family`` whose ``probability`` is at
          least ``min_probability``, with its best template match.
        * ``licenses``: the confirmed families, sorted by name. Families that are only cited in
          another license's full text are excluded, and "All rights reserved" counts only if there
          is no other confirmed notice.
        * ``license``: the entry in ``licenses`` with the most evidence (ties go to the last by
          name), or ``unknown`` if there is none.

        Null and empty texts have no notices, and long texts are not truncated. Duplicate rows get
        identical results, and empty input produces empty output.
        """

        def detect_notices(paragraph: Column, paragraph_index: Column) -> Column:
            def predict_notices(ngrams: Column) -> Column:
                def build_notice(prediction: Column) -> Column:
                    result = find_best_template(
                        paragraph, ngrams, prediction.family, min_match
                    )
                    result = result.withField("paragraph", paragraph_index).withField(
                        "family", prediction.family
                    )
                    return result.withField("probability", prediction.probability)

                predictions = self._guesses(F.array_distinct(ngrams))
                candidates = F.filter(
                    predictions,
                    lambda prediction: prediction.probability >= min_probability,
                )
                return F.when(F.size(ngrams) > 0, F.transform(candidates, build_notice))

            return let(
                _extract_known_ngrams(paragraph, list(self.weights)), predict_notices
            )

        notices = F.flatten(
            F.filter(F.transform(_split_paragraphs(), detect_notices), F.isnotnull)
        )
        row = F.struct(*columns_except(documents_df, "license", "licenses", "notices"))
        scanned_df = documents_df.select(row.alias("row"), notices.alias("notices"))
        effective_notices = F.col("binding")

        def score_family(family: Column) -> Column:
            evidence = F.filter(
                effective_notices, lambda notice: notice.family == family
            ).evidence
            return F.struct(
                F.aggregate(evidence, F.lit(0), lambda acc, x: acc + x),
                family.alias("family"),
            )

        families = F.sort_array(F.array_distinct(effective_notices.family))
        primary_license = F.coalesce(
            F.array_max(F.transform(families, score_family)).family, F.lit(UNKNOWN)
        )
        return scanned_df.withColumn(
            "binding", _filter_effective_notices(F.col("notices"))
        ).select(
            "row.*",
            primary_license.alias("license"),
            families.alias("licenses"),
            "notices",
        )

    @classmethod
    def _regressed(cls, train_df: DataFrame, vocabulary: list[str]) -> "LicenseScanner":
        """Fit all heads in a single regression, each with its own features and intercept."""
        head = F.col("head")
        ngrams = F.array_append("grams", "")
        prefixed_df = train_df.select(
            F.col("label").cast("double"),
            F.transform(ngrams, lambda ngram: F.concat_ws(":", head, ngram)).alias(
                "grams"
            ),
        )
        vectorizer = CountVectorizer(inputCol="grams", outputCol="features").fit(
            prefixed_df
        )
        estimator = LogisticRegression(
            regParam=3e-6, standardization=False, fitIntercept=False
        )
        model = estimator.setMaxIter(60).fit(vectorizer.transform(prefixed_df))
        weights = {ngram: [0.0] * len(HEADS) for ngram in ["", *vocabulary]}
        for feature, weight in zip(
            vectorizer.vocabulary, model.coefficients.toArray().tolist()
        ):
            head_index, ngram = feature.split(":")
            weights[ngram][int(head_index)] = weight
        intercepts = weights.pop("")
        return cls(weights, intercepts)

    def _calibrated(self, labelled_df: DataFrame) -> "LicenseScanner":
        """Return a calibrated model, grid-searching slope and shift to minimize held-out log loss.

        One (slope, shift) pair is selected for the notice head and another for all family heads.
        """
        grid = [
            {"slope": slope, "shift": shift}
            for slope, shift in product(_SLOPES, _SHIFTS)
        ]
        logit = self._logits(F.col("grams"))[F.col("head")].alias("logit")
        is_family = (F.col("head") > 0).alias("is_family")
        grid_rows = F.inline(
            typed_lit(grid, "array<struct<slope: double, shift: double>>")
        )
        trials_df = (
            labelled_df.filter("held_out")
            .select(is_family, "label", logit)
            .select("*", grid_rows)
        )
        margin = (F.col("logit") * F.col("slope") + F.col("shift")) * F.expr(
            "if(label, 1, -1)"
        )
        losses_df = trials_df.groupBy("is_family", "slope", "shift").agg(
            F.sum(F.log1p(F.exp(-margin)))
        )
        best_params = {
            is_family_head: params
            for is_family_head, *params, _ in sorted(
                losses_df.collect(), key=lambda row: -row[-1]
            )
        }
        slopes, shifts = np.transpose([best_params[i > 0] for i in range(len(HEADS))])
        weights = {
            ngram: (slopes * row).round(3).tolist()
            for ngram, row in self.weights.items()
        }
        return LicenseScanner(
            weights, (slopes * self.intercepts + shifts).round(3).tolist()
        )

    def _logits(self, ngrams: Column) -> Column:
        """Compute per-head logits. Weights are hash-bucketed because Spark map lookups are O(n)."""
        buckets = [{} for _ in range(_BUCKETS)]
        for ngram, row in self.weights.items():
            buckets[crc32(ngram.encode()) % _BUCKETS][ngram] = row
        weight_maps = typed_lit(buckets, "array<map<string, array<double>>>")

        def add_weights(acc: Column, ngram: Column) -> Column:
            weights = weight_maps[(F.crc32(ngram) % _BUCKETS).cast("int")][ngram]
            return F.zip_with(acc, weights, lambda total, weight: total + weight)

        return F.aggregate(
            ngrams, typed_lit(self.intercepts, "array<double>"), add_weights
        )

    def _guesses(self, ngrams: Column) -> Column:
        """Predict the ``probability`` of a notice for each ``family`` from distinct ``ngrams``."""

        def build_predictions(head_probabilities: Column) -> Column:
            def predict_family(family: Column, index: Column) -> Column:
                probability = head_probabilities[0] * head_probabilities[index + 1]
                return F.struct(
                    family.alias("family"), probability.alias("probability")
                )

            return F.transform(F.lit(list(FAMILIES)), predict_family)

        return let(
            F.transform(self._logits(ngrams), lambda logit: 1 / (1 + F.exp(-logit))),
            build_predictions,
        )


def _split_paragraphs() -> Column:
    return F.split(text_or_empty(), _PARAGRAPH_BREAK)


def _extract_known_ngrams(paragraph: Column, vocabulary: list[str]) -> Column:
    """Return the paragraph's in-vocabulary unigrams, then bigrams, in order of appearance.

    Tokens that appear in no vocabulary n-gram are nulled first, which avoids building most bigrams.
    """
    known_tokens = sorted({token for ngram in vocabulary for token in ngram.split()})

    def build_ngrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        bigrams = F.zip_with(
            tokens, next_tokens, lambda left, right: F.concat(left, F.lit(" "), right)
        )
        return F.filter(F.concat(tokens, bigrams), lambda ngram: ngram.isin(vocabulary))

    return let(
        F.transform(
            tokenize_column(paragraph),
            lambda token: F.when(token.isin(known_tokens), token),
        ),
        build_ngrams,
    )


def _filter_effective_notices(notices: Column) -> Column:
    """Keep confirmed notices, excluding citations and overridden "All rights reserved" notices."""
    citations_by_family = {name: spec.cites for name, spec in FAMILIES.items()}
    citation_map = typed_lit(citations_by_family, "map<string, array<string>>")

    def apply_exclusions(confirmed: Column) -> Column:
        full_text_notices = F.filter(confirmed, lambda notice: notice.kind == TERMS)
        cited_families = F.flatten(
            F.transform(
                F.array_distinct(full_text_notices.family),
                lambda name: citation_map[name],
            )
        )
        is_licensed = F.exists(confirmed, lambda notice: notice.kind != RESERVED)

        def is_effective(notice: Column, context: Column) -> Column:
            is_citation = (notice.kind == GRANT) & F.array_contains(
                context.cited, notice.family
            )
            return ~is_citation & ~((notice.kind == RESERVED) & context.is_licensed)

        context = F.struct(
            cited_families.alias("cited"), is_licensed.alias("is_licensed")
        )
        return let(
            context,
            lambda ctx: F.filter(confirmed, lambda notice: is_effective(notice, ctx)),
        )

    return let(F.filter(notices, lambda notice: notice.confirmed), apply_exclusions)


def _sample_background_examples(documents_df: DataFrame, limit: int) -> DataFrame:
    """Sample random paragraphs as ``unknown`` examples, with null family labels."""
    sample_df = bounded_sample(
        documents_df.select("text"), limit, documents_df.count(), "text"
    )
    return sample_df.select(
        _split_paragraphs()[F.pmod(F.hash("text"), F.size(_split_paragraphs()))].alias(
            "text"
        ),
        F.lit(None).alias("families"),
        F.lit(False).alias("is_notice"),
        (F.pmod(F.xxhash64("text"), 4) == 0).alias("held_out"),
    )
