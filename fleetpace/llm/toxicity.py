"""Toxicity scoring with weak supervision.

1. Voters (labelling functions) are lexicons and patterns. Any available labels are used to learn
   additional lexicons, which extends coverage to languages other than English.
2. A label model uses the votes on all documents to estimate each voter's accuracy and the
   correlations between voters.
3. A linear classifier is trained on that model's posterior labels. It uses features from the voters
   and from terms associated with those labels, so it generalizes beyond the voters.

Votes, posteriors and scores are computed map-side. Only texts that are labelled toxic or have
duplicates, plus Bloom filter false positives, are ever shuffled.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.columns import columns_except, bounded_sample
from fleetpace.llm.hash_arrays import SHARD_ENTRIES
from fleetpace.llm.label_model import LabelModel
from fleetpace.llm.learned_terms import (
    store_lexicons,
    select_predictive_terms,
    aggregate_word_counts,
    extract_word_occurrences,
)
from fleetpace.llm.regression import fit_logistic
from fleetpace.llm.voters import Voters
from fleetpace.operators.joins import broadcast_if_small, union_by_name
from fleetpace.operators.repeats import split_by_keys
from fleetpace.storage import checkpoint, checkpoint_with_metrics

# Limits the number of distinct vote patterns, which the label model is fitted on.
MAX_VOTERS = 22

_MASKED_EXAMPLE_SHARE = 0.3
# Thresholds for including a learned term and for promoting it to a higher grade: first its
# log-likelihood ratio, then its precision (the share of its occurrences in toxic texts).
_PLAUSIBLE, _CONVINCING = 8.0, 14.0
_LOOSE, _PRECISE = 0.7, 0.85
_GRADES = ("precise", "loose", "doubtful")


@dataclass(frozen=True)
class ToxicityScorer:
    """A linear classifier, the label model used to train it, and that model's ``accuracies``.

    ``terms`` holds every learned ``term`` with its ``lexicon``, ``precision`` and ``evidence``.
    It is never collected or broadcast, regardless of size.
    """

    voters: Voters
    coefficients: list[float]
    label_model: LabelModel
    accuracies: dict[str, float]
    terms: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame | None = None,
        *,
        voters: Voters | None = None,
        max_examples: int = 12_000,
        shard_entries: int = SHARD_ENTRIES,
    ) -> "ToxicityScorer":
        """Fit on documents (``doc_id``, ``text``) and optional ``labels`` (``doc_id``, ``toxic``).

        Votes are counted over all documents, and lexicons are learned from all distinct texts.
        Only the classifier's few weights are fitted on a sample, of ``max_examples`` texts. Null
        labels and labels without a matching document are ignored, and a document with several
        labels takes the maximum. With no documents, all texts get the same score. Learned lexicons
        are stored in shards of about ``shard_entries`` terms; shard size does not affect results.
        """
        voters = voters or Voters.english()
        texts = documents.select("doc_id", "text", F.xxhash64("text").alias("digest"))
        doc_labels = texts.select("doc_id", F.lit(0).alias("toxic")).limit(0)
        if labels is not None:
            valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
            doc_labels = broadcast_if_small(
                valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
            )
        digests, metrics = checkpoint_with_metrics(
            _deduplicate_texts(texts.drop("text").join(doc_labels, "doc_id", "left")),
            texts=F.count("*"),
        )
        counts, terms = [], []
        if labels is not None:
            counts.append(
                checkpoint(
                    aggregate_word_counts(
                        extract_word_occurrences(_get_labelled_texts(digests, texts))
                    )
                )
            )
            terms.append(_grade_terms(counts[0], "labelled"))
            voters = voters.plus(
                store_lexicons(terms[0], _lexicon_names("labelled"), shard_entries)
            )

        vote_masks = (
            _with_vote_masks(texts, voters)
            .drop("text")
            .join(doc_labels, "doc_id", "left")
        )
        model, accuracies = _fit_label_model(
            vote_masks, list(voters.votes(F.col("evidence")))
        )
        soft_label = F.coalesce("toxic", model.posterior_of(F.col("ballot"))).alias(
            "toxic"
        )

        pseudo_labelled = _with_vote_masks(
            _get_unlabelled_texts(digests, texts), voters
        ).select("text", soft_label)
        terms.append(
            _grade_terms(
                aggregate_word_counts(
                    union_by_name(extract_word_occurrences(pseudo_labelled), *counts)
                ),
                "inferred",
            )
        )
        inferred_lexicons = store_lexicons(
            terms[-1], _lexicon_names("inferred"), shard_entries
        )

        # The sample is at most max_examples rows of three numbers, so it can always be broadcast.
        sample = checkpoint(
            bounded_sample(digests, max_examples, metrics["texts"], "digest")
        )
        voters = voters.plus(inferred_lexicons)
        evidence_df = _with_evidence(
            _get_texts_by_digest(F.broadcast(sample), texts), voters
        )
        votes = voters.votes(F.col("evidence"))
        examples = evidence_df.withColumn(
            "ballot", _encode_votes([votes[name] for name in accuracies])
        )
        coefficients = _fit_classifier(
            examples.select("evidence", soft_label), voters, inferred_lexicons
        )
        return cls(voters, coefficients, model, accuracies, union_by_name(*terms))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability (0 to 1) that the whole ``text`` is toxic.

        A null or empty text is scored as having no matches, and long texts are not truncated.
        Duplicate rows get equal scores, and empty input produces empty output.
        """
        evidence = self.voters.evidence(documents.sparkSession)
        row = F.struct(*columns_except(documents, "score"))
        evidence_df = documents.select(row.alias("row"), evidence.alias("signs"))
        features = [
            F.lit(1.0),
            *(value for _, value in self.voters.features(F.col("signs"))),
        ]
        logit = sum(
            feature * weight for feature, weight in zip(features, self.coefficients)
        )
        return evidence_df.select("row.*", (1 / (1 + F.exp(-logit))).alias("score"))


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Return each ``digest`` with its count, ``copies``, and its first non-null ``toxic`` label."""
    label = F.min_by("toxic", F.when(F.col("toxic").isNotNull(), F.col("doc_id")))
    return df.groupBy("digest").agg(F.count("*").alias("copies"), label.alias("toxic"))


def _get_texts_by_digest(digests: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for ``digests``. Duplicates add no evidence and are dropped."""
    _, candidates = split_by_keys(texts.drop("doc_id"), digests.select("digest"))
    matched = candidates.join(digests, "digest")
    singletons = matched.filter(F.col("copies") == 1).select("text", "toxic")
    return singletons.union(
        matched.filter(F.col("copies") > 1).select("text", "toxic").distinct()
    )


def _get_labelled_texts(digests: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct labelled ``text`` with its label as ``toxic``."""
    labelled = digests.dropna().select("digest")
    (_, texts), (_, digests) = split_by_keys(texts, labelled), split_by_keys(
        digests, labelled
    )
    return _get_texts_with_minimal_join(
        digests, texts, wanted=F.isnotnull("toxic"), usual=0
    )


def _get_unlabelled_texts(digests: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct unlabelled ``text`` with a null ``toxic``."""
    return _get_texts_with_minimal_join(
        digests, texts, wanted=F.isnull("toxic"), usual=None
    )


def _get_texts_with_minimal_join(
    digests: DataFrame, texts: DataFrame, *, wanted: Column, usual: int | None
) -> DataFrame:
    """Like :func:`_get_texts_by_digest`, for the digests matching the ``wanted`` predicate.

    ``digests`` must cover all ``texts``. Texts known to be unique and to have the default label
    ``usual`` skip the join. The same Bloom filter splits both the texts and their digests, so each
    text takes exactly one path.
    """
    label = F.lit(usual).cast("int")
    join_keys = digests.filter(
        (F.col("copies") > 1) | ~F.equal_null("toxic", label)
    ).select("digest")
    (passthrough, _), (_, candidates) = split_by_keys(texts, join_keys), split_by_keys(
        digests, join_keys
    )
    joined = _get_texts_by_digest(broadcast_if_small(candidates.filter(wanted)), texts)
    return union_by_name(passthrough.select("text", label.alias("toxic")), joined)


def _grade_terms(counts: DataFrame, source: str) -> DataFrame:
    """Assign each term that predicts toxicity to one of three lexicons by predictive strength."""
    precise, loose, doubtful = _lexicon_names(source)
    by_precision = F.when(F.col("precision") >= _PRECISE, precise).otherwise(loose)
    lexicon = F.when(F.col("evidence") >= _CONVINCING, by_precision).otherwise(doubtful)
    terms = select_predictive_terms(counts, min_share=_LOOSE, min_evidence=_PLAUSIBLE)
    return checkpoint(terms.withColumn("lexicon", lexicon))


def _lexicon_names(source: str) -> list[str]:
    return [f"{grade} {source} terms" for grade in _GRADES]


def _with_evidence(texts: DataFrame, voters: Voters) -> DataFrame:
    """Add ``evidence``, the voters' match statistics for each ``text``."""
    return texts.withColumn("evidence", voters.evidence(texts.sparkSession))


def _with_vote_masks(texts: DataFrame, voters: Voters) -> DataFrame:
    """Add ``ballot``, a bitmask of all votes on each ``text``."""
    vote_mask = _encode_votes(voters.votes(F.col("evidence")).values())
    return (
        _with_evidence(texts, voters).withColumn("ballot", vote_mask).drop("evidence")
    )


def _encode_votes(votes: Collection[Column]) -> Column:
    """Pack the votes into an integer bitmask."""
    if len(votes) > MAX_VOTERS:
        raise ValueError(
            f"patterns of votes are counted for at most {MAX_VOTERS} voters"
        )
    return sum(
        (vote.cast("long") * (1 << bit) for bit, vote in enumerate(votes)), F.lit(0)
    )


def _fit_label_model(
    vote_masks: DataFrame, names: list[str]
) -> tuple[LabelModel, dict[str, float]]:
    """Fit the label model on all vote masks and return it with each named voter's accuracy."""
    aggs = F.count("*"), F.count("toxic"), F.count_if(F.col("toxic") > 0)
    stats = np.array(
        sorted(vote_masks.groupBy("ballot").agg(*aggs).collect()), int
    ).reshape(-1, 4)
    votes = _decode_votes(stats[:, 0], len(names))
    counts = stats[:, 1]
    model = LabelModel.fit(votes, *stats[:, 1:].T)
    return model, dict(zip(names, model.accuracies(votes, counts).tolist()))


def _decode_votes(vote_masks: np.ndarray, n_voters: int) -> np.ndarray:
    return vote_masks.astype(np.int64)[:, None] >> np.arange(n_voters) & 1


def _fit_classifier(
    examples: DataFrame, voters: Voters, inferred_lexicons: Collection[str]
) -> list[float]:
    """Fit the intercept and weights, adding one empty non-toxic example so a fit always exists.

    Each example is repeated with all features masked except those from ``inferred_lexicons``;
    otherwise the classifier would only reproduce the voters. No feature may lower a score, so
    features with negative weights are dropped one at a time.
    """
    names, features = zip(*voters.features(F.col("evidence")))
    rows = sorted(examples.select("toxic", F.lit(1.0), *features).collect())
    unmasked = np.array([(0.0, 1.0, *[0.0] * len(features)), *rows])
    augmented = np.vstack(
        [
            unmasked,
            unmasked * [True, True, *(name in inferred_lexicons for name in names)],
        ]
    )
    targets = augmented[:, 0]
    design_matrix = augmented[:, 1:]
    weights = np.repeat(
        [1 - _MASKED_EXAMPLE_SHARE, _MASKED_EXAMPLE_SHARE], len(unmasked)
    )
    while True:
        coefficients = fit_logistic(design_matrix, targets, weights, ridge=1.0)
        if coefficients[1:].min() >= 0:
            return coefficients.tolist()
        design_matrix[:, 1 + coefficients[1:].argmin()] = 0
