"""Generative model of noisy, correlated voters (labelling functions) given a latent binary label.

Each vote depends on the label and on at most one other voter. Dependencies are learned as the tree
that maximises conditional mutual information, so correlated voters are not double-counted. See
Ratner et al., "Data Programming" (2016), and Friedman et al., "Bayesian Network Classifiers"
(1997). The model is fitted by expectation maximisation on counts of distinct vote patterns.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpace.llm.regression import sigmoid

# Prior probability that a voter fires on a negative and on a positive item.
_PRIOR_RATES = np.array([0.01, 0.3])
# Unless labelled data confirms a dependency, it must explain this fraction of a voter's entropy.
# Weaker dependencies could substitute for the label itself, making it unidentifiable.
_MIN_DEPENDENCE = 0.2
# Weight of the model's posterior for a vote pattern, as a pseudo-count of labels.
_MODEL_WEIGHT = 5.0


@dataclass(frozen=True)
class LabelModel:
    """Holds the positive class prior, each voter's parent, and vote rates by label and parent vote.

    A root voter is stored as its own parent and has the same rate for both parent votes.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        n_labelled: np.ndarray,
        n_positive: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to distinct rows of binary ``votes``, each observed ``counts`` times.

        Per pattern, ``n_labelled`` items have a label and ``n_positive`` have a positive one. These
        labels also shift the posterior of unlabelled items with the same pattern, so that the only
        voter covering a language is not outvoted when the others abstain.
        """

        def blend_with_labels(model_probs: np.ndarray) -> np.ndarray:
            smoothed = (n_positive + _MODEL_WEIGHT * model_probs) / (
                n_labelled + _MODEL_WEIGHT
            )
            return (n_positive + (counts - n_labelled) * smoothed) / counts

        min_gain = np.log(counts.sum() + 1)
        labelled_pairs = _expected_pair_counts(
            votes, n_labelled, n_positive / np.maximum(n_labelled, 1)
        )
        is_confirmed = _dependency_gains(labelled_pairs) > min_gain
        probs = blend_with_labels(1 - 0.98 * 0.5 ** votes.sum(axis=1))
        for _ in range(200):
            pair_counts = _expected_pair_counts(votes, counts, probs)
            gains = _dependency_gains(pair_counts)
            is_strong = gains >= _MIN_DEPENDENCE * np.minimum.outer(
                gains.diagonal(), gains.diagonal()
            )
            parents = _maximum_spanning_forest(
                gains * (is_confirmed | is_strong), min_gain
            )
            prevalence = (counts @ probs + 0.1) / (counts.sum() + 1)
            model = cls(prevalence, parents, _estimate_vote_rates(pair_counts, parents))
            prev_probs = probs
            probs = blend_with_labels(model.posterior(votes))
            if np.abs(probs - prev_probs).max(initial=0) < 1e-5:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a positive label for each row of votes."""
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        loglik_neg, loglik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            loglik_pos - loglik_neg + np.log(self.prevalence / (1 - self.prevalence))
        )

    def posterior_of(self, vote_mask: Column) -> Column:
        """Compute :meth:`posterior` for a column of integer bitmasks with one bit per voter."""
        logit = F.lit(np.log(self.prevalence / (1 - self.prevalence)).item())
        for voter, parent in enumerate(self.parents.tolist()):
            lik_neg, lik_pos = np.hstack(
                [1 - self.rates[:, voter], self.rates[:, voter]]
            )
            idx = 2 * F.bit_get(vote_mask, F.lit(voter)) + F.bit_get(
                vote_mask, F.lit(parent)
            )
            logit += F.lit(np.log(lik_pos / lik_neg).tolist())[idx]
        return 1 / (1 + F.exp(-logit))

    def accuracies(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Estimate each voter's precision; 0.5 for a voter that never fires."""
        return ((counts * self.posterior(votes)) @ votes + 0.5) / (counts @ votes + 1)


def _expected_pair_counts(
    votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return expected item counts indexed by (label, voter i, vote i, voter j, vote j)."""
    n_voters = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_voters)
    weights = counts * np.stack([1 - probs, probs])
    return ((one_hot.T * weights[:, None]) @ one_hot).reshape(
        2, n_voters, 2, n_voters, 2
    )


def _estimate_vote_rates(pair_counts: np.ndarray, parents: np.ndarray) -> np.ndarray:
    voters = np.arange(len(parents))
    table = pair_counts[:, parents, :, voters].swapaxes(0, 1)
    table[:, parents == voters] = table[:, parents == voters].sum(axis=2, keepdims=True)
    return (table[..., 1] + _PRIOR_RATES[:, None, None]) / (table.sum(axis=3) + 1)


def _dependency_gains(joint: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from adding a dependency between each pair of voters."""
    joint = joint + 1e-9
    independent = joint.sum(2, keepdims=True) * joint.sum(4, keepdims=True)
    return (joint * np.log(joint * joint.sum((2, 4), keepdims=True) / independent)).sum(
        (0, 2, 4)
    )


def _maximum_spanning_forest(gains: np.ndarray, min_gain: float) -> np.ndarray:
    """Return parent indices of a maximum spanning forest (Prim's) over gains above ``min_gain``."""
    parents = np.arange(len(gains))
    best_gains = np.full(len(gains), min_gain)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        voter = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[voter] = False
        improved = unvisited & (gains[voter] > best_gains)
        parents[improved], best_gains[improved] = voter, gains[voter, improved]
    return parents
