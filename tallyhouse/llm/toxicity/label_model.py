"""A generative model of votes given the true label, fitted to vote pattern counts.

Each voter (labelling function) depends on the label and on at most one other voter. These edges
form the Chow-Liu forest over the voters' conditional mutual information, so correlated voters are
not double-counted. Expectation-maximization (EM) alternately estimates labels, edges and rates. The
edge penalty starts high and decays; otherwise edges would explain away agreement due to the label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 200
_EDGE_PENALTY_DECAY = 0.93
_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    `rates[voter, label, parent vote]` is the probability that a voter fires. `parents` is -1 for
    root voters. `accuracies` holds each voter's precision, and `correlations` holds the pairwise
    voter correlations conditional on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit the model to binary vote patterns, their labels (NaN if unknown) and their counts."""
        soft_labels = np.where(np.isnan(labels), 1 - 0.5 ** votes.sum(axis=1), labels)
        for iteration in range(_NUM_ITERATIONS):
            edge_penalty = (
                np.log(counts.sum() + 2) + counts.sum() * _EDGE_PENALTY_DECAY**iteration
            )
            model = cls._most_likely(
                votes, np.array([1 - soft_labels, soft_labels]) * counts, edge_penalty
            )
            soft_labels = np.where(np.isnan(labels), model.posterior(votes), labels)
        return model

    def evidence(self) -> np.ndarray:
        """Return each vote's log-likelihood ratio, indexed by [voter, parent vote, own vote]."""
        log_probs = np.log(np.stack([1 - self.rates, self.rates], axis=-1))
        return log_probs[:, 1] - log_probs[:, 0]

    def prior_log_odds(self) -> float:
        return float(np.log(self.prior / (1 - self.prior)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        log_ratios = self.evidence()[
            np.arange(votes.shape[1]), votes[:, self.parents], votes
        ]
        return 1 / (1 + np.exp(-self.prior_log_odds() - log_ratios.sum(axis=1)))

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, edge_penalty: float
    ) -> LabelModel:
        """Run the M-step: estimate the model from the expected counts `weights[label, pattern]`."""
        voters = np.arange(votes.shape[1])
        total = weights.sum()
        one_hot = np.stack([1 - votes, votes], axis=-1).reshape(
            len(votes), 2 * len(voters)
        )
        # joint_counts[label, voter i, vote of i, voter j, vote of j]
        joint_counts = np.array([(one_hot.T * weight) @ one_hot for weight in weights])
        joint_counts = joint_counts.reshape(2, len(voters), 2, len(voters), 2)
        parents = _maximum_spanning_forest(
            _dependency_gain(joint_counts) - edge_penalty
        )

        marginal_counts = joint_counts[:, voters, :, voters].sum(axis=2, keepdims=True)
        is_root = (parents < 0)[:, None, None, None]
        counts = np.where(is_root, marginal_counts, joint_counts[:, parents, :, voters])
        # Shrink towards the rate pooled over labels, so a voter that never fires adds no evidence.
        pooled_counts = counts.sum(axis=1, keepdims=True) + _SMOOTHING
        counts = counts + 2 * _SMOOTHING * pooled_counts / pooled_counts.sum(
            axis=-1, keepdims=True
        )

        positive_counts = weights @ votes
        means = positive_counts / (weights.sum(axis=1, keepdims=True) + _SMOOTHING)
        covariance = joint_counts[:, :, 1, :, 1].sum(axis=0) - positive_counts.T @ means
        std = np.sqrt(covariance.diagonal() + _SMOOTHING)
        return cls(
            prior=(weights[1].sum() + _SMOOTHING) / (total + 2 * _SMOOTHING),
            parents=parents,
            rates=counts[..., 1] / counts.sum(axis=-1),
            accuracies=(positive_counts[1] + _SMOOTHING)
            / (positive_counts.sum(axis=0) + 2 * _SMOOTHING),
            correlations=covariance / np.outer(std, std),
        )


def _dependency_gain(joint_counts: np.ndarray) -> np.ndarray:
    """Return each edge's log-likelihood gain: row count times conditional mutual information."""
    joint_counts = joint_counts + 1e-9
    marginal_i = joint_counts.sum(axis=4, keepdims=True)
    marginal_j = joint_counts.sum(axis=2, keepdims=True)
    independent_counts = (
        marginal_i * marginal_j / joint_counts.sum(axis=(2, 4), keepdims=True)
    )
    return (joint_counts * np.log(joint_counts / independent_counts)).sum(
        axis=(0, 2, 4)
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Run Prim's algorithm on the positive gains and return each node's parent (-1 for roots)."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node][improved]
    return parents
