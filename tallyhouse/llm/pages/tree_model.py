"""A tree-structured conditional random field that labels page nodes as content or boilerplate.

Each node has a unary potential computed from its features, and a transition penalty applies when a
parent and child have different labels. Sum-product message passing, with an upward and a downward
pass, gives exact marginals. Pages are processed as a batch, one depth level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.batches import run_bounds
from tallyhouse.llm.pages.blocks import Node
from tallyhouse.llm.pages.features import PRIOR_WEIGHTS, Layout, get_node_kind

# Log-potentials for transitions into (start) and out of (stop) content, by kind of child node.
_TRANSITION_PRIORS = {
    "start:container": -3.0,
    "start:paragraph": -5.0,
    "start:text": -6.0,
    "stop:container": -2.5,
    "stop:paragraph": -4.0,
    "stop:text": -6.0,
}
PRIOR = PRIOR_WEIGHTS | _TRANSITION_PRIORS
_FEATURE_INDEX = {name: index for index, name in enumerate(PRIOR)}
_NUM_ITERATIONS = 60
_LEARNING_RATE = 0.3


class Forest:
    """A batch of page trees, with their nodes and features concatenated into flat arrays."""

    def __init__(self, pages: Sequence[list[Node]]):
        parents, depths, node_ids, features, starts, stops = [], [], [], [], [], []
        for nodes in pages:
            root = len(parents)
            for node, active_features in zip(nodes, Layout(nodes).features()):
                node_ids += [len(parents)] * len(active_features)
                features += map(_FEATURE_INDEX.get, active_features)
                parents.append(root + node.parent if node.parent >= 0 else -1)
                depths.append(depths[parents[-1]] + 1 if node.parent >= 0 else 0)
                starts.append(_FEATURE_INDEX[f"start:{get_node_kind(node)}"])
                stops.append(_FEATURE_INDEX[f"stop:{get_node_kind(node)}"])
        self._pages = len(pages)
        # Parent index -1 is a virtual node above all roots that is never content.
        (
            self.parents,
            self._owners,
            self._features,
            self._starts,
            self._stops,
            depths,
        ) = (
            np.array(values, int)
            for values in (parents, node_ids, features, starts, stops, depths)
        )
        by_depth = np.argsort(depths, kind="stable")
        self._levels = np.split(by_depth, run_bounds(depths[by_depth])[1:-1])

    def potentials(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's unary, content-start and content-stop log-potentials."""
        unary = np.bincount(self._owners, weights[self._features], len(self.parents))
        return unary, weights[self._starts], weights[self._stops]

    def marginals(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's content, content-start and content-stop marginal probabilities."""
        unary, start, stop = self.potentials(weights)
        log_odds = np.append(unary, 0.0)
        for level in reversed(self._levels):
            content_msg = np.logaddexp(log_odds[level], stop[level])
            boilerplate_msg = np.logaddexp(log_odds[level] + start[level], 0)
            np.add.at(log_odds, self.parents[level], content_msg - boilerplate_msg)
        p_stay = _sigmoid(log_odds[:-1] - stop)
        p_enter = _sigmoid(log_odds[:-1] + start)
        p_content = np.zeros(len(log_odds))
        for level in self._levels:
            p_parent = p_content[self.parents[level]]
            p_content[level] = (
                p_parent * p_stay[level] + (1 - p_parent) * p_enter[level]
            )
        p_parent = p_content[self.parents]
        return p_content[:-1], (1 - p_parent) * p_enter, p_parent * (1 - p_stay)

    def fit(self, labels: np.ndarray, prior_strength: float) -> np.ndarray:
        """Return MAP weights for the node labels, fitted with AdaGrad starting from `PRIOR`.

        A deviation d from the prior incurs an L2 penalty of `prior_strength` * d * d / 2 on the
        per-page log-likelihood.
        """
        parent_labels = np.append(labels, False)[self.parents]
        observed = self._totals(
            labels, labels & ~parent_labels, ~labels & parent_labels
        )
        prior = np.array(list(PRIOR.values()))
        weights = prior.copy()
        grad_sq_sum = np.full(len(prior), 1e-4)
        for _ in range(_NUM_ITERATIONS):
            loglik_grad = (observed - self._totals(*self.marginals(weights))) / max(
                self._pages, 1
            )
            grad = loglik_grad - prior_strength * (weights - prior)
            grad_sq_sum += grad**2
            weights += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
        return weights

    def _totals(
        self, p_content: np.ndarray, p_start: np.ndarray, p_stop: np.ndarray
    ) -> np.ndarray:
        """Return expected feature counts from per-node content, start and stop probabilities."""
        feature_ids = np.concatenate([self._features, self._starts, self._stops])
        probabilities = np.concatenate([p_content[self._owners], p_start, p_stop])
        return np.bincount(feature_ids, probabilities, len(PRIOR))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
