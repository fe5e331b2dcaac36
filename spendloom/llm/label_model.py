"""Generative label model for weak supervision: estimates the probability of a latent label from noisy votes.

Given the label, each labelling function (LF) depends on at most one other, chosen by dependency strength (Chow and
Liu, 1968), so correlated LFs are not double-counted. Expectation maximisation fits the dependencies and firing
rates to the vote pattern counts. Labelled documents, if available, provide supervision.
"""

from dataclasses import dataclass

import numpy as np

from spendloom.llm.learning import sigmoid

MAX_ITERATIONS = 50
PSEUDO_COUNT = 0.05

# Minimum correlation, under both labels, for a dependency between two LFs. With unconstrained dependencies, the
# model could explain any agreement without the label.
MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model. ``joint[label, i, a, j, b]`` is P(LF i votes a, LF j votes b | label)."""

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @property
    def rates(self) -> np.ndarray:
        """The firing rate of each LF given the label, indexed as ``rates[label, lf]``."""
        return self._marginals[:, :, 1]

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that the label is 1 when it fires."""
        true_positives = self.prior * self.rates[1]
        false_positives = (1 - self.prior) * self.rates[0]
        return true_positives / (true_positives + false_positives)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs after controlling for the label."""
        covariance_by_label = (
            self.joint[:, :, 1, :, 1] - self.rates[:, :, None] * self.rates[:, None, :]
        )
        covariance = np.tensordot(
            [1 - self.prior, self.prior], covariance_by_label, axes=1
        )
        std = np.sqrt(
            np.dot([1 - self.prior, self.prior], self.rates * (1 - self.rates))
        )
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary votes."""
        lf_indices = np.arange(votes.shape[1])
        parent_votes = votes[:, self.parents]
        factors = (
            self.joint[:, lf_indices, votes, self.parents, parent_votes]
            / self._marginals[:, self.parents, parent_votes]
        )
        factors = np.where(
            self.parents == lf_indices, self._marginals[:, lf_indices, votes], factors
        )
        log_likelihood_0, log_likelihood_1 = np.log(factors).sum(axis=2)
        return sigmoid(
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )

    @property
    def _marginals(self) -> np.ndarray:
        return self.joint[:, :, :, 0, :].sum(axis=3)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct rows of ``votes``, given their counts and labels (NaN if unlabelled).

    P(label = 0) is initialised by halving it for each positive vote. Unlabelled documents are then assigned the mean
    label of the labelled documents with the same vote pattern, with the model's posterior as one extra observation.
    """
    is_labelled = ~np.isnan(labels)
    _, pattern_ids = np.unique(votes, axis=0, return_inverse=True)
    num_labelled, num_positive = (
        np.bincount(pattern_ids, counts * mask)[pattern_ids]
        for mask in (is_labelled, labels == 1)
    )
    probs = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
    for _ in range(MAX_ITERATIONS):
        model = _maximisation_step(
            votes, np.array([counts * (1 - probs), counts * probs])
        )
        probs, prev_probs = (
            np.where(
                is_labelled,
                labels,
                (num_positive + model.posterior(votes)) / (num_labelled + 1),
            ),
            probs,
        )
        if np.allclose(probs, prev_probs, atol=1e-4):
            break
    return model


def _maximisation_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Return the maximum-likelihood model, where ``weights[c, r]`` counts documents with label c and vote row r."""
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * num_lfs)
        .astype(np.float64)
    )
    cooccurrences = (
        np.array([(one_hot.T * weight) @ one_hot for weight in weights]) + PSEUDO_COUNT
    )
    totals = weights.sum(axis=1) + 4 * PSEUDO_COUNT
    joint = (cooccurrences / totals[:, None, None]).reshape(2, num_lfs, 2, num_lfs, 2)
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=2, keepdims=True
    )
    mutual_information = np.einsum(
        "c,ciajb->ij", totals, joint * np.log(joint / marginal_product)
    )
    std_product = np.sqrt(
        marginal_product[:, :, 0, :, 0] * marginal_product[:, :, 1, :, 1]
    )
    correlation = (joint - marginal_product)[:, :, 1, :, 1] / std_product
    edge_weights = np.where(
        correlation.min(axis=0) >= MIN_CORRELATION, mutual_information, 0
    )
    return LabelModel(
        float(totals[1] / totals.sum()), joint, _maximum_spanning_forest(edge_weights)
    )


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest of the positive edges. A root is its own parent."""
    parents = np.arange(len(edge_weights))
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if cut_weights[parent, child] > 0 else child
        ), True
    return parents
