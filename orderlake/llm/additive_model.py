"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

Cyclic boosting fits shallow trees on one feature at a time, then on one feature pair at a time.
A tree over binned values is a lookup table, so each term's trees sum to a single table, and a row's
log odds are a sum of lookups. Each table can be inspected and plotted.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from orderlake.llm.probabilities import sigmoid

# L2 regularisation: shrinks the values of leaves with little supporting data.
_LEAF_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for `rounds` passes over all features, then the top `pairs` interactions."""

    rounds: int = 40
    rate: float = 0.1
    bins: int = 128
    pairs: int = 8
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, values[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds contributions as an array of shape (terms, rows)."""
        term_logits = [term.table.take(term.cells(values)) for term in self.terms]
        return np.array(term_logits).reshape(len(self.terms), len(values))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.contributions(values).sum(axis=0))


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit on finite `values` and 0/1 `labels`. The model is intercept-only if a class is absent."""
    positives = np.sum(labels == 1)
    negatives = np.sum(labels == 0)
    intercept = float(np.log((positives + 1) / (negatives + 1)))
    if not positives or not negatives:
        return AdditiveModel(intercept, ())
    logits = np.full(len(labels), intercept)
    features = range(values.shape[1])

    main_edges = [_bin_edges(column, config.bins) for column in values.T]
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    _boost(main_effects, values, labels, logits, config)

    interaction_edges = [_bin_edges(column, config.pair_bins) for column in values.T]
    probs = sigmoid(logits)

    def interaction_gain(term: Term) -> float:
        return _fit_interaction_tree(
            _gradient_histogram(term, term.cells(values), labels, probs)
        )[0]

    candidates = (
        Term.blank(pair, interaction_edges) for pair in combinations(features, 2)
    )
    interactions = sorted(candidates, key=interaction_gain, reverse=True)[
        : config.pairs
    ]
    _boost(interactions, values, labels, logits, config)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between distinct values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(column, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, num_bins) * len(column) / num_bins
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 16]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run the boosting rounds, updating the term tables and `logits` in place."""
    binned_terms = [(term, term.cells(values)) for term in terms]
    for _ in range(config.rounds):
        for term, bin_indices in binned_terms:
            hist = _gradient_histogram(term, bin_indices, labels, sigmoid(logits))
            tree = (
                _fit_univariate_tree(hist, depth=2)
                if len(term.features) == 1
                else _fit_interaction_tree(hist)[1]
            )
            term.table[...] += config.rate * tree
            logits += config.rate * tree.take(bin_indices)


def _gradient_histogram(
    term: Term, bin_indices: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the residuals (negative gradients) and Hessians of the log loss per bin."""
    row_stats = labels - probs, probs * (1 - probs)
    hist = [np.bincount(bin_indices, stat, term.table.size) for stat in row_stats]
    return np.reshape(hist, (2, *term.table.shape))


def _split_gains(hist: np.ndarray) -> np.ndarray:
    """Return the gain of splitting after each bin on the last axis. The last bin means no split."""
    left_sums = np.cumsum(hist, axis=-1)
    child_sums = left_sums, left_sums[..., -1:] - left_sums
    return sum(
        residual**2 / (hessian + _LEAF_L2_PENALTY) for residual, hessian in child_sums
    )


def _fit_univariate_tree(hist: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    num_bins = hist.shape[1]
    split = int(_split_gains(hist).argmax()) + 1 if depth else num_bins
    if split == num_bins:
        residual, hessian = hist.sum(axis=1)
        return np.full(num_bins, residual / (hessian + _LEAF_L2_PENALTY))
    return np.concatenate(
        [
            _fit_univariate_tree(child, depth - 1)
            for child in np.split(hist, [split], axis=1)
        ]
    )


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and leaf values of the best tree that splits on each feature in turn.

    Both levels are searched jointly because, in a pure interaction, the root split alone has no gain.
    """

    def fit_rows_first(grid: np.ndarray) -> tuple[float, np.ndarray]:
        left_sums = np.cumsum(grid, axis=1)
        right_sums = left_sums[:, -1:] - left_sums
        gains = _split_gains(left_sums).max(axis=1) + _split_gains(right_sums).max(
            axis=1
        )
        split = int(gains.argmax())
        leaves = _fit_univariate_tree(
            left_sums[:, split], depth=1
        ), _fit_univariate_tree(right_sums[:, split], depth=1)
        return float(gains[split]), np.where(
            np.arange(grid.shape[1])[:, None] <= split, *leaves
        )

    (gain, tree), (transposed_gain, transposed_tree) = fit_rows_first(
        hist
    ), fit_rows_first(hist.swapaxes(1, 2))
    return (
        (gain, tree)
        if gain >= transposed_gain
        else (transposed_gain, transposed_tree.T)
    )
