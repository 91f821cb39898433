"""An interpretable quality classifier: an additive model with pairwise interactions (Lou et al., 2013).

Shallow trees are boosted round-robin, one feature at a time, and summed into a lookup table per feature.
The feature pairs that best explain the residuals get their own tables. A document's log odds are
the intercept plus one lookup from each table.

Null and NaN feature values go into a dedicated bin. Null or empty text has all-zero signals and is scored normally.
Signals for long texts are computed without truncation. Unlabeled rows are excluded from training; with no labeled
rows, as with empty input, every score is 0.5. Ties between splits go to the first. Duplicate rows are deduplicated
for training and get the same score. The score is a single column expression, so it cannot collide with existing
column names.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.signals import RATIOS
from shelfcast.sources.scratch import materialize

FEATURES = ("n_words", *RATIOS)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. `max_examples` caps the labeled rows (a few numbers each) collected to the driver."""

    max_examples: int = 100_000
    cycles: int = 40
    rate: float = 0.05
    depth: int = 2
    l2: float = 2.0
    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6


@dataclass(frozen=True)
class Term:
    """The per-bin log-odds contribution of a feature or feature pair. `edges` holds the bins' upper bounds."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each example's index into the flattened table. `values` has one array per feature."""
        bins = [
            np.searchsorted(edges, values[i])
            for i, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    features: tuple[str, ...]
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self.intercept
            + sum(term.table.take(term.cells(values)) for term in self.terms)
        )


def quality_score(model: AdditiveModel) -> Column:
    """Return the predicted probability of label 1. The DataFrame must contain the model's feature columns."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_matrix(features.flatten())))

    return score(F.struct(*_as_doubles(model.features)))


def fit_quality_model(
    labeled_df: DataFrame,
    label: str,
    features: Sequence[str] = FEATURES,
    training: Training = Training(),
) -> AdditiveModel:
    """Fit the model on a sample chosen by content hash, so reruns are reproducible. `label` values must be 0 or 1."""
    sample = _sample_by_hash(
        labeled_df.filter(F.col(label).isNotNull()),
        [label, *features],
        training.max_examples,
    )
    labels, values = sample[0], sample[1:]

    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    main_effects = [
        _init_term((i,), (_compute_bin_edges(row, training.bins),))
        for i, row in enumerate(values)
    ]
    log_odds = _boost(
        main_effects, values, labels, np.full(len(labels), intercept), training
    )

    def interaction_gain(term: Term) -> float:
        gradient, hessian = _gradient_histograms(
            term, term.cells(values), labels, log_odds
        )
        return (
            gradient * _fit_tree(gradient, hessian, training.depth, training.l2)
        ).sum()

    pair_edges = [_compute_bin_edges(row, training.pair_bins) for row in values]
    candidates = (
        _init_term((a, b), (pair_edges[a], pair_edges[b]))
        for a, b in combinations(range(len(features)), 2)
    )
    interactions = sorted(candidates, key=interaction_gain, reverse=True)[
        : training.pairs
    ]
    _boost(interactions, values, labels, log_odds, training)
    return AdditiveModel(tuple(features), intercept, (*main_effects, *interactions))


def _sample_by_hash(
    df: DataFrame, column_names: Sequence[str], size: int
) -> np.ndarray:
    """Collect the given columns of the lowest-hash distinct rows. A prefilter leaves just over `size` rows to sort."""
    normalized_hash = F.xxhash64(F.struct("*")) / 2.0**64 + 0.5
    hashed_df = materialize(
        df.select(normalized_hash.alias("_draw"), *_as_doubles(column_names)).distinct()
    )
    candidates_df = hashed_df.filter(
        F.col("_draw") * hashed_df.count() < 1.1 * size + 100
    )
    return _to_matrix(candidates_df.orderBy("_draw").limit(size).toArrow().columns[1:])


def _as_doubles(column_names: Sequence[str]) -> list[Column]:
    return [F.col(name).cast("double").alias(name) for name in column_names]


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.array([values.to_numpy(zero_copy_only=False) for values in columns])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between quantiles. The last edge is infinity, which reserves the top bin for NaN."""
    finite = values[np.isfinite(values)]
    quantiles = (
        np.unique(np.quantile(finite, np.linspace(0, 1, n_bins), method="nearest"))
        if len(finite)
        else finite
    )
    return np.append((quantiles[:-1] + quantiles[1:]) / 2, np.inf)


def _init_term(features: tuple[int, ...], edges: tuple[np.ndarray, ...]) -> Term:
    return Term(
        features, edges, np.zeros([len(feature_edges) + 1 for feature_edges in edges])
    )


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    training: Training,
) -> np.ndarray:
    """Run cyclic gradient boosting, updating the terms' tables in place, and return the examples' updated log odds."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(training.cycles):
        for term, cells in zip(terms, cells_by_term, strict=True):
            step = training.rate * _fit_tree(
                *_gradient_histograms(term, cells, labels, log_odds),
                training.depth,
                training.l2,
            )
            term.table[...] += step
            log_odds = log_odds + step.take(cells)
    return log_odds


def _gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient and negative Hessian of the log-likelihood, summed per cell of the term's table."""
    predicted = _sigmoid(log_odds)
    derivatives = labels - predicted, predicted * (1 - predicted)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in derivatives
    ]


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int, l2: float
) -> np.ndarray:
    """Fit a greedy tree to the histograms and return each bin's Newton step in an array of the same shape."""
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    best_gain = grad_sum**2 / (hess_sum + l2) + 1e-12
    best_split = None
    for axis in range(gradient.ndim if depth else 0):
        other_axes = tuple(other for other in range(gradient.ndim) if other != axis)
        left_grad = gradient.sum(other_axes).cumsum()[:-1]
        left_hess = hessian.sum(other_axes).cumsum()[:-1]
        gains = left_grad**2 / (left_hess + l2) + (grad_sum - left_grad) ** 2 / (
            hess_sum - left_hess + l2
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(gradient.shape, grad_sum / (hess_sum + l2))
    children = zip(
        np.split(gradient, *best_split), np.split(hessian, *best_split), strict=True
    )
    return np.concatenate(
        [_fit_tree(*child, depth - 1, l2) for child in children], axis=best_split[1]
    )
