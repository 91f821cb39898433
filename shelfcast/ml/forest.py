"""A flat-array representation of a saved tree ensemble, for two operations that Spark ML cannot run
inside a task: recursive prediction and SHAP feature attribution.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees, concatenated in tree order. A leaf's child pointers refer to the leaf itself.

    `value` already includes the tree weight, and `cover` is the number of training rows at a node. For
    a categorical split, the node's row in `left_codes` marks the category codes routed to the left child.
    """

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    category_feature: int
    left_codes: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def _goes_left(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Evaluate the splits at `nodes`, given either as one list shared by all rows or as one list per row."""
        features = self.feature[nodes]
        below_threshold = (
            np.take_along_axis(rows, features, axis=1) <= self.threshold[nodes]
        )
        category_codes = rows[:, [self.category_feature]].astype(int)
        return np.where(
            features == self.category_feature,
            self.left_codes[nodes, category_codes],
            below_threshold,
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            nodes = np.where(
                self._goes_left(rows, nodes), self.left[nodes], self.right[nodes]
            )
        return self.value[nodes].sum(axis=1)

    def mean_prediction(self) -> float:
        """Return the mean prediction over the training rows."""
        nodes = np.arange(len(self.value))
        is_leaf = self.left == nodes
        return float(
            (self.value * self.cover)[is_leaf].sum() / self.cover[self.roots[0]]
        )

    def shap_values(self, rows: np.ndarray) -> np.ndarray:
        """Compute path-dependent tree SHAP values (Lundberg, Erion and Lee, 2018), one per row and feature.

        A leaf's contribution to each feature depends only on which features route the row off the leaf's
        path. The few possible bitmasks are precomputed once per leaf and then looked up for each row.
        """
        values = np.zeros((rows.shape[1], len(rows)))
        for root, end in zip(
            self.roots, [*self.roots[1:], len(self.value)], strict=True
        ):
            goes_left = np.ascontiguousarray(
                self._goes_left(rows, np.arange(root, end)[None, :]).T
            )
            for leaf, path in self._paths(root):
                features = sorted({self.feature[node] for node, _ in path})
                cover_fractions = np.ones(len(features))
                bitmask = np.zeros(len(rows), dtype=np.intp)
                for node, child in path:
                    feature_index = features.index(self.feature[node])
                    cover_fractions[feature_index] *= (
                        self.cover[child] / self.cover[node]
                    )
                    bitmask |= (
                        goes_left[node - root] != (child == self.left[node])
                    ) << feature_index
                if features:
                    values[features] += (
                        self.value[leaf] * _compute_leaf_shap_values(cover_fractions)
                    )[:, bitmask]
        return values.T

    def _paths(self, node: int, path: tuple = ()) -> Iterator[tuple[int, tuple]]:
        """Yield each leaf under `node` with its path of (parent, child) edges."""
        if self.left[node] == node:
            yield node, path
            return
        for child in (self.left[node], self.right[node]):
            yield from self._paths(child, (*path, (node, child)))


# Gauss-Legendre quadrature points and weights on [0, 1], exact for trees up to 16 levels deep.
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(8)
_POINTS, _WEIGHTS = (_POINTS + 1) / 2, _WEIGHTS / 2


def _compute_leaf_shap_values(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute the Shapley value of each path feature (rows) per bitmask (columns), for a leaf with value 1.

    The leaf's weight is a product of one factor per feature: the cover fraction if the feature is absent,
    otherwise 1, or 0 if its bit is set in the bitmask. The Shapley value of such a product is the
    feature's effect, integrated over the probability that each other feature is present (Owen, 1972).
    """
    feature_indices = np.arange(len(cover_fractions))[:, None]
    effect = (
        1
        - (np.arange(2 ** len(cover_fractions)) >> feature_indices & 1)
        - cover_fractions[:, None]
    )
    factors = cover_fractions[:, None, None] + effect[:, :, None] * _POINTS
    return effect * ((factors.prod(axis=0) / factors) @ _WEIGHTS)
