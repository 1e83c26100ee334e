"""A tree-structured conditional random field (CRF) with binary labels and exact sum-product inference.

The score of a labelling is the sum of the weighted features of its positive nodes, plus a pairwise potential for
the labels of each parent and child, which depends on the child's kind.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from spanloom.llm.arrays import counts_to_offsets
from spanloom.llm.optimize import minimize, sigmoid


@dataclass(frozen=True)
class Forest:
    """A collection of trees stored as arrays with one entry per node. Root nodes have parent -1."""

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    features: np.ndarray

    @classmethod
    def of_tree(
        cls, parents: Sequence[int], kinds: Sequence[int], features: np.ndarray
    ) -> "Forest":
        """Build a forest from a single tree. Parents must precede their children."""
        depths = [0] * len(parents)
        for node, parent in enumerate(parents[1:], 1):
            depths[node] = depths[parent] + 1
        return cls(np.asarray(parents), np.asarray(depths), np.asarray(kinds), features)

    @classmethod
    def joined(cls, forests: Sequence["Forest"]) -> "Forest":
        offsets = counts_to_offsets(
            np.array([len(forest.parents) for forest in forests])
        )
        parents = [
            np.where(forest.depths > 0, forest.parents + offset, -1)
            for forest, offset in zip(forests, offsets)
        ]
        other_fields = (
            [getattr(forest, name) for forest in forests]
            for name in ("depths", "kinds", "features")
        )
        return cls(np.concatenate(parents), *map(np.concatenate, other_fields))

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Non-root node indices grouped by depth, so that message passing can be vectorized per level."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.bincount(self.depths).cumsum()[:-1],
        )[1:]


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters. `weights` has one entry per feature; `potentials` is indexed by (kind, parent label, child label)."""

    weights: np.ndarray
    potentials: np.ndarray

    def _infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of being positive, both marginal and conditional on each parent label."""
        logits = forest.features @ self.weights
        potentials = self.potentials[forest.kinds]
        # Upward pass: each child sends the log-ratio of its subtree's partition function under the two parent labels.
        for level in reversed(forest.levels):
            log_messages = np.logaddexp(
                potentials[level, :, 0], potentials[level, :, 1] + logits[level, None]
            )
            np.add.at(
                logits, forest.parents[level], log_messages[:, 1] - log_messages[:, 0]
            )
        conditionals = sigmoid(
            potentials[:, :, 1] - potentials[:, :, 0] + logits[:, None]
        )
        # Downward pass: the parent's marginal incorporates the evidence from the rest of the tree.
        marginals = sigmoid(logits)
        for level in forest.levels:
            parent_marginals = marginals[forest.parents[level]]
            marginals[level] = (1 - parent_marginals) * conditionals[
                level, 0
            ] + parent_marginals * conditionals[level, 1]
        return marginals, conditionals

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal probability of being positive."""
        return self._infer(forest)[0]

    def _flat(self) -> np.ndarray:
        return np.append(self.weights, self.potentials)

    def _with(self, params: np.ndarray) -> "TreeModel":
        return TreeModel(
            params[: len(self.weights)],
            params[len(self.weights) :].reshape(self.potentials.shape),
        )

    def _expected_counts(
        self, forest: Forest, marginals: np.ndarray, conditionals: np.ndarray
    ) -> np.ndarray:
        parent_marginals = marginals[forest.parents]
        parent_probs = (
            np.column_stack((1 - parent_marginals, parent_marginals))
            * (forest.depths > 0)[:, None]
        )
        kind_mask = forest.kinds == np.arange(len(self.potentials))[:, None]
        positive_counts = kind_mask @ (parent_probs * conditionals)
        return np.append(
            marginals @ forest.features,
            np.stack(
                (kind_mask @ parent_probs - positive_counts, positive_counts), axis=2
            ),
        )

    def trained(
        self, forest: Forest, labels: np.ndarray, penalty: float = 10.0, steps: int = 80
    ) -> "TreeModel":
        """Return the MAP model for the labels, under a Gaussian prior centred on this model with precision `penalty`."""
        targets = labels.astype(float)
        observed_counts = self._expected_counts(
            forest, targets, np.column_stack((targets, targets))
        )
        initial_params = self._flat()

        def gradient(params: np.ndarray) -> np.ndarray:
            return (
                self._expected_counts(forest, *self._with(params)._infer(forest))
                - observed_counts
                + penalty * (params - initial_params)
            )

        return self._with(minimize(gradient, initial_params, steps, 0.4))
