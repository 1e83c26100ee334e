"""Gradient-boosted trees, trained with DataFrame aggregations and evaluated as native column expressions.

Features are small integers, so each tree level needs one gradient histogram, whose size is independent of the row
count. Splits use the second-order gain of Chen and Guestrin (2016) with logistic loss.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from spanloom.operators.sizing import materialize


@dataclass(frozen=True)
class BoostingParams:
    """`shrinkage` is the learning rate, `penalty` the L2 regularization on leaf values, and `min_gain` the gain a split must exceed."""

    trees: int = 10
    depth: int = 3
    shrinkage: float = 0.5
    penalty: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Split node n routes values <= its threshold to node 2n, and others to 2n + 1."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_template: str, node: int = 1) -> str:
        """Compile the tree to a SQL expression, formatting `leaf_template` with each leaf's `{node}` and `{value}`."""
        if node not in self.splits:
            return leaf_template.format(node=node, value=self.values.get(node, 0.0))
        feature, threshold = self.splits[node]
        return f"if({feature} <= {threshold}, {self.sql(leaf_template, 2 * node)}, {self.sql(leaf_template, 2 * node + 1)})"


@dataclass
class Ensemble:
    """A binary classifier whose log-odds for the positive class are `base` plus the leaf values of all trees."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        log_odds = " + ".join(
            [f"{self.base!r}D", *(tree.sql("{value!r}D") for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


class _Slope(NamedTuple):
    """The gradient and Hessian (`curvature`) of the loss, summed over a set of rows."""

    gradient: float
    curvature: float

    @classmethod
    def of(cls, bins: Sequence[Row]) -> "_Slope":
        return cls(
            math.fsum(row.gradient for row in bins),
            math.fsum(row.curvature for row in bins),
        )

    def step(self, params: BoostingParams) -> float:
        return -params.shrinkage * self.gradient / (self.curvature + params.penalty)

    def gain(self, params: BoostingParams) -> float:
        return self.gradient**2 / (self.curvature + params.penalty) / 2


def _compute_histograms(
    counts_df: DataFrame,
    features: Sequence[str],
    model: Ensemble,
    tree: Tree,
    level: int,
) -> list[Row]:
    """Return the gradient and Hessian sums for one tree level, grouped and sorted by node, feature and value."""
    probability = col("chance")
    count = col("n_rows")
    scored_df = counts_df.withColumns(
        {"chance": model.probability(), "node": expr(tree.sql("{node}"))}
    )
    gradients_df = scored_df.where(col("node") >= 2**level).withColumns(
        {
            "gradient": probability * count - col("n_positive"),
            "curvature": probability * (1 - probability) * count,
        }
    )
    histograms_df = (
        gradients_df.unpivot(
            ["node", "gradient", "curvature"], list(features), "feature", "value"
        )
        .groupBy("node", "feature", "value")
        .agg(F.sum("gradient").alias("gradient"), F.sum("curvature").alias("curvature"))
    )
    return sorted(histograms_df.coalesce(1).collect())


def _split_node(
    tree: Tree, node: int, histogram: Sequence[Row], params: BoostingParams
) -> None:
    """Set the node's value, and apply the best split if its gain exceeds `min_gain`."""
    best_gain = params.min_gain
    for feature, group in groupby(histogram, lambda row: row.feature):
        bins = list(group)
        parent = _Slope.of(bins)
        tree.values[node] = parent.step(params)
        for split_index in range(1, len(bins)):
            left = _Slope.of(bins[:split_index])
            right = _Slope.of(bins[split_index:])
            # Round so that floating-point summation order does not break ties between equally good splits.
            gain = float(
                f"{left.gain(params) + right.gain(params) - parent.gain(params):.8g}"
            )
            if gain > best_gain:
                best_gain, tree.splits[node] = gain, (
                    feature,
                    bins[split_index - 1].value,
                )
                tree.values |= {
                    2 * node: left.step(params),
                    2 * node + 1: right.step(params),
                }


def fit_ensemble(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> Ensemble:
    """Train on all rows to predict the boolean `label`. Features must be non-null, with at most a few hundred distinct values.

    Training stops early when a tree finds no split. On empty input, the model always predicts 0.5.
    """
    count_exprs = F.count("*").alias("n_rows"), count_if(label).alias("n_positive")
    counts_df = materialize(df.groupBy(*features).agg(*count_exprs))
    n_rows, n_positive = (
        total or 0
        for total in counts_df.agg(F.sum("n_rows"), F.sum("n_positive")).first()
    )
    model = Ensemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    for _ in range(params.trees):
        tree = Tree()
        for level in range(params.depth):
            for node, histogram in groupby(
                _compute_histograms(counts_df, features, model, tree, level),
                lambda row: row.node,
            ):
                _split_node(tree, node, list(histogram), params)
            if max(tree.splits, default=0) < 2**level:
                break
        model.trees.append(tree)
        if not tree.splits:
            break
    return model
