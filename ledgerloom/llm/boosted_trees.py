"""Small gradient-boosted trees: fitted in numpy or on all rows of a DataFrame, applied in numpy or as SQL."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A leaf's value, or (feature, threshold, tree for values up to it, tree for larger ones).
Tree = float | tuple[int, float, "Tree", "Tree"]


def fit_trees(features: np.ndarray, labels: np.ndarray, trees: int = 25, depth: int = 3,
              rate: float = 0.3, bins: int = 24, least_weight: float = 2.0) -> list[Tree]:
    """Boosts the log-odds of ``labels`` (0 or 1) over ``features`` (rows x features). Splits
    fall on quantiles of each feature; a leaf is a Newton step with a small penalty."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1], method="lower"))
            for column in features.T]
    binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, features.T)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    fitted: list[Tree] = [float(np.log(share / (1 - share)))]
    odds = np.full(len(labels), fitted[0])

    def grow(rows: np.ndarray, level: int) -> Tree:
        slope, weight = gradient[rows], curvature[rows]
        whole = slope.sum() ** 2 / (weight.sum() + 1)
        best = (1e-6, None, None)
        for j, c in enumerate(cuts if level else []):
            left_slope = np.bincount(binned[rows, j], slope, len(c) + 1).cumsum()[:-1]
            left_weight = np.bincount(binned[rows, j], weight, len(c) + 1).cumsum()[:-1]
            right_slope, right_weight = slope.sum() - left_slope, weight.sum() - left_weight
            gain = left_slope ** 2 / (left_weight + 1) + right_slope ** 2 / (right_weight + 1) - whole
            gain[(left_weight < least_weight) | (right_weight < least_weight)] = 0
            at = int(gain.argmax()) if len(gain) else 0
            if len(gain) and gain[at] > best[0]:
                best = (float(gain[at]), j, at)
        if best[1] is None:
            return float(rate * slope.sum() / (weight.sum() + 1))
        _, j, at = best
        low = binned[rows, j] <= at
        return j, float(cuts[j][at]), grow(rows[low], level - 1), grow(rows[~low], level - 1)

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        gradient, curvature = labels - chance, chance * (1 - chance)
        tree = grow(np.arange(len(labels)), depth)
        odds += _values(tree, features)
        fitted.append(tree)
    return fitted


def fit_trees_on_rows(rows: DataFrame, features: str, label: str, weight: str, trees: int = 25, depth: int = 3,
                      rate: float = 0.3) -> list[Tree]:
    """Like ``fit_trees``, but Spark fits on every row where it lies. ``features`` is an array of
    doubles, ``label`` is 0 or 1, and a row counts ``weight`` times.

    A tree may cut between any two neighbouring values that a feature has in all rows, so features should
    take few values. Each such cut is a yes or no for Spark, which would choose cuts of numbers from a sample.
    """
    values = sorted(map(tuple, rows.select(F.posexplode(features)).distinct().collect()))
    cuts = [(j, (low + high) / 2) for (j, low), (other, high) in zip(values, values[1:]) if j == other] or [(0, 0.0)]
    above = array_to_vector(F.array(*[(F.get(features, F.lit(j)) > cut).cast("double") for j, cut in cuts]))
    yes_or_no = {"ml_attr": {"attrs": {"binary": [{"idx": i} for i in range(len(cuts))]}, "num_attrs": len(cuts)}}
    data = rows.select(above.alias("features", metadata=yes_or_no), F.col(label).cast("double").alias("label"),
                       F.col(weight).cast("double").alias("weight"))
    model = GBTClassifier(weightCol="weight", maxIter=trees, maxDepth=depth, stepSize=rate, checkpointInterval=-1,
                          seed=0).fit(data)

    def read(node, scale: float) -> Tree:
        if node.getClass().getSimpleName() == "LeafNode":
            return scale * node.prediction()
        low, high = node.leftChild(), node.rightChild()
        if 0.0 not in list(node.split().leftCategories()):
            low, high = high, low
        return (*cuts[node.split().featureIndex()], read(low, scale), read(high, scale))

    # The classifier's margin is half of the log-odds.
    return [read(tree._call_java("rootNode"), 2 * share) for tree, share in zip(model.trees, model.treeWeights)]


def _values(tree: Tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(features), tree)
    j, threshold, low, high = tree
    return np.where(features[:, j] <= threshold, _values(low, features), _values(high, features))


def log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """The trees' sum for each row."""
    return sum((_values(tree, features) for tree in trees), np.zeros(len(features)))


def log_odds_sql(trees: list[Tree], feature: Callable[[int], Column]) -> Column:
    """The trees' sum as a SQL expression; ``feature`` gives the column of a feature."""

    def value(tree: Tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        j, threshold, low, high = tree
        return F.when(feature(j) <= F.lit(threshold), value(low)).otherwise(value(high))

    total = value(trees[0])
    for tree in trees[1:]:
        total = total + value(tree)
    return total
