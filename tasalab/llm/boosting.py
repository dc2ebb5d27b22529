"""Gradient-boosted symmetric trees in numpy, for a few dozen columns.

Trees only ask whether a column is above one of a few cuts.  Rows that answer
all these questions alike are one row with a weight, so Spark can count any
number of rows into a table that is small enough to fit here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Every tree asks the same question at all nodes of a level, so a row's leaf number is its answers as bits."""

    base: float = 0.0
    trees: list[tuple[list[int], list[float], np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        margin = np.full(len(x), self.base)
        for columns, cuts, leaves in self.trees:
            margin += leaves[(x[:, columns] > cuts) @ (1 << np.arange(len(columns)))]
        return 1 / (1 + np.exp(-margin))


def fit_trees(x: np.ndarray, y: np.ndarray, weights: np.ndarray, cuts: list[list[float]], trees: int = 60, depth: int = 3,
              rate: float = 0.3, shrink: float = 1.0) -> BoostedTrees:
    """Fit on 0/1 labels with the ``cuts`` of each column.

    Without rows of both labels the model gives the share of label 1, or 0.5.
    """
    share = (weights @ y + 0.5) / (weights.sum() + 1)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    splits = [(column, cut) for column, places in enumerate(cuts) for cut in places] if 0 < y.sum() < len(y) else []
    if not splits:
        return model
    above = np.stack([x[:, column] > cut for column, cut in splits]).astype(np.float32)
    margin = np.full(len(x), model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slopes = (weights * np.stack([y - p, p * (1 - p)])).T.astype(np.float32)
        leaf, chosen = np.zeros(len(x), int), []
        for level in range(depth):
            inside = (leaf[:, None] == np.arange(1 << level)).astype(np.float32)
            first, second = inside * slopes[:, :1], inside * slopes[:, 1:]
            high_1, high_2 = above @ first, above @ second
            low_1, low_2 = first.sum(axis=0) - high_1, second.sum(axis=0) - high_2
            gain = (high_1 ** 2 / (high_2 + shrink) + low_1 ** 2 / (low_2 + shrink)).sum(axis=1)
            chosen.append(int(gain.argmax()))
            leaf |= above[chosen[-1]].astype(int) << level
        totals = [np.bincount(leaf, slopes[:, i], 1 << depth) for i in range(2)]
        leaves = rate * totals[0] / (totals[1] + shrink)
        margin += leaves[leaf]
        model.trees.append(([splits[i][0] for i in chosen], [float(splits[i][1]) for i in chosen], leaves))
    return model
