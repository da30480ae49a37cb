"""A generalised additive model with pairwise interactions, for yes-or-no labels.

Every feature has a look-up table over its bins, and so have the few pairs of
features that explain most of what the single features leave.  Shallow trees
are boosted in cycles, one feature at a time with a small step, and each tree
is added to its table at once, so a score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32
PAIR_BINS = 8
STEP = 0.1
SMOOTH = 1.0


@dataclass
class Additive:
    """Intercept, bin edges and tables; ``pairs`` maps two features to a table over their coarse bins."""

    start: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        for i, table in enumerate(self.single):
            total += table[np.searchsorted(self.edges[i], x[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], side="right"),
                           np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return _chance(total)


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope * slope / (weight + SMOOTH)


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of up to three leaves over one feature's bins, as a table of steps."""
    cuts = [0, len(slope)]
    for _ in range(2):
        best, at = 1e-9, None
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a < 2:
                continue
            s, w = np.cumsum(slope[a:b]), np.cumsum(weight[a:b])
            gains = _gain(s[:-1], w[:-1]) + _gain(s[-1] - s[:-1], w[-1] - w[:-1]) - _gain(s[-1], w[-1])
            k = int(gains.argmax())
            if gains[k] > best:
                best, at = gains[k], a + k + 1
        if at is None:
            break
        cuts = sorted([*cuts, at])
    table = np.zeros(len(slope))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        table[a:b] = STEP * slope[a:b].sum() / (weight[a:b].sum() + SMOOTH)
    return table


def _cross(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of both features at once: its gain, and its four leaves as a table of steps."""
    quarter = []
    for flip_i in (1, -1):
        for flip_j in (1, -1):
            s, w = (np.cumsum(np.cumsum(t[::flip_i, ::flip_j], 0), 1)[::flip_i, ::flip_j] for t in (slope, weight))
            rows, cols = slice(None, -1) if flip_i > 0 else slice(1, None), slice(None, -1) if flip_j > 0 else slice(1, None)
            quarter.append((s[rows, cols], w[rows, cols]))
    gains = sum(_gain(s, w) for s, w in quarter)
    table = np.zeros_like(slope)
    if not gains.size:
        return 0.0, table
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    leaf = [STEP * s[i, j] / (w[i, j] + SMOOTH) for s, w in quarter]
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = leaf
    return float(gains[i, j] - _gain(slope.sum(), weight.sum())), table


def fit(x: np.ndarray, y: np.ndarray, cycles: int = 150, most_pairs: int = 6) -> Additive:
    """Learn from rows of features and labels 0 or 1; without rows, every score is one half."""
    if not len(y):
        return Additive(0.0, [], [], [])
    share = np.clip(y.mean(), 0.5 / (len(y) + 1), 1 - 0.5 / (len(y) + 1))
    start, features = float(np.log(share / (1 - share))), range(x.shape[1])
    edges, coarse = [_edges(x[:, i], BINS) for i in features], [_edges(x[:, i], PAIR_BINS) for i in features]
    model = Additive(start, edges, coarse, [np.zeros(len(e) + 1) for e in edges])
    fine = [np.searchsorted(edges[i], x[:, i], side="right") for i in features]
    rough = [np.searchsorted(coarse[i], x[:, i], side="right") for i in features]
    total = np.full(len(y), start)
    for _ in range(cycles):
        for i in features:
            p = _chance(total)
            size = len(edges[i]) + 1
            step = _tree(np.bincount(fine[i], y - p, size), np.bincount(fine[i], p * (1 - p), size))
            model.single[i] += step
            total += step[fine[i]]

    def crossed(i: int, j: int) -> tuple[float, np.ndarray, np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        cell, p = rough[i] * shape[1] + rough[j], _chance(total)
        sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p))]
        return *_cross(*sums), cell

    ranked = sorted(((crossed(i, j)[0], i, j) for i in features for j in features if i < j), reverse=True)
    chosen = [(i, j) for gain, i, j in ranked[:most_pairs] if gain > 0]
    for _ in range(cycles // 2 if chosen else 0):
        for i, j in chosen:
            _, step, cell = crossed(i, j)
            model.pairs[i, j] = model.pairs.get((i, j), 0) + step
            total += step.ravel()[cell]
    return model
