"""Gradient-boosted regression trees for two classes, on numpy arrays."""

from __future__ import annotations

import numpy as np

BINS = 64


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        least_rows: int = 20, penalty: float = 1.0) -> dict:
    """Fit trees to labels ``y`` in 0/1.  Splits are chosen among quantiles."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], 1)
    base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    logit, grown = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-logit))
        slope, curve = y - p, p * (1 - p)
        # Node k has the children 2k+1 and 2k+2; a feature of -1 marks a leaf.
        feature = np.full(2 ** (depth + 1) - 1, -1)
        at, value, node = np.zeros(len(feature)), np.zeros(len(feature)), np.zeros(len(y), int)
        for k in range(len(feature)):
            rows = np.flatnonzero(node == k)
            if not len(rows):
                continue
            g, h = slope[rows], curve[rows]
            value[k] = rate * g.sum() / (h.sum() + penalty)
            if k >= 2**depth - 1 or len(rows) < 2 * least_rows:
                continue
            best = 1e-3
            for f, c in enumerate(cuts):
                if not len(c):
                    continue
                bins = binned[rows, f]
                gs, hs, ns = (np.cumsum(np.bincount(bins, w, len(c) + 1))[:-1] for w in (g, h, None))
                gain = (gs**2 / (hs + penalty) + (g.sum() - gs) ** 2 / (h.sum() - hs + penalty)
                        - g.sum() ** 2 / (h.sum() + penalty))
                gain[(ns < least_rows) | (len(rows) - ns < least_rows)] = 0
                if gain.max() > best:
                    best, feature[k], at[k] = gain.max(), f, c[gain.argmax()]
            if feature[k] >= 0:
                node[rows] = 2 * k + 1 + (x[rows, feature[k]] > at[k])
        logit += value[node]
        grown.append((feature, at, value))
    return {"base": base, "depth": depth, "trees": grown}


def predict(model: dict, x: np.ndarray) -> np.ndarray:
    """The probability of class 1 for each row."""
    logit, rows = np.full(len(x), model["base"]), np.arange(len(x))
    for feature, at, value in model["trees"]:
        node = np.zeros(len(x), int)
        for _ in range(model["depth"]):
            f = feature[node]
            node = np.where(f >= 0, 2 * node + 1 + (x[rows, f] > at[node]), node)
        logit += value[node]
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
