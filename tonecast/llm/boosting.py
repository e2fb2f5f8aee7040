"""Gradient-boosted regression trees for two classes, on features in quantile bins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Tree:
    """A complete binary tree: ``feature`` and ``bin_`` of the inner nodes by level, then the
    leaves' values. A row goes right when its bin is above the node's."""

    feature: np.ndarray
    bin_: np.ndarray
    leaf: np.ndarray

    def __call__(self, binned: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(binned), np.int64), np.arange(len(binned))
        for _ in range(int(np.log2(len(self.leaf)))):
            at = 2 * at + 1 + (binned[rows, self.feature[at]] > self.bin_[at])
        return self.leaf[at - len(self.feature)]


@dataclass(frozen=True)
class Booster:
    edges: np.ndarray
    start: float
    trees: tuple[Tree, ...]

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column) for e, column in zip(self.edges, x.T)], axis=1)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows = self.binned(x)
        return self.start + sum(tree(rows) for tree in self.trees)


def grow(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, rate: float,
         smooth: float = 5.0) -> Tree:
    """One tree on the loss's first and second derivatives, split level by level where that
    lowers the loss most."""
    n, width = binned.shape
    inner = 2 ** depth - 1
    feature, bin_ = np.zeros(inner, np.int64), np.full(inner, BINS)
    at = np.zeros(n, np.int64)
    for level in range(depth):
        nodes = 2 ** level
        gain = np.empty((width, nodes, BINS))
        for f in range(width):
            cell = (at - nodes + 1) * BINS + binned[:, f]
            g = np.bincount(cell, slope, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
            h = np.bincount(cell, curve, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
            g_all, h_all = g[:, -1:], h[:, -1:]
            gain[f] = (g ** 2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth)
                       - g_all ** 2 / (h_all + smooth))
        best = gain.transpose(1, 0, 2).reshape(nodes, -1)
        choice = best.argmax(axis=1)
        own = slice(nodes - 1, 2 * nodes - 1)
        feature[own] = choice // BINS
        bin_[own] = np.where(best.max(axis=1) > 1e-9, choice % BINS, BINS)
        at = 2 * at + 1 + (binned[np.arange(n), feature[at]] > bin_[at])
    leaf = at - inner
    g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
    return Tree(feature, bin_, -rate * g / (h + smooth))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4,
        rate: float = 0.3) -> Booster:
    """Fit to features ``x`` and labels ``y`` of 0 and 1."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    booster = Booster(edges, float(np.log(share / (1 - share))), ())
    binned, score, grown = booster.binned(x), np.full(len(y), booster.start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        grown.append(grow(binned, p - y, p * (1 - p), depth, rate))
        score += grown[-1](binned)
    return Booster(edges, booster.start, tuple(grown))
