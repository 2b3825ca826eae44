"""Averages of normal probabilities over posterior draws by a few nodes that stand for all of them.

An average of Φ over draws depends on the draws through their moments, and only the first ones matter unless the draws
are far apart. So per row, weights are given to a few fixed places such that these have the same moments as all draws.
Φ is then taken at those places only, which saves its costly evaluation for every draw.
"""

from __future__ import annotations

import math

import numpy as np

from mixcert.functions.normal import normal_tail
from mixcert.operators.draw_moments import DrawMoments

TOLERANCE = 1e-8  # at most, beside the error of the formula for Φ
ORDERS = (6, 8, 12, 16, 20)  # of the highest moment
CELLS = 1 << 16  # distances worked on at once, so that they stay in a core's cache
FEW = 1 << 13  # rows whose moments are held at once


class Nodes:
    """Places in [−1, 1] for moments up to ``order``."""

    def __init__(self, order: int, draws: int):
        self.order = order
        self.places = np.cos(np.pi * (np.arange(order + 1) + 0.5) / (order + 1))
        self.weights = np.linalg.inv(np.vander(self.places, increasing=True))
        # Interpolation at these places leaves out at most f⁽ᵒʳᵈᵉʳ⁺¹⁾ / (order + 1)! / 2ᵒʳᵈᵉʳ; Cramér's bound holds for Φ's derivatives.
        steepest = 1.0865 / math.sqrt(2 * math.pi) * math.sqrt(math.factorial(order))
        self.widest = (TOLERANCE * math.factorial(order + 1) * 2**order / steepest) ** (1 / (order + 1))
        # Where normally distributed draws are expected to stay within that.
        self.spread = 0.95 * self.widest / (draws * math.prod(range(1, order, 2))) ** (1 / order)


class DrawNodes:
    """``terms`` has one row per draw, as for :class:`DrawMoments`."""

    def __init__(self, terms: np.ndarray, moments: DrawMoments):
        self.moments, self.draws = moments, len(terms)
        apart = np.ascontiguousarray((terms - moments.mean).T, dtype=np.float32)
        step = 1024
        self.parts = [np.ascontiguousarray(apart[:, at : at + step]) for at in range(0, len(terms), step)]
        self.rows = max(1, CELLS // min(step, len(terms)))
        self.nodes = [Nodes(order, len(terms)) for order in ORDERS]

    def below(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows known to within ``TOLERANCE`` by their numbers, with the averages of Φ and of its slope by the value."""
        known, share, slope = np.zeros(len(rows), dtype=bool), np.empty(len(rows)), np.empty(len(rows))
        variance = self.moments.variance(rows)
        for nodes in self.nodes:
            fit = np.flatnonzero(~known & (variance < nodes.spread**2))
            for at in range(0, len(fit), FEW):
                some = fit[at : at + FEW]
                known[some], share[some], slope[some] = self._by_nodes(rows[some], nodes)
        found = np.flatnonzero(known)
        return found, share[found], slope[found]

    def _by_nodes(self, v: np.ndarray, nodes: Nodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mean, low, mixed = self.moments.central(v)
        moments = np.column_stack([np.ones(len(v)), np.zeros(len(v)), *low, self._high(v, nodes.order)])
        # No draw lies further out than this.
        reach = (self.draws * moments[:, -1]) ** (1 / nodes.order)
        reach[reach == 0] = 1.0
        weights = (moments / reach[:, None] ** np.arange(nodes.order + 1)) @ nodes.weights
        x = mean[:, None] + reach[:, None] * nodes.places
        tail, density = normal_tail(x)
        share = np.einsum("ij,ij->i", weights, np.where(x > 0, 1 - tail, tail))
        density *= weights
        # 1 / sigma varies with the distance: their joint cumulants times the slopes of φ.
        e1, e2, e3 = mixed
        e3 = e3 - 3 * low[0] * e1
        factor = self.moments.mean[0] - e1[:, None] * x + e2[:, None] / 2 * (x**2 - 1) + e3[:, None] / 6 * (3 - x**2) * x
        return reach < nodes.widest, share, np.einsum("ij,ij->i", density, factor)

    def _high(self, v: np.ndarray, order: int) -> np.ndarray:
        """Central moments from the fifth up to ``order``. They add little to an average, so single precision serves."""
        v, total = v.astype(np.float32), np.zeros((order - 4, len(v)))
        room = np.empty((4, self.rows * max(part.shape[1] for part in self.parts)), dtype=np.float32)
        for at in range(0, len(v), self.rows):
            some = slice(at, at + self.rows)
            for part in self.parts:
                shape = len(v[some]), part.shape[1]
                d, low, high, spare = (r[: shape[0] * shape[1]].reshape(shape) for r in room)
                np.matmul(v[some], part, out=d)
                np.multiply(d, d, out=low)
                np.multiply(low, d, out=high)
                for k in range(5, order + 1, 2):
                    total[k - 5, some] += np.vecdot(low, high)
                    total[k - 4, some] += np.vecdot(high, high)
                    if k + 1 < order:
                        np.multiply(high, d, out=spare)
                        low, high, spare = high, spare, low
        return total.T / self.draws
