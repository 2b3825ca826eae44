"""Average normal probabilities under many small shifts, from one evaluation.

A change of one ingredient moves the predictive mean of every posterior draw a
little. The new reliability, an average of Φ(x + h) over thousands of draws, follows
from the derivatives of Φ at x. As h is a sum of a few feature changes times the
draw's coefficients, each order is one matrix product for all rows and changes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np

from mixcert.functions.normal import np_normal_cdf, np_normal_pdf

ORDER = 6
TOLERANCE = 1e-5


class ShiftSeries:
    """Averages of Φ(x + h) over draws, with h = Σ_k ``slopes[draw, k]`` · change of feature k.

    ``changed`` names, for each scenario, the features it changes. Rows whose error could exceed
    ``TOLERANCE`` are evaluated directly.
    """

    def __init__(self, slopes: np.ndarray, changed: dict[str, list[int]]):
        self.slopes, self.changed, self.steepest = slopes, changed, np.abs(slopes).max(axis=0)
        self.terms: list[dict[tuple[int, ...], int]] = []
        self.products: list[np.ndarray] = []
        for order in range(1, ORDER + 1):
            every = sorted({c for f in changed.values() for c in combinations_with_replacement(sorted(f), order)})
            self.terms.append({c: i for i, c in enumerate(every)})
            weight = [math.prod(math.factorial(c.count(k)) for k in set(c)) * len(slopes) for c in every]
            columns = [slopes[:, c].prod(axis=1) / w for c, w in zip(every, weight)]
            self.products.append(np.stack(columns, axis=1) if columns else np.zeros((len(slopes), 0)))

    def moments(self, x: np.ndarray, draws: slice = slice(None)) -> np.ndarray:
        """For each row of ``x`` the averages that all its changes are computed from, in the order of ``terms``.
        If ``x`` has only some ``draws``, their part in the averages."""
        found, before, hermite = [], np.zeros_like(x), np_normal_pdf(x)
        for order in range(1, ORDER + 1):
            found.append(hermite @ self.products[order - 1][draws])
            before *= 1 - order
            before -= x * hermite
            before, hermite = hermite, before
        return np.concatenate(found, axis=1)

    def averages(self, x: np.ndarray, base: np.ndarray, change: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """As :meth:`combined`, for few rows whose ``x`` fits in memory."""

        def direct(rows: np.ndarray, name: str) -> np.ndarray:
            return np_normal_cdf(x[rows] + change[name][rows] @ self.slopes[:, self.changed[name]].T).mean(axis=1)

        return self.combined(base, self.moments(x), change, direct)

    def combined(self, base: np.ndarray, moments: np.ndarray, change: dict[str, np.ndarray], direct: Callable) -> dict[str, np.ndarray]:
        """Per scenario the average over draws for each row; ``base`` is that of Φ(x), and ``change[scenario]`` has one
        column for each feature it changes. ``direct(rows, scenario)`` evaluates the rows that are too far for the series."""
        found = {}
        # Cramér's bound on Hermite functions limits the first term that is left out.
        bound = 1.0865 * math.sqrt(math.factorial(ORDER) / (2 * math.pi)) / math.factorial(ORDER + 1)
        for name, features in self.changed.items():
            steps, total, first = dict(zip(features, change[name].T)), base.copy(), 0
            for order, terms in enumerate(self.terms, 1):
                for term in combinations_with_replacement(sorted(features), order):
                    total += moments[:, first + terms[term]] * math.prod(steps[k] for k in term)
                first += len(terms)
            furthest = np.abs(change[name]) @ self.steepest[features]
            far = np.flatnonzero(~(bound * furthest ** (ORDER + 1) < TOLERANCE))
            if len(far):
                total[far] = direct(far, name)
            found[name] = total
        return found
