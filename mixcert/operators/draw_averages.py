"""Averages of normal probabilities over all posterior draws of a linear model.

A row's strength under draw d is N(alpha_d + beta_dᵀz, sigma_d²), so its standardised distance from a
value is a product of the row with numbers of the draw. Where these distances hardly differ between draws, their
moments give the average; where they differ more, a few nodes with the same moments do. Only rows far outside of what a
model has learnt need Φ for every draw; they are taken in blocks whose working arrays stay in a core's cache.
"""

from __future__ import annotations

import numpy as np

from mixcert.functions.normal import normal_tail
from mixcert.operators.draw_moments import DrawMoments
from mixcert.operators.draw_nodes import DrawNodes
from mixcert.operators.shifts import ShiftSeries

ROWS, DRAWS = 128, 256  # worked on at once


class DrawAverages:
    def __init__(self, alpha: np.ndarray, beta: np.ndarray, sigma: np.ndarray):
        self.slopes = beta / sigma[:, None]
        self.terms = np.ascontiguousarray(np.column_stack([1 / sigma, -alpha / sigma, -self.slopes]).T)
        self.moments = DrawMoments(self.terms.T)
        self.nodes = DrawNodes(self.terms.T, self.moments)
        self.scale = 1 / sigma
        self.parts = [slice(at, at + DRAWS) for at in range(0, len(sigma), DRAWS)]

    def numbers(self, z: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Per row, what its product with ``terms`` turns into (value − mean strength) / sigma of each draw."""
        return np.column_stack([value, np.ones(len(z)), z])

    def below(self, z: np.ndarray, value: np.ndarray, by_nodes: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each row's P(strength ≤ value) and the density there. ``by_nodes`` is several times faster, to within 1e-7."""
        share, density = np.empty(len(z)), np.empty(len(z))
        rest = np.arange(len(z))
        for cheaper in (self.moments, self.nodes)[: 1 + by_nodes]:
            known, share_known, density_known = cheaper.below(self.numbers(z[rest], value[rest]))
            share[rest[known]], density[rest[known]] = share_known, density_known
            rest = np.delete(rest, known)
        for at in range(0, len(rest), ROWS):
            some = rest[at : at + ROWS]
            numbers = self.numbers(z[some], value[some])
            found = [self.sums(numbers @ self.terms[:, part], part) for part in self.parts]
            share[some], density[some] = (sum(f) / len(self.scale) for f in zip(*found))
        return share, density

    def sums(self, x: np.ndarray, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Sums of Φ(x) and of φ(x) / sigma over some draws."""
        tail, density = normal_tail(x)
        np.subtract(x > 0, tail, out=tail)
        np.abs(tail, out=tail)  # Φ(x)
        return tail.sum(axis=1), density @ self.scale[part]

    def shifted(self, z: np.ndarray, least: float, series: ShiftSeries, change: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Each row's P(strength ≥ least) per scenario of ``series``, whose features move by ``change``."""
        found, known = {}, np.ones(len(z), dtype=bool)
        for name, features in series.changed.items():
            moved = z.copy()
            moved[:, features] += change[name]
            rows, share, _ = self.moments.below(self.numbers(moved, np.full(len(z), least)))
            found[name] = np.full(len(z), np.nan)
            found[name][rows] = 1 - share
            known &= ~np.isnan(found[name])
            if not known.any():
                break
        rest = np.flatnonzero(~known)
        if len(rest) == len(z):
            return self._by_series(z, least, series, change)
        if len(rest):
            others = self._by_series(z[rest], least, series, {name: c[rest] for name, c in change.items()})
            for name, values in others.items():
                found[name][rest] = values
        return found

    def _by_series(self, z: np.ndarray, least: float, series: ShiftSeries, change: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        base, moments = np.empty(len(z)), []
        for at in range(0, len(z), ROWS):
            some = slice(at, at + ROWS)
            numbers, total, found = -self.numbers(z[some], np.full(len(z[some]), least)), 0.0, 0.0
            for part in self.parts:
                x = numbers @ self.terms[:, part]
                total, found = total + self.sums(x, part)[0], found + series.moments(x, part)
            base[some] = total / len(self.scale)
            moments.append(found)

        def direct(rows: np.ndarray, name: str) -> np.ndarray:
            moved = z[rows]
            moved[:, series.changed[name]] += change[name][rows]
            return 1 - self.below(moved, np.full(len(rows), least))[0]

        return series.combined(base, np.concatenate(moments), change, direct)
