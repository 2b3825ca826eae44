"""Averages of normal probabilities over posterior draws that differ little, without a pass over the draws.

A row's standardised distance from a value is a product of the row with numbers of the draw. If a model has
learnt from many results, these distances hardly differ between draws, and the average of Φ follows from
their moments. The moments of all draws are stored once per model, so a row costs the same for any number of them.
"""

from __future__ import annotations

import math

import numpy as np

from mixcert.functions.normal import np_normal_cdf, np_normal_pdf

TOLERANCE = 1e-10
STEEPEST = 3 / math.sqrt(2 * math.pi)  # largest fifth derivative of Φ


class DrawMoments:
    """``terms`` has one row per draw; its first column multiplies the value whose probability is asked."""

    def __init__(self, terms: np.ndarray):
        self.mean = terms.mean(axis=0)
        apart, n = terms - self.mean, len(terms)
        self.pairs = np.triu_indices(terms.shape[1])
        products = apart[:, self.pairs[0]] * apart[:, self.pairs[1]]
        self.times = np.where(self.pairs[0] == self.pairs[1], 1.0, 2.0)
        self.second = apart.T @ apart / n
        self.higher = products.T @ np.column_stack([apart, products]) / n
        # What the series leaves out is at most STEEPEST / 5! · m5, and m5 at most n^¼ · m4^(5/4).
        self.widest = (TOLERANCE * math.factorial(5) / STEEPEST / n**0.25) ** 0.8

    def variance(self, rows: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", rows @ self.second, rows)

    def central(self, v: np.ndarray) -> tuple[np.ndarray, tuple, tuple]:
        """Each row's mean over draws, its central moments 2 to 4, and the averages of its first to third power times
        the slope by the value."""
        first, k = v @ self.second, v.shape[1]
        squares = v[:, self.pairs[0]] * v[:, self.pairs[1]] * self.times
        sums = squares @ self.higher
        m3, m4 = np.einsum("ij,ij->i", sums[:, :k], v), np.einsum("ij,ij->i", sums[:, k:], squares)
        third = np.einsum("ij,ij->i", sums[:, k : 2 * k], v)
        return v @ self.mean, (np.einsum("ij,ij->i", first, v), m3, m4), (first[:, 0], sums[:, 0], third)

    def below(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows known to within ``TOLERANCE`` by their numbers, with the averages of Φ and of its slope by the value."""
        near = np.flatnonzero(self.variance(rows) < self.widest**0.5)  # as m4 is never below m2²
        x, (m2, m3, m4), (first, second, third) = self.central(rows[near])
        d1 = np_normal_pdf(x)
        d2, d3, d4, d5 = -x * d1, (x**2 - 1) * d1, (3 - x**2) * x * d1, (x**4 - 6 * x**2 + 3) * d1
        share = np_normal_cdf(x) + d2 * m2 / 2 + d3 * m3 / 6 + d4 * m4 / 24
        slope = self.mean[0] * (d1 + d3 * m2 / 2 + d4 * m3 / 6 + d5 * m4 / 24) + d2 * first + d3 * second / 2 + d4 * third / 6
        known = m4 < self.widest
        return near[known], share[known], slope[known]
