"""Mean and covariance of a saved linear model's coefficients, as arrays."""

from __future__ import annotations

import dataclasses

import numpy as np
from pyspark.sql import DataFrame

from mixcert.operators import scoring


@dataclasses.dataclass(frozen=True)
class LinearMoments:
    """Moments of (alpha, beta) over all posterior draws, with the scaler that the features need."""

    mean: np.ndarray
    cov: np.ndarray
    noise: float  # mean of sigma²
    center: np.ndarray
    scale: np.ndarray


def linear_moments(draws: DataFrame, scalers: DataFrame) -> dict[str, LinearMoments]:
    """The moments of every saved model by name; one small row each."""
    summary, _ = scoring.scoring_tables(draws, scalers, 0)
    found, place = {}, {a: i for i, a in enumerate(scoring.MOMENT_NAMES)}
    for r in summary.collect():
        cov = np.empty((len(place), len(place)))
        for a, b in scoring.MOMENT_PAIRS:
            cov[place[a], place[b]] = cov[place[b], place[a]] = r[f"cv_{a}_{b}"]
        center, scale = (np.array([r[f"{c}_{k}"] for k in range(scoring.N_FEATURES)]) for c in "cs")
        found[r["model"]] = LinearMoments(np.array([r[f"m_{a}"] for a in place]), cov, r["m_s2"], center, scale)
    return found
