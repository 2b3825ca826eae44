"""Cross-validation of the Bayesian regression from one scan.

A fit needs only counts, means and covariances, so these are summed once per fold.
The model of each fold comes from the statistics of all others, merged; its features
are standardised within the statistics, by the merged rows' own mean and spread.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcert.functions.features import FEATURES, feature_columns
from mixcert.operators import scoring
from mixcert.operators.blr import BlrPosterior, BlrPrior, Stats, sufficient_statistics
from mixcert.session import ship_package


def merge_statistics(parts: list[Stats]) -> Stats:
    """Statistics of all rows together, from the centred statistics of disjoint parts."""
    n = np.array([s.n for s in parts])
    share = n / n.sum()
    means, ybars = np.stack([s.m for s in parts]), np.array([s.ybar for s in parts])
    m, ybar = share @ means, float(share @ ybars)
    apart, y_apart = means - m, ybars - ybar
    cov = np.einsum("i,ijk->jk", share, np.stack([s.C for s in parts])) + (apart * share[:, None]).T @ apart
    cy = share @ np.stack([s.cy for s in parts]) + (share * y_apart) @ apart
    vy = float(share @ (np.array([s.vy for s in parts]) + y_apart**2))
    return Stats(n.sum(), ybar, vy, m, cov[np.triu_indices(len(m))], cy)


def standardise_statistics(s: Stats) -> tuple[Stats, np.ndarray, np.ndarray]:
    """The same rows with standardised features, and the mean and spread (0 → 1) that do it."""
    scale = np.sqrt(np.diag(s.C))
    scale = np.where(scale > 0, scale, 1.0)
    cov = s.C / np.outer(scale, scale)
    return Stats(s.n, s.ybar, s.vy, np.zeros(s.p), cov[np.triu_indices(s.p)], s.cy / scale), s.m, scale


def _fit_without(prior: BlrPrior, names: list[str]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [Stats(r["n"], r["ybar"], r["vy"], r["means"], r["cov"], r["cy"]) for _, r in pdf.iterrows()]
        stats, center, scale = standardise_statistics(merge_statistics(parts))
        mean, cov, noise = BlrPosterior(stats, prior).moments()
        row = {"fold": pdf["held"].iloc[0], "m_s2": noise}
        row |= {f"c_{k}": c for k, c in enumerate(center)} | {f"s_{k}": s for k, s in enumerate(scale)}
        row |= {f"m_{a}": m for a, m in zip(scoring.MOMENT_NAMES, mean)}
        at = {a: i for i, a in enumerate(scoring.MOMENT_NAMES)}
        row |= {f"cv_{a}_{b}": cov[at[a], at[b]] for a, b in scoring.MOMENT_PAIRS}
        return pd.DataFrame([row], columns=names)

    return fit


def cross_validate(rows: DataFrame, prior: BlrPrior, keep: list[str], target: str) -> DataFrame:
    """Predict every row by the model fitted to all folds but its own.

    ``rows`` has an integer ``fold``, the seven amounts, ``age`` and ``target``. Returns ``keep``, ``fold``,
    ``pred_mean`` and ``pred_std`` (noise included), both exact under the posterior. Needs two folds or more."""
    ship_package(rows.sparkSession)
    features = rows.select("fold", F.col(target).alias("_y"), *[c.alias(f) for f, c in feature_columns().items()])
    stats = sufficient_statistics(features, FEATURES, "_y", ["fold"])
    held = stats.select(F.col("fold").alias("held"))
    names = ["fold", "m_s2", *[f"{c}_{k}" for k in range(len(FEATURES)) for c in "cs"], *[f"m_{a}" for a in scoring.MOMENT_NAMES]]
    names += [f"cv_{a}_{b}" for a, b in scoring.MOMENT_PAIRS]
    schema = T.StructType([T.StructField(c, T.IntegerType() if c == "fold" else T.DoubleType()) for c in names])
    # One row of statistics per fold, so their pairs are few.
    others = stats.join(F.broadcast(held), F.col("fold") != F.col("held"))
    models = others.groupBy("held").applyInPandas(_fit_without(prior, names), schema)
    scored = rows.join(F.broadcast(models), "fold")
    scored = scored.withColumns({f"z_{k}": (c - F.col(f"c_{k}")) / F.col(f"s_{k}") for k, c in enumerate(feature_columns().values())})
    return scoring.with_predictive_moments(scored).select(*keep, "fold", "pred_mean", "pred_std")
