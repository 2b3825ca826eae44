"""Direct NumPy evaluation of a saved model's predictive mixture over all of
its draws, used as the independent answer in tests."""

import math
import os

import numpy as np
import pandas as pd

AMOUNTS = ["cement", "blast_furnace_slag", "fly_ash", "water", "superplasticizer", "coarse_aggregate", "fine_aggregate"]
_erfc = np.vectorize(math.erfc, otypes=[float])


def phi_cdf(x):
    return 0.5 * _erfc(-np.asarray(x, dtype=float) / math.sqrt(2.0))


def features(df: pd.DataFrame) -> pd.DataFrame:
    f = df[AMOUNTS].astype(float).copy()
    f["age"] = df["age"].astype(float)
    f["log_age"] = np.log(df["age"].astype(float) + 1.0)
    f["water_cement_ratio"] = df["water"] / (df["cement"] + 1e-10)
    f["scm_fraction"] = (df["blast_furnace_slag"] + df["fly_ash"]) / (
        df["cement"] + df["blast_furnace_slag"] + df["fly_ash"] + 1e-10
    )
    return f


def candidates(data_dir: str) -> pd.DataFrame:
    c = pd.read_parquet(os.path.join(data_dir, "mix_candidates.parquet"))
    c = c.drop_duplicates("candidate_id")
    c[AMOUNTS] = c[AMOUNTS].astype(float)
    return c.reset_index(drop=True)


def draw_means(data_dir: str, rows: pd.DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """model -> (mu[n_rows, n_draws], sigma[n_draws])."""
    draws = pd.read_parquet(os.path.join(data_dir, "posterior_draws.parquet"))
    scalers = pd.read_parquet(os.path.join(data_dir, "model_scalers.parquet"))
    X = features(rows)
    out = {}
    for model, d in draws.groupby("model"):
        sc = scalers[scalers.model == model].sort_values("position")
        Z = np.column_stack([(X[f].to_numpy() - c) / s for f, c, s in zip(sc.feature, sc.center, sc.scale)])
        beta = np.stack(d["beta"].to_numpy())
        mu = d["alpha"].to_numpy()[None, :] + Z @ beta.T
        out[model] = (mu, d["sigma"].to_numpy())
    return out


def reliability(mu: np.ndarray, sigma: np.ndarray, threshold: float) -> np.ndarray:
    return phi_cdf((mu - threshold) / sigma[None, :]).mean(axis=1)


def mixture_cdf(mu: np.ndarray, sigma: np.ndarray, values: np.ndarray) -> np.ndarray:
    return phi_cdf((values[:, None] - mu) / sigma[None, :]).mean(axis=1)


def tolerance(R: np.ndarray) -> np.ndarray:
    return 4.0 * np.sqrt(R * (1.0 - R) / 1000.0) + 0.002
