"""Which mixes to test next, so that a saved model learns most about itself.

Each pick is the mix whose mean strength the model knows least, given that the picks before
it are tested. A result never makes another mix less certain. So one scan fetches the least
certain mixes, and picks come from these for as long as no other mix can beat them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcert.functions.features import FEATURES
from mixcert.operators.linear_moments import LinearMoments

POOL = 5_000  # mixes that one scan brings to the driver


def _variance(terms: list[Column], cov: np.ndarray) -> Column:
    total = F.lit(0.0)
    for j, a in enumerate(terms):
        inner = F.lit(float(cov[j, j])) * a
        for k in range(j + 1, len(terms)):
            inner = inner + F.lit(2 * float(cov[j, k])) * terms[k]
        total = total + a * inner
    return total


def next_tests(rows: DataFrame, key: str, model: LinearMoments, picks: int, pool: int = POOL) -> list[tuple[int, int, float, float]]:
    """The picks in order: number from 1, key, the variance of the mix's mean at that time and before all picks.

    ``rows`` has the unique ``key`` and the features without nulls; it is scanned about once for all picks. Equal
    variances go by the smaller key."""
    terms = [F.lit(1.0)] + [(F.col(f) - F.lit(float(c))) / F.lit(float(s)) for f, c, s in zip(FEATURES, model.center, model.scale)]
    cov, chosen = model.cov.copy(), []
    variance = lambda a, c: np.einsum("ij,jk,ik->i", a, c, a)
    while len(chosen) < picks:
        left = rows.where(~F.col(key).isin([c[1] for c in chosen])) if chosen else rows
        best = left.select(key, *FEATURES, _variance(terms, cov).alias("_v")).orderBy(F.desc("_v"), key).limit(pool).toPandas()
        if best.empty:
            break
        # What was not fetched is at most this uncertain, now and later.
        others = best["_v"].iloc[-1] if len(best) == pool else -np.inf
        ids, fresh = best[key].to_numpy(), True
        a = np.column_stack([np.ones(len(best)), (best[FEATURES].to_numpy(float) - model.center) / model.scale])
        while len(chosen) < picks and len(ids):
            now = variance(a, cov)
            tied = np.flatnonzero(now >= now.max() - 1e-12 * abs(now.max()))
            top = tied[ids[tied].argmin()]
            if not fresh and now[top] <= others * (1 + 1e-9):
                break
            chosen.append((len(chosen) + 1, int(ids[top]), float(now[top]), float(variance(a[top : top + 1], model.cov)[0])))
            along = cov @ a[top]
            cov = cov - np.outer(along, along) / (model.noise + now[top])
            a, ids, fresh = np.delete(a, top, axis=0), np.delete(ids, top), False
    return chosen
