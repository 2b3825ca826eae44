"""Jobs around production and testing against plain loops over all rows."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mixcert.functions.features import AMOUNTS, FEATURES, feature_columns
from mixcert.operators import decision, drift, experiments
from mixcert.operators.linear_moments import linear_moments
from mixcert.plans import inputs
from mixcert.plans.validation import scored_labelled


def alarms_one_by_one(rows: pd.DataFrame) -> list[tuple]:
    """``rows`` has series, at, id and z."""
    found = []
    for series, part in rows.dropna().groupby("series"):
        high = low = n = 0
        for r in part.sort_values(["at", "id"]).itertuples():
            high, low, n = max(0, high + r.z - 0.5), max(0, low - r.z - 0.5), n + 1
            if max(high, low) > 5:
                found.append((series, r.id, "high" if high > 5 else "low", pytest.approx(max(high, low)), n))
                high = low = n = 0
    return sorted(found, key=lambda f: f[1])


@pytest.mark.parametrize("level", [0.0, 0.45, -1.5])
def test_alarms_of_series_cut_into_blocks(spark, level):
    # Made-up deviations: a busy series, a short one and one that drifts; some times are equal, some rows incomplete.
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"series": rng.choice(["a", "b", "c"], 3000, p=[0.9, 0.01, 0.09]), "at": rng.integers(0, 800, 3000), "id": np.arange(3000)})
    rows["z"] = rng.normal(level, 1.0, 3000)
    rows.loc[::97, "z"] = None
    got = drift.drift_alarms(spark.createDataFrame(rows).replace(float("nan"), None), "series", "at", "id", F.col("z")).collect()
    got = sorted(((r["series"], r["id"], r["direction"], r["statistic"], r["n_results"]) for r in got), key=lambda f: f[1])
    assert got == alarms_one_by_one(rows)


@pytest.mark.parametrize("pool", [5, 5000])
def test_next_tests_match_a_full_search_per_pick(spark, small_dir, pool):
    draws, scalers = inputs.saved_model(spark, small_dir)
    rows = inputs.candidates(spark, small_dir).where(decision.complete_features() & (F.col("cement") > 0))
    rows = rows.select("candidate_id", *[c.alias(f) for f, c in feature_columns().items()]).cache()
    all_rows = rows.toPandas().sort_values("candidate_id")
    for model in linear_moments(draws, scalers).values():
        a = np.column_stack([np.ones(len(all_rows)), (all_rows[FEATURES].to_numpy() - model.center) / model.scale])
        cov, open_rows, want = model.cov, np.ones(len(a), bool), []
        for pick in range(1, 13):
            v = np.where(open_rows, np.einsum("ij,jk,ik->i", a, cov, a), -1)
            top = v.argmax()
            want.append((pick, all_rows["candidate_id"].iloc[top], pytest.approx(v[top]), pytest.approx(a[top] @ model.cov @ a[top])))
            cov, open_rows[top] = cov - np.outer(cov @ a[top], cov @ a[top]) / (model.noise + v[top]), False
        assert experiments.next_tests(rows, "candidate_id", model, 12, pool) == want
