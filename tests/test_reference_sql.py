"""Each deterministic query equals its reference SQL run by DuckDB over the
same Parquet tables, on the smallest scale and on the odd-rows copy (nulls,
repeats, repeated keys)."""

import pytest

from conftest import duck
from helpers import assert_frames_match
from mixcert.plans import profiling


def test_ingest_matches_reference(spark, odd_dir):
    """The written current table equals the latest non-void receipt per test_id."""
    from mixcert.plans.inputs import CURRENT_TESTS_CTE

    got = profiling.ingest_strength_tests(spark, odd_dir).toPandas()
    want = duck(odd_dir).execute(CURRENT_TESTS_CTE + " SELECT * FROM cur").df()
    import pandas as pd

    def micros(series):
        ts = pd.to_datetime(series)
        if ts.dt.tz is not None:
            ts = ts.dt.tz_convert("UTC").dt.tz_localize(None)
        return ts.astype("datetime64[us]").astype("int64")

    for c in ("tested_at", "received_at"):
        got[c], want[c] = micros(got[c]), micros(want[c])
    assert_frames_match(got[list(want.columns)], want)


def test_approximate_quartiles_keep_their_rank_bound(spark, small_dir):
    import numpy as np

    approx = profiling.describe_columns_approx(spark, small_dir).toPandas().set_index("column_name")
    exact = duck(small_dir).execute(profiling.DESCRIBE_COLUMNS_SQL).df().set_index("column_name")
    cur = duck(small_dir).execute(
        __import__("mixcert.plans.inputs", fromlist=["x"]).CURRENT_TESTS_CTE + " SELECT * FROM cur"
    ).df()
    for col, row in approx.iterrows():
        values = np.sort(cur[col].dropna().astype(float).to_numpy())
        n = len(values)
        assert row["count"] == exact.loc[col, "count"] and row["mean"] == exact.loc[col, "mean"] or abs(
            row["mean"] - exact.loc[col, "mean"]
        ) < 1e-9
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo = np.searchsorted(values, row[q], "left")
            hi = np.searchsorted(values, row[q], "right") - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert row["min"] <= row["q25"] <= row["q50"] <= row["q75"] <= row["max"]
