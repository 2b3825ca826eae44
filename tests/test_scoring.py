"""Scoring and certification against the exact predictive mixture over all
posterior draws (computed directly in NumPy)."""

import os

import numpy as np
import pandas as pd
import pytest

import exact_mixture as ex
from mixcert.operators import decision
from mixcert.plans import certification, validation


@pytest.fixture(scope="module")
def exact(small_dir):
    cands = ex.candidates(small_dir)
    return cands, ex.draw_means(small_dir, cands)


def _by_id(cands: pd.DataFrame, values: np.ndarray) -> pd.Series:
    return pd.Series(values, index=cands["candidate_id"].to_numpy())


def test_certify_candidates_uses_every_draw(spark, small_dir, exact):
    cands, means = exact
    got = certification.decisions_frame(spark, small_dir).toPandas()
    complete = cands[ex.AMOUNTS + ["age"]].notna().all(axis=1).to_numpy()
    assert len(got) == 2 * len(cands)
    for model, (mu, sigma) in means.items():
        g = got[got.model == model].set_index("candidate_id")
        R = _by_id(cands, ex.reliability(mu, sigma, 35.0))
        mean = _by_id(cands, mu.mean(axis=1))
        std = _by_id(cands, np.sqrt(mu.var(axis=1) + np.mean(sigma**2)))
        ok_ids = cands["candidate_id"][complete].to_numpy()
        bad_ids = cands["candidate_id"][~complete].to_numpy()
        r = g.loc[ok_ids]
        assert np.all(np.abs(r.reliability_prob - R[ok_ids]) <= 1e-6)
        clear = np.abs(R[ok_ids] - 0.95) > 1e-6
        assert (r.approved[clear] == (R[ok_ids][clear] >= 0.95)).all()
        np.testing.assert_allclose(r.expected_strength, mean[ok_ids], rtol=1e-9)
        np.testing.assert_allclose(r.strength_std, std[ok_ids], rtol=1e-9)
        if len(bad_ids):
            b = g.loc[bad_ids]
            assert b.reliability_prob.isna().all() and b.cost.isna().all() and (~b.approved).all()


def test_certify_candidates_approves_and_rejects(spark, small_dir):
    got = certification.decisions_frame(spark, small_dir).toPandas()
    assert got.approved.any() and (~got.approved).any()


def test_cost_matches_fixed_prices(spark, small_dir, exact):
    # Worked example: cement 266, slag 114, ash 0, water 228,
    # no superplasticizer, aggregates 932 and 670 cost 405.38.
    cost = 266 * 1.0 + 114 * 0.5 + 0 * 0.3 + 228 * 0.01 + 0 * 5.0 + 932 * 0.05 + 670 * 0.05
    assert cost == pytest.approx(405.38)
    cands, _ = exact
    got = certification.decisions_frame(spark, small_dir).toPandas()
    g = got[got.model == "blr_hier"].set_index("candidate_id")
    c = cands.set_index("candidate_id")
    want = (
        c.cement * 1.0 + c.blast_furnace_slag * 0.5 + c.fly_ash * 0.3 + c.water * 0.01
        + c.superplasticizer * 5.0 + c.coarse_aggregate * 0.05 + c.fine_aggregate * 0.05
    )
    ok = c[ex.AMOUNTS + ["age"]].notna().all(axis=1)
    np.testing.assert_allclose(g.cost[ok[ok].index], want[ok], rtol=1e-12)


def test_predictive_summary_quantiles(spark, small_dir, exact):
    cands, means = exact
    got = validation.predictive_summary(spark, small_dir).toPandas()
    levels = {"q025": 0.025, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q975": 0.975}
    ids = cands["candidate_id"].to_numpy()
    for model, (mu, sigma) in means.items():
        g = got[got.model == model].set_index("candidate_id")
        idx = np.flatnonzero(np.isin(ids, g.index.to_numpy()))
        sub_mu = mu[idx]
        g = g.loc[ids[idx]]
        qs = g[list(levels)].to_numpy()
        assert np.all(np.diff(qs, axis=1) >= 0)
        for name, p in levels.items():
            F = ex.mixture_cdf(sub_mu, sigma, g[name].to_numpy())
            assert np.all(np.abs(F - p) <= 0.015), (name, np.max(np.abs(F - p)))


def test_threshold_sweep_and_matrix(spark, small_dir, exact):
    cands, means = exact
    complete = cands[ex.AMOUNTS + ["age"]].notna().all(axis=1).to_numpy()
    sweep = certification.threshold_sweep(spark, small_dir).toPandas()
    assert len(sweep) == 9
    for _, row in sweep.iterrows():
        for model, col in (("blr_hier", "hier_approval_rate"), ("blr_flat", "flat_approval_rate")):
            mu, sigma = means[model]
            R = ex.reliability(mu[complete], sigma, row.s_min)
            e = ex.tolerance(R)
            lo = np.mean(R - e >= row.p_target)
            hi = np.mean(R + e >= row.p_target)
            assert lo - 1e-12 <= row[col] <= hi + 1e-12
    matrix = certification.threshold_matrix(spark, small_dir).toPandas()
    for _, r in matrix.iterrows():
        assert r.s30 >= r.s35 >= r.s40
    for model in ("blr_hier", "blr_flat"):
        m = matrix[matrix.model == model].sort_values("p_target")
        assert (np.diff(m[["s30", "s35", "s40"]].to_numpy(), axis=0) <= 1e-12).all()


def test_input_sensitivity_against_direct_rescoring(spark, small_dir, exact):
    cands, _ = exact
    complete = cands[ex.AMOUNTS + ["age"]].notna().all(axis=1)
    base_rows = cands[complete].reset_index(drop=True)
    base = ex.draw_means(small_dir, base_rows)
    got = certification.input_sensitivity(spark, small_dir).toPandas()
    assert len(got) == 2 * 14
    for ing in ex.AMOUNTS:
        for direction, factor in (("increase", 1.05), ("decrease", 0.95)):
            moved = base_rows.copy()
            moved[ing] = moved[ing] * factor
            pert = ex.draw_means(small_dir, moved)
            for model in ("blr_hier", "blr_flat"):
                change = ex.reliability(*pert[model], 35.0) - ex.reliability(*base[model], 35.0)
                row = got[(got.model == model) & (got.ingredient == ing) & (got.direction == direction)].iloc[0]
                assert row.mean_change == pytest.approx(change.mean(), abs=0.01)
                assert row.std_change == pytest.approx(change.std(), abs=0.02)
                assert row.max_change == pytest.approx(change.max(), abs=0.05)
                assert row.min_change == pytest.approx(change.min(), abs=0.05)
    sm = certification.sensitivity_matrix(spark, small_dir).toPandas()
    assert len(sm) == 14


def test_interval_calibration_against_exact_pit(spark, small_dir):
    got = validation.interval_calibration(spark, small_dir).toPandas()
    lab = validation.scored_labelled(spark, small_dir).select("test_id").distinct().toPandas()
    tests = pd.read_parquet(f"{small_dir}/strength_tests.parquet")
    latest = tests.sort_values("received_at").groupby("test_id").tail(1)
    rows = latest[latest.test_id.isin(lab.test_id)].reset_index(drop=True)
    means = ex.draw_means(small_dir, rows)
    y = rows["compressive_strength"].to_numpy()
    for model, (mu, sigma) in means.items():
        u = ex.mixture_cdf(mu, sigma, y)
        for _, r in got[got.model == model].iterrows():
            L = r.level
            want = np.mean((u >= (1 - L) / 2) & (u <= (1 + L) / 2))
            assert r.observed == pytest.approx(want, abs=0.02)
            assert r.level_label == f"{round(100 * L)}%"


def test_predictive_bands_order_and_band_ends(spark, small_dir):
    got = validation.predictive_bands(spark, small_dir).toPandas()
    tests = pd.read_parquet(f"{small_dir}/strength_tests.parquet")
    latest = tests.sort_values("received_at").groupby("test_id").tail(1)
    for model, g in got.groupby("model"):
        g = g.sort_values("idx")
        assert g.idx.tolist() == list(range(len(g)))
        order = g.sort_values(["y_true", "test_id"]).test_id.tolist()
        assert order == g.test_id.tolist()
    rows = latest[latest.test_id.isin(got.test_id)].reset_index(drop=True)
    means = ex.draw_means(small_dir, rows)
    for model, (mu, sigma) in means.items():
        g = got[got.model == model].set_index("test_id").loc[rows.test_id]
        for col, p in (("lo95", 0.025), ("lo50", 0.25), ("hi50", 0.75), ("hi95", 0.975)):
            F = ex.mixture_cdf(mu, sigma, g[col].to_numpy())
            assert np.all(np.abs(F - p) <= 0.015), col
        np.testing.assert_allclose(g.pred_mean, mu.mean(axis=1), rtol=1e-9)


def test_cost_frontier_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "ab"[i % 3 > 0], float(rng.integers(8)), float(rng.integers(8))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, plant string, cost double, lower_bound double")
    got = {r["id"] for r in decision.cost_frontier(df, "plant", "id", 4).collect()}
    beats = lambda o, r: o[1] == r[1] and o[2] <= r[2] and o[3] >= r[3] and o[2:] != r[2:]
    assert got == {r[0] for r in rows if not any(beats(o, r) for o in rows)}
