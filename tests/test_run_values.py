"""Values of drawn, decided and written tables against direct computation."""

import math

import numpy as np
import pandas as pd
import pytest

import exact_mixture as ex
from mixcert.plans import certification, inputs, validation


@pytest.fixture(scope="module")
def exact(small_dir):
    """Reliability of every complete candidate under each saved model."""
    rows = ex.candidates(small_dir).dropna(subset=[*ex.AMOUNTS, "age"])
    return rows, {m: (mu, sigma, ex.reliability(mu, sigma, 35.0)) for m, (mu, sigma) in ex.draw_means(small_dir, rows).items()}


def test_thinned_draws_are_distinct_saved_draws(spark, small_dir):
    saved = spark.read.parquet(f"{small_dir}/posterior_draws.parquet").toPandas().set_index(["model", "chain", "draw"])
    kept = validation.thin_draws(spark, small_dir).toPandas().set_index(["model", "chain", "draw"])
    assert kept.index.is_unique and (kept.groupby("model").size() == 1000).all()
    same = saved.loc[kept.index]
    assert (same.alpha == kept.alpha).all() and (same.sigma == kept.sigma).all()
    assert all(np.array_equal(a, b) for a, b in zip(same.beta, kept.beta))


def test_predictive_draws_are_means_plus_independent_noise(spark, small_dir, exact):
    rows, models = exact
    draws = validation.blr_predict(spark, small_dir).toPandas()
    kept = validation._candidate_scores(spark, small_dir, validation.N_KEEP)[1].toPandas()
    saved = spark.read.parquet(f"{small_dir}/posterior_draws.parquet").toPandas()
    for model, (mu, sigma, _) in models.items():
        place = {(r.chain, r.draw): i for i, r in enumerate(saved[saved.model == model].itertuples())}
        order = [place[r.chain, r.draw] for r in kept[kept.model == model].sort_values("draw_index").itertuples()]
        value = draws[draws.model == model].pivot(index="candidate_id", columns="draw_index", values="value").loc[rows.candidate_id].to_numpy()
        e = (value - mu[:, order]) / sigma[order]
        n = e.size
        assert abs(e.mean()) < 5 / math.sqrt(n) and abs(e.var() - 1) < 8 / math.sqrt(n) and abs((e**3).mean()) < 20 / math.sqrt(n)
        assert abs((e[:, 1:] * e[:, :-1]).mean()) < 5 / math.sqrt(n) and abs((e[1:] * e[:-1]).mean()) < 5 / math.sqrt(n)


def test_approvals_groups_and_histogram(spark, small_dir, exact):
    summary = certification.approval_summary(spark, small_dir).toPandas().set_index("model")
    parts = certification.decision_partition(spark, small_dir).toPandas()
    bins = certification.reliability_histogram(spark, small_dir).toPandas()
    for model, (_, _, r) in exact[1].items():
        s, own = summary.loc[model], parts[parts.model == model].set_index("candidate_id")
        assert (s.n_total, s.n_approved) == (len(r), (r >= 0.95).sum()) and s.approval_rate == pytest.approx((r >= 0.95).mean())
        assert s.mean_reliability == pytest.approx(r.mean(), abs=1e-6) and s.median_reliability == pytest.approx(np.median(r), abs=0.03)
        got = own.loc[exact[0].candidate_id]
        np.testing.assert_allclose(got.reliability_prob, r, atol=1e-6)
        assert (got.approved.to_numpy() == (r >= 0.95)).all()
        assert (got.group_count.to_numpy() == np.where(r >= 0.95, (r >= 0.95).sum(), (r < 0.95).sum())).all()
        b = bins[bins.model == model].sort_values("bin")
        want, edges = np.histogram(got.reliability_prob, 30)
        np.testing.assert_allclose(b.lower, edges[:-1], atol=1e-12)
        assert np.abs(b["count"].to_numpy() - want).sum() <= 2 and b["count"].sum() == len(r)


def test_predictive_check_densities(spark, small_dir):
    got = validation.ppc_histograms(spark, small_dir).toPandas()
    truth = inputs.labelled(spark, small_dir).toPandas()
    models = ex.draw_means(small_dir, truth)
    for (model, series), rows in got.groupby(["model", "series"]):
        r = rows.sort_values("bin")
        width = (r.upper - r.lower).to_numpy()
        middle = ((r.upper + r.lower) / 2).to_numpy()
        assert len(r) == 30 and (r.density * width).sum() == pytest.approx(1)
        mean, spread = (r.density * width * middle).sum(), 0.0
        if series == "observed":
            density, edges = np.histogram(truth.compressive_strength, 30, density=True)
            np.testing.assert_allclose(r.density, density, atol=2.1 / len(truth) / width[0])
        mu, sigma = models[model]
        center = truth.compressive_strength.mean() if series == "observed" else mu.mean()
        spread = math.sqrt(mu.var() + (sigma**2).mean())
        assert mean == pytest.approx(center, abs=width[0] / 2 + spread / 10)
