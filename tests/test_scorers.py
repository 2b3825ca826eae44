"""Changed recipes under linear models and Gaussian processes, rescored by hand."""

import math

import numpy as np
import pytest

from mixcert.functions.features import AMOUNTS, FEATURES
from mixcert.functions.normal import np_normal_cdf, np_normal_pdf
from mixcert.operators.draw_averages import DrawAverages
from mixcert.operators.shifts import ShiftSeries
from mixcert.plans import certification, inputs


def features(row, amount=None, factor=1.0):
    x = {a: row[a] * (factor if a == amount else 1.0) for a in AMOUNTS}
    binder = x["blast_furnace_slag"] + x["fly_ash"]
    x |= {"age": row["age"], "log_age": math.log(row["age"] + 1), "water_cement_ratio": x["water"] / (x["cement"] + 1e-10),
          "scm_fraction": binder / (x["cement"] + binder + 1e-10)}
    return np.array([x[f] for f in FEATURES], float)


@pytest.fixture(scope="module")
def recipes(spark, small_dir):
    rows = inputs.candidates(spark, small_dir).toPandas()
    return rows.dropna(subset=[*AMOUNTS, "age"]).to_dict("records")


def compare(found, reliability, recipes, tolerance):
    """Check every cell against the reliability of each recipe before and after the change."""
    base = np.array([reliability(features(r)) for r in recipes])
    for cell in found:
        factor = 1 + cell["perturbation_pct"] / 100
        change = np.array([reliability(features(r, cell["ingredient"], factor)) for r in recipes]) - base
        want = [change.mean(), change.std(), change.max(), change.min()]
        np.testing.assert_allclose([cell[f"{s}_change"] for s in ("mean", "std", "max", "min")], want, atol=tolerance)
        assert cell["direction"] == ("increase" if factor > 1 else "decrease")
    assert len(found) == 14


def test_linear_models_rescored_by_hand(spark, small_dir, recipes):
    draws, scalers = inputs.saved_model(spark, small_dir)
    d = draws.where("model = 'blr_flat'").toPandas()
    scale = {r["feature"]: r for r in scalers.where("model = 'blr_flat'").collect()}
    order = [scale[f]["position"] for f in FEATURES]
    beta, center, spread = np.stack(d.beta.to_numpy())[:, order], *np.array([(scale[f]["center"], scale[f]["scale"]) for f in FEATURES]).T

    def reliability(x):
        return np_normal_cdf((d.alpha.to_numpy() + beta @ ((x - center) / spread) - 35) / d.sigma.to_numpy()).mean()

    found = certification.input_sensitivity(spark, small_dir).where("model = 'blr_flat'").collect()
    compare(found, reliability, recipes, 1e-4)


def test_series_is_exact_to_its_tolerance():
    rng = np.random.default_rng(3)
    slopes, x = rng.normal(0.8, 0.3, (500, 4)), rng.normal(0, 2, (90, 500))
    changes = {"small": ([1], 0.1), "joint": ([0, 2, 3], 0.2), "large": ([3, 1], 4.0)}  # the last needs direct evaluation
    series = ShiftSeries(slopes, {name: f for name, (f, _) in changes.items()})
    change = {name: rng.normal(0, size, (90, len(f))) for name, (f, size) in changes.items()}
    found = series.averages(x, np_normal_cdf(x).mean(axis=1), change)
    for name, (f, _) in changes.items():
        np.testing.assert_allclose(found[name], np_normal_cdf(x + change[name] @ slopes[:, f].T).mean(axis=1), atol=2e-5)


def test_draw_averages_match_double_precision():
    rng = np.random.default_rng(4)
    alpha, beta, sigma = rng.normal(35, 0.3, 4000), rng.normal(0, 0.5, (4000, 3)), rng.normal(6, 0.1, 4000)
    z, value = rng.normal(0, 3, (50, 3)), rng.normal(35, 15, 50)
    z[0, 2] = 1e12  # a mix without cement
    draws = DrawAverages(alpha, beta, sigma)
    x = (value[:, None] - alpha - z @ beta.T) / sigma
    share, density = draws.below(z, value)
    np.testing.assert_allclose(share, np_normal_cdf(x).mean(axis=1), atol=1e-12)
    np.testing.assert_allclose(density, (np_normal_pdf(x) / sigma).mean(axis=1), atol=1e-12)
    features = {"small": [1], "joint": [0, 1]}
    change = {"small": rng.normal(0, 0.02, (50, 1)), "joint": rng.normal(0, 2, (50, 2))}
    found = draws.shifted(z, 35.0, ShiftSeries(draws.slopes, features), change)
    for name, f in features.items():
        moved = z.copy()
        moved[:, f] += change[name]
        np.testing.assert_allclose(found[name], np_normal_cdf((alpha + moved @ beta.T - 35) / sigma).mean(axis=1), atol=2e-5)


def test_few_nodes_stand_for_many_draws():
    rng = np.random.default_rng(8)
    for spread in (0.05, 0.3, 1.0):
        alpha, beta, sigma = rng.normal(38, spread, 3000), rng.normal(0, spread, (3000, 3)), rng.normal(6, 0.1, 3000)
        z, value = rng.normal(size=(500, 3)), rng.normal(38, 9, 500)
        z[0, 1] = 1e12  # a mix without cement: all draws are needed
        draws = DrawAverages(alpha, beta, sigma)
        known, _, _ = draws.nodes.below(draws.numbers(z, value))
        assert len(known) > 450 and known.min() == 1
        x = (value[:, None] - alpha - z @ beta.T) / sigma
        share, density = draws.below(z, value, by_nodes=True)
        np.testing.assert_allclose(share, np_normal_cdf(x).mean(axis=1), atol=1e-7)
        np.testing.assert_allclose(density, (np_normal_pdf(x) / sigma).mean(axis=1), atol=1e-6)


def test_draws_that_hardly_differ_are_averaged_by_their_moments():
    rng = np.random.default_rng(5)
    center = np.array([4.0, -2.0, 1.0])
    alpha, beta, sigma = rng.normal(38, 0.01, 2000), center + rng.normal(0, 0.01, (2000, 3)), rng.normal(6, 0.01, 2000)
    z, value = rng.normal(size=(300, 3)), rng.normal(38, 9, 300)
    z[:2] = [[1e12, 0, 0], [1e100, 0, 0]]  # mixes without cement: all draws are needed
    draws = DrawAverages(alpha, beta, sigma)
    known, _, _ = draws.moments.below(draws.numbers(z, value))
    assert len(known) > 290 and known.min() == 2
    x = (value[:, None] - alpha - z @ beta.T) / sigma
    share, density = draws.below(z, value)
    np.testing.assert_allclose(share, np_normal_cdf(x).mean(axis=1), atol=1e-8)
    np.testing.assert_allclose(density, (np_normal_pdf(x) / sigma).mean(axis=1), atol=1e-10)
    features = {"one": [1], "two": [0, 2]}
    change = {"one": rng.normal(0, 0.1, (300, 1)), "two": rng.normal(0, 0.3, (300, 2))}
    found = draws.shifted(z, 35.0, ShiftSeries(draws.slopes, features), change)
    for name, f in features.items():
        moved = z.copy()
        moved[:, f] += change[name]
        np.testing.assert_allclose(found[name], np_normal_cdf((alpha + moved @ beta.T - 35) / sigma).mean(axis=1), atol=2e-5)
