"""Model recovery on seeded synthetic series (no SQL form exists for the fits)."""

import numpy as np

from feedpulse.models.dlt import fit_dlt, forecast
from feedpulse.models.statespace import counterfactual


def test_counterfactual_recovers_planted_step():
    rng = np.random.default_rng(1)
    pre = 100 + 0.5 * np.arange(41) + rng.normal(0, 2, 41)
    post_base = 100 + 0.5 * np.arange(41, 48)
    none = np.zeros((41, 0))
    pred, sd, cum_sd, _ = counterfactual(pre, none, np.zeros((7, 0)), trend=True)
    assert np.all(pred - 1.96 * sd <= pred) and np.all(cum_sd[1:] >= cum_sd[:-1])
    stepped = post_base + 30
    effect = (stepped - pred).mean()
    half = 1.96 * cum_sd[-1] / 7
    assert effect - half > 0
    placebo = (post_base - pred).mean()
    assert placebo - half < 0 < placebo + half


def test_counterfactual_skips_missing_pre_values():
    pre = np.array([10.0, 11, np.nan, 12, 11, 10, 12, 11, 10, 11])
    pred, sd, _, _ = counterfactual(pre, np.zeros((10, 0)), np.zeros((3, 0)), trend=False)
    assert np.all(np.isfinite(pred)) and np.all(sd > 0)


def test_dlt_keeps_regressor_coefficients_non_negative():
    rng = np.random.default_rng(2)
    t = np.arange(70, dtype=float)
    x = rng.normal(size=(70, 2))
    y = 0.02 * t + 0.8 * x[:, 0] - 0.5 * x[:, 1] + rng.normal(0, 0.2, 70)
    fit = fit_dlt((y - y.mean()) / y.std(), t, x, "linear")
    assert np.all(fit.coef[2:] >= 0) and fit.coef[2] > 0.3
    pred, sd, trend, reg = forecast(fit, np.arange(70, 100, dtype=float), rng.normal(size=(30, 2)))
    assert np.allclose(pred, trend + reg) and np.all(np.diff(sd) >= 0)
