import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from lodgewise.series import forecast as FC


def arma11_gamma(phi, theta, n):
    g0 = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    return np.array([g0] + [g1 * phi ** (k - 1) for k in range(1, n)])


def dense_loglik(z, phi, theta):
    """Exact Gaussian log-likelihood from the full covariance matrix, variance concentrated out."""
    n = len(z)
    g = arma11_gamma(phi, theta, n)
    cov = g[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    sign, logdet = np.linalg.slogdet(cov)
    q = z @ np.linalg.solve(cov, z)
    s2 = q / n
    return -0.5 * n * (math.log(2 * math.pi) + 1 + math.log(s2)) - 0.5 * logdet


def simulate(phi, theta, n, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 50)
    z = np.zeros(n + 50)
    for t in range(1, n + 50):
        z[t] = phi * z[t - 1] + e[t] + theta * e[t - 1]
    return z[50:]


@pytest.mark.parametrize("phi,theta", [(0.5, 0.3), (-0.4, 0.6), (0.8, -0.5), (0.0, 0.0)])
def test_scalar_filter_matches_dense_and_general(phi, theta):
    z = simulate(0.3, 0.2, 60, 1)
    ll, _, _ = FC.arma11_filter(list(z), phi, theta)
    assert math.isclose(ll, dense_loglik(z, phi, theta), rel_tol=1e-9)
    ll2, *_ = FC.arma_filter(z, np.array([phi]), np.array([theta]))
    assert math.isclose(ll, ll2, rel_tol=1e-9)


@pytest.mark.parametrize("seed", [3, 4])
def test_arima_fit_is_the_maximum(seed):
    y = np.cumsum(simulate(0.6, -0.3, 80, seed)) + 20
    fit = FC.fit_arima_111(y)
    z = np.diff(y)
    grid = np.linspace(-0.98, 0.98, 50)
    best = max(dense_loglik(z, a, b) for a in grid for b in grid)
    assert fit["loglik"] >= best - 1e-3 * abs(best)


def test_arima_forecast_is_conditional_mean():
    y = np.cumsum(simulate(0.5, 0.4, 50, 9)) + 5
    fit, fc = FC.arima_111_forecast(y, 12)
    z = np.diff(y)
    n, phi, theta = len(z), fit["phi"], fit["theta"]
    g = arma11_gamma(phi, theta, n + 12)
    cov = g[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    w = np.linalg.solve(cov, z)
    dz = [g[np.abs(n - 1 + h - np.arange(n))] @ w for h in range(1, 13)]
    assert np.allclose(fc, y[-1] + np.cumsum(dz), atol=1e-8)


@pytest.mark.parametrize("n", [1, 11, 40])
@pytest.mark.parametrize("coefficients", [(0.5, 0.3, -0.4, 0.6), (-0.9, 0.2, 0.95, -0.7), (0.0, 0.0, 0.0, 0.0)])
def test_seasonal_likelihood_is_that_of_the_filter(n, coefficients):
    z = simulate(0.3, 0.2, n, 5)
    ll, *_ = FC.arma_filter(z, *FC._seasonal_polys(*coefficients, 12))
    assert math.isclose(FC.seasonal_loglik(z, *coefficients, 12), ll, rel_tol=1e-8, abs_tol=1e-8)


def test_seasonal_fit_filters_the_series_once(monkeypatch):
    runs = []
    whole = FC.arma_filter
    monkeypatch.setattr(FC, "arma_filter", lambda *a: runs.append(1) or whole(*a))
    y = np.cumsum(simulate(0.4, 0.2, 30, 8)) + 10
    fit, fc = FC.sarima_forecast(y, 12, 12)
    assert len(runs) == 1 and np.isfinite(fit["loglik"]) and np.isfinite(fc).all()


def test_sarima_continues_exact_seasonal_trend():
    season = np.array([3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8], float)
    t = np.arange(36)
    y = 10 + 0.5 * t + season[t % 12]
    _, fc = FC.sarima_forecast(y, 12, 12)
    ft = np.arange(36, 48)
    assert np.allclose(fc, 10 + 0.5 * ft + season[ft % 12])


def test_holt_winters_on_exact_pattern():
    t = np.arange(104)
    pattern = np.sin(2 * np.pi * t / 52) * 5
    y = 50 + 0.1 * t + pattern
    fit, fc = FC.holt_winters(y, 52, 12)
    ft = np.arange(104, 116)
    assert np.allclose(fc, 50 + 0.1 * ft + np.sin(2 * np.pi * ft / 52) * 5, atol=0.5)
    assert fit["sse"] < 1e-2 * len(y)


def test_trend_season_recovers_exact_model():
    t = np.arange(400, dtype=float)
    y = 3 + 0.02 * t + 4 * np.sin(2 * np.pi * t / 365.25) + np.cos(2 * np.pi * 2 * t / 7)
    ft = np.arange(400, 490, dtype=float)
    fc, sd = FC.trend_season(t, y, ft)
    assert np.allclose(fc, 3 + 0.02 * ft + 4 * np.sin(2 * np.pi * ft / 365.25) + np.cos(2 * np.pi * 2 * ft / 7))
    assert sd < 1e-8


def test_other_forecast_jobs_shapes(spark, tiny):
    s = FC.seasonal_arima_forecast(spark, tiny).toPandas()
    assert (s.groupby("community_skey").size() == 12).all()
    h = FC.holt_winters_forecast(spark, tiny).toPandas()
    assert (h.groupby("floorplan_skey").size() == 12).all()
    assert h[["alpha", "beta", "gamma"]].apply(lambda c: c.between(0, 1)).all().all()
    t = FC.trend_season_forecast(spark, tiny).toPandas()
    assert (t.groupby("community_skey").size() == 90).all()
    assert (t.lower_80 <= t.forecast).all() and (t.forecast <= t.upper_80).all()
