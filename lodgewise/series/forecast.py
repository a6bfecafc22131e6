"""Per-series forecasting: ARIMA(1,1,1), seasonal ARIMA (1,1,1)(1,1,1,12),
additive Holt-Winters and a trend plus Fourier-seasonality regression.

The series are built with DataFrame jobs (deduplication, weekly or monthly
sums, calendar filling); each series is then fitted in one ``applyInPandas``
task.  A series is one floorplan's or community's history -- a few hundred
points at most, bounded by the calendar rather than by the data volume -- so
the per-task work is small and all series are fitted in parallel.

The ARMA likelihood is exact: a Kalman filter over the state-space form with
the stationary initial covariance, with the innovation variance concentrated
out, maximised by Nelder-Mead from several starts.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.functions import dates as D
from lodgewise.operators.fitting import groups_to_fit
from lodgewise.plans.inputs import latest_daily_leasing
from lodgewise.plans.leasing import community_daily_net
from lodgewise.series.weekly import monthly_community_series, series_interpolate

HORIZON_WEEKS = 12
HORIZON_MONTHS = 12
HORIZON_DAYS = 90
MIN_WEEKS = 20
SEASON_WEEKS = 52
Z_80 = 1.2815515655446004  # standard normal quantile for a central 80 % interval


# --------------------------------------------------------------------------- optimisation

def nelder_mead(f, x0: np.ndarray, step: float = 0.5, iters: int = 400, tol: float = 1e-10) -> tuple[np.ndarray, float]:
    """Minimise ``f`` from ``x0`` with the Nelder-Mead simplex method."""
    n = len(x0)
    pts = [np.asarray(x0, float)] + [np.asarray(x0, float) + step * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        centre = np.mean(pts[:-1], axis=0)
        refl = centre + (centre - pts[-1])
        fr = f(refl)
        if fr < vals[0]:
            exp = centre + 2 * (centre - pts[-1])
            fe = f(exp)
            pts[-1], vals[-1] = (exp, fe) if fe < fr else (refl, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = refl, fr
        else:
            con = centre + 0.5 * (pts[-1] - centre)
            fc = f(con)
            if fc < vals[-1]:
                pts[-1], vals[-1] = con, fc
            else:
                pts = [pts[0] + 0.5 * (p - pts[0]) for p in pts]
                vals = [f(p) for p in pts]
    best = int(np.argmin(vals))
    return pts[best], vals[best]


# --------------------------------------------------------------------------- ARMA likelihood

def _state_space(ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Transition matrix and disturbance loading of ARMA(p, q) in the form with
    state dimension max(p, q + 1)."""
    r = max(len(ar), len(ma) + 1)
    t = np.zeros((r, r))
    t[: len(ar), 0] = ar
    t[:-1, 1:] = np.eye(r - 1)
    rv = np.zeros(r)
    rv[0] = 1.0
    rv[1: len(ma) + 1] = ma
    return t, rv


def arma_filter(z: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Exact concentrated log-likelihood of a zero-mean ARMA series ``z``.

    Returns (log-likelihood, innovation variance, final filtered state, final
    filtered covariance) with the innovation variance set to 1 in the filter.
    """
    t, rv = _state_space(ar, ma)
    r = len(rv)
    rr = np.outer(rv, rv)
    # Stationary covariance: vec(P) = (I - T (x) T)^-1 vec(R R').
    p = np.linalg.solve(np.eye(r * r) - np.kron(t, t), rr.reshape(-1)).reshape(r, r)
    a = np.zeros(r)
    sum_log_f, sum_sq = 0.0, 0.0
    for obs in z:
        f = p[0, 0]
        if f <= 0:
            return -math.inf, math.nan, a, p
        v = obs - a[0]
        k = p[:, 0] / f
        a = a + k * v
        p = p - np.outer(k, p[0, :])
        sum_log_f += math.log(f)
        sum_sq += v * v / f
        a = t @ a
        p = t @ p @ t.T + rr
    n = len(z)
    sigma2 = sum_sq / n
    if sigma2 <= 0:
        return -math.inf, 0.0, a, p
    ll = -0.5 * n * (math.log(2 * math.pi) + 1 + math.log(sigma2)) - 0.5 * sum_log_f
    return ll, sigma2, a, p


def _arma_forecast(a_next: np.ndarray, ar: np.ndarray, ma: np.ndarray, steps: int) -> np.ndarray:
    """Conditional means of the next ``steps`` values from the predicted state."""
    t, _ = _state_space(ar, ma)
    out, a = [], a_next.copy()
    for _ in range(steps):
        out.append(a[0])
        a = t @ a
    return np.array(out)


def _squash(u: np.ndarray) -> np.ndarray:
    """Unconstrained values to coefficients in (-1, 1) (stationary and invertible)."""
    return np.tanh(u) * 0.999


def arma11_filter(z, phi: float, theta: float) -> tuple[float, float, float]:
    """The ARMA(1,1) case of ``arma_filter`` written out in scalars: the state
    is (z_t, theta * e_t) and after each update only the second component keeps
    uncertainty.  Returns (log-likelihood, innovation variance, one-step
    prediction of the next value)."""
    if abs(phi) >= 1:
        return -math.inf, math.nan, 0.0
    p00 = (1 + 2 * phi * theta + theta * theta) / (1 - phi * phi)
    p01, p11 = theta, theta * theta
    a0 = a1 = 0.0
    sum_log_f = sum_sq = 0.0
    for obs in z:
        f = p00
        if f <= 0:
            return -math.inf, math.nan, 0.0
        v = obs - a0
        k1 = p01 / f
        sum_log_f += math.log(f)
        sum_sq += v * v / f
        a1 = a1 + k1 * v
        a0 = phi * obs + a1
        rest = p11 - p01 * p01 / f
        a1 = 0.0
        p00, p01, p11 = rest + 1.0, theta, theta * theta
    n = len(z)
    sigma2 = sum_sq / n
    if sigma2 <= 0:
        return -math.inf, 0.0, a0
    return -0.5 * n * (math.log(2 * math.pi) + 1 + math.log(sigma2)) - 0.5 * sum_log_f, sigma2, a0


def fit_arima_111(y: np.ndarray) -> dict:
    """ARIMA(1,1,1) without constant by exact maximum likelihood on the first
    differences: a coarse grid over (phi, theta) picks the starts, Nelder-Mead
    refines them.  Keys phi, theta, sigma2, loglik, next (one-step prediction
    of the next difference)."""
    z = [float(v) for v in np.diff(np.asarray(y, float))]
    if not any(abs(v) > 1e-12 for v in z):
        return {"phi": 0.0, "theta": 0.0, "sigma2": 0.0, "loglik": math.nan, "next": 0.0}

    def nll(u):
        ll, *_ = arma11_filter(z, float(_squash(u[0])), float(_squash(u[1])))
        return -ll if np.isfinite(ll) else 1e300

    grid = np.linspace(-2.0, 2.0, 7)
    ranked = sorted((nll(np.array([a, b])), a, b) for a in grid for b in grid)
    best = min((nelder_mead(nll, np.array([a, b]), step=0.3) for _, a, b in ranked[:3]), key=lambda t: t[1])
    best = nelder_mead(nll, best[0], step=0.02)
    phi, theta = float(_squash(best[0][0])), float(_squash(best[0][1]))
    ll, sigma2, nxt = arma11_filter(z, phi, theta)
    return {"phi": phi, "theta": theta, "sigma2": sigma2, "loglik": ll, "next": nxt}


def arima_111_forecast(y: np.ndarray, steps: int = HORIZON_WEEKS) -> tuple[dict, np.ndarray]:
    """Fit and forecast: the h-step difference forecast is phi^(h-1) times the
    one-step prediction, added up from the last value."""
    fit = fit_arima_111(y)
    y = np.asarray(y, float)
    if not np.isfinite(fit["loglik"]):
        return fit, np.full(steps, y[-1])
    dz = fit["next"] * fit["phi"] ** np.arange(steps)
    return fit, y[-1] + np.cumsum(dz)


# --------------------------------------------------------------------------- seasonal ARIMA

def _seasonal_polys(phi, theta, sphi, stheta, s):
    """Expanded AR and MA coefficients of (1 - phi B)(1 - sphi B^s) and
    (1 + theta B)(1 + stheta B^s), in the sign convention of the filter."""
    ar = np.zeros(s + 1)
    ar[0], ar[s - 1], ar[s] = phi, sphi, -phi * sphi
    ma = np.zeros(s + 1)
    ma[0], ma[s - 1], ma[s] = theta, stheta, theta * stheta
    return ar, ma


def _arma11_autocovariance(phi: float, theta: float, lags: int) -> np.ndarray:
    """Autocovariances 0..lags of an ARMA(1,1) series with innovation variance 1."""
    out = np.full(lags + 1, phi)
    out[:2] = 1 + 2 * phi * theta + theta * theta, (1 + phi * theta) * (phi + theta)
    out[1:] = np.multiply.accumulate(out[1:])
    return out / (1 - phi * phi)


def seasonal_loglik(z: np.ndarray, phi: float, theta: float, sphi: float, stheta: float, s: int) -> float:
    """The log-likelihood of ``arma_filter`` for the seasonal model, from the covariance matrix of ``z``.

    The series is an ARMA(1,1) filter at lag 1 after one at lag s, so its
    autocovariance is the sum of the seasonal one times the regular one at every
    multiple of s.  Multiples beyond the lag are geometric series with a closed
    sum.  A monthly history is short: one small factorisation is far cheaper than
    a filter with s + 2 states."""
    n = len(z)
    h = np.arange(n)
    season = h // s
    regular = _arma11_autocovariance(phi, theta, n + s)
    seasonal = _arma11_autocovariance(sphi, stheta, (n - 1) // s + 1)
    rest = seasonal[1] / (1 - sphi * phi ** s)
    gamma = rest * (regular[h + s] + sphi ** season * regular[s * (season + 1) - h])
    for k in range((n - 1) // s + 1):
        gamma[s * k:] += seasonal[k] * regular[: n - s * k]
    try:
        root = np.linalg.cholesky(gamma[np.abs(h[:, None] - h)])
    except np.linalg.LinAlgError:
        return -math.inf
    e = np.linalg.solve(root, z)
    sigma2 = float(e @ e) / n
    if not sigma2 > 0:
        return -math.inf
    return -0.5 * n * (math.log(2 * math.pi) + 1 + math.log(sigma2)) - float(np.log(root.diagonal()).sum())


def sarima_forecast(y: np.ndarray, s: int = 12, steps: int = HORIZON_MONTHS) -> tuple[dict, np.ndarray]:
    """Seasonal ARIMA (1,1,1)(1,1,1,s) by exact likelihood on the regular and
    seasonal differences, forecast ``steps`` ahead and integrated back."""
    y = np.asarray(y, float)
    w = (y[s + 1:] - y[s:-1]) - (y[1:-s] - y[:-s - 1])
    fit = {"phi": 0.0, "theta": 0.0, "sphi": 0.0, "stheta": 0.0, "sigma2": 0.0, "loglik": math.nan}
    if len(w) >= 2 and not np.allclose(w, 0):
        def nll(u):
            ll = seasonal_loglik(w, *_squash(u).tolist(), s)
            return -ll if np.isfinite(ll) else 1e300
        starts = [np.zeros(4), np.array([0.5, -0.5, 0.3, -0.3]), np.array([-0.5, 0.5, -0.3, 0.3])]
        best = min((nelder_mead(nll, x) for x in starts), key=lambda t: t[1])
        phi, theta, sphi, stheta = (float(v) for v in _squash(best[0]))
        ar, ma = _seasonal_polys(phi, theta, sphi, stheta, s)
        ll, sigma2, a_next, _ = arma_filter(w, ar, ma)
        fit = {"phi": phi, "theta": theta, "sphi": sphi, "stheta": stheta, "sigma2": sigma2, "loglik": ll}
        dw = _arma_forecast(a_next, ar, ma, steps)
    else:
        dw = np.zeros(steps)
    ext = list(y)
    for h in range(steps):
        n = len(ext)
        ext.append(dw[h] + ext[n - 1] + ext[n - s] - ext[n - s - 1])
    return fit, np.array(ext[len(y):])


# --------------------------------------------------------------------------- Holt-Winters

def _hw_run(y: np.ndarray, alpha: float, beta: float, gamma: float, m: int):
    # Start values: trend from the two first seasons' means, level at the end
    # of the first season, seasonal indices from the detrended first season.
    first = y[:m].mean()
    trend = (y[m: 2 * m].mean() - first) / m
    level = first + trend * (m - 1) / 2
    season = list(y[:m] - (first + trend * (np.arange(m) - (m - 1) / 2)))
    sse = 0.0
    for i in range(m, len(y)):
        s = season[i - m]
        err = y[i] - (level + trend + s)
        sse += err * err
        new_level = alpha * (y[i] - s) + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        season.append(gamma * (y[i] - new_level) + (1 - gamma) * s)
        level = new_level
    return sse, level, trend, season


def holt_winters(y: np.ndarray, m: int = SEASON_WEEKS, steps: int = HORIZON_WEEKS) -> tuple[dict, np.ndarray]:
    """Additive Holt-Winters with period ``m``: smoothing weights in (0, 1)
    chosen by least squares of the one-step errors after the first season."""
    y = np.asarray(y, float)

    def sse(u):
        a, b, g = 1 / (1 + np.exp(-u))
        return _hw_run(y, a, b, g, m)[0]

    # The error has several valleys: the best points of a coarse grid are starts too.
    grid = sorted((np.array(u) for u in itertools.product((-5.0, -2.0, 0.0, 2.0, 5.0), repeat=3)), key=sse)[:4]
    best = min((nelder_mead(sse, x) for x in (np.array([0.0, -2.0, -2.0]), np.array([-1.0, -3.0, 0.0]), *grid)),
               key=lambda t: t[1])
    a, b, g = (float(v) for v in 1 / (1 + np.exp(-best[0])))
    err, level, trend, season = _hw_run(y, a, b, g, m)
    n = len(y)
    fc = np.array([level + h * trend + season[n - m + (h - 1) % m] for h in range(1, steps + 1)])
    return {"alpha": a, "beta": b, "gamma": g, "sse": err}, fc


# --------------------------------------------------------------------------- trend + Fourier seasonality

def fourier_design(t: np.ndarray, yearly: int = 10, weekly: int = 3) -> np.ndarray:
    cols = [np.ones_like(t), t / 365.25]
    for k in range(1, yearly + 1):
        cols += [np.sin(2 * np.pi * k * t / 365.25), np.cos(2 * np.pi * k * t / 365.25)]
    for k in range(1, weekly + 1):
        cols += [np.sin(2 * np.pi * k * t / 7), np.cos(2 * np.pi * k * t / 7)]
    return np.column_stack(cols)


def trend_season(t: np.ndarray, y: np.ndarray, future_t: np.ndarray) -> tuple[np.ndarray, float]:
    """Least-squares fit of a linear trend with yearly (order 10) and weekly
    (order 3) Fourier terms; forecast at ``future_t`` and residual sd."""
    x = fourier_design(t)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    dof = max(len(y) - x.shape[1], 1)
    return fourier_design(future_t) @ beta, float(math.sqrt((resid @ resid) / dof))


# --------------------------------------------------------------------------- Spark jobs

def _mondays_after(last, steps: int) -> list:
    return [pd.Timestamp(last).date() + dt.timedelta(days=7 * h) for h in range(1, steps + 1)]


def _arima_group(pdf: pd.DataFrame) -> pd.DataFrame:
    # A series with no known value stays null after filling; it has nothing to fit.
    pdf = pdf.dropna(subset=["y"]).sort_values("week_begin")
    if len(pdf) < MIN_WEEKS:
        return pd.DataFrame({"floorplan_skey": [], "week_begin": [], "forecast": []})
    _, fc = arima_111_forecast(pdf.y.to_numpy(float), HORIZON_WEEKS)
    return pd.DataFrame({"floorplan_skey": pdf.floorplan_skey.iloc[0],
                         "week_begin": _mondays_after(pdf.week_begin.iloc[-1], HORIZON_WEEKS), "forecast": fc})


def arima_forecast(spark: SparkSession, root: str) -> DataFrame:
    """12-week ARIMA(1,1,1) forecasts of every floorplan's weekly lease series
    (filled weekly series, floorplans with at least 20 weeks)."""
    s = series_interpolate(spark, root)
    return groups_to_fit(s, "floorplan_skey").applyInPandas(
        _arima_group, "floorplan_skey bigint, week_begin date, forecast double")


def _sarima_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month_start")
    if len(pdf) < 12 + 2:
        return pd.DataFrame({"community_skey": [], "month_start": [], "forecast": [], "loglik": []})
    fit, fc = sarima_forecast(pdf.y.to_numpy(float), 12, HORIZON_MONTHS)
    last = pd.Timestamp(pdf.month_start.iloc[-1])
    months = [(last + pd.DateOffset(months=h)).date() for h in range(1, HORIZON_MONTHS + 1)]
    return pd.DataFrame({"community_skey": pdf.community_skey.iloc[0], "month_start": months, "forecast": fc,
                         "loglik": fit["loglik"]})


def seasonal_arima_forecast(spark: SparkSession, root: str) -> DataFrame:
    """12-month seasonal ARIMA (1,1,1)(1,1,1,12) forecasts of each community's
    monthly approved leases, with the fit's log-likelihood."""
    m = monthly_community_series(spark, root, None, None)
    return groups_to_fit(m, "community_skey").applyInPandas(
        _sarima_group, "community_skey bigint, month_start date, forecast double, loglik double")


def _hw_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["y"]).sort_values("week_begin")
    if len(pdf) < 2 * SEASON_WEEKS:
        return pd.DataFrame({"floorplan_skey": [], "week_begin": [], "forecast": [], "alpha": [], "beta": [],
                             "gamma": []})
    fit, fc = holt_winters(pdf.y.to_numpy(float), SEASON_WEEKS, HORIZON_WEEKS)
    return pd.DataFrame({"floorplan_skey": pdf.floorplan_skey.iloc[0],
                         "week_begin": _mondays_after(pdf.week_begin.iloc[-1], HORIZON_WEEKS), "forecast": fc,
                         "alpha": fit["alpha"], "beta": fit["beta"], "gamma": fit["gamma"]})


def holt_winters_forecast(spark: SparkSession, root: str) -> DataFrame:
    """12-week additive Holt-Winters (period 52) forecasts of every floorplan
    with at least two seasons of weekly leases, with the smoothing weights."""
    s = series_interpolate(spark, root)
    return groups_to_fit(s, "floorplan_skey").applyInPandas(
        _hw_group, "floorplan_skey bigint, week_begin date, forecast double, alpha double, beta double, "
                   "gamma double")


def _monthly_hw_group(pdf: pd.DataFrame) -> pd.DataFrame:
    y = pdf.set_index(pd.to_datetime(pdf.month_start)).y.sort_index().asfreq("MS", fill_value=0)
    if len(y) < 2 * 12:
        return pd.DataFrame({"community_skey": [], "month_start": [], "forecast": [], "alpha": [], "beta": [],
                             "gamma": [], "sse": []})
    fit, fc = holt_winters(y.to_numpy(float), 12, HORIZON_MONTHS)
    months = [(y.index[-1] + pd.DateOffset(months=h)).date() for h in range(1, HORIZON_MONTHS + 1)]
    return pd.DataFrame({"community_skey": pdf.community_skey.iloc[0], "month_start": months, "forecast": fc, **fit})


def monthly_holt_winters(spark: SparkSession, root: str) -> DataFrame:
    """12-month additive Holt-Winters (period 12) forecasts of the monthly approved
    leases of every community with at least two years of months, with the
    smoothing weights and the squared error of the fit."""
    daily = latest_daily_leasing(spark, root, ["community_skey", "approved_leases"])
    monthly = (daily.groupBy("community_skey", D.month_start("snapshot_date").alias("month_start"))
                    .agg(F.sum("approved_leases").alias("y")))
    return groups_to_fit(monthly, "community_skey").applyInPandas(
        _monthly_hw_group, "community_skey bigint, month_start date, forecast double, alpha double, beta double, "
                           "gamma double, sse double")


def _trend_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    dates = pd.to_datetime(pdf.date)
    origin = dates.iloc[0]
    t = (dates - origin).dt.days.to_numpy(float)
    last = dates.iloc[-1]
    future = [last + pd.Timedelta(days=h) for h in range(1, HORIZON_DAYS + 1)]
    ft = np.array([(d - origin).days for d in future], float)
    fc, sd = trend_season(t, pdf.net.to_numpy(float), ft)
    return pd.DataFrame({"community_skey": pdf.community_skey.iloc[0], "date": [d.date() for d in future],
                         "forecast": fc, "lower_80": fc - Z_80 * sd, "upper_80": fc + Z_80 * sd})


def trend_season_forecast(spark: SparkSession, root: str) -> DataFrame:
    """90-day forecasts of each community's daily net preleased beds from a
    linear trend with yearly and weekly Fourier seasonality, with central 80 %
    intervals from the residual spread."""
    net = community_daily_net(spark, root).filter(F.col("net").isNotNull())
    return groups_to_fit(net, "community_skey").applyInPandas(
        _trend_group, "community_skey bigint, date date, forecast double, lower_80 double, upper_80 double")
