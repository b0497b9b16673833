"""Damped local trend forecasts around a global trend, with sign-constrained regressors.

For a short daily series (one ``applyInPandas`` group):

    yhat[t] = g[t] + r[t] + l[t-1] + d*b[t-1]
    l[t]    = l[t-1] + d*b[t-1] + p*e[t]
    b[t]    = d*b[t-1] + p*q*e[t]

with ``e = y - yhat``, global trend ``g = g0 + g1*t`` (linear) or
``g0 + g1*ln(1+t)`` (loglinear), regression ``r = x @ beta`` and damping d.
For fixed smoothing (p, q) the one-step errors are linear in (g0, g1, beta),
so each grid point is a small ridge least-squares problem; regressor
coefficients are held non-negative by solving over the subsets of active
constraints. This is a Gaussian point fit; the bounds use the usual
exponential-smoothing variance growth of h-step errors.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

LEVEL_GRID = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
SLOPE_GRID = (0.01, 0.05, 0.1, 0.3, 0.5)
DAMPING = 0.8
RIDGE = 1e-3
Z90 = 1.6448536269514722


def trend_basis(t: np.ndarray, kind: str) -> np.ndarray:
    g1 = t if kind == "linear" else np.log1p(t)
    return np.column_stack([np.ones_like(t, dtype=float), g1.astype(float)])


def smooth_errors(u: np.ndarray, p: float, q: float, d: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs the recursion on each column of u; returns one-step errors and final level and slope."""
    e = np.zeros_like(u)
    level = np.zeros(u.shape[1])
    slope = np.zeros(u.shape[1])
    for i in range(u.shape[0]):
        e[i] = u[i] - level - d * slope
        level = level + d * slope + p * e[i]
        slope = d * slope + p * q * e[i]
    return e, level, slope


def constrained_ridge(a: np.ndarray, b: np.ndarray, nonneg: list[int], ridge: float) -> np.ndarray:
    """min |a x - b|^2 + ridge |x|^2 subject to x[j] >= 0 for j in nonneg (exact for few constraints)."""
    k = a.shape[1]
    best, best_sse = np.zeros(k), np.inf
    for r in range(len(nonneg) + 1):
        for fixed in itertools.combinations(nonneg, r):
            free = [j for j in range(k) if j not in fixed]
            x = np.zeros(k)
            if free:
                af = a[:, free]
                x[free] = np.linalg.solve(af.T @ af + ridge * np.eye(len(free)), af.T @ b)
            if any(x[j] < -1e-12 for j in nonneg):
                continue
            sse = float(np.sum((a @ x - b) ** 2) + ridge * np.sum(x ** 2))
            if sse < best_sse:
                best, best_sse = x, sse
    return best


@dataclass
class Fit:
    kind: str
    p: float
    q: float
    d: float
    coef: np.ndarray
    cov: np.ndarray
    sigma: float
    level: float
    slope: float
    n: int
    sse: float
    fitted: np.ndarray
    trend_part: np.ndarray
    reg_part: np.ndarray

    @property
    def n_params(self) -> int:
        return len(self.coef) + 3

    @property
    def loglik(self) -> float:
        s2 = max(self.sse / max(self.n, 1), 1e-12)
        return -0.5 * self.n * (np.log(2 * np.pi * s2) + 1)

    @property
    def bic(self) -> float:
        return self.n_params * np.log(self.n) - 2 * self.loglik


def fit_dlt(y: np.ndarray, t: np.ndarray, x: np.ndarray, kind: str, d: float = DAMPING,
            ridge: float = RIDGE) -> Fit:
    """Fits the model to standardized y on rows with a value; x columns are constrained >= 0."""
    basis = np.column_stack([trend_basis(t, kind), x]) if x.size else trend_basis(t, kind)
    nonneg = list(range(2, basis.shape[1]))
    cols = np.column_stack([y, basis])
    best = None
    for p, q in itertools.product(LEVEL_GRID, SLOPE_GRID):
        e, _, _ = smooth_errors(cols, p, q, d)
        coef = constrained_ridge(e[:, 1:], e[:, 0], nonneg, ridge)
        resid = e[:, 0] - e[:, 1:] @ coef
        sse = float(resid @ resid)
        if best is None or sse < best[0]:
            best = (sse, p, q, coef, e)
    sse, p, q, coef, e = best
    u = y - basis @ coef
    e_final, level, slope = smooth_errors(u[:, None], p, q, d)
    n = len(y)
    dof = max(n - len(coef) - 2, 1)
    sigma = float(np.sqrt(sse / dof))
    a = e[:, 1:]
    cov = np.linalg.pinv(a.T @ a + ridge * np.eye(a.shape[1])) * sigma ** 2
    fitted = y - e_final[:, 0]
    reg_part = x @ coef[2:] if x.size else np.zeros(n)
    return Fit(kind, p, q, d, coef, cov, sigma, float(level[0]), float(slope[0]), n, sse, fitted,
               fitted - reg_part, reg_part)


def forecast(fit: Fit, t_future: np.ndarray, x_future: np.ndarray) -> tuple[np.ndarray, ...]:
    """h-step predictions after the last fitted day, their sd, trend part and regression part."""
    h = np.arange(1, len(t_future) + 1)
    damp = np.cumsum(fit.d ** h)
    g = trend_basis(t_future, fit.kind) @ fit.coef[:2]
    r = x_future @ fit.coef[2:] if x_future.size else np.zeros(len(t_future))
    trend_part = g + fit.level + damp * fit.slope
    pred = trend_part + r
    growth = np.concatenate([[0.0], np.cumsum((fit.p + fit.p * fit.q * damp[:-1]) ** 2)]) if len(h) else h
    sd = fit.sigma * np.sqrt(1.0 + growth)
    return pred, sd, trend_part, r
