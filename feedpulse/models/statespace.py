"""Structural time-series counterfactuals (local level, local linear trend, static regression).

Runs on one short daily series inside a grouped ``applyInPandas`` task. The
pre-period is standardized by its own mean and standard deviation, a Kalman
filter gives the Gaussian likelihood, and the noise variances are chosen by
maximum likelihood over a fixed grid. The fitted filter then predicts the
post-period with the joint covariance of all post-day prediction errors,
so cumulative intervals account for their correlation.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

OBS_GRID = (0.01, 0.03, 0.1, 0.3, 1.0)
LEVEL_GRID = (0.0, 1e-4, 1e-3, 1e-2, 0.03, 0.1, 0.3)
SLOPE_GRID = (0.0, 1e-5, 1e-4, 1e-3, 1e-2)
DIFFUSE = 1e6


@dataclass
class Design:
    trend: bool
    n_reg: int

    @property
    def dim(self) -> int:
        return 1 + int(self.trend) + self.n_reg

    def transition(self) -> np.ndarray:
        t = np.eye(self.dim)
        if self.trend:
            t[0, 1] = 1.0
        return t

    def loading(self, x_row: np.ndarray) -> np.ndarray:
        z = np.zeros(self.dim)
        z[0] = 1.0
        if self.n_reg:
            z[1 + int(self.trend):] = x_row
        return z

    def noise(self, level: float, slope: float) -> np.ndarray:
        q = np.zeros((self.dim, self.dim))
        q[0, 0] = level
        if self.trend:
            q[1, 1] = slope
        return q


def kalman(y: np.ndarray, x: np.ndarray, design: Design, obs, level, slope):
    """Filters y for a batch of variance settings at once.

    ``obs``, ``level`` and ``slope`` are arrays of equal length G (one entry
    per setting). Returns the log-likelihoods (diffuse steps left out), final
    state means (G, d) and covariances (G, d, d).
    """
    obs, level, slope = (np.atleast_1d(np.asarray(v, dtype=float)) for v in (obs, level, slope))
    g, d = len(obs), design.dim
    t_mat = design.transition()
    q = np.zeros((g, d, d))
    q[:, 0, 0] = level
    if design.trend:
        q[:, 1, 1] = slope
    a = np.zeros((g, d))
    p = np.broadcast_to(np.eye(d) * DIFFUSE, (g, d, d)).copy()
    loglik = np.zeros(g)
    seen = 0
    for i in range(len(y)):
        z = design.loading(x[i])
        if not np.isnan(y[i]):
            pz = p @ z
            f = pz @ z + obs
            v = y[i] - a @ z
            k = pz / f[:, None]
            a = a + k * v[:, None]
            p = p - k[:, :, None] * pz[:, None, :]
            seen += 1
            if seen > d:
                loglik += -0.5 * (np.log(2 * np.pi * f) + v * v / f)
        a = a @ t_mat.T
        p = t_mat @ p @ t_mat.T + q
    return loglik, a, p


def fit(y: np.ndarray, x: np.ndarray, design: Design):
    """Grid maximum likelihood of (observation, level, slope) variances, all settings filtered together.

    Returns the chosen variances, the log-likelihood and the final state mean and covariance.
    """
    slopes = SLOPE_GRID if design.trend else (0.0,)
    grid = np.array(list(itertools.product(OBS_GRID, LEVEL_GRID, slopes)))
    ll, a, p = kalman(y, x, design, grid[:, 0], grid[:, 1], grid[:, 2])
    best = int(np.argmax(ll))
    obs, level, slope = grid[best]
    return float(obs), float(level), float(slope), float(ll[best]), a[best], p[best]


def counterfactual(pre_y: np.ndarray, pre_x: np.ndarray, post_x: np.ndarray, trend: bool):
    """Predicted post-period values, their standard deviations and the covariance of their sum.

    Inputs are in original units; the fit is on the pre-period standardized
    by its own mean and standard deviation (regressors likewise), and results
    are returned in original units. Returns (mean, sd, cumulative sd, params).
    """
    valid = ~np.isnan(pre_y)
    mu = float(np.mean(pre_y[valid])) if valid.any() else 0.0
    sd = float(np.std(pre_y[valid], ddof=1)) if valid.sum() > 1 else 1.0
    sd = sd if sd > 0 else 1.0
    z = (pre_y - mu) / sd
    if pre_x.shape[1]:
        xm = pre_x.mean(axis=0)
        xs = pre_x.std(axis=0, ddof=1)
        keep = xs > 0
        pre_x = (pre_x[:, keep] - xm[keep]) / xs[keep]
        post_x = (post_x[:, keep] - xm[keep]) / xs[keep]
    design = Design(trend=trend, n_reg=pre_x.shape[1])
    obs, level, slope, ll, a, p = fit(z, pre_x, design)
    t_mat = design.transition()
    q = design.noise(level, slope)
    h = len(post_x)
    means = np.zeros(h)
    states, covs = [], []
    state, cov = a, p
    for i in range(h):
        states.append(state)
        covs.append(cov)
        state = t_mat @ state
        cov = t_mat @ cov @ t_mat.T + q
    loads = [design.loading(post_x[i]) for i in range(h)]
    sigma = np.zeros((h, h))
    for i in range(h):
        means[i] = loads[i] @ states[i]
        prop = covs[i]
        for j in range(i, h):
            sigma[i, j] = loads[j] @ prop @ loads[i]
            if j == i:
                sigma[i, j] += obs
            else:
                sigma[j, i] = sigma[i, j]
            prop = t_mat @ prop
    pred = mu + sd * means
    pred_sd = sd * np.sqrt(np.diag(sigma))
    cum_sd = sd * np.sqrt(np.array([sigma[:k + 1, :k + 1].sum() for k in range(h)]))
    return pred, pred_sd, cum_sd, {"obs_var": obs, "level_var": level, "slope_var": slope, "loglik": ll}
