"""MAP fit of one series: piecewise-linear trend times (1 + features x beta).

Runs inside a Spark group (one series, or one series-fold-trial). The objective is

    T ln(sigma) + RSS / (2 sigma^2) + (k^2 + m^2) / 50 + 2 sigma^2
    + sum|delta| / tau + sum beta_i^2 / (2 prior_i^2)

over the scaled series, with RSS of y / y_scale against g(t) * (1 + X beta) and
g(t) = m + k t + sum_j delta_j max(0, t - s_j). It is minimised by Newton steps on
(delta, k, m, beta) jointly, with sigma at its best value throughout. Each step solves the L1 term
exactly, so most slope changes are exactly zero. Trend and features can trade their scale almost freely;
where a straight step leaves that curve, the coefficients are solved again for the new trend.

A series has hundreds of holiday features that are zero on nearly all days. Their part of the
Hessian is summed over the other days only.

Observations may have weights: one of weight 1/3 counts as a third of an observation, in RSS and in T.
The slope k may have another prior than N(0, 25), and the coefficients other prior means than 0.
"""

from __future__ import annotations

import numpy as np

PRIOR_FLOOR = 1e-3
SIGMA_FLOOR = 1e-6


def changepoint_rows(n_rows: int, changepoint_range: float, n_changepoints: int = 25) -> np.ndarray:
    """0-based row positions of the candidate changepoints (evenly by row, half-to-even)."""
    hist = int(np.floor(n_rows * changepoint_range))
    s = min(n_changepoints, hist - 1)
    if s < 1:
        return np.zeros(0, dtype=int)
    return np.round(np.arange(1, s + 1) * (hist - 1) / s).astype(int)


def objective(y, t, X, A, k, m, delta, beta, sigma, tau, priors, weights=None, slope_sd=5.0, means=0.0) -> float:
    g = m + k * t + A @ delta
    r = y - g * (1.0 + X @ beta)
    rss = float(r @ r if weights is None else weights @ (r * r))
    n = len(y) if weights is None else float(weights.sum())
    return (
        n * np.log(sigma) + rss / (2 * sigma**2) + k * k / (2 * slope_sd**2) + m * m / 50.0 + 2 * sigma**2
        + float(np.abs(delta).sum()) / tau + float(((beta - means) ** 2 / (2 * priors**2)).sum())
    )


def _sigma_for(rss: float, n: float) -> float:
    # argmin over sigma of n ln s + rss / (2 s^2) + 2 s^2:  4 s^4 + n s^2 - rss = 0
    s2 = (-n + np.sqrt(n * n + 16.0 * rss)) / 8.0
    return max(float(np.sqrt(max(s2, 0.0))), SIGMA_FLOOR)


class _Design:
    """Trend columns ``B`` and features ``X``, whose last ``n_sparse`` columns are nearly all zero."""

    def __init__(self, B: np.ndarray, X: np.ndarray, n_sparse: int, w: np.ndarray):
        self.B, self.X, self.w, self.n_sparse = B, X, w, n_sparse
        self.dense = np.hstack([B, X[:, : X.shape[1] - n_sparse]])
        column, self.row = np.nonzero(X[:, X.shape[1] - n_sparse:].T)
        self.value = X[self.row, X.shape[1] - n_sparse + column]
        self.first = np.searchsorted(column, np.arange(n_sparse))
        self.entries = self.dense[self.row] * self.value[:, None]
        a, b = np.nonzero(self.row[:, None] == self.row)
        self.pair, self.pair_row, self.pair_value = column[a] * n_sparse + column[b], self.row[a], self.value[a] * self.value[b]

    def gradient(self, g, s, r) -> np.ndarray:
        """Of RSS / 2, for trend ``g``, multiplier ``s`` and residuals ``r``."""
        return -np.concatenate([self.B.T @ (self.w * r * s), self.X.T @ (self.w * r * g)])

    def hessian(self, g, s, r) -> np.ndarray:
        """Of RSS / 2; symmetric, trend columns first."""
        nb, nd, ns = self.B.shape[1], self.dense.shape[1], self.n_sparse
        H = np.empty((nd + ns, nd + ns))
        root = np.sqrt(self.w)
        scale = np.repeat(np.column_stack([s * root, g * root]), [nb, nd - nb], axis=1)
        J = self.dense * scale
        H[:nd, :nd] = J.T @ J
        mixed = (self.B * (self.w * r)[:, None]).T @ self.dense[:, nb:]
        H[:nb, nb:nd] -= mixed
        H[nb:nd, :nb] -= mixed.T
        if ns:
            gg = self.w * g * g
            scale = np.repeat(np.column_stack([self.w * (s * g - r), gg])[self.row], [nb, nd - nb], axis=1)
            H[nd:, :nd] = np.add.reduceat(self.entries * scale, self.first, axis=0)
            H[:nd, nd:] = H[nd:, :nd].T
            H[nd:, nd:] = np.bincount(self.pair, self.pair_value * gg[self.pair_row], ns * ns).reshape(ns, ns)
        return H


def _lasso(Q: np.ndarray, b: np.ndarray, penalty: float, x: np.ndarray) -> np.ndarray:
    """The x that minimises x'Qx / 2 - b'x + penalty * sum|x|, by feature-sign search from ``x``."""
    value = lambda v: 0.5 * v @ Q @ v - b @ v + penalty * np.abs(v).sum()
    sign, lowest = np.sign(x), np.inf
    while value(x) < lowest:
        lowest = value(x)
        slope = Q @ x - b
        if np.all(np.abs(slope + penalty * sign)[sign != 0] <= 1e-6 * penalty):
            idle = np.where(sign == 0, np.abs(slope), 0.0)
            i = int(np.argmax(idle))
            if idle[i] <= penalty * (1 + 1e-9):
                break
            sign[i] = -np.sign(slope[i])
        on = np.flatnonzero(sign)
        end = x.copy()
        end[on] = np.linalg.solve(Q[np.ix_(on, on)], b[on] - penalty * sign[on])
        # The best of the end and of the points on the way there where a coefficient changes its sign.
        stops = [end]
        for i in np.flatnonzero(x * end < 0):
            stop = x + x[i] / (x[i] - end[i]) * (end - x)
            stop[i] = 0.0
            stops.append(stop)
        x = min(stops, key=value)
        sign = np.sign(x)
    return x


def _newton_step(H: np.ndarray, grad: np.ndarray, delta: np.ndarray, tau: float) -> np.ndarray:
    """The minimum of the quadratic model plus the L1 term of the slope changes, which come first."""
    S = len(delta)
    solved = np.linalg.solve(H[S:, S:], np.column_stack([H[S:, :S], grad[S:]]))
    Q = H[:S, :S] - H[:S, S:] @ solved[:, :S]
    slope = grad[:S] - H[:S, S:] @ solved[:, S]
    change = _lasso(Q, Q @ delta - slope, 1 / tau, delta) - delta if S else delta
    return np.concatenate([change, -solved[:, S] - solved[:, :S] @ change])


def fit_map(y, t, X, cp_t, tau, priors, max_iter: int = 500, tol: float = 1e-9, weights=None, slope_sd=5.0, means=None):
    """Minimise the objective; returns (k, m, delta, beta, sigma, objective, iterations, converged)."""
    y = np.asarray(y, float)
    t = np.asarray(t, float)
    n, K = X.shape
    w = np.ones(n) if weights is None else np.asarray(weights, float)
    total = float(w.sum())
    S = len(cp_t)
    tau = max(float(tau), PRIOR_FLOOR)
    used = np.count_nonzero(X, axis=0)
    sparse = (used > 0) & (20 * used < n)
    order = np.argsort(sparse, kind="stable")
    priors = np.maximum(np.asarray(priors, float), PRIOR_FLOOR**3)
    means = np.zeros(K) if means is None else np.asarray(means, float)
    A = np.maximum(0.0, t[:, None] - np.asarray(cp_t, float)[None, :]) if S else np.zeros((n, 0))
    B = np.column_stack([A, t, np.ones(n)])
    design = _Design(B, X[:, order], int(sparse.sum()), w)
    i0, i1 = int(np.argmin(t)), int(np.argmax(t))
    k = (y[i1] - y[i0]) / (t[i1] - t[i0]) if t[i1] > t[i0] else 0.0
    centre = np.concatenate([np.zeros(S + 2), means[order]])
    theta = centre.copy()
    theta[S:S + 2] = k, y[i0] - k * t[i0]
    precision = np.concatenate([np.zeros(S), [1 / slope_sd**2, 1 / 25.0], 1.0 / priors[order] ** 2])
    damping = np.concatenate([np.full(S, 1 / tau**2), precision[S:]])

    def state(theta):
        g, s = B @ theta[:S + 2], 1.0 + design.X @ theta[S + 2:]
        r = y - g * s
        rss = float(w @ (r * r))
        sigma = _sigma_for(rss, total)
        f = (total * np.log(sigma) + rss / (2 * sigma**2) + 2 * sigma**2 + float(np.abs(theta[:S]).sum()) / tau
             + 0.5 * float(precision @ (theta - centre) ** 2))
        return f, g, s, r, rss, sigma

    def with_coefficients(theta, g, sigma):
        """``theta`` with the best coefficients for its trend ``g``."""
        fixed = 1.0 + design.X @ centre[S + 2:]
        H = design.hessian(g, fixed, y - g * fixed)[S + 2:, S + 2:] / sigma**2 + np.diag(precision[S + 2:])
        best = np.linalg.solve(H, design.X.T @ (w * g * (y - g * fixed)) / sigma**2)
        return np.concatenate([theta[:S + 2], centre[S + 2:] + best])

    f, g, s, r, rss, sigma = state(theta)
    lam, it, converged, small = 0.0, 0, False, False
    for it in range(1, max_iter + 1):
        slope = design.gradient(g, s, r) / sigma**2
        H = design.hessian(g, s, r) / sigma**2 + np.diag(precision)
        # Sigma follows the residuals, which lowers the curvature along their gradient.
        follows = np.outer(slope, slope) * (4 / (2 * rss / sigma**2 + 8 * sigma**2)) if sigma > SIGMA_FLOOR else 0.0
        grad = slope + precision * (theta - centre)
        accepted = False
        for attempt in range(30):
            damped = H - follows if attempt == 0 else H.copy()
            damped[np.diag_indices(len(theta))] += lam * damping
            try:
                np.linalg.cholesky(damped)  # fails unless the model has a minimum
                new = theta + _newton_step(damped, grad, theta[:S], tau)
                found = state(new)
                if not found[0] <= f + 1e-12:
                    new = with_coefficients(new, found[1], sigma)
                    found = state(new)
                accepted = bool(found[0] <= f + 1e-12)
            except np.linalg.LinAlgError:
                pass
            if accepted:
                break
            lam = max(10 * lam, 0.1)
        if not accepted:
            converged = bool(np.isfinite(f))  # no step improves it
            break
        gain, theta = f - found[0], new
        f, g, s, r, rss, sigma = found
        # A damped step may be small anywhere; two in a row are needed.
        was_small, small = small, gain < tol * (1 + abs(f))
        if small and (lam == 0 or was_small):
            converged = True
            break
        lam = lam / 10 if lam > 0.1 else 0.0
    beta = np.empty(K)
    beta[order] = theta[S + 2:]
    delta, k, m = theta[:S], float(theta[S]), float(theta[S + 1])
    f = objective(y, t, X, A, k, m, delta, beta, sigma, tau, priors, w, slope_sd, means)
    return k, m, delta, beta, float(sigma), float(f), it, converged
