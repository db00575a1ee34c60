"""The MAP fit of :mod:`wattcast.operators.solver` in many small steps, for monthly series.

Monthly histories are short and their month effects add up to a constant, so trend and effects can trade
their scale at almost no cost. Small steps from the start leave the level in the trend; going on to the
exact minimum moves it into the effects, and months without observations are then forecast too low.
It is damped Gauss-Newton on (k, m, delta, beta); the L1 term is majorised by a quadratic whose smoothing
shrinks over the iterations, and sigma is updated in closed form.
"""

from __future__ import annotations

import numpy as np

from wattcast.operators.solver import PRIOR_FLOOR, _sigma_for


def fit_gradually(y, t, X, cp_t, tau, priors, max_iter: int = 500, tol: float = 1e-9, weights=None, slope_sd=5.0, means=None):
    """Minimise the objective; returns (k, m, delta, beta, sigma, objective, iterations, converged)."""
    y = np.asarray(y, float)
    t = np.asarray(t, float)
    n, K = X.shape
    w_obs = np.ones(n) if weights is None else np.asarray(weights, float)
    root, total = np.sqrt(w_obs), float(w_obs.sum())
    S = len(cp_t)
    tau = max(float(tau), PRIOR_FLOOR)
    priors = np.maximum(np.asarray(priors, float), PRIOR_FLOOR**3)
    A = np.maximum(0.0, t[:, None] - np.asarray(cp_t, float)[None, :]) if S else np.zeros((n, 0))
    i0, i1 = int(np.argmin(t)), int(np.argmax(t))
    k = (y[i1] - y[i0]) / (t[i1] - t[i0]) if t[i1] > t[i0] else 0.0
    means = np.zeros(K) if means is None else np.asarray(means, float)
    centre = np.concatenate([np.zeros(2 + S), means])
    P = 2 + S + K
    theta = centre.copy()
    theta[:2] = k, y[i0] - k * t[i0]
    spread = 2 * priors**2
    pen_h = np.concatenate([[1 / slope_sd**2, 1 / 25.0], np.zeros(S), 1.0 / priors**2])
    J, damped = np.empty((n, P)), np.empty((P, P))
    diagonal = damped.reshape(-1)[:: P + 1]

    def state(theta):
        """Trend, multiplier, residuals and their weighted squares, and the penalties of ``theta``."""
        k, m, delta, beta = float(theta[0]), float(theta[1]), theta[2:2 + S], theta[2 + S:]
        g = m + k * t + A @ delta
        s = 1.0 + X @ beta
        r = y - g * s
        off = beta - means
        return (g, s, r, float(w_obs @ (r * r)), k * k / (2 * slope_sd**2), m * m / 50.0,
                float(np.abs(delta).sum()) / tau, float((off * off / spread).sum()))

    def value(found, sigma):
        _, _, _, rss, slope, level, changes, effects = found
        return total * np.log(sigma) + rss / (2 * sigma**2) + slope + level + 2 * sigma**2 + changes + effects

    lam = 1e-3
    eps = 0.1
    now = state(theta)
    f_old = value(now, 1.0)
    it, converged = 0, False
    for it in range(1, max_iter + 1):
        g, s, r = now[:3]
        r = r * root
        sigma = _sigma_for(float(r @ r), total)
        inv = 1.0 / sigma**2
        J[:, 0] = t * s
        J[:, 1] = s
        np.multiply(A, s[:, None], out=J[:, 2:2 + S])
        np.multiply(X, g[:, None], out=J[:, 2 + S:])
        if weights is not None:
            np.multiply(J, root[:, None], out=J)
        pen_h[2:2 + S] = 1.0 / (tau * np.sqrt(theta[2:2 + S] ** 2 + eps**2))
        grad = inv * (J.T @ r) - pen_h * (theta - centre)
        H = J.T @ J
        H *= inv
        curvature = H.diagonal() + pen_h
        f = value(now, sigma)
        accepted = False
        for _ in range(12):
            np.copyto(damped, H)
            diagonal[:] = curvature + lam * (curvature + 1e-12)
            try:
                new = theta + np.linalg.solve(damped, grad)
            except np.linalg.LinAlgError:
                lam *= 10
                continue
            found = state(new)
            f_new = value(found, sigma)
            if np.isfinite(f_new) and f_new <= f + 1e-12:
                theta, now, f = new, found, f_new
                lam = max(lam / 3, 1e-9)
                accepted = True
                break
            lam *= 8
        eps = max(eps * 0.5, 1e-7)
        if accepted and abs(f_old - f) < tol * (1 + abs(f)) and eps <= 1e-6:
            converged = True
            break
        f_old = f
    r = now[2] * root
    sigma = _sigma_for(float(r @ r), total)
    return (float(theta[0]), float(theta[1]), theta[2:2 + S], theta[2 + S:], float(sigma), float(value(now, sigma)), it, converged)
