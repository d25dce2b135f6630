"""Solve for linear regression weights from moments whose last column is the target.

Spark has already aggregated the rows, so matrix sizes depend only on the number of columns.
"""

import logging

import numpy as np

from tabforge.operators.moments import Moments, eigendecompose, scale_to_unit_diagonal

logger = logging.getLogger(__name__)

_HYPERPRIOR = 1e-6


def solve_least_squares(moments: Moments) -> np.ndarray:
    """Return the minimum-norm least squares solution."""
    weights = np.zeros(len(moments.columns) - 1)
    non_constant = np.flatnonzero(moments.deviation[:-1])
    scale = moments.deviation[non_constant]
    eigvals, eigvecs, null_space = eigendecompose(
        moments.correlation[np.ix_(non_constant, non_constant)]
    )
    solution = (
        eigvecs
        @ (eigvecs.T @ (moments.covariance[non_constant, -1] / scale) / eigvals)
        / scale
    )
    null_basis, _ = np.linalg.qr(null_space / scale[:, None])
    weights[non_constant] = solution - null_basis @ (null_basis.T @ solution)
    return weights


def solve_elastic_net(
    moments: Moments, l1: float, l2: float, max_iter: int = 10_000
) -> np.ndarray:
    """Minimize half the mean squared error + l1 * sum |w| + l2 / 2 * sum w^2.

    Coordinate descent (Friedman, Hastie and Tibshirani, 2010) finds the active set of non-zero
    weights. These are solved directly after each sweep, so collinearity does not slow convergence.
    """
    if not l1 and not l2:
        return solve_least_squares(moments)
    hessian = moments.covariance[:-1, :-1] + l2 * np.eye(len(moments.columns) - 1)
    target_cov = moments.covariance[:-1, -1]
    if not l1:
        return _solve(hessian, target_cov)

    weights = np.zeros(len(target_cov))
    scale = np.sqrt(np.diag(hessian))
    for _ in range(max_iter):
        prev_weights = weights.copy()
        for j in np.flatnonzero(scale):
            residual_cov = (
                target_cov[j] - hessian[j] @ weights + hessian[j, j] * weights[j]
            )
            weights[j] = (
                np.sign(residual_cov) * max(abs(residual_cov) - l1, 0.0) / hessian[j, j]
            )
        if (np.abs(weights - prev_weights) * scale).max(
            initial=0.0
        ) <= 1e-13 * moments.deviation[-1]:
            break
        weights = _refit_active(hessian, target_cov, l1, weights)
    else:
        logger.warning("coordinate descent did not converge in %d sweeps", max_iter)
    return weights + 0.0


def solve_bayesian_ridge(moments: Moments, max_iter: int = 300) -> np.ndarray:
    """Fit ridge on standardized features with the evidence-maximizing penalty (MacKay, 1992)."""
    n_rows, stddev = moments.n_rows, moments.deviation
    eigvals, eigvecs, _ = eigendecompose(moments.correlation[:-1, :-1])
    projected_corr = eigvecs.T @ moments.correlation[:-1, -1]
    noise_precision = weight_precision = 1.0
    weights = np.zeros(len(eigvals))
    for _ in range(max_iter):
        penalty = weight_precision / (noise_precision * n_rows)
        prev_weights = weights
        weights = projected_corr / (eigvals + penalty)
        if np.abs(weights - prev_weights).sum() < 1e-9:
            break
        sse = n_rows * max(1 - 2 * weights @ projected_corr + eigvals @ weights**2, 0.0)
        effective_dof = (eigvals / (eigvals + penalty)).sum()
        weight_precision = (effective_dof + 2 * _HYPERPRIOR) / (
            weights @ weights + 2 * _HYPERPRIOR
        )
        noise_precision = (n_rows - effective_dof + 2 * _HYPERPRIOR) / (
            sse + 2 * _HYPERPRIOR
        )
    has_variance = stddev[:-1] > 0
    return np.divide(
        eigvecs @ weights * stddev[-1],
        stddev[:-1],
        out=np.zeros(len(has_variance)),
        where=has_variance,
    )


def _solve(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.diag(hessian))
    return (
        np.linalg.lstsq(scale_to_unit_diagonal(hessian), rhs / scale, rcond=None)[0]
        / scale
    )


def _refit_active(
    hessian: np.ndarray, target_cov: np.ndarray, l1: float, weights: np.ndarray
) -> np.ndarray:
    """Step towards the optimum for the current signs, stopping at the first zero crossing."""
    active = np.flatnonzero(weights)
    current = weights[active]
    optimum = _solve(
        hessian[np.ix_(active, active)], target_cov[active] - l1 * np.sign(current)
    )
    flips_sign = optimum * current < 0
    step_size = (current[flips_sign] / (current[flips_sign] - optimum[flips_sign])).min(
        initial=1.0
    )
    updated = weights.copy()
    updated[active] = current + step_size * (optimum - current)
    return min(
        weights,
        updated,
        key=lambda w: w @ (hessian @ w / 2 - target_cov) + l1 * np.abs(w).sum(),
    )
