"""Fit sources to the excess concentrations around one site using damped least squares.

Without wind, a plume is assumed to be isotropic: a source raises the concentration at distance d by
`strength / (1 + (d / spread)^2)`. Lengths are in units of the typical spread, with the site at the origin.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Parameters per source: east, north, log spread and log strength.
_UNKNOWNS = 4
_MAX_STEPS = 200
# Weak regularization that favors the solution closest to the initial guess when the fit is underdetermined.
_PULL = 1e-3
# Sensor noise floor, as a fraction of the peak excess.
_LEAST_NOISE = 0.005


@dataclass(frozen=True)
class SourceFit:
    """The fitted source that contributes most at the site. `error` is the standard error of its position."""

    east: float
    north: float
    spread: float
    strength: float
    explained: float
    error: float


def fit_source(positions: np.ndarray, excess: np.ndarray) -> SourceFit:
    """Fit one source, then add more while each halves the squared residual, so other leaks do not bias the fit."""
    scale = max(excess.max(), 1.0)
    observed = excess / scale
    sources, residual, errors = _levenberg_marquardt(
        np.zeros((1, _UNKNOWNS)), positions, observed
    )
    while (
        len(observed) > 2 * (sources.size + _UNKNOWNS)
        and residual.max() > 4 * _LEAST_NOISE
    ):
        new_source = [*positions[residual.argmax()], 0, np.log(residual.max())]
        candidate = _levenberg_marquardt(
            np.vstack((sources, new_source)), positions, observed
        )
        if 2 * candidate[1] @ candidate[1] > residual @ residual:
            break
        sources, residual, errors = candidate
    dominant_idx = _contributions_and_jacobian(sources, np.zeros((1, 2)))[0].argmax()
    east, north, log_spread, log_strength = sources[dominant_idx]
    explained = 1 - residual @ residual / max(observed @ observed, 1e-12)
    return SourceFit(
        east,
        north,
        np.exp(log_spread),
        scale * np.exp(log_strength),
        max(explained, 0.0),
        errors[dominant_idx],
    )


def _contributions_and_jacobian(
    sources: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's contribution at each position, and the Jacobian of their sum over all parameters."""
    spreads, strengths = np.exp(np.clip(sources[:, 2:], -30, 30)).T
    offsets = (positions[:, None] - sources[:, :2]) / spreads[:, None]
    squared_dist = (offsets**2).sum(axis=2)
    contributions = strengths / (1 + squared_dist)
    falloff = 2 * contributions / (1 + squared_dist)
    jacobian = np.dstack(
        (
            offsets * (falloff / spreads)[..., None],
            falloff * squared_dist,
            contributions,
        )
    )
    return contributions, jacobian.reshape(len(positions), -1)


def _levenberg_marquardt(
    guess: np.ndarray, positions: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fitted sources, the residual and the position errors (infinite if unconverged or underdetermined)."""

    def linearize(sources: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        contributions, jacobian = _contributions_and_jacobian(sources, positions)
        misfit = np.append(
            observed - contributions.sum(axis=1), _PULL * (guess - sources)
        )
        return misfit, np.vstack((jacobian, _PULL * np.eye(guess.size)))

    sources, damping, converged = guess, 1.0, False
    misfit, jacobian = linearize(sources)
    for _ in range(_MAX_STEPS):
        step = np.linalg.solve(
            jacobian.T @ jacobian + damping * np.eye(guess.size), jacobian.T @ misfit
        ).reshape(guess.shape)
        if converged := np.abs(step).max() < 1e-5:
            break
        trial = linearize(sources + step)
        if trial[0] @ trial[0] < misfit @ misfit:
            sources, (misfit, jacobian), damping = sources + step, trial, damping / 3
        else:
            damping *= 4
    residual = misfit[: len(observed)]
    dof = len(observed) - guess.size
    if not converged or dof <= 0:
        return sources, residual, np.full(len(sources), np.inf)
    variances = np.diag(np.linalg.pinv(jacobian.T @ jacobian)) * max(
        residual @ residual / dof, _LEAST_NOISE**2
    )
    return (
        sources,
        residual,
        np.sqrt(np.abs(variances.reshape(guess.shape)[:, :2]).sum(axis=1)),
    )
