"""GARCH(1,1) with variance targeting (Bollerslev, 1986), fitted independently per symbol.

With e the demeaned returns and V the mean of e^2, the variance starts at h = V and is updated
as h' = V * (1 - alpha - beta) + alpha * e^2 + beta * h. The loss is the mean of ln(h) + e^2 / h.
"""

import numpy as np
from pyspark.sql import DataFrame

from tickfold.models.series import fit_per_symbol, filter_eligible_series

# Upper bound on alpha + beta. Keeping it below 1 makes the variance mean-revert to V.
MAX_PERSISTENCE = 0.999

# The loss can have several local minima, so the first grid covers the whole feasible region. Each
# later grid is finer and centred on the best parameters so far.
_GRID_STEPS = (0.02, 0.002)
_GRID_SEARCH_RADIUS = 10


def compute_losses_and_forecasts(
    squared_residuals: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and next-day variance forecast, vectorised over (alpha, beta) pairs."""
    long_run_variance = squared_residuals.mean()
    omega = long_run_variance * (1 - alpha - beta)
    variance = np.full_like(alpha, long_run_variance)
    loss = np.zeros_like(alpha)
    for squared_residual in squared_residuals:
        loss += np.log(variance) + squared_residual / variance
        variance = omega + alpha * squared_residual + beta * variance
    return loss / len(squared_residuals), variance


def _build_parameter_grid(
    alphas: np.ndarray, betas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    alpha, beta = np.meshgrid(alphas, betas)
    is_feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
    return alpha[is_feasible], beta[is_feasible]


def fit_garch(returns: np.ndarray) -> dict[str, float]:
    """Fit one date-ordered series by grid search and return its parameters, loss and forecast."""
    squared_residuals = (returns - returns.mean()) ** 2
    best_fit = {"alpha": 0.0, "beta": 0.0}
    radius = int(1 / _GRID_STEPS[0])
    for step in _GRID_STEPS:
        offsets = step * np.arange(-radius, radius + 1)
        alpha, beta = _build_parameter_grid(
            best_fit["alpha"] + offsets, best_fit["beta"] + offsets
        )
        loss, variance = compute_losses_and_forecasts(squared_residuals, alpha, beta)
        grid_results = {
            "alpha": alpha,
            "beta": beta,
            "loss": loss,
            "next_std": np.sqrt(variance),
        }
        best_fit = {
            name: values[loss.argmin()] for name, values in grid_results.items()
        }
        radius = _GRID_SEARCH_RADIUS
    return {
        "n": len(returns),
        "long_run_variance": squared_residuals.mean(),
        **best_fit,
    }


def fit_garch_per_symbol(closes_df: DataFrame, min_days: int = 50) -> DataFrame:
    """Fit a GARCH model to each symbol with a non-constant series of at least `min_days` returns."""
    schema = (
        "n bigint, long_run_variance double, alpha double, beta double, "
        "loss double, next_std double"
    )
    series_df = filter_eligible_series(closes_df, min_days)
    return fit_per_symbol(series_df, lambda _, returns: fit_garch(returns), schema)
