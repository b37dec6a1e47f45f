"""Calm and turbulent volatility regimes as a two-state hidden Markov model (Hamilton, 1989).

Both states share the symbol's median return and differ in variance. Each symbol is fitted
independently by expectation-maximisation.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickfold.models.series import repartition_by_symbol

_SCHEMA = (
    "symbol string, trade_date date, close_return double, "
    "regime string, probability_turbulent double, regime_std double, converged boolean"
)

_TOLERANCE = 1e-3

# Prior transition pseudo-counts, in days; the large diagonal favours persistent regimes.
_PRIOR_TRANSITIONS = np.array([[19.0, 1.0], [1.0, 19.0]])

# Variance floor as a fraction of the overall variance, so runs of zeros cannot collapse a state.
_MIN_VARIANCE_RATIO = 0.01


class RegimeFit(NamedTuple):
    """Daily turbulent-state probabilities, and the calm and turbulent standard deviations."""

    chances: np.ndarray
    deviations: np.ndarray
    converged: bool


def _compute_prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return all prefix products of positive matrices along the last axis, each up to scale.

    Recursive doubling takes log2(days) array operations instead of one Python iteration per day.
    """
    products = matrices.copy()
    offset = 1
    while offset < products.shape[-1]:
        combined = np.einsum(
            "ijt,jkt->ikt", products[..., :-offset], products[..., offset:]
        )
        products[..., offset:] = combined / combined.sum(axis=(0, 1))
        offset *= 2
    return products


def compute_smoothed_transitions(
    squared_moves: np.ndarray, variances: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return P(state i on day t - 1, state j on day t | all days), indexed as [i, j, t]."""
    log_density = -0.5 * (
        squared_moves / variances[:, None] + np.log(variances[:, None])
    )
    step_matrices = transitions[:, :, None] * np.exp(
        log_density - log_density.max(axis=0)
    )
    forward = _compute_prefix_products(step_matrices).sum(axis=0)
    backward = _compute_prefix_products(
        step_matrices.transpose(1, 0, 2)[..., ::-1]
    ).sum(axis=0)[:, ::-1]
    uniform = np.ones((2, 1))
    alpha = np.hstack([uniform, forward[:, :-1]])
    beta = np.hstack([backward[:, 1:], uniform])
    joint = alpha[:, None, :] * step_matrices * beta[None, :, :]
    return joint / joint.sum(axis=(0, 1))


def fit_regimes(returns: np.ndarray, max_move: float, max_iterations: int) -> RegimeFit:
    """Fit the model to a non-constant return series."""
    moves = np.abs(returns - np.median(returns))
    median_move = np.median(moves[moves > 0])
    squared_moves = np.minimum(moves / median_move, max_move) ** 2
    variances = squared_moves.mean() * np.array([0.5, 2.0])
    counts = _PRIOR_TRANSITIONS
    posteriors = np.zeros((2, len(returns)))
    converged = False
    for _ in range(max_iterations):
        joint = compute_smoothed_transitions(
            squared_moves, variances, counts / counts.sum(axis=1, keepdims=True)
        )
        prev_posteriors = posteriors
        posteriors = joint.sum(axis=0)
        counts = _PRIOR_TRANSITIONS + joint.sum(axis=2)
        # Add one average pseudo-observation per state so an unused state's variance stays defined.
        variances = (posteriors @ squared_moves + squared_moves.mean()) / (
            posteriors.sum(axis=1) + 1
        )
        variances = np.maximum(variances, _MIN_VARIANCE_RATIO * squared_moves.mean())
        if converged := np.abs(posteriors - prev_posteriors).max() < _TOLERANCE:
            break
    turbulent_probs = np.minimum(posteriors[variances.argmax()], 1.0)
    return RegimeFit(
        turbulent_probs, median_move * np.sqrt(np.sort(variances)), bool(converged)
    )


def label_volatility_regimes(
    returns_df: DataFrame, max_move: float = 10.0, max_iterations: int = 2000
) -> DataFrame:
    """Label each day 'calm' or 'turbulent', with the probability of the turbulent regime.

    Probabilities are smoothed over the whole series, so they use later data. Short series are
    fitted like any other, and the prior keeps their probabilities near 0.5. A symbol with constant
    returns has no distinguishable regimes and gets nulls. `converged` is false where the fit did
    not converge within `max_iterations`.

    Moves are clipped at `max_move` times the median non-zero move; otherwise a single stock split
    would form its own regime. This lowers `regime_std` where such moves occur. Pass `math.inf` to
    disable clipping.
    """

    def label_symbol(symbol_pdf: pd.DataFrame) -> pd.DataFrame:
        symbol_pdf = symbol_pdf.sort_values("trade_date")
        returns = symbol_pdf["close_return"].to_numpy()
        if not np.ptp(returns):
            null_columns = (
                "regime",
                "probability_turbulent",
                "regime_std",
                "converged",
            )
            return symbol_pdf.assign(**dict.fromkeys(null_columns))
        fit = fit_regimes(returns, max_move, max_iterations)
        is_turbulent = fit.chances > 0.5
        return symbol_pdf.assign(
            regime=np.where(is_turbulent, "turbulent", "calm"),
            probability_turbulent=fit.chances,
            regime_std=fit.deviations[is_turbulent.astype(int)],
            converged=fit.converged,
        )

    return (
        repartition_by_symbol(returns_df)
        .groupBy("symbol")
        .applyInPandas(label_symbol, _SCHEMA)
    )
