"""Long-only minimum-variance portfolio over all symbols.

Each symbol is a vector of scaled, demeaned daily returns, and the optimal portfolio is the
minimum-norm point of their convex hull. The full covariance matrix is never built. Using simplicial
decomposition (von Hohenbalken, 1977), each iteration has every block of symbols generate the
candidate portfolio that best complements the current ones. The candidates are then reweighted,
until a lower bound shows the result is within tolerance. Symbol weights stay in Spark; only
calendar-length vectors are collected to the driver.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    pmod,
    size,
    sqrt,
    xxhash64,
)

from tickfold.models.series import (
    MIN_DAYS,
    to_dense_matrix,
    pack_series,
    filter_eligible_series,
)
from tickfold.storage.files import materialize

SYMBOLS_PER_BLOCK = 256

_MAX_CANDIDATES_PER_PASS = 256
_MAX_PASSES = 500
# Absolute tolerance: a variance this close to the minimum always counts as converged.
_NEGLIGIBLE_VARIANCE = 5e-13

_CANDIDATE_SCHEMA = (
    "block bigint, variance double, least_product double, vector array<double>, "
    "symbols array<string>, weights array<double>"
)


def solve_min_norm_point(vectors: np.ndarray, warm_start: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm convex combination of the rows (Wolfe, 1976).

    `warm_start` holds the positive weights of the leading rows from a previous solve, or is empty.
    """
    gram = vectors @ vectors.T
    scale = gram.diagonal().min()
    active = (
        np.arange(len(warm_start))
        if len(warm_start)
        else gram.diagonal().argmin(keepdims=True)
    )
    weights = warm_start if len(warm_start) else np.ones(1)
    best_sq_norm = np.inf
    while (
        sq_norm := (gradient := gram[:, active] @ weights)[active] @ weights
    ) < best_sq_norm:
        best_sq_norm = sq_norm
        if (
            gradient.min() >= sq_norm * (1 - 1e-9) - 1e-13 * scale
            or gradient.argmin() in active
        ):
            break
        active = np.append(active, gradient.argmin())
        weights = np.append(weights, 0.0)
        while (
            target := _solve_affine_min_norm(gram[np.ix_(active, active)], scale)
        ).min() <= 0:
            # Step towards the target until a weight hits zero, then drop it from the active set.
            steps = np.where(
                target <= 0, weights / np.maximum(weights - target, 1e-300), np.inf
            )
            weights = np.delete(
                weights + steps.min() * (target - weights), steps.argmin()
            )
            active = np.delete(active, steps.argmin())
        weights = target
    return np.bincount(active, weights, len(vectors))


def _solve_affine_min_norm(gram: np.ndarray, scale: float) -> np.ndarray:
    weights = np.linalg.solve(gram + scale, np.ones(len(gram)))
    return weights / weights.sum()


def _make_candidate_generator(
    calendar: np.ndarray, candidates: np.ndarray, candidate_weights: np.ndarray
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that finds a block's best addition to the current weighted `candidates`."""

    def generate_candidate(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("symbol")
        block_vectors = to_dense_matrix(block_pdf, calendar, 0.0)
        all_vectors = np.vstack([candidates, block_vectors])
        weights = solve_min_norm_point(all_vectors, candidate_weights)
        symbol_weights = weights[len(candidates) :] / (
            weights[len(candidates) :].sum() or 1
        )
        candidate = {
            "block": block_pdf["block"].iloc[0],
            "variance": (
                ((weights @ all_vectors) ** 2).sum() if symbol_weights.any() else np.inf
            ),
            "least_product": (block_vectors @ (candidate_weights @ candidates)).min(),
            "vector": symbol_weights @ block_vectors,
            "symbols": block_pdf["symbol"].to_numpy()[symbol_weights > 0],
            "weights": symbol_weights[symbol_weights > 0],
        }
        return pd.DataFrame([candidate])

    return generate_candidate


def _optimize_weights(
    series_df: DataFrame, calendar: np.ndarray, tolerance: float
) -> tuple[list[DataFrame], float]:
    """Return each iteration's contribution to the symbol weights, and the portfolio variance."""
    candidates, weights, sources, candidate_dfs = (
        np.empty((0, len(calendar))),
        np.empty(0),
        [],
        [],
    )
    for iteration in range(_MAX_PASSES):
        candidate_df = series_df.groupBy("block").applyInPandas(
            _make_candidate_generator(calendar, candidates, weights), _CANDIDATE_SCHEMA
        )
        candidate_dfs.append(materialize(candidate_df, "proposals"))
        # Lower bound: no portfolio's dot product with the current one is below the symbol minimum.
        variance = ((weights @ candidates) ** 2).sum()
        min_dot = max(candidate_dfs[-1].agg(F.min("least_product")).first()[0], 0.0)
        if (
            iteration
            and variance * (variance - _NEGLIGIBLE_VARIANCE)
            <= (1 + tolerance) * min_dot**2
        ):
            break
        ranked_df = (
            candidate_dfs[-1].where(size("symbols") > 0).orderBy("variance", "block")
        )
        best_rows = ranked_df.select("block", "vector").take(_MAX_CANDIDATES_PER_PASS)
        candidates = np.vstack([candidates, *(row.vector for row in best_rows)])
        sources += [(iteration, row.block) for row in best_rows]
        weights = solve_min_norm_point(candidates, weights)
        sources = [source for source, weight in zip(sources, weights) if weight > 0]
        candidates, weights = candidates[weights > 0], weights[weights > 0]
    else:
        raise RuntimeError(f"no convergence in {_MAX_PASSES} passes")

    weight_dfs = []
    for iteration in sorted({iteration for iteration, _ in sources}):
        block_weights = {
            block: float(w) for (i, block), w in zip(sources, weights) if i == iteration
        }
        block_weight = map_from_arrays(
            lit(list(block_weights)), lit(list(block_weights.values()))
        )[col("block")]
        selected_df = candidate_dfs[iteration].where(col("block").isin(*block_weights))
        exploded_df = selected_df.select(
            "block", inline(arrays_zip("symbols", "weights"))
        )
        weight_dfs.append(
            exploded_df.select("symbols", col("weights") * block_weight).toDF(
                "symbol", "weight"
            )
        )
    return weight_dfs, float(variance)


def min_variance_portfolio(
    returns_df: DataFrame,
    min_days: int = MIN_DAYS,
    tolerance: float = 0.005,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's `weight` in the minimum-variance portfolio, and the `portfolio_std`.

    Symbols need at least `min_days` returns, not all equal. Missing days are imputed with the
    symbol's mean return. `tolerance` bounds the variance's relative excess over the true minimum.
    """
    symbol_window = Window.partitionBy("symbol")
    close_return = col("close_return")
    scale = sqrt(count("*").over(symbol_window) - 1)
    deviation = (close_return - avg(close_return).over(symbol_window)) / scale
    deviations_df = filter_eligible_series(returns_df, min_days).withColumn(
        "close_return", deviation
    )
    series_df = materialize(pack_series(deviations_df), "deviations")
    calendar = np.sort(
        series_df.select(explode("days")).distinct().toArrow()[0].to_numpy()
    )

    weight_dfs, variance = [], 0.0
    if len(calendar):
        block_id = pmod(
            xxhash64("symbol"), math.ceil(series_df.count() / symbols_per_block)
        )
        weight_dfs, variance = _optimize_weights(
            series_df.withColumn("block", block_id), calendar, tolerance
        )
    zero_weights_df = series_df.select("symbol", lit(0.0).alias("weight"))
    partial_weights_df = reduce(DataFrame.union, weight_dfs, zero_weights_df)
    weights_df = partial_weights_df.groupBy("symbol").agg(
        F.sum("weight").alias("weight")
    )
    sum_of_squares = aggregate("returns", lit(0.0), lambda acc, x: acc + x * x)
    return series_df.join(weights_df, "symbol").select(
        "symbol",
        size("days").cast("bigint").alias("n_days"),
        sqrt(sum_of_squares).alias("std_close_return"),
        "weight",
        lit(math.sqrt(variance)).alias("portfolio_std"),
    )
