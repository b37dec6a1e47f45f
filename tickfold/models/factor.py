"""Compute the first principal component of the symbols' standardised daily returns.

With Z the symbols-by-days matrix, the loadings are the leading eigenvector of Z Z'. That matrix is
quadratic in the number of symbols and is never formed. Instead, block Lanczos iteration finds the
leading eigenvector of Z'Z, which is the factor's daily series. Each pass is one Spark job over all
symbols, and only vectors with one entry per day move between the driver and the executors.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, col, inline, stddev

from tickfold.models.series import (
    MIN_DAYS,
    to_dense_matrix,
    pack_series,
    filter_eligible_series,
)
from tickfold.storage.files import materialize

_VECTORS_PER_PASS = 32
_MAX_BASIS_SIZE = 8 * _VECTORS_PER_PASS
_TOLERANCE = 1e-11
_MAX_PASSES = 500


def compute_leading_eigenpair(
    matmul: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its unit eigenvector for the symmetric operator `matmul`."""
    basis = products = np.empty((size, 0))
    directions = np.random.default_rng(0).standard_normal((size, _VECTORS_PER_PASS))
    for _ in range(_MAX_PASSES):
        new_vectors = np.linalg.qr(np.hstack([basis, directions])).Q[
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, matmul(new_vectors)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top_indices = np.argsort(-eigenvalues)[:_MAX_BASIS_SIZE]
        eigenvalues = eigenvalues[top_indices]
        basis = basis @ rotation[:, top_indices]
        products = products @ rotation[:, top_indices]
        directions = (products - basis * eigenvalues)[:, :_VECTORS_PER_PASS]
        if np.linalg.norm(directions[:, 0]) <= _TOLERANCE * eigenvalues[0]:
            return eigenvalues[0], basis[:, 0]
    raise RuntimeError(f"no convergence in {_MAX_PASSES} passes")


def _multiply_gram_matrix(
    series_df: DataFrame, calendar: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply Z'Z by `vectors`, aggregating the partial sums over each partition's symbols."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(vectors.shape)
        for batch in batches:
            z_scores = to_dense_matrix(batch, calendar, 0.0)
            total += z_scores.T @ (z_scores @ vectors)
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums_df = series_df.select("days", "returns").mapInPandas(
        compute_partial_sums, "cell bigint, value double"
    )
    cell_totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return cell_totals.sort_by("cell")["value"].to_numpy().reshape(vectors.shape)


def principal_factor(closes_df: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return each symbol's `loading` on the common factor and the explained variance ratio.

    Missing days are imputed with the symbol's mean. Loadings have unit norm and a non-negative sum.
    """
    symbol_window = Window.partitionBy("symbol")
    close_return = col("close_return")
    z_score = (close_return - avg(close_return).over(symbol_window)) / stddev(
        close_return
    ).over(symbol_window)
    z_scores_df = filter_eligible_series(closes_df, min_days).withColumn(
        "close_return", z_score
    )
    series_df = materialize(pack_series(z_scores_df), "scores")

    exploded_df = series_df.select(inline(arrays_zip("days", "returns")))
    aggregates = F.sum("returns").alias("total"), F.sum(col("returns") ** 2).alias(
        "squares"
    )
    daily_totals = (
        exploded_df.groupBy("days").agg(*aggregates).toArrow().sort_by("days")
    )
    calendar = daily_totals["days"].to_numpy()

    weights, explained_share = np.empty(0), None
    if len(calendar):
        eigenvalue, factor = compute_leading_eigenpair(
            lambda vectors: _multiply_gram_matrix(series_df, calendar, vectors),
            len(calendar),
        )
        sign = -1.0 if factor @ daily_totals["total"].to_numpy() < 0 else 1.0
        weights = sign * factor / np.sqrt(eigenvalue)
        explained_share = eigenvalue / daily_totals["squares"].to_numpy().sum()

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["symbol"]].assign(
                n_days=batch["days"].map(len),
                loading=to_dense_matrix(batch, calendar, 0.0) @ weights,
                explained_share=explained_share,
            )

    schema = "symbol string, n_days bigint, loading double, explained_share double"
    return series_df.mapInPandas(compute_loadings, schema)
