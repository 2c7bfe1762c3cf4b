"""Exact least squares via the normal equations.

Spark aggregates the rows into sums of cross-products in one pass, and NumPy solves the resulting small system.
Unlike Spark ML's regression, this absorbs any number of fixed effects without dummy variables, and flags
unidentifiable coefficients instead of silently assigning them arbitrary values.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so tasks can call the solver without the library being installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Variation below this fraction of a column's sum of squares is treated as rounding noise.
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class FitResult:
    """A fit on ``n`` rows. Coefficients that are not ``determined`` are valid for prediction but not interpretable."""

    n: int
    coefficients: np.ndarray
    determined: np.ndarray
    rmse: float


def solve(n: int, scatter: Sequence[float], squares: Sequence[float]) -> FitResult:
    """Regress the last column on the others.

    ``scatter`` is the upper triangle of the centred cross-product matrix. ``squares`` holds the uncentred sums of
    squares, which set the scale for distinguishing rounding noise from variation.
    """
    n_cols = len(squares)
    matrix = np.zeros((n_cols, n_cols))
    matrix[np.triu_indices(n_cols)] = scatter
    matrix += np.triu(matrix, 1).T

    scale = np.sqrt(np.where(np.asarray(squares[:-1]) > 0, squares[:-1], 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(
        matrix[:-1, :-1] / np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > _TOLERANCE
    basis = eigenvectors[:, is_nonzero]
    coefficients = (
        basis @ (basis.T @ (matrix[:-1, -1] / scale) / eigenvalues[is_nonzero]) / scale
    )
    determined = np.linalg.norm(eigenvectors[:, ~is_nonzero], axis=1) < 1e-6
    residual_sum_sq = max(matrix[-1, -1] - coefficients @ matrix[:-1, -1], 0.0)
    return FitResult(
        n, coefficients, determined, float(np.sqrt(residual_sum_sq / max(n, 1)))
    )


def _build_normal_equations(
    df: DataFrame,
    by: Sequence[str],
    absorb: Sequence[str],
    columns: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Compute the arguments of ``solve`` for each ``by`` group, centred within each combination of ``absorb``."""

    def build_sum_array(expressions: Iterable[str], alias: str) -> Column:
        return F.expr(
            f"array({', '.join(f'zeroifnull(sum({expr}))' for expr in expressions)}) AS {alias}"
        )

    pairs = list(combinations_with_replacement(columns, 2))
    sums_df = df.groupBy(*by, *absorb).agg(
        F.expr("count(*) AS n"),
        F.expr(f"sum({weight}) AS total_weight"),
        *(F.expr(f"sum(double({a}) * {weight}) AS {a}") for a in columns),
        *(F.expr(f"sum(double({a}) * {b} * {weight}) AS {a}_x_{b}") for a, b in pairs),
    )
    return sums_df.groupBy(*by).agg(
        F.expr("zeroifnull(sum(n)) AS n"),
        build_sum_array(
            (f"{a}_x_{b} - try_divide({a} * {b}, total_weight)" for a, b in pairs),
            "scatter",
        ),
        build_sum_array((f"{a}_x_{a}" for a in columns), "squares"),
    )


def fit(
    df: DataFrame,
    terms: Sequence[str],
    target: str,
    absorb: Sequence[str] = (),
    weight: str = "1",
) -> FitResult:
    """Regress ``target`` on ``terms``, weighted by ``weight``, with an intercept per combination of ``absorb``."""
    return solve(
        *_build_normal_equations(df, [], absorb, [*terms, target], weight).first()
    )


def fit_per_group(
    df: DataFrame,
    by: Sequence[str],
    terms: Sequence[str],
    target: str,
    absorb: Sequence[str] = (),
    per_term: bool = False,
) -> DataFrame:
    """Fit a separate regression for each group, as in ``fit``, and return ``n``, ``coefficients`` and ``rmse``.

    The last two are null unless the solution is unique. With ``per_term``, only undetermined coefficients are null.
    """

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = (
                solve(**group)
                for group in batch.select(["n", "scatter", "squares"]).to_pylist()
            )
            results = [
                result if per_term or result.determined.all() else None
                for result in fits
            ]
            masked_coefficients = [
                result
                and np.where(result.determined, result.coefficients, None).tolist()
                for result in results
            ]
            coefficients = pa.array(masked_coefficients, pa.list_(pa.float64()))
            rmse = pa.array(
                [result and result.rmse for result in results], pa.float64()
            )
            yield batch.select([*by, "n"]).append_column(
                "coefficients", coefficients
            ).append_column("rmse", rmse)

    key_schema = df.select(*by).schema.toNullable().toDDL()
    equations_df = _build_normal_equations(df, by, absorb, [*terms, target])
    return equations_df.mapInArrow(
        solve_batches,
        f"{key_schema}, n bigint, coefficients array<double>, rmse double",
    )


def solve_levels(
    edge_weights: np.ndarray, net_differences: np.ndarray, anchor: int
) -> np.ndarray:
    """Estimate node levels from pairwise differences by least squares, fixing ``anchor`` at 0.

    ``edge_weights`` is the symmetric matrix of comparison weights, and ``net_differences`` is each node's total
    signed difference from the others. Nodes that are not connected to the anchor get NaN.
    """
    is_reachable = np.arange(len(net_differences)) == anchor
    while (
        frontier := (edge_weights[is_reachable] > 0).any(axis=0) & ~is_reachable
    ).any():
        is_reachable |= frontier
    levels = np.where(is_reachable, 0.0, np.nan)
    is_reachable[anchor] = False
    laplacian = np.diag(edge_weights.sum(axis=1)) - edge_weights
    levels[is_reachable] = np.linalg.solve(
        laplacian[np.ix_(is_reachable, is_reachable)], net_differences[is_reachable]
    )
    return levels
