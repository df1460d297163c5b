"""Means and covariances of a few columns, for models with a fixed number of parameters."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame


def mean_and_covariance(
    df: DataFrame, exprs: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and population covariance matrix of SQL expressions in one pass.

    Nulls are excluded per entry (pairwise deletion). An entry with no remaining rows is 0.
    """
    rows, columns = np.triu_indices(len(exprs))
    means_sql = ", ".join(f"avg({expr})" for expr in exprs)
    covars_sql = ", ".join(
        f"covar_pop({exprs[row]}, {exprs[column]})"
        for row, column in zip(rows, columns, strict=True)
    )
    stats = df.selectExpr(
        f"array({means_sql}) AS means", f"array({covars_sql}) AS pairs"
    ).first()
    mean, upper_triangle = (
        np.nan_to_num(np.array(values, dtype=float)) for values in stats
    )
    covariance = np.zeros((len(exprs), len(exprs)))
    covariance[rows, columns] = covariance[columns, rows] = upper_triangle
    return mean, covariance


def dot_product(exprs: Iterable[str], weights: Iterable[float]) -> str:
    """Return a SQL expression for the weighted sum of ``exprs``."""
    return " + ".join(
        f"{expr} * {weight}D" for expr, weight in zip(exprs, weights, strict=True)
    )
