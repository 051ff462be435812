"""Solve large symmetric positive definite systems with vectors stored as DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.storage.scratch import IterationCheckpoint

MAX_STEPS = 1000


def conjugate_gradient(
    system: DataFrame,
    key: str,
    multiply: Callable[[DataFrame], DataFrame],
    error_bound: Column,
    tolerance: float,
) -> DataFrame:
    """Solve ``A x = rhs`` by preconditioned conjugate gradients, and return ``system`` with ``x``.

    Only three scalars are collected to the driver per iteration.

    Args:
        system: One row per unknown: ``key``, ``rhs``, and a preconditioner ``scale`` that
            approximates A's diagonal.
        multiply: Maps ``system`` with a vector ``p`` to ``[key, product]``, which is ``A p``.
        error_bound: An aggregate over ``system`` and ``residual`` that bounds the error of every
            element of x.
    """
    x, p, residual, product = map(F.col, ("x", "p", "residual", "product"))
    preconditioned = residual / F.col("scale")
    checkpoint = IterationCheckpoint()
    vectors = system.withColumns(
        {"x": F.lit(0.0), "p": F.lit(0.0), "residual": F.col("rhs")}
    )
    previous_rho = None
    for _ in range(MAX_STEPS):
        rho, bound = vectors.agg(F.sum(residual * preconditioned), error_bound).first()
        if bound is None or bound <= tolerance:
            return vectors.drop("p", "residual")
        beta = rho / previous_rho if previous_rho else 0.0
        vectors = vectors.withColumn("p", preconditioned + beta * p)
        vectors = checkpoint.advance(vectors.join(multiply(vectors), key))
        alpha = rho / vectors.agg(F.sum(p * product)).first()[0]
        updates = {"x": x + alpha * p, "residual": residual - alpha * product}
        vectors = vectors.withColumns(updates).drop("product")
        previous_rho = rho
    raise ArithmeticError(f"No solution within {tolerance} after {MAX_STEPS} steps")
