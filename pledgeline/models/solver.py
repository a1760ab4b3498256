"""Distributed conjugate gradient solver for linear systems too large for a single machine.

Implements the variant of Chronopoulos and Gear, "s-step iterative methods for symmetric linear
systems" (1989), which needs one matrix-vector product and one reduction per iteration. The vectors
stay distributed and are materialised after each iteration; only three scalars per iteration are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.scratch import materialize

_STATE_COLUMNS = ("diagonal", "solution", "residual", "direction", "direction_image")


class NotConvergedError(RuntimeError):
    """Raised when a solver reaches its iteration limit before meeting its tolerance."""


def solve_conjugate_gradient(
    equations: DataFrame,
    key: str,
    remainder_matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int = 500,
) -> DataFrame:
    """Solve the symmetric positive definite system ``(D + R) x = b``, returning x as ``solution``.

    ``equations`` has one row per ``key``, with its entry of D in ``diagonal`` and of b in
    ``target``. ``remainder_matvec`` multiplies R by a vector with columns ``key`` and ``value``,
    and returns rows with the same schema, which are summed per key. D is the preconditioner. The
    solver stops once the maximum absolute residual is at most ``tolerance``.
    """
    zero = F.lit(0.0)
    preconditioned_residual = F.col("residual") / F.col("diagonal")
    state = equations.withColumns(
        {
            "solution": zero,
            "residual": F.col("target"),
            "direction": zero,
            "direction_image": zero,
        }
    )
    step_size = previous_squared_norm = None
    for _ in range(max_steps):
        products = remainder_matvec(
            state.select(key, preconditioned_residual.alias("value"))
        )
        state = materialize(
            state.select(key, *_STATE_COLUMNS, F.col("residual").alias("value"))
            .unionByName(products, allowMissingColumns=True)
            .groupBy(key)
            .agg(
                *(F.sum(name).alias(name) for name in _STATE_COLUMNS),
                F.sum("value").alias("image"),
            ),
            "solver",
        )
        max_residual, squared_norm, curvature = state.agg(
            F.max(F.abs("residual")),
            F.sum(F.col("residual") * preconditioned_residual),
            F.sum(F.col("image") * preconditioned_residual),
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select(key, "solution")

        if previous_squared_norm is None:
            beta, step_size = 0.0, squared_norm / curvature
        else:
            beta = squared_norm / previous_squared_norm
            step_size = squared_norm / (curvature - beta * squared_norm / step_size)
        previous_squared_norm = squared_norm
        direction = preconditioned_residual + beta * F.col("direction")
        direction_image = F.col("image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "solution": F.col("solution") + step_size * direction,
                "residual": F.col("residual") - step_size * direction_image,
            }
        )
    raise NotConvergedError(
        f"An equation is still off by {max_residual} after {max_steps} steps"
    )
