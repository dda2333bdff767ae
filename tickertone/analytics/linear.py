"""Distributed solver for a sparse symmetric linear system stored in two DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tickertone.operators.scaling import materialize_lookup
from tickertone.scratch import materialize_with_metrics


def solve_symmetric(
    equations: DataFrame, edges: DataFrame, max_iterations: int = 500
) -> DataFrame:
    """Solve ``diagonal * value + sum(weight * value of other) = target`` for each ``node``'s ``value``.

    ``equations`` has ``node``, ``diagonal``, ``target`` and a per-equation residual ``tolerance``.
    ``edges`` holds the off-diagonal entries as ``node``, ``other`` and ``weight`` in both directions, and is
    read on every iteration. The system must be positive definite.

    Uses the Jacobi-preconditioned conjugate gradient variant of Chronopoulos and Gear (1989), which needs
    one join and one aggregation per iteration. Only three scalar aggregates are collected to the driver.
    """
    residual, zero = col("residual"), lit(0.0)
    scaled_residual = residual / col("diagonal")
    initial_state = equations.select(
        "node", "diagonal", "tolerance", col("target").cast("double").alias("residual")
    )
    state, join_hint = materialize_lookup(initial_state)
    state = state.withColumns({"value": zero, "direction": zero, "image": zero})
    prev_norm = prev_alpha = float("inf")

    for _ in range(max_iterations):
        neighbor_residuals = state.select(
            col("node").alias("other"), scaled_residual.alias("scaled")
        )
        edge_products = edges.join(join_hint(neighbor_residuals), "other").select(
            "node", (col("weight") * col("scaled")).alias("product")
        )
        terms = state.withColumn("product", residual).unionByName(
            edge_products, allowMissingColumns=True
        )
        state, metrics = materialize_with_metrics(
            terms.groupBy("node").agg(
                *[F.sum(name).alias(name) for name in terms.columns[1:]]
            ),
            norm=F.sum(residual * scaled_residual),
            curvature=F.sum(col("product") * scaled_residual),
            unmet=count_if(F.abs(residual) > col("tolerance")),
        )
        if not metrics["unmet"]:
            return state.select("node", "value")

        beta = metrics["norm"] / prev_norm
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / prev_alpha
        )
        direction = scaled_residual + beta * col("direction")
        matvec = col("product") + beta * col("image")
        state = state.withColumns(
            {
                "direction": direction,
                "image": matvec,
                "value": col("value") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        prev_norm, prev_alpha = metrics["norm"], alpha
    raise RuntimeError(f"The equations were not solved within {max_iterations} steps")
