"""Weighted PageRank with Chebyshev acceleration (Golub and Varga, 1961)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.graph.network import Network
from marquee.graph.sums import group_sums
from marquee.sources.scratch import checkpoint

_ITERATIONS_PER_CHECK = 4

# This value divided by sqrt(1 - damping) is enough iterations to reach floating-point precision.
_MAX_ITERATIONS = 40


def pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the PageRank ``score`` of each non-isolated node, normalized to a mean of 1.

    A node receives each group's total minus its own contribution, so an iteration costs one
    value per membership rather than per edge. Edges are symmetric, which allows Chebyshev
    extrapolation and cuts the iteration count to less than a third. Iteration stops when every
    score's relative residual is within ``tolerance``.

    Between convergence checks, only contribution deltas are sent, in single precision. Check
    iterations send the full contributions in double precision, so rounding errors do not
    accumulate.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    score, previous_score, power_score, acceleration = map(
        F.col, ("score", "previous", "plain", "boost")
    )
    contribution = score / F.col("strength")
    power_update = (
        1 - damping + damping * (F.col("totals") - F.col("groups") * contribution)
    )
    # The acceleration factor is a column, not a literal, so all iterations reuse generated code.
    extrapolation = {
        "score": previous_score
        + F.coalesce(acceleration, F.lit(1.0)) * (power_score - previous_score),
        "previous": score,
        "boost": 1 / (1 - damping**2 / 4 * F.coalesce(acceleration, F.lit(2.0))),
    }
    residual = F.max(F.abs(power_score - previous_score) / power_score)

    initial_state = {
        "score": F.lit(1.0),
        "previous": F.lit(1.0),
        "boost": F.lit(None).cast("double"),
    }
    initial_state |= {"sent": F.lit(0.0), "totals": F.lit(0.0)}
    with group_sums(network) as sums:
        state = checkpoint(sums.placed(network.strengths()).withColumns(initial_state))
        for iteration in range(1, math.ceil(_MAX_ITERATIONS / math.sqrt(1 - damping))):
            check_convergence = iteration % _ITERATIONS_PER_CHECK == 0
            if check_convergence:
                nodes = sums.add(state, contribution).withColumn("totals", F.col("sum"))
            else:
                nodes = sums.add(state, contribution - F.col("sent"), "float32")
                nodes = nodes.withColumn("totals", F.col("totals") + F.col("sum"))
            nodes = nodes.withColumns({"plain": power_update, "sent": contribution})
            state = checkpoint(nodes.withColumns(extrapolation).drop("sum"))
            if check_convergence:
                if (state.agg(residual).first()[0] or 0) <= tolerance * (1 - damping):
                    return state.select("node", power_score.alias("score"))
    raise ArithmeticError(f"PageRank did not reach the tolerance {tolerance}")
