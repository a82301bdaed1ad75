"""Weighted PageRank."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import materialize, workspace

_STEPS_PER_ROUND = 8
_MAX_ROUNDS = 200


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in ``edges`` (src, dst, weight). Scores sum to 1.

    Teleportation and dangling nodes contribute the same amount to every node. The scores are therefore
    proportional to the solution of ``x = 1 + damping * inflow(x)``, which needs no global sum per step.
    Each round propagates the residual along the edges several times, then adds the linear combination
    of those vectors that minimizes the residual (restarted GMRES). Rounds repeat until the residual's
    L1 norm is at most ``tolerance`` times the total score.
    """
    with workspace(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges)
        out_degrees = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
        share = (damping * col("weight") / col("outflow")).alias("share")
        shares = edges.join(broadcast_if_small(out_degrees), "src").select(
            col("src").alias("node"), "dst", share
        )
        nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
        # A zero-weight self-loop preserves each node's own columns through the aggregation.
        transitions = checkpoint(shares.union(nodes.select("node", "node", lit(0.0))))

        state = nodes.selectExpr("node", "0D AS score", "1D AS flow_0")
        for _ in range(_MAX_ROUNDS):
            for step in range(_STEPS_PER_ROUND):
                passthrough = [
                    expr(f"max(if(node = dst, {name}, NULL)) AS {name}")
                    for name in state.columns[1:]
                ]
                inflow = expr(f"sum(share * flow_{step}) AS flow_{step + 1}")
                state = (
                    transitions.join(state, "node")
                    .groupBy("dst")
                    .agg(*passthrough, inflow)
                    .withColumnRenamed("dst", "node")
                )
            state = _extrapolate_scores(checkpoint(state))
            total_score, residual_norm = state.agg(
                F.sum("score"), F.sum(F.abs("flow_0"))
            ).first()
            if total_score is None or residual_norm <= tolerance * total_score:
                return materialize(
                    state.select("node", (col("score") / total_score).alias("score"))
                )
    raise RuntimeError(f"PageRank did not converge within {_MAX_ROUNDS} rounds.")


def _extrapolate_scores(state: DataFrame) -> DataFrame:
    """Apply one GMRES update. Adding ``flow_i`` to the scores reduces the residual by ``flow_i - flow_(i+1)``."""
    steps = range(_STEPS_PER_ROUND)
    deltas = [f"(flow_{step} - flow_{step + 1})" for step in steps]
    # Scale errors by each node's estimated score; every step is a contraction in this weighted norm.
    scale = f"greatest(1, score + {' + '.join(f'flow_{step}' for step in steps)})"
    products = (
        f"zeroifnull(sum({left} * {right} / size))"
        for left in deltas
        for right in (*deltas, "flow_0")
    )
    system = np.reshape(
        state.withColumn("size", expr(scale)).selectExpr(*products).first(),
        (len(steps), -1),
    )
    coefficients = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-13)[
        0
    ].tolist()
    return state.select(
        "node",
        (
            col("score")
            + sum(coefficients[step] * col(f"flow_{step}") for step in steps)
        ).alias("score"),
        (
            col("flow_0")
            - sum(coefficients[step] * expr(deltas[step]) for step in steps)
        ).alias("flow_0"),
    )
