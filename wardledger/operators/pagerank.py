"""Weighted PageRank using iterative joins, with checkpoints to truncate lineage.

Up to a constant factor, the scores solve `score = 1 + damping * inflow`, regardless of the scores
of dangling nodes. Each step is therefore one join and one sum with no global total, and several
steps run as a single query. Each such pass seeds the next with the linear combination of its steps
that minimizes the residual (reduced rank extrapolation), which converges several times faster.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wardledger.operators.joins import join_skewed
from wardledger.workspace import checkpoint

STEPS_PER_PASS = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from (`source`, `target`, `weight`) edges.

    Dangling nodes (those without outgoing edges) distribute their score uniformly. Scores sum to 1,
    with a total error below `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    transitions = checkpoint(_build_transitions(checkpoint(edges), damping))
    scores = transitions.filter("stays").select("source", lit(1.0).alias("x0"))
    residual, total = 1.0, 1.0
    while 2 * residual > tolerance * (1 - damping) * total:
        for step in range(STEPS_PER_PASS):
            scores = _propagate_scores(transitions, scores, step)
        scores, residual, total = _extrapolate_scores(checkpoint(scores))
    return scores.select(
        col("source").alias("node"), (col("x0") / total).alias("score")
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability as `share`.

    Each node also gets a self-loop, flagged by `stays`, that preserves its score history.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, weight * 0) AS (source, weight)"
    )
    nodes = endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = damping * col("weight") / col("outgoing")
    transitions = join_skewed(edges, nodes, ["source"]).select(
        "source", "target", share.alias("share"), lit(False).alias("stays")
    )
    return transitions.union(nodes.selectExpr("source", "source", "0D", "true"))


def _propagate_scores(
    transitions: DataFrame, scores: DataFrame, step: int
) -> DataFrame:
    """Run one iteration and append its scores as a new column."""
    previous_scores = [
        expr(f"max(x{n}) FILTER (WHERE stays) AS x{n}") for n in range(step + 1)
    ]
    # A node's degree is bounded by the node count, so the scores can keep their partitioning.
    return (
        transitions.join(scores.hint("shuffle_hash"), "source")
        .groupBy(col("target").alias("source"))
        .agg(*previous_scores, expr(f"1 + sum(share * x{step}) AS x{step + 1}"))
    )


def _extrapolate_scores(score_history: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the next pass's initial scores, a bound on their total residual, and their sum."""
    deltas = [f"(x{n + 1} - x{n})" for n in range(STEPS_PER_PASS)]
    score_columns = [f"x{n + 1}" for n in range(STEPS_PER_PASS)]
    gram_matrix = np.zeros((STEPS_PER_PASS, STEPS_PER_PASS))
    upper_indices = np.triu_indices(STEPS_PER_PASS)
    gram_matrix[upper_indices] = _collect_sums(
        score_history, [f"{deltas[i]} * {deltas[j]}" for i, j in zip(*upper_indices)]
    )
    gram_matrix += np.triu(gram_matrix, 1).T

    # Each row of `shifts` moves weight from the last step to another, so the weights sum to 1.
    last_step_weights = np.eye(STEPS_PER_PASS)[-1]
    shifts = np.eye(STEPS_PER_PASS)[:-1] - last_step_weights
    coefficients, *_ = np.linalg.lstsq(
        shifts @ gram_matrix @ shifts.T, shifts @ gram_matrix @ last_step_weights
    )
    extrapolated_weights = last_step_weights - coefficients @ shifts

    def build_weighted_sum(weights: np.ndarray, terms: list[str]) -> str:
        return " + ".join(
            f"{weight!r}D * {term}" for weight, term in zip(weights.tolist(), terms)
        )

    # Plain iteration always converges, so extrapolate only when it gives a smaller residual.
    candidates = [last_step_weights, extrapolated_weights]
    terms = [
        term
        for w in candidates
        for term in (
            f"abs({build_weighted_sum(w, deltas)})",
            build_weighted_sum(w, score_columns),
        )
    ]
    residuals, totals = np.reshape(
        _collect_sums(score_history, terms), (2, 2)
    ).T.tolist()
    best = int(np.argmin(residuals))
    scores = score_history.selectExpr(
        "source", f"{build_weighted_sum(candidates[best], score_columns)} AS x0"
    )
    return scores, residuals[best], totals[best]


def _collect_sums(df: DataFrame, terms: list[str]) -> list[float]:
    return list(df.selectExpr(*[f"coalesce(sum({term}), 0)" for term in terms]).first())
