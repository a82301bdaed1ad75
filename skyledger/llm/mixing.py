"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` is expected to add ``r t p[d]``
tokens to domain ``d``. The rates are fitted by least squares so that these add up to the targets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from skyledger.llm.domains import DomainClassifier, predict_domains
from skyledger.llm.text import repeat_rows, document_join_condition
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import CheckpointFn, materialize, workspace

# Fitting stops when every domain is within ACCURACY of its target, or the rates change by less than TOLERANCE.
ACCURACY = 1e-3
TOLERANCE = 1e-4

_CHECKPOINT_INTERVAL = 8
_SAFETY_STEPS = 5000


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute a sampling rate for each distinct document so that domain token shares match ``weights``.

    Returns ``doc_id``, ``text_hash``, ``n_rows``, ``n_tokens``, the most likely ``domain`` (the first on
    ties), ``posteriors`` (``domain``, ``probability``), ``rate`` (0 to ``max_rate``) and ``copies``:
    the rate stochastically rounded using a hash of the document and ``seed``, so its expected value is the rate.

    ``total_tokens`` is the size of the mixture. It defaults to the corpus size, reduced as needed to keep
    the scarcest domain within ``max_rate``. If the targets are infeasible, the least-squares fit is used.
    Domains missing from ``weights`` get weight 0. The weight of a domain unknown to the classifier is
    redistributed among the others; if all are unknown, every rate is 1.
    Duplicate rows count once per occurrence and share one rate. Empty texts have a rate but no tokens.
    """
    if (
        max_rate <= 0
        or min(weights.values(), default=0) < 0
        or not any(weights.values())
    ):
        raise ValueError(
            "The maximum rate and at least one weight must be positive, and no weight negative."
        )
    with workspace(docs.sparkSession) as checkpoint:
        predictions = checkpoint(predict_domains(docs, classifier)).withColumn(
            "tokens", expr("n_rows * n_tokens")
        )
        domain_weights = [weights.get(domain, 0) for domain in classifier.domains]
        rates = fit_rates(
            predictions, domain_weights, max_rate, total_tokens, checkpoint
        )
        domain_names = lit(list(classifier.domains)).cast("array<string>")
        uniform_draw = (
            shiftrightunsigned(xxhash64("doc_id", "text_hash", lit(seed)), 11) / 2**53
        )
        plan = rates.select(
            "doc_id",
            "text_hash",
            "n_rows",
            "n_tokens",
            get(
                domain_names,
                array_position("posteriors", array_max("posteriors")).cast("int") - 1,
            ).alias("domain"),
            arrays_zip(
                domain_names.alias("domain"), col("posteriors").alias("probability")
            ).alias("posteriors"),
            "rate",
            floor(col("rate") + uniform_draw).alias("copies"),
        )
        return materialize(plan)


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat or drop each row of ``docs`` according to its ``copies`` from ``plan_mixture``, keeping all columns."""
    changes = plan.filter("copies != 1").select("doc_id", "text_hash", "copies")
    joined = docs.join(
        broadcast_if_small(changes), document_join_condition(docs, changes), "left"
    )
    return repeat_rows(joined, coalesce(changes["copies"], lit(1))).select(docs["*"])


def fit_rates(
    predictions: DataFrame,
    weights: Sequence[float],
    max_rate: float,
    total_tokens: float | None,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Add a ``rate`` to ``predictions`` (``tokens``, ``posteriors``) using accelerated projected gradient descent.

    Minimizes the sum over domains of ``(expected - target)^2 / available``. With distances weighted by
    tokens, the gradient has a Lipschitz constant of 1, so the step size is 1 and hard assignments
    converge in one step. The rates stay on the executors; each step collects one total per domain.
    """
    state = predictions.withColumns({"rate": lit(1.0), "rate_before": lit(1.0)})
    available_tokens, _ = _expected_tokens(state, len(weights))
    weights = [
        weight if available else 0
        for weight, available in zip(weights, available_tokens)
    ]
    if not any(weights):
        return state.drop("rate_before")
    shares = [weight / sum(weights) for weight in weights]
    if total_tokens is None:
        token_limits = (
            max_rate * available / share
            for available, share in zip(available_tokens, shares)
            if share
        )
        total_tokens = min(sum(available_tokens), *token_limits)

    targets = [share * total_tokens for share in shares]
    expected = previous_expected = available_tokens
    for step in range(_SAFETY_STEPS):
        momentum = step / (step + 3)
        # The totals are linear in the rates, so the lookahead totals need no extra pass over the data.
        residuals = [
            (
                (current + momentum * (current - previous) - target) / available
                if available
                else 0.0
            )
            for current, previous, target, available in zip(
                expected, previous_expected, targets, available_tokens
            )
        ]
        lookahead = col("rate") + momentum * (col("rate") - col("rate_before"))
        gradient = sum(_posterior(i) * residual for i, residual in enumerate(residuals))
        projected = least(
            greatest(lookahead - gradient, lit(0.0)), lit(float(max_rate))
        )
        state = state.withColumns({"rate": projected, "rate_before": col("rate")})
        if (step + 1) % _CHECKPOINT_INTERVAL == 0:
            state = checkpoint(state)
        previous_expected, (expected, rms_change) = expected, _expected_tokens(
            state, len(shares)
        )
        # With soft assignments a zero-weight domain never reaches zero, so its error is relative to total_tokens.
        targets_met = all(
            abs(current - target) <= ACCURACY * (target or total_tokens)
            for current, target in zip(expected, targets)
        )
        if targets_met or rms_change <= TOLERANCE * total_tokens / sum(
            available_tokens
        ):
            return state.drop("rate_before")
    raise RuntimeError(f"The mixing rates did not settle within {_SAFETY_STEPS} steps.")


def _posterior(domain_index: int) -> Column:
    return col("posteriors")[domain_index]


def _expected_tokens(state: DataFrame, n_domains: int) -> tuple[list[float], float]:
    """Return the expected tokens per domain and the token-weighted RMS of the last rate update."""
    tokens = col("tokens")
    mean_square_expr = try_divide(
        F.sum(tokens * F.pow(col("rate") - col("rate_before"), 2)), F.sum(tokens)
    )
    domain_sums = [
        F.sum(col("rate") * tokens * _posterior(i)) for i in range(n_domains)
    ]
    *totals, mean_square = (
        value or 0.0 for value in state.agg(*domain_sums, mean_square_expr).first()
    )
    return totals, math.sqrt(mean_square)
