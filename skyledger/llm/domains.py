"""A naive Bayes classifier that predicts domain probabilities for each document."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    posexplode_outer,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from skyledger.llm.text import document_text, let, text_hash, split_words
from skyledger.scratch import materialize

FEATURES = 2**16

# Interpolation weight of the distribution pooled over all domains in a word's likelihood. Unlike
# add-one (Laplace) smoothing, this doesn't favour the domains with the fewest examples.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model. ``evidence`` has at most ``features`` rows: a ``feature`` and its per-domain ``log_ratios``."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    features: int
    evidence: DataFrame


def fit_classifier(
    examples_df: DataFrame, domains: Sequence[str], n_features: int = FEATURES
) -> DomainClassifier:
    """Fit on all of ``examples_df`` (``text``, ``domain``), hashing words into ``n_features`` buckets.

    Examples with a null or unlisted domain are ignored. A domain whose examples contain no words can't
    be predicted and is excluded from the classifier.
    """
    labelled_df = examples_df.filter(col("domain").isin(*domains))
    words_df = labelled_df.select(
        "domain", explode(split_words(document_text())).alias("word")
    )
    counts_df = materialize(
        words_df.groupBy("domain", _hashed_feature(n_features)).count()
    )
    word_counts = dict(counts_df.groupBy("domain").sum("count").collect())
    seen_domains = tuple(domain for domain in domains if domain in word_counts)
    total_words = sum(word_counts.values())

    def log_ratio(domain: str) -> Column:
        likelihood = (
            zeroifnull(F.sum(when(col("domain") == domain, col("count"))))
            / word_counts[domain]
        )
        return log(
            _SMOOTHING + (1 - _SMOOTHING) * likelihood / (F.sum("count") / total_words)
        )

    log_ratios = array(*map(log_ratio, seen_domains)).cast("array<double>")
    evidence_df = materialize(
        counts_df.groupBy("feature").agg(log_ratios.alias("log_ratios"))
    )
    return DomainClassifier(
        seen_domains,
        tuple(word_counts[domain] / total_words for domain in seen_domains),
        n_features,
        evidence_df,
    )


def predict_domains(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_rows``, ``n_tokens`` (words) and ``posteriors`` per distinct document.

    ``n_rows`` is the document's row count in ``docs``. Posteriors follow the order of the classifier's
    domains, and a text with no known words gets the priors. Words are far from independent, so the summed
    log ratios are divided by the square root of the word count, which keeps posteriors soft for mixed texts.
    """
    keyed_df = docs.select("doc_id", text_hash(), "text")
    words_df = keyed_df.select(
        "doc_id",
        "text_hash",
        posexplode_outer(split_words(document_text())).alias("place", "word"),
    )
    scored_words_df = words_df.withColumn(
        "feature", when(col("word").isNotNull(), _hashed_feature(classifier.features))
    ).join(broadcast(classifier.evidence), "feature", "left")
    totals_df = scored_words_df.groupBy("doc_id", "text_hash").agg(
        count_if(zeroifnull("place") == 0).alias("n_rows"),
        count("word").alias("n_words"),
        *(
            F.sum(col("log_ratios")[i]).alias(f"evidence_{i}")
            for i in range(len(classifier.domains))
        ),
    )
    n_tokens = expr("n_words div n_rows")
    damping = col("n_rows") * sqrt(greatest(n_tokens, lit(1)))
    scores = [
        log(lit(prior)) + zeroifnull(f"evidence_{i}") / damping
        for i, prior in enumerate(classifier.priors)
    ]
    posteriors = let(array(*scores).cast("array<double>"), _softmax)
    return totals_df.select(
        "doc_id",
        "text_hash",
        "n_rows",
        n_tokens.alias("n_tokens"),
        posteriors.alias("posteriors"),
    )


def _hashed_feature(n_features: int) -> Column:
    return pmod(F.hash("word"), lit(n_features)).alias("feature")


def _softmax(scores: Column) -> Column:
    def normalize(exp_scores: Column) -> Column:
        return let(
            aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x),
            lambda total: transform(exp_scores, lambda x: x / total),
        )

    return let(
        let(
            array_max(scores),
            lambda max_score: transform(scores, lambda x: exp(x - max_score)),
        ),
        normalize,
    )
