"""Tests for domain posteriors and the sampling rates fitted to them."""

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.domains import fit_classifier, predict_domains
from skyledger.llm.mixing import apply_mixture, fit_rates, plan_mixture
from skyledger.scratch import materialize
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_edge_case_rows,
    split_words,
)


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [
        (generate_text(i, 400, stem, 50), stem) for i, stem in enumerate(["cat", "dog"])
    ]
    examples += [(None, "cat"), ("unlabelled", None), ("", "eel"), ("other", "fox")]
    return fit_classifier(
        spark.createDataFrame(examples, "text string, domain string"),
        ["cat", "dog", "eel"],
    )


def expected_tokens(plan):
    return sum(
        row.rate * row.n_tokens * row.n_rows * np.array([p for _, p in row.posteriors])
        for row in plan
    )


def test_posteriors_are_confident_for_single_domain_texts_and_soft_for_mixed_texts(
    spark, classifier
):
    cat_text = generate_text(5, 100, "cat", 50)
    dog_text = generate_text(6, 100, "dog", 50)
    rows = predict_domains(
        make_documents_df(
            spark, enumerate([cat_text, dog_text, f"{cat_text} {dog_text}", None])
        ),
        classifier,
    ).collect()
    cat, dog, mixed, empty = (row.posteriors for row in sorted(rows))
    assert classifier.domains == ("cat", "dog")
    assert (
        cat[0] > 0.99
        and dog[1] > 0.99
        and 0.2 < mixed[0] < 0.8
        and empty == pytest.approx([0.5, 0.5])
    )


def test_classifies_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    model = fit_classifier(
        docs.filter("doc_id % 3 = 0").withColumnRenamed("lang", "domain"),
        ["en", "de", "fr", "es"],
    )
    rows = (
        predict_domains(docs.filter("doc_id % 3 > 0"), model)
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        np.mean([model.domains[np.argmax(row.posteriors)] == row.lang for row in rows])
        > 0.97
    )


@pytest.mark.parametrize(
    "weights, feasible", [([0.25, 0.35, 0.4], True), ([1, 0, 0], False)]
)
def test_rates_solve_least_squares_for_soft_assignments(spark, weights, feasible):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 100, 200)
    posteriors = rng.dirichlet([1, 0.5, 0.5], 200)
    posteriors_df = spark.createDataFrame(
        list(zip(tokens.tolist(), posteriors.tolist())), ["tokens", "posteriors"]
    )
    rows = fit_rates(
        materialize(posteriors_df.coalesce(1)), weights, 3.0, 8000, materialize
    ).collect()
    tokens, posteriors, rates = map(np.array, zip(*rows))
    residual = (rates * tokens) @ posteriors - 8000 * np.array(weights)
    gradient = posteriors @ (residual / (tokens @ posteriors))
    assert np.abs(np.clip(rates - gradient, 0, 3) - rates).max() < 0.005
    assert (
        (np.abs(residual).max() < 8) == feasible
        and 0 <= rates.min()
        and rates.max() <= 3
    )


def test_plan_meets_target_weights_and_applies_to_edge_case_rows(spark, classifier):
    rows = with_edge_case_rows(
        generate_text(i, 60 if i else 6000, "dog" if i % 4 == 1 else "cat", 50)
        for i in range(400)
    )
    docs = make_documents_df(spark, rows)
    plan = plan_mixture(docs, classifier, {"cat": 1, "dog": 1, "eel": 5})
    plan_rows = plan.collect()
    total_tokens = sum(len(split_words(text)) for _, text in rows)
    assert expected_tokens(plan_rows) == pytest.approx(
        [total_tokens / 2, total_tokens / 2], rel=1e-3
    )
    assert all(abs(row.copies - row.rate) < 1 for row in plan_rows)
    assert sum(row.copies for row in plan_rows) == pytest.approx(
        sum(row.rate for row in plan_rows), rel=0.07
    )
    mixed_df = apply_mixture(docs, plan)
    assert mixed_df.columns == docs.columns
    assert_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan_rows for _ in range(row.copies * row.n_rows)],
    )


def test_scarcest_domain_limits_output_size_without_upsampling(spark, classifier):
    docs = make_documents_df(
        spark,
        enumerate(
            generate_text(i, 100, "cat" if i % 4 else "dog", 50) for i in range(40)
        ),
    )
    plan_rows = plan_mixture(
        docs, classifier, {"cat": 2, "dog": 1}, max_rate=1
    ).collect()
    assert expected_tokens(plan_rows) == pytest.approx([2000, 1000], rel=1e-3)
    assert plan_mixture(docs.limit(0), classifier, {"cat": 1}).collect() == []


def test_mixing_rates_meet_production_target_weights(spark, data_root):
    rows = (
        queries.mixing_rates(spark, str(data_root / "sf0.01"))
        .selectExpr("*", "1 AS n_rows")
        .collect()
    )
    totals = expected_tokens(rows)
    assert len(rows) == 1000 and totals / totals.sum() == pytest.approx(
        [0.5, 0.175, 0.175, 0.15, 0], abs=0.002
    )
