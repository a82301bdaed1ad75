"""Tests that set-similarity line deduplication matches a brute-force all-pairs comparison."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import udf

from skyledger.llm import line_dedup, queries
from skyledger.llm.line_dedup import remove_similar_lines
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    with_edge_case_rows,
    split_words,
    write_table,
)


def brute_force_dedup_lines(rows, threshold):
    def sort_key(doc_id, line_no):
        return math.inf if doc_id is None else doc_id, line_no

    all_lines = [
        (sort_key(doc_id, i), set(split_words(line)))
        for doc_id, text in rows
        for i, line in enumerate_lines(text)
    ]

    def has_earlier_match(line_key, words):
        return words and any(
            len(words & other) >= threshold * len(words | other)
            for key, other in all_lines
            if key < line_key
        )

    for doc_id, text in rows:
        removed = [
            i
            for i, line in enumerate_lines(text)
            if has_earlier_match(sort_key(doc_id, i), set(split_words(line)))
        ]
        yield doc_id, text and "\n".join(
            line for i, line in enumerate_lines(text) if i not in removed
        ), removed


def enumerate_lines(text):
    return enumerate((text or "").split("\n"))


def generate_near_duplicates(seed):
    """Generate texts whose lines are random edits of a few originals, with similarities near the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(1500)]
    originals = [
        rng.sample(vocabulary[: 20 + 3 * size], size)
        for size in (1, 2, 4, 5, 9, 10, 18, 40, 99, 101, 450)
    ]

    def make_variant():
        original = rng.choice(originals)
        max_edits = math.ceil(len(original) * 0.15)
        retained_words = rng.sample(original, len(original) - rng.randint(0, max_edits))
        return " ".join(
            retained_words + rng.sample(vocabulary, rng.randint(0, max_edits))
        )

    return ["\n".join(make_variant() for _ in range(5)) for _ in range(80)]


@pytest.mark.parametrize(
    "threshold, counters, common_level",
    [("0.8", 2**12, 17), ("0.7", 8, 12), ("1", 64, 3)],
)
def test_dedup_matches_brute_force(
    spark, monkeypatch, threshold, counters, common_level
):
    monkeypatch.setattr(line_dedup, "_COMMON_LEVEL", common_level)
    rows = with_edge_case_rows(generate_near_duplicates(counters))
    docs = make_documents_df(spark, rows)
    result = remove_similar_lines(docs, float(threshold), counters, report_as="removed")
    assert result.columns == [*docs.columns, "removed"]
    assert_rows(
        result.select("doc_id", "text", "removed"),
        brute_force_dedup_lines(rows, Fraction(threshold)),
    )


def test_threshold_boundaries_chained_matches_and_long_lines(spark, tmp_path):
    words = [f"w{i}" for i in range(30_000)]
    rows = [
        (1, "a b c d\n\np q r"),
        (2, "d c b a e a\n\np q r s"),
        (3, "b c d e"),
        (4, " ".join(words)),
        (5, " ".join(words[6000:]) + "\n" + " ".join(words[:23_999])),
    ]
    result = queries.deduplicated_lines(spark, write_table(tmp_path, "documents", rows))
    expected = [
        (*rows[0], [], 0),
        (2, "\np q r s", [0], 1),
        (3, "", [0], 1),
        (*rows[3], [], 0),
    ]
    assert_rows(result, [*expected, (5, " ".join(words[:23_999]), [0], 1)])


def test_duplicate_cluster_yields_few_candidate_pairs_when_unrelated_earlier_lines_share_words(
    spark, monkeypatch
):
    original = [f"w{i}" for i in range(30)]
    unrelated = "\n".join(
        " ".join([word] * repeats) for word in original for repeats in range(1, 41)
    )
    rows = [
        (0, unrelated),
        *((i, " ".join([*original, f"edit{i}"])) for i in range(1, 201)),
    ]
    original_verify = line_dedup._verify
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(
            pairs.filter("doc > 0").select("doc", "other_doc").distinct().count()
        )
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    result = remove_similar_lines(
        make_documents_df(spark, rows), counters=2**12
    ).select("doc_id", "text")
    assert_rows(
        result, [(0, "\n".join(original)), rows[1], *((i, "") for i in range(2, 201))]
    )
    assert sum(pair_counts) < 2 * len(rows)


def test_lines_without_candidates_are_tokenized_once_and_cache_is_released(
    spark, monkeypatch
):
    sc = spark.sparkContext
    original_pieces = line_dedup._pieces
    split_count = sc.accumulator(0)
    cached_before = set(sc._jsc.getPersistentRDDs())

    @udf("array<string>")
    def count_splits(words):
        split_count.add(1)
        return words

    monkeypatch.setattr(
        line_dedup, "_pieces", lambda line: count_splits(original_pieces(line))
    )
    rows = [(i, f"a{i} b{i}\nc{i}\td{i}") for i in range(20)]
    assert_rows(
        remove_similar_lines(make_documents_df(spark, rows), counters=64).select(
            "doc_id", "text"
        ),
        rows,
    )
    assert split_count.value == 2 * len(rows)
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before


def test_line_in_duplicate_rows_is_retained_and_later_matches_are_removed(spark):
    rows = [*[(1, "a b c d e")] * 3, (2, "a b c d e"), (3, "a b c d e f")]
    result = remove_similar_lines(make_documents_df(spark, rows), counters=8).select(
        "doc_id", "text"
    )
    assert_rows(result, [*rows[:3], (2, ""), (3, "")])


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_similar_lines(make_documents_df(spark, []), counters=8).collect() == []
    )
