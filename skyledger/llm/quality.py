"""Rule-based quality filtering: a table of thresholds, compiled into one projection."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from skyledger.llm.text import (
    WORD_PATTERN,
    document_text,
    let,
    split_lines,
    split_words,
)


class Rule(NamedTuple):
    """Inclusive bounds that a document's ``measure`` must satisfy. None means unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


# Documents that are too short or highly repetitive are always rejected, regardless of the other rules.
BASE_RULES = (
    Rule("words", least=50),
    Rule("repeated_word_share", most=0.5),
)

# The measures follow Rae et al. (2021), "Scaling Language Models", appendix A.1.
WEB_TEXT_RULES = (
    Rule("mean_word_length", least=3, most=10),
    Rule("symbols_per_word", most=0.1),
    Rule("alphabetic_word_share", least=0.8),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.5),
    Rule("bullet_line_share", most=0.9),
    Rule("ellipsis_line_share", most=0.3),
)

# Common English, German, French and Spanish function words, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by are have this
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par avec sur
    el y los se del las por con no una su para es al lo
    """.split())

_SYMBOL = r"[#*$%&|<>]"
_BULLET = r"^\s*[-*•‣◦▪]\s"
_ELLIPSES = ("...", "…")

# Each measure is a count or a ratio of two counts, given as (numerator, denominator).
MEASURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "alphabetic_word_share": ("n_alphabetic_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

_WINDOW_WORDS = 3


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = WEB_TEXT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the counts behind the measures, and the rule results for each row of ``docs``.

    ``base_failed`` is true if any of ``BASE_RULES`` fails, ``failed_rules`` lists the measure of every
    failed rule, and ``kept`` is true if all rules pass. Lines without words are ignored. A null or empty
    text has zero counts and ratios, so it fails the minimum length. Rows are evaluated independently
    and without a shuffle, so duplicate rows and null ids need no special handling.
    """
    return docs.select("doc_id", inline(array(_assessment(rules, stop_words))))


def keep_passing(
    docs: DataFrame,
    rules: Sequence[Rule] = WEB_TEXT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``assess_quality``, preserving all columns."""
    return docs.filter(_assessment(rules, stop_words)["kept"])


def _assessment(rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    if unknown := {rule.measure for rule in rules} - MEASURES.keys():
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; choose from {sorted(MEASURES)}."
        )

    def evaluate_rules(counts: Column) -> Column:
        failed = _failed_rules(counts, [*BASE_RULES, *rules])
        return struct(
            *(
                counts[name].alias(name)
                for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")
            ),
            counts["n_repeat_words"].alias("n_repeat_words"),
            (size(_failed_rules(counts, BASE_RULES)) > 0).alias("base_failed"),
            (size(failed) == 0).alias("kept"),
            failed.alias("failed_rules"),
        )

    text = document_text()
    tokenized = struct(
        split_words(text).alias("words"),
        F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(
        let(
            tokenized, lambda doc: _counts(text, doc["words"], doc["lines"], stop_words)
        ),
        evaluate_rules,
    )


def _failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    failures = []
    for measure, lower_bound, upper_bound in rules:
        numerator, denominator = MEASURES[measure]
        value = (
            counts[numerator] / greatest(counts[denominator], lit(1))
            if denominator
            else counts[numerator]
        )
        failures.append(
            when((value < lit(lower_bound)) | (value > lit(upper_bound)), measure)
        )
    return F.filter(array(*failures), lambda name: name.isNotNull())


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def ends_with_ellipsis(line: Column) -> Column:
        return array_contains(
            array(
                *(rtrim(line, lit(" \t\r")).endswith(suffix) for suffix in _ELLIPSES)
            ),
            True,
        )

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_alphabetic_words": count_matching(words, lambda word: word.rlike(r"\p{L}")),
        "n_stop_words": count_matching(
            words, lambda word: lower(word).isin(*stop_words)
        ),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching(lines, lambda line: line.rlike(_BULLET)),
        "n_ellipsis_lines": count_matching(lines, ends_with_ellipsis),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, avoiding quadratic time."""
    starts = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    ngrams = transform(
        starts,
        lambda _, start: struct(
            concat_ws(
                " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
            ).alias("text"),
            start.alias("start"),
        ),
    )

    def find_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, index: (
                ngram["text"] == get(sorted_ngrams, index - 1)["text"]
            )
            | (ngram["text"] == get(sorted_ngrams, index + 1)["text"]),
        )

    covered_positions = transform(
        let(sort_array(ngrams), find_duplicates),
        lambda ngram: array(
            *(ngram["start"] + offset for offset in range(_WINDOW_WORDS))
        ),
    )
    return size(array_distinct(flatten(covered_positions)))
