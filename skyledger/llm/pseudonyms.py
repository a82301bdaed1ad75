"""Keyed, reversible, format-preserving pseudonymization.

A valid value is parsed into bounded integers (see ``formats``), which go through a mixed-radix
Feistel network (Black and Rogaway 2002, "Ciphers with Arbitrary Finite Domains").
This permutes the valid values of a given shape: equal values get equal pseudonyms in every
document and every run, and distinct values never collide, all without a lookup table or a shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from skyledger.llm.formats import FORMATS, Format
from skyledger.llm.text import let

ROUNDS = 10

# Don't match a value inside a word or as part of a longer dotted or dashed number.
_BEFORE = r"(?<![\p{L}\d])(?<!\d[.-])"
_AFTER = r"(?![\p{L}\d]|[.-]\d)"
# The exception is the date in a timestamp, which is directly followed by the time of day.
_TIME_OF_DAY = r"(?<=-\d\d-\d\d)(?=T\d\d:\d\d)"
# Every format requires one of these characters, and checking for them is far cheaper than the full patterns.
_PREFILTER_PATTERN = r"[\d@]"


def pseudonymize(
    docs: DataFrame, key: str, formats: Mapping[str, Format] = FORMATS
) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, ``n_replaced`` and the replaced ``kinds`` for each row.

    Values that fail validation, such as a number with a wrong check digit or the 30th of February,
    are left unchanged. Text length and a timestamp's time of day are preserved, and null text stays
    null. Rows are processed independently, so duplicate rows and null ids need no special handling.

    Anyone with ``key`` can reverse the pseudonyms, and it appears in the query plan, so treat the event
    logs as secret too. As in any random permutation, about one value in each domain maps to itself.
    """
    return _rewrite(docs, key, formats, direction=1)


def restore(
    docs: DataFrame, key: str, formats: Mapping[str, Format] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``. The result has the same columns."""
    return _rewrite(docs, key, formats, direction=-1)


def permute(fields: Column, key: Column, direction: int = 1) -> Column:
    """Apply a keyed Feistel permutation to an array of (``rank``, ``size``) and return the new ranks.

    The fields at even and odd indices form the network's two halves. A ``direction`` of -1 applies the inverse.
    """

    def apply_round(ranks: Column, round_no: Column) -> Column:
        def shift_ranks(seed: Column) -> Column:
            def shift_rank(rank: Column, index: Column) -> Column:
                digest = sha2(concat_ws(":", seed, index), 256)
                offset = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(rank + direction * offset, fields[index]["size"]).cast(
                    "int"
                )
                return when(index % 2 == round_no % 2, shifted).otherwise(rank)

            return transform(ranks, shift_rank)

        other_half = F.filter(ranks, lambda _, index: index % 2 != round_no % 2).cast(
            "array<string>"
        )
        return let(
            sha2(concat_ws(":", key, size(ranks), round_no, other_half), 256),
            shift_ranks,
        )

    return aggregate(lit(list(range(ROUNDS))[::direction]), fields["rank"], apply_round)


def _rewrite(
    docs: DataFrame, key: str, formats: Mapping[str, Format], direction: int
) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key.")
    text = col("text")
    pattern = f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats.values())})(?:{_AFTER}|{_TIME_OF_DAY})"

    def replace_match(value: Column) -> Column:
        def build_replacement(kind: Column) -> Column:
            def dispatch(format_fn: Callable[[Format], Column]) -> Column:
                return coalesce(
                    *(
                        when(kind == name, format_fn(fmt))
                        for name, fmt in formats.items()
                    )
                )

            format_key = concat_ws(":", lit(key), kind)
            ranks = let(
                dispatch(lambda fmt: fmt.fields(value)),
                lambda fields: permute(fields, format_key, direction),
            )
            pseudonym = let(
                ranks,
                lambda new_ranks: dispatch(lambda fmt: fmt.write(value, new_ranks)),
            )
            return struct(kind.alias("kind"), coalesce(pseudonym, value).alias("value"))

        kinds = [
            when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), name))
            for name, fmt in formats.items()
        ]
        return let(coalesce(*kinds), build_replacement)

    def build_result(matches: Column) -> Column:
        segments = zip_with(
            split(text, pattern),
            matches["value"],
            lambda gap, value: concat_ws("", gap, value),
        )
        kinds = F.filter(matches["kind"], lambda kind: kind.isNotNull())
        return struct(
            when(size(matches) > 0, concat_ws("", segments))
            .otherwise(text)
            .alias("text"),
            size(kinds).cast("long").alias("n_replaced"),
            kinds.alias("kinds"),
        )

    prefiltered = when(text.rlike(_PREFILTER_PATTERN), text).otherwise("")
    replacements = transform(
        regexp_extract_all(prefiltered, lit(pattern), 0), replace_match
    )
    return docs.select("doc_id", inline(array(let(replacements, build_result))))
