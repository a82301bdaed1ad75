"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    inline,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text, "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at every reference, which inside a lambda means
    once per array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def text_hash() -> Column:
    """Return ``text_hash``, which together with ``doc_id`` identifies a document even if IDs are null or duplicated."""
    return xxhash64("text").alias("text_hash")


def document_join_condition(docs: DataFrame, annotations: DataFrame) -> Column:
    """Build the condition for joining ``docs`` to a table keyed by ``doc_id`` and ``text_hash``."""
    return docs["doc_id"].eqNullSafe(annotations["doc_id"]) & (
        xxhash64(docs["text"]) == annotations["text_hash"]
    )


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times. Inlining empty structs adds no columns, which avoids name collisions."""
    return df.select("*", inline(array_repeat(struct(), times.cast("int"))))
