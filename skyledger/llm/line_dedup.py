"""Near-duplicate line removal using an exact set-similarity join.

The join follows Xiao et al. (2008), "Efficient Similarity Joins for Near Duplicate Detection".
With the words of each line sorted by ascending frequency, two similar lines share a word in their
short prefixes. Pairs joined on such a word must pass the length and positional filters and the
bitmap filter of Sandes et al. (2020), and the remaining pairs are verified on their actual words.
Word hash collisions can only add candidates.

One earlier match is enough to remove a line, so duplicate clusters are never expanded into all their
pairs. Exact duplicates are removed by an aggregation, most near duplicates match their best candidate,
and only the lines still unmatched after that are paired with all their candidates.
"""

import math
import operator
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    get,
    inline,
    lag,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.conditions import any_of
from skyledger.llm.text import document_text, let, split_lines, split_words
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import CheckpointFn, materialize, workspace

THRESHOLD = 0.8
FREQUENCY_COUNTERS = 2**20

# To avoid skew, entries for a word that occurs in at least 2**_COMMON_LEVEL lines are spread across tasks.
_COMMON_LEVEL = 17
_SALT_BUCKETS = 8
# A word is frequent if at least 2**_FREQUENT_WORD_LEVEL lines of similar length have candidates on it.
_FREQUENT_WORD_LEVEL = 4
# Long lines saturate the bitmap, so require one extra shared prefix word per this many words of overlap.
_OVERLAP_PER_EXTRA_MATCH = 80
# Words are encoded as ints with the frequency level in the bits above the hash, so rare words sort first.
_LEVELS, _HASH_BITS = 32, 27
_BITMAPS = ("lower_bits", "upper_bits")
# Pack 2**_SLOT_BITS counters per row to fit Spark's fast aggregation hash map and shuffle fewer rows.
_SLOT_BITS = 4
# Intermediate tables are mostly hashes, for which Parquet would build dictionaries only to discard them.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}

_POSITION_KEY = ["doc", "line_no"]
_OTHER_POSITION_KEY = ["other_doc", "other_line_no"]
_LINE_KEY = [*_POSITION_KEY, "text_hash"]


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    counters: int = FREQUENCY_COUNTERS,
    report_as: str | None = None,
) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are ordered by ``doc_id`` (nulls last), then by line number. The earlier line may be in the
    same document, and counts even if it is itself removed. Lines with the same id and line number, as
    in duplicate rows, tie and don't remove each other. Lines with no words are always kept, null text
    stays null, and text with every line removed becomes an empty string.

    All rows and columns are kept. ``report_as`` names a column to add or replace with the zero-based
    numbers of the removed lines. ``counters`` is the number of hash buckets for word frequencies and must be
    a power of two. More buckets rank rare words better, which is faster on a large corpus but never
    changes the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    text = docs["text"]
    doc_id = coalesce(docs["doc_id"].cast("long"), lit(2**63 - 1))
    texts = docs.select(
        doc_id.alias("doc"),
        xxhash64(text).alias("text_hash"),
        document_text().alias("text"),
    )
    with workspace(docs.sparkSession, **_NO_DICTIONARY_ENCODING) as checkpoint:
        duplicates = _find_duplicate_lines(
            texts, Fraction(threshold).limit_denominator(10**6), counters, checkpoint
        )
        removals = materialize(
            duplicates.groupBy("doc", "text_hash").agg(
                sort_array(collect_set("line_no")).alias("gone")
            )
        )

    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), removals["gone"]
        )
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    columns = {name: docs["`" + name.replace("`", "``") + "`"] for name in docs.columns}
    columns["text"] = when(removals["gone"].isNull(), text).otherwise(
        let(split_lines(text), rebuild_text)
    )
    if report_as:
        columns[report_as] = coalesce(removals["gone"], array())
    join_condition = (doc_id == removals["doc"]) & (
        xxhash64(text) == removals["text_hash"]
    )
    joined = docs.join(broadcast_if_small(removals), join_condition, "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _find_duplicate_lines(
    texts: DataFrame, threshold: Fraction, counters: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the keys of all lines that are exact or near duplicates of an earlier line."""
    lines = texts.select(
        "doc",
        "text_hash",
        posexplode(split_lines(col("text"))).alias("line_no", "line"),
    )
    sketches = _materialize_sketches(lines, threshold, counters, checkpoint)
    exact_duplicates, distinct_sketches = _split_exact_duplicates(sketches, checkpoint)
    candidates = checkpoint(_candidate_entries(distinct_sketches, threshold))
    candidate_lines = checkpoint(_fetch_lines(texts, candidates, checkpoint))

    first_pass_matches = checkpoint(
        _verify(
            _best_candidate_pairs(candidates, threshold, checkpoint),
            candidate_lines,
            threshold,
        )
    )
    unmatched = candidates.join(
        candidate_lines.join(first_pass_matches, _LINE_KEY, "left_anti"),
        _POSITION_KEY,
        "left_semi",
    )
    remaining_pairs = _candidate_pairs(unmatched, candidates, threshold)
    return exact_duplicates.union(first_pass_matches).union(
        _verify(remaining_pairs, candidate_lines, threshold)
    )


def _materialize_sketches(
    lines: DataFrame, threshold: Fraction, counters: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Count words and build sketches with one scan of the text. Caching the hash arrays is cheaper than Parquet."""
    hashed_lines = _hash_words(lines).persist(StorageLevel.DISK_ONLY)
    try:
        return checkpoint(
            _build_sketches(
                hashed_lines,
                checkpoint(_count_words(hashed_lines, counters)),
                counters,
                threshold,
            )
        )
    finally:
        hashed_lines.unpersist(blocking=True)


def _place(column_prefix: str = "") -> Column:
    return struct(*(col(column_prefix + name).alias(name) for name in _POSITION_KEY))


def _pieces(line: Column) -> Column:
    """Split a line into words, possibly with empty strings. Splitting on spaces is twice as fast as a regex."""
    has_other_whitespace = any_of(line.contains(char) for char in "\t\x0b\x0c\r")
    return when(has_other_whitespace, split_words(line)).otherwise(split(line, " "))


def _word_set(line: Column) -> Column:
    return array_except(_pieces(line), lit([""]))


def _hash_words(lines: DataFrame) -> DataFrame:
    """Compute each line's ``digest`` and the ``hashes`` of its distinct words."""
    return lines.select(
        *_LINE_KEY,
        unhex(substring(sha2("line", 256), 1, 32)).alias("digest"),
        transform(_word_set(col("line")), lambda word: F.hash(word)).alias("hashes"),
    )


def _counter_index(word_hash: Column, counters: int) -> Column:
    return word_hash.bitwiseAND(counters - 1)


def _count_words(hashed_lines: DataFrame, counters: int) -> DataFrame:
    """Return a single row with an array of every counter's frequency *level*: the log2 of its line count."""
    occurrences = hashed_lines.select(explode("hashes").alias("word")).select(
        _counter_index(col("word"), counters).alias("counter")
    )
    slots_per_row = 2**_SLOT_BITS
    row_id = shiftright("counter", _SLOT_BITS)
    slot = col("counter").bitwiseAND(slots_per_row - 1)
    slots = occurrences.select(row_id.alias("id"), slot.alias("slot"))
    counts = slots.groupBy("id").agg(
        *(count_if(col("slot") == i).alias(f"n{i}") for i in range(slots_per_row))
    )

    def encode_level(count: Column) -> Column:
        level = least(zeroifnull(floor(log2(count))), lit(_LEVELS - 1))
        return ((level - _LEVELS // 2) * 2**_HASH_BITS).cast("int")

    all_row_ids = hashed_lines.sparkSession.range(
        math.ceil(counters / slots_per_row)
    ).select(col("id").cast("int"))
    levels = transform(array(*counts.columns[1:]), encode_level)
    rows = all_row_ids.join(counts, "id", "left").select("id", levels.alias("levels"))
    return rows.agg(
        flatten(sort_array(collect_list(struct("id", "levels")))["levels"]).alias(
            "levels"
        )
    )


def _frequency_level(word: Column) -> Column:
    return shiftright(word, _HASH_BITS) + _LEVELS // 2


def _build_sketches(
    hashed_lines: DataFrame, levels: DataFrame, counters: int, threshold: Fraction
) -> DataFrame:
    """Build the sketch used by the filters (size, prefix and bitmap) for each line with at least one word."""

    def encode_word(word_hash: Column) -> Column:
        level = zeroifnull(col("levels")[_counter_index(word_hash, counters)])
        return level.bitwiseOR(shiftrightunsigned(word_hash, 32 - _HASH_BITS))

    def flip_bit(bitmap: Column, word_hash: Column) -> Column:
        return bitmap.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), word_hash)
        )

    def flip_upper_bit(bitmap: Column, word_hash: Column) -> Column:
        return call_function("if", word_hash < 0, flip_bit(bitmap, word_hash), bitmap)

    sorted_words = sort_array(transform("hashes", encode_word))
    # A scalar subquery sends the counters to each task once instead of joining them to every word.
    nonempty_lines = hashed_lines.filter(F.size("hashes") > 0).withColumn(
        "levels", levels.scalar()
    )

    # Each word flips one of 128 bits, selected by the sign and the lowest six bits of its hash.
    size = F.size("hashes").cast("long")
    empty_bitmap = lit(0).cast("long")
    sketches = nonempty_lines.select(
        *_LINE_KEY,
        "digest",
        size.alias("size"),
        F.slice(
            sorted_words,
            1,
            _max_missing_words(size, threshold) + _min_prefix_overlap(size, threshold),
        ).alias("prefix"),
        aggregate("hashes", empty_bitmap, flip_bit).alias("lower_bits"),
        aggregate("hashes", empty_bitmap, flip_upper_bit).alias("upper_bits"),
    )
    return sketches.withColumns(
        {
            "lower_bits": col("lower_bits").bitwiseXOR(col("upper_bits")),
            "last_level": _frequency_level(element_at("prefix", -1)),
            "sketch_id": monotonically_increasing_id(),
        }
    )


def _max_missing_words(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a line's words that can be missing from a matching line."""
    return floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )


def _min_prefix_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the number of words two prefixes must share. Each beyond the first extends the prefixes by one word."""
    return 1 + floor(size * float(threshold / _OVERLAP_PER_EXTRA_MATCH))


def _split_exact_duplicates(
    sketches: DataFrame, checkpoint: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of exact duplicates of earlier lines, and one sketch per distinct line."""
    first_occurrence = F.min(struct(*_POSITION_KEY, "sketch_id"))
    groups = sketches.groupBy("digest").agg(
        first_occurrence.alias("first"), F.count("*").alias("n")
    )
    duplicate_groups = broadcast_if_small(
        checkpoint(
            _with_other_prefix(groups.filter("n > 1").select("digest", "first.*"))
        )
    )
    same_digest = col("digest") == col("other_digest")
    duplicates = sketches.join(
        duplicate_groups, same_digest & (_place("other_") < _place()), "left_semi"
    )
    distinct_sketches = sketches.join(
        duplicate_groups,
        same_digest & (col("other_sketch_id") != col("sketch_id")),
        "left_anti",
    )
    return duplicates.select(*_LINE_KEY), distinct_sketches


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))


def _hamming_distance(own: str = "", other: str = "other_") -> Column:
    return operator.add(
        *(bit_count(col(own + name).bitwiseXOR(col(other + name))) for name in _BITMAPS)
    )


def _is_candidate_pair(
    threshold: Fraction, own: str = "", other: str = "other_"
) -> Column:
    """Check whether two prefix entries have the same word and pass the bitmap, length and positional filters."""

    def column_pair(name: str) -> tuple[Column, Column]:
        return col(own + name), col(other + name)

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )

    total_size = operator.add(*column_pair("size"))
    min_size = least(*column_pair("size"))
    remaining_words = least(
        *map(operator.sub, column_pair("size"), column_pair("position"))
    )
    return (
        operator.eq(*column_pair("word"))
        & meets_threshold(shiftright(total_size - _hamming_distance(own, other), 1))
        & meets_threshold(min_size)
        & meets_threshold(
            remaining_words + _min_prefix_overlap(min_size, threshold) - 1
        )
    )


def _prefix_entries(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        *_POSITION_KEY,
        "size",
        *_BITMAPS,
        posexplode("prefix").alias("position", "word"),
    )


def _candidate_entries(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return prefix entries with at least one candidate. Entries for very common words are all kept and filtered later.

    An entry's size and position bound the overlap required for any match. Adding the log2 of that
    overlap to the join key avoids comparing most lines of dissimilar length.
    """
    is_common = _frequency_level(col("word")) >= _COMMON_LEVEL
    common_entries = _prefix_entries(
        sketches.filter(col("last_level") >= _COMMON_LEVEL)
    ).filter(is_common)
    size = col("size")
    overlap_bounds = (
        size - _max_missing_words(size, threshold),
        size - col("position") + _min_prefix_overlap(size, threshold) - 1,
    )
    bands = sequence(*(floor(log2(overlap)) for overlap in overlap_bounds))
    banded = (
        _prefix_entries(sketches).filter(~is_common).withColumn("band", explode(bands))
    )
    keyed = banded.withColumn("word", col("word").cast("long") * 32 + col("band")).drop(
        "band"
    )
    # Both sides of the self-join have the same plan, so Spark reuses the shuffle.
    has_candidate = _is_candidate_pair(threshold, "own.", "other.") & (
        _place("own.") != _place("other.")
    )
    matched_entries = keyed.alias("own").join(
        keyed.alias("other"), has_candidate, "left_semi"
    )
    return (
        matched_entries.withColumn("word", shiftright("word", 5))
        .union(common_entries)
        .distinct()
    )


def _best_candidate_pairs(
    entries: DataFrame, threshold: Fraction, checkpoint: CheckpointFn
) -> DataFrame:
    """Pair each line with the closest of a few earlier candidates, by bitmap Hamming distance.

    Within each word and length bucket, the preceding line is a candidate; in a large cluster of near
    duplicates it is another variant. Any earlier line works for this, so a word's entries can be salted freely.
    Frequent words add two representatives: the first line and the line with the fewest rarer words. Edited
    lines tend to appear later and introduce rare words, so these two are the closest to the original.
    """
    # Offset the length bucket boundaries per word so that no cluster is split on all of its words.
    length_bucket = floor(log2("size") + pmod(col("word"), lit(16)) / 16)
    bucketed = entries.withColumn("length", length_bucket)
    other_struct = struct(
        *(col(name).alias(f"other_{name}") for name in entries.columns)
    )

    n_salts = _SALT_BUCKETS * ceil(
        F.pow(2, _frequency_level(col("word")) - _COMMON_LEVEL)
    )
    salted_window = Window.partitionBy(
        "word", "length", pmod(xxhash64("word", *_POSITION_KEY), n_salts)
    ).orderBy(*_POSITION_KEY)
    predecessor_pairs = bucketed.select(
        *entries.columns, lag(other_struct).over(salted_window).alias("other")
    )

    group_keys = ["word", "length"]
    frequent_entries = bucketed.filter(
        _frequency_level(col("word")) >= _FREQUENT_WORD_LEVEL
    )
    large_groups = (
        frequent_entries.groupBy(*group_keys)
        .count()
        .filter(col("count") >= 2**_FREQUENT_WORD_LEVEL)
    )
    large_group_entries = frequent_entries.join(
        broadcast_if_small(checkpoint(large_groups)), group_keys, "left_semi"
    )
    representative_aggs = (
        F.min(struct(sort_key, other_struct.alias("other")))["other"]
        for sort_key in ("doc", "position")
    )
    representatives = broadcast_if_small(
        checkpoint(
            large_group_entries.groupBy(*group_keys).agg(
                array(*representative_aggs).alias("leaders")
            )
        )
    )
    representative_pairs = frequent_entries.join(representatives, group_keys).select(
        *entries.columns, explode("leaders").alias("other")
    )

    pairs = predecessor_pairs.union(representative_pairs).select(
        *entries.columns, "other.*"
    )
    candidates = pairs.filter(
        _is_candidate_pair(threshold) & (_place("other_") < _place())
    )
    closest = F.min(
        struct(
            _hamming_distance().alias("bits"), "other_position", *_OTHER_POSITION_KEY
        )
    )
    return (
        candidates.groupBy(*_POSITION_KEY)
        .agg(closest.alias("closest"))
        .select(*_POSITION_KEY, "closest.*")
    )


def _candidate_pairs(
    unmatched: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each unmatched line with every earlier candidate that shares enough prefix words."""
    word_matches = unmatched.join(
        _with_other_prefix(entries),
        _is_candidate_pair(threshold) & (_place("other_") < _place()),
    )
    match_counts = word_matches.groupBy(
        *_POSITION_KEY,
        *_OTHER_POSITION_KEY,
        least("size", "other_size").alias("shorter"),
    ).count()
    return match_counts.filter(
        col("count") >= _min_prefix_overlap(col("shorter"), threshold)
    )


def _fetch_lines(
    texts: DataFrame, positions: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    line_numbers = broadcast_if_small(
        checkpoint(
            positions.groupBy("doc").agg(collect_set("line_no").alias("numbers"))
        )
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda line_no: struct(
                line_no.alias("line_no"), get(lines, line_no).alias("line")
            ),
        )

    return (
        texts.join(line_numbers, "doc")
        .select("doc", "text_hash", inline(let(split_lines(col("text")), select_lines)))
        .distinct()
    )


def _verify(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the key of the later line in each pair whose exact Jaccard similarity meets ``threshold``."""
    pairs_with_text = pairs.join(lines, _POSITION_KEY).join(
        _with_other_prefix(lines), _OTHER_POSITION_KEY
    )

    def is_similar(sets: Column) -> Column:
        overlap = F.size(array_intersect(sets[0], sets[1])).cast("long")
        total_size = F.size(sets[0]) + F.size(sets[1])
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= total_size.cast("long") * threshold.numerator
        )

    word_sets = array(*(_word_set(col(name)) for name in ("line", "other_line")))
    return (
        pairs_with_text.filter(let(word_sets, is_similar)).select(*_LINE_KEY).distinct()
    )
