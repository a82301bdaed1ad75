"""Tests for tokenization and sequence packing: each token is packed once, into a near-minimal number of sequences."""

import itertools
import math
import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.configurations import best_fit, plan_runs
from skyledger.llm.packing import GROUPS, SMALL_SHARE, assemble_sequences, pack
from skyledger.llm.tokens import cut_into_pieces
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_edge_case_rows,
    write_table,
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_packed_sequences(histogram, capacity, groups=GROUPS):
    runs = plan_runs(histogram, capacity, groups, SMALL_SHARE)
    packed_counts = Counter()
    for run in runs:
        assert (
            0 < sum(length * count for length, count in run.contents) <= capacity
            and run.sequences > 0
        )
        for length, count in run.contents:
            packed_counts[length] += count * run.sequences
    assert packed_counts == Counter(histogram)
    return sum(run.sequences for run in runs)


def test_configurations_beat_best_fit_on_its_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(run.sequences for run in best_fit([], histogram, 100)) == 1100
    assert count_packed_sequences(histogram, 100) == 900


@pytest.mark.parametrize("n_pieces, times", [(500, 1), (50_000, 10**6)])
def test_sequence_count_is_near_lower_bound_at_any_scale(n_pieces, times):
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, n_pieces).astype(int) % 2048 + 1
    )
    histogram = {
        length: count * times for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        count_packed_sequences(histogram, 2048)
        <= 1.01 * math.ceil(int(lengths.sum()) * times / 2048) + 1
    )


def test_random_histograms_are_fully_packed():
    rng = np.random.default_rng(0)
    for _ in range(200):
        capacity = int(rng.integers(1, 60))
        histogram = Counter(rng.integers(1, capacity + 1, rng.integers(200)).tolist())
        count_packed_sequences(histogram, capacity, groups=int(rng.integers(1, 20)))


def test_packed_pieces_match_tokenizer_output(spark, tmp_path):
    texts = [generate_text(i, 37 * i + 1) for i in range(40)] + [
        "a " * 2047,
        "a " * 2048,
        generate_text(0, 20_000),
    ]
    rows = with_edge_case_rows(
        [*texts, "it's <|endoftext|>x<|startoftext|> 's", *["the same text"] * 300]
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    result = queries.packed_pieces(spark, write_table(tmp_path, "documents", rows))
    assert [dtype for _, dtype in result.dtypes] == ["bigint", "int", *["bigint"] * 5]
    assert_rows(result.drop("sequence_id", "offset"), expected)
    placements = sorted(result.select("sequence_id", "offset", "length").collect())
    for _, sequence_rows in itertools.groupby(placements, lambda row: row.sequence_id):
        _, offsets, lengths = zip(*sequence_rows)
        assert (
            list(offsets) == [0, *itertools.accumulate(lengths)][:-1]
            and sum(lengths) <= 2048
        )


def test_assembled_sequences_decode_to_original_documents(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [generate_text(i, i) for i in range(20)]
    packed_df = pack(
        cut_into_pieces(
            make_documents_df(spark, enumerate(texts)), path, capacity=64, end_id=50256
        ),
        64,
    )
    token_ids = [
        token_id
        for row in assemble_sequences(packed_df).collect()
        for token_id in row.ids
    ]
    decoded = Tokenizer.from_file(path).decode(token_ids, skip_special_tokens=False)
    assert sorted(decoded.split("<|endoftext|>")[:-1]) == sorted(texts)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.packed_pieces(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )
