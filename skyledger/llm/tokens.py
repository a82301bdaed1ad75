"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import json
import os
import sys
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from skyledger.llm.text import document_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BATCH_SIZE = 256


def cut_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids_crc32`` (over the IDs as little-endian int32) and, if ``with_ids`` is set, ``ids``. Null or
    empty text yields one single-token piece, and duplicate rows yield duplicate pieces.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to be readable on the driver. If the
    tokenizer drops whitespace and never merges across it, ``by_word`` produces the same IDs several times
    faster by encoding each distinct word once per batch.
    """
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    broadcast_config = docs.sparkSession.sparkContext.broadcast(json.dumps(config))
    encode = _encode_by_word if by_word else _encode_whole

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Run single-threaded, since Spark allocates the remaining cores to other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(broadcast_config.value)
        for batch in batches:
            pieces = []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encode(tokenizer, batch["text"])
            ):
                ids = np.append(encoded, end_id).astype("<i4")
                for start in range(0, len(ids), capacity):
                    piece_ids = ids[start : start + capacity]
                    metadata = (
                        doc_id,
                        start // capacity,
                        start,
                        len(piece_ids),
                        zlib.crc32(piece_ids),
                    )
                    pieces.append((*metadata, piece_ids) if with_ids else metadata)
            if pieces:
                yield pa.record_batch(list(zip(*pieces)), schema)

    base_fields = [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
    ]
    schema = pa.schema(
        [
            *base_fields,
            ("ids_crc32", pa.int64()),
            *[("ids", pa.list_(pa.int32()))] * with_ids,
        ]
    )
    texts = docs.select(col("doc_id").cast("long"), document_text().alias("text"))
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(schema))


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.int32
        )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids_by_word = _encode_words(tokenizer, dict_encoded.dictionary)
    offsets = words.offsets.to_pylist()
    for start, stop in zip(offsets, offsets[1:]):
        yield ids_by_word.take(dict_encoded.indices[start:stop]).values.to_numpy()


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    """Return each word's token IDs. Words never contain newlines, so a newline token delimits them without offsets."""
    tokenizer.add_special_tokens(["\n"])
    chunks = []
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        lines = (
            "\n".join(
                words.slice(start, _WORD_BATCH_SIZE).to_numpy(zero_copy_only=False)
            )
            + "\n"
        )
        chunks.append(
            np.array(
                tokenizer.encode_batch_fast([lines], add_special_tokens=False)[0].ids,
                np.int32,
            )
        )
    ids = np.concatenate([np.empty(0, np.int32), *chunks])
    is_end = ids == tokenizer.token_to_id("\n")
    return pa.LargeListArray.from_arrays(
        np.append(0, np.flatnonzero(is_end) - np.arange(len(words))), ids[~is_end]
    )
