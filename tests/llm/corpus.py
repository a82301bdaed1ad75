"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two WORDS",
    " padded  and\tTABBED\r\nlines \n\n lines \n",
    "ÉCOLE İstanbul ΟΔΟΣ é ́x 😀😀 no break wide　space next\u0085line unit\x1fmark nul\x00l",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "text_hash doc line line_no word words size gone count copies rate domain quality fingerprint component_id "
    "unit weight score kept n_words kinds blob place findings length piece rank shard block payload content a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    seed: int, n_words: int, prefix: str = "word", vocab_size: int = 5000
) -> str:
    """Generate random text with twelve words per line, where every fourth word is a stop word."""
    rng = random.Random(seed)
    words = [
        (
            f"{prefix}{rng.randrange(vocab_size)}"
            if position % 4
            else rng.choice(["the", "of", "and"])
        )
        for position in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def _to_arrow_table(rows: Iterable[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame from (id, text) pairs, adding columns with conflicting names."""
    return with_conflicting_columns(
        spark.createDataFrame(
            _to_arrow_table(rows, doc_id=pa.int64(), text=pa.string())
        ).coalesce(3)
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0, then append edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
    ]


def write_table(
    data_dir: Path, name: str, rows: Iterable[tuple], **types: pa.DataType
) -> str:
    """Write a Parquet table to ``data_dir``, adding columns with conflicting names, and return the directory."""
    table = _to_arrow_table(
        rows, **(types or {"doc_id": pa.int64(), "text": pa.string()})
    )
    for column_name in sorted(set(CONFLICTING_COLUMNS) - set(table.column_names)):
        table = table.append_column(column_name, pa.nulls(len(table), pa.string()))
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
