"""Integration tests for the corpus pipeline stages."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, raise_error, upper, when

import corpus_pipeline
from skyledger.llm.recipe import read_corpus_table
from skyledger.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_table

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def write_corpus(data_dir, docs, labels):
    write_table(data_dir, "labels", labels, doc_id=pa.int64(), quality=pa.int32())
    return write_table(data_dir, "documents", docs, **DOCUMENT_SCHEMA)


def test_each_stage_produces_expected_output(spark, tmp_path):
    english_ids = range(10, 70)
    german_ids = range(70, 77)
    docs = [
        (doc_id, generate_text(doc_id, 120, "word", 300), "en")
        for doc_id in english_ids
    ]
    docs += [
        (doc_id, generate_text(doc_id, 120, "wort", 300), "de") for doc_id in german_ids
    ]
    first_text = docs[0][1]
    docs += [
        (100, first_text.replace("word", "#$%&"), "en"),
        (101, first_text, "en"),
        (
            102,
            f"{first_text.splitlines()[0]} more\n{generate_text(102, 120, 'word', 300)}",
            None,
        ),
        (103, first_text.replace("\n", " "), "en"),
        (None, generate_text(104, 120, "wort", 300), "de"),
        docs[-1],
        *enumerate(EDGE_CASE_TEXTS),
    ]
    data_dir = write_corpus(
        tmp_path,
        docs,
        [
            *((i, 1) for i in (*english_ids, *german_ids)),
            (100, 0),
            (102, None),
            (None, 1),
        ],
    )
    df = read_corpus_table(spark, data_dir, "documents")
    stage_outputs = {}
    input_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, data_dir))
        stage_outputs[name] = df.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id or 0 for row in stage_outputs[stage_name])

    assert get_doc_ids("quality_rules") == [
        0,
        *english_ids,
        *german_ids,
        76,
        101,
        102,
        103,
    ]
    assert get_doc_ids("line_dedup") == [0, *english_ids, *german_ids, 76, 102, 103]
    edited_doc = next(row for row in stage_outputs["line_dedup"] if row.doc_id == 102)
    assert (edited_doc.text, edited_doc.n_chars) == (
        generate_text(102, 120, "word", 300),
        len(edited_doc.text),
    )
    assert get_doc_ids("simhash_near_dedup") == [0, *english_ids, *german_ids, 102]
    mixed_ids = get_doc_ids("mix_to_target_weights")
    assert {0, *german_ids} <= set(mixed_ids) and len(mixed_ids) - 8 == pytest.approx(
        8 * 0.5 / 0.175, abs=9
    )
    assert get_doc_ids("best_fit_packing") == mixed_ids


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("quality_rules", [0, 1, 1]),
        ("line_dedup", [0, 1, 1]),
        ("simhash_near_dedup", [0, 1, 2]),
        ("mix_to_target_weights", [0, 1, 1, 2, 3, 4]),
        ("best_fit_packing", [0, 1, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, survivors
):
    docs = [
        (None, generate_text(0, 30_000)),
        *[(1, generate_text(1, 60), "en")] * 2,
        (2, None, "en"),
        (3, ""),
        (4, " \n"),
    ]
    data_dir = write_corpus(tmp_path, docs, [(1, 1), (1, 1), (2, 1), (3, None)])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    per_doc_df = result.filter("piece = 0") if name == "best_fit_packing" else result
    assert sorted(row.doc_id or 0 for row in per_doc_df.collect()) == survivors


@pytest.mark.parametrize("docs", [[], [(1, generate_text(1, 30_000), None)]])
def test_handles_empty_corpus_and_single_long_unlabelled_document(
    spark, tmp_path, docs
):
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path, docs, [])).collect()
    assert {row.doc_id for row in pieces} == {doc_id for doc_id, *_ in docs}
    assert sum(row.length for row in pieces) >= 30_000 * len(docs)


def test_resume_reruns_only_unfinished_stages(spark, tmp_path, monkeypatch):
    calls = []

    def drop_first(spark, docs, data_dir):
        calls.append("drop_first")
        return docs.filter("doc_id > 1")

    def uppercase_text(spark, docs, data_dir):
        calls.append("shout")
        should_fail = lit(calls.count("shout") == 1) & (col("doc_id") == 3)
        return docs.withColumn(
            "text", when(should_fail, raise_error("broke off")).otherwise(upper("text"))
        )

    def resume():
        tables = corpus_pipeline.run_resumably(
            spark, str(tmp_path), str(tmp_path / "stages [1]")
        )
        return [sorted(row.text for row in df.collect()) for df in tables.values()]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("drop_first", drop_first), ("shout", uppercase_text)],
    )
    write_corpus(tmp_path, [(1, "a"), (2, "b"), (3, "c")], [])
    with pytest.raises(Exception, match="broke off"):
        resume()
    assert resume() == resume() == [["b", "c"], ["B", "C"]]
    assert calls == ["drop_first", "shout", "shout"]

    write_corpus(tmp_path, [(1, "another corpus, of which nothing stays")], [])
    assert resume() == [[], []]
    assert calls[3:] == ["drop_first", "shout"]
